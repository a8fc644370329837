"""Corpus operators against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyspark.sql.functions as F
from tokenizers import Tokenizer

from veilframe.llm import contamination, jobs, language, licenses, near_duplicates, packing, quality, sharding, substrings, token_counts, token_files
from veilframe.llm.storage import kept_folder
from veilframe.llm.tokens import tokenizer_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def runs(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def rows_of(df, *names):
    return sorted((tuple(row[n] for n in names) for row in df.collect()), key=repr)


@lru_cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def ids_of(name, text, end=None):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + ([] if end is None else [end])


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def linked_groups(docs):
    """Rows expected of near_duplicates, by comparing all texts with each other."""
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = SPACED.findall(lower(row.text))
        sets.append(set(runs(words, 5)) or ({tuple(words)} if words else set()))
    group = {row.doc_id: row.doc_id for row in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = root(rows[i].doc_id), root(rows[j].doc_id)
                group[max(x, y)] = min(x, y)
    # A repeated key joins no groups through its other text in this table.
    return sorted(((r.doc_id, len(s), root(r.doc_id) if s else r.doc_id, (root(r.doc_id) if s else r.doc_id) == r.doc_id) for r, s in zip(rows, sets)), key=repr)


def grouped(docs):
    return rows_of(near_duplicates.near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept")


def test_near_duplicates(docs):
    assert grouped(docs) == linked_groups(docs)


def test_near_duplicates_that_their_hub_is_unlike(spark):
    """Copies of one made-up text with changed words; some are linked only to copies with the same changes."""
    draw = np.random.default_rng(3)
    texts = []
    for family in range(30):
        shared = draw.choice(120, draw.integers(0, 5), replace=False)
        for copy in range(6):
            words = [f"w{i}" for i in range(120)]
            for at in shared:
                words[at] = f"family{family}"
            for at in draw.choice(120, draw.integers(0, 3), replace=False):
                words[at] = f"copy{family}x{copy}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = linked_groups(docs)
    assert 1 < len({row[2] for row in want}) < len(want)
    assert grouped(docs) == want


def test_benchmark_passages(spark, docs, small_tables):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    items += [(900, None), (901, "..."), (902, "one"), (903, "MIT license"), (None, "a b c d e"), (904, items[0][1])]
    phrases = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        for phrase in runs(words, 13) or ([tuple(words)] if words else []):
            phrases.setdefault(phrase, set()).add(item)
    want = []
    for row in docs.select("doc_id", "text").collect():
        words, hit, found = ALPHANUMERIC.findall(lower(row.text)), set(), set()
        for size in {len(p) for p in phrases}:
            for at, run in enumerate(runs(words, size)):
                if run in phrases:
                    hit |= set(range(at, at + size))
                    found |= phrases[run]
        want.append((row.doc_id, len(words), len(hit), hashlib.sha256(",".join(sorted(str(i) for i in found if i is not None)).encode()).hexdigest()))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = lambda: rows_of(contamination.find_contamination(docs, benchmark).withColumn("digest", contamination.items_digest()), "doc_id", "n_words", "n_hit", "digest")
    assert result() == sorted(want, key=repr)


def test_many_passes_over_a_large_benchmark(spark, small_docs, small_tables, monkeypatch):
    benchmark = spark.read.parquet(f"{small_tables}/benchmark.parquet")
    whole = rows_of(contamination.find_contamination(small_docs, benchmark), "doc_id", "n_hit", "items", "spans")
    monkeypatch.setattr(contamination, "PASS_WORDS", 500)
    assert rows_of(contamination.find_contamination(small_docs, benchmark), "doc_id", "n_hit", "items", "spans") == whole


def test_license_phrases_and_notices(docs):
    want = []
    for row in docs.select("doc_id", "text").collect():
        words = ALPHANUMERIC.findall(lower(row.text))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at, run in enumerate(runs(words, len(phrase.split()))) if run == tuple(phrase.split())]
        want.append((row.doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({x for _, x in places}))))
    found = licenses.scan_licenses(docs)
    assert rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=repr)
    for row in found.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(filter(None, row.labels.split(","))) and 0 <= row.score <= 1


def test_license_notice_with_changed_words(spark):
    text = "before it " + licenses.TEMPLATES[1][1].replace("merge, publish", "merge, and then publish") + " after it"
    span = licenses.license_spans(spark.createDataFrame([(1, text), (2, "permission to use is not granted")], "doc_id long, text string")).collect()
    assert [(s._key, s.label, s.first) for s in span] == [(1, "mit", 2)]


def test_license_notice_of_three_words(spark):
    docs = spark.createDataFrame([(1, "All rights reserved."), (2, "all rights are reserved"), (3, "A story.\nAll rights reserved.\nThe end.")], "doc_id long, text string")
    assert rows_of(licenses.scan_licenses(docs), "doc_id", "labels", "score") == [(1, "proprietary", 1.0), (2, "", 0.0), (3, "proprietary", 1.0)]


def test_text_statistics(docs):
    want = []
    for row in docs.select("doc_id", "text").collect():
        text = row.text or ""
        words, seen, repeated = SPACED.findall(text), set(), 0
        for line in text.split("\n"):
            if SPACED.search(line):
                repeated += line in seen
                seen.add(line)
        count = Counter(runs(words, 5))
        again = {i + k for i, run in enumerate(runs(words, 5)) if count[run] > 1 for k in range(5)}
        want.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again), len(re.findall("[A-Z]", text))))
    assert rows_of(quality.text_statistics(docs), "doc_id", *quality.STATISTICS[:6]) == sorted(want, key=repr)


def test_repeated_passages(docs):
    rows = docs.select("doc_id", "text").collect()
    first = {}
    for row in rows:
        for run in runs(SPACED.findall(row.text or ""), 50):
            first[run] = min(first.get(run, row.doc_id), row.doc_id)
    want = []
    for row in rows:
        words = SPACED.findall(row.text or "")
        gone = {i + k for i, run in enumerate(runs(words, 50)) if first[run] < row.doc_id for k in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((row.doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows_of(substrings.remove_repeats(docs, digest=True), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want, key=repr)
    texts = substrings.remove_repeats(docs)
    assert set(texts.columns) == {*docs.columns, "n_words", "n_removed"}
    digests = [(r.doc_id, r.n_removed, hashlib.sha256(" ".join(SPACED.findall(r.text or "")).encode()).hexdigest()) for r in texts.collect()]
    assert sorted(digests, key=repr) == sorted(((a, c, d) for a, _, c, d in want), key=repr)


def test_token_counts_and_cache(docs, scratch, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    want = sorted(((r.doc_id, len(ids_of("byte_bpe_50k.json", r.text))) for r in docs.select("doc_id", "text").collect()), key=repr)
    assert rows_of(token_counts.token_counts(docs, path, scratch), "doc_id", "n_tokens") == want
    stored = docs.sparkSession.read.parquet(scratch).count()
    assert rows_of(token_counts.token_counts(docs, path, scratch), "doc_id", "n_tokens") == want
    assert docs.sparkSession.read.parquet(scratch).count() == stored == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_token_counts_are_found_by_later_runs(spark, small_tables):
    stored = lambda: spark.read.parquet(kept_folder(spark, "token-counts")).count()
    first = rows_of(jobs.count_tokens(spark, small_tables), "doc_id", "n_bytes", "n_tokens", "over_limit")
    counted = stored()
    assert rows_of(jobs.count_tokens(spark, small_tables), "doc_id", "n_bytes", "n_tokens", "over_limit") == first
    assert stored() == counted > 0


def test_packing(docs):
    capacity, ids = 256, Counter()
    for row in docs.select("doc_id", "text").collect():
        own = ids_of("word_bpe_49k.json", row.text, 1)
        ids.update((row.doc_id, i // capacity, i, len(own[i:i + capacity]), crc(own[i:i + capacity])) for i in range(0, len(own), capacity))
    found = packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, capacity), capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == ids
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / capacity + 2


def test_packing_takes_no_more_than_best_fit(spark):
    draw, capacity = np.random.default_rng(1), 512
    for size, spread in [(0, 9), (1, 9), (40, 500), (3000, 512), (3000, 200)]:
        counts = Counter(np.minimum(draw.integers(1, spread + 1, size), capacity).tolist())
        room = []
        for length in sorted(counts.elements(), reverse=True):
            best = min((r for r in room if r >= length), default=None)
            if best is None:
                room.append(capacity - length)
            else:
                room[room.index(best)] -= length
        runs = packing.plan_packing(dict(counts), capacity)
        assert Counter({n: sum(r.count for r in runs if r.length == n) for n in counts}) == counts
        assert packing.sequences_of(runs) <= len(room)


def test_texts_shorter_than_a_passage(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, None)], "doc_id long, text string")
    assert rows_of(substrings.remove_repeats(docs), "doc_id", "n_words", "n_removed", "text") == [(1, 3, 0, "a b c"), (2, 3, 0, "a b c"), (3, 0, 0, None)]


def test_other_columns_keep_their_names(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c", 7, 8, 9)], "doc_id long, text string, _doc int, _count int, others int")
    assert rows_of(substrings.remove_repeats(docs), "doc_id", "text", "_doc", "_count", "others") == [(1, "a b c", 7, 8, 9)]
    assert rows_of(token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json"), scratch), "doc_id", "text", "_doc", "_count", "others") == [(1, "a b c", 7, 8, 9)]


def test_shards(docs):
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.lit("x").alias("shard"))
    found = sharding.size_balanced_shards(rows, "doc_id", "size", 4).collect()
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((r.doc_id, r["size"]) for r in rows.collect())
    found.sort(key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)
    total, largest = sum(r["size"] for r in found), max((r["size"] for r in found), default=0)
    for shard in range(4 if found else 0):
        own = [r for r in found if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest


def test_token_files(docs, scratch):
    want, start = [], 0
    files = token_files.write_token_files(docs, scratch, tokenizer_file("byte_bpe_50k.json"), 2)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    for row in docs.select("doc_id", "text").collect():
        own = ids_of("byte_bpe_50k.json", row.text, 2)
        want.append((row.doc_id, len(own), crc(own)))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == sorted(want)
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)
    for row in found:
        assert row.start == start
        start += row.n_tokens


def test_language_held_out_accuracy(spark, small_docs, odd_docs, empty_docs):
    held_out = language.held_out()
    model = language.fit_languages(small_docs.where(~held_out))
    found = language.predict_language(small_docs.where(held_out), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = {r.text: r for r in language.predict_language(odd_docs, model).collect()}
    assert {odd[t].lang_pred for t in (None, "", "12 34 ... !!")} == {"und"} and odd["one"].lang_pred in model.languages
    unknown = language.fit_languages(empty_docs)
    assert {r.lang_pred for r in language.predict_language(odd_docs, unknown).collect()} == {"und"}


def test_quality_rules(spark, small_docs, small_tables, empty_docs):
    labels = spark.read.parquet(f"{small_tables.replace('sf0.001', 'sf0.01')}/labels.parquet")
    docs = spark.read.parquet(f"{small_tables.replace('sf0.001', 'sf0.01')}/documents.parquet")
    rules = quality.fit_quality_rules(docs, labels)
    found = quality.text_statistics(docs.join(labels, "doc_id")).withColumn("rule", quality.failed_rule(rules))
    wrong = found.where((F.col("quality") == 1) & F.col("rule").isNotNull()).count()
    assert rules and wrong <= 0.02 * found.where("quality = 1").count()
    assert found.where((F.col("quality") == 0) & F.col("rule").isNotNull()).count() > 0.5 * found.where("quality = 0").count()
    assert quality.fit_quality_rules(docs, labels.limit(0)) == [] and quality.fit_quality_rules(empty_docs, labels) == []
    turned = [quality.fit_quality_rules(some, labels) for some in (docs.orderBy(F.desc("doc_id")), docs.repartition(7, "text"))]
    assert turned == [rules, rules]
