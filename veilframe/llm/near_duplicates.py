"""Groups of near-duplicate texts: MinHash bands, signature checks, exact checks, components.

Texts with equal shingle sets form a class and are compared once.  A band is a run of hash
minima; texts that agree on one share a bucket.  Buckets aren't paired out: each member is
compared with the bucket's hub, the member most like the others.  Two members that are still
in different groups after that can only be linked if they differ from the hub in the same
shingles, so they are found by a join on these differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.components import connected_components
from veilframe.llm.storage import stored
from veilframe.llm.words import SPACED, mix, slices, split_words, whole_windows, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Two texts are linked if they share this percentage of their distinct shingles.
SIMILAR_PERCENT = 85
#: At 85 % a pair misses all bands once in a million; see the chance (1 - s^rows)^bands.
BANDS, BAND_ROWS = 24, 5
#: Signature agreement below which a pair isn't checked in full: five deviations under 85 %.
LEAST_AGREEMENT = 0.69

_FACTORS, _OFFSETS = np.random.default_rng(7).integers(1 << 63, size=(2, BANDS * BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs, and the text each is from; a shorter text is one run as a whole."""
    words = split_words(texts, SPACED, lower=True)
    hashes = word_hashes(words)
    at = whole_windows(words, length)
    found, text = window_hashes(hashes, length)[at], words.text[at]
    for size in range(1, length):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            found = np.append(found, window_hashes(hashes, size)[words.first[short]] + np.uint64(size))
            text = np.append(text, short)
    order = np.argsort(text, kind="stable")
    return found[order], text[order]


def distinct_shingles(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Keys that name both text and shingle, each once, and the text each is from."""
    found, text = shingles(texts, length)
    keys, first = np.unique(mix(found + mix(text.astype(np.uint64))), return_index=True)
    return keys, first if not len(first) else text[first]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            found, text = shingles(part.column("_text"))
            n = part.num_rows
            filled, first = np.unique(text, return_index=True)
            order = np.lexsort((found, text))
            new = np.concatenate(([True], (np.diff(found[order]) != 0) | (np.diff(text[order]) != 0)))[:len(found)]
            single, own = found[order][new], text[order][new]
            size = np.bincount(own, minlength=n)
            minima = np.empty((len(_FACTORS), len(filled)), np.uint64)
            sums = np.zeros((2, n), np.uint64)
            if len(filled):
                starts = np.flatnonzero(np.concatenate(([True], np.diff(own) != 0)))
                for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
                    minima[i] = np.minimum.reduceat(single * factor + offset, starts)
                for i in range(2):
                    sums[i, filled] = np.add.reduceat(mix(single + np.uint64(i + 1)), starts)
            minima = mix(minima)
            bands = np.zeros((BANDS, len(filled)), np.uint64)
            for i in range(len(_FACTORS)):
                bands[i // BAND_ROWS] = mix(bands[i // BAND_ROWS] * np.uint64(31) + minima[i] + np.uint64(i // BAND_ROWS))
            short = np.zeros((n, len(_FACTORS)), np.uint8)
            short[filled] = (minima >> np.uint64(56)).astype(np.uint8).T
            ends = np.zeros(n + 1, np.int32)
            ends[1:] = np.cumsum(np.isin(np.arange(n), filled)) * BANDS
            yield pa.record_batch(
                [part.column("_doc"), size, sums[0].view(np.int64), sums[1].view(np.int64), pa.array([row.tobytes() for row in short], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.T.ravel().view(np.int64)))],
                ["doc", "n_shingles", "set_a", "set_b", "signature", "bands"])


def _differences(percent: int):
    """Shingles that only one of a text and its hub has, and what a link of the text takes.

    Sets x and y are linked if (100 + percent) times the number of shingles in which they
    differ is at most (100 - percent) * (|x| + |y|).  With X and Y their differences from the
    hub, they differ in |X| + |Y| - 2 |X & Y|.  So x and y are linked if X and Y have at least
    (excess(x) + excess(y)) / (2 * (100 + percent)) shingles in common, where excess(x) is
    (100 + percent) * |X| - (100 - percent) * |x|.  Texts that aren't linked to the hub are
    ``far``: their excess is above ``bound``, (100 - percent) * |hub|.
    """

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "text_a"):
                for part in slices(half, "text_b"):
                    n = part.num_rows
                    (found, text), (others, other) = (shingles(part.column(f"text_{side}")) for side in "ab")
                    found, text, of_hub = np.append(found, others), np.append(text, other), np.repeat([False, True], [len(found), len(others)])
                    keys = mix(found + mix(text.astype(np.uint64)))
                    first = np.concatenate([np.unique(keys[~of_hub], return_index=True)[1], np.count_nonzero(~of_hub) + np.unique(keys[of_hub], return_index=True)[1]])
                    own, hub = (np.bincount(text[first][of_hub[first] == side], minlength=n) for side in (False, True))
                    _, at, times = np.unique(keys[first], return_index=True, return_counts=True)
                    single = first[at[times == 1]]
                    found, text = found[single], text[single]
                    excess = (100 + percent) * np.bincount(text, minlength=n) - (100 - percent) * own
                    bound = (100 - percent) * hub
                    yield pa.record_batch([*(part.column(name).take(pa.array(text)) for name in ("b", "a", "group")), found.view(np.int64), excess[text], bound[text]],
                                          ["hub", "doc", "group", "shingle", "excess", "bound"])

    return differences


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "text_a"):
                for part in slices(half, "text_b"):
                    (one, own), (other, others) = distinct_shingles(part.column("text_a")), distinct_shingles(part.column("text_b"))
                    n = part.num_rows
                    both = np.bincount(own[np.isin(one, other, assume_unique=True)], minlength=n)
                    either = np.bincount(own, minlength=n) + np.bincount(others, minlength=n) - both
                    yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * either))

    return confirm


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are linked, directly or through others, by similar shingle sets.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of SHINGLE_WORDS lower-cased words),
    ``component_id`` (the smallest key in the group) and ``kept`` (whether the row has it).
    Links are confirmed on whole shingle sets.  A null text, or one without words, has no
    shingles and stays alone, as does a row without key, which is always kept.  Rows that
    repeat a key stand for one text of the group.  ``percent`` may be 85 or more; other
    columns are ignored.
    """
    if not SIMILAR_PERCENT <= percent <= 100:
        raise ValueError(f"bands are set for {SIMILAR_PERCENT} to 100 percent, not {percent}")
    texts = docs.select(F.col(key).cast("long").alias("_doc"), F.col(text).alias("_text"))
    signed = stored(texts.mapInArrow(_signatures, "doc long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0 and doc is not null")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc").alias("class")), "classes")
    firsts = filled.join(classes, ["set_a", "set_b"]).where(F.col("doc") == F.col("class")).dropDuplicates(["doc"])
    places = firsts.select("doc", F.explode("bands").alias("bucket"))
    # The hub of a bucket is its member with the most company over all its buckets: the text most like the others.
    sizes = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = stored(places.join(sizes, "bucket"), "crowded-buckets")
    company = crowded.groupBy("doc").agg(F.sum("n").alias("company"))
    hubs = crowded.join(company, "doc").groupBy("bucket").agg(F.max_by("doc", F.struct("company", F.xxhash64("doc"))).alias("hub"))
    shared = stored(crowded.join(hubs, "bucket").select("bucket", "doc", "hub"), "buckets")
    # Stored first, so that its true size decides whether all texts have to be shuffled to pick these.
    needed = stored(shared.select(F.col("doc").alias("_doc")).distinct(), "compared-ids")
    candidates = stored(texts.join(needed, "_doc", "left_semi").dropDuplicates(["_doc"]).join(
        signed.select(F.col("doc").alias("_doc"), "signature").dropDuplicates(["_doc"]), "_doc"), "candidates")

    def sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(candidates.select(F.col("_doc").alias(side), F.col(column).alias(f"{column.strip('_')}_{side}")), side)
        return pairs

    def agreeing(pairs: DataFrame) -> DataFrame:
        """Distinct pairs whose signatures agree well enough."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
        return sides(pairs, "signature").mapInArrow(_agreement, "a long, b long, agreement double").where(F.col("agreement") >= LEAST_AGREEMENT)

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs that aren't in one group yet."""
        for side in "ab":
            pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"_{side}")), side, "left")
        return pairs.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).drop("_a", "_b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(sides(pairs.select("a", "b"), "_text").mapInArrow(_confirm(percent), "a long, b long"), "links")

    pairs = stored(agreeing(shared.select(F.col("doc").alias("a"), F.col("hub").alias("b"))), "pairs")
    # First each text with the most similar one, then what isn't joined by that.
    best = pairs.withColumn("_n", F.row_number().over(Window.partitionBy("b").orderBy(F.desc("agreement"), "a"))).where("_n = 1")
    links = confirmed(best)
    groups = connected_components(links)
    links = links.unionByName(confirmed(apart(pairs, groups)))
    groups = connected_components(links)
    # Last, members of one bucket that are still in different groups.
    grouped = shared.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("group", F.coalesce("component", "doc"))
    split = grouped.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("n")).where("x <> y and n > 2")
    members = grouped.join(split.select("bucket"), "bucket").where("doc <> hub").select(F.col("doc").alias("a"), F.col("hub").alias("b"), "group").distinct()
    differing = stored(sides(members, "_text").mapInArrow(_differences(percent), "hub long, doc long, group long, shingle long, excess long, bound long"), "differences").withColumn("far", F.expr("excess > bound"))
    # Of two linked texts in different groups, at least one is far from the hub.
    spread = differing.groupBy("hub", "shingle").agg(F.count("*").alias("n"), F.max("far").alias("useful"))
    own = Window.partitionBy("hub", "doc")
    ranked = (differing.join(spread, ["hub", "shingle"]).withColumn("later", F.count("*").over(own) - F.row_number().over(own.orderBy("n", "shingle")))
              .where("n > 1 and useful").select("hub", "shingle", "far", "bound", F.struct("doc", "group", "excess", "later").alias("one")))

    def needed_in_common(excess: Column, other: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil((excess + other) / (2 * (100 + percent))))

    # The rarest difference that two linked texts share leaves enough later ones in both for the rest.
    probing = ranked.where(F.col("one.later") + 1 >= needed_in_common(F.col("one.excess"), F.col("bound") + 1)).select("hub", "shingle", F.col("one").alias("a"))
    across = probing.join(ranked.where("far").select("hub", "shingle", F.col("one").alias("b")), ["hub", "shingle"]).where(
        (F.col("a.group") != F.col("b.group")) & (F.least("a.later", "b.later") + 1 >= needed_in_common(F.col("a.excess"), F.col("b.excess")))).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))
    more = confirmed(agreeing(across).join(pairs.select("a", "b"), ["a", "b"], "left_anti"))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    classes = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select("set_a", "set_b", F.coalesce("component", "class").alias("component_id"))
    alone = F.when((F.col("n_shingles") > 0) & F.col("doc").isNotNull(), F.col("component_id")).otherwise(F.col("doc"))
    return signed.join(classes, ["set_a", "set_b"], "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", alone.alias("component_id"), F.col("doc").eqNullSafe(alone).alias("kept"))


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(_FACTORS)
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(f"signature_{side}").to_pylist()), np.uint8).reshape(-1, size) for side in "ab")
        yield pa.record_batch([batch.column("a"), batch.column("b"), (one == other).mean(axis=1)], ["a", "b", "agreement"])
