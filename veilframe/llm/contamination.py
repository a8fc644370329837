"""Find benchmark passages in training texts with an FM-index for each shard of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.fm_index import FMIndex
from veilframe.llm.storage import with_columns
from veilframe.llm.words import ALPHANUMERIC, covered, slices, split_words, word_hashes

#: Consecutive words of a benchmark item that make a test phrase.
PHRASE_WORDS = 13
#: Benchmark words searched in one pass over the texts; more items take more passes.
PASS_WORDS = 2_000_000


class Phrases(NamedTuple):
    """Test phrases of one pass, over codes from 1 for the benchmark's words."""

    vocabulary: np.ndarray                    # word hashes, ascending; a word's code is its place plus 1
    by_length: list[tuple[np.ndarray, list]]  # rows of codes, and for each row the items that have it
    shortest: int


def make_phrases(items: list[tuple[int | None, str | None]], length: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``length`` words of each item; a shorter item is one phrase as a whole."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
    vocabulary, codes = np.unique(word_hashes(words), return_inverse=True)
    owners: dict[tuple, set] = {}
    for (item, _), first, last in zip(items, words.first.tolist(), words.first[1:].tolist()):
        own = (codes[first:last] + 1).tolist()
        for at in range(max(1, len(own) - length + 1) if own else 0):
            owners.setdefault(tuple(own[at:at + length]), set()).add(item)
    sizes = sorted({len(phrase) for phrase in owners})
    by_length = [(np.array([p for p in owners if len(p) == size]), [owners[p] for p in owners if len(p) == size]) for size in sizes]
    return Phrases(vocabulary, by_length, sizes[0] if sizes else 0)


def passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """Items in groups of about PASS_WORDS words, so that neither driver nor tasks hold more."""
    group, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        words = len((row[1] or "").split()) + 1
        if group and size + words > PASS_WORDS:
            yield group
            group, size = [], 0
        group.append((row[0], row[1]))
        size += words
    yield group


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """Word counts of a shard's texts, a mark for each word inside a phrase, and the items found."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    n, items = len(words.start), [set() for _ in words.counts]
    hit, text = np.zeros(n, bool), words.text
    if not n or not phrases.shortest:
        return words.counts, hit, items
    hashes = word_hashes(words)
    code = np.searchsorted(phrases.vocabulary, hashes)
    known = np.append(phrases.vocabulary, np.uint64(0))[code] == hashes
    # Only runs of benchmark words at least as long as the shortest phrase can hold one.
    breaks = np.flatnonzero(np.concatenate(([True], ~known[1:] | ~known[:-1] | (np.diff(text) > 0))))
    size = np.diff(np.append(breaks, n))
    long = known[breaks] & (size >= phrases.shortest)
    kept = np.flatnonzero(np.repeat(long, size))
    if not len(kept):
        return words.counts, hit, items
    starts = np.cumsum(size[long]) - size[long]
    index = FMIndex(code[kept] + 1, starts, len(phrases.vocabulary))
    for rows, owners in phrases.by_length:
        low, high = index.count(rows)
        number = high - low
        which = np.repeat(np.arange(len(rows)), number)
        places = kept[index.locate(np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - low, number))] if len(which) else which
        hit |= covered(places, rows.shape[1], n)
        for phrase, own in set(zip(which.tolist(), text[places].tolist())):
            items[own] |= owners[phrase]
    return words.counts, hit, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add what each whole text shares with the benchmark; rows stay in place.

    ``n_words``; ``n_hit``, words inside any occurrence of a test phrase; ``items``, ids of
    the items with occurring phrases, ascending; ``spans``, the merged runs of hit words to
    remove, from the first word to the one behind the last.  A null or empty text has no
    words; items without words find nothing, and a null id is left out of ``items``.
    Columns with these names are replaced, all others kept.
    """
    added = "n_words long, n_hit long, items array<long>, spans array<struct<first:long,last:long>>"
    names = [name for name in docs.columns if name not in ("n_words", "n_hit", "items", "spans")]
    docs = docs.select(*names, F.expr("array()").cast("array<struct<first:long,last:long>>").alias("spans"), F.expr("array()").cast("array<long>").alias("items"))
    schema = with_columns(docs, names, added)
    for group in passes(benchmark, item, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(make_phrases(group))  # at most PASS_WORDS words

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    yield _add_hits(part, sent.value, text, names)

        docs = docs.mapInArrow(search, schema)
    return docs


def _add_hits(part: pa.RecordBatch, phrases: Phrases, text: str, names: list[str]) -> pa.RecordBatch:
    counts, hit, items = find_phrases(part.column(text), phrases)
    first = np.concatenate(([0], np.cumsum(counts)))
    for i, (earlier, found) in enumerate(zip(part.column("spans").to_pylist(), part.column("items").to_pylist())):
        for span in earlier:  # of an earlier pass
            hit[first[i] + span["first"]:first[i] + span["last"]] = True
        items[i].update(found)
    spans = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[a:b], [False])).astype(np.int8))) if hit[a:b].any() else np.empty(0, int)
        spans.append([{"first": x, "last": y} for x, y in edges.reshape(-1, 2).tolist()])
    n_hit = np.diff(np.concatenate(([0], np.cumsum(hit)))[first])
    found = [sorted(i for i in own if i is not None) for own in items]
    return pa.record_batch(
        [*(part.column(name) for name in names), counts, n_hit, pa.array(found, pa.list_(pa.int64())),
         pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
        [*names, "n_words", "n_hit", "items", "spans"])


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a text or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def items_digest() -> Column:
    """SHA-256 of the ids in ``items``, sorted as strings and comma-joined."""
    return F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256)
