"""Remove passages that also stand in an earlier document, by level-wise doubling.

Windows of half the wanted length are judged first, and only where one is found in two
documents are windows of the whole length made and judged.  Half-length windows need not
all be sent: each whole window names the least hash among the half windows inside it, so
equal whole windows name equal ones, and neighbours mostly name the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.storage import stored, with_columns
from veilframe.llm.words import Words, covered, mix, slices, split_words, whole_windows, window_hashes, word_hashes

#: Words of a passage that is removed when repeated.
PASSAGE_WORDS = 50
RESULTS = ("n_words", "n_removed", "kept_sha256")
_BEFORE_ALL = -(1 << 63)


def _least_halves(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of whole windows that name the same half window: its hash, first window, number of windows."""
    at = whole_windows(words, length)
    if not len(at):
        return np.empty(0, np.uint64), at, at
    half, span = window_hashes(hashes, length // 2), length - length // 2 + 1
    blocks = np.pad(half, (0, -len(half) % span), constant_values=np.iinfo(np.uint64).max).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[at], ahead[at + span - 1])
    new = np.flatnonzero(np.concatenate(([True], (np.diff(least) != 0) | (np.diff(at) != 1))))
    return least[new], at[new], np.diff(np.append(new, len(at)))


def _shared_in_slice(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row: whether another document of the slice has its key, and whether an earlier one has."""
    if not len(keys):
        return np.zeros((2, 0), bool)
    order = np.lexsort((docs, keys))
    key, doc = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    size = np.diff(np.append(first, len(key)))
    shared, later = np.zeros((2, len(keys)), bool)
    shared[order] = np.repeat(doc[first] != doc[first + size - 1], size)
    later[order] = doc > np.repeat(doc[first], size)
    return np.array([shared, later])


def remove_repeats(docs: DataFrame, length: int = PASSAGE_WORDS, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Remove each word in a window of ``length`` words that also starts in a document with a smaller key.

    Windows are judged on the texts as given, whatever else is removed.  The text becomes
    its kept words joined by one space, or stays as it is where nothing is removed; with
    ``digest`` it is left out and ``kept_sha256`` (of the joined words) added instead.
    ``n_words`` and ``n_removed`` are added, replacing columns of these names; other
    columns are kept.  A null or short text has no windows.  Rows with equal keys, and so
    also repeated rows, are not compared with each other; null keys count as one key
    before all others.
    """
    docs = docs.drop(*RESULTS)
    # Other columns travel as one, so their names can't clash with those used on the way.
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("others")
    found = _without_repeats(docs.select(others, F.col(key).alias("key"), F.col(text).alias("text")), length, digest)
    return found.select("others.*", "n_words", "n_removed", F.col("kept_sha256") if digest else F.col("text").alias(text))


def _without_repeats(docs: DataFrame, length: int, digest: bool) -> DataFrame:
    """The work of ``remove_repeats`` on columns ``others``, ``key`` and ``text``."""
    key, text = "key", "text"
    names = ["others"]
    keyed = docs.withColumn("_doc", F.coalesce(F.col(key).cast("long"), F.lit(_BEFORE_ALL)))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text))
                least, at, _ = _least_halves(words, word_hashes(words), length)
                own = words.text[at]
                doc = part.column("_doc").to_numpy()[own]
                place = at - words.first[own]
                shared, later = _shared_in_slice(least, doc)
                # Rows settled here go anywhere; one row for each half window speaks for them.
                least = np.where(later, mix(doc.astype(np.uint64) * np.uint64(31) + place.astype(np.uint64)), least)
                yield pa.record_batch([least.view(np.int64), doc, place.astype(np.int32), shared], ["_half", "_doc", "_place", "_shared"])

    same_half = Window.partitionBy("_half")
    repeated = (keyed.select("_doc", text).mapInArrow(halves, "_half long, _doc long, _place int, _shared boolean")
                .withColumn("_again", F.max("_shared").over(same_half) | (F.min("_doc").over(same_half) < F.max("_doc").over(same_half)))
                .where("_again").groupBy("_doc").agg(F.collect_set("_place").alias("_places")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, text):
                raw, n = part.column(text).to_pylist(), part.num_rows
                open_ = part.column("_places").is_valid().to_numpy(zero_copy_only=False)
                size = split_words(part.column(text)).counts
                if digest:
                    raw = [t if wait else _digest((t or "").encode().split()) for t, wait in zip(raw, open_)]
                yield pa.record_batch(
                    [*(part.column(name) for name in names), part.column("_doc"), part.column("_places"), row + np.arange(n), size, pa.array(raw, pa.string())],
                    [*names, "_doc", "_places", "_row", "n_words", "_content"])
                row += n

    kept = with_columns(docs, names, "_doc long, _places array<int>, _row long, n_words long, _content string")
    settled = stored(keyed.join(repeated, "_doc", "left").select(*names, text, "_doc", "_places").mapInArrow(settle, kept), "repeats")
    waiting = settled.where(F.col("_places").isNotNull())

    def wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_content"):
                words = split_words(part.column("_content"))
                hashes = word_hashes(words)
                _, at, size = _least_halves(words, hashes, length)
                places = part.column("_places")
                wanted = np.repeat(words.first[:-1], places.value_lengths().to_numpy()) + places.flatten().to_numpy()
                chosen = np.isin(at, wanted)
                at, size = at[chosen], size[chosen]
                at = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
                whole = window_hashes(hashes, length)[at]
                own = words.text[at]
                doc = part.column("_doc").to_numpy()[own]
                row, place = part.column("_row").to_numpy()[own], at - words.first[own]
                _, later = _shared_in_slice(whole, doc)
                whole = np.where(later, mix(row.astype(np.uint64) * np.uint64(31) + place.astype(np.uint64)), whole)
                yield pa.record_batch([whole.view(np.int64), doc, row, place.astype(np.int32), later], ["_whole", "_doc", "_row", "_place", "_later"])

    removed = (waiting.select("_doc", "_row", "_places", "_content").mapInArrow(wholes, "_whole long, _doc long, _row long, _place int, _later boolean")
               .withColumn("_first", F.min("_doc").over(Window.partitionBy("_whole")))
               .where(F.col("_later") | (F.col("_doc") > F.col("_first")))
               .groupBy("_row").agg(F.collect_list("_place").alias("_starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, n_removed = [], []
            for raw, starts in zip(batch.column("_content").to_pylist(), batch.column("_starts")):
                words = (raw or "").encode().split()
                gone = covered(np.asarray(starts.values), length, len(words)) if starts.is_valid else np.zeros(len(words), bool)
                n_removed.append(int(gone.sum()))
                left = [word for word, away in zip(words, gone.tolist()) if not away] if n_removed[-1] else words
                content.append(_digest(left) if digest else b" ".join(left).decode() if n_removed[-1] else raw)
            yield pa.record_batch([*(batch.column(name) for name in [*names, "n_words"]), pa.array(n_removed, pa.int64()), pa.array(content, pa.string())],
                                  [*names, "n_words", "n_removed", "_content"])

    out = with_columns(docs, names, "n_words long, n_removed long, _content string")
    done = settled.where(F.col("_places").isNull()).select(*names, "n_words", F.lit(0).cast("long").alias("n_removed"), "_content")
    both = done.unionByName(waiting.join(removed, "_row", "left").select(*names, "n_words", "_content", "_starts").mapInArrow(cut, out))
    return both.withColumnRenamed("_content", "kept_sha256" if digest else text)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()
