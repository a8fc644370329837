"""Words of whole text columns as NumPy arrays: places, 64-bit hashes, window hashes.

Everything works on the UTF-8 bytes of an Arrow string array at once, so no Python
object is made for a word.  Both word rules only split at ASCII bytes, hence a
character of several bytes never straddles a word's edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: Text bytes handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 1_000_000

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

#: Words between ASCII white space (space and 0x09 to 0x0D).
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words of letters, digits and all non-ASCII characters, for lower-cased text.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_STEPPED_BYTES = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of a slice of texts, in order; ``first`` has one entry more than there are texts."""

    data: np.ndarray    # the slice's bytes, lower-cased if asked for
    bounds: np.ndarray  # byte offset of each text, and the end of the last
    start: np.ndarray   # byte offset of each word
    end: np.ndarray
    first: np.ndarray   # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about SLICE_BYTES at most."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch.column(column))[1])
    group = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        yield batch.slice(low, high - low)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary array; a null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, letters: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find every word; a word never spans two texts."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


@lru_cache(maxsize=2)
def _all_powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2^64."""
    return _all_powers(base, 1 << max(18, int(n).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: eight bytes a step, long spans by xxhash."""
    size = end - start
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    out = size.astype(np.uint64) * np.uint64(_ODD)
    live = np.arange(len(size))
    for done in range(0, _STEPPED_BYTES, 8):
        left = size[live] - done
        out[live] = mix(out[live] ^ (eights[start[live] + done] & _FIRST_BYTES[np.minimum(left, 8)]))
        live = live[left > 8]
        if not len(live):
            return out
    for i in live.tolist():
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].tobytes())
    return out


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(words.data, words.start, words.end)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items; runs over a text's edge are included."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_ODD, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_INVERSE, n))


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Indexes of words at which a window of ``length`` words of one text starts."""
    n = words.first[-1] - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    ends = np.repeat(words.first[1:], words.counts)[:n]
    return np.flatnonzero(np.arange(n) + length <= ends)


def hash_of(word: str) -> np.uint64:
    """Hash of one word given as text, equal to that of the same word inside a text."""
    return word_hashes(split_words(pa.array([word]), np.ones(256, bool)))[0]


def repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the items among n that lie in a run of ``length`` items from one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(np.minimum(starts + length, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0
