"""FM-index over word codes: backward search by wavelet ranks, places by sampled suffixes."""

from __future__ import annotations

import numpy as np

#: Every so many places of the text, its suffix's place is stored.
SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length until no two are equal."""
    n = len(text)
    _, rank = np.unique(text, return_inverse=True)
    length = 1
    while True:
        after = np.full(n, 0, np.int64)
        after[:n - length] = rank[length:] + 1
        key = rank * np.int64(n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Counts any code in any prefix of a code list, one bit of the codes per level."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (codes >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, before, len(codes) - int(before[-1])))
            codes = np.concatenate((codes[ones == 0], codes[ones == 1]))

    def rank(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each code occurs before each end."""
        start = np.zeros(len(code), np.int64)
        for bit, before, zeros in self.levels:
            one = (code >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Index of a list of runs of codes from 1 up; a phrase never spans two runs."""

    def __init__(self, codes: np.ndarray, run_starts: np.ndarray, alphabet: int):
        n = len(codes)
        # A separator of its own before each run, and one at the end, keep suffixes distinct.
        marked = np.insert(codes.astype(np.int64), run_starts, 0)
        marked = np.append(marked, 0)
        self.origin = np.append(np.insert(np.arange(n), run_starts, -1), -1)
        ends = np.flatnonzero(marked == 0)
        ordered = marked + len(ends)
        ordered[ends] = np.arange(len(ends))
        suffixes = suffix_array(ordered)
        last = marked[suffixes - 1]
        self.wavelet = WaveletMatrix(last, int(alphabet + 1).bit_length())
        counts = np.bincount(marked, minlength=alphabet + 2)
        self.smaller = np.cumsum(counts) - counts
        self.last = last
        # Walks go back through the text and stop before a separator, so run starts are kept too.
        kept = (suffixes % SAMPLE == 0) | (last == 0)
        self.kept = kept
        self.kept_before = np.cumsum(kept) - kept
        self.places = suffixes[kept]

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that begin with each phrase, given as rows of equal length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            code = column[live]
            low[live] = self.smaller[code] + self.wavelet.rank(code, low[live])
            high[live] = self.smaller[code] + self.wavelet.rank(code, high[live])
            live = live[low[live] < high[live]]
            if not len(live):
                break
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places, in the codes given, at which the suffixes of these rows begin."""
        rows, steps, live = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(live := live[~self.kept[rows[live]]]):
            code = self.last[rows[live]]
            rows[live] = self.smaller[code] + self.wavelet.rank(code, rows[live])
            steps[live] += 1
        return self.origin[self.places[self.kept_before[rows]] + steps]
