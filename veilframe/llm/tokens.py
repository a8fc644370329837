"""Token ids of whole texts from a tokenizer file, encoding each distinct piece once.

Both kinds of tokenizer file used here (byte-level, and word-wise without white space)
end a token before a space that follows a visible character.  A text is cut there, each
distinct piece is encoded by the tokenizers library the first time a task meets it, and
the ids of the pieces are joined again.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from veilframe.llm.words import slices, span_hashes, text_bytes

#: Pieces, and words in them, remembered by one task; a full memory starts anew.
REMEMBERED_PIECES = 2_000_000
REMEMBERED_PARTS = 500_000

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
#: Latin words, each with marks behind it, on one or more lines; its parts never share a token.
_PLAIN = re.compile(f" ?[{_LATIN}]+[{_MARKS}]*(?:\n[{_LATIN}]+[{_MARKS}]*)*")
_PARTS = re.compile(f" ?[{_LATIN}]+|[{_MARKS}]+|\n")
_LATIN_LETTERS = re.findall(f"[{_LATIN}]", "".join(map(chr, range(0x100))))
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True


class Tokens(NamedTuple):
    """Ids of several texts in a row; text i has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class TokenEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Pieces are remembered by 64-bit hashes, so memory stays small and bounded.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if any(" " in t.content or t.lstrip or t.rstrip for t in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError(f"{path}: an added token reaches over spaces, so texts can't be cut there")
        self.model = self.tokenizer.model
        # How the tokenizer spells a letter or a space before it looks for merges.
        self.spelling = {ord(c): self._spell(c) for c in [" ", *_LATIN_LETTERS]}
        self.parts: dict[str, array] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes of pieces, sorted
        self.place = np.empty(0, np.int64)   # where each piece's ids begin in self.ids
        self.size = np.empty(0, np.int64)
        self.ids = array("I")

    def _spell(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))

    def _part(self, part: str) -> array:
        """Ids of a plain word, of marks or of a line end."""
        if (ids := self.parts.get(part)) is None:
            if len(self.parts) >= REMEMBERED_PARTS:
                self.parts.clear()
            if part[-1].isalpha():
                ids = array("I", [t.id for t in self.model.tokenize(part.translate(self.spelling))])
            else:
                ids = array("I", self.tokenizer.encode(part, add_special_tokens=False).ids)
            self.parts[part] = ids
        return ids

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, given with their hashes in ascending order."""
        others = [piece for piece in pieces if not _PLAIN.fullmatch(piece)]
        encoded = dict(zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))
        size = np.empty(len(pieces), np.int64)
        before = n = len(self.ids)
        for i, piece in enumerate(pieces):
            if whole := encoded.get(piece):
                self.ids.extend(whole.ids)
            else:
                for part in _PARTS.findall(piece):
                    self.ids.extend(self._part(part))
            size[i] = len(self.ids) - n
            n = len(self.ids)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, before + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)

    def _slice(self, texts: pa.Array) -> Tokens:
        data, bounds = text_bytes(texts)
        if not len(data):
            return Tokens(np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64))
        space = np.flatnonzero(data == 0x20)
        space = space[space >= 3]
        before = data[space - 1]
        # Characters of several bytes that may be white space themselves begin with these.
        wide = (before >= 0x80) & ((data[space - 2] == 0xC2) | (data[space - 3] >= 0xE1) & (data[space - 3] <= 0xE3))
        cut = np.zeros(len(data) + 1, bool)
        cut[space[~_WHITE[before] & ~wide]] = True
        cut[bounds] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))
        hashes, one, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())])
            at = np.searchsorted(self.known, hashes)
        size = self.size[at][which]
        total = np.concatenate(([0], np.cumsum(size)))
        ids = np.frombuffer(self.ids, np.uint32)[np.repeat(self.place[at][which] - total[:-1], size) + np.arange(total[-1])]
        return Tokens(ids, total[np.searchsorted(start, bounds)])

    def encode(self, texts: pa.Array) -> Tokens:
        """Ids of whole texts; a null or empty text has none."""
        parts = [self._slice(part.column(0)) for part in slices(pa.record_batch([texts], ["text"]))]
        ends = np.cumsum([0, *(len(p.ids) for p in parts)])
        bounds = [p.bounds[:-1] + n for p, n in zip(parts, ends)]
        return Tokens(np.concatenate([np.empty(0, np.uint32), *(p.ids for p in parts)]), np.concatenate([*bounds, ends[-1:]]))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of a file, kept with its memory for all tasks of a Python worker."""
    return TokenEncoder(path)


def id_checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of ids, taken as little-endian unsigned 32-bit integers."""
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    ends = (bounds * 4).tolist()
    return np.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], np.int64)


def with_end_id(tokens: Tokens, end_id: int) -> Tokens:
    """Append one id to every text."""
    n = len(tokens.bounds) - 1
    return Tokens(np.insert(tokens.ids, tokens.bounds[1:], end_id), tokens.bounds + np.arange(n + 1))
