"""Language identification by a string kernel with Nyström landmarks and ridge regression.

Two texts are alike by the byte n-grams (one to four bytes) that both contain, each
counted once and divided by the root of both numbers of n-grams.  Every text is compared
with a few landmark texts only; ridge regression on these similarities, one language
against the rest, gives the scores.  Since the kernel is a product of presence vectors,
the landmarks and the regression fold into one weight matrix for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.storage import with_columns
from veilframe.llm.words import slices, text_bytes

N_GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 15
#: Texts whose presence vectors are held at once.
BLOCK_TEXTS = 128
UNDETERMINED = "und"
#: Pattern of a letter of any script.
LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram buckets by languages


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows that mark the n-grams found in each whole text, ASCII case ignored."""
    for first in range(0, len(texts), BLOCK_TEXTS):
        data, bounds = text_bytes(texts.slice(first, BLOCK_TEXTS))
        data = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint32)
        found = np.zeros((len(bounds) - 1, BUCKETS), bool)
        row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64) * BUCKETS, np.diff(bounds))
        gram = np.zeros(len(data), np.uint32)
        for n in range(1, max(N_GRAMS) + 1):
            gram = (gram[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
            bucket = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(17)
            inside = row[:len(gram)] == row[n - 1:]
            found.ravel()[(row[:len(gram)] + bucket)[inside]] = True
            if not len(gram):
                break
        yield found


def _scaled(found: np.ndarray) -> np.ndarray:
    return found.astype(np.float32) / np.sqrt(np.maximum(1, found.sum(axis=1)))[:, None].astype(np.float32)


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample: int = 2000, landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit on ``sample`` labelled texts, chosen by a hash of their key.

    The bound keeps the driver's work fixed: each text reaches it as a bit vector of
    BUCKETS bits.  Rows without text or language are left out; with none left, the model
    knows no language.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                packed = [row.tobytes() for found in presence(part.column("_text")) for row in np.packbits(found, axis=1)]
                yield pa.record_batch([part.column("_lang"), pa.array(packed, pa.binary())], ["lang", "bits"])

    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = usable.select(F.col(key).alias("_key")).distinct().orderBy(F.xxhash64("_key"), "_key").limit(sample)
    rows = (usable.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
            .join(F.broadcast(chosen), "_key").mapInArrow(bits, "lang string, bits binary").limit(sample).collect())
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rows.sort(key=lambda row: (row["lang"], row["bits"]))
    packed = np.frombuffer(b"".join(row["bits"] for row in rows), np.uint8).reshape(len(rows), -1)
    marks = _scaled(np.unpackbits(packed[np.random.default_rng(0).permutation(len(rows))[:landmarks]], axis=1))
    values, axes = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-4 * values[-1]
    basis = marks.T @ (axes[:, kept] / np.sqrt(values[kept]))
    near = np.concatenate([_scaled(np.unpackbits(packed[i:i + BLOCK_TEXTS], axis=1)) @ basis for i in range(0, len(rows), BLOCK_TEXTS)])
    target = np.where([[row["lang"] == one for one in languages] for row in rows], 1.0, -1.0)
    beta = np.linalg.solve(near.T @ near + ridge * np.eye(near.shape[1]), near.T @ target)
    return LanguageModel(languages, (basis @ beta).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each whole text; rows stay in place.

    A null text, one without letters, and any text under a model that knows no language
    get ``und`` and 0.  Columns with the two names are replaced and all others kept, the
    text only with ``keep_text``.
    """
    docs = docs.drop("lang_pred", "score")
    names = [name for name in docs.columns if keep_text or name != text]
    sent = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: buckets by languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = sent.value
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                if languages:
                    scores = np.concatenate([found.astype(np.float32) @ weights / np.sqrt(np.maximum(1, found.sum(axis=1)))[:, None] for found in presence(texts)])
                    best, score = scores.argmax(axis=1), np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
                known = pc.fill_null(pc.match_substring_regex(texts, LETTER), False).to_numpy(zero_copy_only=False) & bool(languages)
                label = np.where(known, np.array([*languages, UNDETERMINED], object)[best], UNDETERMINED)
                yield pa.record_batch([*(part.column(name) for name in names), pa.array(label, pa.string()), np.where(known, score, 0.0)], [*names, "lang_pred", "score"])

    return docs.mapInArrow(predict, with_columns(docs, names, "lang_pred string, score double"))


def held_out(key: str | Column = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from fitting, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % folds == fold, F.lit(False))
