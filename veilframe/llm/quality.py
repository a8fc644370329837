"""Text statistics, and decision lists of quality rules learned from labelled statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.storage import with_columns
from veilframe.llm.words import Words, covered, mix, repeats, slices, span_hashes, split_words, whole_windows, window_hashes, word_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when a text has it twice.
REPEAT_WORDS = 5

_CAPITAL, _SYMBOL, _MARK = np.zeros((3, 256), bool)
_CAPITAL[0x41:0x5B] = True
_SYMBOL[list(SYMBOLS.encode())] = True
_MARK[list(b"!?;:\"()[]{}/\\=+_~^@")] = True


def _dup_lines(words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    cut = np.zeros(len(words.data) + 1, bool)
    cut[1:][words.data == 0x0A] = True
    cut[words.bounds] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    end = end - (words.data[end - 1] == 0x0A)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(words.bounds, start, "right") - 1
    keys = mix(span_hashes(words.data, start, end) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(words.counts)) - np.bincount(text[first], minlength=len(words.counts))


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    n, per_text = len(words.start), lambda marks, bounds: np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])
    change = np.bincount(words.start, minlength=len(words.data) + 1) - np.bincount(words.end, minlength=len(words.data) + 1)
    inside = np.cumsum(change[:-1]) > 0
    at = whole_windows(words, REPEAT_WORDS)
    text = words.text
    keys = mix(window_hashes(word_hashes(words), REPEAT_WORDS)[at] + text[at].astype(np.uint64)) if len(at) else np.empty(0, np.uint64)
    again = covered(at[repeats(keys)], REPEAT_WORDS, n)
    return [
        words.counts, per_text(inside & (words.data & 0xC0 != 0x80), words.bounds), per_text(_SYMBOL[words.data], words.bounds),
        _dup_lines(words), np.bincount(text[again], minlength=len(texts)),
        per_text(_CAPITAL[words.data], words.bounds), per_text(_MARK[words.data], words.bounds)]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add STATISTICS of each whole text as long columns; rows stay in place.

    ``n_words`` counts words between ASCII white space, ``word_chars`` their code points,
    ``n_symbols`` the SYMBOLS, ``n_dup_lines`` lines with a word that equal an earlier one,
    ``n_repeat_words`` words in five-word windows that the text has at least twice,
    ``n_capitals`` ASCII capitals and ``n_marks`` other ASCII marks.  A null or empty text
    has zeros.  The text column is dropped, as are columns with these names; others stay.
    """
    docs = docs.drop(*STATISTICS)
    names = [name for name in docs.columns if name != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = [pa.array(x.astype(np.int64)) for x in _statistics(part.column(text))]
                yield pa.record_batch([*(part.column(name) for name in names), *found], [*names, *STATISTICS])

    return docs.mapInArrow(count, with_columns(docs, names, ", ".join(f"{s} long" for s in STATISTICS)))


def features() -> dict[str, Column]:
    """What rules may test: statistics in proportion to the text's words or letters."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"), "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words, "marks_per_word": F.col("n_marks") / words,
        "capital_share": F.col("n_capitals") / chars, "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words}


class Test(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.threshold if self.above else table[self.feature] <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Test]


def _holds(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (test.holds(table) for test in rule), np.ones(n, bool))


def _best_test(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Test | None]:
    """The threshold with the greatest information gain for the covered bad texts."""
    before = np.log2(max(bad[inside].mean(), 1e-9))
    best: tuple[float, Test | None] = (0.0, None)
    for name, values in table.items():
        order = np.argsort(values[inside], kind="stable")
        value, hit = values[inside][order], np.cumsum(bad[inside][order])
        cut = np.flatnonzero(np.diff(value))
        for above in (False, True):
            good_hits = hit[-1] - hit[cut] if above else hit[cut]
            size = len(value) - 1 - cut if above else cut + 1
            gain = good_hits * (np.log2(np.maximum(good_hits, 1e-9) / size) - before)
            if len(gain) and gain.max() > best[0]:
                i = int(gain.argmax())
                best = float(gain[i]), Test(name, above, float((value[cut[i]] + value[cut[i] + 1]) / 2))
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, growing: np.ndarray, precision: float = 0.95, least: int = 5, tests: int = 4) -> list[Rule]:
    """Sequential covering: grow a conjunction on the ``growing`` texts, prune it on the rest.

    Each rule must hold for at least ``least`` bad texts and be right for ``precision`` of
    those it covers, in both parts; the texts it covers leave before the next one is grown.
    """
    n, rules = len(bad), []
    left = np.ones(n, bool)
    while (bad & left & growing).sum() >= least:
        rule: Rule = []
        inside = growing & left
        while len(rule) < tests and not bad[inside].all():
            _, test = _best_test(table, bad, inside)
            if test is None:
                break
            rule.append(test)
            inside &= test.holds(table)
        worth = lambda some, where: (lambda held: (2 * bad[held].sum() - held.sum()) / max(1, held.sum()))(_holds(some, table, n) & left & where)
        while len(rule) > 1 and worth(rule[:-1], ~growing) >= worth(rule, ~growing):
            rule = rule[:-1]
        held = _holds(rule, table, n) & left
        right = [bad[held & part].mean() if (held & part).any() else 0 for part in (growing, ~growing)]
        if not rule or min(right) < precision or bad[held].sum() < least:
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 20_000) -> list[Rule]:
    """Learn rules for low quality (label 0) from the statistics of ``sample`` labelled texts.

    The labelled keys, and the two thirds of them that rules grow on, are chosen by hashes, so
    the order of rows doesn't matter.  A key with several labels counts as low if one of them
    is 0.  Without labels there are no rules.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(sample))
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key").select("_label", (F.pmod(F.xxhash64("_key", F.lit("grow")), F.lit(3)) > 0).alias("_growing"), "_text")
    columns = features()
    rows = text_statistics(known, "_text").select("_label", "_growing", *(c.alias(name) for name, c in columns.items())).limit(sample).toPandas()
    return learn_rules({name: rows[name].to_numpy() for name in columns}, (rows["_label"] == 0).to_numpy(), rows["_growing"].to_numpy(bool))


def failed_rule(rules: list[Rule]) -> Column:
    """The first rule that a text's statistics meet, as text; null if none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        held = reduce(Column.__and__, (test.column() for test in rule))
        out = F.when(held, " and ".join(map(str, rule))).otherwise(out)
    return out
