"""Texts linked by similar shingle sets, found by an exact join of parity sketches.

A parity sketch has a bit for each possible shingle code, set if an odd number of the
text's distinct shingles have that code.  The bits in which two sketches differ are at most
the shingles that only one of the texts has.  Sketches are cut into parts, and a part is
known by the XOR of its set bits' codes.  Linked sets of one size band differ in few
shingles, hence in few parts, and must agree on the others; so no link is missed, and what
shares a part is confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.components import connected_components
from veilframe.llm.near_duplicates import shingles
from veilframe.llm.storage import stored
from veilframe.llm.words import mix, slices

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
#: Each size band ends where sets are this much larger than at its start.
BAND_GROWTH = 1.4
#: Parts beyond those that linked sets can differ in; a text then leaves its emptiest parts out.
SPARE_PARTS = 0.25


class SizeBands:
    """For sets of every size: how many sketch parts there are, and how many can differ."""

    def __init__(self, percent: int, largest: int):
        starts = [1]
        while starts[-1] <= largest:
            starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
        self.percent, self.starts = percent, np.array(starts)
        # The smaller of two linked sets is in the band; the larger may be beyond its end.
        smaller = self.starts[1:] - 1
        self.differing = (100 - percent) * (smaller + smaller * 100 // percent) // (100 + percent)
        self.parts = self.differing + 1 + np.ceil(SPARE_PARTS * (self.differing + 1)).astype(int)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, "right") - 1

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of set and band: a set's own band, and the one before if a smaller linked set can be there."""
        own, before = self.of(sizes), self.of(-(-sizes * self.percent // 100))
        both = np.flatnonzero(before < own)
        at, band = np.append(np.arange(len(sizes)), both), np.append(own, before[both])
        some = self.differing[band] > 0  # else only equal sets are linked, which need no sketch
        return at[some], band[some]


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and the text each is from, in order of texts."""
    found, text = shingles(texts, length)
    first = np.sort(np.unique(mix(found + mix(text.astype(np.uint64))), return_index=True)[1])
    return found[first], text[first]


def part_keys(found: np.ndarray, text: np.ndarray, sizes: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts that each text is looked up by, and the text each is from.

    Two linked sets differ in at most d of p parts.  If both keep their d + 1 first parts in
    any order of part contents, they keep an equal one; fuller parts, being rarer, come first.
    """
    member, band = bands.memberships(sizes)
    if not len(member):
        return np.empty(0, np.uint64), member
    first = np.searchsorted(text, np.arange(len(sizes) + 1))
    many = np.diff(first)[member]
    owner = np.repeat(np.arange(len(member)), many)
    code = found[np.arange(many.sum()) + np.repeat(first[member] - np.cumsum(many) + many, many)]
    parts = bands.parts[band]
    start = np.cumsum(parts) - parts
    cell = start[owner] + (mix(code + band[owner].astype(np.uint64)) % parts[owner].astype(np.uint64)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    count = np.bincount(cell, minlength=parts.sum())
    filled = np.flatnonzero(count)
    content = np.zeros(len(count), np.uint64)
    content[filled] = np.bitwise_xor.reduceat(mix(code[order]), np.cumsum(count[filled]) - count[filled])
    owner = np.repeat(np.arange(len(member)), parts)
    place = (np.arange(len(owner)) - start[owner]).astype(np.uint64)
    key = mix(content + mix(place << np.uint64(20) | band[owner].astype(np.uint64)))
    order = np.lexsort((key, -count, owner))
    kept = order[np.arange(len(order)) - start[owner] <= bands.differing[band][owner]]
    return key[kept], member[owner[kept]]


def _sketches(percent: int, length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found, text = shingle_sets(part.column("_text"), length)
                sizes = np.bincount(text, minlength=part.num_rows)
                sums = np.zeros((2, part.num_rows), np.uint64)
                for i in range(2):
                    np.add.at(sums[i], text, mix(found + np.uint64(i + 1)))
                keys, own = part_keys(found, text, sizes, SizeBands(percent, int(sizes.max(initial=1))))
                order = np.argsort(own, kind="stable")
                ends = np.searchsorted(own[order], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch(
                    [part.column("_doc"), sizes, sums[0].view(np.int64), sums[1].view(np.int64), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))],
                    ["doc", "n_shingles", "set_a", "set_b", "parts"])

    return sketch


def _pairs_of_sets(part: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """For the pairs of a batch: the pairs, sizes of both sets, and the shingles that only one has with their pair."""
    for half in slices(part, "text_a"):
        for few in slices(half, "text_b"):
            (one, own), (other, others) = (shingle_sets(few.column(f"text_{side}"), length) for side in "ab")
            found, pair = np.append(one, other), np.append(own, others)
            _, at, times = np.unique(mix(found + mix(pair.astype(np.uint64))), return_index=True, return_counts=True)
            single = at[times == 1]
            yield few, np.bincount(own, minlength=few.num_rows), np.bincount(others, minlength=few.num_rows), found[single], pair[single]


def _confirm(percent: int, length: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few, a, b, _, pair in _pairs_of_sets(batch, length):
                differing = np.bincount(pair, minlength=few.num_rows)
                yield few.select(["a", "b"]).filter(pa.array((100 + percent) * differing <= (100 - percent) * (a + b)))

    return confirm


def _changes(percent: int, length: int):
    """Shingles in which a text (a) and its hub (b) differ, with the text's excess and the hub's slack.

    Let X and Y be what x and y differ in from their hub.  They are linked if |X| + |Y| - 2 |X & Y|
    is at most (100 - percent) / (100 + percent) * (|x| + |y|), that is, if they share
    (excess(x) + excess(y)) / (2 * (100 + percent)) changes or more, with excess(x) =
    (100 + percent) * |X| - (100 - percent) * |x|.  A text whose excess is above ``slack``,
    (100 - percent) * |hub|, isn't linked to the hub.
    """

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few, a, b, found, pair in _pairs_of_sets(batch, length):
                excess = (100 + percent) * np.bincount(pair, minlength=few.num_rows) - (100 - percent) * a
                rows = pa.array(pair)
                yield pa.record_batch([*(few.column(name).take(rows) for name in ("b", "a", "group")), found.view(np.int64), excess[pair], ((100 - percent) * b)[pair]],
                                      ["hub", "doc", "group", "change", "excess", "slack"])

    return changes


def linked_sets(docs: DataFrame, percent: int = SIMILAR_PERCENT, length: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose sets of ``length``-word shingles have a Jaccard similarity of ``percent`` or more.

    Columns: ``doc_id``, ``n_shingles`` (size of the set of lower-cased shingles; a shorter
    text is one shingle as a whole) and ``component_id``, the smallest key reachable by links.
    The join is exact.  A text that is null or has no words has an empty set and stays alone,
    as does a row without key.  Keys should be unique: of several texts with one key only
    one is compared, so links of the others can be lost.  Other columns are ignored.
    """
    if not 50 <= percent < 100:
        raise ValueError(f"percent must be from 50 to 99, not {percent}")
    texts = docs.select(F.col(key).cast("long").alias("_doc"), F.col(text).alias("_text"))
    sketched = stored(texts.mapInArrow(_sketches(percent, length), "doc long, n_shingles long, set_a long, set_b long, parts array<long>"), "parity-sketches")
    filled = sketched.where("n_shingles > 0 and doc is not null")
    # Equal sets are one node, named by the smallest key.
    nodes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc").alias("node")), "equal-sets")
    copies = filled.select("doc", "set_a", "set_b").join(nodes, ["set_a", "set_b"]).where("doc > node").select("doc").distinct()
    # All members of a part are compared with its smallest one, the hub, not with each other.  Parts
    # are dealt once, and copies, which have the parts of their node, are left out among those that share one.
    smaller = Window.partitionBy("part").orderBy("doc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = filled.select("doc", F.explode("parts").alias("part")).withColumn("hub", F.min("doc").over(smaller)).where("doc <> hub")
    members = stored(placed.join(copies, "doc", "left_anti").select("part", F.col("doc").alias("a"), F.col("hub").alias("b")), "members")
    pairs = stored(members.groupBy("a", "b").agg(F.count("*").alias("n")), "set-pairs")
    needed = stored(pairs.select(F.col("a").alias("_doc")).union(pairs.select("b")).distinct(), "compared-ids")
    candidates = stored(texts.join(needed, "_doc", "left_semi").dropDuplicates(["_doc"]), "compared-texts")

    def with_texts(some: DataFrame) -> DataFrame:
        for side in "ab":
            some = some.join(candidates.select(F.col("_doc").alias(side), F.col("_text").alias(f"text_{side}")), side)
        return some

    def confirmed(some: DataFrame) -> DataFrame:
        return stored(with_texts(some.select("a", "b")).mapInArrow(_confirm(percent, length), "a long, b long"), "set-links")

    def grouped(some: DataFrame, groups: DataFrame) -> DataFrame:
        for side in "ab":
            some = some.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"_{side}")), side, "left").withColumn(f"group_{side}", F.coalesce(f"_{side}", side)).drop(f"_{side}")
        return some

    # First each text with the hub that it shares most with, then what isn't joined by that.
    links = confirmed(pairs.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))
    links = links.unionByName(confirmed(grouped(pairs, connected_components(links)).where("group_a <> group_b")))
    groups = connected_components(links)
    # Linked texts share a part.  So what is left to compare are texts of different groups in one part.
    apart = grouped(members, groups).select("part", "a", "b", F.col("group_a").alias("group"))
    split = apart.groupBy("part").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("part")
    more = confirmed(_across(with_texts(apart.join(split, "part", "left_semi").select("a", "b", "group").distinct()), percent, length))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    groups = nodes.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("_component"))
    own = F.when((F.col("n_shingles") > 0) & F.col("doc").isNotNull(), F.col("_component")).otherwise(F.col("doc"))
    return sketched.join(groups, ["set_a", "set_b"], "left").select(F.col("doc").alias("doc_id"), "n_shingles", own.alias("component_id"))


def _across(members: DataFrame, percent: int, length: int) -> DataFrame:
    """Pairs of texts (a) that have a hub (b) in common, are in different groups and may still be linked.

    One of the two isn't linked to the hub, so both differ from it in some equal shingles.
    Each text is looked up by its rarest such changes: enough of them that the rest is fewer
    than a link takes.
    """
    changes = stored(members.mapInArrow(_changes(percent, length), "hub long, doc long, group long, change long, excess long, slack long"), "changes")
    # Changes count only where texts of two groups have them, one of them not linked to the hub.
    same = Window.partitionBy("hub", "change")
    over = {"n": F.count("*"), "x": F.min("group"), "y": F.max("group"), "far": F.max(F.expr("excess > slack"))}
    kept = changes.withColumns({name: value.over(same) for name, value in over.items()}).where("x <> y and far")
    ordered = stored(kept.groupBy("hub", "doc", "group", "excess", "slack").agg(F.array_sort(F.collect_list(F.struct("n", "change"))).alias("c")), "common-changes")
    share = lambda one, other: F.greatest(F.lit(1), F.ceil((one + other) / (2 * (100 + percent))))
    ranked = ordered.select("hub", "doc", "group", "excess", "slack", F.size("c").alias("size"), F.posexplode("c").alias("at", "c"))
    ranked = ranked.select("hub", F.col("c.change").alias("change"), F.struct("doc", "group", "excess", "slack", (F.col("size") - F.col("at")).alias("left")).alias("x"))
    far = ranked.where("x.excess > x.slack")
    # At the rarest change that two linked texts share, both have enough left for all they share.
    probes = ranked.where(F.col("x.left") >= share(F.col("x.excess"), F.col("x.slack") + 1)).withColumnRenamed("x", "y")
    return (far.join(probes, ["hub", "change"])
            .where((F.col("x.group") != F.col("y.group")) & (F.least("x.left", "y.left") >= share(F.col("x.excess"), F.col("y.excess"))))
            .select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct())
