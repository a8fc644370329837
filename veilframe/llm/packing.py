"""Pack token pieces into sequences of fixed capacity by linear grouping and best fit.

The plan is made from the number of pieces of each length, at most one number per length
up to the capacity, so its cost doesn't grow with the corpus.  Tasks then look up where
the n-th piece of a length goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.storage import stored
from veilframe.llm.tokens import encoder, id_checksums, with_end_id

#: Pieces longer than this part of a sequence are grouped; the others fill gaps.  Each is tried, and the
#: plan with the fewest sequences taken.  No piece is longer than the whole, which leaves plain best fit.
LARGE_PARTS = (3, 8, 1)
#: Groups of equal cardinality whose lengths are rounded up to the largest of the group.
GROUPS = 48


class Run(NamedTuple):
    """Equal places for pieces of one length: ``count`` pieces from number ``rank`` on."""

    length: int
    rank: int
    count: int
    sequence: int      # of the first piece
    per_sequence: int  # pieces side by side in one sequence
    offset: int        # of the first piece in its sequence


def fullest(sizes: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """Choose how many of each size fill a capacity best; the first size, the largest, is used."""
    # reach[i]: sums that the first i sizes can make, as the bits of one integer
    everything, reach = (1 << capacity + 1) - 1, [1 << sizes[0]]
    for i, size in enumerate(sizes):
        now = reach[-1]
        for _ in range(min(counts[i] - (i == 0), capacity // size)):
            grown = (now | now << size) & everything
            if grown == now:
                break
            now = grown
        reach.append(now)
    total, chosen = reach[-1].bit_length() - 1, defaultdict(int)
    for i in range(len(sizes) - 1, -1, -1):
        while not reach[i] >> total & 1:
            total -= sizes[i]
            chosen[i] += 1
    chosen[0] += 1
    return dict(chosen)


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place every piece, given the number of pieces of each length from 1 to the capacity.

    Never takes more sequences than placing pieces by falling length where they fit best.
    """
    return min((_grouped_plan(counts, capacity, part) for part in LARGE_PARTS), key=sequences_of)


def sequences_of(runs: list[Run]) -> int:
    """Number of sequences that a plan fills."""
    return max((run.sequence + (run.count - 1) // run.per_sequence + 1 for run in runs), default=0)


def _grouped_plan(counts: dict[int, int], capacity: int, large_part: int) -> list[Run]:
    """A plan for one bound between large and small pieces.

    Large lengths are dealt to GROUPS groups of equal cardinality and rounded up to the
    largest of their group; for these few sizes the fullest configuration is repeated as
    often as the pieces last.  Actual pieces then take the places of the rounded ones, and
    small pieces go, longest first, where they leave the least room.
    """
    runs: list[Run] = []
    used = dict.fromkeys(counts, 0)
    open_sequences: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, number
    sequences = 0
    large = sorted((n for n in counts if n * large_part > capacity), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // GROUPS))
    groups: list[list[list[int]]] = []  # of each group, lengths in descending order with what is left of them
    room = 0
    for n in large:
        left = counts[n]
        while left:
            if not room:
                groups.append([])
                room = share
            take = min(left, room)
            groups[-1].append([n, take])
            left, room = left - take, room - take
    sizes, left = [g[0][0] for g in groups], [sum(c for _, c in g) for g in groups]
    while any(left):
        live = [i for i, c in enumerate(left) if c]
        chosen = {live[i]: n for i, n in fullest([sizes[i] for i in live], [left[i] for i in live], capacity).items()}
        repeat = min(left[i] // n for i, n in chosen.items())
        for i, n in chosen.items():
            left[i] -= repeat * n
        slots = [i for i, n in chosen.items() for _ in range(n)]
        while repeat:
            # Sequences that get the same actual lengths in all places, or a single one.
            same = max(1, min([repeat, *(groups[i][0][1] // n for i, n in chosen.items())]))
            offset = 0
            for i in slots:
                n = groups[i][0][0]
                runs.append(Run(n, used[n], same, sequences, 1, offset))
                used[n] += same
                groups[i][0][1] -= same
                if not groups[i][0][1]:
                    groups[i].pop(0)
                offset += n
            open_sequences[capacity - offset].append((sequences, same))
            sequences += same
            repeat -= same
    for n in sorted((n for n in counts if n * large_part <= capacity), reverse=True):
        left = counts[n]
        while left:
            gap = min((g for g in open_sequences if g >= n), default=capacity)
            if gap == capacity and not open_sequences.get(gap):
                first, number = sequences, -(-left // (capacity // n))
                sequences += number
            else:
                first, number = open_sequences[gap].pop()
                if not open_sequences[gap]:
                    del open_sequences[gap]
            each = gap // n
            full, rest = divmod(min(left, number * each), each)
            if full:
                runs.append(Run(n, used[n], full * each, first, each, capacity - gap))
                open_sequences[gap - each * n].append((first, full))
            if rest:
                runs.append(Run(n, used[n] + full * each, rest, first + full, rest, capacity - gap))
                open_sequences[gap - rest * n].append((first + full, 1))
            if number > full + bool(rest):
                open_sequences[gap].append((first + full + bool(rest), number - full - bool(rest)))
            used[n] += full * each + rest
            left -= full * each + rest
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and cut those longer than the capacity.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, and the task (``_part``) with the piece's number among the
    task's pieces of that length (``_rank``).  ``end_id`` follows each document, so a null
    or empty text is one id long.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            tokens = with_end_id(encoder(tokenizer).encode(batch.column(1)), end_id)
            sizes = np.diff(tokens.bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            crc = id_checksums(tokens.ids, np.append(tokens.bounds[doc] + start, len(tokens.ids)))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(doc)), piece.astype(np.int32), start, length, crc, np.full(len(doc), part), rank],
                ["doc_id", "piece", "start", "length", "ids_crc32", "_part", "_rank"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, _part long, _rank long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``; an empty table stays empty."""
    pieces = stored(pieces, "packing")
    counts = pieces.groupBy("_part", "length").count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    # At most one row for each length up to the capacity.
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(plan_packing(totals, capacity)), np.int64).reshape(-1, 6)
    fields = [f for f in pieces.columns if not f.startswith("_")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            _, first, _, sequence, side, offset = runs[np.searchsorted(starts, length << 48 | rank, "right") - 1].T
            sequence, offset = sequence + (rank - first) // side, offset + (rank - first) % side * length
            yield pa.record_batch([*(batch.column(f) for f in fields), sequence, offset], [*fields, "sequence_id", "offset"])

    numbered = pieces.join(before, ["_part", "length"]).select(*fields, (F.col("_before") + F.col("_rank")).alias("_number"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name in fields)
    return numbered.mapInArrow(place, schema + ", sequence_id long, offset long")
