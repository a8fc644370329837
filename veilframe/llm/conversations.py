"""Repair the turn structure of conversations with the fewest, cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Each turn becomes one character of a short text, and a search in both
directions over the lattice of turns read and roles written finds the cheapest edits.  Long
conversations are cut into blocks, searched in different tasks for each pair of states at
their ends, and joined from the results; turns themselves are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.storage import stored

#: Costs of edits; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns searched at once; longer conversations are cut.
BLOCK_TURNS = 512

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The roles that may follow what was written last.
_NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role that a changed or new turn gets.
_WANTED = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_COMPLETE = (NOTHING, ASSISTANT)
_NAMES = {"u": "user", "a": "assistant"}
#: A turn that has to go: it is blank or repeats an earlier one.
_GONE = "-"

#: Stands for a missing conversation id, so that such turns form one conversation.
_NO_ID = -(1 << 63)
_SPACE = r"\x20\x09-\x0D"

Path = tuple[int, str]


def _edits(turn: str) -> Iterator[tuple[str, int, int, int]]:
    """Edits of one turn: initial, cost, and the states before and after."""
    for state in _NEXT:
        yield "D", DELETE, state, state
        if turn != _GONE:
            extra = TRUNCATED if turn.isupper() else 0
            if turn.lower() in _NEXT[state]:
                yield "K", extra, state, _NEXT[state][turn.lower()]
            yield "R", REROLE + extra, state, _NEXT[state][_WANTED[state]]


_INSERTIONS = [("I", INSERT, state, _NEXT[state][wanted]) for state, wanted in _WANTED.items()]
#: For each direction, turn and state, the edits that lead on: initial, cost, new state.
_STEPS = [{(turn, state): [(e[0], e[1], e[3 - back]) for e in _edits(turn) if e[2 + back] == state]
           for turn in "suaoSUAO" + _GONE for state in _NEXT} for back in (0, 1)]
_INSERTS = [{state: [(e[0], e[1], e[3 - back]) for e in _INSERTIONS if e[2 + back] == state] for state in _NEXT} for back in (0, 1)]


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, before: int = NOTHING, after: tuple[int, ...] = _COMPLETE) -> Path | None:
    """Cost and initials of the cheapest edits between two states; of equal ones, the least initials.

    ``turns`` has a character for each turn: the role's initial (``s``, ``u``, ``a``, else
    ``o``), a capital if the text is truncated, or ``-`` if the turn has to be deleted.
    Searches from both ends settle nodes by rising cost.  All crossings of equal cost are
    finished before the least text is taken.
    """
    n = len(turns)
    best: Path | None = (0, "") if not n and before in after else None
    # Entries: cost, turns read, initials, state.  Only keeping a turn is free, so nodes of equal cost settle in the order of turns.
    heaps: list[list[tuple[int, int, str, int]]] = [[(0, 0, "", before)], [(0, 0, "", state) for state in after]]
    settled: list[dict[tuple[int, int], Path]] = [{}, {}]
    while any(heaps):
        tops = [heap[0][0] if heap else inf for heap in heaps]
        if best and sum(tops) > best[0]:
            break
        back = int(tops[1] < tops[0])
        cost, read, initials, state = heappop(heaps[back])
        at = n - read if back else read
        if (at, state) in settled[back]:
            continue
        settled[back][at, state] = cost, initials
        steps = [(0, step) for step in _INSERTS[back][state]]
        if read < n:
            steps += [(1, step) for step in _STEPS[back][turns[at - back], state]]
        for turn, (initial, price, other) in steps:
            text = initial + initials if back else initials + initial
            node = (at - turn if back else at + turn), other
            met = settled[1 - back].get(node)
            if met:
                crossing = cost + price + met[0], met[1] + text if back else text + met[1]
                best = min(best, crossing) if best else crossing
            if node not in settled[back]:
                heappush(heaps[back], (cost + price, read + turn, text, other))
    return best


Paths = dict[tuple[int, int], Path]


def block_paths(turns: str) -> Paths:
    """The cheapest edits of a block of turns for all states at its ends."""
    found = {(x, y): cheapest_edits(turns, x, (y,)) for x in _NEXT for y in _NEXT}
    return {ends: path for ends, path in found.items() if path}


def joined(one: Paths, other: Paths) -> Paths:
    """The cheapest edits of two neighbouring blocks."""
    out: Paths = {}
    for (x, middle), (cost, initials) in one.items():
        for (same, y), (more, rest) in other.items():
            if same == middle and ((x, y) not in out or cost + more <= out[x, y][0]):
                path = cost + more, initials + rest
                out[x, y] = min(out.get((x, y), path), path)
    return out


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and what puts them in order."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv"), F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn")).alias("at"),
        role.alias("role"), F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))


_ORDER = ["conv", "at", "role", "head", "digest"]


def _search_blocks(size: int):
    """Cut the turns of each conversation into blocks and search these; rows come in order."""
    names = ["conv", "place", "roles", "paths"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        place = TaskContext.get().partitionId() << 32

        def result(conv: int, roles: str, turns: str, whole: bool) -> pa.RecordBatch:
            nonlocal place
            place += 1
            paths = {(NOTHING, NOTHING): cheapest_edits(turns)} if whole else block_paths(turns)
            listed = [{"before": x, "after": y, "cost": cost, "initials": text} for (x, y), (cost, text) in paths.items()]
            return pa.record_batch([pa.array([conv]), pa.array([place]), pa.array([roles]), pa.array([listed], _PATHS)], names)

        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("conv", "roles", "turns"))))
        # The first and the last conversation of a task may go on in other tasks.
        waiting, whole = None, False
        for conv, own in groupby(rows, itemgetter(0)):
            if waiting:
                yield result(*waiting, whole)
                whole = True
            roles, turns = "", ""
            for _, more_roles, more_turns in own:
                roles, turns = roles + more_roles, turns + more_turns
                while len(turns) > size:
                    yield result(conv, roles[:size], turns[:size], False)
                    roles, turns, whole = roles[size:], turns[size:], False
            waiting = conv, roles, turns
        if waiting:
            yield result(*waiting, False)

    return search


_PATHS = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("initials", pa.string())]))
_LEGAL = {"su", "ua", "au"}


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each conversation's blocks, which come in order, in pairs of about equal length."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("conv", "roles", "paths"))))
    for conv, own in groupby(rows, itemgetter(0)):
        pile: list[tuple[int, Paths]] = []
        illegal, last = 0, ""
        for _, roles, listed in own:
            illegal += sum(pair not in _LEGAL for pair in map("".join, zip(last + roles, (last + roles)[1:])))
            last = roles[-1:]
            pile.append((1, {(p["before"], p["after"]): (p["cost"], p["initials"]) for p in listed}))
            while len(pile) > 1 and pile[-1][0] == pile[-2][0]:
                (size, later), (_, earlier) = pile.pop(), pile.pop()
                pile.append((2 * size, joined(earlier, later)))
        _, paths = pile.pop()
        while pile:
            paths = joined(pile.pop()[1], paths)
        cost, initials = min(paths[NOTHING, state] for state in _COMPLETE if (NOTHING, state) in paths)
        yield pa.record_batch([pa.array([conv]), pa.array([illegal]), pa.array([cost]), pa.array([initials])], ["conv", "illegal", "cost", "audit"])


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by number, nulls first; of equal numbers, by role and text.  Null roles
    and texts count as one space, and turns without ``conv_id`` form one conversation.  Only
    a turn's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no closing mark at the end).  Also returned: ``gaps`` in the numbers;
    ``illegal``, neighbours whose roles may not follow each other; ``cost``; and ``audit``,
    the edits' initials: Keep, Rerole, Delete, Insert.  An empty table has no conversations.
    """
    rows = _turns(turns)
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    # Equal turns are counted first, so many copies of one are a single row.
    counted = stored(rows.groupBy(*_ORDER, F.col("text").rlike(f"[^{_SPACE}]").alias("filled"), F.col("text").rlike(rf"[.!?][{_SPACE}]*\z").alias("ended"))
                     .agg(F.count("*").alias("n")), "turns")
    firsts = counted.groupBy("conv", "role", "digest").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    again = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    stays = F.col("filled") & ~again
    symbol = F.when(~stays, _GONE).when(F.col("ended"), role).otherwise(F.upper(role))
    copies = F.col("n").cast("int")
    marked = stored(counted.join(firsts, ["conv", "role", "digest"], "left").select(
        *_ORDER, "n", F.repeat(role, copies).alias("roles"), F.concat(symbol, F.repeat(F.lit(_GONE), copies - 1)).alias("turns"),
        F.when(~F.col("filled"), F.col("n")).otherwise(0).alias("blank"), F.when(F.col("filled"), F.col("n") - stays.cast("long")).otherwise(0).alias("duplicate"),
        (stays & ~F.col("ended")).cast("long").alias("truncated")), "marked-turns")
    number = F.col("at.turn")
    faults = marked.groupBy("conv").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
    blocks = marked.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).select("conv", "roles", "turns").mapInArrow(
        _search_blocks(BLOCK_TURNS), "conv long, place long, roles string, paths array<struct<before int, after int, cost long, initials string>>")
    repairs = blocks.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(_join_blocks, "conv long, illegal long, cost long, audit string")
    return faults.join(repairs, "conv").select(F.expr(f"nullif(conv, {_NO_ID + 1} - 1)").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(rows: Iterator[tuple[str | None, str | None, int | None]], audit: str) -> Iterator[tuple[str, int | None, str, str]]:
    """Apply edits to a conversation's turns: initial, number, role and text of each turn that is left."""
    state = NOTHING
    for initial in audit:
        role, text, number = (None, "", None) if initial == "I" else next(rows)
        if initial == "D":
            continue
        if initial != "K":
            role = _NAMES[_WANTED[state]]
        state = _NEXT[state][role[:1]]
        yield initial, number, role, text


def repaired_turns(turns: DataFrame, repairs: DataFrame, digest: bool = False) -> DataFrame:
    """Apply the result of ``find_repairs`` to the same turns.

    One row for each turn of the repaired conversations: ``conv_id``, ``position`` from 0,
    ``turn`` (its old number; null if new), ``role``, ``text`` and ``edit``.  With
    ``digest``, one row for each conversation instead, with ``repaired_sha256`` of its
    ``role:text`` entries joined by newlines.  Such a digest takes all turns in order, so a
    task reads a whole conversation, but holds one batch of its turns at a time.
    """
    audits = repairs.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv"), "audit")
    rows = _turns(turns).unionByName(audits, allowMissingColumns=True)
    # Rows with an edit list have no place in their conversation, and so come first.
    ordered = rows.repartition("conv").sortWithinPartitions(*_ORDER).select("conv", "role", "text", F.col("at.turn").alias("turn"), "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("conv", "role", "text", "turn", "audit"))))
        done: list[tuple] = []
        held = 0
        for conv, own in groupby(rows, itemgetter(0)):
            audit = next(own)[4]
            left = _repaired((row[1:4] for row in own), audit)
            if digest:
                sha = hashlib.sha256()
                for position, (_, _, role, text) in enumerate(left):
                    sha.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                done.append((conv, sha.hexdigest()))
            else:
                for position, (initial, number, role, text) in enumerate(left):
                    done.append((conv, position, number, role, text, initial))
                    held += len(text)
                    if held > 1_000_000:
                        yield batch_of(done)
                        done, held = [], 0
            if len(done) >= 10_000:
                yield batch_of(done)
                done, held = [], 0
        yield batch_of(done)

    fields = [("conv", pa.int64()), ("repaired_sha256", pa.string())] if digest else [
        ("conv", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[i] for row in done], kind) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])

    schema = "conv long, repaired_sha256 string" if digest else "conv long, position long, turn long, role string, text string, edit string"
    out = ordered.mapInArrow(apply, schema)
    return out.select(F.expr(f"nullif(conv, {_NO_ID + 1} - 1)").alias("conv_id"), *out.columns[1:])
