"""Conversation repair against a plain search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from veilframe.llm import conversations
from veilframe.llm.conversations import cheapest_edits, find_repairs, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns):
    """Least (cost, initials) by trying every edit at every turn, with up to two insertions in a row."""
    @lru_cache(maxsize=None)
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            found += [(5 + c, "I" + t) for role in "ua" if role in FOLLOWS[last] for c, t in [rest(i, role, inserted + 1)]]
        if i < len(turns):
            found += [(2 + c, "D" + t) for c, t in [rest(i + 1, last, 0)]]
            if turns[i] != "-":
                extra = 5 * turns[i].isupper()
                for role in FOLLOWS[last]:
                    if role == turns[i].lower():
                        found += [(extra + c, "K" + t) for c, t in [rest(i + 1, role, 0)]]
                    elif role != "s":
                        found += [(1 + extra + c, "R" + t) for c, t in [rest(i + 1, role, 0)]]
        return min(found, default=(10 ** 9, ""))

    return rest(0, "", 0)


def test_cheapest_edits():
    pick = random.Random(2)
    for size in [0, 1, 2, 3, 5, 8, 30] * 60:
        turns = "".join(pick.choice("ssuuuuaaaaoSUA-") for _ in range(size))
        assert cheapest_edits(turns) == plain_edits(turns), turns


def expected(rows):
    groups = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, turns in groups.items():
        turns.sort()
        seen, marks, count = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, text in turns:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else None if text.rstrip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            if fault:
                count[fault] += 1
            marks += initial if fault is None else initial.upper() if fault == "truncated" else "-"
        roles = [role[:1] for _, _, role, _ in turns]
        numbers = {turn for known, turn, _, _ in turns if known}
        cost, audit = plain_edits(marks)
        left, state, source = [], "", iter(turns)
        for edit in audit:
            _, _, role, text = ("", "", "", "") if edit == "I" else next(source)
            if edit != "D":
                role = role if edit == "K" else "assistant" if state == "u" else "user"
                state = role[:1]
                left.append(f"{role}:{text}")
        out.append((conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *count.values(), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                    cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_turns():
    pick = random.Random(6)
    texts = ["Hello.", "Go on!", "cut off", "", None, " \n", "Why? ", "Ünïcode…", "It ends so.\n"]
    rows = [(conv, pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), pick.choice(texts) if pick.random() < .3 else f"Turn {pick.random()}.")
            for conv in [*range(40), None] for _ in range(pick.randint(1, 9))]
    long = [(99, i, pick.choice(["user", "assistant"]), f"Long {i // 2 if i % 7 == 0 else i}" + "." * (i % 11 > 0)) for i in range(150)]
    return rows + rows[::9] + long


@pytest.mark.parametrize("block", [512, 7])
def test_repairs(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, "other") for row in rows], "conv_id long, turn long, role string, text string, n string").repartition(3)
    repairs = find_repairs(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_turns(turns, repairs, digest=True).collect()}
    assert sorted(((*r, digests[r.conv_id]) for r in repairs.collect()), key=repr) == expected(rows)
    entries = {}
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: r.position):
        entries.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {conv: hashlib.sha256("\n".join(entries.get(conv, [])).encode()).hexdigest() for conv in digests} == digests


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert find_repairs(none).collect() == [] and repaired_turns(none, find_repairs(none), digest=True).collect() == []
