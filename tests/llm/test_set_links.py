"""The join of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from veilframe.llm import set_links
from veilframe.llm.set_links import SizeBands, linked_sets, part_keys, shingle_sets


def expected(rows):
    """(doc_id, set size, smallest doc_id reachable) by comparing every two sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return sorted((doc, len(s), own) for (doc, _), s, own in zip(rows, sets, group))


def found(spark, rows):
    table = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, node string").repartition(4)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in linked_sets(table).collect())


def test_stored_documents(spark, small_docs):
    rows = [(r.doc_id, r.text) for r in small_docs.collect()]
    assert found(spark, rows) == expected(rows)


def test_lists_of_parts_are_not_shuffled(spark, monkeypatch):
    """Even where the list of copies is too large for a broadcast."""
    plans, stored = {}, set_links.stored

    def noted(table, purpose):
        plans[purpose] = table._jdf.queryExecution().executedPlan().toString().splitlines()
        return stored(table, purpose)

    monkeypatch.setattr(set_links, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [" ".join(f"w{i}" for i in range(n)) for n in range(30, 40)] * 2
        found(spark, list(enumerate(texts)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth = lambda line: re.search(r"[A-Za-z*]", line).start()
    at = next(i for i, line in enumerate(plans["members"]) if "Generate explode(parts" in line)
    below = list(itertools.takewhile(lambda line: depth(line) > depth(plans["members"][at]), plans["members"][at + 1:]))
    assert below and not any("Exchange" in line for line in below)


def test_short_odd_and_no_texts(spark):
    texts = [None, "", " \n", "a", "A", "a b", "a b c d", "a b c d e", "a b c d e f", "a b c d e f g", "g f e d c b a"]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in range(6, 40)] * 2
    rows = list(enumerate(texts))
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows[:3]) == expected(rows[:3])
    assert found(spark, []) == []


def test_families_whose_members_differ_from_the_first(spark):
    """Made-up copies of one text with changed words; some are linked only to copies with the same changes."""
    draw, rows = np.random.default_rng(8), []
    for family in range(40):
        shared = draw.choice(120, draw.integers(0, 6), replace=False)
        for copy in range(6):
            words = [f"w{i}" for i in range(120)]
            for at in shared:
                words[at] = f"family{family}"
            for at in draw.choice(120, draw.integers(0, 4), replace=False):
                words[at] = f"copy{family}x{copy}"
            rows.append((len(rows), " ".join(words)))
    want = expected(rows)
    assert 1 < len({own for _, _, own in want}) < len(want)
    assert found(spark, rows) == want


@pytest.mark.parametrize("size", [6, 7, 12, 13, 60, 400])
def test_linked_sets_always_keep_an_equal_part(size):
    draw, bands = np.random.default_rng(size), SizeBands(85, 10 * size)
    for _ in range(60):
        words = [f"w{draw.integers(1 << 40)}" for _ in range(size + 3)]
        most = 15 * 2 * size // 185
        other = words + [f"v{draw.integers(1 << 40)}" for _ in range(draw.integers(0, most + 1))]
        found_, text = shingle_sets(pa.array([" ".join(words), " ".join(other)]), 4)
        sizes = np.bincount(text, minlength=2)
        if 100 * sizes[0] < 85 * sizes[1] or sizes[0] == sizes[1]:
            continue
        keys, own = part_keys(found_, text, sizes, bands)
        assert set(keys[own == 0].tolist()) & set(keys[own == 1].tolist())
