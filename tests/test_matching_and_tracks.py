"""IoU matching, track linking and estimates checked against brute force on real tables."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables
from veilframe import jobs
from veilframe.operators.boxes import text_regions
from veilframe.operators.spatial import iou_matches
from veilframe.operators.tracks import connected_components
from veilframe.sources.tables import read_table


def _iou(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return 0.0 if union == 0 else inter / union


def test_iou_matches_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        k = int(rng.integers(0, 4))
        x0, y0 = (float(v) for v in rng.uniform(-20, 200, 2))
        w, h = (float(v) for v in rng.choice([0.0, 0.5, 3.0, 20.0, 90.0, 300.0], 2) * rng.uniform(0.8, 1.2, 2))
        rows.append((i, k, x0, y0, x0 + w, y0 + h))
    rows += [(1000, 0, 5.0, 5.0, 5.0, 5.0), (1001, 0, 5.0, 5.0, 5.0, 5.0)]   # identical zero-area boxes
    df = spark.createDataFrame(rows, "id long, k int, x_min double, y_min double, x_max double, y_max double")
    got = {(r.a_id, r.b_id) for r in iou_matches(df, df, ["k"], 0.5).collect()}
    want = {(a[0], b[0]) for a, b in itertools.product(rows, rows)
            if a[1] == b[1] and _iou(a[2:], b[2:]) >= 0.5}
    assert got == want


def test_connected_components_equal_union_find(spark):
    rng = np.random.default_rng(11)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (260, 2))]
    edges += [(i, i + 1) for i in range(400, 520)]                    # one long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.vertex: r.root for r in connected_components(df).collect()}
    members = {}
    for v in {x for e in edges for x in e if e[0] != e[1]}:
        members.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in members.values() for v in vs if len(vs) > 1}
    assert {v: r for v, r in got.items()} == {v: r for v, r in want.items() if v != r}


def test_track_heads_equal_brute_force(spark):
    root = tables("sf0.01")
    regions = text_regions(read_table(spark, root, "box_detections"), "medium") \
        .where(F.col("frame_index").isNotNull()).collect()
    got = {(r.result_id, r.detection_index): (r.track_result_id, r.track_detection_index)
           for r in jobs.text_track_linking(spark, root).collect()}
    node = {(r.result_id, r.detection_index): r for r in regions}
    key = {k: (r.frame_index, r.result_id, r.detection_index) for k, r in node.items()}
    by_frame = {}
    for k, r in node.items():
        by_frame.setdefault((r.image_path, r.frame_index), []).append(k)
    parent = {k: k for k in node}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (path, fi), ks in by_frame.items():
        for a in ks:
            for b in by_frame.get((path, fi + 1), []):
                ra, rb = node[a], node[b]
                if _iou((ra.x_min, ra.y_min, ra.x_max, ra.y_max), (rb.x_min, rb.y_min, rb.x_max, rb.y_max)) >= 0.5:
                    x, y = find(a), find(b)
                    if x != y:
                        lo, hi = sorted((x, y), key=lambda k: key[k])
                        parent[hi] = lo
    want = {k: find(k) for k in node}
    assert got == want


def test_quantiles_within_rank_error(spark):
    root = tables("sf0.01")
    regions = text_regions(read_table(spark, root, "box_detections"), None).collect()
    for row in jobs.confidence_quantiles(spark, root).collect():
        values = sorted(r.confidence for r in regions if r.model_size == row.model_size)
        n = len(values)
        assert row.boxes == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_text_frames_within_three_percent(spark):
    import duckdb
    from tests.compare import duckdb_rows
    from veilframe.operators.boxes import BOX_CTES
    root = tables("sf0.01")
    sql = f"""WITH {BOX_CTES}
    SELECT CASE WHEN strpos(image_path, 'footage/') > 0 THEN split_part(substr(image_path,
             strpos(image_path, 'footage/') + 8), '/', 1) END AS site, count(DISTINCT (image_path, frame_index)) AS n
    FROM box_regions WHERE frame_index IS NOT NULL GROUP BY 1"""
    _, rows = duckdb_rows(root, sql)
    exact = dict(rows)
    got = {r.site: r.text_frames for r in jobs.distinct_text_frames_per_site(spark, root).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert abs(got[site] - n) <= 0.03 * n
    assert duckdb is not None


def test_classifier_accuracy_and_order_independence(spark):
    root = tables("sf0.01")
    ann = read_table(spark, root, "annotated_regions")
    scored = {r.annotation_id: r.p_sensitive for r in jobs.sensitive_region_classifier(spark, root).collect()}
    labels = {r.annotation_id: r.is_sensitive for r in ann.where(F.col("annotation_id") % 5 == 0).collect()}
    assert set(scored) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    agree = sum((scored[k] >= 0.5) == labels[k] for k in labels)
    assert agree >= 0.85 * len(labels)
    from veilframe.operators.learn import sensitive_region_classifier
    shuffled = ann.orderBy(F.rand(5)).repartition(3)
    again = {r.annotation_id: r.p_sensitive for r in sensitive_region_classifier(shuffled).collect()}
    assert again == scored
