"""Pixels that slanted masks leave unpainted, against a count on whole masks."""

from __future__ import annotations

import math

import numpy as np

from tests.conftest import tables
from veilframe import jobs
from veilframe.operators.pixels import fill_polygon


def test_uncovered_positions(spark):
    folder = tables("sf0.001")
    frames = {}
    for f in spark.read.parquet(f"{folder}/frame_images.parquet").select("frame_id", "image_path", "frame_index", "width", "height").distinct().collect():
        if f.width > 0 and f.height > 0:
            frames.setdefault((f.image_path, f.frame_index), []).append(f)
    want = {}
    for r in jobs.ingest_polygon_payloads(spark, folder).collect():
        points = [(p.x, p.y) for p in r.polygon]
        if all(a[0] == b[0] or a[1] == b[1] for a, b in zip(points, points[1:] + points[:1])):
            continue
        for f in frames.get((r.image_path, r.frame_index), []):
            inside = lambda x, y: (math.floor(min(max(x, 0), f.width - 1)), math.floor(min(max(y, 0), f.height - 1)))
            mask = np.zeros((f.height, f.width + 1), bool)
            fill_polygon(mask, [dict(zip("xy", inside(*p))) for p in points])
            (x0, y0), (x1, y1) = inside(r.x_min, r.y_min), inside(r.x_max, r.y_max)
            part = mask[y0:y1 + 1, x0:x1 + 1]
            want[r.payload_id, r.region_index, f.frame_id] = (part.size, int((~part).sum()))
    found = {(r.payload_id, r.region_index, r.frame_id): (r.rectangle_positions, r.uncovered_positions) for r in jobs.mask_rasterisation_audit(spark, folder).collect()}
    assert want and found == want
