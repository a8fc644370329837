"""Properties: idempotent clamping and masking, geometry round trips, partition independence."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables
from veilframe.functions.geometry import box_polygon, clamp_polygon, polygon_bounds
from veilframe.operators.boxes import ingest_box_results
from veilframe.operators.pixels import fill_polygon, paint_rects
from veilframe.sources.tables import read_table

coords = st.floats(min_value=-50, max_value=150, allow_nan=False, allow_infinity=False)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(coords, coords, coords, coords), min_size=1, max_size=6))
def test_box_polygon_round_trip_and_clamp_idempotent(spark, boxes):
    rows = [(min(a, c), min(b, d), max(a, c), max(b, d)) for a, b, c, d in boxes]
    df = spark.createDataFrame(rows, "x_min double, y_min double, x_max double, y_max double")
    poly = box_polygon("x_min", "y_min", "x_max", "y_max")
    b = polygon_bounds(poly)
    once = clamp_polygon(poly, F.lit(40), F.lit(30))
    twice = clamp_polygon(once, F.lit(40), F.lit(30))
    out = df.select(*(b[k].alias(k) for k in ("x_min", "y_min", "x_max", "y_max")),
                    (once == twice).alias("same")).collect()
    assert [(r.x_min, r.y_min, r.x_max, r.y_max) for r in out] == rows
    assert all(r.same for r in out)


def test_masking_twice_changes_nothing_and_outside_is_untouched(spark):
    rng = np.random.default_rng(9)
    a = rng.integers(0, 255, (12, 16, 3), dtype=np.uint8)
    frames = spark.createDataFrame([(1, 16, 12, "BGR", bytearray(a.tobytes()))],
                                   "frame_id long, width int, height int, mode string, pixels binary")
    masks = spark.createDataFrame(
        [(1, [{"x0": 2, "y0": 3, "x1": 6, "y1": 5}], [[{"x": 10, "y": 1}, {"x": 15, "y": 4}, {"x": 11, "y": 9}]], 0)],
        "frame_id long, rects array<struct<x0:long,y0:long,x1:long,y1:long>>, "
        "polygons array<array<struct<x:long,y:long>>>, fill int")
    once = paint_rects(frames, masks).first()
    again = paint_rects(spark.createDataFrame([(1, 16, 12, "BGR", once.pixels)], frames.schema), masks).first()
    assert bytes(again.pixels) == bytes(once.pixels) and again.masked_positions == once.masked_positions
    painted = np.frombuffer(once.pixels, np.uint8).reshape(12, 16, 3)
    mask = np.zeros((12, 16), bool)
    mask[3:6, 2:7] = True
    fill_polygon(mask, [{"x": 10, "y": 1}, {"x": 15, "y": 4}, {"x": 11, "y": 9}])
    assert (painted[~mask] == a[~mask]).all() and (painted[mask] == 0).all()
    assert once.masked_positions == int(mask.sum())


def test_results_do_not_depend_on_partitioning(spark):
    boxes = read_table(spark, tables("sf0.01"), "box_detections")
    one = ingest_box_results(boxes.coalesce(1)).regions
    many = ingest_box_results(boxes.repartition(7, "model_size")).regions
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
