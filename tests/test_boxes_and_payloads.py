"""Box-result and polygon-payload ingestion on small hand-built results."""

from __future__ import annotations

import math

import pytest
from veilframe.operators.boxes import box_regions, check_box_results, ingest_box_results

BOX_SCHEMA = ("result_id long, image_path string, frame_index long, model_size string, "
              "xyxy array<array<double>>, confidence array<double>, class_id array<int>")
PAYLOAD_SCHEMA = ("payload_id long, image_path string, frame_index long, result_index int, "
                  "model_name string, payload string")


def _floats(xyxy):
    return None if xyxy is None else [None if b is None else [float(v) for v in b] for b in xyxy]


def boxes_df(spark, rows):
    full = [(i, "sample.png", None, "medium", _floats(r[0]), r[1], r[2]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, BOX_SCHEMA)


def check_of(spark, rows, text_class_id=0):
    return [r["check"] for r in check_box_results(boxes_df(spark, rows), text_class_id)
            .orderBy("result_id").collect()]


def test_box_becomes_rectangle_polygon(spark):
    regions = ingest_box_results(boxes_df(spark, [([[10.0, 20.0, 30.0, 40.0]], [0.87], [0])])).regions.collect()
    assert len(regions) == 1
    r = regions[0]
    assert [(p.x, p.y) for p in r.polygon] == [(10, 20), (30, 20), (30, 40), (10, 40)]
    assert (r.x_min, r.y_min, r.x_max, r.y_max) == (10, 20, 30, 40)
    assert r.detector == "rfdetr_text_baseline" and r.source == "rfdetr-medium"
    assert r.confidence == 0.87 and r.image_path == "sample.png"


def test_class_filter_and_none_keeps_all(spark):
    rows = [([[0.0, 0, 10, 10], [20.0, 20, 30, 30]], [0.9, 0.8], [0, 3])]
    assert len(box_regions(check_box_results(boxes_df(spark, rows)), 0).collect()) == 1
    assert len(box_regions(check_box_results(boxes_df(spark, rows), None), None).collect()) == 2


def test_box_checks_in_order(spark):
    nan = float("nan")
    rows = [
        ([[0.0, 0, 1, 1]], [], [0]),                      # lengths differ
        ([[10.0, 0, 1, 1]], [0.9], [0]),                  # inverted
        (None, [0.9], [0]),                               # null field
        ([[0.0, 0, 1]], [0.9], [0]),                      # 3 numbers
        ([[0.0, nan, 1, 1]], [0.9], [0]),                 # NaN
        ([[9.0, 9, 1, 1], [0.0, 0, 1, 1]], [0.5, 0.6], [3, 0]),  # bad box of another class
        ([[5.0, 5, 5, 5]], [0.1], [0]),                   # zero area, low score
        ([], [], []),                                     # no boxes
    ]
    assert check_of(spark, rows) == ["length_mismatch", "inverted_box", "null_field", "bad_box",
                                     "non_finite", "valid", "valid", "valid"]


def test_detection_index_is_position_before_filter(spark):
    rows = [([[9.0, 9, 1, 1], [0.0, 0, 1, 1]], [0.5, 0.6], [3, 0])]
    regions = box_regions(check_box_results(boxes_df(spark, rows))).collect()
    assert [(r.detection_index, r.confidence) for r in regions] == [(1, 0.6)]


def test_redelivered_copies_count_once(spark):
    df = boxes_df(spark, [([[1.0, 2, 3, 4]], [0.75], [0])])
    twice = df.unionByName(df)
    assert ingest_box_results(twice).regions.count() == 1


def payloads_df(spark, payloads, image_path="sample.png"):
    rows = [(i, image_path, None, 0, "PP-OCRv5_server_det", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)
