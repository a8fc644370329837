"""Daily merges are idempotent and streams survive a restart without loss or repeats."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.conftest import tables
from veilframe.functions.times import utc_day
from veilframe.operators.boxes import ingest_box_results
from veilframe.plans import incremental
from veilframe.sinks.snapshots import SnapshotTable
from veilframe.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merging_a_day_twice_changes_nothing(spark, scratch):
    boxes = read_table(spark, tables("sf0.01"), "box_detections")
    days = incremental.batch_days(boxes, "received_at")
    table = SnapshotTable(spark, f"{scratch}/regions")
    for day in days[:2]:
        incremental.merge_frame_regions(table, boxes.where(utc_day("received_at") == F.lit(day)))
    once = _rows(table.read("regions"))
    incremental.merge_frame_regions(table, boxes.where(utc_day("received_at") == F.lit(days[1])))
    assert _rows(table.read("regions")) == once


def test_merges_write_only_their_batch(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table")

    def batch(keys: int, version: int, value: str, kept: str = "true"):
        return spark.range(keys).selectExpr("id as key", f"{version} as version", f"filter(array(named_struct('id', id, 'value', '{value}')), r -> {kept}) as rows")

    table.upsert("values", batch(1000, 1, "old"))
    before = table.parts("values")
    table.upsert("values", batch(2, 2, "new", "id > 0"))  # key 0 is left without rows
    table.upsert("values", batch(3, 0, "late"))
    parts = table.parts("values")
    assert parts[:1] == before and [spark.read.parquet(f"{table.base}/{part}").count() for part in parts] == [1000, 2, 3]
    assert {r.id: r.value for r in table.read("values").collect()} == {1: "new"} | {i: "old" for i in range(2, 1000)}
    table.upsert("values", batch(5000, 3, "last"))
    assert len(table.parts("values")) == 1 and table.read("values").where("value = 'last'").count() == 5000


def test_video_counts_rerun_is_harmless(spark, scratch):
    root = tables("sf0.01")
    frames, boxes = read_table(spark, root, "frame_images"), read_table(spark, root, "box_detections")
    first = _rows(incremental.incremental_video_counts(spark, frames, boxes, f"{scratch}/a"))
    doubled = frames.unionByName(frames)
    assert _rows(incremental.incremental_video_counts(spark, doubled, boxes, f"{scratch}/b")) == first


def _land(src: str, landing: str, parts: list[tuple[int, int]]):
    table = pq.read_table(src)
    os.makedirs(landing, exist_ok=True)
    for k, (lo, hi) in enumerate(parts):
        path = os.path.join(landing, f"chunk-{k:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(lo, hi - lo), path)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
