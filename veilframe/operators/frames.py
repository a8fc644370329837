"""Frame tables without pixels: distinct frames, frame keys and per-frame region counts.

A frame is keyed by ``(image_path, frame_index)`` and ``frame_index`` is null for still
images.  Joins that must treat null as equal use :func:`with_frame_key`, which adds plain
non-null key columns (``fk_index``, ``fk_still``), so the join stays a hash-partitioned
equi-join and the hot continuous feed spreads over its frame indexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_KEY = ["image_path", "fk_index", "fk_still"]


def with_frame_key(df: DataFrame) -> DataFrame:
    """Adds non-null join keys that make null frame indexes equal to each other."""
    return (df.withColumn("fk_index", F.coalesce(F.col("frame_index"), F.lit(0).cast("long")))
              .withColumn("fk_still", F.col("frame_index").isNull()))


def video_frames(frame_images: DataFrame, by: str = "frame_index") -> DataFrame:
    """Distinct decoded video frames: video_id, image_path, frame_index.

    ``by`` names the column whose non-null value marks a video frame.  Only narrow
    columns are read, so pixels never leave the scan.
    """
    return (frame_images.where(F.col(by).isNotNull())
            .select("video_id", "image_path", "frame_index")
            .dropDuplicates(["video_id", "image_path", "frame_index"]))


def decoded_frame_sizes(frame_images: DataFrame, video_only: bool = False) -> DataFrame:
    """One row per frame_id (copies dropped) with its decoded size, without pixels."""
    df = frame_images
    if video_only:
        df = df.where(F.col("frame_index").isNotNull())
    return (df.select("frame_id", "video_id", "image_path", "frame_index", "width", "height")
            .dropDuplicates(["frame_id"]))


def region_counts_per_frame(regions: DataFrame) -> DataFrame:
    """Text regions per (image_path, frame_index), with map-side partial counts."""
    return regions.groupBy("image_path", "frame_index").agg(F.count(F.lit(1)).alias("regions"))


def site_of(path: str) -> F.Column:
    """The path segment after the first ``footage/``; null when the path has none."""
    rest = F.expr(f"substr(`{path}`, instr(`{path}`, 'footage/') + 8)")
    return F.when(F.instr(F.col(path), "footage/") > 0, F.substring_index(rest, "/", 1))
