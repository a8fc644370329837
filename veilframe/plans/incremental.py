"""Tables kept current by merging daily batches.

Each merge touches only the keys present in the batch, is idempotent (merging a batch
twice changes nothing) and is committed atomically.  After all batches, each
table equals the same result computed at once over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.times import utc_day
from veilframe.operators.boxes import VALID, box_region_list, check_box_results, distinct_box_results
from veilframe.operators.frames import region_counts_per_frame
from veilframe.operators.reports import latest_video_registry
from veilframe.sinks.snapshots import SnapshotTable


def batch_days(df: DataFrame, ts: str) -> list:
    """The UTC days present in ``ts``, in order (a short driver-side list of dates)."""
    return [r[0] for r in df.select(utc_day(ts).alias("d")).distinct().orderBy("d").collect()]


# --- registry -----------------------------------------------------------------------

def merge_registry(table: SnapshotTable, batch: DataFrame) -> None:
    """Upsert registrations by video_id and recompute the paths the batch touches."""
    raw_old = table.read("registrations")
    raw = batch if raw_old is None else raw_old.unionByName(batch)
    raw = raw.dropDuplicates(["video_id"])
    touched = batch.select("path").distinct()
    recomputed = latest_video_registry(raw.join(touched, "path", "left_semi"))
    current = table.read("registry")
    kept = None if current is None else current.join(touched, "path", "left_anti")
    registry = recomputed if kept is None else kept.unionByName(recomputed)
    table.commit({"registrations": raw, "registry": registry})


def latest_video_registry_merged(spark: SparkSession, video_sources: DataFrame, base: str) -> DataFrame:
    """Build the registry by merging registrations day by day."""
    table = SnapshotTable(spark, base)
    for day in batch_days(video_sources, "registered_at"):
        merge_registry(table, video_sources.where(utc_day("registered_at") == F.lit(day)))
    return table.read("registry")


# --- per-frame regions --------------------------------------------------------------

MERGE_COLUMNS = ["result_id", "image_path", "frame_index", "model_size", "xyxy",
                 "confidence", "class_id", "received_at"]


def checked_results(box_detections: DataFrame) -> DataFrame:
    """Results deduplicated and checked once, with their UTC arrival day."""
    return (check_box_results(distinct_box_results(box_detections, columns=MERGE_COLUMNS))
            .withColumn("arrival_day", utc_day("received_at")))


def merge_frame_regions(table: SnapshotTable, batch: DataFrame, checked: bool = False) -> None:
    """Replace a frame's regions when a newer valid result for it arrives.

    ``batch`` holds raw results, or, with ``checked=True``, rows of
    :func:`checked_results` (copies already dropped, checks already made).
    """
    if not checked:
        batch = check_box_results(distinct_box_results(batch, columns=MERGE_COLUMNS))
    # frames without an index are stills: null is equal to null in the key
    latest = (batch.where(F.col("check") == VALID)
              .groupBy(F.struct("image_path", "frame_index", "model_size").alias("key"))
              .agg(F.max_by(F.struct(*MERGE_COLUMNS), F.struct("received_at", "result_id")).alias("latest")))
    table.upsert("regions", latest.select("key", "latest.*").select(
        "key", F.struct("received_at", "result_id").alias("version"), box_region_list().alias("rows")))


def upsert_frame_regions(spark: SparkSession, box_detections: DataFrame, base: str) -> DataFrame:
    """Region table after merging the results of each UTC arrival day in order."""
    table = SnapshotTable(spark, base)
    # copies are equal rows, so they arrive on the same day: deduplicating and checking
    # once, in a folder per day, lets each merge read only its own batch
    checked_results(box_detections).write.partitionBy("arrival_day").parquet(f"{table.base}/checked")
    checked = spark.read.parquet(f"{table.base}/checked")
    for day in batch_days(box_detections, "received_at"):
        merge_frame_regions(table, checked.where(F.col("arrival_day") == F.lit(day)), checked=True)
    return table.read("regions")


# --- per-video counts ---------------------------------------------------------------

def merge_video_counts(table: SnapshotTable, batch: DataFrame, region_counts: DataFrame) -> None:
    """Add the batch's not-yet-seen frames to the per-video counts.

    Frames are distinct frame indexes; a row without one adds no frame but still
    counts towards the latest decoding time.
    """
    frames = (batch.where(F.col("video_id").isNotNull())
              .select("video_id", "image_path", "frame_index", "decoded_at"))
    per_frame = frames.groupBy("video_id", "image_path", "frame_index").agg(F.max("decoded_at").alias("decoded_at"))
    seen = table.read("seen")
    new = per_frame if seen is None else per_frame.join(seen, ["video_id", "frame_index"], "left_anti")
    added = (new.join(region_counts, ["image_path", "frame_index"], "left")
             .groupBy("video_id")
             .agg(F.count("frame_index").alias("frames"),
                  F.coalesce(F.sum("regions"), F.lit(0)).cast("long").alias("text_regions")))
    latest = per_frame.groupBy("video_id").agg(F.max("decoded_at").alias("last_decoded_at"))
    delta = (latest.join(added, "video_id", "left")
             .select("video_id", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
                     F.coalesce("text_regions", F.lit(0)).cast("long").alias("text_regions"),
                     "last_decoded_at"))
    counts = table.read("counts")
    merged = delta if counts is None else (
        counts.unionByName(delta).groupBy("video_id")
        .agg(F.sum("frames").alias("frames"), F.sum("text_regions").alias("text_regions"),
             F.max("last_decoded_at").alias("last_decoded_at")))
    new_seen = new.select("video_id", "frame_index")
    seen_all = new_seen if seen is None else seen.unionByName(new_seen)
    table.commit({"counts": merged, "seen": seen_all})


def incremental_video_counts(spark: SparkSession, frame_images: DataFrame, box_detections: DataFrame,
                             base: str) -> DataFrame:
    """Per-video frame and text-region counts after merging each UTC decoding day."""
    from veilframe.operators.boxes import text_regions
    region_counts = region_counts_per_frame(text_regions(box_detections, "medium")).checkpoint(eager=True)
    table = SnapshotTable(spark, base)
    video_rows = frame_images.where(F.col("video_id").isNotNull()).select(
        "frame_id", "video_id", "image_path", "frame_index", "decoded_at")
    for day in batch_days(video_rows, "decoded_at"):
        merge_video_counts(table, video_rows.where(utc_day("decoded_at") == F.lit(day)), region_counts)
    return table.read("counts")


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

def _with_boxes(body: str) -> str:
    from veilframe.operators.boxes import BOX_CTES
    return f"WITH {BOX_CTES}, {body}"


# The merged region table equals the text boxes of each frame's latest valid result.
UPSERT_FRAME_REGIONS_SQL = _with_boxes("""
winners AS (
  SELECT DISTINCT ON (image_path, frame_index, model_size) result_id FROM box_checked
  WHERE reason = 'valid' ORDER BY image_path, frame_index, model_size, received_at DESC, result_id DESC
)
SELECT * FROM box_regions WHERE result_id IN (SELECT result_id FROM winners)""")

# The merged per-video counts equal the counts computed at once.
INCREMENTAL_VIDEO_COUNTS_SQL = _with_boxes("""
vf AS (SELECT video_id, image_path, frame_index, max(decoded_at) AS d FROM frame_images
       WHERE video_id IS NOT NULL GROUP BY ALL),
reg AS (SELECT image_path, frame_index, count(*) AS n FROM medium_regions GROUP BY ALL)
SELECT video_id, count(DISTINCT frame_index) AS frames, CAST(coalesce(sum(reg.n), 0) AS BIGINT) AS text_regions,
       max(d) AS last_decoded_at
FROM vf LEFT JOIN reg USING (image_path, frame_index) GROUP BY video_id""")
