"""Redaction requests: defaults, checks, run ids and output paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.times import utc_day
from veilframe.functions.paths import (DEFAULT_ROOT, default_run_id, prediction_jsonl_path,
                                       redacted_video_path)

DEFAULT_CODEC = "mp4v"
MASK_VALUES = {"black": 0, "white": 255}


def serve_redaction_requests(redaction_requests: DataFrame, video_sources: DataFrame) -> DataFrame:
    """Resolve each request's defaults and accept it or reject it with the first reason.

    Reasons, in order: ``unknown_video``, ``bad_color`` (after the default, the colour
    must be exactly ``black`` or ``white``), ``negative_expansion``.
    """
    videos = video_sources.select("video_id", F.col("path").alias("_path"), F.lit(True).alias("_known"))
    r = redaction_requests.join(videos, "video_id", "left")
    color = F.coalesce(F.col("mask_color"), F.lit("black"))
    pixels = F.coalesce(F.col("expand_pixels"), F.lit(0.0))
    root = F.coalesce(F.col("output_root"), F.lit(DEFAULT_ROOT))
    known = F.col("_known").isNotNull()
    reason = (F.when(~known, F.lit("unknown_video"))
              .when(~color.isin("black", "white"), F.lit("bad_color"))
              .when((pixels < 0) | (F.col("expand_ratio") < 0), F.lit("negative_expansion")))
    given = F.nullif(F.col("run_id"), F.lit(""))
    run_id = F.coalesce(given, default_run_id("requested_at", "_path"))
    return r.select(
        "request_id", "video_id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        run_id.alias("run_id"),
        color.alias("mask_color"),
        pixels.alias("expand_pixels"),
        F.col("expand_ratio"),
        F.coalesce(F.col("codec"), F.lit(DEFAULT_CODEC)).alias("codec"),
        root.alias("output_root"),
        F.when(known, redacted_video_path(root, run_id, F.col("_path"))).alias("redacted_video"),
    )


def accepted_requests(redaction_requests: DataFrame, video_sources: DataFrame) -> DataFrame:
    """Accepted requests with their resolved settings and the video's path."""
    served = serve_redaction_requests(redaction_requests, video_sources)
    paths = video_sources.select("video_id", F.col("path").alias("input_video"))
    return (served.where(F.col("status") == "accepted").join(paths, "video_id")
            .withColumn("prediction_jsonl", prediction_jsonl_path(F.col("output_root"), F.col("run_id"))))


def daily_request_outcomes(redaction_requests: DataFrame, video_sources: DataFrame) -> DataFrame:
    """Per UTC request day and outcome: requests and distinct videos."""
    served = serve_redaction_requests(redaction_requests, video_sources)
    days = redaction_requests.select("request_id", utc_day("requested_at").alias("day"))
    return (served.join(days, "request_id")
            .select("day", F.coalesce("reason", F.lit("accepted")).alias("outcome"), "video_id")
            .groupBy("day", "outcome")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("video_id").alias("distinct_videos")))


def duplicate_output_stems(redaction_requests: DataFrame, video_sources: DataFrame) -> DataFrame:
    """Output paths of one run that more than one video would write."""
    acc = accepted_requests(redaction_requests, video_sources)
    return (acc.groupBy("output_root", "run_id", "redacted_video")
            .agg(F.countDistinct("video_id").alias("videos"), F.count(F.lit(1)).alias("requests"))
            .where(F.col("videos") > 1))


def run_workload_estimate(redaction_requests: DataFrame, video_sources: DataFrame,
                          frame_images: DataFrame) -> DataFrame:
    """Per requested run: requests, videos, decoded frames and pixel positions to scan."""
    acc = accepted_requests(redaction_requests, video_sources)
    runs = acc.groupBy("output_root", "run_id").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("video_id").alias("videos"))
    frames = (frame_images.where(F.col("video_id").isNotNull())
              .select("video_id", "frame_index", (F.col("width").cast("long") * F.col("height")).alias("pos"))
              .groupBy("video_id", "frame_index").agg(F.max("pos").alias("pos")))
    per_video = frames.groupBy("video_id").agg(F.count(F.lit(1)).alias("frames"), F.sum("pos").alias("positions"))
    run_videos = acc.select("output_root", "run_id", "video_id").distinct()
    work = (run_videos.join(per_video, "video_id")
            .groupBy("output_root", "run_id")
            .agg(F.sum("frames").alias("frames"), F.sum("positions").alias("positions")))
    return (runs.join(work, ["output_root", "run_id"], "left")
            .select("output_root", "run_id", "requests", "videos",
                    F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
                    F.coalesce("positions", F.lit(0)).cast("long").alias("positions")))


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

# Resolved requests: defaults, first rejection reason, run id and masked-video path.
SERVED_REQUESTS_CTE = """
req AS (
  SELECT r.*, v.path, v.video_id IS NOT NULL AS known,
         coalesce(r.mask_color, 'black') AS color, coalesce(r.expand_pixels, 0.0) AS px,
         coalesce(r.output_root, 'runs/redactions') AS root_,
         regexp_extract(v.path, '[^/]*$') AS fname
  FROM redaction_requests r LEFT JOIN video_sources v USING (video_id)
),
req2 AS (
  SELECT *, CASE WHEN regexp_matches(fname, '(?s)^.+\\.[^.]+$') THEN regexp_extract(fname, '(?s)^(.+)\\.[^.]+$', 1)
                 ELSE fname END AS stem,
         CASE WHEN NOT known THEN 'unknown_video'
              WHEN color NOT IN ('black', 'white') THEN 'bad_color'
              WHEN px < 0 OR expand_ratio < 0 THEN 'negative_expansion' END AS why
  FROM req
),
served AS (
  SELECT request_id, video_id, CASE WHEN why IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
         why AS reason,
         CASE WHEN run_id IS NULL OR run_id = '' THEN strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') || '-' || stem
              ELSE run_id END AS run_id,
         color AS mask_color, px AS expand_pixels, expand_ratio, coalesce(codec, 'mp4v') AS codec,
         root_ AS output_root, requested_at, path,
         CASE WHEN known THEN regexp_replace(root_, '/+$', '') || '/' ||
              (CASE WHEN run_id IS NULL OR run_id = '' THEN strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') || '-' || stem
                    ELSE run_id END) || '/redacted/' || stem || '.mp4' END AS redacted_video
  FROM req2
),
accepted AS (SELECT * FROM served WHERE status = 'accepted')
"""

SERVE_REDACTION_REQUESTS_SQL = f"""WITH {SERVED_REQUESTS_CTE}
SELECT request_id, video_id, status, reason, run_id, mask_color, expand_pixels, expand_ratio, codec,
       output_root, redacted_video FROM served"""

DAILY_REQUEST_OUTCOMES_SQL = f"""WITH {SERVED_REQUESTS_CTE}
SELECT (DATE '1970-01-01' + CAST(floor(epoch(requested_at) / 86400) AS INTEGER)) AS day,
       coalesce(reason, 'accepted') AS outcome, count(*) AS requests, count(DISTINCT video_id) AS distinct_videos
FROM served GROUP BY ALL"""

DUPLICATE_OUTPUT_STEMS_SQL = f"""WITH {SERVED_REQUESTS_CTE}
SELECT output_root, run_id, redacted_video, count(DISTINCT video_id) AS videos, count(*) AS requests
FROM accepted GROUP BY ALL HAVING count(DISTINCT video_id) > 1"""

RUN_WORKLOAD_ESTIMATE_SQL = f"""WITH {SERVED_REQUESTS_CTE},
frames AS (
  SELECT video_id, frame_index, max(CAST(width AS BIGINT) * height) AS pos FROM frame_images
  WHERE video_id IS NOT NULL GROUP BY ALL
),
runs AS (SELECT output_root, run_id, count(*) AS requests, count(DISTINCT video_id) AS videos FROM accepted GROUP BY ALL),
work AS (
  SELECT a.output_root, a.run_id, count(*) AS frames, CAST(sum(f.pos) AS BIGINT) AS positions
  FROM (SELECT DISTINCT output_root, run_id, video_id FROM accepted) a JOIN frames f USING (video_id)
  GROUP BY ALL
)
SELECT r.output_root, r.run_id, r.requests, r.videos, coalesce(w.frames, 0) AS frames,
       coalesce(w.positions, 0) AS positions
FROM runs r LEFT JOIN work w USING (output_root, run_id)"""
