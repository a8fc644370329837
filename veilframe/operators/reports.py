"""Monitoring and planning reports over frames, results, registry and annotations.

Each report is a declarative aggregation: narrow columns are selected first so scans
read only what the report needs, copies are dropped on their id, and counts use map-side
partial aggregation, so a hot key (the continuous feed) adds rows to its partial
aggregates, not to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.geometry import rect_area
from veilframe.functions.times import delay_seconds, utc_day, utc_hour
from veilframe.operators.boxes import (BOX_CTES, VALID, box_regions, check_box_results,
                                       distinct_box_results, text_regions)
from veilframe.operators.frames import region_counts_per_frame, site_of, video_frames
from veilframe.sources.video import fps_fell_back, probe_videos, resolved_fps


def _count():
    return F.count(F.lit(1))


def normalized_kind(col: str = "text_kind") -> F.Column:
    """Kind label without surrounding white space, lower case; null becomes 'unknown'."""
    trimmed = F.regexp_replace(F.col(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.coalesce(F.lower(trimmed), F.lit("unknown"))


# --- frames and results -------------------------------------------------------------

def decoded_frame_sequences(frame_images: DataFrame, box_detections: DataFrame) -> DataFrame:
    """Each video's decoded index range and whether results exist beyond its last frame."""
    frames = video_frames(frame_images, by="video_id")
    seq = (frames.groupBy("video_id")
           .agg(F.min("image_path").alias("image_path"),
                F.countDistinct("frame_index").alias("frames"),
                F.min("frame_index").alias("first_index"),
                F.max("frame_index").alias("last_index")))
    result_frames = (box_detections.where(F.col("frame_index").isNotNull())
                     .select("image_path", "frame_index").distinct())
    after = (seq.select("video_id", "image_path", "last_index")
             .join(result_frames, "image_path")
             .where(F.col("frame_index") > F.col("last_index"))
             .groupBy("video_id").agg(_count().alias("results_after_last")))
    return (seq.join(after, "video_id", "left")
            .select("video_id", "image_path", "frames", "first_index", "last_index",
                    (F.col("last_index") - F.col("first_index") + 1 - F.col("frames")).alias("missing_inside"),
                    F.coalesce("results_after_last", F.lit(0)).cast("long").alias("results_after_last"))
            .withColumn("cut_short", F.col("results_after_last") > 0))


def frames_without_text(frame_images: DataFrame, box_detections: DataFrame,
                        model_size: str = "medium") -> DataFrame:
    """Per video: frames, frames with no result, frames with no text region, regions."""
    frames = video_frames(frame_images, by="video_id")
    checked = check_box_results(distinct_box_results(box_detections, model_size))
    results = checked.groupBy("image_path", "frame_index").agg(_count().alias("results"))
    regions = region_counts_per_frame(box_regions(checked))
    per_frame = (frames.join(results, ["image_path", "frame_index"], "left")
                 .join(regions, ["image_path", "frame_index"], "left"))
    return (per_frame.groupBy("video_id")
            .agg(_count().alias("frames"),
                 F.sum(F.when(F.col("results").isNull(), 1).otherwise(0)).cast("long").alias("frames_no_result"),
                 F.sum(F.when(F.col("regions").isNull(), 1).otherwise(0)).cast("long").alias("frames_no_text"),
                 F.coalesce(F.sum("regions"), F.lit(0)).cast("long").alias("text_regions")))


def border_regions_report(frame_images: DataFrame, box_detections: DataFrame,
                          model_size: str = "medium") -> DataFrame:
    """Per video: text boxes partly and wholly outside the decoded frame."""
    frames = (frame_images.where(F.col("frame_index").isNotNull())
              .select("frame_id", "video_id", "image_path", "frame_index", "width", "height")
              .dropDuplicates(["frame_id"]))
    regions = text_regions(box_detections, model_size)
    joined = regions.join(frames, ["image_path", "frame_index"])
    w1 = F.col("width") - 1
    h1 = F.col("height") - 1
    partly = ((F.col("x_min") < 0) | (F.col("y_min") < 0) | (F.col("x_max") > w1) | (F.col("y_max") > h1))
    wholly = ((F.col("x_max") < 0) | (F.col("y_max") < 0) | (F.col("x_min") > w1) | (F.col("y_min") > h1))
    return (joined.groupBy("video_id")
            .agg(_count().alias("regions"),
                 F.sum(partly.cast("long")).alias("partly_outside"),
                 F.sum(wholly.cast("long")).alias("wholly_outside")))


def redelivered_results(box_detections: DataFrame) -> DataFrame:
    """Results stored more than once, with their number of copies."""
    return (box_detections.groupBy("result_id", "image_path", "frame_index", "model_size")
            .agg(_count().alias("copies"))
            .where(F.col("copies") > 1)
            .select("result_id", "copies", "image_path", "frame_index", "model_size"))


def late_results_by_hour(box_detections: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Per emission hour and model size: results, late results and the worst delay."""
    results = distinct_box_results(
        box_detections, columns=["result_id", "model_size", "emitted_at", "received_at"])
    delay = delay_seconds()
    return (results.select(utc_hour("emitted_at").alias("hour"), "model_size",
                           delay.alias("delay"))
            .groupBy("hour", "model_size")
            .agg(_count().alias("results"),
                 F.sum((F.col("delay") > late_after_seconds).cast("long")).alias("late_results"),
                 F.max("delay").alias("max_delay_seconds")))


def orphan_detections(box_detections: DataFrame, frame_images: DataFrame) -> DataFrame:
    """Per path: frames that have results but were never decoded."""
    decoded = (frame_images.where(F.col("frame_index").isNotNull())
               .select("image_path", "frame_index").distinct())
    orphans = (box_detections.where(F.col("frame_index").isNotNull())
               .select("image_path", "frame_index", "result_id").distinct()
               .join(decoded, ["image_path", "frame_index"], "left_anti"))
    return (orphans.groupBy("image_path")
            .agg(F.countDistinct("frame_index").alias("orphan_frames"),
                 F.min("frame_index").alias("first_orphan"),
                 _count().alias("results")))


def regions_per_frame_histogram(box_detections: DataFrame) -> DataFrame:
    """Per model size: how many frames carry 0, 1, 2, ... text regions."""
    checked = check_box_results(distinct_box_results(box_detections)).where(F.col("check") == VALID)
    per_frame = (checked.select("image_path", "frame_index", "model_size",
                                F.size(F.filter("class_id", lambda c: c == 0)).alias("n"))
                 .groupBy("model_size", "image_path", "frame_index")
                 .agg(F.sum("n").cast("long").alias("regions")))
    return per_frame.groupBy("model_size", "regions").agg(_count().alias("frames"))


def region_area_histogram(box_detections: DataFrame) -> DataFrame:
    """Text-box areas per model size on a doubling scale (bucket -1 for zero area)."""
    regions = text_regions(box_detections, model_size=None)
    area = rect_area("x_min", "y_min", "x_max", "y_max")
    guess = F.floor(F.log2(area))
    # exact floor(log2): correct the floating estimate with exact powers of two
    exact = (F.when(F.pow(F.lit(2.0), guess + 1) <= area, guess + 1)
             .when(F.pow(F.lit(2.0), guess) > area, guess - 1).otherwise(guess))
    bucket = F.when(area == 0, F.lit(-1)).otherwise(exact).cast("int")
    return (regions.select("model_size", area.alias("area"), bucket.alias("bucket"))
            .groupBy("model_size", "bucket")
            .agg(_count().alias("boxes"), F.min("area").alias("min_area"), F.max("area").alias("max_area")))


# --- registry and videos ------------------------------------------------------------

def latest_video_registry(video_sources: DataFrame) -> DataFrame:
    """One row per exact path: its latest registration (ties by larger id) and counts."""
    cols = ["video_id", "container_fps", "width", "height", "codec", "byte_size", "registered_at"]
    latest = F.max_by(F.struct(*cols), F.struct("registered_at", "video_id"))
    return (video_sources.groupBy("path")
            .agg(latest.alias("r"), _count().alias("registrations"),
                 F.min("registered_at").alias("first_registered_at"))
            .select("path", *[F.col(f"r.{c}").alias(c) for c in cols],
                    "registrations", "first_registered_at"))


def container_size_mismatch(video_sources: DataFrame, frame_images: DataFrame) -> DataFrame:
    """Videos whose container size differs from some decoded frame's size."""
    sizes = (frame_images.where(F.col("video_id").isNotNull())
             .select("video_id", "width", "height").distinct()
             .withColumnRenamed("width", "dw").withColumnRenamed("height", "dh"))
    src = video_sources.select("video_id", F.col("width").alias("container_width"),
                               F.col("height").alias("container_height"))
    differs = ~(F.col("dw").eqNullSafe(F.col("container_width"))
                & F.col("dh").eqNullSafe(F.col("container_height")))
    return (src.join(sizes, "video_id")
            .groupBy("video_id", "container_width", "container_height")
            .agg(F.min("dw").alias("decoded_width"), F.min("dh").alias("decoded_height"),
                 _count().alias("sizes"), F.max(differs).alias("differs"))
            .where("differs").drop("differs"))


def undecoded_videos(video_sources: DataFrame, frame_images: DataFrame,
                     redaction_requests: DataFrame) -> DataFrame:
    """Registered videos with no decoded frame, and the requests waiting on them."""
    decoded_ids = frame_images.where(F.col("video_id").isNotNull()).select("video_id").distinct()
    src = video_sources.select("video_id", "path", "registered_at")
    undecoded = src.join(decoded_ids, "video_id", "left_anti")
    decoded_paths = (src.join(decoded_ids, "video_id", "left_semi")
                     .select(F.col("path"), F.col("video_id").alias("other_id")))
    same = (undecoded.select("video_id", "path").join(decoded_paths, "path")
            .where(F.col("other_id") != F.col("video_id"))
            .select("video_id").distinct().withColumn("same_path_decoded", F.lit(True)))
    reqs = redaction_requests.groupBy("video_id").agg(_count().alias("requests"))
    return (undecoded.join(same, "video_id", "left").join(reqs, "video_id", "left")
            .select("video_id", "path", "registered_at",
                    F.coalesce("same_path_decoded", F.lit(False)).alias("same_path_decoded"),
                    F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


def video_durations(video_sources: DataFrame, frame_images: DataFrame) -> DataFrame:
    """Decoded length per video in frames and seconds at its resolved rate."""
    frames = (frame_images.where(F.col("video_id").isNotNull())
              .groupBy("video_id").agg(F.countDistinct("frame_index").alias("frames")))
    src = video_sources.select("video_id", resolved_fps("container_fps").alias("fps"),
                               fps_fell_back("container_fps").alias("fps_fallback"))
    return (src.join(frames, "video_id")
            .select("video_id", "frames", "fps", "fps_fallback",
                    (F.col("frames") / F.col("fps")).alias("seconds")))


def video_text_counts(frame_images: DataFrame, box_detections: DataFrame,
                      model_size: str = "medium") -> DataFrame:
    """Per video frame: video_id, image_path, frame_index and its text-region count."""
    frames = video_frames(frame_images, by="video_id")
    regions = region_counts_per_frame(text_regions(box_detections, model_size))
    return (frames.join(regions, ["image_path", "frame_index"], "left")
            .withColumn("regions", F.coalesce("regions", F.lit(0)).cast("long")))


def top_text_videos(frame_images: DataFrame, box_detections: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` videos with the most text regions per decoded frame (a top-k report)."""
    per_video = (video_text_counts(frame_images, box_detections)
                 .groupBy("video_id")
                 .agg(F.min("image_path").alias("path"),
                      F.countDistinct("frame_index").alias("frames"),
                      F.sum("regions").alias("text_regions")))
    density = (F.col("text_regions") / F.col("frames")).alias("density")
    top = per_video.select("video_id", "path", "frames", "text_regions", density) \
        .orderBy(F.col("density").desc(), F.col("video_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("density").desc(), F.col("video_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "video_id", "path", "frames",
                      "text_regions", "density")


def text_regions_per_second(video_sources: DataFrame, frame_images: DataFrame,
                            box_detections: DataFrame) -> DataFrame:
    """Frames and text regions per second of media time in each video."""
    fps = probe_videos(video_sources).select("video_id", "fps")
    per_frame = video_text_counts(frame_images, box_detections).join(fps, "video_id")
    second = F.floor(F.col("frame_index") / F.col("fps")).cast("long")
    return (per_frame.select("video_id", second.alias("second"), "regions")
            .groupBy("video_id", "second")
            .agg(_count().alias("frames"), F.sum("regions").alias("text_regions"),
                 F.sum((F.col("regions") > 0).cast("long")).alias("frames_with_text")))


def site_daily_load(frame_images: DataFrame, box_detections: DataFrame) -> DataFrame:
    """Per site and UTC day of decoding: videos, decoded frames and text regions."""
    frames = (frame_images.where(F.col("video_id").isNotNull())
              .select("frame_id", "video_id", "image_path", "frame_index", "decoded_at")
              .dropDuplicates(["frame_id"]))
    regions = region_counts_per_frame(text_regions(box_detections, "medium"))
    joined = frames.join(regions, ["image_path", "frame_index"], "left")
    return (joined.select(site_of("image_path").alias("site"), utc_day("decoded_at").alias("day"),
                          "video_id", "regions")
            .groupBy("site", "day")
            .agg(F.countDistinct("video_id").alias("videos"), _count().alias("frames"),
                 F.coalesce(F.sum("regions"), F.lit(0)).cast("long").alias("text_regions")))


# --- annotations --------------------------------------------------------------------

def annotation_kind_census(annotated_regions: DataFrame) -> DataFrame:
    """Per normalised kind: annotations, sensitive ones, frames, annotators, short outlines."""
    a = annotated_regions.select(normalized_kind().alias("kind"), "is_sensitive", "image_path",
                                 "frame_index", "annotator", "polygon")
    return (a.groupBy("kind")
            .agg(_count().alias("annotations"),
                 F.sum(F.col("is_sensitive").cast("long")).alias("sensitive"),
                 F.countDistinct("image_path", "frame_index").alias("frames"),
                 F.countDistinct("annotator").alias("annotators"),
                 F.sum((F.size("polygon") < 3).cast("long")).alias("short_polygons")))


def annotator_throughput(annotated_regions: DataFrame) -> DataFrame:
    """Per annotator and UTC day: annotations, frames, short outlines and unknown kinds."""
    return (annotated_regions
            .groupBy("annotator", utc_day("annotated_at").alias("day"))
            .agg(_count().alias("annotations"),
                 F.countDistinct("image_path", "frame_index").alias("frames"),
                 F.sum((F.size("polygon") < 3).cast("long")).alias("short_polygons"),
                 F.sum(F.col("text_kind").isNull().cast("long")).alias("unknown_kind")))


# --- sketches -----------------------------------------------------------------------

QUANTILE_ACCURACY = 10_000  # rank error about 1/10,000 of the group


def confidence_quantiles(box_detections: DataFrame) -> DataFrame:
    """Per model size: text boxes and approximate p10, p50, p90 of confidence."""
    regions = text_regions(box_detections, model_size=None)
    q = F.percentile_approx("confidence", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (regions.groupBy("model_size").agg(_count().alias("boxes"), q.alias("q"))
            .select("model_size", "boxes", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def result_delay_quantiles(box_detections: DataFrame) -> DataFrame:
    """Per model size: results and approximate p50, p95, p99 of storage delay."""
    results = distinct_box_results(
        box_detections, columns=["result_id", "model_size", "emitted_at", "received_at"])
    q = F.percentile_approx(delay_seconds(), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (results.groupBy("model_size").agg(_count().alias("results"), q.alias("q"))
            .select("model_size", "results", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def distinct_text_frames_per_site(box_detections: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per site: estimated distinct video frames with text.

    HyperLogLog++ sketches merged per site; a relative standard deviation of 0.5% keeps
    the estimate well within 3% (six deviations) for a few tens of kilobytes per site.
    """
    # redelivered copies are equal rows and hash to the same frame, so the sketch needs
    # no deduplicating shuffle: only partial sketches move between tasks
    checked = check_box_results(box_detections.where(F.col("frame_index").isNotNull())
                                .select("image_path", "frame_index", "xyxy", "confidence", "class_id"))
    with_text = checked.where((F.col("check") == VALID) & F.exists("class_id", lambda c: c == 0))
    frame_hash = F.xxhash64("image_path", "frame_index")
    return (with_text.select(site_of("image_path").alias("site"), frame_hash.alias("h"))
            .groupBy("site").agg(F.approx_count_distinct("h", rsd).alias("text_frames")))


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

# Shared: UTC day and hour of an instant, without relying on the session time zone.
_DAY = "(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER))"
_HOUR = "to_timestamp(floor(epoch({ts}) / 3600) * 3600)"
_SITE = ("CASE WHEN strpos({p}, 'footage/') > 0 THEN "
         "split_part(substr({p}, strpos({p}, 'footage/') + 8), '/', 1) END")
_FPS = ("CASE WHEN container_fps IS NOT NULL AND NOT isnan(container_fps) AND NOT isinf(container_fps) "
        "AND container_fps > 0 THEN container_fps ELSE 30.0 END")
_VIDEO_FRAMES = """video_frames AS (
  SELECT DISTINCT video_id, image_path, frame_index FROM frame_images WHERE video_id IS NOT NULL
)"""
_KIND = "coalesce(lower(regexp_replace(text_kind, '^\\s+|\\s+$', '', 'g')), 'unknown')"

DECODED_FRAME_SEQUENCES_SQL = f"""WITH {_VIDEO_FRAMES},
seq AS (
  SELECT video_id, min(image_path) AS image_path, count(DISTINCT frame_index) AS frames,
         min(frame_index) AS first_index, max(frame_index) AS last_index
  FROM video_frames GROUP BY video_id
),
after AS (
  SELECT s.video_id, count(DISTINCT b.frame_index) AS n
  FROM seq s JOIN box_detections b ON b.image_path = s.image_path AND b.frame_index > s.last_index
  GROUP BY s.video_id
)
SELECT s.video_id, s.image_path, s.frames, s.first_index, s.last_index,
       s.last_index - s.first_index + 1 - s.frames AS missing_inside,
       coalesce(a.n, 0) AS results_after_last, coalesce(a.n, 0) > 0 AS cut_short
FROM seq s LEFT JOIN after a USING (video_id)"""

FRAMES_WITHOUT_TEXT_SQL = f"""WITH {BOX_CTES}, {_VIDEO_FRAMES},
res AS (SELECT image_path, frame_index, count(*) AS n FROM box_results WHERE model_size = 'medium'
        GROUP BY ALL),
reg AS (SELECT image_path, frame_index, count(*) AS n FROM medium_regions GROUP BY ALL)
SELECT f.video_id, count(*) AS frames, count(*) FILTER (WHERE res.n IS NULL) AS frames_no_result,
       count(*) FILTER (WHERE reg.n IS NULL) AS frames_no_text, CAST(coalesce(sum(reg.n), 0) AS BIGINT) AS text_regions
FROM video_frames f LEFT JOIN res USING (image_path, frame_index) LEFT JOIN reg USING (image_path, frame_index)
GROUP BY f.video_id"""

BORDER_REGIONS_REPORT_SQL = f"""WITH {BOX_CTES},
frames AS (SELECT DISTINCT ON (frame_id) * FROM frame_images WHERE frame_index IS NOT NULL ORDER BY frame_id)
SELECT f.video_id, count(*) AS regions,
       count(*) FILTER (WHERE r.x_min < 0 OR r.y_min < 0 OR r.x_max > f.width - 1 OR r.y_max > f.height - 1)
         AS partly_outside,
       count(*) FILTER (WHERE r.x_max < 0 OR r.y_max < 0 OR r.x_min > f.width - 1 OR r.y_min > f.height - 1)
         AS wholly_outside
FROM medium_regions r JOIN frames f USING (image_path, frame_index) GROUP BY f.video_id"""

REDELIVERED_RESULTS_SQL = """
SELECT result_id, count(*) AS copies, any_value(image_path) AS image_path,
       any_value(frame_index) AS frame_index, any_value(model_size) AS model_size
FROM box_detections GROUP BY result_id HAVING count(*) > 1"""

LATE_RESULTS_BY_HOUR_SQL = f"""WITH {BOX_CTES},
d AS (SELECT {_HOUR.format(ts='emitted_at')} AS hour, model_size,
             (epoch_us(received_at) - epoch_us(emitted_at)) / 1e6 AS delay FROM box_results)
SELECT hour, model_size, count(*) AS results, count(*) FILTER (WHERE delay > 600) AS late_results,
       max(delay) AS max_delay_seconds
FROM d GROUP BY hour, model_size"""

ORPHAN_DETECTIONS_SQL = """WITH orphans AS (
  SELECT b.image_path, b.frame_index, b.result_id FROM box_detections b
  WHERE b.frame_index IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM frame_images f WHERE f.image_path = b.image_path AND f.frame_index = b.frame_index)
)
SELECT image_path, count(DISTINCT frame_index) AS orphan_frames, min(frame_index) AS first_orphan,
       count(DISTINCT result_id) AS results
FROM orphans GROUP BY image_path"""

REGIONS_PER_FRAME_HISTOGRAM_SQL = f"""WITH {BOX_CTES},
per_frame AS (
  SELECT model_size, image_path, frame_index,
         CAST(sum(len(list_filter(class_id, lambda c: c = 0))) AS BIGINT) AS regions
  FROM box_checked WHERE reason = 'valid' GROUP BY model_size, image_path, frame_index
)
SELECT model_size, regions, count(*) AS frames FROM per_frame GROUP BY model_size, regions"""

REGION_AREA_HISTOGRAM_SQL = f"""WITH {BOX_CTES},
a AS (SELECT model_size, (x_max - x_min) * (y_max - y_min) AS area FROM box_regions),
g AS (SELECT *, floor(log2(area)) AS guess FROM a WHERE area > 0),
b AS (
  SELECT model_size, area, CAST(CASE WHEN pow(2.0, guess + 1) <= area THEN guess + 1
                                WHEN pow(2.0, guess) > area THEN guess - 1 ELSE guess END AS INTEGER) AS bucket
  FROM g
  UNION ALL SELECT model_size, area, -1 FROM a WHERE area = 0
)
SELECT model_size, bucket, count(*) AS boxes, min(area) AS min_area, max(area) AS max_area
FROM b GROUP BY model_size, bucket"""

LATEST_VIDEO_REGISTRY_SQL = """
SELECT path, arg_max(video_id, (registered_at, video_id)) AS video_id,
       arg_max(container_fps, (registered_at, video_id)) AS container_fps,
       arg_max(width, (registered_at, video_id)) AS width,
       arg_max(height, (registered_at, video_id)) AS height,
       arg_max(codec, (registered_at, video_id)) AS codec,
       arg_max(byte_size, (registered_at, video_id)) AS byte_size,
       max(registered_at) AS registered_at, count(*) AS registrations,
       min(registered_at) AS first_registered_at
FROM video_sources GROUP BY path"""

CONTAINER_SIZE_MISMATCH_SQL = """WITH sizes AS (
  SELECT DISTINCT video_id, width AS dw, height AS dh FROM frame_images WHERE video_id IS NOT NULL
)
SELECT v.video_id, v.width AS container_width, v.height AS container_height,
       min(s.dw) AS decoded_width, min(s.dh) AS decoded_height, count(*) AS sizes
FROM video_sources v JOIN sizes s USING (video_id)
GROUP BY v.video_id, v.width, v.height
HAVING bool_or(s.dw IS DISTINCT FROM v.width OR s.dh IS DISTINCT FROM v.height)"""

UNDECODED_VIDEOS_SQL = """WITH decoded AS (SELECT DISTINCT video_id FROM frame_images WHERE video_id IS NOT NULL)
SELECT v.video_id, v.path, v.registered_at,
       EXISTS (SELECT 1 FROM video_sources o JOIN decoded d ON d.video_id = o.video_id
               WHERE o.path = v.path AND o.video_id <> v.video_id) AS same_path_decoded,
       (SELECT count(*) FROM redaction_requests r WHERE r.video_id = v.video_id) AS requests
FROM video_sources v WHERE v.video_id NOT IN (SELECT video_id FROM decoded)"""

VIDEO_DURATIONS_SQL = f"""WITH f AS (
  SELECT video_id, count(DISTINCT frame_index) AS frames FROM frame_images
  WHERE video_id IS NOT NULL GROUP BY video_id
)
SELECT v.video_id, f.frames, {_FPS} AS fps, NOT (container_fps IS NOT NULL AND NOT isnan(container_fps)
       AND NOT isinf(container_fps) AND container_fps > 0) AS fps_fallback, f.frames / ({_FPS}) AS seconds
FROM video_sources v JOIN f USING (video_id)"""

TOP_TEXT_VIDEOS_SQL = f"""WITH {BOX_CTES}, {_VIDEO_FRAMES},
reg AS (SELECT image_path, frame_index, count(*) AS n FROM medium_regions GROUP BY ALL),
pv AS (
  SELECT f.video_id, min(f.image_path) AS path, count(DISTINCT f.frame_index) AS frames,
         CAST(coalesce(sum(reg.n), 0) AS BIGINT) AS text_regions
  FROM video_frames f LEFT JOIN reg USING (image_path, frame_index) GROUP BY f.video_id
)
SELECT CAST(row_number() OVER (ORDER BY text_regions / frames DESC, video_id) AS INTEGER) AS rank,
       video_id, path, frames, text_regions, text_regions / frames AS density
FROM pv ORDER BY rank LIMIT 20"""

TEXT_REGIONS_PER_SECOND_SQL = f"""WITH {BOX_CTES}, {_VIDEO_FRAMES},
reg AS (SELECT image_path, frame_index, count(*) AS n FROM medium_regions GROUP BY ALL),
pf AS (
  SELECT f.video_id, CAST(floor(f.frame_index / ({_FPS})) AS BIGINT) AS second, coalesce(reg.n, 0) AS n
  FROM video_frames f JOIN video_sources v USING (video_id) LEFT JOIN reg USING (image_path, frame_index)
)
SELECT video_id, second, count(*) AS frames, CAST(sum(n) AS BIGINT) AS text_regions,
       count(*) FILTER (WHERE n > 0) AS frames_with_text
FROM pf GROUP BY video_id, second"""

SITE_DAILY_LOAD_SQL = f"""WITH {BOX_CTES},
frames AS (SELECT DISTINCT ON (frame_id) * FROM frame_images WHERE video_id IS NOT NULL ORDER BY frame_id),
reg AS (SELECT image_path, frame_index, count(*) AS n FROM medium_regions GROUP BY ALL)
SELECT {_SITE.format(p='f.image_path')} AS site, {_DAY.format(ts='f.decoded_at')} AS day,
       count(DISTINCT f.video_id) AS videos, count(*) AS frames, CAST(coalesce(sum(reg.n), 0) AS BIGINT) AS text_regions
FROM frames f LEFT JOIN reg USING (image_path, frame_index) GROUP BY ALL"""

ANNOTATION_KIND_CENSUS_SQL = f"""
SELECT {_KIND} AS kind, count(*) AS annotations, count(*) FILTER (WHERE is_sensitive) AS sensitive,
       count(DISTINCT (image_path, frame_index)) AS frames, count(DISTINCT annotator) AS annotators,
       count(*) FILTER (WHERE len(polygon) < 3) AS short_polygons
FROM annotated_regions GROUP BY ALL"""

ANNOTATOR_THROUGHPUT_SQL = f"""
SELECT annotator, {_DAY.format(ts='annotated_at')} AS day, count(*) AS annotations,
       count(DISTINCT (image_path, frame_index)) AS frames,
       count(*) FILTER (WHERE len(polygon) < 3) AS short_polygons,
       count(*) FILTER (WHERE text_kind IS NULL) AS unknown_kind
FROM annotated_regions GROUP BY ALL"""

PROBE_VIDEOS_SQL = f"""
SELECT video_id, path, {_FPS} AS fps, CAST(CASE WHEN width > 0 THEN width ELSE 0 END AS INTEGER) AS width,
       CAST(CASE WHEN height > 0 THEN height ELSE 0 END AS INTEGER) AS height
FROM video_sources"""
