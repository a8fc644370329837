"""Mask geometry: the polygons actually painted and the pixel positions they cover.

Masks are computed from regions joined to their decoded frame.  Growth happens about the
vertex centroid, then each vertex is clamped to the decoded frame; a polygon wholly
outside collapses onto the frame edge and is still painted (clamping does not clip).
Painted pixel sets of axis-aligned masks are counted exactly with
:func:`veilframe.functions.geometry.union_positions`, so coverage is computed without
materialising pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.geometry import (clamp_polygon, clamped_pixel_box, clip_rects_to,
                                          expand_polygon, polygon_bounds, union_positions)
from veilframe.functions.times import safe_ratio
from veilframe.operators.frames import FRAME_KEY, with_frame_key


def check_growth(pixels: float, ratio: float) -> None:
    """Reject negative growth on the driver, before any job starts."""
    if pixels is None or ratio is None or pixels < 0 or ratio < 0:
        raise ValueError("expand_pixels and expand_ratio must be >= 0")


def decoded_frames(frame_images: DataFrame, video_only: bool = False) -> DataFrame:
    """Decodable frames without pixels, one per frame_id, with frame keys."""
    df = frame_images.where((F.col("width") > 0) & (F.col("height") > 0))
    if video_only:
        df = df.where(F.col("frame_index").isNotNull())
    df = (df.select("frame_id", "video_id", "image_path", "frame_index", "width", "height")
          .dropDuplicates(["frame_id"]))
    return with_frame_key(df)


def regions_on_frames(regions: DataFrame, frames: DataFrame) -> DataFrame:
    """Regions joined to their decoded frame; null frame indexes match each other."""
    r = with_frame_key(regions).drop("frame_index")
    f = frames.select(*FRAME_KEY, "frame_id", "video_id", "frame_index", "width", "height")
    return r.join(f, FRAME_KEY).drop("fk_index", "fk_still")


def grown_clamped(polygon: str, pixels, ratio) -> F.Column:
    return clamp_polygon(expand_polygon(F.col(polygon), pixels, ratio), "width", "height")


def mask_vertices(regions_with_frames: DataFrame, id_cols: list[str], pixels: float = 2.0,
                  ratio: float = 0.25) -> DataFrame:
    """One row per painted vertex, in polygon order, with ``painted`` per region."""
    check_growth(pixels, ratio)
    grown = regions_with_frames.select(*id_cols, grown_clamped("polygon", pixels, ratio).alias("mask"))
    return grown.select(*id_cols, F.posexplode("mask").alias("vertex_index", "v"),
                        (F.size("mask") >= 3).alias("painted")) \
        .select(*id_cols, F.col("vertex_index").cast("int").alias("vertex_index"),
                F.col("v.x").alias("x"), F.col("v.y").alias("y"), "painted")


def box_mask_rects(regions_with_frames: DataFrame, pixels: float | F.Column = 0.0,
                   ratio: float | F.Column = 0.0) -> F.Column:
    """Inclusive integer pixel rectangle of a grown, clamped, floored box mask."""
    if isinstance(pixels, (int, float)) and isinstance(ratio, (int, float)) and pixels == 0 and ratio == 0:
        return clamped_pixel_box("x_min", "y_min", "x_max", "y_max", "width", "height")
    b = polygon_bounds(grown_clamped("polygon", pixels, ratio))
    return F.struct(*(F.floor(b[k]).cast("long").alias(n) for k, n in
                      (("x_min", "x0"), ("y_min", "y0"), ("x_max", "x1"), ("y_max", "y1"))))


def frame_mask_rects(regions_with_frames: DataFrame, extra_keys: list[str] | None = None,
                     pixels: float | F.Column = 0.0, ratio: float | F.Column = 0.0) -> DataFrame:
    """Per frame: the list of mask rectangles (``rects``) of its regions."""
    keys = ["frame_id"] + (extra_keys or [])
    return (regions_with_frames
            .select(*keys, box_mask_rects(regions_with_frames, pixels, ratio).alias("rect"))
            .groupBy(*keys).agg(F.collect_list("rect").alias("rects")))


def frame_mask_polygons(regions_with_frames: DataFrame, pixels: float | F.Column = 0.0,
                        ratio: float | F.Column = 0.0) -> DataFrame:
    """Per frame: its painted polygons, grown, clamped and floored to integer vertices.

    Polygons of fewer than 3 vertices are not painted (they are still counted and
    recorded elsewhere).
    """
    mask = F.transform(grown_clamped("polygon", pixels, ratio),
                       lambda p: F.struct(F.floor(p["x"]).cast("long").alias("x"),
                                          F.floor(p["y"]).cast("long").alias("y")))
    return (regions_with_frames.where(F.size("polygon") >= 3)
            .select("frame_id", mask.alias("poly"))
            .groupBy("frame_id").agg(F.collect_list("poly").alias("polygons")))


def masked_positions_per_frame(frames: DataFrame, rects: DataFrame) -> DataFrame:
    """Per decoded frame: masked pixel positions (overlaps once) and total positions."""
    return (frames.select("frame_id", "video_id", "image_path", "frame_index", "width", "height")
            .join(rects, "frame_id", "left")
            .withColumn("masked_positions", union_positions("rects"))
            .withColumn("total_positions", F.col("width").cast("long") * F.col("height")))


def masked_area_per_video(frames_with_masks: DataFrame) -> DataFrame:
    return (frames_with_masks.groupBy("video_id")
            .agg(F.countDistinct("frame_index").alias("frames"),
                 F.sum("masked_positions").alias("masked_positions"),
                 F.sum("total_positions").alias("total_positions"),
                 F.sum((F.col("masked_positions") > 0).cast("long")).alias("frames_with_mask"))
            .withColumn("masked_share", safe_ratio("masked_positions", "total_positions"))
            .select("video_id", "frames", "masked_positions", "total_positions", "masked_share",
                    "frames_with_mask"))


def annotation_area(width: str = "width", height: str = "height") -> F.Column:
    """Integer positions spanned by an annotation's vertices, limited to the frame."""
    b = polygon_bounds("polygon")
    x0 = F.greatest(F.floor(b["x_min"]), F.lit(0)).cast("long")
    y0 = F.greatest(F.floor(b["y_min"]), F.lit(0)).cast("long")
    x1 = F.least(F.floor(b["x_max"]), F.col(width) - 1).cast("long")
    y1 = F.least(F.floor(b["y_max"]), F.col(height) - 1).cast("long")
    return F.struct(x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1"))


def annotation_leaks(annotations_with_rects: DataFrame) -> DataFrame:
    """Adds area_positions, uncovered_positions and leaked from ``area`` and ``rects``."""
    a = annotations_with_rects
    empty = (F.col("area.x0") > F.col("area.x1")) | (F.col("area.y0") > F.col("area.y1")) \
        | F.col("area.x0").isNull()
    area_n = F.when(empty, F.lit(0)).otherwise(
        (F.col("area.x1") - F.col("area.x0") + 1) * (F.col("area.y1") - F.col("area.y0") + 1)).cast("long")
    clipped = clip_rects_to("rects", "area.x0", "area.y0", "area.x1", "area.y1")
    a = (a.withColumn("area_positions", area_n)
         .withColumn("_clipped", F.when(empty, F.array()).otherwise(clipped)))
    covered = union_positions("_clipped")
    return (a.withColumn("uncovered_positions", (F.col("area_positions") - covered).cast("long"))
            .withColumn("leaked", F.col("uncovered_positions") > 0)
            .drop("_clipped"))


def video_box_masks(frame_images: DataFrame, box_detections: DataFrame,
                    model_size: str = "medium") -> tuple[DataFrame, DataFrame]:
    """(decoded video frames, their regions) for the solid box masks of one model size."""
    from veilframe.operators.boxes import text_regions
    regions = text_regions(box_detections.where(F.col("frame_index").isNotNull()), model_size)
    frames = decoded_frames(frame_images, video_only=True)
    return frames, regions_on_frames(regions, frames)


def masked_area_for_videos(frame_images: DataFrame, box_detections: DataFrame) -> DataFrame:
    """Per video: share of pixel positions covered by clamped, floored medium box masks."""
    frames, on_frames = video_box_masks(frame_images, box_detections)
    return masked_area_per_video(masked_positions_per_frame(frames, frame_mask_rects(on_frames)))


def _annotations_on_frames(annotated_regions: DataFrame, frames: DataFrame) -> DataFrame:
    a = with_frame_key(annotated_regions.select(
        "annotation_id", "image_path", "frame_index", "text_kind", "is_sensitive", "polygon"))
    f = frames.select(*FRAME_KEY, "frame_id", "width", "height")
    return a.join(f, FRAME_KEY).drop("fk_index", "fk_still")


def unmasked_annotation_audit(annotated_regions: DataFrame, frame_images: DataFrame,
                              box_detections: DataFrame) -> DataFrame:
    """Per annotation on a decoded frame: its area and how much of it no mask covers."""
    frames, on_frames = video_box_masks(frame_images, box_detections)
    rects = frame_mask_rects(on_frames)
    ann = (_annotations_on_frames(annotated_regions, frames)
           .withColumn("area", annotation_area())
           .join(rects, "frame_id", "left"))
    return annotation_leaks(ann).select(
        "annotation_id", "image_path", "frame_index", "text_kind", "is_sensitive",
        "area_positions", "uncovered_positions", "leaked")


GROWTH_STEPS = (0.0, 2.0, 4.0, 8.0)


def expansion_leak_tradeoff(annotated_regions: DataFrame, frame_images: DataFrame,
                            box_detections: DataFrame,
                            growth_steps: tuple[float, ...] = GROWTH_STEPS) -> DataFrame:
    """Per growth setting: sensitive annotations, leaked ones, and masked positions.

    Every region is expanded once per setting (a fixed, small fan-out), so one job
    evaluates all settings with the same joins.
    """
    for p in growth_steps:
        check_growth(p, 0.0)
    frames, on_frames = video_box_masks(frame_images, box_detections)
    steps = F.array(*[F.lit(float(p)) for p in growth_steps])
    grown = on_frames.withColumn("expand_pixels", F.explode(steps))
    rects = (grown.select("frame_id", "expand_pixels",
                          box_mask_rects(grown, pixels=F.col("expand_pixels"), ratio=F.lit(0.0)).alias("rect"))
             .groupBy("frame_id", "expand_pixels").agg(F.collect_list("rect").alias("rects")))
    masked = (rects.select("expand_pixels", union_positions("rects").alias("masked"))
              .groupBy("expand_pixels").agg(F.sum("masked").cast("long").alias("masked_positions")))
    ann = (_annotations_on_frames(annotated_regions.where(F.col("is_sensitive")), frames)
           .withColumn("area", annotation_area())
           .withColumn("expand_pixels", F.explode(steps))
           .join(rects, ["frame_id", "expand_pixels"], "left"))
    leaks = (annotation_leaks(ann).groupBy("expand_pixels")
             .agg(F.count(F.lit(1)).alias("annotations"),
                  F.sum(F.col("leaked").cast("long")).alias("leaked")))
    settings = frames.sparkSession.createDataFrame([(float(p),) for p in growth_steps], "expand_pixels double")
    return (settings.join(leaks, "expand_pixels", "left").join(masked, "expand_pixels", "left")
            .select("expand_pixels",
                    F.coalesce("annotations", F.lit(0)).cast("long").alias("annotations"),
                    F.coalesce("leaked", F.lit(0)).cast("long").alias("leaked"),
                    F.coalesce("masked_positions", F.lit(0)).cast("long").alias("masked_positions")))


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

def _with_boxes(body: str) -> str:
    from veilframe.operators.boxes import BOX_CTES
    return f"WITH {BOX_CTES}, {body}"


# Decoded frames (one row per frame_id) and each medium text box on its frame.
_DECODED = """decoded AS (
  SELECT DISTINCT ON (frame_id) * FROM frame_images WHERE width > 0 AND height > 0 ORDER BY frame_id
),
on_frames AS (
  SELECT r.*, f.frame_id, f.video_id, f.width, f.height FROM medium_regions r
  JOIN decoded f ON f.image_path = r.image_path AND f.frame_index IS NOT DISTINCT FROM r.frame_index
)"""

# Grown (about the vertex mean) and clamped vertices of every region, for growth {px} and ratio {rt}.
_GROWN = """grown AS (
  SELECT *, list_transform(polygon, lambda p: {{
      'x': least(greatest(cx + (p.x - cx) * (1 + {rt}) + CASE WHEN sqrt((p.x - cx) ^ 2 + (p.y - cy) ^ 2) = 0 THEN 0
             ELSE (p.x - cx) / sqrt((p.x - cx) ^ 2 + (p.y - cy) ^ 2) * {px} END, 0), width - 1),
      'y': least(greatest(cy + (p.y - cy) * (1 + {rt}) + CASE WHEN sqrt((p.x - cx) ^ 2 + (p.y - cy) ^ 2) = 0 THEN 0
             ELSE (p.y - cy) / sqrt((p.x - cx) ^ 2 + (p.y - cy) ^ 2) * {px} END, 0), height - 1)}}) AS mask
  FROM (SELECT *, list_sum(list_transform(polygon, lambda p: p.x)) / len(polygon) AS cx,
               list_sum(list_transform(polygon, lambda p: p.y)) / len(polygon) AS cy FROM {src})
)"""

MASK_POLYGONS_SQL = _with_boxes(f"""{_DECODED},
{_GROWN.format(px='2.0', rt='0.25', src='on_frames')}
SELECT result_id, detection_index, CAST(k AS INTEGER) AS vertex_index, mask[k + 1].x AS x, mask[k + 1].y AS y,
       len(mask) >= 3 AS painted
FROM (SELECT *, unnest(range(len(mask))) AS k FROM grown)""")

# Pixel positions covered by the clamped, floored medium boxes of every decoded video frame.
_POSITIONS = """rects AS (
  SELECT frame_id, video_id,
         CAST(floor(least(greatest(x_min, 0), width - 1)) AS BIGINT) AS x0,
         CAST(floor(least(greatest(y_min, 0), height - 1)) AS BIGINT) AS y0,
         CAST(floor(least(greatest(x_max, 0), width - 1)) AS BIGINT) AS x1,
         CAST(floor(least(greatest(y_max, 0), height - 1)) AS BIGINT) AS y1
  FROM on_frames WHERE frame_index IS NOT NULL
),
xs AS (SELECT frame_id, video_id, unnest(range(x0, x1 + 1)) AS x, y0, y1 FROM rects),
positions AS (SELECT DISTINCT frame_id, video_id, x, unnest(range(y0, y1 + 1)) AS y FROM xs)"""

MASKED_AREA_PER_VIDEO_SQL = _with_boxes(f"""{_DECODED}, {_POSITIONS},
per_frame AS (
  SELECT f.frame_id, f.video_id, f.frame_index, CAST(f.width AS BIGINT) * f.height AS total,
         (SELECT count(*) FROM positions p WHERE p.frame_id = f.frame_id) AS masked
  FROM decoded f WHERE f.frame_index IS NOT NULL
)
SELECT video_id, count(DISTINCT frame_index) AS frames, CAST(sum(masked) AS BIGINT) AS masked_positions,
       CAST(sum(total) AS BIGINT) AS total_positions, sum(masked) / sum(total) AS masked_share,
       count(*) FILTER (WHERE masked > 0) AS frames_with_mask
FROM per_frame GROUP BY video_id""")

# Annotation areas: floored vertex bounds limited to the frame.
_AREAS = """ann AS (
  SELECT a.annotation_id, a.image_path, a.frame_index, a.text_kind, a.is_sensitive, f.frame_id,
         CAST(greatest(floor(list_min(list_transform(a.polygon, lambda p: p.x))), 0) AS BIGINT) AS ax0,
         CAST(greatest(floor(list_min(list_transform(a.polygon, lambda p: p.y))), 0) AS BIGINT) AS ay0,
         CAST(least(floor(list_max(list_transform(a.polygon, lambda p: p.x))), f.width - 1) AS BIGINT) AS ax1,
         CAST(least(floor(list_max(list_transform(a.polygon, lambda p: p.y))), f.height - 1) AS BIGINT) AS ay1
  FROM annotated_regions a JOIN decoded f ON f.image_path = a.image_path AND f.frame_index = a.frame_index
),
areas AS (
  SELECT *, CASE WHEN ax0 > ax1 OR ay0 > ay1 OR ax0 IS NULL THEN 0 ELSE (ax1 - ax0 + 1) * (ay1 - ay0 + 1) END
         AS area_positions FROM ann
)"""

UNMASKED_ANNOTATION_AUDIT_SQL = _with_boxes(f"""{_DECODED}, {_POSITIONS}, {_AREAS}
SELECT annotation_id, image_path, frame_index, text_kind, is_sensitive, area_positions,
       area_positions - (SELECT count(*) FROM positions p WHERE p.frame_id = areas.frame_id
                         AND p.x BETWEEN ax0 AND ax1 AND p.y BETWEEN ay0 AND ay1) AS uncovered_positions,
       area_positions - (SELECT count(*) FROM positions p WHERE p.frame_id = areas.frame_id
                         AND p.x BETWEEN ax0 AND ax1 AND p.y BETWEEN ay0 AND ay1) > 0 AS leaked
FROM areas""")

EXPANSION_LEAK_TRADEOFF_SQL = _with_boxes(f"""{_DECODED},
settings AS (SELECT unnest(CAST([0.0, 2.0, 4.0, 8.0] AS DOUBLE[])) AS expand_pixels),
src AS (SELECT o.*, s.expand_pixels FROM on_frames o, settings s WHERE o.frame_index IS NOT NULL),
{_GROWN.format(px='expand_pixels', rt='0.0', src='src')},
rects AS (
  SELECT frame_id, expand_pixels,
         CAST(floor(list_min(list_transform(mask, lambda p: p.x))) AS BIGINT) AS x0,
         CAST(floor(list_min(list_transform(mask, lambda p: p.y))) AS BIGINT) AS y0,
         CAST(floor(list_max(list_transform(mask, lambda p: p.x))) AS BIGINT) AS x1,
         CAST(floor(list_max(list_transform(mask, lambda p: p.y))) AS BIGINT) AS y1
  FROM grown
),
xs AS (SELECT frame_id, expand_pixels, unnest(range(x0, x1 + 1)) AS x, y0, y1 FROM rects),
positions AS (SELECT DISTINCT frame_id, expand_pixels, x, unnest(range(y0, y1 + 1)) AS y FROM xs),
{_AREAS},
leaks AS (
  SELECT s.expand_pixels, a.annotation_id,
         a.area_positions > (SELECT count(*) FROM positions p WHERE p.frame_id = a.frame_id
                             AND p.expand_pixels = s.expand_pixels
                             AND p.x BETWEEN a.ax0 AND a.ax1 AND p.y BETWEEN a.ay0 AND a.ay1) AS leaked
  FROM areas a, settings s WHERE a.is_sensitive
)
SELECT s.expand_pixels,
       (SELECT count(*) FROM leaks l WHERE l.expand_pixels = s.expand_pixels) AS annotations,
       (SELECT count(*) FROM leaks l WHERE l.expand_pixels = s.expand_pixels AND l.leaked) AS leaked,
       (SELECT count(*) FROM positions p WHERE p.expand_pixels = s.expand_pixels) AS masked_positions
FROM settings s""")


def _payload_masks_sql() -> str:
    from veilframe.operators.polygons import PAYLOAD_CTES
    grown = _GROWN.format(px="2.0", rt="0.25", src="pon")
    return f"""WITH {PAYLOAD_CTES},
decoded AS (
  SELECT DISTINCT ON (frame_id) * FROM frame_images WHERE width > 0 AND height > 0 ORDER BY frame_id
),
pon AS (
  SELECT r.*, f.width, f.height FROM polygon_regions r
  JOIN decoded f ON f.image_path = r.image_path AND f.frame_index IS NOT DISTINCT FROM r.frame_index
),
{grown}
SELECT payload_id, region_index, CAST(k AS INTEGER) AS vertex_index, mask[k + 1].x AS x, mask[k + 1].y AS y
FROM (SELECT *, unnest(range(len(mask))) AS k FROM grown)"""


PAYLOAD_MASK_POLYGONS_SQL = _payload_masks_sql()
