"""What it costs to run the detector on every n-th frame only and carry its masks to the frames between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.geometry import union_positions
from veilframe.operators.boxes import BOX_CTES, text_regions
from veilframe.operators.masks import (_annotations_on_frames, annotation_area, annotation_leaks, decoded_frames,
                                       frame_mask_rects)

STRIDES = (1, 2, 5, 10)


def carried_mask_rects(frames: DataFrame, regions: DataFrame, strides: tuple[int, ...] = STRIDES) -> DataFrame:
    """Per frame and stride: mask rectangles (``rects``) carried over from the frames that the detector sees.

    Those are the frames at the nearest multiples of the stride, at or before and at or after
    each frame.  A multiple without a decoded frame carries nothing.  Boxes are clamped to the
    frame that they are carried to.
    """
    seen = regions.join(frames.select("image_path", "frame_index"), ["image_path", "frame_index"], "left_semi")
    before = F.col("frame_index") - F.pmod("frame_index", "stride")
    after = F.col("frame_index") + F.pmod(-F.col("frame_index"), F.col("stride"))
    asked = (frames.select("frame_id", "image_path", "frame_index", "width", "height", F.explode(F.array(*map(F.lit, strides))).alias("stride"))
             .withColumn("frame_index", F.explode(F.array_distinct(F.array(before, after)))))
    boxes = seen.select("image_path", "frame_index", "x_min", "y_min", "x_max", "y_max")
    return frame_mask_rects(asked.join(boxes, ["image_path", "frame_index"]), ["stride"])


def detection_stride_tradeoff(annotated_regions: DataFrame, frame_images: DataFrame, box_detections: DataFrame,
                              strides: tuple[int, ...] = STRIDES, model_size: str = "medium") -> DataFrame:
    """Per stride: model calls, and how much sensitive annotated text the carried masks leave visible.

    ``missed`` counts annotations with more than half their area uncovered;
    ``masked_positions`` is the masked area over all frames.
    """
    if any(stride < 1 for stride in strides):
        raise ValueError("strides must be at least 1")
    frames = decoded_frames(frame_images, video_only=True)
    regions = text_regions(box_detections.where("frame_index is not null"), model_size)
    # read for the masked area and again for the annotations
    rects = carried_mask_rects(frames, regions, strides).checkpoint()
    every = F.explode(F.array(*map(F.lit, strides))).alias("stride")
    calls = frames.agg(*(F.count_if(F.pmod("frame_index", F.lit(n)) == 0).alias(str(n)) for n in strides))
    calls = calls.select(F.explode(F.create_map(*(part for n in strides for part in (F.lit(n), F.col(str(n)))))).alias("stride", "model_calls"))
    masked = rects.select("stride", union_positions("rects").alias("n")).groupBy("stride").agg(F.sum("n").alias("masked_positions"))
    marked = (_annotations_on_frames(annotated_regions.where("is_sensitive"), frames).withColumn("area", annotation_area())
              .select("*", every).join(rects, ["frame_id", "stride"], "left"))
    leaks = annotation_leaks(marked).groupBy("stride").agg(
        F.count(F.lit(1)).alias("annotations"), F.sum("area_positions").alias("area_positions"), F.sum("uncovered_positions").alias("uncovered_positions"),
        F.count_if(2 * F.col("uncovered_positions") > F.col("area_positions")).alias("missed"))
    counts = ["annotations", "area_positions", "uncovered_positions", "missed", "masked_positions"]
    return (calls.join(leaks, "stride", "left").join(masked, "stride", "left")
            .select("stride", "model_calls", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the job: it lists every masked position.
DETECTION_STRIDE_SQL = f"""WITH {BOX_CTES},
frames AS (
  SELECT DISTINCT ON (frame_id) frame_id, image_path, frame_index, width, height FROM frame_images
  WHERE width > 0 AND height > 0 AND frame_index IS NOT NULL ORDER BY frame_id
),
strides AS (SELECT unnest([1, 2, 5, 10]) AS stride),
carried AS (
  SELECT DISTINCT f.frame_id, s.stride, floor(least(greatest(r.x_min, 0), f.width - 1)) AS x0, floor(least(greatest(r.y_min, 0), f.height - 1)) AS y0,
         floor(least(greatest(r.x_max, 0), f.width - 1)) AS x1, floor(least(greatest(r.y_max, 0), f.height - 1)) AS y1
  FROM frames f, strides s, medium_regions r
  WHERE r.image_path = f.image_path
    AND (r.frame_index = f.frame_index // s.stride * s.stride OR r.frame_index = (f.frame_index + s.stride - 1) // s.stride * s.stride)
    AND EXISTS (SELECT 1 FROM frames g WHERE g.image_path = r.image_path AND g.frame_index = r.frame_index)
),
columns AS (SELECT *, unnest(range(CAST(x0 AS BIGINT), CAST(x1 AS BIGINT) + 1)) AS x FROM carried),
positions AS (SELECT DISTINCT frame_id, stride, x, unnest(range(CAST(y0 AS BIGINT), CAST(y1 AS BIGINT) + 1)) AS y FROM columns),
bounds AS (
  SELECT a.annotation_id, f.frame_id, greatest(floor(list_min(list_transform(a.polygon, lambda p: p.x))), 0) AS x0,
         greatest(floor(list_min(list_transform(a.polygon, lambda p: p.y))), 0) AS y0,
         least(floor(list_max(list_transform(a.polygon, lambda p: p.x))), f.width - 1) AS x1,
         least(floor(list_max(list_transform(a.polygon, lambda p: p.y))), f.height - 1) AS y1
  FROM annotated_regions a JOIN frames f USING (image_path, frame_index) WHERE a.is_sensitive
),
covered AS (
  SELECT b.annotation_id, b.frame_id, s.stride, coalesce(greatest(x1 - x0 + 1, 0) * greatest(y1 - y0 + 1, 0), 0) AS area, count(p.x) AS hidden
  FROM bounds b CROSS JOIN strides s LEFT JOIN positions p ON p.frame_id = b.frame_id AND p.stride = s.stride AND p.x BETWEEN x0 AND x1 AND p.y BETWEEN y0 AND y1
  GROUP BY ALL
)
SELECT s.stride, (SELECT count(*) FROM frames f WHERE f.frame_index % s.stride = 0) AS model_calls,
       (SELECT count(*) FROM covered c WHERE c.stride = s.stride) AS annotations,
       (SELECT CAST(coalesce(sum(area), 0) AS BIGINT) FROM covered c WHERE c.stride = s.stride) AS area_positions,
       (SELECT CAST(coalesce(sum(area - hidden), 0) AS BIGINT) FROM covered c WHERE c.stride = s.stride) AS uncovered_positions,
       (SELECT count(*) FROM covered c WHERE c.stride = s.stride AND 2 * (area - hidden) > area) AS missed,
       (SELECT count(*) FROM positions p WHERE p.stride = s.stride) AS masked_positions
FROM strides s"""
