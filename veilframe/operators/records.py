"""Per-frame prediction records: each frame with its regions in detector order.

Regions are gathered per frame key with ``collect_list`` of structs whose leading fields
are the ordering keys, then sorted inside the frame's array, so no global sort is needed
and a frame's list never spans tasks.  Frames without regions keep an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.operators.frames import FRAME_KEY, with_frame_key
from veilframe.operators.polygons import VALID, keep_rows, resolved_image_path
from veilframe.sources.video import probe_videos


def _pairs(polygon: str) -> F.Column:
    return F.transform(F.col(polygon), lambda p: F.array(p["x"], p["y"]))


def _bbox() -> F.Column:
    return F.array("x_min", "y_min", "x_max", "y_max")


def frame_predictions(video_sources: DataFrame, frame_images: DataFrame,
                      box_regions: DataFrame) -> DataFrame:
    """One record per decoded video frame with its box regions, ``[]`` when none.

    Width and height are the container's (as probed), not the decoded frame's.
    """
    frames = (frame_images.where(F.col("frame_index").isNotNull())
              .select("video_id", "image_path", "frame_index")
              .dropDuplicates(["video_id", "frame_index"]))
    region = F.struct(
        "result_id", "detection_index",
        _pairs("polygon").alias("polygon"), _bbox().alias("bbox_xyxy"), "confidence", "source",
        "detector")
    per_frame = (box_regions.groupBy("image_path", "frame_index")
                 .agg(F.array_sort(F.collect_list(region)).alias("_regions")))
    shaped = F.transform("_regions", lambda r: F.struct(
        r["polygon"].alias("polygon"), r["bbox_xyxy"].alias("bbox_xyxy"),
        r["confidence"].alias("confidence"), r["source"].alias("source"),
        r["detector"].alias("detector"), r["detection_index"].alias("detection_index")))
    sizes = probe_videos(video_sources).select("video_id", "width", "height")
    return (frames.join(per_frame, ["image_path", "frame_index"], "left")
            .join(sizes, "video_id", "left")
            .select("video_id", "image_path", "frame_index", "width", "height",
                    F.coalesce(shaped, F.array().cast(shaped_type())).alias("regions"),
                    F.lit("video_frame").alias("metadata_source")))


def shaped_type() -> str:
    return ("array<struct<polygon:array<array<double>>,bbox_xyxy:array<double>,confidence:double,"
            "source:string,detector:string,detection_index:int>>")


def polygon_frame_records(parsed_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records per frame covered by the polygon detector, and the frames left out.

    A frame with any invalid payload is withheld entirely and reported, so no record
    lists a frame whose detector output is partly unreadable.
    """
    keyed = with_frame_key(parsed_payloads.withColumn("image_path", resolved_image_path()))
    bad = (keep_rows(keyed, F.col("check") != VALID)
           .groupBy(*FRAME_KEY).agg(F.min("check").alias("reason"),
                                    F.count(F.lit(1)).alias("invalid_payloads")))
    good = keep_rows(keyed, F.col("check") == VALID).join(bad.select(*FRAME_KEY), FRAME_KEY, "left_anti")
    exploded = good.select(*FRAME_KEY, "frame_index", "payload_id", "result_index", "model_name",
                           F.col("body_page_index").alias("page_index"),
                           F.posexplode_outer(F.arrays_zip("dt_polys", "dt_scores")).alias("pos", "z"))
    poly = F.transform("z.dt_polys", lambda pt: F.array(pt[0], pt[1]))
    xs = F.transform("z.dt_polys", lambda pt: pt[0])
    ys = F.transform("z.dt_polys", lambda pt: pt[1])
    region = F.when(F.col("pos").isNotNull(), F.struct(
        F.col("result_index").alias("k_result"), F.col("payload_id").alias("k_payload"),
        F.col("pos").cast("int").alias("k_region"),
        poly.alias("polygon"),
        F.array(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)).alias("bbox_xyxy"),
        F.col("z.dt_scores").alias("confidence"), F.col("model_name").alias("source"),
        F.lit("paddleocr_text_detection").alias("detector"), F.col("page_index"),
        F.col("result_index"), F.col("pos").cast("int").alias("region_index")))
    grouped = (exploded.groupBy(*FRAME_KEY)
               .agg(F.first("frame_index", ignorenulls=True).alias("frame_index"),
                    F.array_sort(F.collect_list(region)).alias("_r")))
    shaped = F.transform("_r", lambda r: F.struct(
        *(r[c].alias(c) for c in ("polygon", "bbox_xyxy", "confidence", "source", "detector",
                                  "page_index", "result_index", "region_index"))))
    records = grouped.select("image_path", "frame_index", F.size(shaped).cast("int").alias("region_count"),
                             shaped.alias("regions"))
    withheld = bad.select("image_path", F.when(~F.col("fk_still"), F.col("fk_index")).alias("frame_index"),
                          "reason", "invalid_payloads")
    return records, withheld


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

def _frame_predictions_sql() -> str:
    from veilframe.operators.boxes import BOX_CTES
    return f"""WITH {BOX_CTES},
frames AS (
  SELECT video_id, frame_index, any_value(image_path) AS image_path FROM frame_images
  WHERE frame_index IS NOT NULL GROUP BY video_id, frame_index
),
regs AS (
  SELECT image_path, frame_index,
         list({{'polygon': list_transform(polygon, lambda p: [p.x, p.y]),
                'bbox_xyxy': [x_min, y_min, x_max, y_max], 'confidence': confidence, 'source': source,
                'detector': detector, 'detection_index': detection_index}}
              ORDER BY result_id, detection_index) AS regions
  FROM medium_regions GROUP BY image_path, frame_index
)
SELECT f.video_id, f.image_path, f.frame_index,
       CAST(CASE WHEN v.video_id IS NULL THEN NULL WHEN v.width > 0 THEN v.width ELSE 0 END AS INTEGER) AS width,
       CAST(CASE WHEN v.video_id IS NULL THEN NULL WHEN v.height > 0 THEN v.height ELSE 0 END AS INTEGER) AS height,
       CASE WHEN r.regions IS NULL THEN [] ELSE r.regions END AS regions, 'video_frame' AS metadata_source
FROM frames f LEFT JOIN video_sources v USING (video_id) LEFT JOIN regs r USING (image_path, frame_index)"""


FRAME_PREDICTIONS_SQL = _frame_predictions_sql()


def _polygon_frame_records_sql() -> str:
    from veilframe.operators.polygons import PAYLOAD_CTES
    return f"""WITH {PAYLOAD_CTES},
keyed AS (
  SELECT payload_id, reason, frame_index,
         coalesce(nullif(image_path, ''), json_extract_string(body, '$.input_path')) AS rpath
  FROM payload_checked
),
bad AS (SELECT DISTINCT rpath, frame_index FROM keyed WHERE reason <> 'valid'),
frames AS (
  SELECT DISTINCT k.rpath, k.frame_index FROM keyed k WHERE k.reason = 'valid' AND NOT EXISTS (
    SELECT 1 FROM bad b WHERE b.rpath IS NOT DISTINCT FROM k.rpath AND b.frame_index IS NOT DISTINCT FROM k.frame_index)
),
regs AS (
  SELECT image_path, frame_index,
         list({{'polygon': list_transform(polygon, lambda p: [p.x, p.y]),
                'bbox_xyxy': [x_min, y_min, x_max, y_max], 'confidence': confidence, 'source': source,
                'detector': detector, 'page_index': page_index, 'result_index': result_index,
                'region_index': region_index}} ORDER BY result_index, payload_id, region_index) AS regions
  FROM polygon_regions GROUP BY image_path, frame_index
)
SELECT f.rpath AS image_path, f.frame_index, CAST(coalesce(len(r.regions), 0) AS INTEGER) AS region_count,
       CASE WHEN r.regions IS NULL THEN [] ELSE r.regions END AS regions
FROM frames f LEFT JOIN regs r
  ON r.image_path IS NOT DISTINCT FROM f.rpath AND r.frame_index IS NOT DISTINCT FROM f.frame_index"""


POLYGON_FRAME_RECORDS_SQL = _polygon_frame_records_sql()
