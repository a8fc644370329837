"""Detector quality against human labels and between detectors, by rectangle IoU.

All matching goes through :func:`veilframe.operators.spatial.iou_matches`; "found" and
"matched" are semi-joins on the matched pairs, so each region counts once however many
partners it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.geometry import polygon_bounds
from veilframe.functions.times import safe_ratio
from veilframe.operators.boxes import VALID, box_regions, check_box_results, distinct_box_results
from veilframe.operators.frames import FRAME_KEY, with_frame_key
from veilframe.operators.reports import normalized_kind
from veilframe.operators.spatial import iou_matches

THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def annotation_rects(annotated_regions: DataFrame) -> DataFrame:
    b = polygon_bounds("polygon")
    return annotated_regions.select(
        "annotation_id", "image_path", "frame_index", "annotator", "text_kind", "is_sensitive",
        *(b[c].alias(c) for c in ("x_min", "y_min", "x_max", "y_max")))


def valid_results(box_detections: DataFrame) -> DataFrame:
    return check_box_results(distinct_box_results(box_detections))


def annotation_duplicates(annotated_regions: DataFrame) -> DataFrame:
    """Pairs of annotations on one frame whose rectangles have IoU >= 0.5."""
    a = annotation_rects(annotated_regions).select(
        "image_path", "frame_index", "annotation_id", "annotator",
        F.lower(F.regexp_replace("text_kind", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("kind"),
        "x_min", "y_min", "x_max", "y_max")
    pairs = iou_matches(a, a, ["image_path", "frame_index"])
    return (pairs.where(F.col("a_annotation_id") < F.col("b_annotation_id"))
            .select(F.col("a_annotation_id").alias("annotation_id_a"),
                    F.col("b_annotation_id").alias("annotation_id_b"), "iou",
                    (F.col("a_annotator") != F.col("b_annotator")).alias("different_annotators"),
                    F.coalesce(F.col("a_kind") == F.col("b_kind"), F.lit(False)).alias("kind_agrees")))


def _annotations_per_size(annotated_regions: DataFrame, checked: DataFrame) -> DataFrame:
    """Annotations on frames with at least one valid result of each model size."""
    frames = (checked.where(F.col("check") == VALID)
              .select("model_size", "image_path", "frame_index").distinct())
    a = annotation_rects(annotated_regions).select(
        "annotation_id", "image_path", "frame_index", normalized_kind().alias("kind"),
        "x_min", "y_min", "x_max", "y_max")
    return a.join(frames, ["image_path", "frame_index"])


def _found_confidence(annotated_regions: DataFrame, box_detections: DataFrame):
    checked = valid_results(box_detections)
    ann = _annotations_per_size(annotated_regions, checked)
    boxes = box_regions(checked).select("model_size", "image_path", "frame_index", "confidence",
                                        "x_min", "y_min", "x_max", "y_max")
    pairs = iou_matches(ann.drop("kind"), boxes, ["model_size", "image_path", "frame_index"])
    best = (pairs.groupBy("model_size", F.col("a_annotation_id").alias("annotation_id"))
            .agg(F.max("b_confidence").alias("best_confidence"), F.lit(True).alias("matched")))
    return ann.join(best, ["model_size", "annotation_id"], "left"), boxes


def detection_recall_by_kind(annotated_regions: DataFrame, box_detections: DataFrame) -> DataFrame:
    """Per model size and kind: annotations, found ones and recall."""
    ann, _ = _found_confidence(annotated_regions, box_detections)
    found = F.coalesce(F.col("matched"), F.lit(False))
    return (ann.groupBy("model_size", "kind")
            .agg(F.count(F.lit(1)).alias("annotations"), F.sum(found.cast("long")).alias("found"))
            .withColumn("recall", safe_ratio("found", "annotations")))


def threshold_sweep(annotated_regions: DataFrame, box_detections: DataFrame,
                    thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Per model size and score threshold: kept boxes, annotations, found and recall.

    An annotation matched by a box with a null score is found at no threshold.
    """
    ann, boxes = _found_confidence(annotated_regions, box_detections)
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    found = (ann.select("model_size", "best_confidence", F.explode(ts).alias("threshold"))
             .groupBy("model_size", "threshold")
             .agg(F.count(F.lit(1)).alias("annotations"),
                  F.sum(F.coalesce(F.col("best_confidence") >= F.col("threshold"), F.lit(False))
                        .cast("long")).alias("found")))
    kept = (boxes.select("model_size", "confidence", F.explode(ts).alias("threshold"))
            .groupBy("model_size", "threshold")
            .agg(F.sum(F.coalesce(F.col("confidence") >= F.col("threshold"), F.lit(False))
                       .cast("long")).alias("kept_boxes")))
    return (kept.join(found, ["model_size", "threshold"], "full")
            .select("model_size", "threshold",
                    F.coalesce("kept_boxes", F.lit(0)).cast("long").alias("kept_boxes"),
                    F.coalesce("annotations", F.lit(0)).cast("long").alias("annotations"),
                    F.coalesce("found", F.lit(0)).cast("long").alias("found"))
            .withColumn("recall", safe_ratio("found", "annotations")))


def detector_size_agreement(box_detections: DataFrame, small: str = "small",
                            medium: str = "medium") -> DataFrame:
    """Per path: boxes of two model sizes on frames both processed, and how many match."""
    checked = valid_results(box_detections.where(F.col("frame_index").isNotNull()))
    valid = checked.where(F.col("check") == VALID)
    frames = (valid.where(F.col("model_size").isin(small, medium))
              .groupBy("image_path", "frame_index")
              .agg(F.countDistinct("model_size").alias("sizes")).where(F.col("sizes") == 2)
              .drop("sizes"))
    boxes = (box_regions(checked).where(F.col("model_size").isin(small, medium))
             .join(frames, ["image_path", "frame_index"], "left_semi")
             .select("image_path", "frame_index", "model_size", "result_id", "detection_index",
                     "x_min", "y_min", "x_max", "y_max"))
    s = boxes.where(F.col("model_size") == small).drop("model_size")
    m = boxes.where(F.col("model_size") == medium).drop("model_size")
    pairs = iou_matches(s, m, ["image_path", "frame_index"])
    s_hit = pairs.select("image_path", F.col("a_result_id").alias("result_id"),
                         F.col("a_detection_index").alias("detection_index")).distinct()
    m_hit = pairs.select("image_path", F.col("b_result_id").alias("result_id"),
                         F.col("b_detection_index").alias("detection_index")).distinct()
    s_hit = s_hit.withColumn("hit", F.lit(1))
    m_hit = m_hit.withColumn("hit", F.lit(1))
    rid = ["image_path", "result_id", "detection_index"]
    s_counts = (s.join(s_hit, rid, "left").groupBy("image_path")
                .agg(F.count(F.lit(1)).alias("small_boxes"), F.count("hit").alias("small_matched")))
    m_counts = (m.join(m_hit, rid, "left").groupBy("image_path")
                .agg(F.count(F.lit(1)).alias("medium_boxes"), F.count("hit").alias("medium_matched")))
    n_frames = frames.groupBy("image_path").agg(F.count(F.lit(1)).alias("frames"))
    out = n_frames.join(s_counts, "image_path", "left").join(m_counts, "image_path", "left")
    return out.select("image_path", "frames",
                      *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ("small_boxes", "small_matched", "medium_boxes", "medium_matched")))


def polygon_box_agreement(polygon_regions: DataFrame, parsed_payloads: DataFrame,
                          box_detections: DataFrame, medium: str = "medium") -> DataFrame:
    """Per polygon model: compared frames, polygons and boxes on them, and matches."""
    from veilframe.operators.polygons import VALID as P_VALID, keep_rows, resolved_image_path
    payload_frames = with_frame_key(
        keep_rows(parsed_payloads, F.col("check") == P_VALID)
        .select(resolved_image_path().alias("image_path"), "frame_index", "model_name")).drop("frame_index").distinct()
    checked = valid_results(box_detections.where(F.col("model_size") == medium))
    box_frames = with_frame_key(checked.where(F.col("check") == VALID)
                                .select("image_path", "frame_index")).drop("frame_index").distinct()
    compared = payload_frames.join(box_frames, FRAME_KEY, "left_semi")
    polys = (with_frame_key(polygon_regions).join(compared, FRAME_KEY + [], "inner")
             .where(F.col("source") == F.col("model_name"))
             .select(*FRAME_KEY, "model_name", "payload_id", "region_index",
                     "x_min", "y_min", "x_max", "y_max"))
    boxes = (with_frame_key(box_regions(checked)).join(compared, FRAME_KEY)
             .select(*FRAME_KEY, "model_name", "result_id", "detection_index",
                     "x_min", "y_min", "x_max", "y_max"))
    keys = FRAME_KEY + ["model_name"]
    pairs = iou_matches(polys, boxes, keys)
    p_hit = pairs.select("model_name", F.col("a_payload_id").alias("payload_id"),
                         F.col("a_region_index").alias("region_index")).distinct().withColumn("hit", F.lit(1))
    b_hit = pairs.select(*FRAME_KEY, "model_name", F.col("b_result_id").alias("result_id"),
                         F.col("b_detection_index").alias("detection_index")).distinct() \
        .withColumn("hit", F.lit(1))
    p_counts = (polys.join(p_hit, ["model_name", "payload_id", "region_index"], "left")
                .groupBy("model_name").agg(F.count(F.lit(1)).alias("polygons"),
                                           F.count("hit").alias("polygons_matched")))
    b_counts = (boxes.join(b_hit, FRAME_KEY + ["model_name", "result_id", "detection_index"], "left")
                .groupBy("model_name").agg(F.count(F.lit(1)).alias("boxes"),
                                           F.count("hit").alias("boxes_matched")))
    frames = compared.groupBy("model_name").agg(F.count(F.lit(1)).alias("frames"))
    out = frames.join(p_counts, "model_name", "left").join(b_counts, "model_name", "left")
    return out.select("model_name", "frames",
                      *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ("polygons", "polygons_matched", "boxes", "boxes_matched")))


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

def iou_sql(a: str, b: str) -> str:
    """IoU of rectangles ``a`` and ``b`` (aliases with x_min..y_max), 0 when the union is 0."""
    inter = (f"(greatest(0, least({a}.x_max, {b}.x_max) - greatest({a}.x_min, {b}.x_min)) * "
             f"greatest(0, least({a}.y_max, {b}.y_max) - greatest({a}.y_min, {b}.y_min)))")
    union = (f"(({a}.x_max - {a}.x_min) * ({a}.y_max - {a}.y_min) + "
             f"({b}.x_max - {b}.x_min) * ({b}.y_max - {b}.y_min) - {inter})")
    return f"(CASE WHEN {union} = 0 THEN 0.0 ELSE {inter} / {union} END)"


def _with_boxes(body: str) -> str:
    from veilframe.operators.boxes import BOX_CTES
    return f"WITH {BOX_CTES}, {body}"


_ANN_RECTS = """ann_rects AS (
  SELECT annotation_id, image_path, frame_index, annotator, is_sensitive,
         coalesce(lower(regexp_replace(text_kind, '^\\s+|\\s+$', '', 'g')), 'unknown') AS kind,
         lower(regexp_replace(text_kind, '^\\s+|\\s+$', '', 'g')) AS raw_kind,
         list_min(list_transform(polygon, lambda p: p.x)) AS x_min,
         list_min(list_transform(polygon, lambda p: p.y)) AS y_min,
         list_max(list_transform(polygon, lambda p: p.x)) AS x_max,
         list_max(list_transform(polygon, lambda p: p.y)) AS y_max
  FROM annotated_regions
)"""

ANNOTATION_DUPLICATES_SQL = f"""WITH {_ANN_RECTS}
SELECT a.annotation_id AS annotation_id_a, b.annotation_id AS annotation_id_b, {iou_sql('a', 'b')} AS iou,
       a.annotator <> b.annotator AS different_annotators, coalesce(a.raw_kind = b.raw_kind, false) AS kind_agrees
FROM ann_rects a JOIN ann_rects b ON a.image_path = b.image_path AND a.frame_index = b.frame_index
 AND a.annotation_id < b.annotation_id
WHERE {iou_sql('a', 'b')} >= 0.5"""

# Annotations on frames with a valid result of each size, and the best score of a matching box.
_ANN_FOUND = f"""{_ANN_RECTS},
valid_frames AS (SELECT DISTINCT model_size, image_path, frame_index FROM box_checked WHERE reason = 'valid'),
ann AS (
  SELECT a.*, v.model_size FROM ann_rects a
  JOIN valid_frames v ON v.image_path = a.image_path AND v.frame_index = a.frame_index
),
best AS (
  SELECT ann.*, (SELECT max(b.confidence) FROM box_regions b WHERE b.model_size = ann.model_size
                 AND b.image_path = ann.image_path AND b.frame_index = ann.frame_index
                 AND {iou_sql('ann', 'b')} >= 0.5) AS best_confidence,
         EXISTS (SELECT 1 FROM box_regions b WHERE b.model_size = ann.model_size
                 AND b.image_path = ann.image_path AND b.frame_index = ann.frame_index
                 AND {iou_sql('ann', 'b')} >= 0.5) AS found
  FROM ann
)"""

DETECTION_RECALL_BY_KIND_SQL = _with_boxes(f"""{_ANN_FOUND}
SELECT model_size, kind, count(*) AS annotations, count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE found) / count(*) AS recall
FROM best GROUP BY model_size, kind""")

THRESHOLD_SWEEP_SQL = _with_boxes(f"""{_ANN_FOUND},
ts AS (SELECT unnest(CAST([0.5, 0.6, 0.7, 0.8, 0.9] AS DOUBLE[])) AS threshold),
sizes AS (SELECT model_size FROM box_regions UNION SELECT model_size FROM ann)
SELECT s.model_size, ts.threshold,
       (SELECT count(*) FROM box_regions b WHERE b.model_size = s.model_size AND b.confidence >= ts.threshold)
         AS kept_boxes,
       (SELECT count(*) FROM best WHERE best.model_size = s.model_size) AS annotations,
       (SELECT count(*) FROM best WHERE best.model_size = s.model_size AND best.best_confidence >= ts.threshold)
         AS found,
       CASE WHEN (SELECT count(*) FROM best WHERE best.model_size = s.model_size) = 0 THEN NULL
            ELSE (SELECT count(*) FROM best WHERE best.model_size = s.model_size
                  AND best.best_confidence >= ts.threshold)
                 / (SELECT count(*) FROM best WHERE best.model_size = s.model_size) END AS recall
FROM sizes s, ts""")

DETECTOR_SIZE_AGREEMENT_SQL = _with_boxes(f"""
compared AS (
  SELECT image_path, frame_index FROM box_checked
  WHERE reason = 'valid' AND frame_index IS NOT NULL AND model_size IN ('small', 'medium')
  GROUP BY image_path, frame_index HAVING count(DISTINCT model_size) = 2
),
b AS (
  SELECT r.* FROM box_regions r JOIN compared USING (image_path, frame_index)
  WHERE r.model_size IN ('small', 'medium')
),
m AS (
  SELECT b.model_size, b.image_path, EXISTS (
    SELECT 1 FROM b o WHERE o.image_path = b.image_path AND o.frame_index = b.frame_index
    AND o.model_size <> b.model_size AND {iou_sql('b', 'o')} >= 0.5) AS matched
  FROM b
),
per_path AS (
  SELECT image_path, count(*) FILTER (WHERE model_size = 'small') AS small_boxes,
         count(*) FILTER (WHERE model_size = 'small' AND matched) AS small_matched,
         count(*) FILTER (WHERE model_size = 'medium') AS medium_boxes,
         count(*) FILTER (WHERE model_size = 'medium' AND matched) AS medium_matched
  FROM m GROUP BY image_path
)
SELECT c.image_path, count(*) AS frames, coalesce(any_value(p.small_boxes), 0) AS small_boxes,
       coalesce(any_value(p.small_matched), 0) AS small_matched,
       coalesce(any_value(p.medium_boxes), 0) AS medium_boxes,
       coalesce(any_value(p.medium_matched), 0) AS medium_matched
FROM compared c LEFT JOIN per_path p USING (image_path) GROUP BY c.image_path""")


def _polygon_box_agreement_sql() -> str:
    from veilframe.operators.boxes import BOX_CTES
    from veilframe.operators.polygons import PAYLOAD_CTES
    same = ("{a}.image_path = {b}.image_path AND {a}.frame_index IS NOT DISTINCT FROM {b}.frame_index")
    return f"""WITH {BOX_CTES}, {PAYLOAD_CTES},
pframes AS (
  SELECT DISTINCT coalesce(nullif(image_path, ''), json_extract_string(body, '$.input_path')) AS image_path,
         frame_index, model_name FROM payload_checked WHERE reason = 'valid'
),
bframes AS (SELECT DISTINCT image_path, frame_index FROM box_checked WHERE reason = 'valid' AND model_size = 'medium'),
compared AS (SELECT p.* FROM pframes p WHERE EXISTS (SELECT 1 FROM bframes b WHERE {same.format(a='b', b='p')})),
polys AS (
  SELECT r.*, c.model_name FROM polygon_regions r JOIN compared c
  ON {same.format(a='c', b='r')} AND c.model_name = r.source
),
boxes AS (SELECT b.*, c.model_name FROM medium_regions b JOIN compared c ON {same.format(a='c', b='b')}),
pm AS (
  SELECT model_name, count(*) AS polygons, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM boxes b WHERE b.model_name = p.model_name AND {same.format(a='b', b='p')}
    AND {iou_sql('p', 'b')} >= 0.5)) AS polygons_matched
  FROM polys p GROUP BY model_name
),
bm AS (
  SELECT model_name, count(*) AS boxes, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM polys p WHERE p.model_name = b.model_name AND {same.format(a='b', b='p')}
    AND {iou_sql('p', 'b')} >= 0.5)) AS boxes_matched
  FROM boxes b GROUP BY model_name
),
fr AS (SELECT model_name, count(*) AS frames FROM compared GROUP BY model_name)
SELECT fr.model_name, fr.frames, coalesce(pm.polygons, 0) AS polygons,
       coalesce(pm.polygons_matched, 0) AS polygons_matched, coalesce(bm.boxes, 0) AS boxes,
       coalesce(bm.boxes_matched, 0) AS boxes_matched
FROM fr LEFT JOIN pm USING (model_name) LEFT JOIN bm USING (model_name)"""


POLYGON_BOX_AGREEMENT_SQL = _polygon_box_agreement_sql()
