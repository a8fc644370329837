"""Box-detector results: validation, text-class filtering and normalisation to regions.

A stored result is one model call: parallel arrays ``xyxy``, ``confidence`` and
``class_id``.  Checks run in a fixed order (fields, lengths, then the shape of each box of
the text class); boxes of other classes are never checked, so a malformed non-text box
does not invalidate its result.  Every check is a built-in array expression, so
validation runs in whole-stage code and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.geometry import box_polygon
from veilframe.operators.dedup import drop_copies
from veilframe.schemas import BOX_DETECTOR, BOX_REGION_COLUMNS, BOX_SOURCE_PREFIX

VALID = "valid"
# Validation failures, in the order they are checked.
BOX_REASONS = ("null_field", "length_mismatch", "bad_box", "non_finite", "inverted_box")

RAW_BOX_COLUMNS = ["result_id", "image_path", "frame_index", "model_size",
                   "xyxy", "confidence", "class_id"]


def _text_class_sql(text_class_id: int | None, var: str) -> str:
    return "TRUE" if text_class_id is None else f"({var} = {int(text_class_id)})"


def box_check(text_class_id: int | None = 0) -> Column:
    """First failing check of a raw result, or ``'valid'``."""
    is_text = _text_class_sql(text_class_id, "z.class_id")
    checked = f"filter(arrays_zip(xyxy, class_id), z -> coalesce({is_text}, FALSE))"
    bad_box = (f"exists({checked}, z -> z.xyxy IS NULL OR size(z.xyxy) != 4 "
               f"OR exists(z.xyxy, v -> v IS NULL))")
    non_finite = (f"exists({checked}, z -> exists(z.xyxy, v -> isnan(v) "
                  f"OR v = double('inf') OR v = double('-inf')))")
    inverted = f"exists({checked}, z -> z.xyxy[2] < z.xyxy[0] OR z.xyxy[3] < z.xyxy[1])"
    return (F.when(F.col("xyxy").isNull() | F.col("confidence").isNull()
                   | F.col("class_id").isNull(), F.lit("null_field"))
            .when((F.size("xyxy") != F.size("confidence"))
                  | (F.size("xyxy") != F.size("class_id")), F.lit("length_mismatch"))
            .when(F.coalesce(F.expr(bad_box), F.lit(False)), F.lit("bad_box"))
            .when(F.coalesce(F.expr(non_finite), F.lit(False)), F.lit("non_finite"))
            .when(F.coalesce(F.expr(inverted), F.lit(False)), F.lit("inverted_box"))
            .otherwise(F.lit(VALID)))


def distinct_box_results(box_detections: DataFrame, model_size: str | None = None,
                         columns: list[str] | None = None) -> DataFrame:
    """One row per result_id, optionally of one model size.

    The size filter and the column list are applied before the copies are dropped so
    both reach the Parquet scan.
    """
    df = box_detections
    if model_size is not None:
        df = df.where(F.col("model_size") == F.lit(model_size))
    df = df.select(*(columns or RAW_BOX_COLUMNS))
    return drop_copies(df, "result_id")


def check_box_results(results: DataFrame, text_class_id: int | None = 0) -> DataFrame:
    """Adds ``check``: the first failure reason or ``'valid'``."""
    return results.withColumn("check", box_check(text_class_id))


def box_regions(checked: DataFrame, text_class_id: int | None = 0) -> DataFrame:
    """One text region per kept box of each valid result.

    ``detection_index`` is the box's position before the class filter, so it can have
    gaps.  Scores are not filtered: thresholds belong to the model.
    """
    exploded = (checked.where(F.col("check") == VALID)
                .select("result_id", "image_path", "frame_index", "model_size",
                        F.posexplode(F.arrays_zip("xyxy", "confidence", "class_id")).alias("pos", "z")))
    if text_class_id is not None:
        exploded = exploded.where(F.col("z.class_id") == F.lit(int(text_class_id)))
    return exploded.select(*_region_columns(F.col("z"), F.col("pos")))


def _region_columns(z: Column, pos: Column) -> list[Column]:
    """A region's columns from one box of a result and its position."""
    b = z["xyxy"]
    values = {
        "result_id": F.col("result_id"), "detection_index": pos.cast("int"),
        "image_path": F.col("image_path"), "frame_index": F.col("frame_index"), "model_size": F.col("model_size"),
        "confidence": z["confidence"].cast("double"), "x_min": b[0], "y_min": b[1], "x_max": b[2], "y_max": b[3],
        "polygon": box_polygon(b[0], b[1], b[2], b[3]),
        "source": F.concat(F.lit(BOX_SOURCE_PREFIX), F.col("model_size")), "detector": F.lit(BOX_DETECTOR),
    }
    return [values[name].alias(name) for name in BOX_REGION_COLUMNS]


def box_region_list(text_class_id: int = 0) -> Column:
    """The regions of one valid result, as :func:`box_regions` has them, in an array."""
    boxes = F.transform(F.arrays_zip("xyxy", "confidence", "class_id"),
                        lambda z, pos: F.struct(z["class_id"].alias("kind"), F.when(z["class_id"] == text_class_id, F.struct(*_region_columns(z, pos))).alias("region")))
    return F.transform(F.filter(boxes, lambda b: b["kind"] == text_class_id), lambda b: b["region"])


@dataclass
class BoxIngest:
    """Outputs of box ingestion: the region table and the quarantined results."""

    regions: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def ingest_box_results(box_detections: DataFrame, text_class_id: int | None = 0,
                       model_size: str | None = None) -> BoxIngest:
    """Validate raw box results and normalise the valid ones into text regions."""
    checked = check_box_results(distinct_box_results(box_detections, model_size), text_class_id)
    regions = box_regions(checked, text_class_id)
    quarantine = (checked.where(F.col("check") != VALID)
                  .select("result_id", "image_path", "frame_index", "model_size",
                          F.col("check").alias("reason")))
    return BoxIngest(regions=regions, quarantine=quarantine, checked=checked)


def text_regions(box_detections: DataFrame, model_size: str | None = "medium",
                 text_class_id: int | None = 0) -> DataFrame:
    """Text regions of valid results of one model size (all sizes for ``None``)."""
    return ingest_box_results(box_detections, text_class_id, model_size).regions


def box_validation_report(box_detections: DataFrame) -> DataFrame:
    """Distinct results per model size and first validation failure."""
    checked = check_box_results(distinct_box_results(
        box_detections, columns=["result_id", "model_size", "xyxy", "confidence", "class_id"]))
    return (checked.groupBy("model_size", F.col("check").alias("reason"))
            .agg(F.count(F.lit(1)).alias("results")))


def class_census(box_detections: DataFrame) -> DataFrame:
    """Boxes and mean confidence per model size and detected class.

    Only results whose three arrays are present and of equal size count; boxes are not
    otherwise checked.
    """
    results = distinct_box_results(
        box_detections, columns=["result_id", "model_size", "xyxy", "confidence", "class_id"])
    ok = (F.col("xyxy").isNotNull() & F.col("confidence").isNotNull() & F.col("class_id").isNotNull()
          & (F.size("xyxy") == F.size("confidence")) & (F.size("xyxy") == F.size("class_id")))
    boxes = (results.where(ok)
             .select("model_size", F.explode(F.arrays_zip("confidence", "class_id")).alias("z"))
             .select("model_size", F.col("z.class_id").alias("class_id"),
                     F.col("z.confidence").alias("confidence")))
    return (boxes.groupBy("model_size", "class_id")
            .agg(F.count(F.lit(1)).alias("boxes"), F.avg("confidence").alias("mean_confidence"))
            .select("model_size", "class_id", (F.col("class_id") == 0).alias("is_text"),
                    "boxes", "mean_confidence"))


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

# Common table expressions: distinct results, first failing check, and text boxes.
BOX_CTES = """
box_results AS (
  SELECT DISTINCT ON (result_id) result_id, image_path, frame_index, model_size, xyxy,
         confidence, class_id, emitted_at, received_at
  FROM box_detections ORDER BY result_id
),
box_checked AS (
  SELECT *, CASE
    WHEN xyxy IS NULL OR confidence IS NULL OR class_id IS NULL THEN 'null_field'
    WHEN len(xyxy) <> len(confidence) OR len(xyxy) <> len(class_id) THEN 'length_mismatch'
    WHEN len(list_filter(range(len(xyxy)), lambda i: coalesce(class_id[i + 1] = 0, false)
         AND (xyxy[i + 1] IS NULL OR len(xyxy[i + 1]) <> 4
              OR coalesce(list_bool_or(list_transform(xyxy[i + 1], lambda v: v IS NULL)), false)))) > 0
      THEN 'bad_box'
    WHEN len(list_filter(range(len(xyxy)), lambda i: coalesce(class_id[i + 1] = 0, false)
         AND coalesce(list_bool_or(list_transform(xyxy[i + 1], lambda v: isnan(v) OR isinf(v))), false))) > 0
      THEN 'non_finite'
    WHEN len(list_filter(range(len(xyxy)), lambda i: coalesce(class_id[i + 1] = 0, false)
         AND (xyxy[i + 1][3] < xyxy[i + 1][1] OR xyxy[i + 1][4] < xyxy[i + 1][2]))) > 0
      THEN 'inverted_box'
    ELSE 'valid' END AS reason
  FROM box_results
),
box_positions AS (
  SELECT *, unnest(range(len(xyxy))) AS i FROM box_checked WHERE reason = 'valid'
),
box_regions AS (
  SELECT result_id, CAST(i AS INTEGER) AS detection_index, image_path, frame_index, model_size,
         confidence[i + 1] AS confidence,
         xyxy[i + 1][1] AS x_min, xyxy[i + 1][2] AS y_min, xyxy[i + 1][3] AS x_max, xyxy[i + 1][4] AS y_max,
         [{'x': xyxy[i + 1][1], 'y': xyxy[i + 1][2]}, {'x': xyxy[i + 1][3], 'y': xyxy[i + 1][2]},
          {'x': xyxy[i + 1][3], 'y': xyxy[i + 1][4]}, {'x': xyxy[i + 1][1], 'y': xyxy[i + 1][4]}] AS polygon,
         'rfdetr-' || model_size AS source, 'rfdetr_text_baseline' AS detector
  FROM box_positions WHERE class_id[i + 1] = 0
),
medium_regions AS (SELECT * FROM box_regions WHERE model_size = 'medium')
"""

INGEST_BOX_RESULTS_SQL = f"WITH {BOX_CTES} SELECT * FROM box_regions"

BOX_VALIDATION_REPORT_SQL = f"""WITH {BOX_CTES}
SELECT model_size, reason, count(*) AS results FROM box_checked GROUP BY model_size, reason"""

CLASS_CENSUS_SQL = f"""WITH {BOX_CTES},
counted AS (
  SELECT model_size, unnest(class_id) AS class_id, unnest(confidence) AS confidence
  FROM box_results
  WHERE xyxy IS NOT NULL AND confidence IS NOT NULL AND class_id IS NOT NULL
    AND len(xyxy) = len(confidence) AND len(xyxy) = len(class_id)
)
SELECT model_size, class_id, class_id = 0 AS is_text, count(*) AS boxes, avg(confidence) AS mean_confidence
FROM counted GROUP BY model_size, class_id"""
