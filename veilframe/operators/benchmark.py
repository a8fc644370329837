"""Precision, recall and average precision of text detectors against human annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.operators.boxes import VALID, box_regions
from veilframe.operators.polygons import PolygonIngest, keep_rows, resolved_image_path
from veilframe.operators.quality import annotation_rects, valid_results
from veilframe.operators.spatial import RECT, iou_matches
from veilframe.schemas import BOX_SOURCE_PREFIX

FRAME = ["image_path", "frame_index"]
IOU = 0.5


def distinct_truths(annotated_regions: DataFrame) -> DataFrame:
    """Outlined text, once: annotations of 3 or more points that match no earlier one of their frame."""
    outlined = annotation_rects(annotated_regions.where(F.size("polygon") >= 3)).select("annotation_id", *FRAME, *RECT)
    again = iou_matches(outlined, outlined, FRAME, IOU).where("a_annotation_id < b_annotation_id")
    return outlined.join(again.select(F.col("b_annotation_id").alias("annotation_id")), "annotation_id", "left_anti")


def detector_output(box_detections: DataFrame, polygons: PolygonIngest) -> tuple[DataFrame, DataFrame]:
    """Frames with a valid result of each detector, and all regions that it found."""
    checked = valid_results(box_detections)
    frames = checked.where(F.col("check") == VALID).select(F.concat(F.lit(BOX_SOURCE_PREFIX), "model_size").alias("detector"), *FRAME)
    payloads = keep_rows(polygons.parsed, F.col("check") == VALID).select(F.col("model_name").alias("detector"), resolved_image_path().alias("image_path"), "frame_index")
    region = lambda found, result, place: found.select(F.col("source").alias("detector"), *FRAME, F.col(result).alias("result"), F.col(place).alias("place"), "confidence", *RECT)
    regions = region(box_regions(checked), "result_id", "detection_index").unionByName(region(polygons.regions, "payload_id", "region_index"))
    return frames.unionByName(payloads).distinct(), regions


def hits(predictions: DataFrame, truths: DataFrame) -> DataFrame:
    """Predictions that take a truth: by falling ``score``, each takes the best free one on its frame.

    Only pairs of sufficient overlap are gathered, a frame at a time.
    """
    own = F.struct(F.col("a_result").alias("result"), F.col("a_place").alias("place"))
    pair = F.struct((-F.col("a_score")).alias("low"), own.alias("own"), (-F.col("iou")).alias("apart"), F.col("b_annotation_id").alias("truth"))
    pairs = iou_matches(predictions, truths, ["detector", *FRAME], IOU).groupBy("detector", *FRAME).agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    # Pairs come by prediction, best truth first; a pair counts if neither side is taken.
    taken = F.aggregate(
        "pairs", F.filter("pairs", lambda p: F.lit(False)),
        lambda done, p: F.when(F.exists(done, lambda d: (d["own"] == p["own"]) | (d["truth"] == p["truth"])), done).otherwise(F.array_append(done, p)))
    return pairs.select("detector", F.explode(taken).alias("hit")).select("detector", "hit.own.*", F.lit(1).alias("hit"))


def average_precision(steps: DataFrame, partitions: int) -> DataFrame:
    """Per detector, the sum over ``steps`` of hits times the best precision at that or a lower score.

    ``steps`` has ``detector``, ``score``, ``n`` and ``hits``.  Running totals are made within
    ranges of scores and completed with the totals of earlier ranges, so no task sees all
    scores of a detector.
    """
    ranged = steps.repartitionByRange(partitions, F.col("detector"), F.col("score").desc()).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("detector").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("detector").orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    down = Window.partitionBy("detector", "range").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy("detector", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    earlier = ranged.groupBy("detector", "range").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "detector", "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "hits")))
    precise = ranged.join(earlier, ["detector", "range"]).withColumn(
        "precision", (F.sum("hits").over(down) + F.col("hits_before")) / (F.sum("n").over(down) + F.col("n_before")))
    later = precise.groupBy("detector", "range").agg(F.max("precision").alias("best")).select("detector", "range", F.max("best").over(after).alias("best_later"))
    best = F.greatest(F.max("precision").over(up), "best_later")
    return precise.join(later, ["detector", "range"]).withColumn("best", best).groupBy("detector").agg(F.sum(F.col("hits") * F.col("best")).alias("area"))


def detector_benchmark(annotated_regions: DataFrame, box_detections: DataFrame, polygons: PolygonIngest) -> DataFrame:
    """Score every detector on the annotated frames for which it has a valid result.

    Regions count by their bounding rectangles.  A prediction is a hit if it takes a truth
    with an intersection over union of 0.5 or more; see :func:`hits`.  Null and NaN scores
    are the lowest.  Returns ``detector``, ``frames``, ``truths``, ``predictions``, ``hits``,
    ``precision`` (null without predictions), ``recall`` and ``average_precision``.
    """
    truths = distinct_truths(annotated_regions).checkpoint()
    frames, regions = detector_output(box_detections, polygons)
    frames = frames.join(truths.select(*FRAME).distinct(), FRAME, "left_semi").checkpoint()
    lowest = F.lit(float("-inf"))
    scored = regions.join(frames, ["detector", *FRAME], "left_semi").withColumn("score", F.coalesce(F.nanvl("confidence", lowest), lowest)).drop("confidence").checkpoint()
    own_truths = truths.join(frames, FRAME)
    found = scored.join(hits(scored, own_truths), ["detector", "result", "place"], "left").groupBy("detector", "score").agg(F.count("*").alias("n"), F.count("hit").alias("hits")).checkpoint()
    totals = found.groupBy("detector").agg(F.sum("n").alias("predictions"), F.sum("hits").alias("hits"))
    out = (frames.groupBy("detector").agg(F.count("*").alias("frames")).join(own_truths.groupBy("detector").agg(F.count("*").alias("truths")), "detector")
           .join(totals, "detector", "left").join(average_precision(found, annotated_regions.sparkSession.sparkContext.defaultParallelism), "detector", "left"))
    count = lambda name: F.coalesce(name, F.lit(0))
    return out.select("detector", "frames", "truths", count("predictions").alias("predictions"), count("hits").alias("hits"), (F.col("hits") / F.col("predictions")).alias("precision"),
                      (count("hits") / F.col("truths")).alias("recall"), (count("area") / F.col("truths")).alias("average_precision"))
