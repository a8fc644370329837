"""Read back what past masking runs wrote: prediction lines and summaries.

A run's folder holds ``predictions/text_regions.jsonl`` and ``summary.json``, each a file or
a folder of part files.  A run that was stopped has no summary, and its last line may be cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.paths import PREDICTIONS_FILE
from veilframe.session import scratch_path
from veilframe.sinks.storage import any_match, path_within_store

SUMMARY_FILE = "summary.json"

_REGION = ("struct<polygon:array<array<double>>,bbox_xyxy:array<double>,confidence:double,source:string,detector:string,"
           "detection_index:int,metadata:struct<detection_index:int>>")
_FRAME = f"struct<image_path:string,frame_index:bigint,width:int,height:int,regions:array<{_REGION}>>"


@dataclass
class PastRuns:
    """A row per run, and the regions of complete runs."""

    runs: DataFrame
    regions: DataFrame


def _run_dir(spark: SparkSession, folder: str, artifact: str) -> F.Column:
    """The run's path below ``folder``, from the path of the artifact file that a row was read from."""
    # file paths are URL-encoded, in which a plus sign stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    above = path_within_store(spark, folder).rstrip("/") + "/"
    below = F.substr(path, F.instr(path, above) + F.lit(len(above)))
    return F.regexp_extract(below, rf"(?s)^(.*?)/{artifact.replace('.', '[.]')}(/.*)?$", 1)


def _lines(spark: SparkSession, folder: str, runs: str) -> DataFrame:
    """Each line that isn't blank, as ``frame``: null unless the line is one whole JSON object."""
    pattern = f"{folder}/{runs}/{PREDICTIONS_FILE}"
    if not any_match(spark, pattern):
        return spark.createDataFrame([], f"run_dir string, frame {_FRAME}")
    text = spark.read.option("recursiveFileLookup", "true").text(pattern)
    # within brackets, a line with anything after its object isn't a list of one object
    parsed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), f"array<{_FRAME}>")
    whole = F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(parsed) == 1)
    return (text.where(F.col("value").rlike(r"\S"))
            .select(_run_dir(spark, folder, PREDICTIONS_FILE).alias("run_dir"), F.when(whole, parsed[0]).alias("frame")))


def _summaries(spark: SparkSession, folder: str, runs: str) -> DataFrame:
    """Counts of each run's summary; those of a run over several videos are added up."""
    pattern = f"{folder}/{runs}/{SUMMARY_FILE}"
    if not any_match(spark, pattern):
        return spark.createDataFrame([], "run_dir string, summary_frames long, summary_regions long, summarised boolean")
    read = (spark.read.schema("frame_count long, text_region_count long").option("multiLine", "true")
            .option("recursiveFileLookup", "true").json(pattern))
    return (read.select(_run_dir(spark, folder, SUMMARY_FILE).alias("run_dir"), "frame_count", "text_region_count")
            .groupBy("run_dir").agg(F.sum("frame_count").alias("summary_frames"), F.sum("text_region_count").alias("summary_regions"))
            .withColumn("summarised", F.lit(True)))


def load_runs(spark: SparkSession, folder: str, runs: str = "*") -> PastRuns:
    """Load the files of all runs below ``folder`` whose path there fits the glob ``runs``.

    ``runs`` of the result has a row per run with at least one prediction line or a summary:

    - ``frames``: lines that are one whole JSON object; ``bad_lines``: other lines, blank ones left out;
    - ``regions``: regions on all frames;
    - ``summary_frames``, ``summary_regions``: the summary's counts, null without one;
    - ``status``: ``stopped`` without a summary, ``complete`` if no line is bad and both counts
      agree, else ``mismatch``.

    ``regions`` has a row per region of complete runs only, since others may lack some.  Both
    tables are written below the checkpoint folder, so a run that goes on has no effect on them.
    """
    folder, out = folder.rstrip("/"), scratch_path(spark, "past-runs")
    lines = _lines(spark, folder, runs)
    counted = lines.groupBy("run_dir").agg(
        F.count("frame").alias("frames"), F.count_if(F.col("frame").isNull()).alias("bad_lines"),
        F.coalesce(F.sum(F.size(F.coalesce("frame.regions", F.array().cast(f"array<{_REGION}>")))), F.lit(0)).cast("long").alias("regions"))
    none = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("frames", "bad_lines", "regions")]
    both = counted.join(_summaries(spark, folder, runs), "run_dir", "full").select("run_dir", *none, "summary_frames", "summary_regions", "summarised")
    agree = (F.col("bad_lines") == 0) & F.col("summary_frames").eqNullSafe(F.col("frames")) & F.col("summary_regions").eqNullSafe(F.col("regions"))
    status = F.when(F.col("summarised").isNull(), "stopped").when(agree, "complete").otherwise("mismatch")
    both.withColumn("status", status).drop("summarised").write.parquet(f"{out}/runs")
    table = spark.read.parquet(f"{out}/runs")

    complete = table.where("status = 'complete'").select("run_dir")
    regions = (lines.join(complete, "run_dir", "left_semi")
               .select("run_dir", "frame.image_path", "frame.frame_index", F.posexplode("frame.regions").alias("position", "r"))
               .select("run_dir", "image_path", "frame_index", "position",
                       F.coalesce("r.detection_index", "r.metadata.detection_index").alias("detection_index"), "r.confidence",
                       *(F.get("r.bbox_xyxy", F.lit(i)).alias(side) for i, side in enumerate(("x_min", "y_min", "x_max", "y_max"))),
                       F.transform("r.polygon", lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y"))).alias("polygon"),
                       "r.source", "r.detector"))
    regions.write.parquet(f"{out}/regions")
    return PastRuns(table, spark.read.parquet(f"{out}/regions"))
