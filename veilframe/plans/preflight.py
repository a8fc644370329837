"""Check video files before a masking run: what their headers say, and how far they can be read."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.plans.video_files import RUN_BATCHES, list_runs
from veilframe.session import scratch_path, task_count
from veilframe.sinks.storage import open_store
from veilframe.sources.video import positive_or_zero, resolved_fps
from veilframe.sources.video_file import count_readable

_RUN = "video_id long, path string, fps double, width int, height int, stated long, run int, error string, readable long, broken boolean"


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        readable, broken = [], []
        for location, run, error in zip(*(batch.column(name).to_pylist() for name in ("location", "run", "error"))):
            found, failed = (0, False) if error else count_readable(*open_store(location), run * RUN_BATCHES, RUN_BATCHES)
            readable.append(found)
            broken.append(failed)
        columns = {name: batch.column(name) for name in ("video_id", "path", "fps", "width", "height", "stated", "run", "error")}
        columns |= {"readable": pa.array(readable, pa.int64()), "broken": pa.array(broken, pa.bool_())}
        yield pa.RecordBatch.from_pydict(columns)


def preflight_video_files(videos: DataFrame) -> DataFrame:
    """One row per file of ``videos`` (``video_id``, unique, ``path`` and ``location``), with its ``status``:

    ``missing``, ``unopenable`` (no readable header), ``empty`` (no readable frame), ``cut_short``
    (fewer readable frames than the header states, or an unreadable one) or ``ok``.

    ``fps``, ``width`` and ``height`` are the header's, with the usual fallbacks;
    ``header_frames`` is null if the header states none; ``readable_frames`` are those before the
    first unreadable one, and ``seconds`` their length.  All are null for files that are missing
    or can't be opened.  Files are read a run of frames per task, and no picture leaves it.
    """
    spark, out = videos.sparkSession, scratch_path(videos.sparkSession, "preflight")
    tasks = task_count(spark)
    list_runs(videos).repartition(tasks, "video_id", "run").mapInArrow(_read_runs, _RUN).write.parquet(out)
    runs = spark.read.parquet(out)
    broken = runs.where("broken").groupBy("video_id").agg(F.min("run").alias("last"))
    readable = (runs.join(broken, "video_id", "left").where("last is null or run <= last")
                .groupBy("video_id").agg(F.sum("readable").alias("readable_frames"), F.first("last").isNotNull().alias("broken")))
    opened = F.col("error").isNull()
    status = (F.when(~opened, F.col("error")).when(F.col("readable_frames") == 0, "empty")
              .when(F.col("broken") | (F.col("readable_frames") < F.col("stated")), "cut_short").otherwise("ok"))
    known = lambda value, name: F.when(opened, value).alias(name)
    return runs.where("run = 0").drop("readable", "broken").join(readable, "video_id").select(
        "video_id", "path", status.alias("status"), known(resolved_fps("fps"), "fps"), known(positive_or_zero("width"), "width"),
        known(positive_or_zero("height"), "height"), known(F.col("stated"), "header_frames"), known(F.col("readable_frames"), "readable_frames"),
        known(F.col("readable_frames") / resolved_fps("fps"), "seconds"))
