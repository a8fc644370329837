"""Reading the service's stored tables.

Every table is a Parquet dataset named after the table below one root folder.  Readers
return lazy DataFrames so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "video_sources", "frame_images", "box_detections", "polygon_payloads",
    "redaction_requests", "annotated_regions", "detector_models",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazy access to the tables below one root folder, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
