"""Shared folders for intermediate tables and files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def kept_folder(spark: SparkSession, purpose: str) -> str:
    """A folder below the one that the driver and all executors share; its name is the same in every run.

    That is ``spark.checkpoint.dir``; where it is unset, a folder beside the warehouse
    becomes the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name beside those of :func:`kept_folder`."""
    return f"{kept_folder(spark, purpose)}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back, which cuts its lineage."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, names: list[str], added: str) -> str:
    """Schema text of some columns of a table and of added ones, all nullable."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*names).schema), added])
