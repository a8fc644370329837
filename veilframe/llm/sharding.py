"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.llm.storage import stored


def size_balanced_shards(rows: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """Cut rows, in ascending ``order``, into contiguous shards of nearly equal total ``size``.

    Rows are range-partitioned; each partition's total gives the others their starting
    sum, so no task sees more than its own rows.  A row belongs to the shard in which its
    middle byte lies.  Adds ``shard`` (from 0) and ``slot`` (place within the shard,
    gapless from 0); columns of these names are replaced.  Null order values come first,
    rows with equal ones stay together in any order, and an empty table stays empty.  A
    row larger than a shard's share leaves a shard small or empty.  Pass only the columns
    that are needed: all of them are shuffled.
    """
    part, before, rows_before, total = "_part", "_size_before", "_rows_before", "_total"
    placed = stored(rows.drop("shard", "slot").repartitionByRange(F.col(order).asc_nulls_first()).withColumn(part, F.spark_partition_id()), "sharding")
    totals = placed.groupBy(part).agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    totals = totals.select(
        part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias(before),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(rows_before),
        F.sum("_size").over(Window.partitionBy()).alias(total))
    within = Window.partitionBy(part).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col(before) + F.sum(size).over(within) - F.col(size) / 2
    cut = stored(
        placed.join(F.broadcast(totals), part)
        .withColumn("shard", F.least(F.floor(middle * shards / F.col(total)), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col(rows_before) + F.row_number().over(within))
        .drop(part, before, rows_before, total), "sharding")
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row for each shard
    return cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("_row") - F.col("_first")).drop("_row", "_first")
