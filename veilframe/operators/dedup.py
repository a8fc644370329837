"""Dropping stored copies of rows.

Result transports redeliver rows and frame decoders can store a frame twice; copies are
equal rows sharing one id.  For narrow rows a plain ``dropDuplicates`` is right.  Frame
rows carry whole pictures, so :func:`drop_copies_of_wide_rows` never shuffles them: a
narrow pass over the id column (and each row's file and position) picks one stored copy
of every repeated id, and the wide scan keeps the rows not repeated plus the picked
copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# Largest set of repeated ids that is broadcast to the scan tasks.  Beyond it the
# repeated ids are joined with a shuffle of the id column instead.
BROADCAST_ID_LIMIT = 2_000_000


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal key are equal copies."""
    return df.dropDuplicates([key])


def _located(df: DataFrame, key: str) -> DataFrame | None:
    """The key with each row's file and row position, or None when not read from files."""
    try:
        return df.select(key, F.struct(F.col("_metadata.file_path").alias("f"),
                                       F.col("_metadata.row_index").alias("r")).alias("_at"))
    except AnalysisException:
        return None


def drop_copies_of_wide_rows(df: DataFrame, key: str, broadcast_limit: int = BROADCAST_ID_LIMIT,
                             ids_from: DataFrame | None = None) -> DataFrame:
    """One row per ``key`` without shuffling the wide columns.

    The ids occurring more than once are found from the key column alone (map-side
    partial counts), together with the stored position of the copy to keep.  When the
    repeated-id table is within ``broadcast_limit`` rows it is broadcast and the wide
    rows are filtered in the same single scan.  Otherwise, or for DataFrames not read
    from files, rows whose id occurs once pass through where they were read and only
    the repeated rows are shuffled to drop their copies.

    ``ids_from`` is the stored table ``df`` was filtered and projected from; repeats are
    then found from its key column alone, so the narrow pass never evaluates filters
    that read wide columns.  Copies are equal rows, so both pass or fail any filter.
    """
    located = _located(ids_from if ids_from is not None else df, key)
    if located is not None:
        picked = (located.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_keep"))
                  .where(F.col("_n") > 1).select(key, "_keep"))
        picked = picked.checkpoint(eager=True)
        n_picked = picked.count()
        if n_picked == 0:
            return df
        if n_picked <= broadcast_limit:
            at = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
            return (df.withColumn("_at", at).join(F.broadcast(picked), key, "left")
                    .where(F.col("_keep").isNull() | (F.col("_at") == F.col("_keep")))
                    .drop("_at", "_keep"))
    repeated = (df.select(key).groupBy(key).count()
                .where(F.col("count") > 1).select(key))
    repeated = repeated.checkpoint(eager=True)
    n_repeated = repeated.count()
    if n_repeated == 0:
        return df
    if n_repeated <= broadcast_limit:
        repeated = F.broadcast(repeated)
    once = df.join(repeated, key, "left_anti")
    twice = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return once.unionByName(twice)
