"""Exact rectangle matching by IoU as a grid-partitioned equi-join.

Two axis-aligned rectangles with IoU >= t overlap in at least t of each one's extent
along each axis, so their largest side lengths differ by at most a factor 1/t.  Each
rectangle is given a size level ``floor(log2(side / BASE))`` and inserted into the grids
of its own level and the next ``m = ceil(log2(1/t))`` levels, where a grid's cells are
larger than any rectangle of that level (so a rectangle covers at most 2 x 2 cells).
Any matching pair shares a cell in the grid of the larger level; it is emitted only from
the cell holding the lower-left corner of its intersection, so each pair appears once.
Work is bounded by a constant number of cells per rectangle: there is no all-pairs scan
of a frame and no cap on candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.geometry import is_finite, rect_iou

BASE = 16.0
RECT = ["x_min", "y_min", "x_max", "y_max"]


def _exact_floor_log2(v: F.Column) -> F.Column:
    g = F.floor(F.log2(v))
    return (F.when(F.pow(F.lit(2.0), g + 1) <= v, g + 1)
            .when(F.pow(F.lit(2.0), g) > v, g - 1).otherwise(g))


def _with_cells(df: DataFrame, extra_levels: int, prefix: str) -> DataFrame:
    side = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    level = F.when(side < 2 * BASE, F.lit(0)).otherwise(_exact_floor_log2(side / BASE)).cast("int")
    df = df.withColumn(f"{prefix}level", level)
    lv = F.col(f"{prefix}level")
    df = df.withColumn("grid", F.explode(F.sequence(lv, lv + extra_levels)))
    cell = F.lit(BASE) * F.pow(F.lit(2.0), F.col("grid") + 1)
    df = df.withColumn("_cell", cell)
    df = df.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x_min") / F.col("_cell")).cast("long"),
                                                  F.floor(F.col("x_max") / F.col("_cell")).cast("long"))))
    df = df.withColumn("cy", F.explode(F.sequence(F.floor(F.col("y_min") / F.col("_cell")).cast("long"),
                                                  F.floor(F.col("y_max") / F.col("_cell")).cast("long"))))
    return df.drop("_cell")


def iou_matches(left: DataFrame, right: DataFrame, keys: list[str], threshold: float = 0.5,
                left_prefix: str = "a_", right_prefix: str = "b_") -> DataFrame:
    """All pairs of rectangles with equal ``keys`` and IoU >= ``threshold``.

    Both inputs have the ``keys``, ``x_min``, ``y_min``, ``x_max``, ``y_max`` and any
    payload columns; payload and rectangle columns come out prefixed.  Rectangles with a
    null or non-finite bound never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    m = max(1, math.ceil(math.log2(1.0 / threshold)))

    def prep(df: DataFrame, prefix: str) -> DataFrame:
        ok = F.lit(True)
        for c in RECT:
            ok = ok & is_finite(F.col(c))
        cells = _with_cells(df.where(ok), m, prefix)
        renamed = [F.col(c).alias(prefix + c) for c in df.columns if c not in keys]
        return cells.select(*keys, "grid", "cx", "cy", F.col(prefix + "level"), *renamed)

    a = prep(left, left_prefix)
    b = prep(right, right_prefix)
    j = a.join(b, keys + ["grid", "cx", "cy"])
    cell = F.lit(BASE) * F.pow(F.lit(2.0), F.col("grid") + 1)
    px = F.greatest(F.col(left_prefix + "x_min"), F.col(right_prefix + "x_min"))
    py = F.greatest(F.col(left_prefix + "y_min"), F.col(right_prefix + "y_min"))
    lp, rp = left_prefix, right_prefix
    iou = rect_iou(tuple(lp + c for c in RECT), tuple(rp + c for c in RECT))
    # each pair is kept in one grid (the smaller level of the two) and one cell of it
    return (j.where(F.col("grid") == F.greatest(F.col(lp + "level"), F.col(rp + "level")))
            .where((F.floor(px / cell) == F.col("cx")) & (F.floor(py / cell) == F.col("cy")))
            .withColumn("iou", iou)
            .where(F.col("iou") >= threshold)
            .drop("grid", "cx", "cy", lp + "level", rp + "level"))
