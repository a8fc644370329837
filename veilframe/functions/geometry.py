"""Polygon and rectangle geometry as built-in Spark column expressions.

Everything here compiles to JVM expressions (array higher-order functions and math),
so geometry never leaves the executor JVM.  Polygons are ``array<struct<x,y>>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.schemas import POLYGON


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def box_polygon(x_min, y_min, x_max, y_max) -> Column:
    """Rectangle corners (x_min,y_min), (x_max,y_min), (x_max,y_max), (x_min,y_max)."""
    x0, y0, x1, y1 = (_col(c) for c in (x_min, y_min, x_max, y_max))

    def pt(x, y):
        return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))

    return F.array(pt(x0, y0), pt(x1, y0), pt(x1, y1), pt(x0, y1)).cast(POLYGON)


def polygon_xs(polygon) -> Column:
    return F.transform(_col(polygon), lambda p: p["x"])


def polygon_ys(polygon) -> Column:
    return F.transform(_col(polygon), lambda p: p["y"])


def polygon_bounds(polygon) -> dict[str, Column]:
    """x_min, y_min, x_max, y_max of a polygon's vertices (null for an empty one)."""
    poly = _col(polygon)
    return {
        "x_min": F.array_min(polygon_xs(poly)),
        "y_min": F.array_min(polygon_ys(poly)),
        "x_max": F.array_max(polygon_xs(poly)),
        "y_max": F.array_max(polygon_ys(poly)),
    }


def vertex_centroid(polygon) -> Column:
    """Plain mean of the vertices (not the area centroid); a left fold like ``sum``."""
    poly = _col(polygon)
    total = F.aggregate(
        poly,
        F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y")),
        lambda acc, p: F.struct((acc["x"] + p["x"]).alias("x"), (acc["y"] + p["y"]).alias("y")),
    )
    n = F.size(poly)
    # an empty polygon has no mean (null), so it stays empty instead of dividing by zero
    return F.when(n > 0, F.struct((total["x"] / n.cast("double")).alias("x"),
                                  (total["y"] / n.cast("double")).alias("y")))


def expand_polygon(polygon, pixels: float | Column = 0.0, ratio: float | Column = 0.0) -> Column:
    """Grow a polygon about its vertex centroid.

    With centroid c, offset o = p - c and d = |o|: p' = c + o*(1 + ratio) + (o/d)*pixels,
    the last term 0 when d = 0.  ``pixels`` therefore moves each vertex radially, which is
    not a uniform margin on elongated boxes.  The centroid is bound once per polygon.
    """
    poly = _col(polygon)
    px = pixels if isinstance(pixels, Column) else F.lit(float(pixels))
    rt = ratio if isinstance(ratio, Column) else F.lit(float(ratio))

    def grow(c):
        def vertex(p):
            ox = p["x"] - c["x"]
            oy = p["y"] - c["y"]
            d = F.sqrt(ox * ox + oy * oy)
            push_x = F.when(d == 0, F.lit(0.0)).otherwise(ox / d * px)
            push_y = F.when(d == 0, F.lit(0.0)).otherwise(oy / d * px)
            return F.struct((c["x"] + ox * (1.0 + rt) + push_x).alias("x"),
                            (c["y"] + oy * (1.0 + rt) + push_y).alias("y"))
        return F.transform(poly, vertex)

    # transform over a one-element array binds the centroid once per polygon
    return F.transform(F.array(vertex_centroid(poly)), grow)[0]


def clamp_polygon(polygon, width, height) -> Column:
    """Clamp each vertex to [0, width-1] x [0, height-1]; vertices outside collapse onto the edge."""
    poly = _col(polygon)
    w = _col(width).cast("double")
    h = _col(height).cast("double")
    return F.transform(poly, lambda p: F.struct(
        F.least(F.greatest(p["x"], F.lit(0.0)), w - 1.0).alias("x"),
        F.least(F.greatest(p["y"], F.lit(0.0)), h - 1.0).alias("y"),
    ))


def clamped_pixel_box(x_min, y_min, x_max, y_max, width, height) -> Column:
    """Integer pixel bounds (inclusive) of a box clamped to the frame and floored."""
    w = _col(width).cast("double")
    h = _col(height).cast("double")

    def cl(v, hi):
        return F.floor(F.least(F.greatest(_col(v).cast("double"), F.lit(0.0)), hi - 1.0)).cast("long")

    return F.struct(cl(x_min, w).alias("x0"), cl(y_min, h).alias("y0"),
                    cl(x_max, w).alias("x1"), cl(y_max, h).alias("y1"))


def rect_area(x_min, y_min, x_max, y_max) -> Column:
    return (_col(x_max) - _col(x_min)) * (_col(y_max) - _col(y_min))


def rect_iou(a: tuple, b: tuple) -> Column:
    """Intersection over union of two axis-aligned rectangles, 0 when the union area is 0.

    ``a`` and ``b`` are (x_min, y_min, x_max, y_max) column tuples.
    """
    ax0, ay0, ax1, ay1 = (_col(c) for c in a)
    bx0, by0, bx1, by1 = (_col(c) for c in b)
    iw = F.greatest(F.lit(0.0), F.least(ax1, bx1) - F.greatest(ax0, bx0))
    ih = F.greatest(F.lit(0.0), F.least(ay1, by1) - F.greatest(ay0, by0))
    inter = iw * ih
    union = (ax1 - ax0) * (ay1 - ay0) + (bx1 - bx0) * (by1 - by0) - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def union_positions(rects: Column | str) -> Column:
    """Number of integer pixel positions covered by a list of inclusive rectangles.

    ``rects`` is ``array<struct<x0,y0,x1,y1>>`` of longs with x1 >= x0 and y1 >= y0;
    overlaps count once.  The rows are cut into horizontal bands at every rectangle edge;
    in each band the x-intervals of the rectangles spanning it are merged after sorting.
    """
    r = rects if isinstance(rects, str) else None
    if r is None:
        raise TypeError("union_positions takes the SQL name of an array column")
    return F.expr(f"""
      CASE WHEN {r} IS NULL OR size({r}) = 0 THEN CAST(0 AS BIGINT) ELSE
      transform(array(array_sort(array_distinct(flatten(
          transform({r}, q -> array(q.y0, q.y1 + 1)))))), ys ->
        aggregate(sequence(0, size(ys) - 2), CAST(0 AS BIGINT), (acc, i) ->
          acc + (ys[i + 1] - ys[i]) * aggregate(
            array_sort(transform(
              filter({r}, q -> q.y0 <= ys[i] AND q.y1 + 1 >= ys[i + 1]),
              q -> named_struct('s', CAST(q.x0 AS BIGINT), 'e', CAST(q.x1 + 1 AS BIGINT)))),
            named_struct('total', CAST(0 AS BIGINT), 'reach', CAST(-9223372036854775000 AS BIGINT)),
            (st, iv) -> named_struct(
              'total', st.total + greatest(CAST(0 AS BIGINT), iv.e - greatest(iv.s, st.reach)),
              'reach', greatest(st.reach, iv.e)),
            st -> st.total)))[0]
      END""")


def clip_rects_to(rects: str, x0: str, y0: str, x1: str, y1: str) -> Column:
    """Intersect each inclusive rectangle of ``rects`` with one rectangle; drop empty ones."""
    return F.expr(f"""
      filter(transform(coalesce({rects}, array()), q -> named_struct(
          'x0', greatest(q.x0, {x0}), 'y0', greatest(q.y0, {y0}),
          'x1', least(q.x1, {x1}), 'y1', least(q.y1, {y1}))),
        q -> q.x0 <= q.x1 AND q.y0 <= q.y1)""")


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))
