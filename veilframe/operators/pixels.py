"""Pixel work on frame tables, in Arrow batches with NumPy.

Spark has no expressions over packed pixel buffers, so these are the library's Python
stages.  Each runs as ``mapInArrow`` or an Arrow-backed pandas UDF over short batches
(see ``spark.sql.execution.arrow.maxRecordsPerBatch``), touches only the columns it
needs, and works one frame at a time with vectorised NumPy.  Frames are row-major
``height x width x channels`` uint8; channels follow ``mode``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilframe.functions.batches import short_batches
from veilframe.operators.dedup import drop_copies_of_wide_rows
from veilframe.schemas import MODE_CHANNELS

COLOUR_SAMPLES = {"L": 1, "BGR": 3, "RGB": 3, "BGRA": 3, "RGBA": 3}
INK_VALUE = 60  # the stand-in detector's ink level


def channels_of(mode: str = "mode") -> F.Column:
    m = F.col(mode)
    expr = F.when(m == "L", 1)
    for name, n in MODE_CHANNELS.items():
        if name != "L":
            expr = expr.when(m == name, n)
    return expr.cast("int")


def effective_mode(mode: str = "mode", frame_index: str = "frame_index") -> F.Column:
    """The stored pixel layout; a video frame with none recorded is BGR, as decoders emit."""
    return F.coalesce(F.col(mode), F.when(F.col(frame_index).isNotNull(), F.lit("BGR")))


def consistent_buffer(width="width", height="height", mode="mode", pixels="pixels") -> F.Column:
    """Positive size and a byte length of width * height * channels of the effective layout."""
    m = effective_mode(mode)
    ch = F.when(m == "L", 1).when(m.isin("BGR", "RGB"), 3).when(m.isin("BGRA", "RGBA"), 4)
    return ((F.col(width) > 0) & (F.col(height) > 0)
            & F.coalesce(F.octet_length(pixels) == F.col(width) * F.col(height) * ch, F.lit(False)))


def all_alpha_zero(pixels: str = "pixels") -> F.Column:
    """True when every fourth byte (the alpha sample of a 4-channel buffer) is 0.

    Evaluated in the JVM: the buffer's hex text is matched against whole 4-byte groups
    ending in ``00``.
    """
    return F.hex(F.col(pixels)).rlike("^([0-9A-F]{6}00)*$")


def load_still_images(frame_images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Still images with layout checks, and the undecodable ones.

    Returns (report, undecodable).  Every check, the transparency of 4-channel buffers
    included, is a JVM expression.
    """
    images = frame_images.where(F.col("frame_index").isNull())
    ch = channels_of()
    ok = consistent_buffer()
    four = ok & (ch == 4)
    report = images.select(
        "frame_id", "image_path", "mode", "width", "height", ch.alias("channels"),
        ok.alias("decodable"),
        F.when(four, all_alpha_zero()).otherwise(F.lit(False)).alias("fully_transparent"),
    ).dropDuplicates(["frame_id"])
    return report.drop("frame_id"), report.where(~F.col("decodable"))


def layout_from_length(width: str = "width", height: str = "height", pixels: str = "pixels") -> F.Column:
    """A layout with the buffer's channel count (L, RGB or RGBA), for frames with none recorded."""
    n = F.octet_length(pixels)
    area = F.col(width) * F.col(height)
    return (F.when(n == area, F.lit("L")).when(n == area * 3, F.lit("RGB"))
            .when(n == area * 4, F.lit("RGBA")))


def decodable_frames(frame_images: DataFrame, video_only: bool | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Decodable frames, one per frame_id, without shuffling rows stored once.

    ``mode`` is the effective layout (see :func:`effective_mode`); ``keep`` names
    further columns to carry along.
    """
    df = frame_images.where(consistent_buffer())
    stored = frame_images
    if video_only is True:
        df = df.where(F.col("frame_index").isNotNull())
    elif video_only is False:
        df = df.where(F.col("frame_index").isNull())
    df = df.select("frame_id", "video_id", "image_path", "frame_index", "width", "height",
                   effective_mode().alias("mode"), "pixels", *keep)
    return drop_copies_of_wide_rows(df, "frame_id", ids_from=stored)


@F.pandas_udf(T.BinaryType())
def _swap_red_blue(pixels: pd.Series, mode: pd.Series) -> pd.Series:
    out = []
    for buf, m in zip(pixels, mode):
        c = MODE_CHANNELS.get(m)
        if m in ("BGR", "BGRA"):
            a = np.frombuffer(buf, dtype=np.uint8).reshape(-1, c).copy()
            a[:, [0, 2]] = a[:, [2, 0]]
            out.append(a.tobytes())
        else:
            out.append(buf)
    return pd.Series(out, dtype=object)


def convert_frame_layout(frame_images: DataFrame) -> DataFrame:
    """Every decodable frame in RGB, RGBA or L: BGR and BGRA swap red and blue."""
    frames = decodable_frames(frame_images)
    new_mode = (F.when(F.col("mode") == "BGR", "RGB").when(F.col("mode") == "BGRA", "RGBA")
                .otherwise(F.col("mode")))
    swapped = F.when(F.col("mode").isin("BGR", "BGRA"), _swap_red_blue("pixels", "mode")) \
        .otherwise(F.col("pixels"))
    return frames.select("frame_id", "image_path", "frame_index", "width", "height",
                         new_mode.alias("mode"), swapped.alias("pixels"))


def frame_array(buf: bytes, width: int, height: int, mode: str) -> np.ndarray:
    """A read-only ``height x width x channels`` uint8 view of a packed frame buffer."""
    return np.frombuffer(buf, dtype=np.uint8).reshape(height, width, MODE_CHANNELS[mode])


def ink_extent(a: np.ndarray, mode: str):
    """((x_min, y_min, x_max, y_max), ink pixel count) of pixels whose colour samples all
    equal the ink level (alpha ignored), or ``None`` when the frame has no ink."""
    ink = (a[:, :, :COLOUR_SAMPLES[mode]] == INK_VALUE).all(axis=2)
    n = int(ink.sum())
    if n == 0:
        return None
    ys = np.flatnonzero(ink.any(axis=1))
    xs = np.flatnonzero(ink.any(axis=0))
    return (int(xs[0]), int(ys[0]), int(xs[-1]), int(ys[-1])), n


INK_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("image_path", T.StringType()),
    T.StructField("frame_index", T.LongType()), T.StructField("x_min", T.IntegerType()),
    T.StructField("y_min", T.IntegerType()), T.StructField("x_max", T.IntegerType()),
    T.StructField("y_max", T.IntegerType()), T.StructField("ink_pixels", T.LongType()),
])


def _ink_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stand-in detector: bounds of pixels whose colour samples all equal the ink level."""
    names = [f.name for f in INK_SCHEMA.fields]
    arrow_schema = pa.schema([("frame_id", pa.int64()), ("image_path", pa.string()),
                              ("frame_index", pa.int64()), ("x_min", pa.int32()), ("y_min", pa.int32()),
                              ("x_max", pa.int32()), ("y_max", pa.int32()), ("ink_pixels", pa.int64())])
    for batch in short_batches(batches):
        out = {n: [] for n in names}
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            w, h, mode = cols["width"][i], cols["height"][i], cols["mode"][i]
            found = ink_extent(frame_array(cols["pixels"][i], w, h, mode), mode)
            if found is None:
                continue
            (x0, y0, x1, y1), n = found
            for k, v in (("frame_id", cols["frame_id"][i]), ("image_path", cols["image_path"][i]),
                         ("frame_index", cols["frame_index"][i]), ("x_min", x0),
                         ("y_min", y0), ("x_max", x1), ("y_max", y1), ("ink_pixels", n)):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


def detect_ink_regions(frame_images: DataFrame) -> DataFrame:
    """Stand-in detector over every decodable frame and image: bounds of dark ink.

    Called once per frame (copies dropped first, without shuffling frames stored once).
    """
    from veilframe.functions.geometry import box_polygon
    frames = decodable_frames(frame_images).select(
        "frame_id", "image_path", "frame_index", "width", "height", "mode", "pixels")
    found = frames.mapInArrow(_ink_bounds, INK_SCHEMA)
    return found.select("frame_id", "image_path", "frame_index", "x_min", "y_min", "x_max", "y_max",
                        "ink_pixels", F.lit(1.0).alias("confidence"),
                        box_polygon("x_min", "y_min", "x_max", "y_max").alias("polygon"))


def fill_polygon(mask: np.ndarray, vertices) -> None:
    """Set the pixels of a polygon with integer vertices inside ``mask`` (even-odd rule).

    On each row ``y`` the edges with ``y_low <= y < y_high`` are crossed, the crossings
    sorted and paired, and each pair filled from ``floor(left)`` to ``ceil(right)``
    inclusive; every vertex and every horizontal edge is painted as well.  A rectangle
    therefore covers ``(x1 - x0 + 1) * (y1 - y0 + 1)`` pixels, the same as a box mask.
    Vertices must already lie inside the mask (clamped).
    """
    pts = [(int(v["x"]), int(v["y"])) for v in vertices]
    n = len(pts)
    if n == 0:
        return
    for x, y in pts:
        mask[y, x] = True
    edges = [(pts[i], pts[(i + 1) % n]) for i in range(n)]
    for (xa, ya), (xb, yb) in edges:
        if ya == yb:
            mask[ya, min(xa, xb):max(xa, xb) + 1] = True
    ys = [p[1] for p in pts]
    for y in range(min(ys), max(ys) + 1):
        crossings = []
        for (xa, ya), (xb, yb) in edges:
            lo, hi = (ya, yb) if ya < yb else (yb, ya)
            if ya != yb and lo <= y < hi:
                crossings.append(xa + (y - ya) * (xb - xa) / (yb - ya))
        crossings.sort()
        for left, right in zip(crossings[0::2], crossings[1::2]):
            mask[y, int(np.floor(left)):int(np.ceil(right)) + 1] = True


def polygon_spans(vertices) -> list[dict]:
    """The pixels that :func:`fill_polygon` sets, as inclusive rectangles in row order.

    A row has one rectangle for each run of pixels, and equal runs of neighbouring rows
    share one, so an upright box is a single rectangle.
    """
    if not len(vertices):
        return []
    left, top = min(v["x"] for v in vertices), min(v["y"] for v in vertices)
    mask = np.zeros((max(v["y"] for v in vertices) - top + 1, max(v["x"] for v in vertices) - left + 3), dtype=np.int8)
    fill_polygon(mask[:, 1:], [{"x": v["x"] - left, "y": v["y"] - top} for v in vertices])
    rows, starts = np.nonzero(np.diff(mask, axis=1) == 1)
    ends = np.nonzero(np.diff(mask, axis=1) == -1)[1]
    done, open_ = [], {}
    for y, first, last in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        span = open_.get((first, last))
        if span and span["y1"] == y + top - 1:
            span["y1"] += 1
        else:
            open_[first, last] = span = {"x0": first + left, "y0": y + top, "x1": last - 1 + left, "y1": y + top}
            done.append(span)
    return done


def _painter(carry: tuple[str, ...], out_schema: T.StructType):
    """Fill each frame's mask rectangles and polygons with its fill value (alpha to 255)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            cols = batch.to_pydict()
            out = {f.name: [] for f in out_schema.fields}
            for i in range(batch.num_rows):
                w, h, mode = cols["width"][i], cols["height"][i], cols["mode"][i]
                rects = cols["rects"][i] or []
                polys = (cols["polygons"][i] or []) if "polygons" in cols else []
                buf = cols["pixels"][i]
                count = 0
                if rects or polys:
                    c = MODE_CHANNELS[mode]
                    a = np.frombuffer(buf, dtype=np.uint8).reshape(h, w, c).copy()
                    mask = np.zeros((h, w), dtype=bool)
                    for r in rects:
                        mask[r["y0"]:r["y1"] + 1, r["x0"]:r["x1"] + 1] = True
                    for poly in polys:
                        fill_polygon(mask, poly)
                    a[mask, :COLOUR_SAMPLES[mode]] = cols["fill"][i]
                    if c == 4:
                        a[mask, 3] = 255
                    buf, count = a.tobytes(), int(mask.sum())
                out["frame_id"].append(cols["frame_id"][i])
                out["pixels"].append(buf)
                out["masked_positions"].append(count)
                for k in carry:
                    out[k].append(cols[k][i])
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def paint_rects(frames: DataFrame, rects: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Paint per-frame mask rectangles into frame pixels.

    ``frames`` has frame_id, width, height, mode, pixels (one row per frame_id);
    ``rects`` has frame_id, ``rects`` (inclusive integer rectangles within the frame),
    optionally ``polygons`` (integer vertex lists within the frame, scan-converted by
    :func:`fill_polygon`) and ``fill`` (0 or 255).  Frames without masks pass through
    unchanged.  ``carry`` names columns of either input to pass through to the output,
    so callers never join the painted pixels again.  The wide frame rows move at most
    once, by frame_id, and not at all when the mask table is small enough for the
    join to be broadcast.  Returns frame_id, pixels, masked_positions and ``carry``.
    """
    mask_cols = ["frame_id", "rects", "fill"] + [c for c in ("polygons",) if c in rects.columns]
    mask_cols += [c for c in carry if c in rects.columns and c not in mask_cols]
    frame_cols = ["frame_id", "width", "height", "mode", "pixels"]
    frame_cols += [c for c in carry if c in frames.columns and c not in frame_cols and c not in mask_cols]
    src = (frames.select(*frame_cols).join(rects.select(*mask_cols), "frame_id", "left")
           .withColumn("fill", F.coalesce(F.col("fill"), F.lit(0))))
    out_schema = T.StructType([
        T.StructField("frame_id", T.LongType()), T.StructField("pixels", T.BinaryType()),
        T.StructField("masked_positions", T.LongType())] + [src.schema[c] for c in carry])
    return src.mapInArrow(_painter(tuple(carry), out_schema), out_schema)


def mask_fill_value(mask_color: str) -> int:
    values = {"black": 0, "white": 255}
    if mask_color not in values:
        raise ValueError("mask_color must be 'black' or 'white'")
    return values[mask_color]


# --- reference SQL (DuckDB dialect) over the stored tables, used to test the jobs ---

_CHANNELS_SQL = ("CASE {m} WHEN 'L' THEN 1 WHEN 'BGR' THEN 3 WHEN 'RGB' THEN 3 "
                 "WHEN 'BGRA' THEN 4 WHEN 'RGBA' THEN 4 END")

LOAD_STILL_IMAGES_SQL = f"""WITH stills AS (
  SELECT DISTINCT ON (frame_id) *, {_CHANNELS_SQL.format(m='mode')} AS channels
  FROM frame_images WHERE frame_index IS NULL ORDER BY frame_id
),
checked AS (
  SELECT *, coalesce(width > 0 AND height > 0 AND octet_length(pixels) = width * height * channels, false)
         AS decodable, hex(pixels) AS hx
  FROM stills
)
SELECT image_path, mode, width, height, channels, decodable,
       CASE WHEN decodable AND channels = 4 THEN
         len(list_filter(range(octet_length(pixels) // 4), lambda k: substr(hx, 8 * k + 7, 2) <> '00')) = 0
       ELSE false END AS fully_transparent
FROM checked"""

DETECT_INK_REGIONS_SQL = f"""WITH frames AS (
  SELECT DISTINCT ON (frame_id) *, coalesce(mode, CASE WHEN frame_index IS NOT NULL THEN 'BGR' END) AS layout
  FROM frame_images ORDER BY frame_id
),
decodable AS (
  SELECT *, {_CHANNELS_SQL.format(m='layout')} AS ch, hex(pixels) AS hx FROM frames
  WHERE width > 0 AND height > 0
    AND octet_length(pixels) = width * height * {_CHANNELS_SQL.format(m='layout')}
),
ink AS (
  SELECT frame_id, image_path, frame_index, width,
         list_filter(range(width * height), lambda p:
           substr(hx, 2 * p * ch + 1, 2 * least(ch, 3)) = repeat('3C', least(ch, 3))) AS pos
  FROM decodable
)
SELECT frame_id, image_path, frame_index,
       CAST(list_min(list_transform(pos, lambda p: p % width)) AS INTEGER) AS x_min,
       CAST(list_min(list_transform(pos, lambda p: p // width)) AS INTEGER) AS y_min,
       CAST(list_max(list_transform(pos, lambda p: p % width)) AS INTEGER) AS x_max,
       CAST(list_max(list_transform(pos, lambda p: p // width)) AS INTEGER) AS y_max,
       CAST(len(pos) AS BIGINT) AS ink_pixels, CAST(1.0 AS DOUBLE) AS confidence,
       [{{'x': CAST(list_min(list_transform(pos, lambda p: p % width)) AS DOUBLE),
          'y': CAST(list_min(list_transform(pos, lambda p: p // width)) AS DOUBLE)}},
        {{'x': CAST(list_max(list_transform(pos, lambda p: p % width)) AS DOUBLE),
          'y': CAST(list_min(list_transform(pos, lambda p: p // width)) AS DOUBLE)}},
        {{'x': CAST(list_max(list_transform(pos, lambda p: p % width)) AS DOUBLE),
          'y': CAST(list_max(list_transform(pos, lambda p: p // width)) AS DOUBLE)}},
        {{'x': CAST(list_min(list_transform(pos, lambda p: p % width)) AS DOUBLE),
          'y': CAST(list_max(list_transform(pos, lambda p: p // width)) AS DOUBLE)}}] AS polygon
FROM ink WHERE len(pos) > 0"""
