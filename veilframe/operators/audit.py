"""Check masked pictures for text that is still visible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.geometry import clamped_pixel_box
from veilframe.operators.boxes import BOX_CTES, text_regions
from veilframe.operators.masks import check_growth, decoded_frames, frame_mask_rects, grown_clamped, regions_on_frames
from veilframe.operators.pixels import COLOUR_SAMPLES, INK_VALUE, consistent_buffer, decodable_frames, frame_array, polygon_spans

_BOUNDS = ["x_min", "y_min", "x_max", "y_max"]


def _remaining_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mask and search one picture at a time; only bounds and counts leave the task."""
    kinds = [("frame_id", pa.int64()), ("image_path", pa.string()), ("frame_index", pa.int64()), ("text_positions", pa.int64()), ("visible_positions", pa.int64()),
             *((side, pa.int32()) for side in _BOUNDS)]
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            mode = row["mode"].as_py()
            picture = frame_array(row["pixels"].as_buffer(), row["width"].as_py(), row["height"].as_py(), mode)
            text = (picture[:, :, :COLOUR_SAMPLES[mode]] == INK_VALUE).all(axis=2)
            before = int(text.sum())
            for rect in row["rects"].as_py() or []:
                text[rect["y0"]:rect["y1"] + 1, rect["x0"]:rect["x1"] + 1] = False
            ys, xs = np.nonzero(text)
            if len(ys):
                found.append((row["frame_id"].as_py(), row["image_path"].as_py(), row["frame_index"].as_py(), before, len(ys), int(xs.min()), int(ys.min()), int(xs.max()), int(ys.max())))
        columns = list(zip(*found)) or [()] * len(kinds)
        yield pa.record_batch([pa.array(values, kind) for values, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])


def residual_text(frame_images: DataFrame, box_detections: DataFrame, model_size: str = "medium") -> tuple[DataFrame, DataFrame]:
    """Frames and images on which text shows after masking, and those that can't be audited.

    Masks are the clamped text boxes of one model size; text is dark ink, whose colour samples
    all have one value.  Pictures are scanned once, masked and searched in the same pass.
    Returns one row per picture with visible text, with the number of its text positions
    before and after masking and the bounds of those that are left; and the ``frame_id``,
    path, size and layout of pictures whose buffer doesn't fit their size.
    """
    on_frames = regions_on_frames(text_regions(box_detections, model_size), decoded_frames(frame_images))
    pictures = decodable_frames(frame_images).join(frame_mask_rects(on_frames), "frame_id", "left")
    left = pictures.select("frame_id", "image_path", "frame_index", "width", "height", "mode", "pixels", "rects").mapInArrow(
        _remaining_text, "frame_id long, image_path string, frame_index long, text_positions long, visible_positions long, x_min int, y_min int, x_max int, y_max int")
    skipped = frame_images.where(~F.coalesce(consistent_buffer(), F.lit(False))).select("frame_id", "image_path", "frame_index", "width", "height", "mode").dropDuplicates(["frame_id"])
    return left, skipped


def _uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each rectangle's positions, and those that no painted run of its polygon covers."""
    keys = ["payload_id", "region_index", "frame_id"]
    for batch in batches:
        areas, left = [], []
        for rect, mask in zip(batch.column("rect").to_pylist(), batch.column("mask").to_pylist()):
            area = (rect["x1"] - rect["x0"] + 1) * (rect["y1"] - rect["y0"] + 1)
            covered = sum(max(0, min(s["x1"], rect["x1"]) - max(s["x0"], rect["x0"]) + 1) * max(0, min(s["y1"], rect["y1"]) - max(s["y0"], rect["y0"]) + 1)
                          for s in polygon_spans(mask))
            areas.append(area)
            left.append(area - covered)
        yield pa.record_batch([*(batch.column(key) for key in keys), pa.array(areas, pa.int64()), pa.array(left, pa.int64())], [*keys, "rectangle_positions", "uncovered_positions"])


def uncovered_corners(regions: DataFrame, frame_images: DataFrame, expand_pixels: float = 0.0, expand_ratio: float = 0.0) -> DataFrame:
    """Pixels of slanted text's bounding rectangle that its polygon mask leaves unpainted.

    ``regions`` are polygon regions; those with level and upright edges only are left out.
    One row per region and decoded frame: ``rectangle_positions`` within the polygon's own
    bounds, clamped to the frame, and ``uncovered_positions``, those outside the mask, which
    is grown and clamped as in masking runs.  Shows how much margin slanted masks need.
    """
    check_growth(expand_pixels, expand_ratio)
    slanted = F.expr("exists(sequence(0, size(polygon) - 1), i -> polygon[i].x != polygon[(i + 1) % size(polygon)].x AND polygon[i].y != polygon[(i + 1) % size(polygon)].y)")
    corner = lambda p: F.struct(F.floor(p["x"]).cast("long").alias("x"), F.floor(p["y"]).cast("long").alias("y"))
    return (regions_on_frames(regions.where(slanted), decoded_frames(frame_images)).select(
        "payload_id", "region_index", "frame_id", clamped_pixel_box(*_BOUNDS, "width", "height").alias("rect"),
        F.transform(grown_clamped("polygon", expand_pixels, expand_ratio), corner).alias("mask"))
        .mapInArrow(_uncovered, "payload_id long, region_index int, frame_id long, rectangle_positions long, uncovered_positions long"))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the job.
RESIDUAL_TEXT_SQL = f"""WITH {BOX_CTES},
layouts AS (
  SELECT DISTINCT ON (frame_id) *, coalesce(mode, CASE WHEN frame_index IS NOT NULL THEN 'BGR' END) AS layout FROM frame_images ORDER BY frame_id
),
frames AS (
  SELECT *, CASE layout WHEN 'L' THEN 1 WHEN 'BGR' THEN 3 WHEN 'RGB' THEN 3 WHEN 'BGRA' THEN 4 WHEN 'RGBA' THEN 4 END AS ch FROM layouts
),
ink AS (
  SELECT frame_id, image_path, frame_index, width, height, unnest(list_filter(range(width * height), lambda p:
    substr(hex(pixels), 2 * p * ch + 1, 2 * least(ch, 3)) = repeat('3C', least(ch, 3)))) AS pos
  FROM frames WHERE width > 0 AND height > 0 AND octet_length(pixels) = width * height * ch
),
rects AS (
  SELECT f.frame_id, floor(least(greatest(x_min, 0), width - 1)) AS x0, floor(least(greatest(y_min, 0), height - 1)) AS y0,
         floor(least(greatest(x_max, 0), width - 1)) AS x1, floor(least(greatest(y_max, 0), height - 1)) AS y1
  FROM frames f JOIN medium_regions r ON f.image_path = r.image_path AND f.frame_index IS NOT DISTINCT FROM r.frame_index
),
seen AS (
  SELECT i.*, i.pos % width AS x, i.pos // width AS y, NOT EXISTS (
    SELECT 1 FROM rects r WHERE r.frame_id = i.frame_id AND i.pos % i.width BETWEEN x0 AND x1 AND i.pos // i.width BETWEEN y0 AND y1) AS visible
  FROM ink i
)
SELECT frame_id, image_path, frame_index, count(*) AS text_positions, count(*) FILTER (visible) AS visible_positions,
       CAST(min(x) FILTER (visible) AS INTEGER) AS x_min, CAST(min(y) FILTER (visible) AS INTEGER) AS y_min,
       CAST(max(x) FILTER (visible) AS INTEGER) AS x_max, CAST(max(y) FILTER (visible) AS INTEGER) AS y_max
FROM seen GROUP BY ALL HAVING count(*) FILTER (visible) > 0"""
