"""Image scan, model inference and model-driven image redaction on small inputs."""

from __future__ import annotations

import os
import struct
import zlib
from types import SimpleNamespace

import numpy as np
import pytest

from veilframe.operators.inference import InkBoxModel, InkPolygonModel, detect_boxes, detect_polygons, detect_regions

FRAME_SCHEMA = ("frame_id long, video_id long, image_path string, frame_index long, width int, height int, "
                "mode string, pixels binary")


def _png(path, rgb: np.ndarray) -> None:
    """A minimal 8-bit RGB PNG written without an imaging library."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
                 + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _ink_frames(spark):
    a = np.full((6, 8, 3), 200, np.uint8)
    a[2:4, 1:5] = 60
    blank = np.full((4, 4, 3), 200, np.uint8)
    return spark.createDataFrame(
        [(1, None, "ink.png", None, 8, 6, "BGR", bytearray(a.tobytes())),
         (2, None, "blank.png", None, 4, 4, "BGR", bytearray(blank.tobytes()))], FRAME_SCHEMA)


def test_box_and_polygon_models(spark):
    frames = _ink_frames(spark)
    boxes = detect_boxes(frames, InkBoxModel).collect()
    assert [(r.result_id, r.x_min, r.y_min, r.x_max, r.y_max, r.source) for r in boxes] == [(1, 1, 2, 4, 3, "rfdetr-medium")]
    polys = detect_polygons(frames, InkPolygonModel, model_name="ink").collect()
    assert [(r.payload_id, r.x_min, r.y_max, r.source, r.detector) for r in polys] == [
        (1, 1.0, 3.0, "ink", "paddleocr_text_detection")]


class CountingDetector:
    """A test detector that returns one fixed triangle and records what it was given."""

    def __init__(self, **_):
        pass

    def predict(self, image, image_path=None, frame_index=None):
        return [{"polygon": [(1, 1), (4, 1), (2, 3)], "confidence": 0.5, "source": image_path,
                 "detector": f"shape-{image.shape[0]}x{image.shape[1]}"}]


def test_any_detector_is_called_once_per_frame(spark):
    got = detect_regions(_ink_frames(spark), CountingDetector).orderBy("frame_id").collect()
    assert [(r.frame_id, r.source, r.detector, r.region_index) for r in got] == [
        (1, "ink.png", "shape-6x8", 0), (2, "blank.png", "shape-4x4", 0)]
    assert (got[0].x_min, got[0].y_min, got[0].x_max, got[0].y_max) == (1, 1, 4, 3)


class HalfBadBoxModel:
    """A test model that gives one good and one inverted box for images with ink."""

    def __init__(self, **_):
        pass

    def predict(self, image, threshold=0.5):
        boxes = [[1.0, 1.0, 3.0, 3.0], [5.0, 1.0, 2.0, 3.0]] if (image == 60).any() else []
        return {"xyxy": boxes, "confidence": [0.9] * len(boxes), "class_id": [0] * len(boxes)}


class ResultOnlyPolygonModel:
    """A test model whose results carry their body in ``res`` alone."""

    def __init__(self, **_):
        pass

    def predict(self, image, batch_size=1):
        return [SimpleNamespace(res={"dt_polys": [[[0, 0], [3, 0], [3, 2]]], "dt_scores": [0.5]})]


def test_polygon_results_with_res_only(spark):
    found = detect_polygons(_ink_frames(spark), ResultOnlyPolygonModel).collect()
    assert sorted((r.payload_id, r.x_max, r.y_max) for r in found) == [(1, 3.0, 2.0), (2, 3.0, 2.0)]


class BatchBoxModel:
    """A test model whose boxes tell how many images its call had."""

    def predict(self, images, threshold=0.5):
        return [{"xyxy": [[0.0, 0.0, float(len(images)), float(image.shape[0])]], "confidence": [0.9], "class_id": [0]} for image in images]


class BatchPolygonModel(BatchBoxModel):
    def __init__(self, **_):
        pass

    def predict(self, images, batch_size=1):
        return [{"dt_polys": [[[0, 0], [len(images), 0], [batch_size, image.shape[0]]]], "dt_scores": [0.5]} for image in images]


class ForgetfulBoxModel(BatchBoxModel):
    def predict(self, images, threshold=0.5):
        return super().predict(images[1:])


def test_models_take_several_frames_a_call(spark):
    frames = spark.range(700, numPartitions=1).selectExpr(
        "id AS frame_id", "'clip.mp4' AS image_path", "id AS frame_index", "1 AS width", "CAST(1 + id % 3 AS int) AS height", "'L' AS mode",
        "CAST(repeat('x', CAST(1 + id % 3 AS int)) AS binary) AS pixels")
    found = detect_boxes(frames, BatchBoxModel, frames_per_call=16).collect()
    assert sorted((r.result_id, r.y_max) for r in found) == [(i, 1 + i % 3) for i in range(700)]
    assert max(r.x_max for r in found) == 16 and sum(r.x_max == 16 for r in found) > 600
    polygons = detect_polygons(frames, BatchPolygonModel, batch_size=16).collect()
    assert sorted((r.payload_id, r.result_index, r.y_max) for r in polygons) == [(i, 0, 1 + i % 3) for i in range(700)]
    with pytest.raises(Exception, match="results for 16 images"):
        detect_boxes(frames, ForgetfulBoxModel, frames_per_call=16).collect()
    with pytest.raises(ValueError, match="at least 1"):
        detect_boxes(frames, BatchBoxModel, frames_per_call=0)
