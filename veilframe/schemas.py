"""Spark types shared by the region, record and summary tables."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGON = T.ArrayType(POINT)

# Region table produced from box-detector results.
BOX_REGION_COLUMNS = [
    "result_id", "detection_index", "image_path", "frame_index", "model_size", "confidence",
    "x_min", "y_min", "x_max", "y_max", "polygon", "source", "detector",
]

# Region table produced from polygon-detector payloads.
POLYGON_REGION_COLUMNS = [
    "payload_id", "region_index", "result_index", "image_path", "frame_index", "page_index",
    "confidence", "polygon", "x_min", "y_min", "x_max", "y_max", "source", "detector",
]

# The nine run-summary fields, in the order the summary files use.
SUMMARY_FIELDS = [
    "input_video", "redacted_video", "prediction_jsonl", "frame_count", "text_region_count",
    "fps", "width", "height", "audio_preserved",
]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("input_video", T.StringType()),
    T.StructField("redacted_video", T.StringType()),
    T.StructField("prediction_jsonl", T.StringType()),
    T.StructField("frame_count", T.LongType()),
    T.StructField("text_region_count", T.LongType()),
    T.StructField("fps", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("audio_preserved", T.BooleanType()),
])

# Detector names recorded on every region (the two detector families).
BOX_DETECTOR = "rfdetr_text_baseline"
POLYGON_DETECTOR = "paddleocr_text_detection"
BOX_SOURCE_PREFIX = "rfdetr-"
DEFAULT_POLYGON_MODEL = "PP-OCRv5_server_det"

# Channels per pixel layout.
MODE_CHANNELS = {"L": 1, "BGR": 3, "RGB": 3, "BGRA": 4, "RGBA": 4}
