"""veilframe: find and mask visible text in large image and video collections with Spark.

Frames, detector results and text regions are DataFrames.  Detector output (boxes or
polygon payloads) is validated and normalised into one region table with built-in Spark
expressions; regions are grown and clamped per frame; masks are painted per frame in
Arrow batches; and per-frame predictions and per-video summaries are written with
Spark's own writers.
"""

__version__ = "0.1.0"
