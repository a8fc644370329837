"""Running detection models over frame tables.

A model is supplied as a picklable factory (a class or function) and is built once per
task on the executor, never on the driver.  Frames are fed to it one at a time, or several
a call if asked for, in the layout they are stored in (video frames are BGR), inside ``mapInArrow`` over short Arrow
batches, and its raw output is emitted as rows.  Everything after the call (validation,
class filter, geometry) is the same set of built-in expressions that ingests stored
results, so a live model and a stored result produce identical region rows.

Box models follow ``predict(image, threshold=...)`` and return ``xyxy``, ``confidence``
and ``class_id`` (as attributes or keys).  Polygon models follow
``predict(image, batch_size=...)`` and return a list of results, each a mapping (or an
object with a ``json`` mapping) holding ``dt_polys`` and ``dt_scores``, bare or under
``res``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilframe.functions.geometry import polygon_bounds
from veilframe.operators.boxes import VALID, box_regions, check_box_results
from veilframe.operators.pixels import frame_array, ink_extent
from veilframe.operators.polygons import parse_payloads, polygon_regions
from veilframe.schemas import DEFAULT_POLYGON_MODEL

FRAME_COLUMNS = ["frame_id", "image_path", "frame_index", "width", "height", "mode", "pixels"]

RAW_BOX_SCHEMA = T.StructType([
    T.StructField("result_id", T.LongType()), T.StructField("image_path", T.StringType()),
    T.StructField("frame_index", T.LongType()), T.StructField("model_size", T.StringType()),
    T.StructField("xyxy", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("confidence", T.ArrayType(T.DoubleType())),
    T.StructField("class_id", T.ArrayType(T.IntegerType())),
])

RAW_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("image_path", T.StringType()),
    T.StructField("frame_index", T.LongType()), T.StructField("result_index", T.IntegerType()),
    T.StructField("model_name", T.StringType()), T.StructField("payload", T.StringType()),
])


def _field(result, name):
    if isinstance(result, dict):
        return result.get(name)
    return getattr(result, name, None)


def _plain(v):
    """NumPy arrays and scalars as plain Python lists and numbers."""
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return v.tolist()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    return v


# Rows of results that a task gathers before it hands them on.
OUTPUT_ROWS = 256


def _run_model(frames: DataFrame, schema: T.StructType, build: Callable, results: Callable, frames_per_call: int = 1,
               profile: ResourceProfile | None = None) -> DataFrame:
    """Rows of ``results(model, frames, images)``, called for up to ``frames_per_call`` frames at a time.

    A task holds one Arrow batch of frames and :data:`OUTPUT_ROWS` rows of output, however
    many frames it gets.  ``profile`` asks for the executors that the model needs, such as
    ones with a GPU.
    """
    if frames_per_call < 1:
        raise ValueError("frames_per_call must be at least 1")
    names = [name for name in FRAME_COLUMNS if name != "pixels"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, found = build(), []
        for batch in batches:
            about = batch.select(names).to_pylist()
            for start in range(0, batch.num_rows, frames_per_call):
                group = about[start:start + frames_per_call]
                images = [frame_array(batch.column("pixels")[start + i].as_buffer(), f["width"], f["height"], f["mode"]) for i, f in enumerate(group)]
                found.extend(results(model, group, images))
                while len(found) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(found[:OUTPUT_ROWS], _arrow(schema))
                    found = found[OUTPUT_ROWS:]
        yield pa.RecordBatch.from_pylist(found, _arrow(schema))

    return frames.select(*FRAME_COLUMNS).mapInArrow(run, schema, profile=profile)


def _per_image(results, images: list) -> list:
    """The results of a call with several images, of which each needs its own."""
    results = list(results)
    if len(results) != len(images):
        raise ValueError(f"the model gave {len(results)} results for {len(images)} images")
    return results


def raw_box_results(frames: DataFrame, factory: Callable, model_size: str = "medium",
                    threshold: float = 0.5, model_kwargs: dict | None = None, frames_per_call: int = 1,
                    profile: ResourceProfile | None = None) -> DataFrame:
    """One raw result row per frame: the model's parallel arrays, keyed by frame_id.

    With ``frames_per_call`` above 1 the model gets a list of images and returns a list with
    a result for each.
    """
    kwargs = dict(model_kwargs or {})

    def results(model, group, images):
        found = ([model.predict(images[0], threshold=threshold)] if frames_per_call == 1
                 else _per_image(model.predict(images, threshold=threshold), images))
        return [dict(result_id=f["frame_id"], image_path=f["image_path"], frame_index=f["frame_index"], model_size=model_size,
                     **{name: _plain(_field(r, name)) for name in ("xyxy", "confidence", "class_id")}) for f, r in zip(group, found)]

    return _run_model(frames, RAW_BOX_SCHEMA, lambda: factory(**kwargs), results, frames_per_call, profile)


def detect_boxes(frames: DataFrame, factory: Callable, model_size: str = "medium",
                 threshold: float = 0.5, text_class_id: int | None = 0,
                 model_kwargs: dict | None = None, frames_per_call: int = 1,
                 profile: ResourceProfile | None = None) -> DataFrame:
    """Run a box model on every frame and normalise its output into text regions.

    ``result_id`` of each region is the frame's ``frame_id``.  Output that fails the
    stored-result checks ends the job, since a frame without regions would pass for one
    without text; use :func:`raw_box_results` with
    :func:`veilframe.operators.boxes.check_box_results` to handle it row by row.
    """
    raw = raw_box_results(frames, factory, model_size, threshold, model_kwargs, frames_per_call, profile)
    return box_regions(all_valid(check_box_results(raw, text_class_id), "result_id"), text_class_id)


def all_valid(checked: DataFrame, frame: str) -> DataFrame:
    """The same rows; reading one whose ``check`` isn't ``valid`` raises an error."""
    failure = F.concat(F.lit("invalid detector output for frame "), F.coalesce(F.col(frame).cast("string"), F.lit("?")), F.lit(": "), F.col("check"))
    return checked.withColumn("check", F.when(F.col("check") == VALID, F.col("check")).otherwise(F.raise_error(failure).cast("string")))


def raw_polygon_payloads(frames: DataFrame, factory: Callable, model_name: str = DEFAULT_POLYGON_MODEL,
                         batch_size: int = 1, profile: ResourceProfile | None = None, **options) -> DataFrame:
    """One payload row per model result: its JSON text, keyed by (frame_id, result_index).

    With ``batch_size`` above 1 the model gets a list of up to that many images and returns
    one result for each.  Only options that are not ``None`` are passed to the model factory.
    """
    kwargs = {k: v for k, v in options.items() if v is not None}

    def results(model, group, images):
        found = ([model.predict(images[0], batch_size=1)] if batch_size == 1
                 else [[r] for r in _per_image(model.predict(images, batch_size=batch_size), images)])
        rows = []
        for f, own in zip(group, found):
            for k, result in enumerate(own):
                body = result if isinstance(result, dict) else _field(result, "json") or {"res": _field(result, "res")}
                rows.append(dict(payload_id=f["frame_id"], image_path=f["image_path"], frame_index=f["frame_index"], result_index=k,
                                 model_name=model_name, payload=json.dumps(_plain(body), default=_plain)))
        return rows

    return _run_model(frames, RAW_PAYLOAD_SCHEMA, lambda: factory(model_name=model_name, **kwargs), results, batch_size, profile)


def detect_polygons(frames: DataFrame, factory: Callable, model_name: str = DEFAULT_POLYGON_MODEL,
                    batch_size: int = 1, profile: ResourceProfile | None = None, **options) -> DataFrame:
    """Run a polygon model on every frame and normalise its output into text regions.

    Invalid output ends the job, as in :func:`detect_boxes`.
    """
    raw = raw_polygon_payloads(frames, factory, model_name, batch_size, profile, **options)
    return polygon_regions(all_valid(parse_payloads(raw), "payload_id"))


REGION_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("image_path", T.StringType()),
    T.StructField("frame_index", T.LongType()), T.StructField("region_index", T.IntegerType()),
    T.StructField("polygon", T.ArrayType(T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))),
    T.StructField("confidence", T.DoubleType()), T.StructField("source", T.StringType()),
    T.StructField("detector", T.StringType()),
])


def detect_regions(frames: DataFrame, factory: Callable, **model_kwargs) -> DataFrame:
    """Run any detector that returns text regions; one row per region, with its box.

    The detector follows ``predict(image, image_path=..., frame_index=...)`` and returns
    a list of regions, each with ``polygon`` (a list of (x, y) points), ``confidence``,
    ``source`` and ``detector`` (attributes or keys).  It is called once per frame, in
    the frame's stored layout.  ``region_index`` keeps the detector's order.
    """
    def results(model, group, images):
        (f,), (image,) = group, images
        found = model.predict(image, image_path=f["image_path"], frame_index=f["frame_index"])
        return [dict(frame_id=f["frame_id"], image_path=f["image_path"], frame_index=f["frame_index"], region_index=k,
                     polygon=[{"x": float(p[0]), "y": float(p[1])} for p in (_plain(_field(region, "polygon")) or [])],
                     confidence=_plain(_field(region, "confidence")), source=_field(region, "source"), detector=_field(region, "detector"))
                for k, region in enumerate(found or [])]

    found = _run_model(frames, REGION_SCHEMA, lambda: factory(**model_kwargs), results)
    bounds = polygon_bounds("polygon")
    return found.select("*", *(bounds[c].alias(c) for c in ("x_min", "y_min", "x_max", "y_max")))


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


class InkBoxModel:
    """Stand-in box model: one text box (class 0, score 1.0) around dark ink, if any.

    Ink is a pixel whose colour samples all equal 60, the level at which text is drawn
    in the service's synthetic footage.  Useful to exercise the detection step without a
    trained network.
    """

    def __init__(self, **_):
        pass

    def predict(self, image: np.ndarray, threshold: float = 0.5) -> dict:
        mode = {1: "L", 3: "BGR", 4: "BGRA"}[image.shape[2]]
        found = ink_extent(image, mode)
        if found is None:
            return {"xyxy": [], "confidence": [], "class_id": []}
        (x0, y0, x1, y1), _ = found
        return {"xyxy": [[float(x0), float(y0), float(x1), float(y1)]], "confidence": [1.0],
                "class_id": [0]}


class InkPolygonModel:
    """Stand-in polygon model: the outline of the dark ink as one four-point polygon."""

    def __init__(self, model_name: str = DEFAULT_POLYGON_MODEL, **_):
        self.model_name = model_name

    def predict(self, image: np.ndarray, batch_size: int = 1) -> list[dict]:
        mode = {1: "L", 3: "BGR", 4: "BGRA"}[image.shape[2]]
        found = ink_extent(image, mode)
        polys, scores = [], []
        if found is not None:
            (x0, y0, x1, y1), _ = found
            polys = [[[x0, y0], [x1, y0], [x1, y1], [x0, y1]]]
            scores = [1.0]
        return [{"res": {"input_path": None, "page_index": None, "dt_polys": polys, "dt_scores": scores}}]

