"""Videos masked by polygon detector results, on hand-built tables."""

from __future__ import annotations

import glob
import json

import numpy as np
import pytest

from veilframe.operators.pixels import fill_polygon, polygon_spans

SIZE = 20
SLANTED = [[2, 2], [14, 6], [12, 12], [1, 8]]


def payload(*polygons):
    return json.dumps({"res": {"input_path": "a/clip.mp4", "page_index": None, "dt_polys": polygons, "dt_scores": [0.9] * len(polygons)}})


def test_spans_cover_what_is_filled():
    draw = np.random.default_rng(3)
    for _ in range(300):
        vertices = [{"x": int(x), "y": int(y)} for x, y in draw.integers(0, SIZE, (draw.integers(3, 8), 2))]
        want, found = np.zeros((SIZE, SIZE + 1), bool), np.zeros((SIZE, SIZE + 1), int)
        fill_polygon(want, vertices)
        for span in polygon_spans(vertices):
            found[span["y0"]:span["y1"] + 1, span["x0"]:span["x1"] + 1] += 1
        assert (found == want).all()
    assert polygon_spans([{"x": 1, "y": 2}, {"x": 5, "y": 2}, {"x": 5, "y": 9}, {"x": 1, "y": 9}]) == [{"x0": 1, "y0": 2, "x1": 5, "y1": 9}]
