"""Pixel jobs checked frame by frame against NumPy on the stored tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.conftest import tables
from veilframe import jobs

CHANNELS = {"L": 1, "BGR": 3, "RGB": 3, "BGRA": 4, "RGBA": 4}


def _frames(scale):
    """Frames by id; a video frame with no layout recorded is BGR."""
    rows = pq.read_table(f"{tables(scale)}/frame_images.parquet").to_pylist()
    for r in rows:
        if r["mode"] is None and r["frame_index"] is not None:
            r["mode"] = "BGR"
    return {r["frame_id"]: r for r in rows}


def _medium_boxes(scale):
    """Text boxes of valid medium results per (image_path, frame_index), copies once."""
    seen, out = set(), {}
    for r in pq.read_table(f"{tables(scale)}/box_detections.parquet").to_pylist():
        if r["result_id"] in seen or r["model_size"] != "medium":
            continue
        seen.add(r["result_id"])
        xyxy, conf, cls = r["xyxy"], r["confidence"], r["class_id"]
        if xyxy is None or conf is None or cls is None or not len(xyxy) == len(conf) == len(cls):
            continue
        text = [b for b, c in zip(xyxy, cls) if c == 0]
        if any(b is None or len(b) != 4 or any(v is None or not math.isfinite(v) for v in b)
               or b[2] < b[0] or b[3] < b[1] for b in text):
            continue
        out.setdefault((r["image_path"], r["frame_index"]), []).extend(text)
    return out


def _paint(row, boxes, fill):
    w, h, c = row["width"], row["height"], CHANNELS[row["mode"]]
    a = np.frombuffer(row["pixels"], np.uint8).reshape(h, w, c).copy()
    mask = np.zeros((h, w), bool)
    for x0, y0, x1, y1 in boxes:
        cx = [int(math.floor(min(max(v, 0), w - 1))) for v in (x0, x1)]
        cy = [int(math.floor(min(max(v, 0), h - 1))) for v in (y0, y1)]
        mask[cy[0]:cy[1] + 1, cx[0]:cx[1] + 1] = True
    a[mask, :min(c, 3)] = fill
    if c == 4:
        a[mask, 3] = 255
    return a.tobytes(), int(mask.sum())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_paint_solid_masks(spark, scale):
    frames, boxes = _frames(scale), _medium_boxes(scale)
    got = {r.frame_id: r for r in jobs.paint_solid_masks(spark, tables(scale)).collect()}
    want = {fid: r for fid, r in frames.items() if r["frame_index"] is not None and r["width"] > 0
            and len(r["pixels"]) == r["width"] * r["height"] * CHANNELS[r["mode"]]}
    assert set(got) == set(want)
    for fid, r in want.items():
        pixels, n = _paint(r, boxes.get((r["image_path"], r["frame_index"]), []), 0)
        assert bytes(got[fid].pixels) == pixels and got[fid].masked_positions == n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redact_stills(spark, scale):
    frames, boxes = _frames(scale), _medium_boxes(scale)
    got = sorted((r.image_path, r.width, r.height, r.mode, r.region_count, r.masked_pixels, bytes(r.pixels))
                 for r in jobs.redact_stills(spark, tables(scale)).collect())
    want = []
    for r in frames.values():
        if r["frame_index"] is not None or r["width"] <= 0:
            continue
        b = boxes.get((r["image_path"], None), [])
        layout = r["mode"] or {1: "L", 3: "RGB", 4: "RGBA"}[len(r["pixels"]) // (r["width"] * r["height"])]
        pixels, n = _paint(dict(r, mode=layout), b, 0)
        want.append((r["image_path"], r["width"], r["height"], r["mode"], len(b), n, pixels))
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2], t[3] or "", t[4], t[5], t[6]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_convert_layout_and_ink(spark, scale):
    frames = _frames(scale)
    decodable = {fid: r for fid, r in frames.items()
                 if r["width"] > 0 and r["mode"] and len(r["pixels"]) == r["width"] * r["height"] * CHANNELS[r["mode"]]}
    conv = {r.frame_id: r for r in jobs.convert_frame_layout(spark, tables(scale)).collect()}
    assert set(conv) == set(decodable)
    ink = {r.frame_id: r for r in jobs.detect_ink_regions(spark, tables(scale)).collect()}
    want_ink = {}
    for fid, r in decodable.items():
        c = CHANNELS[r["mode"]]
        a = np.frombuffer(r["pixels"], np.uint8).reshape(r["height"], r["width"], c)
        b = a.copy()
        if r["mode"] in ("BGR", "BGRA"):
            b[..., [0, 2]] = b[..., [2, 0]]
        assert bytes(conv[fid].pixels) == b.tobytes()
        assert conv[fid].mode == {"BGR": "RGB", "BGRA": "RGBA"}.get(r["mode"], r["mode"])
        mark = (a[..., :min(c, 3)] == 60).all(axis=2)
        if mark.any():
            ys, xs = np.nonzero(mark)
            want_ink[fid] = (int(xs.min()), int(ys.min()), int(xs.max()), int(ys.max()), int(mark.sum()))
    assert {k: (v.x_min, v.y_min, v.x_max, v.y_max, v.ink_pixels) for k, v in ink.items()} == want_ink


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_still_images(spark, scale):
    frames = _frames(scale)
    got = {(r.image_path, r.mode, r.width): r for r in jobs.load_still_images(spark, tables(scale)).collect()}
    stills = [r for r in frames.values() if r["frame_index"] is None]
    assert len(got) == len({(r["image_path"], r["mode"], r["width"]) for r in stills})
    for r in stills:
        g = got[(r["image_path"], r["mode"], r["width"])]
        c = CHANNELS.get(r["mode"])
        ok = r["width"] > 0 and r["height"] > 0 and c is not None and len(r["pixels"]) == r["width"] * r["height"] * c
        assert g.channels == c and g.decodable == ok
        a = np.frombuffer(r["pixels"], np.uint8)
        assert g.fully_transparent == bool(ok and c == 4 and not a[3::4].any())
