"""Mask geometry, pixel painting, layouts and output paths on small hand-built frames."""

from __future__ import annotations

import numpy as np
import pytest

from veilframe.functions.geometry import clamp_polygon, expand_polygon, union_positions
from veilframe.operators.masks import check_growth
from veilframe.operators.pixels import convert_frame_layout, load_still_images, paint_rects
from veilframe.schemas import POLYGON

FRAME_SCHEMA = ("frame_id long, video_id long, image_path string, frame_index long, width int, height int, "
                "mode string, pixels binary, decoded_at timestamp")


def polygon_df(spark, pts, width=10, height=10):
    poly = [{"x": float(x), "y": float(y)} for x, y in pts]
    return spark.createDataFrame([(poly, width, height)], f"polygon {POLYGON.simpleString()}, width int, height int")


def grown(spark, pts, pixels=0.0, ratio=0.0):
    df = polygon_df(spark, pts)
    row = df.select(expand_polygon("polygon", pixels, ratio).alias("p")).first()
    return [(round(p.x, 9), round(p.y, 9)) for p in row.p]


def test_ratio_grows_about_vertex_mean(spark):
    assert grown(spark, [(1, 1), (3, 1), (3, 3), (1, 3)], ratio=0.5) == [(0.5, 0.5), (3.5, 0.5), (3.5, 3.5), (0.5, 3.5)]


def test_pixels_push_radially(spark):
    assert grown(spark, [(0, 0), (6, 0), (6, 8), (0, 8)], pixels=5) == [(-3, -4), (9, -4), (9, 12), (-3, 12)]
    assert grown(spark, [(0, 0), (6, 0), (6, 8), (0, 8)], pixels=5, ratio=1) == [(-6, -8), (12, -8), (12, 16), (-6, 16)]


def test_vertex_at_centroid_does_not_move(spark):
    assert grown(spark, [(0, 0), (1, 1), (2, 2)], pixels=3, ratio=0.5)[1] == (1, 1)


def test_clamp_collapses_onto_edges(spark):
    df = polygon_df(spark, [(-10, 0), (5, 12), (100, -5)])
    row = df.select(clamp_polygon("polygon", "width", "height").alias("p")).first()
    assert [(p.x, p.y) for p in row.p] == [(0, 0), (5, 9), (9, 0)]
    outside = polygon_df(spark, [(20, 2), (30, 2), (30, 4), (20, 4)])
    row = outside.select(clamp_polygon("polygon", "width", "height").alias("p")).first()
    assert {p.x for p in row.p} == {9.0} and len(row.p) == 4


@pytest.mark.parametrize("pixels,ratio", [(-1.0, 0.0), (0.0, -0.1)])
def test_negative_growth_rejected_before_any_job(pixels, ratio):
    with pytest.raises(ValueError):
        check_growth(pixels, ratio)


def test_union_positions_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(40):
        rects = []
        for _ in range(int(rng.integers(0, 6))):
            x0, y0 = (int(v) for v in rng.integers(0, 20, 2))
            x1, y1 = x0 + int(rng.integers(0, 8)), y0 + int(rng.integers(0, 8))
            rects.append({"x0": x0, "y0": y0, "x1": x1, "y1": y1})
        rows.append((rects,))
    df = spark.createDataFrame(rows, "rects array<struct<x0:long,y0:long,x1:long,y1:long>>")
    got = [r.n for r in df.select(union_positions("rects").alias("n")).collect()]
    for (rects,), n in zip(rows, got):
        grid = np.zeros((40, 40), bool)
        for r in rects:
            grid[r["y0"]:r["y1"] + 1, r["x0"]:r["x1"] + 1] = True
        assert n == int(grid.sum())


def frame(spark, mode, w, h, fill, frame_index=None):
    c = {"L": 1, "RGB": 3, "BGR": 3, "RGBA": 4, "BGRA": 4}[mode]
    a = np.full((h, w, c), fill, np.uint8)
    return (1, None, "img.png", frame_index, w, h, mode, bytearray(a.tobytes()), None)


def paint(spark, frame_row, rects, fill):
    frames = spark.createDataFrame([frame_row], FRAME_SCHEMA)
    masks = spark.createDataFrame([(1, rects, fill)], "frame_id long, rects array<struct<x0:long,y0:long,x1:long,y1:long>>, fill int")
    out = paint_rects(frames, masks).first()
    c = {"L": 1, "RGB": 3, "BGR": 3, "RGBA": 4, "BGRA": 4}[frame_row[6]]
    return np.frombuffer(out.pixels, np.uint8).reshape(frame_row[5], frame_row[4], c), out.masked_positions


def test_black_mask_on_white_and_input_unchanged(spark):
    row = frame(spark, "RGB", 8, 8, 255)
    before = bytes(row[7])
    a, n = paint(spark, row, [{"x0": 2, "y0": 2, "x1": 4, "y1": 4}], 0)
    assert tuple(a[3, 3]) == (0, 0, 0) and tuple(a[0, 0]) == (255, 255, 255) and n == 9
    assert bytes(row[7]) == before


def test_white_mask_on_black(spark):
    a, _ = paint(spark, frame(spark, "RGB", 8, 8, 0), [{"x0": 2, "y0": 2, "x1": 4, "y1": 4}], 255)
    assert tuple(a[3, 3]) == (255, 255, 255) and tuple(a[0, 0]) == (0, 0, 0)


def test_transparent_rgba_mask_is_opaque(spark):
    a, _ = paint(spark, frame(spark, "RGBA", 4, 4, 0), [{"x0": 0, "y0": 0, "x1": 1, "y1": 1}], 0)
    assert tuple(a[0, 0]) == (0, 0, 0, 255) and tuple(a[3, 3]) == (0, 0, 0, 0)


def test_grey_frame_takes_one_value(spark):
    a, n = paint(spark, frame(spark, "L", 5, 5, 100), [{"x0": 1, "y0": 1, "x1": 1, "y1": 3}], 255)
    assert a[2, 1, 0] == 255 and a[0, 0, 0] == 100 and n == 3


def test_layout_conversion_swaps_and_is_idempotent(spark):
    a = np.zeros((2, 2, 4), np.uint8)
    a[..., 0], a[..., 1], a[..., 2], a[..., 3] = 10, 20, 30, 40
    rows = [(1, None, "a.png", None, 2, 2, "BGRA", bytearray(a.tobytes()), None),
            (2, None, "b.png", None, 2, 2, "L", bytearray(b"\x01\x02\x03\x04"), None)]
    out = {r.frame_id: r for r in convert_frame_layout(spark.createDataFrame(rows, FRAME_SCHEMA)).collect()}
    assert out[1].mode == "RGBA"
    assert tuple(np.frombuffer(out[1].pixels, np.uint8)[:4]) == (30, 20, 10, 40)
    assert out[2].mode == "L" and bytes(out[2].pixels) == b"\x01\x02\x03\x04"
    again = convert_frame_layout(spark.createDataFrame(
        [(r.frame_id, None, r.image_path, None, r.width, r.height, r.mode, r.pixels, None) for r in out.values()],
        FRAME_SCHEMA)).collect()
    assert {r.frame_id: bytes(r.pixels) for r in again} == {k: bytes(v.pixels) for k, v in out.items()}


def test_still_image_report(spark):
    rows = [(1, None, "t.png", None, 2, 1, "RGBA", bytearray(b"\x05\x05\x05\x00\x07\x07\x07\x00"), None),
            (2, None, "bad.png", None, -1, -1, None, bytearray(b""), None),
            (3, None, "short.png", None, 2, 2, "RGB", bytearray(b"\x00" * 5), None)]
    report, undecodable = load_still_images(spark.createDataFrame(rows, FRAME_SCHEMA))
    got = {r.image_path: (r.channels, r.decodable, r.fully_transparent) for r in report.collect()}
    assert got == {"t.png": (4, True, True), "bad.png": (None, False, False), "short.png": (3, False, False)}
    assert {r.image_path for r in undecodable.collect()} == {"bad.png", "short.png"}


def _inside(x, y, pts):
    """Even-odd test of the point (x, y) against a polygon."""
    inside = False
    for (xa, ya), (xb, yb) in zip(pts, pts[1:] + pts[:1]):
        if (ya > y) != (yb > y) and x < xa + (y - ya) * (xb - xa) / (yb - ya):
            inside = not inside
    return inside


def test_polygon_fill_covers_interior_within_bounds():
    """Pixel (x, y) is the integer point (x, y); every point strictly inside is painted."""
    from veilframe.operators.pixels import fill_polygon
    rng = np.random.default_rng(5)
    for _ in range(200):
        pts = [tuple(int(v) for v in rng.integers(0, 30, 2)) for _ in range(int(rng.integers(3, 7)))]
        mask = np.zeros((30, 30), bool)
        fill_polygon(mask, [{"x": x, "y": y} for x, y in pts])
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        assert not mask[:min(ys)].any() and not mask[max(ys) + 1:].any()
        assert not mask[:, :min(xs)].any() and not mask[:, max(xs) + 1:].any()
        for y in range(30):
            for x in range(30):
                if all(_inside(x + dx, y + dy, pts) for dx in (-1e-6, 1e-6) for dy in (-1e-6, 1e-6)):
                    assert mask[y, x], (pts, x, y)
        for x, y in pts:
            assert mask[y, x]


def test_rectangle_polygon_equals_box_mask():
    from veilframe.operators.pixels import fill_polygon
    mask = np.zeros((10, 10), bool)
    fill_polygon(mask, [{"x": 2, "y": 3}, {"x": 6, "y": 3}, {"x": 6, "y": 7}, {"x": 2, "y": 7}])
    want = np.zeros((10, 10), bool)
    want[3:8, 2:7] = True
    assert (mask == want).all()


def test_empty_and_single_point_polygons_do_not_fail(spark):
    df = spark.createDataFrame([([],), ([{"x": 1.0, "y": 2.0}],)], f"polygon {POLYGON.simpleString()}")
    got = [r.g for r in df.select(expand_polygon("polygon", 2.0, 0.25).alias("g")).collect()]
    assert got[0] == [] and [(p.x, p.y) for p in got[1]] == [(1.0, 2.0)]
