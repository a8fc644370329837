"""Loading the files of past runs: whole, stopped, cut and inconsistent ones."""

from __future__ import annotations

import json
import os
from veilframe.sources.run_artifacts import load_runs
from veilframe.sources.tables import read_table


def _line(frame: int, boxes: int) -> str:
    region = {"polygon": [[1.0, 2.0], [3.0, 2.0], [3.0, 4.0]], "bbox_xyxy": [1.0, 2.0, 3.0, 4.0], "confidence": 0.5,
              "source": "rfdetr-medium", "detector": "boxes", "metadata": {"detection_index": 4}}
    return json.dumps({"image_path": "clip.mp4", "frame_index": frame, "width": 8, "height": 6, "regions": [region] * boxes, "metadata": {"source": "video_frame"}})


def _run(folder: str, name: str, lines: list[str], counts: tuple[int, int] | None) -> None:
    os.makedirs(f"{folder}/{name}/predictions")
    with open(f"{folder}/{name}/predictions/text_regions.jsonl", "w") as out:
        out.write("\n".join(lines))
    if counts:
        with open(f"{folder}/{name}/summary.json", "w") as out:
            json.dump({"frame_count": counts[0], "text_region_count": counts[1]}, out, indent=2)


def test_runs_are_told_apart(spark, scratch):
    good = [_line(0, 2), "", _line(1, 0)]
    # made-up run files for the test
    _run(scratch, "whole +1%", good, (2, 2))
    _run(scratch, "stopped", good, None)
    _run(scratch, "cut", [_line(0, 1), _line(1, 1)[:90]], (2, 2))
    _run(scratch, "counts", good, (3, 2))
    _run(scratch, "junk", [_line(0, 1) + " {}", _line(0, 1) + "," + _line(1, 1), "[1]", "null", "7", _line(2, 1)], (1, 1))
    _run(scratch, "no frames", [], (0, 0))
    past = load_runs(spark, scratch)
    assert {r.run_dir: tuple(r)[1:] for r in past.runs.collect()} == {
        "whole +1%": (2, 0, 2, 2, 2, "complete"), "stopped": (2, 0, 2, None, None, "stopped"), "cut": (1, 1, 1, 2, 2, "mismatch"),
        "counts": (2, 0, 2, 3, 2, "mismatch"), "junk": (1, 5, 1, 1, 1, "mismatch"), "no frames": (0, 0, 0, 0, 0, "complete")}
    regions = past.regions.orderBy("position").collect()
    assert [(r.run_dir, r.frame_index, r.position, r.detection_index, r.x_min, r.y_max, len(r.polygon)) for r in regions] == [
        ("whole +1%", 0, 0, 4, 1.0, 4.0, 3), ("whole +1%", 0, 1, 4, 1.0, 4.0, 3)]


def test_no_runs(spark, scratch):
    past = load_runs(spark, scratch, "runs/*")
    assert past.runs.count() == 0 and past.regions.count() == 0
