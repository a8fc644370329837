"""Picture stages hold few frames at a time, however many a session sends them at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from veilframe.operators.pixels import _ink_bounds, _painter
from veilframe.session import PIXEL_BATCH_ROWS

ROWS = PIXEL_BATCH_ROWS * 3 + 1


def frames() -> pa.RecordBatch:
    """Made-up pictures that are all ink."""
    picture = np.full((2, 3, 3), 60, np.uint8).tobytes()
    row = dict(image_path="a", width=3, height=2, mode="BGR", pixels=picture, rects=[dict(x0=0, y0=0, x1=0, y1=0)], fill=0)
    return pa.RecordBatch.from_pylist([row | dict(frame_id=i, frame_index=i) for i in range(ROWS)])


def test_stages_hand_on_short_batches():
    painted = T.StructType([T.StructField("frame_id", T.LongType()), T.StructField("pixels", T.BinaryType()), T.StructField("masked_positions", T.LongType())])
    for stage in (_ink_bounds, _painter((), painted)):
        sizes = [batch.num_rows for batch in stage(iter([frames()]))]
        assert sum(sizes) == ROWS and max(sizes) <= PIXEL_BATCH_ROWS
