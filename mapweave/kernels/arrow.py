"""Conversions between NumPy arrays and the Arrow arrays that Spark exchanges with Python."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapweave.box import BOUNDS
from mapweave.kernels.arrays import offsets


def to_float64(values: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow array to NumPy float64; nulls become NaN."""
    return values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def struct_array(missing: np.ndarray | None = None, **fields) -> pa.StructArray:
    """Build a struct array from ``fields``, with nulls where ``missing`` is true."""
    mask = None if missing is None else pa.array(missing)
    return pa.StructArray.from_arrays(
        list(fields.values()), names=list(fields), mask=mask
    )


def list_array(row_idx: np.ndarray, num_rows: int, items: pa.Array) -> pa.ListArray:
    """Group ``items`` into ``num_rows`` lists. ``row_idx`` gives each item's list index and must be ascending."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(row_idx, minlength=num_rows)), items
    )


def box_array(boxes: np.ndarray) -> pa.StructArray:
    """Convert NumPy bounding boxes to Arrow structs; a box of NaNs becomes null."""
    return struct_array(
        np.isnan(boxes[0]), xmin=boxes[0], xmax=boxes[2], ymin=boxes[1], ymax=boxes[3]
    )


def box_matrix(boxes: pa.StructArray) -> np.ndarray:
    """Convert Arrow bounding box structs to a (4, n) NumPy array; nulls become NaN."""
    return np.stack([to_float64(pc.struct_field(boxes, name)) for name in BOUNDS])
