"""Embedding columns as whole numbers, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Largest size of a scaled component; sums of products of such components stay exact in 64 bits.
LARGEST = 2 ** 20


def usable(name: str) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(name).isNotNull() & F.coalesce(finite, F.lit(False))


def width_of(frame: DataFrame, name: str) -> int:
    """The number of components of the longest vector (0 without rows)."""
    return frame.agg(F.max(F.size(name))).first()[0] or 0


def matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors as rows of floor(scale * component).

    Vectors shorter than ``width`` count as ending in zeros; scaled components
    beyond ``LARGEST`` count as that.
    """
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    flat = np.clip(flat, -LARGEST, LARGEST).astype(np.int32)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), np.int32)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
