"""Exact integer matrices: int64 where safe, with a fallback to Python integers for rare rows that could overflow."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np

LONG = np.iinfo(np.int64)


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to arbitrary-precision Python integers so that sums and products cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def split_by_magnitude(
    matrix: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(mask, rows)`` for the rows within ``limit`` as int64, then for the rest as Python integers."""
    within_limit = ((matrix >= -limit) & (matrix <= limit)).all(axis=1)
    if within_limit.any():
        yield within_limit, matrix[within_limit].astype(np.int64)
    if not within_limit.all():
        yield ~within_limit, to_python_ints(matrix[~within_limit])


def to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one binary column value, downcasting signed integers to the smallest dtype that fits."""
    buffer = io.BytesIO()
    for array in arrays:
        if array.dtype == object:
            array = array.astype(bytes)
        elif array.dtype.kind == "i":
            array = array.astype(
                np.min_scalar_type(min(array.min(initial=-1), ~array.max(initial=0)))
            )
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(data: bytes) -> Iterator[np.ndarray]:
    """Deserialize the arrays written by ``to_bytes``."""
    buffer = io.BytesIO(data)
    while buffer.tell() < len(data):
        array = np.load(buffer)
        yield (
            to_python_ints(array)
            if array.dtype.kind == "S"
            else array.astype(np.int64) if array.dtype.kind == "i" else array
        )
