"""Whole numbers as compact bytes, for arrays that pass through Spark's tables and shuffles."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """The numbers in the smallest type that holds them all; its size comes first."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    size = next(s for s in (1, 2, 4, 8) if -(1 << 8 * s - 1) <= low and high < 1 << 8 * s - 1)
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64)
