"""Elias-Fano coding of non-decreasing numbers, with vectorised random access."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Low bits as they are; high bits in unary, with the ones before each 64-bit word.

    The low part has 8, 16 or 32 bits, whichever leaves at most two unary bits a value.
    """
    values = values.astype(np.uint64)
    spread = int(values[-1]) // max(1, len(values)) if len(values) else 0
    low_bits = next(b for b in (8, 16, 32) if spread >> b == 0 or b == 32)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
    flags = np.zeros((int(ones[-1]) // 64 + 1) * 64 if len(ones) else 64, np.uint8)
    flags[ones] = 1
    high = np.packbits(flags, bitorder="little").view("<u8")
    before = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
    return {"low": (values & np.uint64((1 << low_bits) - 1)).astype(f"u{low_bits // 8}"),
            "high": high, "before": before.astype(np.uint32)}


def decode(coded: dict[str, np.ndarray], places: np.ndarray) -> np.ndarray:
    """The values at ``places``."""
    word = np.searchsorted(coded["before"], places, "right") - 1
    rest = places - coded["before"][word]
    bits, at = coded["high"][word], word * 64
    for width in (32, 16, 8, 4, 2, 1):
        low = bits & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low).astype(np.int64)
        beyond = rest >= ones
        rest = rest - ones * beyond
        bits = np.where(beyond, bits >> np.uint64(width), low)
        at = at + width * beyond
    return (at - places << 8 * coded["low"].itemsize) + coded["low"][places].astype(np.int64)
