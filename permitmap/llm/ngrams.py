"""Hashed byte n-gram counts of whole texts, for the linear text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows whose dense count vectors are held at once.
BLOCK = 64


def hashed(data: bytes, buckets: int) -> np.ndarray:
    """Bucket numbers of all 1-, 2- and 3-byte grams of ``data``."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    two = b[:-1] << 8 | b[1:]
    three = two[:-1] << 8 | b[2:]
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    grams = np.concatenate([b + np.uint32(1 << 24), two + np.uint32(1 << 25), three])
    grams *= np.uint32(2654435761)
    return grams >> shift


def count_blocks(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, counts)`` for blocks of rows: one row per text, one column per
    bucket (a power of two). A null text counts as an empty one."""
    for start in range(0, len(texts), BLOCK):
        part = texts.slice(start, BLOCK)
        out = np.zeros((len(part), buckets), np.float32)
        for i, text in enumerate(part):
            data = (text.as_py() or "").encode()
            if data:
                out[i] = np.bincount(hashed(data, buckets), minlength=buckets)
        yield start, out
