"""Texts as arrays of word hashes, and their passage to numpy in bounded groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_WORDS = 1 << 18


def word_hashes(text: Column, hashed: Callable[[Column], Column] = F.xxhash64) -> Column:
    """Hashes of the runs of letters and digits, whatever their case; none for null."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(found, lambda word: hashed(word))


def grouped(arrays: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The joined values and the lengths of successive arrays, up to ``GROUP_WORDS`` values or one array."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(arrays.value_lengths().to_numpy(zero_copy_only=False), dtype="int64")
    first = 0
    while first < len(ends):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + GROUP_WORDS, side="right")))
        yield values[start:ends[last - 1]], np.diff(ends[first:last], prepend=start)
        first = last


def windows(lengths: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in the joined values where a window of ``span`` starts, and the windows per array."""
    counts = np.maximum(lengths - span + 1, 0)
    shift = np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts), counts


def multipliers(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit numbers for hashing, the same on every machine."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype="int64") * 2 + 1
