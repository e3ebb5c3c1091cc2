"""Words of joined UTF-8 texts as numpy arrays, without decoding them."""

from __future__ import annotations

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
FACTORS = np.random.default_rng(5).integers(1, 2**63, 1 << 12, dtype="int64") | 1


def find_words(joined: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every run of bytes outside ``space``."""
    edge = np.diff(space, prepend=True, append=True)
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, "int64")
    place = np.arange(len(joined)) - np.repeat([0, *starts], np.diff([0, *starts, len(joined)]))
    return starts, ends, np.add.reduceat(np.where(space, 0, joined * FACTORS[place & (len(FACTORS) - 1)]), starts)
