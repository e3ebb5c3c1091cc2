"""Arrow texts as one numpy array of bytes, in groups of bounded size."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from windsock.llm.byte_words import IS_SPACE

GROUP_BYTES = 1 << 18
# An odd number whose powers tell apart the places of bytes in a word.
BASE = 0x2545F4914F6CDD1D


def joined_bytes(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The joined UTF-8 bytes and the byte lengths of successive texts.

    A group holds up to ``group_bytes`` bytes, or one longer text.  No text may be null.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, "int64", len(texts) + 1, 8 * texts.offset)
    content = np.frombuffer(data, "uint8") if data else np.empty(0, "uint8")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + group_bytes, side="right")) - 1)
        yield content[ends[first]:ends[last]], np.diff(ends[first:last + 1])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Values spread over 64 bits, so that sums of them tell sets apart."""
    values = values.view("uint64")
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@functools.lru_cache(2)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.where(np.arange(count) > 0, np.uint64(base), np.uint64(1)))
                 for base in (BASE, pow(BASE, -1, 2**64)))


def word_values(content: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of bytes that are not ASCII white space, and the number of runs per text."""
    joined = np.full(len(content) + len(lengths), 32, "uint8")
    joined[np.arange(len(content)) + np.repeat(np.arange(len(lengths)), lengths)] = content
    edges = np.flatnonzero(np.diff(IS_SPACE[joined], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(len(joined), 1 << 19).bit_length())
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum((joined.astype("uint64") + np.uint64(1)) * up[:len(joined)])])
    counts = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths + 1)])))
    return mixed((sums[ends] - sums[starts]) * down[starts]).view("int64"), counts
