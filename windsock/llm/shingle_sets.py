"""The sets of word shingles of joined texts, and signatures that similar sets share.

Two sets of ``a`` and ``b`` shingles with a Jaccard similarity of at least ``s``
differ in at most ``(1 - s) / (1 + s) * (a + b)`` shingles.  Sizes are cut into
bands so that the larger of two similar sets lies in the band of the smaller or in
the next one; for each band this bounds the differences by a number ``most``.

All possible shingles are dealt over so many parts that one part of two similar
sets differs in at most one shingle, and each part over three pieces.  Of that
part, two pieces are equal.  A signature stands for two pieces of one part, so
similar sets share a signature of their band.

Empty pieces say nothing and would be shared by unrelated sets, so they give no
signature.  Where a set has so many of them that two similar sets could agree in
nothing else, its shingles are dealt once more, by other hashes.
"""

from __future__ import annotations

import math

import numpy as np

from windsock.llm.joined_texts import mixed, word_values
from windsock.llm.word_hashes import multipliers, windows

SHINGLE = 4
PIECES = 3
LOWER = np.arange(256, dtype="uint8")
LOWER[65:91] += 32
# One for each word of the longest shingle.
WORD_FACTORS = multipliers(8, 21)
SEED, BAND, PART, PIECE, OTHER = multipliers(5, 22).view("uint64")
PAIRS = np.arange(PIECES, dtype="uint64")


def shingle_sets(content: np.ndarray, lengths: np.ndarray, span: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of every text, joined, and their number per text.

    A shingle is a run of ``span`` words; a text with fewer has one shingle, all its words.
    """
    words, counts = word_values(LOWER[content], lengths)
    padding = np.where((counts > 0) & (counts < span), span - counts, 0)
    if padding.any():
        padded = np.zeros(len(words) + padding.sum(), "int64")
        padded[np.arange(len(words)) + np.repeat(np.cumsum(padding) - padding, counts)] = words
        words = padded
    first, found = windows(counts + padding, span)
    hashes = np.zeros(len(first), "int64")
    for place in range(span):
        hashes += words[first + place] * WORD_FACTORS[place]
    hashes = mixed(hashes)
    ends = np.cumsum(found)
    sets = [np.unique(hashes[end - count:end]) for end, count in zip(ends, found)]
    return np.concatenate([np.empty(0, "uint64"), *sets]), np.array([len(one) for one in sets], "int64")


def sums(values: np.ndarray, slots: np.ndarray, count: int) -> np.ndarray:
    """The sum of the values in each slot, modulo 2 ** 64."""
    low, high = (np.bincount(slots, half.astype("float64"), count).astype("uint64")
                 for half in (values & np.uint64(2**32 - 1), values >> np.uint64(32)))
    return low + (high << np.uint64(32))


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that together identify a set."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return tuple(sums(values, owner, len(sizes)).view("int64") for values in (hashes, mixed(hashes ^ OTHER)))


def signatures(one: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set, for sets with a Jaccard similarity of ``percent`` or more."""
    found = [np.empty(0, "uint64")]
    band = math.floor(math.log(max(len(one), 1)) / math.log(100 / percent) + 1e-9)
    for larger in (band, band + 1):
        # The greatest size in the band; two sets of it differ the most.
        largest = math.floor((100 / percent) ** (larger + 1) + 1e-6)
        most = (100 - percent) * 2 * largest // (100 + percent)
        # A few parts more than needed, as some pieces stay empty.
        parts = most // 2 + most // 50 + 2
        part = np.arange(parts, dtype="uint64")[:, None] * PART + np.full(PIECES, larger, "uint64") * BAND + PAIRS * OTHER
        deal, safe = 0, most == 0
        while not safe:
            seed = np.full(1, deal, "uint64") * SEED
            dealt = mixed(one ^ seed) if deal else one
            slots = (dealt >> np.uint64(32)) % np.uint64(parts) * np.uint64(PIECES) + dealt % np.uint64(PIECES)
            held = sums(dealt, slots.astype("int64"), parts * PIECES).reshape(parts, PIECES)
            full = held != 0
            # Mixed with its place, a piece cannot stand for another.
            pieces = mixed(held + PAIRS * PIECE)
            pairs = mixed(pieces + np.roll(pieces, 1, axis=1) + part + seed)
            found.append(pairs[full | np.roll(full, 1, axis=1)])
            # Differences needed to leave no common signature.
            safe = np.minimum(full.sum(axis=1), 2).sum() > most
            deal += 1
    return np.concatenate(found).view("int64")
