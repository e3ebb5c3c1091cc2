"""Benchmark passages in training texts, found by spaced-seed hashing.

A seed hashes some words of a window and ignores the others at fixed places, so
that it survives a changed word there.  Seeds of the training texts are joined
with those of the benchmark; around every hit the two word sequences are laid
side by side and the best stretch with few changed words is measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.text import documents, stored
from windsock.llm.word_hashes import grouped, multipliers, windows, word_hashes
from windsock.sources.tables import read_table

# Ones are the words that a seed reads.  One of these masks fits between the changed words wherever
# up to three of them lie among twelve equal ones.
MASKS = ("110010101001", "010001100111", "011111000010", "101001001101")
SPAN = 12
# Words around a hit that are compared too.
REACH = 48
# An overlap counts from this many equal words on, in a stretch where 80% are equal.
MIN_EQUAL_WORDS = 12
CHANGED_WORD_COST = 4
# Size of the table that tells which seeds the benchmark may hold: 2 ** FILTER_BITS bytes at most reach the executors.
FILTER_BITS = 24

FACTORS = [multipliers(SPAN, seed) * np.array([int(read) for read in mask]) for seed, mask in enumerate(MASKS)]
MIXERS = multipliers(2, 99)


def seeds_at(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per mask: the seed of the window at every start."""
    found = np.zeros((len(MASKS), len(starts)), "int64")
    for row, factors in zip(found, FACTORS):
        for place in np.flatnonzero(factors):
            row += values[starts + place] * factors[place]
        row ^= row >> 29
    return found


def slots(seeds: np.ndarray, mixer: int) -> np.ndarray:
    return (seeds * MIXERS[mixer]).view("uint64") >> np.uint64(64 - FILTER_BITS)


def all_seeds(arrays: pa.Array) -> pa.Array:
    """The seeds of every array."""
    found, counts = [], []
    for values, lengths in grouped(arrays):
        starts, each = windows(lengths, SPAN)
        found.append(seeds_at(values, starts).T.ravel())
        counts.append(each * len(MASKS))
    return _lists(pa.array(np.concatenate(found or [[]]), pa.int64()), np.concatenate(counts or [[]]))


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def suspicious_parts(arrays: pa.Array, known: np.ndarray) -> pa.Array:
    """Per array, the stretches around seeds that the benchmark may hold: ``start, words, seeds``."""
    rows: list[list[dict]] = []
    for values, lengths in grouped(arrays):
        starts, counts = windows(lengths, SPAN)
        seeds = seeds_at(values, starts)
        hits = known[slots(seeds, 0)] & known[slots(seeds, 1)]
        found = np.flatnonzero(hits.any(axis=0))
        owner = np.searchsorted(np.cumsum(counts), found, side="right")
        begins = np.cumsum(lengths) - lengths
        own: list[list[dict]] = [[] for _ in lengths]
        breaks = np.flatnonzero((np.diff(owner) != 0) | (np.diff(starts[found]) > REACH)) + 1
        for part in np.split(found, breaks) if len(found) else []:
            text = int(np.searchsorted(np.cumsum(counts), part[0], side="right"))
            first = max(begins[text], starts[part[0]] - REACH)
            last = min(begins[text] + lengths[text], starts[part[-1]] + SPAN + REACH)
            own[text].append({"start": int(first - begins[text]), "words": values[first:last],
                              "seeds": np.unique(seeds[:, part][hits[:, part]])})
        rows += own
    return pa.array(rows, PARTS_TYPE)


PARTS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))]))


def best_overlap(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """``equal, start, length`` of the best stretch that counts, over all shifts at which the two share a seed.

    Only stretches with enough equal words compete, so that a changed word near
    an end does not cut a short passage below the limit.  Zeros if there is none.
    """
    best = (0, 0, 0)
    if min(len(text), len(item)) < SPAN:
        return best
    shifts = set()
    for ours, theirs in zip(seeds_at(text, np.arange(len(text) - SPAN + 1)), seeds_at(item, np.arange(len(item) - SPAN + 1))):
        order = np.argsort(theirs, kind="stable")
        low, high = (np.searchsorted(theirs[order], ours, side=side) for side in ("left", "right"))
        for at in np.flatnonzero(high > low):
            shifts.update((at - order[low[at]:high[at]]).tolist())
    for shift in sorted(shifts):
        first, last = max(shift, 0), min(len(text), len(item) + shift)
        equal = text[first:last] == item[first - shift:last - shift]
        if equal.sum() < MIN_EQUAL_WORDS:
            continue
        score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -CHANGED_WORD_COST))])
        before = np.concatenate([[0], np.cumsum(equal)])
        # The last place where a stretch may start to hold enough equal words up to each end.
        latest = np.searchsorted(before, before - MIN_EQUAL_WORDS, side="right") - 1
        gain = np.where(latest >= 0, score - np.minimum.accumulate(score)[latest], -1)
        end = int(gain.argmax())
        if gain[end] < 0:
            continue
        starts = score[:latest[end] + 1]
        start = int(np.flatnonzero(starts == starts.min())[-1])
        best = max(best, (int(equal[start:end].sum()), first + start, end - start))
    return best


def overlaps(texts: pa.Array, items: pa.Array) -> pa.Array:
    found = [best_overlap(text.values.to_numpy(), item.values.to_numpy()) for text, item in zip(texts, items)]
    return pa.StructArray.from_arrays([pa.array([row[i] for row in found], pa.int32()) for i in range(3)],
                                      ["equal_words", "start", "words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds a passage of.

    Columns: ``id_column, item_column, equal_words, first_word, overlap_words``,
    the place and length of the longest overlap, in words of letters and
    digits.  ``benchmark`` has ``item_column, text``; of items with equal words
    the smallest id is reported.  Null texts have no words, and texts or items
    of fewer than 12 words are too short to match.  Repeated documents are
    reported once.
    """
    spark = docs.sparkSession
    items = stored(benchmark.select(item_column, word_hashes(F.col("text")).alias("item_words"))
                   .groupBy("item_words").agg(F.min(item_column).alias(item_column)))
    item_seeds = stored(items.select(item_column, F.explode(F.array_distinct(
        F.arrow_udf(all_seeds, "array<long>")("item_words"))).alias("seed")))

    slot_of = [F.arrow_udf(lambda seeds, mixer=mixer: pa.array(slots(seeds.to_numpy(), mixer).astype("int32")), "int")
               for mixer in range(len(MIXERS))]
    taken = item_seeds.select(F.explode(F.array(*[slot("seed") for slot in slot_of])).alias("slot")).distinct().toPandas()["slot"]
    known = np.zeros(1 << FILTER_BITS, bool)
    known[taken.to_numpy("int64")] = True
    table = spark.sparkContext.broadcast(np.packbits(known))

    def search(arrays: pa.Array) -> pa.Array:
        return suspicious_parts(arrays, np.unpackbits(table.value).view(bool))

    parts_udf = F.arrow_udf(search, "array<struct<start int, words array<long>, seeds array<long>>>")
    parts = stored(docs.select(F.col(id_column).alias("id"), F.explode(parts_udf(word_hashes(F.col(text_column)))).alias("part"))
                   .select("id", "part.*"))
    pairs = (parts.select("id", "start", F.explode("seeds").alias("seed")).join(item_seeds, "seed")
             .select("id", "start", item_column).distinct())
    compared = F.arrow_udf(overlaps, "equal_words int, start int, words int")
    return (pairs.join(parts.select("id", "start", "words"), ["id", "start"]).join(items, item_column)
            .select("id", item_column, F.col("start").alias("part"), compared("words", "item_words").alias("found"))
            .where(F.col("found.equal_words") >= MIN_EQUAL_WORDS)
            .groupBy(F.col("id").alias(id_column), item_column)
            .agg(F.max(F.struct("found.equal_words", (F.col("part") + F.col("found.start")).alias("first_word"),
                                F.col("found.words").alias("overlap_words"))).alias("best"))
            .select(id_column, item_column, "best.*"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with all their columns; null ids are never dropped."""
    leaks = stored(find_leaks(docs, benchmark, id_column, text_column).select(id_column).distinct())
    return docs.join(leaks, id_column, "left_anti").select(docs.columns)


def find_corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark passages, and which."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
