"""Text probabilities from a context tree over bytes.

Each byte is read as eight binary choices, and each choice is predicted from
the bytes before it.  For every context of up to five bytes a
Krichevsky-Trofimov estimate counts how the choice fell in the training texts;
context-tree weighting mixes the estimates of all lengths by how well each
would have coded the training texts.

The tree lives in Spark tables and grows with the corpus.  Texts are scored in
blocks: a block asks for the few byte sequences and words that occur in it, and
gets their values back, so no task and no broadcast holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.llm.byte_words import IS_SPACE, find_words
from windsock.llm.text import documents, stored

DEPTH = 5
# Contexts of this many bytes split the tree into parts that are worked on apart.
SHARED = 2
BLOCK_BYTES = 36 << 20
GROUP_BYTES = 1 << 19
# A block's lists of keys are merged when they reach this length.
MERGED_AT = 3_000_000
# Stands before and behind every text; UTF-8 never uses this byte.
END = b"\xff"
# The end of a text counts as a word of its own.
END_WORD = np.int64(-1)
LOWER = np.arange(256, dtype="uint8")
LOWER[65:91] += 32


def text_groups(texts: pa.ChunkedArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Successive rows, their joined lower-case bytes behind end bytes, and where each text begins."""
    sizes = np.array([len(text) for text in (value.as_buffer() for chunk in texts.chunks for value in chunk)], "int64") + DEPTH
    marks = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        base = marks[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(marks, base + GROUP_BYTES, side="right")))
        rows = slice(first, last)
        joined = b"".join(part for value in texts.slice(first, last - first) for part in (END * DEPTH, value.as_buffer())) + END * DEPTH
        yield rows, LOWER[np.frombuffer(joined, "uint8")], DEPTH + marks[rows] - sizes[rows] - base
        first = last


def sequences(joined: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends with the ``DEPTH`` bytes before it, and its text's number."""
    lengths = np.diff(starts, append=len(joined)) - DEPTH + 1
    owner = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    keys = np.zeros(len(at), "int64")
    for back in range(DEPTH, -1, -1):
        keys = keys << 8 | joined[at - back]
    return keys, owner


def tokens(joined: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of one end per text, all negative, and their text's number."""
    places, _, hashes = find_words(joined, IS_SPACE[joined] | (joined == END[0]))
    owner = np.searchsorted(starts, places, side="right") - 1
    return (np.concatenate([hashes | np.int64(-2**63), np.full(len(starts), END_WORD)]),
            np.concatenate([owner, np.arange(len(starts))]))


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys with the sums of their counts."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1)) if len(keys) else order
    return keys[order][first], np.add.reduceat(counts[order], first) if len(keys) else counts


def block_needs(table: pa.Table) -> pa.Table:
    """The different words and byte sequences of a block, with their training counts."""
    training = table["training"].to_numpy()
    keys, counts = [], []
    for rows, joined, starts in text_groups(table["text"]):
        for read in (tokens, sequences):
            found, owner = read(joined, starts)
            learnt = training[rows][owner]
            known, times = np.unique(found[learnt], return_counts=True)
            others = np.unique(found[~learnt])
            keys += [known, others]
            counts += [times, np.zeros(len(others), "int64")]
        if sum(map(len, keys)) > MERGED_AT:
            keys, counts = ([part] for part in tally(np.concatenate(keys), np.concatenate(counts)))
    different, times = tally(np.concatenate(keys), np.concatenate(counts))
    return pa.table({"block": table["block"][:1], "keys": pa.array([different], pa.list_(pa.int64())),
                     "counts": pa.array([times], pa.list_(pa.int32()))})


def score_block(texts: pa.Table, values: pa.Table) -> pa.Table:
    """Per text of a block: its bytes with the end, its tokens, the known ones, and the sums of its words' and sequences' values."""
    index, logs = pd.Index(values["key"].to_numpy()), values["value"].to_numpy()
    sums: dict[str, list] = {"n_bytes": [], "n_tokens": [], "n_known": [], "words": [], "score": []}
    for _, joined, starts in text_groups(texts["text"]):
        found, owner = tokens(joined, starts)
        value = logs[index.get_indexer(found)]
        sums["n_tokens"].append(np.bincount(owner, minlength=len(starts)))
        sums["n_known"].append(np.bincount(owner[value > 0], minlength=len(starts)))
        sums["words"].append(np.bincount(owner, value, len(starts)))
        found, owner = sequences(joined, starts)
        sums["n_bytes"].append(np.bincount(owner, minlength=len(starts)))
        sums["score"].append(np.bincount(owner, logs[index.get_indexer(found)], len(starts)))
    return pa.table({"id": texts["id"], "training": texts["training"],
                     **{name: np.concatenate(parts) for name, parts in sums.items()}})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, six steps above ``x``."""
    far = x + 6
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return ((far - 0.5) * np.log(far) - far + 0.5 * math.log(2 * math.pi) + 1 / (12 * far) - 1 / (360 * far**3)
            + 1 / (1260 * far**5) - np.log(steps))


class Level:
    """The choices behind all contexts of one length.

    A ``path`` is a context with the part of the next byte that is already
    chosen; ``zeros`` and ``ones`` count how its next choice fell.  ``mixed``
    is the log probability of these choices under all contexts from this
    length on, ``own`` the weight of this length in it.
    """

    def __init__(self, paths: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None = None):
        self.paths, self.zeros, self.ones = paths, zeros, ones
        estimate = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
        estimate[zeros + ones == 0] = 0
        self.mixed = estimate if split is None else np.logaddexp(estimate, split) - math.log(2)
        self.own = np.ones(len(paths)) if split is None else np.exp(estimate - np.logaddexp(estimate, split))
        self.chance = (ones + 0.5) / (zeros + ones + 1)

    def shortened(self, depth: int) -> tuple[Level, np.ndarray]:
        """The level of contexts of ``depth`` bytes, and the place in it of each path."""
        paths, above = np.unique(self.paths & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
        sums = [np.bincount(above, values, len(paths)) for values in (self.zeros, self.ones, self.mixed)]
        return Level(paths, *sums), above

    def settled(self, one: np.ndarray | float = 0.0, left: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """The chance of a one so far and the weight left to longer contexts, given those of the shorter ones."""
        return one + left * self.own * self.chance, left * (1 - self.own)


def subtree(sequences: pa.Table) -> tuple[list[tuple[Level, np.ndarray]], np.ndarray, np.ndarray]:
    """The levels from the longest contexts up to ``SHARED`` bytes, each with the places of the level before it.

    Also returns the choices that make up each sequence's last byte.
    """
    keys, counts = sequences["key"].to_numpy()[:, None], sequences["count"].to_numpy()[:, None]
    turn, byte = np.arange(8), keys & 255
    bits = byte >> 7 - turn & 1
    paths, places = np.unique(keys - byte | byte >> 8 - turn | 1 << turn, return_inverse=True)
    counted = [np.bincount(places.ravel(), (counts * (bits == bit)).ravel(), len(paths)) for bit in (0, 1)]
    levels = [(Level(paths, *counted), places.reshape(bits.shape))]
    for depth in range(DEPTH - 1, SHARED - 1, -1):
        levels.append(levels[-1][0].shortened(depth))
    return levels, levels[0][1], bits


def shared_level(sequences: pa.Table) -> pa.Table:
    level = subtree(sequences)[0][-1][0]
    return pa.table({"path": level.paths, "zeros": level.zeros, "ones": level.ones, "split": level.mixed})


def sequence_logs(counted: DataFrame) -> DataFrame:
    """``key, value``: the logarithm to base ten of the last byte's probability behind the others.

    ``counted`` has ``key, count``; sequences that were never seen in training
    have count 0 and get their probability from shorter contexts.  Sequences
    with equal last ``SHARED`` context bytes are worked on together; the
    shorter contexts above them are joined up here, from at most 2 ** 24 and
    commonly some ten thousand choices.
    """
    groups = counted.groupBy(F.expr(f"shiftright(key, 8) & {(1 << 8 * SHARED) - 1}").alias("context"))
    top = groups.applyInArrow(shared_level, "path long, zeros double, ones double, split double").toPandas().sort_values("path")
    paths = top["path"].to_numpy()
    level = Level(paths, *(top[name].to_numpy() for name in ("zeros", "ones")))
    level.mixed = top["split"].to_numpy()
    chain = []
    for depth in range(SHARED - 1, -1, -1):
        level, above = level.shortened(depth)
        chain.append((level, above))
    one, left = 0.0, 1.0
    for level, above in reversed(chain):
        one, left = (values[above] for values in level.settled(one, left))
    shared = counted.sparkSession.sparkContext.broadcast((paths, one, left))

    def logs(sequences: pa.Table) -> pa.Table:
        levels, places, bits = subtree(sequences)
        known, one, left = shared.value
        at = np.searchsorted(known, levels[-1][0].paths)
        one, left = one[at], left[at]
        for level, above in reversed(levels[1:]):
            one, left = (values[above] for values in level.settled(one, left))
        one, _ = levels[0][0].settled(one, left)
        chosen = np.where(bits == 1, one[places], 1 - one[places])
        return pa.table({"key": sequences["key"], "value": np.log10(chosen).sum(axis=1)})

    return groups.applyInArrow(logs, "key long, value double")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the logarithms to base ten of its text's probability.

    ``training`` picks the documents to learn from.  Texts are lower-cased
    (A-Z), null counts as empty, and the end of a text is scored too.
    Columns: ``id_column, training, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens, base_score`` (single words with one added to
    every count), ``score`` (the context tree) and ``bits_per_byte``, the
    context tree's code length for each byte of the text and its end.
    Repeated rows stay repeated.
    """
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).cast("binary").alias("text"),
                         F.coalesce(training, F.lit(False)).alias("training"),
                         F.pmod(F.xxhash64(id_column), F.lit(total // BLOCK_BYTES + 1)).alias("block"))
    needs = stored(blocks.groupBy("block").applyInArrow(block_needs, "block long, keys array<long>, counts array<int>"))
    wanted = needs.select("block", F.explode(F.arrays_zip("keys", "counts")).alias("need")).select(
        "block", F.col("need.keys").alias("key"), F.col("need.counts").alias("count"))
    counted = stored(wanted.groupBy("key").agg(F.sum("count").alias("count")))

    # Words have negative keys, byte sequences others.
    words = counted.where("key < 0")
    seen = words.agg(F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("different")).first()
    tokens, different = seen["tokens"] or 0, seen["different"]
    values = words.select("key", F.log10(F.col("count") + 1).alias("value")).unionByName(
        sequence_logs(counted.where("key >= 0")))
    answers = wanted.select("block", "key").join(values, "key")
    id_type = docs.schema[id_column].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, f"id {id_type}, training boolean, n_bytes long, n_tokens long, n_known long, words double, score double")
    return scored.select(F.col("id").alias(id_column), "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("words") - F.col("n_tokens") * math.log10(tokens + different + 1)).alias("base_score"), "score",
                         (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents(spark, folder), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
