"""Documents linked by the share of word shingles that they have in common.

The join is exact: similar sets of shingles share a signature
(:mod:`windsock.llm.shingle_sets`), so texts are only compared inside families,
the first text under a signature with all others under it.  A family's common
shingles are counted for all its members at once, as a product of matrices, and
only as many links are kept as hold its members together.  Large families are
compared in pairs of blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsock.llm.joined_texts import joined_bytes
from windsock.llm.linked_groups import linked_groups
from windsock.llm.shingle_sets import SHINGLE, set_keys, shingle_sets, signatures
from windsock.llm.text import documents, stored

PERCENT = 85
# What one block of a family holds on average, at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 18
COLUMNS = 1 << 12

MEASURED = "size long, low long, high long"


def measure(texts: pa.Array, span: int = SHINGLE) -> pa.Array:
    """The size of every text's set and the two numbers that identify it."""
    parts = [(np.empty(0, "int64"),) * 3]
    for content, lengths in joined_bytes(texts):
        hashes, sizes = shingle_sets(content, lengths, span)
        parts.append((sizes, *set_keys(hashes, sizes)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(part)) for part in zip(*parts)], ["size", "low", "high"])


def sign(texts: pa.Array, percent: int, span: int = SHINGLE) -> pa.Array:
    """The signatures of every text's set with its number; copies within the batch give none."""
    seen: set[int] = set()
    numbers, found = [], []
    for content, lengths in joined_bytes(texts):
        hashes, sizes = shingle_sets(content, lengths, span)
        low, _ = set_keys(hashes, sizes)
        numbers.append(low)
        for number, end, size in zip(low.tolist(), np.cumsum(sizes), sizes):
            new = size > 0 and number not in seen
            found.append(signatures(hashes[end - size:end], percent) if new else np.empty(0, "int64"))
            seen.add(number)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.empty(0, "int64"), *numbers])), pa.array(found, pa.list_(pa.int64()))],
        ["low", "signatures"])


def hold(texts: pa.Array, span: int = SHINGLE) -> pa.Array:
    """The shingles of every text."""
    found = []
    for content, lengths in joined_bytes(texts):
        hashes, sizes = shingle_sets(content, lengths, span)
        found += np.split(hashes.view("int64"), np.cumsum(sizes)[:-1])
    return pa.array(found, pa.list_(pa.int64()))


def common_shingles(shingles: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many shingles each text shares with each other one."""
    _, column, uses = np.unique(shingles, return_inverse=True, return_counts=True)
    # Only shingles of several texts can be common.
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((texts, texts), "float32")
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((texts, min(COLUMNS, column[-1] + 1 - first)), "float32")
        held[owner[start:end], column[start:end] - first] = 1
        common += held @ held.T
    return common


def family_links(family: pa.Table, percent: int) -> pa.Table:
    """Links that connect the members as all their pairs of ``percent`` similarity do."""
    shingles = family["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy(zero_copy_only=False)
    common = common_shingles(shingles.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), len(sizes))
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    firsts, others = [], []
    left = np.ones(len(sizes), bool)
    for first in range(len(sizes)):
        if left[first]:
            left[first], reached = False, [first]
            while reached:
                near = np.flatnonzero(similar[reached.pop()] & left)
                left[near] = False
                reached += near.tolist()
                firsts += [first] * len(near)
                others += near.tolist()
    key = family["key"].combine_chunks()
    return pa.table({"one": key.take(pa.array(firsts, pa.int64())), "two": key.take(pa.array(others, pa.int64()))})


def shared_signatures(docs: DataFrame, text: Column, percent: int, span: int) -> DataFrame:
    """``family, low``: the least number under each signature with the other numbers under it."""
    signed = docs.select(F.arrow_udf(lambda texts: sign(texts, percent, span), "low long, signatures array<long>")(text).alias("s"))
    under = signed.select("s.low", F.explode("s.signatures").alias("signature"))
    least = Window.partitionBy("signature").orderBy("low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return under.select(F.first("low").over(least).alias("family"), "low").where("family != low").distinct()


def compare_families(members: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """``one, two``: links between the keys of each family that connect all its similar pairs.

    ``members`` has ``family, key, size``, ``contents`` the ``shingles`` of every ``key``.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: (F.col("blocks") == 1) | (block != own))
    placed = members.join(blocks, "family").select("family", "key", own.alias("own"), F.explode(other).alias("other"))
    kind = members.schema["key"].dataType.simpleString()
    return (placed.join(contents, "key")
            .select("family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "key", "shingles")
            .groupBy("family", "a", "b").applyInArrow(lambda family: family_links(family, percent), f"one {kind}, two {kind}"))


def similar_sets(docs: DataFrame, sets: DataFrame, id_hash: Column, text: Column, percent: int, span: int = SHINGLE) -> DataFrame:
    """``one, two``: links between the keys of different sets.

    ``sets`` has ``low, key, size, id_hash``, one row per set.
    """
    pairs = stored(shared_signatures(docs, text, percent, span))
    members = pairs.unionByName(pairs.select("family", F.col("family").alias("low")).distinct())
    members = stored(members.join(sets, "low"))
    needed = members.select("id_hash", "key").distinct()
    contents = (docs.select(id_hash.alias("id_hash"), text.alias("text"))
                .join(needed.select("id_hash").distinct(), "id_hash")
                .select(F.arrow_udf(lambda texts: measure(texts, span), MEASURED)("text").alias("m"),
                        F.arrow_udf(lambda texts: hold(texts, span), "array<long>")("text").alias("shingles"))
                .select(F.struct("m.low", "m.high").alias("key"), "shingles")
                .join(needed.select("key"), "key", "left_semi").dropDuplicates(["key"]))
    return compare_families(members, contents, percent)


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id_column, n_shingles, component_id``.

    A text's set holds its different runs of four words in lower-case A to Z;
    one to three words are one shingle.  Documents are linked when the shingles
    in both sets are at least ``percent`` of those in either; ``component_id`` is
    the smallest id that links lead to.  Null texts and texts without words are
    linked with nothing.  Repeated rows stay repeated; null ids are never the
    smallest, except where a component has no other.
    """
    text, id_hash = F.coalesce(F.col(text_column), F.lit("")), F.xxhash64(id_column)
    rows = stored(docs.select(F.col(id_column).alias("id"), F.arrow_udf(lambda texts: measure(texts), MEASURED)(text).alias("m"))
                  .select("id", F.col("m.size").alias("size"), F.struct("m.low", "m.high").alias("key")))
    sets = stored(rows.where("size > 0").groupBy("key", "size").agg(F.min("id").alias("id"))
                  .select("key", "key.low", "size", "id", F.xxhash64("id").alias("id_hash")))
    groups = stored(linked_groups(similar_sets(docs, sets, id_hash, text, percent)))
    members = groups.join(sets.select("key", "id"), "key")
    least = members.groupBy("group").agg(F.min("id").alias("group_id"))
    found = sets.select("key", "id").join(members.join(least, "group").select("key", "group_id"), "key", "left")
    return rows.join(found.select("key", F.coalesce("group_id", "id").alias("component_id")), "key", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document."""
    return link_documents(documents(spark, folder))
