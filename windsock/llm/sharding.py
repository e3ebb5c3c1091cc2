"""Split a table into shards of near equal bytes by sampled splitters.

Rows are ordered by a key that holds their group (rows with equal texts) in
its upper half and their identity in the lower.  A size-weighted sample of the
keys gives splitters for many small ranges; the bytes in every range are then
counted exactly, and the few ranges that a shard border crosses are subdivided
row by row.  The result is one border key per shard, so a row's shard depends
on its own key alone and the rows themselves are never moved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsock.llm.text import documents, stored

SHARDS = 24
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 48
# A border moves to the edge of a group if that costs at most this part of a shard.
GROUP_SLACK = 0.02
LOW_BITS = 31


def group_key(text: Column, identity: Column) -> Column:
    """The text's CRC-32 above 31 bits of the identity's hash; null texts count as empty."""
    low = F.xxhash64(identity).bitwiseAND((1 << LOW_BITS) - 1)
    return F.shiftleft(F.crc32(F.coalesce(text, F.lit("")).cast("binary")), LOW_BITS).bitwiseOR(low)


def part_of(key: Column, splitters: list[int]) -> Column:
    """The number of splitters at or below the key."""
    bounds = np.array(splitters, dtype="int64")

    @F.pandas_udf("int")
    def search(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype("int32"))

    return search(key)


def sample_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """At most ``ranges - 1`` keys that cut ``rows`` (key, size) into ranges of similar size.

    A row is drawn with a chance in proportion to its size, by its own hash, so
    that a rerun draws the same rows.  Splitters move to the start of their
    group unless several fall into one group, which then is subdivided.
    """
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = F.pmod(F.xxhash64("key", F.lit("splitters")), F.lit(1 << 30)) / (1 << 30) < chance
    keys = np.sort(rows.where(drawn).select("key").toPandas()["key"].to_numpy("int64"))
    if not len(keys):
        return []
    picked = np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges])
    starts = picked >> LOW_BITS << LOW_BITS
    alone = np.isin(starts, [start for start, n in zip(*np.unique(starts, return_counts=True)) if n == 1])
    return [int(key) for key in np.unique(np.where(alone, starts, picked))]


def shard_borders(rows: DataFrame, shards: int = SHARDS) -> tuple[list[int], list[int]]:
    """The first key of every shard but the first, and the splitters used to find them.

    ``rows`` has ``key`` and a positive ``size``.  An empty table has no
    borders; rows with equal keys stay together.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sample_splitters(rows, total, shards * RANGES_PER_SHARD)
    ranged = rows.withColumn("range", part_of(F.col("key"), splitters))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("size")).toPandas().sort_values("range")
    starts = np.concatenate([[0], np.cumsum(sizes["size"].to_numpy("int64"))])[:-1]
    cuts = [(shard, total * shard // shards) for shard in range(1, shards) if total]
    crossed = [(shard, int(sizes["range"].iloc[at]), int(cut - starts[at])) for shard, cut in cuts
               for at in [int(np.searchsorted(starts, cut, side="right")) - 1]]
    if not crossed:
        return [], splitters
    in_range = Window.partitionBy("shard").orderBy("key")
    group = F.shiftright("key", LOW_BITS)
    inside = (ranged.join(F.broadcast(rows.sparkSession.createDataFrame(
                  crossed, "shard int, range int, cut long")), "range")
              .groupBy("shard", "cut", "key").agg(F.sum("size").alias("size"))
              .withColumn("start", F.sum("size").over(in_range) - F.col("size"))
              .withColumn("edge", F.coalesce(F.lag(group).over(in_range) != group, F.lit(True)))
              .withColumn("cost", F.abs(F.col("start") - F.col("cut")) + F.when(F.col("edge"), 0).otherwise(
                  int(total / shards * GROUP_SLACK))))
    found = inside.groupBy("shard").agg(F.min_by("key", F.struct("cost", "key")).alias("key")).collect()
    return sorted(row["key"] for row in found), splitters


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with its ``shard`` (0 to ``shards - 1``), which replaces a column of that name.

    Shards hold near equal bytes; equal texts share a shard unless their
    group is too large.  Null texts count as empty, repeated rows and null
    identities are kept.
    """
    key = group_key(F.col(text_column), F.col(id_column))
    borders, _ = shard_borders(stored(docs.select(key.alias("key"), _stored_size(text_column).alias("size"))), shards)
    return docs.withColumn("shard", part_of(key, borders))


def _stored_size(text_column: str) -> Column:
    """UTF-8 bytes of the text, and eight for the identity."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8


def place_in_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, size, text_crc32, shard, slot``.

    ``slot`` numbers a shard's documents from 0 without gaps, in key order.
    """
    rows = stored(docs.select(
        F.col(id_column).alias("id"), group_key(F.col(text_column), F.col(id_column)).alias("key"),
        _stored_size(text_column).alias("size")))
    borders, splitters = shard_borders(rows.select("key", "size"), shards)
    placed = rows.withColumn("shard", part_of(F.col("key"), borders)).withColumn(
        "range", part_of(F.col("key"), splitters))
    in_shard = Window.partitionBy("shard").orderBy("range")
    firsts = placed.groupBy("shard", "range").count().select(
        "shard", "range", (F.sum("count").over(in_shard) - F.col("count")).alias("first"))
    in_range = Window.partitionBy("shard", "range").orderBy("key", "id")
    return (placed.join(firsts, ["shard", "range"])
            .select(F.col("id").alias(id_column), "size", F.shiftright("key", LOW_BITS).alias("text_crc32"), "shard",
                    (F.col("first") + F.row_number().over(in_range) - 1).alias("slot")))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, by equal bytes."""
    return place_in_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
