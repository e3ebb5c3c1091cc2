"""Mix sources to target weights in equal blocks of words.

The targets are turned into whole blocks by the Sainte-Lague method: a source
holding ``s`` blocks bids ``target / (2 s + 1)`` and the highest bid gets the
next block.  The method never takes a block back when more are dealt, so
cutting the deal after each shard's blocks gives every shard a whole number of
blocks of every source.  A source's blocks are filled from its documents in an
order given by a seeded hash, from the start again when the source is used up.

Only sums travel: words per source and hash range, then the few documents
around the block borders.  No document is moved, and none is ordered globally.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsock.llm.text import documents, stored, words

BLOCK_WORDS = 64
SHARDS = 16
REPEATS = 2
SEED = 20240607
# The order's hash is cut into 2 ** RANGE_BITS ranges per source.
RANGE_BITS = 10
# The plans of up to so many sources (a few hundred bytes each) are sent to every executor.
MAX_BROADCAST_SOURCES = 10_000
# With more sources, each source's documents are joined in so many parts.
SOURCE_PARTS = 64


def over_all(value: Column) -> Column:
    """An aggregate over all rows; only used on tables with a row per source."""
    return value.over(Window.partitionBy())


def order_key(id_column: str, text_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def source_key(source: Column) -> Column:
    """The source as a join key in which null equals null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def fill_targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by ``weight``.

    No target exceeds ``repeats`` times its source's words; what is cut off is
    dealt to the other sources by weight.  Ordering the sources by how soon
    they fill up gives the common level at which the rest stays open.
    """
    full = F.col("source_size") * repeats
    by_level = Window.orderBy(full / F.col("weight"), "source_key")
    spent = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (over_all(F.sum("source_size")) * F.lit(float(share)) - spent) / open_weight
    return (sources.withColumn("level", level)
            .withColumn("level", over_all(F.max(F.when(F.col("level") <= full / F.col("weight"), F.col("level")))))
            .withColumn("target", F.least(full.cast("double"), F.coalesce(F.col("weight") * F.col("level"), full)))
            .drop("level"))


def block_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """``source_key, shard, blocks``: blocks dealt to the source up to and with the shard.

    With ``k`` sources a source's blocks differ from its exact share of ``h``
    blocks by less than its share of ``k / 2``, plus one half.  Only the bids in
    that margin are compared, so the work depends on the number of sources,
    not of blocks.
    """
    total, sources = over_all(F.sum("target")), over_all(F.count("*"))
    dealt = (targets.where("target > 0")
             .select("source_key", "target", (F.col("target") / total).alias("part"), (sources / 2).alias("margin"),
                     F.round(total / block_words).cast("long").alias("all_blocks"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .withColumn("house", F.floor(F.col("all_blocks") * (F.col("shard") + 1) / shards))
             .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("part") * (F.col("house") - F.col("margin")) - 0.5)))
             .withColumn("most", F.ceil(F.col("part") * (F.col("house") + F.col("margin")) + 0.5)))
    in_shard = Window.partitionBy("shard")
    bids = (dealt.withColumn("left", F.col("house") - F.sum("sure").over(in_shard))
            .withColumn("block", F.explode(F.expr("sequence(sure + 1, greatest(most, sure + 1))")))
            .withColumn("bid", F.col("target") / (2 * F.col("block") - 1))
            .withColumn("place", F.row_number().over(in_shard.orderBy(F.desc("bid"), "source_key", "block"))))
    return bids.groupBy("source_key", "shard").agg(
        (F.first("sure") + F.count_if(F.col("place") <= F.col("left"))).alias("blocks"))


def _borders(sized: DataFrame, targets: DataFrame, block_words: int, shards: int, repeats: int) -> DataFrame:
    """``source_key, borders``: where in the source's order each shard's blocks end."""
    ends = (block_quotas(targets, block_words, shards).join(targets, "source_key").where("source_size > 0")
            .withColumn("end", F.least(F.col("blocks") * block_words, F.col("source_size") * repeats))
            .withColumn("passes", F.floor(F.col("end") / F.col("source_size")))
            .withColumn("rest", F.col("end") - F.col("passes") * F.col("source_size"))
            .groupBy("source_key").agg(F.collect_list(F.struct("shard", "passes", "rest")).alias("ends")))

    in_source = Window.partitionBy("source_key").orderBy("range")
    ranges = (sized.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("start", F.sum("range_size").over(in_source) - F.col("range_size"))
              .join(ends, "source_key")
              .withColumn("end", F.explode(F.filter("ends", lambda end: (F.col("start") <= end["rest"]) & (
                  end["rest"] < F.col("start") + F.col("range_size")))))
              .select("source_key", "range", "end.shard", "end.passes", (F.col("end.rest") - F.col("start")).alias("rest")))

    in_range = Window.partitionBy("source_key", "range", "shard").orderBy("order")
    return (sized.join(ranges, ["source_key", "range"])
            .groupBy("source_key", "range", "shard", "passes", "rest", "order").agg(F.sum("size").alias("tied"))
            .withColumn("part", F.col("rest") - F.sum("tied").over(in_range) + F.col("tied"))
            .where("part >= 0 AND part < tied")
            .groupBy("source_key").agg(F.sort_array(F.collect_list(
                F.struct("shard", "passes", "order", "part", "tied"))).alias("borders")))


def plan_mix(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], share: float = 1.0,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             block_words: int = BLOCK_WORDS, shards: int = SHARDS, repeats: int = REPEATS,
             seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and, per source, its size, target and borders.

    ``weigh`` gets ``source, source_size`` and adds a positive ``weight``.  A
    null source is a source of its own, a null or empty text has no words, and
    an empty table gives empty results.
    """
    sized = stored(docs.select(
        F.col(id_column).alias("id"), source_key(F.col(source_column)).alias("source_key"),
        F.col(source_column).alias("source"), order_key(id_column, text_column, seed).alias("order"),
        F.size(words(F.col(text_column))).cast("long").alias("size"))
        .withColumn("range", F.shiftright("order", 64 - RANGE_BITS)))
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(fill_targets(weigh(sources), share, repeats))
    borders = _borders(sized, targets, block_words, shards, repeats)
    return sized, targets.join(borders, "source_key", "left")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``rows`` (source_key, order, ...) with ``sources``, never with a whole source in one task."""
    sources = stored(sources)
    if sources.count() <= MAX_BROADCAST_SOURCES:
        return rows.join(F.broadcast(sources), "source_key")
    parted = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    return (rows.withColumn("part", F.pmod("order", F.lit(SOURCE_PARTS)).cast("int"))
            .join(parted, ["source_key", "part"]).drop("part"))


def _words_taken(size: Column) -> Column:
    last = F.element_at("borders", -1)
    return F.coalesce(last["passes"] * size + F.when(F.col("order") < last["order"], size).when(
        F.col("order") == last["order"], F.floor(size * last["part"] / last["tied"])).otherwise(0), F.lit(0))


def _shards_of_passes() -> Column:
    """The shard in which each pass of a document begins, for the passes that the mix reaches."""
    shard = lambda turn: F.size(F.filter("borders", lambda border: F.struct(
        border["passes"], border["order"]) < F.struct(turn.cast("long"), F.col("order"))))
    return F.filter(F.transform(F.sequence(F.lit(0), F.element_at("borders", -1)["passes"].cast("int")), shard),
                    lambda found: found < F.size("borders"))


def mix_sources(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], share: float = 1.0,
                id_column: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``id_column, size, source_size, target, taken, shards``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; only the document at a source's last block border is taken in
    part.  ``shards`` lists the shard in which each of its passes begins.
    Repeated rows are documents of their own.  See ``plan_mix`` for odd rows.
    """
    sized, sources = plan_mix(docs, weigh, share, id_column, **options)
    return with_source(sized, sources.drop("source")).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        _words_taken(F.col("size")).cast("long").alias("taken"),
        F.coalesce(_shards_of_passes(), F.array().cast("array<int>")).alias("shards"))


def draw_mix(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], share: float = 1.0,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             seed: int = SEED, **options) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: each row as often as the mix takes it.

    The document at a source's last block border is taken whole if at least
    half of it lies before the border.
    """
    _, sources = plan_mix(docs, weigh, share, id_column, text_column, source_column, seed=seed, **options)
    last = F.element_at("borders", -1)
    borders = sources.where("borders IS NOT NULL").select("source_key", "borders")
    packed = docs.select(F.struct("*").alias("row"), source_key(F.col(source_column)).alias("source_key"),
                         order_key(id_column, text_column, seed).alias("order"))
    times = last["passes"] + F.when((F.col("order") < last["order"]) | (
        (F.col("order") == last["order"]) & (2 * last["part"] >= last["tied"])), 1).otherwise(0)
    return (with_source(packed, borders)
            .select(F.explode(F.array_repeat("row", times.cast("int"))).alias("row")).select("row.*"))


def alternating_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn, over the sources in code-point order with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    return sources.withColumn("weight", F.when(place == 1, 5).when(place == 2, 2).otherwise(1))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's part in a mix half as large again as the corpus."""
    return mix_sources(documents(spark, folder), alternating_weights, share=1.5)
