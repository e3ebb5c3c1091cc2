"""Audits of a stored topic: placement, headers, lateness, skew, replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windsock.functions.headers import last_header_bytes, named_headers
from windsock.functions.text import utf8_text
from windsock.schema import CITY_HEADER

MESSAGE_ID = ("topic", "partition", "offset")


def distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset).

    Rows sharing the three are identical copies of one message, so any copy
    will do.  Callers project to the columns they need first, so that the
    shuffle never carries message values.
    """
    return rows.dropDuplicates(list(MESSAGE_ID))


def delivery_report(messages: DataFrame) -> DataFrame:
    """Messages per topic, partition and key, with the offset range reached."""
    return (messages.groupBy("topic", "partition", utf8_text("key").alias("request_key"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def header_issues(headers: Column, key: Column) -> Column:
    """The ``city_name`` header problems of one message, as an array of names."""
    named = named_headers(headers, CITY_HEADER)
    n = F.coalesce(F.size(named), F.lit(0))
    last = last_header_bytes(headers, CITY_HEADER)
    bad_text = F.exists(named, lambda h: h["value"].isNull() | utf8_text(h["value"]).isNull())
    return F.array_compact(F.array(
        F.when(headers.isNull() | (n == 0), F.lit("missing")),
        F.when(n >= 2, F.lit("repeated")),
        F.when(F.coalesce(bad_text, F.lit(False)), F.lit("not_utf8")),
        F.when(key.isNotNull() & last.isNotNull() & (key != last), F.lit("differs_from_key")),
    ))


def header_audit(messages: DataFrame) -> DataFrame:
    """One row per distinct message and header issue; clean messages give none."""
    issues = messages.select(*MESSAGE_ID, F.explode(header_issues(F.col("headers"), F.col("key"))).alias("issue"))
    return issues.dropDuplicates([*MESSAGE_ID, "issue"])


def late_messages(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Messages whose record time is earlier than that of an earlier offset.

    A running maximum of the record time in offset order, computed in two
    levels so that no task holds a whole topic partition: offsets are cut
    into blocks of ``block``; the maximum of all earlier blocks comes from a
    small per-block table, the maximum within the block from a window over
    that block alone.
    """
    # Topic and partition are never null in a stored topic; stating it keeps
    # both uses of the blocked rows identical, so that Spark may share their shuffle.
    blocked = (messages.where(F.col("topic").isNotNull() & F.col("partition").isNotNull())
               .select(*MESSAGE_ID, "timestamp")
               .withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
               .repartition("topic", "partition", "_block"))
    rows = blocked.dropDuplicates(["topic", "partition", "_block", "offset"])
    per_block = rows.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = per_block.select(
        "topic", "partition", "_block",
        F.max("_block_max").over(
            Window.partitionBy("topic", "partition").orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_before_block"))
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = (rows.withColumn("_in_block", F.max("timestamp").over(within))
               .join(earlier, ["topic", "partition", "_block"], "left"))
    greatest = F.greatest(F.col("_in_block"), F.col("_before_block"))
    seconds = (F.unix_micros(greatest) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    return (scanned.where(F.col("timestamp") < greatest)
            .select(*MESSAGE_ID, "timestamp", seconds.alias("lateness_seconds")))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Load per topic partition and the key that dominates it.

    Counted in two aggregations: per (partition, key), combined map-side so
    a hot key costs one row per task, then per partition over distinct keys.
    """
    per_key = messages.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct(F.col("key"), F.col("n")),
                   F.when(F.col("key").isNotNull(), F.struct(-F.col("n"), F.col("key"))))
    summary = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.count("key").alias("distinct_keys"),
        top.alias("_top"))
    top_n = F.when(F.col("_top.key").isNotNull(), F.col("_top.n")).otherwise(F.lit(0))
    return summary.select(
        "topic", "partition", "messages", "distinct_keys",
        utf8_text(F.col("_top.key")).alias("top_key"),
        top_n.cast("long").alias("top_key_messages"),
        (top_n / F.col("messages")).cast("double").alias("top_share"))


def headers_to_tags(messages: DataFrame, host: str) -> DataFrame:
    """The city header as a tag value next to a fixed host tag, per message."""
    return messages.select(
        "partition", "offset",
        utf8_text(last_header_bytes(F.col("headers"), CITY_HEADER)).alias("city_name"),
        F.lit(host).alias("host"))
