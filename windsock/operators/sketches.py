"""Cheap summaries of very large topics: distinct cities, hot keys, size quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsock.functions.text import byte_length, utf8_text
from windsock.operators.decode import city_names
from windsock.operators.rows import where_derived


def distinct_cities_per_hour(messages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct city names per UTC hour of record time.

    Each task keeps one fixed-size sketch per hour, so memory does not grow
    with the number of cities.
    """
    cities = where_derived(city_names(messages, ["timestamp"]), F.col("city_name").isNotNull())
    return (cities.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.approx_count_distinct("city_name", relative_error).cast("double").alias("distinct_cities"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "distinct_cities"))


def hot_keys(messages: DataFrame, threshold: float = 0.02, tracked: int = 10_000) -> DataFrame:
    """Message keys holding at least ``threshold`` of all rows, with their share.

    One pass with at most ``tracked`` counters a task, whatever the number of
    keys.  A share is at most 4 / ``tracked`` too high and never too low, so
    that no hot key is missed.  Null keys count as rows but are not reported.
    """
    most = math.ceil(1 / threshold) + 1  # no more keys can be hot, the null key included
    found = messages.select(utf8_text("key").alias("key")).agg(
        F.call_function("approx_top_k", "key", F.lit(most), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("total"))
    shares = found.select("total", F.inline("top")).select(
        F.col("item").alias("request_key"), (F.col("count") / F.col("total")).alias("share"))
    return where_derived(shares, F.col("request_key").isNotNull() & (F.col("share") >= threshold))


def value_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and maximum and approximate p50/p90/p99 of value sizes per
    topic partition; the quantiles are sizes that occur, within 1/accuracy in rank."""
    sizes = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", byte_length("value").alias("bytes"))
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("bytes").alias("max_bytes"))
            .select("topic", "partition", "messages",
                    F.col("_q")[0].cast("long").alias("p50_bytes"),
                    F.col("_q")[1].cast("long").alias("p90_bytes"),
                    F.col("_q")[2].cast("long").alias("p99_bytes"),
                    F.col("max_bytes").cast("long").alias("max_bytes")))
