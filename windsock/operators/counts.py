"""Reading the counted topic back: latest snapshot per window, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions import json as J
from windsock.functions.headers import last_header_text
from windsock.functions.text import utf8_text
from windsock.functions.time import by_time
from windsock.operators.points import iso_instant
from windsock.operators.rows import where_derived
from windsock.schema import CITY_HEADER, PARTITIONS_HEADER


def read_count_messages(messages: DataFrame, *others: Column) -> DataFrame:
    """(city_name, window_end, count, timestamp, offset) and ``others`` of each readable count message."""
    parsed = J.members(utf8_text("value"), ["timestamp", "count"])
    rows = messages.select(
        last_header_text(F.col("headers"), CITY_HEADER).alias("city_name"),
        iso_instant(J.as_string(parsed["timestamp"])).alias("window_end"),
        J.as_bigint(parsed["count"]).alias("count"),
        "timestamp", "offset", *others)
    return where_derived(rows, F.col("window_end").isNotNull() & F.col("count").isNotNull())


def latest_window_counts(messages: DataFrame) -> DataFrame:
    """The latest published count per city and window, by (record time, offset)."""
    rows = read_count_messages(messages)
    return (rows.groupBy("city_name", "window_end")
            .agg(F.max_by("count", by_time(F.col("timestamp"), F.col("offset"))).alias("count"),
                 F.count(F.lit(1)).alias("snapshots")))


def latest_partition_counts(messages: DataFrame) -> DataFrame:
    """The latest count that each counting process published per city and window.

    A process is known by the raw-topic partitions that its messages name.
    """
    rows = read_count_messages(messages, last_header_text(F.col("headers"), PARTITIONS_HEADER).alias("named"))
    latest = rows.groupBy("named", "city_name", "window_end").agg(
        F.max_by("count", by_time(F.col("timestamp"), F.col("offset"))).alias("count"))
    return latest.select(F.split("named", ",").cast("array<int>").alias("partitions"), "city_name", "window_end", "count")


def reconcile(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Full outer join of published and recomputed counts per city and window end.

    A null city matches a null city.  ``status`` is match, differs,
    unpublished (only recomputed) or orphan (only published).
    """
    left = published.select(F.col("city_name").alias("_lc"), F.col("window_end").alias("_lw"),
                            F.col("count").alias("published"))
    right = recomputed.select(F.col("city_name").alias("_rc"), F.col("window_end").alias("_rw"),
                              F.col("count").alias("recomputed"))
    joined = left.join(right, F.col("_lc").eqNullSafe(F.col("_rc")) & (F.col("_lw") == F.col("_rw")), "full_outer")
    has_left = F.col("_lw").isNotNull()
    has_right = F.col("_rw").isNotNull()
    status = (F.when(has_left & has_right & (F.col("published") == F.col("recomputed")), F.lit("match"))
              .when(has_left & has_right, F.lit("differs"))
              .when(has_right, F.lit("unpublished"))
              .otherwise(F.lit("orphan")))
    return joined.select(
        F.when(has_left, F.col("_lc")).otherwise(F.col("_rc")).alias("city_name"),
        F.coalesce("_lw", "_rw").alias("window_end"),
        "published", "recomputed", status.alias("status"))
