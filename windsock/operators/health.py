"""Operational health of the feeds: polling outages and storage lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windsock.functions.time import utc_floor


def polling_gaps(city_windows: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Runs of empty windows between a city's first and last message.

    Takes per-(window, city) counts, so a busy city contributes one row per
    window, not per message; the window function then runs over each city's
    distinct windows, bounded by its time span.  One row per gap:
    ``gap_start`` is the first empty window's start, ``gap_end`` the end of
    the last empty window, ``missing_windows`` how many are empty.
    """
    cities = city_windows.where(F.col("city_name").isNotNull()).select("city_name", "window_start")
    ordered = Window.partitionBy("city_name").orderBy("window_start")
    with_next = cities.withColumn("_next", F.lead("window_start").over(ordered))
    step = F.lit(size_seconds)
    gap = (F.unix_seconds("_next") - F.unix_seconds("window_start")) / step - 1
    return (with_next.where(F.col("_next").isNotNull() & (gap >= 1))
            .select("city_name",
                    F.timestamp_seconds(F.unix_seconds("window_start") + step).alias("gap_start"),
                    F.col("_next").alias("gap_end"),
                    gap.cast("long").alias("missing_windows")))


def feed_lag(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How far point time trails the source message's record time, per bucket
    and UTC hour of record time: exact count, mean and maximum, approximate p95."""
    lag = (F.unix_micros("time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    rows = points.select("bucket", utc_floor("timestamp", 3600).alias("hour"), lag.alias("lag"))
    return (rows.groupBy("bucket", "hour")
            .agg(F.count(F.lit(1)).alias("points"), F.avg("lag").alias("mean_lag_seconds"),
                 F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_seconds"),
                 F.max("lag").alias("max_lag_seconds")))
