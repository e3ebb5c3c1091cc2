"""Tumbling-window counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_per_window(rows: DataFrame, time: Column | str, size: str,
                     *keys: str) -> DataFrame:
    """Rows per epoch-aligned window ``[window_start, window_end)`` and key.

    Every row counts, repeats included; rows without a time fall in no
    window.  Spark aggregates partially before the shuffle, so a hot key costs
    one partial row per task, not one row per message.
    """
    time_col = F.col(time) if isinstance(time, str) else time
    return (rows.groupBy(F.window(time_col, size).alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    *keys, "count"))
