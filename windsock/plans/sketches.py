"""Approximate summaries of the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windsock.operators import sketches
from windsock.sources.tables import read_table


def approx_distinct_cities_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct city names per hour."""
    return sketches.distinct_cities_per_hour(read_table(spark, folder, "weather_messages"))


def approx_hot_keys(spark: SparkSession, folder: str, threshold: float = 0.02) -> DataFrame:
    """Message keys holding at least ``threshold`` of the raw topic."""
    return sketches.hot_keys(read_table(spark, folder, "weather_messages"), threshold)


def approx_value_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Message size quantiles per raw-topic partition."""
    return sketches.value_size_quantiles(read_table(spark, folder, "weather_messages"))
