"""Jobs on decoded observations: validity, latest weather, repeated polls, names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions import json as J
from windsock.functions.json import is_json_object
from windsock.functions.text import byte_length, utf8_text
from windsock.operators.audit import MESSAGE_ID, distinct_messages
from windsock.operators.decode import city_names, decode_fields, value_members
from windsock.operators.rows import where_derived
from windsock.schema import OBSERVATION_FIELDS

MEASURED = "time_of_data_calculation_as_unix_timestamp_in_utc"

def bad_fields(fields=OBSERVATION_FIELDS) -> Column:
    """Sorted names of the staged members that break the observation rules.

    A required member must be present and not null; a present member must
    have an accepted type: a JSON string for text, a number or a string
    holding a decimal number for doubles, a whole number (or whole-number
    string) for bigints.
    """
    checks = []
    for f in fields:
        v, t = J.member_col(f.name), J.member_type(f.name)
        missing = v.isNull() | (t == "VOID")
        accepted = F.coalesce(J.accepts(f.kind, v, t), F.lit(False))
        bad = (~missing & ~accepted) | (missing if f.required else F.lit(False))
        checks.append(F.when(bad, F.lit(f.name)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose value breaks the observation rules, with the reason."""
    sized = messages.select(*MESSAGE_ID, "value",
                            is_json_object(utf8_text("value")).alias("_object"),
                            byte_length("value").alias("value_bytes"))
    staged = value_members(sized, [f.name for f in OBSERVATION_FIELDS],
                           [*MESSAGE_ID, "_object", "value_bytes"])
    checked = staged.select(
        *MESSAGE_ID, "value_bytes",
        F.when(F.col("_object"), F.lit("invalid")).otherwise(F.lit("not_json")).alias("reason"),
        F.when(F.col("_object"), bad_fields()).otherwise(F.array().cast("array<string>")).alias("bad_fields"))
    failing = where_derived(checked, (F.col("reason") == "not_json") | (F.size("bad_fields") > 0))
    return distinct_messages(failing).select(*MESSAGE_ID, "reason", "bad_fields", "value_bytes")


LATEST_COLUMNS = ("temperature_in_celsius", "humidity_in_percentage",
                  "atmospheric_pressure_on_sea_level_in_hpa", "wind_speed_in_meter_per_second",
                  "rain_in_mm_per_h", "snow_in_mm_per_h", "weather_group")


def latest_observation_per_city(messages: DataFrame) -> DataFrame:
    """The newest decodable observation per city name.

    Newest by measurement time, then record time, partition and offset, as a
    ``max_by`` aggregate: partial per task, so a busy city stays cheap.
    """
    wanted = {"city_name", MEASURED, *LATEST_COLUMNS}
    fields = [f for f in OBSERVATION_FIELDS if f.name in wanted]
    decoded = decode_fields(messages, ["timestamp", "partition", "offset"], fields)
    kept = where_derived(decoded, F.col("city_name").isNotNull() & F.col(MEASURED).isNotNull())
    payload = F.struct("timestamp", MEASURED, *LATEST_COLUMNS, "partition", "offset")
    order = F.struct(MEASURED, "timestamp", "partition", "offset")
    latest = kept.groupBy("city_name").agg(F.max_by(payload, order).alias("_row"))
    return latest.select("city_name", "_row.timestamp", f"_row.{MEASURED}",
                         *[f"_row.{c}" for c in LATEST_COLUMNS], "_row.partition", "_row.offset")


def repeated_polls(messages: DataFrame) -> DataFrame:
    """Service measurements polled more than once for the same request key."""
    fields = [f for f in OBSERVATION_FIELDS if f.name == MEASURED]
    decoded = decode_fields(messages.withColumn("request_key", utf8_text("key")),
                            [*MESSAGE_ID, "request_key", "timestamp"], fields)
    # Copies of a message are equal in all of these columns.
    keyed = decoded.withColumnRenamed(MEASURED, "measurement_time").distinct()
    keyed = where_derived(keyed, F.col("request_key").isNotNull() & F.col("measurement_time").isNotNull())
    return (keyed.groupBy("request_key", "measurement_time")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .where(F.col("polls") >= 2))


def _cosmetic_udf():
    """Vectorised name comparison, self-contained so executors need no package."""

    def same_name(keys: pd.Series, cities: pd.Series) -> pd.Series:
        # True where both names are present and equal after NFC, trimming
        # blanks and lower-casing.
        def fold(name):
            return unicodedata.normalize("NFC", name).strip(" ").lower()

        return pd.Series([bool(isinstance(k, str) and isinstance(c, str) and fold(k) == fold(c))
                          for k, c in zip(keys, cities)], dtype=bool)

    return F.pandas_udf(same_name, "boolean")


def key_city_mismatch(messages: DataFrame) -> DataFrame:
    """Request keys whose messages carry a different service city name.

    The count runs on the JVM; the Unicode comparison, which Spark has no
    built-in for, runs in a vectorised UDF on the aggregated pairs only.
    """
    rows = city_names(messages.where(F.col("key").isNotNull()), ["key"])
    mismatched = where_derived(rows, F.col("city_name").isNull()
                               | (F.col("key") != F.col("city_name").cast("binary")))
    pairs = mismatched.groupBy("key", "city_name").agg(F.count(F.lit(1)).alias("messages"))
    named = pairs.select(utf8_text("key").alias("request_key"), "city_name", "messages")
    return named.withColumn("cosmetic", _cosmetic_udf()(F.col("request_key"), F.col("city_name")))
