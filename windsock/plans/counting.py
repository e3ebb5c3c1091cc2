"""Counting jobs over the raw topic: messages per city (or key) and window."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.functions.encode import count_json
from windsock.functions.headers import single_header
from windsock.functions.text import utf8_text
from windsock.operators import health
from windsock.operators.decode import city_names, decode_fields
from windsock.operators.windows import count_per_window
from windsock.schema import CITY_HEADER, OBSERVATION_FIELDS, PARTITIONS_HEADER, RAW_TOPIC
from windsock.sources.tables import read_table
from windsock.sources.topics import only_partitions, partition_set


# DuckDB SQL stating the per-city minute counts, used to test the job: the
# city is the value's top-level JSON string member when the value is UTF-8
# text holding a JSON object.
CITY_WINDOW_SQL = """
WITH m AS (SELECT timestamp, try(decode(value)) AS v FROM weather_messages {where})
SELECT to_timestamp(floor(epoch(timestamp) / {size}) * {size}) AS window_start,
       to_timestamp(floor(epoch(timestamp) / {size}) * {size} + {size}) AS window_end,
       CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN
            CASE WHEN json_type(v, '$.city_name') = 'VARCHAR' THEN json_extract_string(v, '$.city_name') END
       END END AS city_name,
       count(*) AS count
FROM m GROUP BY ALL
"""
CITY_MINUTE_COUNTS_SQL = CITY_WINDOW_SQL.format(where="", size=60)
CITY_HOUR_COUNTS_SQL = CITY_WINDOW_SQL.format(where="", size=3600)
ASSIGNED_PARTITION_COUNTS_SQL = CITY_WINDOW_SQL.format(
    where="WHERE topic = 'weather' AND partition IN (0, 3)", size=60)
KEY_MINUTE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(timestamp) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(timestamp) / 60) * 60 + 60) AS window_end,
       try(decode(key)) AS request_key, count(*) AS count
FROM weather_messages GROUP BY ALL
"""
COUNT_MESSAGES_SQL = """
WITH c AS (""" + CITY_MINUTE_COUNTS_SQL + """)
SELECT NULL::BLOB AS key,
       '{"timestamp":"' || strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ') || '","count":' || count || '}' AS value,
       'city_name' AS header_key, city_name AS header_value
FROM c
"""
MEASUREMENT_WINDOW_COUNTS_SQL = """
WITH m AS (SELECT try(decode(value)) AS s FROM weather_messages),
v AS (SELECT CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS v FROM m),
d AS (SELECT
        CASE WHEN json_type(v, '$.city_name') = 'VARCHAR' THEN json_extract_string(v, '$.city_name') END AS city_name,
        CASE WHEN json_type(v, '$.time_of_data_calculation_as_unix_timestamp_in_utc') IN ('UBIGINT', 'BIGINT')
               THEN try_cast(json_extract(v, '$.time_of_data_calculation_as_unix_timestamp_in_utc') AS BIGINT)
             WHEN json_type(v, '$.time_of_data_calculation_as_unix_timestamp_in_utc') = 'DOUBLE'
               AND json_extract(v, '$.time_of_data_calculation_as_unix_timestamp_in_utc')::DOUBLE
                   = floor(json_extract(v, '$.time_of_data_calculation_as_unix_timestamp_in_utc')::DOUBLE)
               THEN try_cast(json_extract(v, '$.time_of_data_calculation_as_unix_timestamp_in_utc')::DOUBLE AS BIGINT)
        END AS t FROM v)
SELECT to_timestamp(t - t % 600) AS window_start, to_timestamp(t - t % 600 + 600) AS window_end,
       city_name, count(*) AS count
FROM d WHERE t IS NOT NULL GROUP BY ALL
"""
POLLING_GAPS_SQL = """
WITH c AS (""" + CITY_MINUTE_COUNTS_SQL + """),
n AS (SELECT city_name, window_start, lead(window_start) OVER (PARTITION BY city_name ORDER BY window_start) AS nxt
      FROM c WHERE city_name IS NOT NULL)
SELECT city_name, window_start + INTERVAL 1 MINUTE AS gap_start, nxt AS gap_end,
       (epoch(nxt) - epoch(window_start))::BIGINT // 60 - 1 AS missing_windows
FROM n WHERE nxt IS NOT NULL AND (epoch(nxt) - epoch(window_start))::BIGINT // 60 - 1 >= 1
"""


def city_counts(messages: DataFrame, size: str = "1 minute") -> DataFrame:
    """Messages per service city name and tumbling window of record time.

    Only the ``city_name`` member of each value is parsed.  A value that is
    not a UTF-8 JSON object, or lacks a string city, counts under a null city.
    """
    return count_per_window(city_names(messages, ["timestamp"]), "timestamp", size, "city_name")


def count_city_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per city and one-minute window over the whole raw topic."""
    return city_counts(read_table(spark, folder, "weather_messages"))


def count_city_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The city count with one-hour windows."""
    return city_counts(read_table(spark, folder, "weather_messages"), "1 hour")


def count_key_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per request key (the message key, not the value) and minute."""
    messages = read_table(spark, folder, "weather_messages")
    keyed = messages.select("timestamp", utf8_text("key").alias("request_key"))
    return count_per_window(keyed, "timestamp", "1 minute", "request_key")


def count_partitions(messages: DataFrame, partitions: Iterable[int] | None,
                     size: str = "1 minute") -> DataFrame:
    """City counts of the raw topic restricted to a partition set (all if empty)."""
    return city_counts(only_partitions(messages, RAW_TOPIC, partitions), size)


def count_assigned_partitions(spark: SparkSession, folder: str,
                              partitions: Iterable[int] | None = (3, 0, 3)) -> DataFrame:
    """City counts of the partitions one counting process is assigned."""
    return count_partitions(read_table(spark, folder, "weather_messages"), partitions)


def count_by_measurement_time(spark: SparkSession, folder: str,
                              size: str = "10 minutes") -> DataFrame:
    """Messages per city in windows of the service's measurement time.

    Rows whose measurement time is not a whole JSON number, or lies beyond the
    years 1 to 9999, fall in no window.
    """
    messages = read_table(spark, folder, "weather_messages")
    time_name = "time_of_data_calculation_as_unix_timestamp_in_utc"
    fields = [f for f in OBSERVATION_FIELDS if f.name in ("city_name", time_name)]
    decoded = decode_fields(messages, [], fields)
    in_range = F.col(time_name).between(-62135596800, 253402300799)
    rows = decoded.select(F.timestamp_seconds(F.when(in_range, F.col(time_name))).alias("measured_at"), "city_name")
    return count_per_window(rows, "measured_at", size, "city_name")


def polling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes without any message between each city's first and last one,
    as runs, to spot polling outages."""
    return health.polling_gaps(count_city_minutes(spark, folder))


def count_messages_of(counts: DataFrame, partitions: Iterable[int] | None = None) -> DataFrame:
    """Counted-topic messages for a count snapshot: no key, the window end and
    count as JSON, and the city only in a ``city_name`` header.  Where the counts
    are those of some raw-topic ``partitions``, a second header names these."""
    headers = single_header(CITY_HEADER, F.col("city_name"))
    if partitions:
        named = ",".join(map(str, partition_set(partitions)))
        headers = F.concat(headers, single_header(PARTITIONS_HEADER, F.lit(named)))
    return counts.select(
        F.lit(None).cast("binary").alias("key"),
        count_json(F.col("window_end"), F.col("count")).alias("value"),
        headers.alias("headers"),
    )


def encode_count_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The minute-count snapshot rendered as counted-topic messages."""
    msgs = count_messages_of(count_city_minutes(spark, folder))
    return msgs.select(
        "key", "value",
        F.col("headers")[0]["key"].alias("header_key"),
        F.col("headers")[0]["value"].cast("string").alias("header_value"))
