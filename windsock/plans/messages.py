"""Jobs over the stored raw and counted topics: decoding, audits and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.functions.json import is_number_type, member_map
from windsock.operators.rows import where_derived
from windsock.functions.text import byte_length, utf8_text
from windsock.operators import audit, observations, retention
from windsock.operators.decode import decode_observations as decode
from windsock.schema import MAX_MESSAGE_BYTES, OBSERVATION_FIELDS
from windsock.session import run_dir
from windsock.sources.tables import read_table
from windsock.sources.topics import envelope, with_offsets
from windsock.sources.partitioned import keep_rows, new_table, replace_partitions
from windsock.functions.time import utc_date

# The moment the topics' retention is applied as of, and its period.
TOPIC_AS_OF = "2026-03-11T00:00:00+00:00"
TOPIC_RETENTION_SECONDS = 24 * 3600
# Columns that a stored topic is partitioned by.
TOPIC_PARTITIONS = ("date",)
# Agent name stored as the host tag of points.
FEED_HOST = "spark-feed"


def _decoded_member_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(v, {path})"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(v, {path}) END AS {name}"
    if kind == "double":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(v, {path})::DOUBLE END AS {name}"
    return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(v, {path}) AS BIGINT) "
            f"WHEN {t} = 'DOUBLE' AND json_extract(v, {path})::DOUBLE = floor(json_extract(v, {path})::DOUBLE) "
            f"THEN try_cast(json_extract(v, {path})::DOUBLE AS BIGINT) END AS {name}")


POSITION_SQL = (("topic", "topic"), ("partition", "partition"), ('"offset"', '"offset"'), ("timestamp", "timestamp"))


def decoded_observations_sql(source: str = "weather_messages", carry=POSITION_SQL) -> str:
    """DuckDB SQL stating the decoded observations of ``source``: the
    ``carry`` columns, given as (expression, name), then one typed column per
    member of the field table."""
    inner = ", ".join(f"{expr} AS {name}" if expr != name else name for expr, name in carry)
    outer = ", ".join(name for _, name in carry)
    value = "try(decode(value))"
    return (f"WITH m AS (SELECT {inner}, CASE WHEN json_valid({value}) THEN CASE WHEN json_type({value}) = 'OBJECT' "
            f"THEN {value} END END AS v FROM {source})\n"
            f"SELECT {outer},\n  " + ",\n  ".join(_decoded_member_sql(f.name, f.kind) for f in OBSERVATION_FIELDS)
            + "\nFROM m")


# DuckDB SQL stating the decoded observations, used to test the decode job.
DECODED_OBSERVATIONS_SQL = decoded_observations_sql()

# DuckDB SQL for jobs built on the decoded observations.
LATEST_OBSERVATION_SQL = f"""
WITH d AS ({DECODED_OBSERVATIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY
        time_of_data_calculation_as_unix_timestamp_in_utc DESC, timestamp DESC, partition DESC, "offset" DESC) AS k
      FROM d WHERE city_name IS NOT NULL AND time_of_data_calculation_as_unix_timestamp_in_utc IS NOT NULL)
SELECT city_name, timestamp, time_of_data_calculation_as_unix_timestamp_in_utc, temperature_in_celsius,
       humidity_in_percentage, atmospheric_pressure_on_sea_level_in_hpa, wind_speed_in_meter_per_second,
       rain_in_mm_per_h, snow_in_mm_per_h, weather_group, partition, "offset"
FROM r WHERE k = 1
"""
REPEATED_POLLS_SQL = f"""
WITH d AS ({decoded_observations_sql(
    '(SELECT DISTINCT ON (topic, partition, "offset") * FROM weather_messages)',
    (("timestamp", "timestamp"), ("try(decode(key))", "request_key")))})
SELECT request_key, time_of_data_calculation_as_unix_timestamp_in_utc AS measurement_time, count(*) AS polls,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM d WHERE request_key IS NOT NULL AND time_of_data_calculation_as_unix_timestamp_in_utc IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""
KEY_CITY_MISMATCH_SQL = f"""
WITH d AS ({decoded_observations_sql(carry=(("key", "key"),))}),
p AS (SELECT try(decode(key)) AS request_key, city_name, count(*) AS messages FROM d
      WHERE key IS NOT NULL AND (city_name IS NULL OR encode(city_name) <> key) GROUP BY key, city_name)
SELECT request_key, city_name, messages,
       coalesce(lower(trim(nfc_normalize(request_key), ' ')) = lower(trim(nfc_normalize(city_name), ' ')), false)
         AS cosmetic
FROM p
"""
NUMERIC_FIELDS_SQL = """
WITH m AS (SELECT partition, "offset", try(decode(value)) AS s FROM weather_messages),
v AS (SELECT partition, "offset", CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS v
      FROM m),
k AS (SELECT partition, "offset", v, unnest(json_keys(v)) AS field FROM v WHERE v IS NOT NULL)
SELECT partition, "offset", field, json_extract(v, '$."' || field || '"')::DOUBLE AS value
FROM k WHERE json_type(v, '$."' || field || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""
HEADER_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key,
                  list_filter(coalesce(headers, []), lambda h: h.key = 'city_name') AS named
           FROM weather_messages),
i AS (SELECT *, len(named) AS n, named[len(named)].value AS last FROM d)
SELECT topic, partition, "offset", 'missing' AS issue FROM i WHERE n = 0
UNION ALL SELECT topic, partition, "offset", 'repeated' FROM i WHERE n >= 2
UNION ALL SELECT topic, partition, "offset", 'not_utf8' FROM i
  WHERE len(list_filter(named, lambda h: h.value IS NULL OR try(decode(h.value)) IS NULL)) > 0
UNION ALL SELECT topic, partition, "offset", 'differs_from_key' FROM i
  WHERE key IS NOT NULL AND last IS NOT NULL AND key <> last
"""

# DuckDB SQL stating what several topic jobs return, used to test them.
DELIVERY_REPORT_SQL = """
SELECT topic, partition, try(decode(key)) AS request_key, count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM weather_messages GROUP BY ALL
"""
HEADER_TAGS_SQL = """
SELECT partition, "offset",
       try(decode(list_last(list_filter(headers, lambda h: h.key = 'city_name')).value)) AS city_name,
       'spark-feed' AS host
FROM weather_messages
"""
OVERSIZE_SQL = """
SELECT topic, partition, "offset", octet_length(value)::INTEGER AS value_bytes
FROM weather_messages WHERE value IS NULL OR octet_length(value) <= 1000000
"""
RAW_RETENTION_SQL = """
SELECT topic, partition, "offset", timestamp, try(decode(key)) AS request_key
FROM weather_messages WHERE timestamp >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
"""
COUNT_RETENTION_SQL = """
SELECT topic, partition, "offset", timestamp, try(decode(value)) AS value
FROM count_messages WHERE timestamp >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
"""
REPLAY_FREE_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM weather_messages
"""
PARTITION_SKEW_SQL = """
WITH k AS (SELECT topic, partition, key, count(*) AS n FROM weather_messages GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, partition ORDER BY n DESC, key) AS r
           FROM k WHERE key IS NOT NULL),
totals AS (SELECT topic, partition, sum(n)::BIGINT AS messages, count(key) AS distinct_keys FROM k GROUP BY ALL)
SELECT t.topic, t.partition, t.messages, t.distinct_keys, try(decode(r.key)) AS top_key,
       coalesce(r.n, 0) AS top_key_messages, coalesce(r.n, 0) / t.messages AS top_share
FROM totals t LEFT JOIN ranked r ON r.topic = t.topic AND r.partition = t.partition AND r.r = 1
"""
LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM weather_messages),
s AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM d)
SELECT topic, partition, "offset", timestamp,
       (epoch_us(before) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM s WHERE timestamp < before
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_messages")


def decode_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Flat typed observations, one per raw message, bad members nulled."""
    return decode(_raw(spark, folder))


def invalid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages whose value breaks the observation rules."""
    return observations.invalid_messages(_raw(spark, folder))


def latest_observation_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Current weather per city name."""
    return observations.latest_observation_per_city(_raw(spark, folder))


def repeated_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements polled more than once per request key."""
    return observations.repeated_polls(_raw(spark, folder))


def key_city_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Request keys whose messages name a different city."""
    return observations.key_city_mismatch(_raw(spark, folder))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, partition and key in the written log."""
    return audit.delivery_report(_raw(spark, folder))


def header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages with a missing, repeated, unreadable or differing city header."""
    return audit.header_audit(_raw(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages recorded earlier than a message before them in their partition."""
    return audit.late_messages(_raw(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Load and dominant key per raw-topic partition."""
    return audit.partition_skew(_raw(spark, folder))


def headers_to_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Point tags derived from each raw message's headers."""
    return audit.headers_to_tags(_raw(spark, folder), FEED_HOST)


def numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric top-level members of each raw message, one row each."""
    members = _raw(spark, folder).select(
        "partition", "offset", F.explode(member_map(utf8_text("value"))).alias("field", "_v"))
    numbers = where_derived(members.withColumn("_t", F.schema_of_variant("_v")), is_number_type(F.col("_t")))
    return numbers.select("partition", "offset", "field", F.try_variant_get("_v", "$", "double").alias("value"))


def drop_oversize(spark: SparkSession, folder: str, limit: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Raw messages the storage feeds accept by size."""
    kept = retention.drop_oversize(_raw(spark, folder), limit)
    return kept.select("topic", "partition", "offset", byte_length("value").alias("value_bytes"))


def store_topic(messages: DataFrame, table: str, path: str | None = None) -> None:
    """Store messages in a topic table by UTC date, in place of what it held for those dates."""
    replace_partitions(messages.withColumn("date", utc_date("timestamp")), table, TOPIC_PARTITIONS, path)


def read_stored_topic(spark: SparkSession, table: str) -> DataFrame:
    """The messages of a topic table, with the columns they were stored with."""
    return spark.table(table).drop("date")


def expire_topic(spark: SparkSession, table: str, as_of: str, period_seconds: int = TOPIC_RETENTION_SECONDS) -> None:
    """Remove messages older than the retention period from a topic table.

    Only the dates that hold expired messages are written again.
    """
    keep_rows(spark, table, TOPIC_PARTITIONS, retention.alive(F.col("timestamp"), as_of, period_seconds))


def publish(messages: DataFrame, topic: str) -> DataFrame:
    """Publish (key, value, headers[, partition]) rows to a new stored topic, each with its own offset, and read it."""
    # Offsets count the rows of each part, so the parts must not change meanwhile.
    path = f"{run_dir(messages.sparkSession, 'published')}/messages.parquet"
    messages.write.parquet(path)
    return _rewritten(envelope(with_offsets(messages.sparkSession.read.parquet(path)), topic))


def _rewritten(messages: DataFrame) -> DataFrame:
    """``messages`` read back from a new topic table in the shared folder."""
    table, path = new_table(messages.sparkSession, "topic")
    store_topic(messages, table, path)
    return read_stored_topic(messages.sparkSession, table)


def dedupe_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic with transport replays removed, stored as a new table: one row per message."""
    return _rewritten(_raw(spark, folder).dropDuplicates(list(audit.MESSAGE_ID)))


def topic_retention(spark: SparkSession, folder: str, as_of: str = TOPIC_AS_OF,
                    period_seconds: int = TOPIC_RETENTION_SECONDS) -> DataFrame:
    """The raw topic stored anew without the messages that expired by ``as_of``."""
    kept = _rewritten(retention.apply_retention(_raw(spark, folder), "timestamp", as_of, period_seconds))
    return kept.select("topic", "partition", "offset", "timestamp",
                       utf8_text("key").alias("request_key"))


def count_topic_retention(spark: SparkSession, folder: str, as_of: str = TOPIC_AS_OF,
                          period_seconds: int = TOPIC_RETENTION_SECONDS) -> DataFrame:
    """The counted topic stored anew without the messages that expired by ``as_of``."""
    counted = read_table(spark, folder, "count_messages")
    kept = _rewritten(retention.apply_retention(counted, "timestamp", as_of, period_seconds))
    return kept.select("topic", "partition", "offset", "timestamp",
                       utf8_text("value").alias("value"))
