"""Single steps of the ingest and count chains as jobs of their own.

Each returns that step's output over the whole table, so a step can be
inspected, tested or fed elsewhere without running the rest of its chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.functions import json as J
from windsock.functions.text import utf8_text
from windsock.operators import ingest
from windsock.operators.audit import MESSAGE_ID
from windsock.plans.counting import count_city_minutes, count_messages_of
from windsock.plans.messages import publish
from windsock.schema import COUNT_TOPIC, OBSERVATION_FIELDS, RAW_TOPIC
from windsock.sources.tables import read_table
from windsock.sources.topics import only_partitions

# DuckDB SQL stating several single steps, used to test them.
STATUS_SPLIT_SQL = """
SELECT response_id, request_key, status, CASE WHEN status = 200 THEN 'parse' ELSE 'reject' END AS branch
FROM responses
"""
PARSED_ANSWERS_SQL = """
WITH k AS (SELECT response_id, request_key,
                  CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN json_keys(body) END END AS keys
           FROM responses WHERE status = 200)
SELECT response_id, request_key, keys IS NOT NULL AS is_object, len(keys) AS members,
       array_to_string(list_sort(list_distinct(keys)), ',') AS member_names
FROM k
"""
FIRST_CONDITIONS_SQL = """
WITH a AS (SELECT response_id, request_key,
                  CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS v
           FROM responses WHERE status = 200)
SELECT response_id, request_key,
       CASE WHEN json_type(v, '$.weather') = 'ARRAY' THEN json_array_length(v, '$.weather')::INTEGER END AS conditions,
       CASE WHEN json_type(v, '$.weather') = 'ARRAY' AND json_type(v, '$.weather[0].main') = 'VARCHAR'
            THEN json_extract_string(v, '$.weather[0].main') END AS weather_group,
       CASE WHEN json_type(v, '$.weather') = 'ARRAY' AND json_type(v, '$.weather[0].description') = 'VARCHAR'
            THEN json_extract_string(v, '$.weather[0].description') END AS weather_description
FROM a
"""
MESSAGE_TEXT_SQL = """
SELECT topic, partition, "offset", timestamp, try(decode(value)) AS value FROM weather_messages
"""
MESSAGE_WINDOWS_SQL = """
SELECT topic, partition, "offset", timestamp,
       to_timestamp(floor(epoch(timestamp) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(timestamp) / 60) * 60 + 60) AS window_end
FROM weather_messages
"""
ASSIGNED_MESSAGES_SQL = """
SELECT topic, partition, "offset", timestamp, try(decode(key)) AS request_key
FROM weather_messages WHERE topic = 'weather' AND partition IN (0, 3)
"""
SUBSCRIBED_MESSAGES_SQL = """
SELECT topic, partition, "offset", timestamp, try(decode(key)) AS key, octet_length(value)::INTEGER AS value_bytes,
       try(decode(list_last(list_filter(headers, lambda h: h.key = 'city_name')).value)) AS city_name
FROM (SELECT * FROM weather_messages UNION ALL SELECT * FROM count_messages)
"""


def status_split(spark: SparkSession, folder: str) -> DataFrame:
    """Which branch each stored answer takes before any parsing: ``parse``
    for status 200, ``reject`` for any other status or none."""
    responses = read_table(spark, folder, "responses")
    branch = F.when(ingest.is_ok_status(F.col("status")), F.lit("parse")).otherwise(F.lit("reject"))
    return responses.select("response_id", "request_key", "status", branch.alias("branch"))


def parsed_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The parse of each status-200 body: whether it is a JSON object, and
    its top-level member names, sorted and comma-joined."""
    answers = read_table(spark, folder, "responses").where(ingest.is_ok_status(F.col("status")))
    keys = F.json_object_keys(F.when(J.is_json_object(F.col("body")), F.col("body")))
    return answers.select("response_id", "request_key", keys.isNotNull().alias("is_object"),
                          F.size(keys).alias("members"),
                          F.array_join(F.array_sort(F.array_distinct(keys)), ",").alias("member_names"))


def first_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The first weather condition of each answer, which the observation
    keeps, next to the number of conditions the answer lists."""
    answers = read_table(spark, folder, "responses").where(ingest.is_ok_status(F.col("status")))
    top = answers.select("response_id", "request_key", J.members(F.col("body"), ["weather"])["weather"].alias("_w"))
    first = F.try_variant_get("_w", "$[0]", "variant")
    main = F.try_variant_get(first, "$['main']", "variant")
    description = F.try_variant_get(first, "$['description']", "variant")
    return top.select("response_id", "request_key",
                      F.when(F.schema_of_variant("_w").startswith("ARRAY"),
                             F.size(F.try_variant_get("_w", "$", "array<variant>"))).alias("conditions"),
                      J.as_string(main).alias("weather_group"),
                      J.as_string(description).alias("weather_description"))


def renamed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each answer's observation members under their unit-carrying names, as
    the member's JSON text before any type check (null when absent)."""
    responses = read_table(spark, folder, "responses").where(ingest.is_ok_status(F.col("status")))
    staged = J.with_members(responses, F.col("body"), ingest.answer_locations(), ["response_id", "request_key"])
    return staged.select("response_id", "request_key",
                         *[F.to_json(J.member_col(f.name)).alias(f.name) for f in OBSERVATION_FIELDS])


def answer_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The validation verdict of every stored answer: null reason when accepted."""
    verdicts = ingest.validate_answers(read_table(spark, folder, "responses"))
    return verdicts.select("response_id", "request_key", "status", "reason", "bad_fields")


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-topic messages the ingest writes for accepted answers: key and
    ``city_name`` header are the request name, the value is the observation
    JSON with explicit nulls, the partition its CRC-32 placement."""
    accepted = ingest.accepted_observations(ingest.validate_answers(read_table(spark, folder, "responses")))
    return _readable(ingest.observation_messages(accepted)).select(*READABLE, "partition")


READABLE = ("key", "value", "header_key", "header_value")


def _readable(messages: DataFrame) -> DataFrame:
    """Messages with their key, value and first header as text."""
    first = F.col("headers")[0]
    return messages.select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), first["key"].alias("header_key"),
        utf8_text(first["value"]).alias("header_value"), *[name for name in messages.columns if name not in ("key", "value", "headers")])


def write_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic after the accepted answers were published to it."""
    accepted = ingest.accepted_observations(ingest.validate_answers(read_table(spark, folder, "responses")))
    return _readable(publish(ingest.observation_messages(accepted), RAW_TOPIC)).select(*READABLE, "partition", "offset")


def write_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counted topic after the city counts of all minutes were published to it."""
    counts = count_messages_of(count_city_minutes(spark, folder))
    return _readable(publish(counts, COUNT_TOPIC)).select(*READABLE, "offset")


def message_text(spark: SparkSession, folder: str) -> DataFrame:
    """What the counter reads of each raw message: record time and value as text."""
    messages = read_table(spark, folder, "weather_messages")
    return messages.select(*MESSAGE_ID, "timestamp", utf8_text("value").alias("value"))


def message_windows(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """The tumbling window each raw message falls in, by record time."""
    messages = read_table(spark, folder, "weather_messages")
    w = F.window("timestamp", size)
    return messages.select(*MESSAGE_ID, "timestamp", w.start.alias("window_start"), w.end.alias("window_end"))


def assigned_messages(spark: SparkSession, folder: str, partitions=(3, 0, 3)) -> DataFrame:
    """The raw-topic messages a consumer assigned ``partitions`` reads."""
    rows = only_partitions(read_table(spark, folder, "weather_messages"), RAW_TOPIC, partitions)
    return rows.select(*MESSAGE_ID, "timestamp", utf8_text("key").alias("request_key"))


def subscribed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics as the storage feeds subscribe to them, from the first
    offset, with the city header."""
    from windsock.functions.headers import last_header_text
    from windsock.schema import CITY_HEADER

    raw = read_table(spark, folder, "weather_messages")
    counted = read_table(spark, folder, "count_messages")
    both = raw.unionByName(counted)
    return both.select(*MESSAGE_ID, "timestamp", utf8_text("key").alias("key"),
                       F.octet_length("value").cast("int").alias("value_bytes"),
                       last_header_text(F.col("headers"), CITY_HEADER).alias("city_name"))
