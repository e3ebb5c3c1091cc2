"""Ingest jobs over stored service answers and the location list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.operators import ingest
from windsock.operators.flatten import flatten_answers
from windsock.operators.rows import where_derived
from windsock.sources.tables import read_table
from windsock.functions.time import utc_date


# DuckDB SQL stating two ingest jobs, used to test them.
FETCH_OUTCOMES_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, request_key, status,
       count(DISTINCT response_id) AS responses
FROM responses GROUP BY ALL
"""
REQUESTS_SQL = """
SELECT request_key, latitude AS lat, longitude AS lon, coalesce(units, 'metric') AS units FROM locations
"""


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted answers as validated observations with their raw-topic partition."""
    return ingest.accepted_observations(ingest.validate_answers(read_table(spark, folder, "responses")))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused answer with its reason and faulty fields."""
    return ingest.rejected_answers(ingest.validate_answers(read_table(spark, folder, "responses")))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refused answers per day, reason and faulty field, each answer once."""
    responses = read_table(spark, folder, "responses")
    verdicts = ingest.validate_answers(responses, keep=("response_id", "request_key", "status", "fetched_at"))
    rejects = where_derived(verdicts, F.col("reason").isNotNull())
    rows = rejects.select(utc_date("fetched_at").alias("day"), "reason",
                          F.explode_outer("bad_fields").alias("field"), "response_id")
    return (rows.dropDuplicates(["day", "reason", "field", "response_id"])
            .groupBy("day", "reason", "field").agg(F.count(F.lit(1)).alias("rejects")))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored answers per location, UTC day and HTTP status."""
    responses = read_table(spark, folder, "responses")
    rows = responses.select(utc_date("fetched_at").alias("day"), "request_key", "status", "response_id")
    return (rows.dropDuplicates(["day", "request_key", "status", "response_id"])
            .groupBy("day", "request_key", "status").agg(F.count(F.lit(1)).alias("responses")))


def flatten_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leaf value of every successful answer."""
    return flatten_answers(read_table(spark, folder, "responses"))


def response_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many answers carry each flattened field with each JSON type."""
    responses = read_table(spark, folder, "responses")
    leaves = flatten_answers(responses, keep=("response_id", "fetched_at"))
    carried = (leaves.select(utc_date("fetched_at").alias("day"), "field", "json_type", "response_id")
               .dropDuplicates(["day", "field", "json_type", "response_id"])
               .groupBy("day", "field", "json_type").agg(F.count(F.lit(1)).alias("responses")))
    answers = (responses.where(ingest.is_ok_status(F.col("status")) & ingest.is_json_object(F.col("body")))
               .select(utc_date("fetched_at").alias("day"), "response_id")
               .dropDuplicates(["day", "response_id"])
               .groupBy("day").agg(F.count(F.lit(1)).alias("answers")))
    return carried.join(answers, "day", "left").select("day", "field", "json_type", "responses", "answers")


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Service request parameters for every location."""
    return ingest.build_requests(read_table(spark, folder, "locations"))


def route_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-topic partition of every location."""
    return ingest.route_by_key(read_table(spark, folder, "locations"))
