"""Ingest: service answers -> validated flat observations, or rejects with a reason.

The steps of the producer, as column expressions over a table of stored
answers: keep status 200, parse the body, take the first weather condition,
flatten nested members to their ``_``-joined names, rename them to the
observation's unit-carrying names, and validate.  Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions import json as J
from windsock.functions.encode import observation_json
from windsock.functions.json import is_json_object
from windsock.functions.headers import single_header
from windsock.functions.routing import partition_for_key
from windsock.operators.observations import bad_fields
from windsock.operators.rows import where_derived
from windsock.schema import CITY_HEADER, OBSERVATION_COLUMNS, OBSERVATION_FIELDS, RAW_PARTITIONS

def _variant_path(path: str) -> tuple[str, str]:
    """Split ``main.temp`` into the top member and a VARIANT path like ``$['temp']``."""
    head, *rest = path.split(".")
    top, _, index = head.partition("[")
    steps = f"[{index}" if index else ""
    steps += "".join(f"['{name}']" for name in rest)
    return top, "$" + steps


def answer_locations() -> dict[str, tuple[str, str]]:
    """Where each observation column sits in an answer: (top member, path below it)."""
    return {f.name: _variant_path(f.path) for f in OBSERVATION_FIELDS}


def is_ok_status(status: Column) -> Column:
    """Only status 200 is an answer to parse; a missing status is not."""
    return status.eqNullSafe(200)


def validate_answers(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "request_key", "status")) -> DataFrame:
    """Every stored answer with its verdict: ``reason`` (null when accepted),
    ``bad_fields`` and the 23 typed observation columns.

    Non-200 answers are refused for their status without looking at the
    body; bodies that are not JSON objects are refused as ``not_json``.  The
    body is parsed once into its top-level members; nested members are read
    from those, and a member whose parent is missing or not an object is
    missing itself.
    """
    keep = list(keep)
    ok = is_ok_status(F.col("status"))
    screened = responses.select(*keep, "body", ok.alias("_ok"),
                                F.when(ok, is_json_object(F.col("body"))).alias("_object"))
    parseable = F.when(F.col("_ok") & F.col("_object"), F.col("body"))
    staged = J.with_members(screened, parseable, answer_locations(), [*keep, "_ok", "_object"])
    values = [J.LENIENT[f.kind](J.member_col(f.name), J.member_type(f.name)).alias(f.name)
              for f in OBSERVATION_FIELDS]
    checked = staged.select(*keep, "_ok", "_object", bad_fields().alias("_bad"), *values)
    reason = (F.when(~F.col("_ok"), F.lit("status"))
              .when(~F.col("_object"), F.lit("not_json"))
              .when(F.size("_bad") > 0, F.lit("invalid")))
    return checked.select(
        *keep, reason.alias("reason"),
        F.when(reason == "invalid", F.col("_bad")).otherwise(F.array().cast("array<string>")).alias("bad_fields"),
        *OBSERVATION_COLUMNS)


def accepted_observations(verdicts: DataFrame, *others: str) -> DataFrame:
    """Accepted answers as observations, routed to a raw-topic partition by key, with ``others`` of their columns."""
    return where_derived(verdicts, F.col("reason").isNull()).select(
        "response_id", "request_key",
        partition_for_key(F.col("request_key"), RAW_PARTITIONS).alias("partition"),
        *OBSERVATION_COLUMNS, *others)


def rejected_answers(verdicts: DataFrame) -> DataFrame:
    """Refused answers with their reason and faulty fields."""
    return where_derived(verdicts, F.col("reason").isNotNull()).select(
        "response_id", "request_key", "status", "reason", "bad_fields")


def observation_messages(observations: DataFrame, *others: str) -> DataFrame:
    """Raw-topic messages for accepted observations: key and ``city_name``
    header are the request name; value is the observation JSON with nulls."""
    return observations.select(
        F.col("request_key").cast("binary").alias("key"),
        observation_json(OBSERVATION_COLUMNS).cast("binary").alias("value"),
        single_header(CITY_HEADER, F.col("request_key")).alias("headers"),
        "partition", *others)


def build_requests(locations: DataFrame, default_units: str = "metric") -> DataFrame:
    """Service request parameters per location; the service key is added only
    when the request is sent, never as a column."""
    return locations.select(
        "request_key", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.coalesce(F.col("units"), F.lit(default_units)).alias("units"))


def route_by_key(locations: DataFrame, partitions: int = RAW_PARTITIONS) -> DataFrame:
    """The raw-topic partition each location's messages go to."""
    return locations.select("request_key",
                            partition_for_key(F.col("request_key"), partitions).alias("partition"))
