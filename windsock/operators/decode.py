"""Reading raw-topic messages: the city of a message and the full observation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions import json as J
from windsock.functions.text import utf8_text
from windsock.schema import OBSERVATION_COLUMNS, OBSERVATION_FIELDS

POSITION = ("topic", "partition", "offset", "timestamp")


def value_members(rows: DataFrame, names: Sequence[str], keep: Sequence[str],
                  value: str = "value") -> DataFrame:
    """Top-level members ``names`` of each message value, staged for the readers
    of :mod:`windsock.functions.json`.  A value that is null, not UTF-8 or not
    a JSON object has every member missing."""
    return J.with_members(rows, utf8_text(value), {n: (n, "$") for n in names}, keep)


def city_names(rows: DataFrame, keep: Sequence[str], value: str = "value") -> DataFrame:
    """``keep`` plus ``city_name``: the value's top-level JSON string member
    ``city_name``, byte for byte, or null.  Only that member is parsed."""
    staged = value_members(rows, ["city_name"], keep, value)
    return staged.select(*keep, J.as_string(J.member_col("city_name"), J.member_type("city_name"))
                         .alias("city_name"))


def strict_values(fields=OBSERVATION_FIELDS) -> list[Column]:
    """Typed observation columns over staged members; a wrong type nulls only
    its own column: strings must be JSON strings, doubles JSON numbers,
    bigints whole JSON numbers."""
    return [J.STRICT[f.kind](J.member_col(f.name), J.member_type(f.name)).alias(f.name) for f in fields]


def decode_fields(messages: DataFrame, keep: Sequence[str], fields=OBSERVATION_FIELDS) -> DataFrame:
    """``keep`` plus the given observation columns decoded from each value.

    Double members are parsed straight to DOUBLE: with partial results, a
    member that is not a JSON number is null on its own and the rest of the
    record is kept.  Bigint and string members need their JSON type (a whole
    number may be written 1772006400.0; 7 is not a string), so they are
    parsed as VARIANT and typed by :func:`strict_values`.
    """
    keep = list(keep)
    typed = [f for f in fields if f.kind != "double"]
    schema = ", ".join(f"`{f.name}`: {'DOUBLE' if f.kind == 'double' else 'VARIANT'}" for f in fields)
    parsed = messages.select(*keep, J.whole_object(utf8_text("value"), schema).alias("_j"))
    members = parsed.select(*keep, *[
        F.col("_j")[f.name].alias(f.name if f.kind == "double" else f"_v_{f.name}") for f in fields])
    staged = members.select(*keep, *[
        c for f in fields for c in ((F.col(f.name),) if f.kind == "double" else
                                    (J.member_col(f.name),
                                     F.schema_of_variant(J.member_col(f.name)).alias(f"_t_{f.name}")))])
    readers = dict(zip([f.name for f in typed], strict_values(typed)))
    return staged.select(*keep, *[readers.get(f.name, F.col(f.name)) for f in fields])


def decode_observations(messages: DataFrame) -> DataFrame:
    """One typed observation row per message, with its position and record time."""
    return decode_fields(messages, POSITION)


DECODED_COLUMNS = (*POSITION, *OBSERVATION_COLUMNS)
