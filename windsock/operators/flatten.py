"""Flattening service answers into one row per leaf value.

Objects are descended at any depth.  The first ``INLINE_DEPTH`` levels are
descended inside one projection (nested ``transform`` over each object's
members), so a typical answer is parsed once and exploded once.  Objects
still nested below that depth are marked, and only if any exist does a
level-by-level loop continue with them, one explode per further level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions.json import kind_of
from windsock.operators.ingest import is_ok_status
from windsock.functions.json import is_json_object

WEATHER = "weather"
# Levels of nesting descended in one projection before falling back to the loop.
INLINE_DEPTH = 4


def _object_members(v: Column) -> Column:
    """MAP<STRING, VARIANT> of an object VARIANT; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _leaf(field: Column, v: Column, deeper: Column) -> Column:
    return F.array(F.struct(field.alias("field"), v.alias("v"), deeper.alias("deeper")))


def _descend(field: Column, v: Column, depth: int) -> Column:
    """ARRAY<STRUCT<field, v, deeper>> of the leaves under ``v``, named with
    ``_``-joined paths; ``deeper`` marks objects left at the depth limit."""
    members = _object_members(v)
    if depth == 0:
        return _leaf(field, v, members.isNotNull())
    nested = F.flatten(F.transform(
        F.map_entries(members),
        lambda e: _descend(F.concat(field, F.lit("_"), e["key"]), e["value"], depth - 1)))
    return F.when(members.isNotNull(), nested).otherwise(_leaf(field, v, F.lit(False)))


def _answer_leaves(key: Column, v: Column) -> Column:
    """Leaves of one top-level member.  The ``weather`` array gives no leaf
    itself; its first element, when an object, is flattened as ``weather_``."""
    first = F.try_variant_get(v, "$[0]", "variant")
    weather = F.when(_object_members(first).isNotNull(), _descend(F.lit(WEATHER), first, INLINE_DEPTH)) \
        .otherwise(F.array().cast("array<struct<field:string,v:variant,deeper:boolean>>"))
    is_weather_list = (key == WEATHER) & F.schema_of_variant(v).startswith("ARRAY")
    return F.when(is_weather_list, weather).otherwise(_descend(key, v, INLINE_DEPTH))


def _leaf_text(v: Column, kind: Column) -> Column:
    return (F.when(kind == "string", F.try_variant_get(v, "$", "string"))
            .when(kind == "null", F.lit("null"))
            .when(kind == "array", F.to_json(v))
            .otherwise(v.cast("string")))


def _children(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One level down: the members of object-valued rows, named ``field_key``."""
    exploded = rows.select(*keep, "field", F.explode(_object_members(F.col("v"))).alias("_key", "_v"))
    return exploded.select(*keep, F.concat("field", F.lit("_"), "_key").alias("field"), F.col("_v").alias("v"))


def flatten_answers(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Leaves of every answer with status 200 and a JSON-object body.

    The top-level ``weather`` array gives no row itself; its first element,
    when an object, is flattened with the prefix ``weather_``.  Other arrays
    are leaves.  ``json_type`` is string, number, boolean, null or array and
    ``text`` the leaf's content as text.
    """
    keep = list(keep)
    answers = responses.where(is_ok_status(F.col("status")) & is_json_object(F.col("body")))
    top = answers.select(*keep, F.explode(F.from_json("body", "MAP<STRING, VARIANT>")).alias("_key", "_v"))
    marked = top.select(*keep, F.explode(_answer_leaves(F.col("_key"), F.col("_v"))).alias("_leaf")) \
        .select(*keep, "_leaf.field", "_leaf.v", "_leaf.deeper")
    parts = [marked.where(~F.col("deeper")).drop("deeper")]
    frontier = marked.where(F.col("deeper")).drop("deeper")
    while not frontier.isEmpty():
        level = _children(frontier, keep).withColumn("_object", _object_members(F.col("v")).isNotNull())
        parts.append(level.where(~F.col("_object")).drop("_object"))
        frontier = level.where(F.col("_object")).drop("_object")
    flat = parts[0]
    for more in parts[1:]:
        flat = flat.unionByName(more)
    typed = flat.withColumn("json_type", kind_of(F.col("v")))
    return typed.select(*keep, "field", "json_type", _leaf_text(F.col("v"), F.col("json_type")).alias("text"))
