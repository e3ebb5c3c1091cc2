"""The time-series point table: storage feeds, compaction, retention, export.

A point is (bucket, measurement, tags, fields, time) plus the position of
the message it came from, which orders repeated writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions import json as J
from windsock.functions.headers import last_header_text
from windsock.functions.text import utf8_text
from windsock.functions.time import by_time, utc_floor
from windsock.operators.retention import drop_oversize
from windsock.operators.rows import where_derived
from windsock.schema import CITY_HEADER, COUNT_BUCKET, MEASUREMENT, RAW_BUCKET

FEED_COLUMNS = ("bucket", "measurement", "city_name", "host", "fields", "time",
                "timestamp", "partition", "offset")
# Points whose repeated writes are merged by one task.
POINTS_PER_TASK = 10_000


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant such as ``2026-03-01T00:01:00.000Z`` as TIMESTAMP.

    Text without a full date, time and zone is null.
    """
    full = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)$")
    return F.when(full, text.try_cast("timestamp"))


def feed_points(messages: DataFrame, bucket: str, host: str, limit: int,
                window_end_member: str | None = None, required_field: str | None = None,
                stored_at: Column | None = None) -> DataFrame:
    """Points for a topic: every numeric top-level member of each value is a field.

    Values over ``limit`` bytes are dropped before parsing; values that are
    not UTF-8 JSON objects, or carry no number (or not ``required_field``),
    give no point.  The city tag is the last ``city_name`` header.  The point
    time is processing time or ``stored_at``, or the instant in the string member
    ``window_end_member`` when given.  Each value is parsed once.
    """
    sized = drop_oversize(messages, limit).where(F.col("value").isNotNull())
    parsed = sized.select(
        "headers", "timestamp", "partition", "offset",
        J.member_map(utf8_text("value")).alias("_members"))
    time = (iso_instant(J.as_string(F.col("_members")[window_end_member])) if window_end_member
            else F.current_timestamp() if stored_at is None else stored_at)
    rows = parsed.select(
        F.lit(bucket).alias("bucket"), F.lit(MEASUREMENT).alias("measurement"),
        last_header_text(F.col("headers"), CITY_HEADER).alias("city_name"),
        F.lit(host).alias("host"),
        J.numbers_of(F.col("_members")).alias("fields"),
        time.alias("time"), "timestamp", "partition", "offset")
    keep = F.size("fields") > 0
    if required_field:
        keep = keep & F.col("fields")[required_field].isNotNull()
    return where_derived(rows, keep)


def raw_points(messages: DataFrame, host: str, limit: int, stored_at: Column | None = None) -> DataFrame:
    """Storage feed of the raw topic, stamped with processing time or ``stored_at``."""
    return feed_points(messages, RAW_BUCKET, host, limit, stored_at=stored_at)


def count_points(messages: DataFrame, host: str, limit: int) -> DataFrame:
    """Storage feed of the counted topic: one count point per message with a
    numeric ``count``, at the window end read from its ``timestamp`` member."""
    return feed_points(messages, COUNT_BUCKET, host, limit,
                       window_end_member="timestamp", required_field="count")


def as_point_rows(feed: DataFrame) -> DataFrame:
    """Feed rows in the point table's shape: city and host become tags."""
    tags = F.map_filter(F.create_map(F.lit("city_name"), F.col("city_name"), F.lit("host"), F.col("host")),
                        lambda k, v: v.isNotNull())
    return feed.select("bucket", "measurement", tags.alias("tags"), "fields", "time",
                       "timestamp", "partition", "offset")


def sorted_entries(m: Column) -> Column:
    """A map as an array of (key, value) sorted by key, so map order never matters."""
    return F.array_sort(F.map_entries(m))


def merged_values(points: DataFrame, together: str) -> DataFrame:
    """``bucket, measurement, tags, time, hour, field, value``: repeated writes merged as ``compact_points`` says.

    The order is applied in steps that each fit a hash aggregation: writes,
    then a partition's latest, then the latest of all.  They share one shuffle,
    of whole points; their fields are only spread out after it.  It puts the points of a series
    with an equal ``together``, ``time`` or ``hour``, into one task.
    The number of tasks follows that of the points, so that a task's tables stay small.
    """
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-points.count() // POINTS_PER_TASK))
    placed = points.select(
        "bucket", "measurement", sorted_entries(F.col("tags")).alias("tags"), "time", utc_floor("time", 3600).alias("hour"),
        "fields", "timestamp", "partition", "offset").repartition(tasks, "measurement", "tags", together)
    keys = ["bucket", "measurement", "tags", "time", "hour", "field"]
    writes = placed.select("*", F.explode("fields").alias("field", "value")).groupBy(
        *keys, "timestamp", "partition", "offset").agg(F.max("value").alias("value"))
    latest = writes.groupBy(*keys, "partition").agg(
        F.max_by("value", by_time(F.col("timestamp"), F.col("offset"))).alias("value"), F.max("timestamp").alias("timestamp"))
    return latest.groupBy(*keys).agg(F.max_by("value", by_time(F.col("timestamp"), F.col("partition"))).alias("value"))


def compact_points(points: DataFrame) -> DataFrame:
    """The store's merge of repeated writes: per series, time and field, the
    value of the latest write carrying the field, ordered by (timestamp,
    partition, offset); of equal writes the greater value counts.
    """
    return merged_values(points, "time").drop("hour")


def hourly_points(points: DataFrame) -> DataFrame:
    """Hourly values per series and field, over the merged values that are not null."""
    merged = merged_values(points, "hour").where(F.col("value").isNotNull())
    return merged.groupBy("measurement", "tags", "hour", "field").agg(
        F.count("*").alias("samples"), F.min("value").alias("value_min"), F.avg("value").alias("value_mean"),
        F.max("value").alias("value_max"), F.max_by("value", "time").alias("value_last"))


def with_sorted_maps(points: DataFrame) -> DataFrame:
    """Points with tags and fields as key-sorted arrays of entries."""
    return points.select("bucket", "measurement", sorted_entries(F.col("tags")).alias("tags"),
                         sorted_entries(F.col("fields")).alias("fields"),
                         "time", "timestamp", "partition", "offset")


def _escape(text: Column, char_class: str) -> Column:
    """Put a backslash before every character of the regex class ``char_class``."""
    return F.regexp_replace(text, f"([{char_class}])", r"\\$1")


def line_protocol(points: DataFrame) -> DataFrame:
    """One text line per point: ``measurement[,tag=v...] field=v[,...] time_ns``.

    Tags with empty values are left out; tags and fields are sorted by key;
    commas and spaces are escaped in the measurement, and commas, equals
    signs and spaces in tag keys, tag values and field keys.
    """
    tags = F.filter(sorted_entries(F.col("tags")),
                    lambda e: e["value"].isNotNull() & (e["value"] != ""))
    tag_text = F.array_join(F.transform(tags, lambda e: F.concat(
        F.lit(","), _escape(e["key"], ", ="), F.lit("="), _escape(e["value"], ", ="))), "")
    field_text = F.array_join(F.transform(sorted_entries(F.col("fields")), lambda e: F.concat(
        _escape(e["key"], ", ="), F.lit("="), e["value"].cast("string"))), ",")
    nanos = (F.unix_micros("time") * F.lit(1000)).cast("string")
    line = F.concat(_escape(F.col("measurement"), ", "), tag_text, F.lit(" "), field_text, F.lit(" "), nanos)
    return points.where(F.size("fields") > 0).select("bucket", line.alias("line"))


def series_cardinality(points: DataFrame) -> DataFrame:
    """Distinct series, points and distinct (series, time) per bucket.

    Three exact aggregations, each over the previous one's groups, so no
    step needs more than a hash table of its own groups.
    """
    per_time = (points.select("bucket", "measurement", sorted_entries(F.col("tags")).alias("tags"), "time")
                .groupBy("bucket", "measurement", "tags", "time").agg(F.count(F.lit(1)).alias("n")))
    per_series = per_time.groupBy("bucket", "measurement", "tags").agg(
        F.count(F.lit(1)).alias("times"), F.sum("n").alias("n"))
    return per_series.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("series"), F.sum("n").cast("long").alias("points"),
        F.sum("times").cast("long").alias("distinct_times"))
