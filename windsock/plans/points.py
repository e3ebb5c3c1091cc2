"""Jobs over the point table and the storage feeds of both topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.operators import counts, health, points
from windsock.operators.retention import within_bucket_retention
from windsock.plans.counting import CITY_MINUTE_COUNTS_SQL, count_city_minutes
from windsock.schema import COUNT_BUCKET, MAX_MESSAGE_BYTES, MEASUREMENT, RAW_BUCKET
from windsock.session import run_dir
from windsock.sources.tables import read_table
from windsock.sources.partitioned import in_partitions, keep_rows, new_table, replace_partitions
from windsock.functions.time import utc_date

# Agent name stored as the host tag of points.
FEED_HOST = "spark-feed"
# The moment the point store's retention is applied as of, and the periods per bucket.
POINTS_AS_OF = "2026-03-11T00:00:00+00:00"
BUCKET_RETENTION_SECONDS = {RAW_BUCKET: 7 * 24 * 3600}
# Columns of the point table, and those that it is partitioned by when stored.
POINT_COLUMNS = ("bucket", "measurement", "tags", "fields", "time", "timestamp", "partition", "offset")
POINT_PARTITIONS = ("bucket", "date")


# DuckDB SQL stating several point-table jobs, used to test them.
SERIES_CARDINALITY_SQL = """
WITH p AS (SELECT bucket, measurement, list_sort(map_entries(tags)) AS tags, time FROM points)
SELECT bucket, count(DISTINCT (measurement, tags)) AS series, count(*) AS points,
       count(DISTINCT (measurement, tags, time)) AS distinct_times
FROM p GROUP BY bucket
"""
EXPIRED_POINTS_SQL = """
SELECT bucket, measurement, list_sort(map_entries(tags)) AS tags, list_sort(map_entries(fields)) AS fields,
       time, timestamp, partition, "offset"
FROM points
WHERE bucket <> 'weather' OR time >= TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""
LATEST_WINDOW_COUNTS_SQL = """
WITH m AS (
  SELECT try(decode(list_last(list_filter(headers, lambda h: h.key = 'city_name')).value)) AS city_name,
         try(decode(value)) AS v, timestamp, "offset" FROM count_messages),
j AS (
  SELECT city_name, timestamp, "offset",
         CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
                THEN try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END END END AS window_end,
         CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN
           CASE WHEN json_type(v, '$.count') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract(v, '$.count') AS BIGINT) END END END AS count
  FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY city_name, window_end ORDER BY timestamp DESC, "offset" DESC) AS k,
             count(*) OVER (PARTITION BY city_name, window_end) AS snapshots
      FROM j WHERE window_end IS NOT NULL AND count IS NOT NULL)
SELECT city_name, window_end, count, snapshots FROM r WHERE k = 1
"""
STORE_COUNT_POINTS_SQL = """
WITH m AS (SELECT *, try(decode(value)) AS s FROM count_messages
           WHERE value IS NOT NULL AND octet_length(value) <= 1000000),
v AS (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS v FROM m),
f AS (SELECT *, list_filter(coalesce(json_keys(v), []),
                            lambda k: json_type(v, '$."' || k || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS numeric
      FROM v WHERE v IS NOT NULL)
SELECT 'weather-processed' AS bucket, 'kafka_consumer' AS measurement,
       try(decode(list_last(list_filter(headers, lambda h: h.key = 'city_name')).value)) AS city_name,
       'spark-feed' AS host,
       map_from_entries(list_transform(numeric, lambda k: {'k': k, 'v': json_extract(v, '$."' || k || '"')::DOUBLE}))
         AS fields,
       CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
            THEN try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS time,
       timestamp, partition, "offset"
FROM f WHERE list_contains(numeric, 'count')
"""
RECONCILE_COUNTS_SQL = """
WITH l AS (""" + LATEST_WINDOW_COUNTS_SQL + """),
r AS (""" + CITY_MINUTE_COUNTS_SQL + """)
SELECT CASE WHEN l.window_end IS NOT NULL THEN l.city_name ELSE r.city_name END AS city_name,
       coalesce(l.window_end, r.window_end) AS window_end, l.count AS published, r.count AS recomputed,
       CASE WHEN l.window_end IS NOT NULL AND r.window_end IS NOT NULL AND l.count = r.count THEN 'match'
            WHEN l.window_end IS NOT NULL AND r.window_end IS NOT NULL THEN 'differs'
            WHEN r.window_end IS NOT NULL THEN 'unpublished' ELSE 'orphan' END AS status
FROM l FULL OUTER JOIN r ON l.city_name IS NOT DISTINCT FROM r.city_name AND l.window_end = r.window_end
"""
BACKFILL_POINTS_SQL = """
SELECT 'weather-processed' AS bucket, 'kafka_consumer' AS measurement, city_name, window_end AS time,
       count::DOUBLE AS count
FROM (""" + CITY_MINUTE_COUNTS_SQL + """)
"""
COMPACT_POINTS_SQL = """
WITH e AS (SELECT bucket, measurement, list_sort(map_entries(tags)) AS tags, time, timestamp, partition, "offset",
                  unnest(map_entries(fields)) AS f FROM points),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, measurement, tags, time, f.key
                                   ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS k FROM e)
SELECT bucket, measurement, tags, time, f.key AS field, f.value AS value FROM r WHERE k = 1
"""
HOURLY_POINTS_SQL = """
WITH e AS (SELECT measurement, list_sort(map_entries(tags)) AS tags, time, timestamp, partition, "offset",
                  unnest(map_entries(fields)) AS f FROM points WHERE bucket = 'weather'),
r AS (SELECT *, row_number() OVER (PARTITION BY measurement, tags, time, f.key
                                   ORDER BY timestamp DESC, partition DESC, "offset" DESC, f.value DESC NULLS LAST) AS k FROM e)
SELECT measurement, tags, date_trunc('hour', time) AS hour, f.key AS field, count(*) AS samples,
       min(f.value) AS value_min, avg(f.value) AS value_mean, max(f.value) AS value_max, max_by(f.value, time) AS value_last
FROM r WHERE k = 1 AND f.value IS NOT NULL GROUP BY ALL
"""


def store_raw_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the raw topic: numeric fields, city header tag, host tag."""
    return points.raw_points(read_table(spark, folder, "weather_messages"), FEED_HOST, MAX_MESSAGE_BYTES)


def store_count_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the counted topic, stamped with their window end."""
    return points.count_points(read_table(spark, folder, "count_messages"), FEED_HOST, MAX_MESSAGE_BYTES)


def store_points(rows: DataFrame, table: str, path: str | None = None) -> None:
    """Store rows of the point table's shape by bucket and UTC date, in place of what it held for those."""
    replace_partitions(rows.withColumn("date", utc_date("time")), table, POINT_PARTITIONS, path)


def read_stored_points(spark: SparkSession, table: str) -> DataFrame:
    """The points that ``table`` holds now."""
    return spark.table(table).select(*POINT_COLUMNS)


def compact_points(spark: SparkSession, folder: str) -> DataFrame:
    """The point table with repeated writes merged, last write per field winning."""
    return points.compact_points(read_table(spark, folder, "points"))


def store_hourly_points(raw: DataFrame, table: str, path: str | None = None, written: DataFrame | None = None) -> None:
    """Keep the raw bucket's hourly values in a table of their own, which never expires.

    After points were ``written`` to the bucket, late ones included, only the
    dates that these belong to are summarised again.
    """
    rows = raw.where(F.col("bucket") == RAW_BUCKET)
    if written is not None:
        dates = written.where(F.col("bucket") == RAW_BUCKET).select(utc_date("time").alias("date")).distinct()
        rows = in_partitions(rows.withColumn("date", utc_date("time")), dates)
    replace_partitions(points.hourly_points(rows).withColumn("date", utc_date("hour")), table, ("date",), path)


def downsample_points(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bucket rolled up to hours per series and field, stored for good."""
    table, path = new_table(spark, "hourly_points")
    store_hourly_points(read_table(spark, folder, "points"), table, path)
    return spark.table(table).drop("date")


def expire_stored_points(spark: SparkSession, table: str, as_of: str,
                         periods: dict[str, int] = BUCKET_RETENTION_SECONDS) -> None:
    """Remove points older than their bucket's period; only dates that hold such points are written again."""
    keep_rows(spark, table, POINT_PARTITIONS, within_bucket_retention(as_of, periods))


def expire_points(spark: SparkSession, folder: str, as_of: str = POINTS_AS_OF) -> DataFrame:
    """The point table stored anew without raw-bucket points older than a week before ``as_of``."""
    table, path = new_table(spark, "points")
    store_points(read_table(spark, folder, "points").where(
        within_bucket_retention(as_of, BUCKET_RETENTION_SECONDS)), table, path)
    return points.with_sorted_maps(read_stored_points(spark, table))


def export_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Every point as one line of the store's text format, with its bucket."""
    return points.line_protocol(read_table(spark, folder, "points"))


def write_line_files(lines: DataFrame, path: str, lines_per_file: int = 1000) -> None:
    """Write exported lines as text files per bucket, at most ``lines_per_file`` each."""
    lines.write.partitionBy("bucket").option("maxRecordsPerFile", lines_per_file).text(path)


def series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct series, points and distinct series times per bucket."""
    return points.series_cardinality(read_table(spark, folder, "points"))


def feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of stored points behind their messages, per bucket and hour."""
    return health.feed_lag(read_table(spark, folder, "points"))


def latest_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published count per city and window of the counted topic."""
    return counts.latest_window_counts(read_table(spark, folder, "count_messages"))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Published counts against counts recomputed from the raw topic."""
    published = latest_window_counts(spark, folder)
    recomputed = count_city_minutes(spark, folder)
    return counts.reconcile(published, recomputed)


def count_points_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Final count points rebuilt from the raw topic, one per city and window."""
    counted = count_city_minutes(spark, folder)
    return counted.select(F.lit(COUNT_BUCKET).alias("bucket"), F.lit(MEASUREMENT).alias("measurement"),
                          "city_name", F.col("window_end").alias("time"),
                          F.col("count").cast("double").alias("count"))


def replace_count_windows(spark: SparkSession, table: str, rebuilt: DataFrame, host: str = FEED_HOST) -> None:
    """Put rebuilt count points into the point table, in place of all that it holds for their windows.

    Only the dates of rebuilt windows are written again.  Rebuilt points carry
    their window end as record time and position 0.
    """
    new = points.as_point_rows(rebuilt.select(
        "bucket", "measurement", "city_name", F.lit(host).alias("host"),
        F.create_map(F.lit("count"), F.col("count")).alias("fields"), "time",
        F.col("time").alias("timestamp"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )).withColumn("date", utc_date("time"))
    stored = in_partitions(spark.table(table), new.select(*POINT_PARTITIONS).distinct())
    others = stored.join(new.select("bucket", "time").distinct(), ["bucket", "time"], "left_anti")
    replace_partitions(others.unionByName(new), table, POINT_PARTITIONS)


def backfill_count_points(spark: SparkSession, folder: str) -> DataFrame:
    """The counted bucket's points rebuilt from the raw topic after an outage.

    They replace their windows in a copy of the counted bucket, from which they are read back.
    """
    run = run_dir(spark, "points")
    count_points_from_raw(spark, folder).write.parquet(f"{run}/rebuilt")
    rebuilt = spark.read.parquet(f"{run}/rebuilt")
    table, path = new_table(spark, "points")
    store_points(read_table(spark, folder, "points").where(F.col("bucket") == COUNT_BUCKET), table, path)
    replace_count_windows(spark, table, rebuilt)
    current = read_stored_points(spark, table)
    return current.join(rebuilt.select("time").distinct(), "time", "left_semi").select(
        "bucket", "measurement", F.col("tags")["city_name"].alias("city_name"), "time",
        F.col("fields")["count"].alias("count"))
