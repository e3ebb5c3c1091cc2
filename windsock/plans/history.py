"""Jobs on the weather history of the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windsock.operators import history
from windsock.plans.messages import DECODED_OBSERVATIONS_SQL
from windsock.schema import OBSERVATION_COLUMNS
from windsock.session import run_dir
from windsock.sources.tables import read_table

# DuckDB SQL stating the results, used to test the jobs.
_TIME = "time_of_data_calculation_as_unix_timestamp_in_utc"
HISTORY_SQL = f"""
WITH k AS (SELECT DISTINCT topic, partition, "offset", try(decode(key)) AS request_key FROM weather_messages),
d AS (SELECT DISTINCT k.request_key, o.* FROM ({DECODED_OBSERVATIONS_SQL}) o JOIN k USING (topic, partition, "offset")
      WHERE k.request_key IS NOT NULL AND {_TIME} IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY request_key, {_TIME}) AS polls,
             row_number() OVER (PARTITION BY request_key, {_TIME}
                                ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS place FROM d)
SELECT request_key, {_TIME} AS measurement_time, {", ".join(name for name in OBSERVATION_COLUMNS if name != _TIME)}, polls
FROM r WHERE place = 1
"""
DAILY_WEATHER_SQL = f"""
WITH h AS ({HISTORY_SQL}),
d AS (SELECT *, floor((measurement_time + coalesce(timezone_shift_in_seconds_from_utc, 0)) / 86400) AS days FROM h),
l AS (SELECT *, DATE '1970-01-01' + days::INTEGER AS day FROM d WHERE days BETWEEN -719162 AND 2932896),
g AS (SELECT request_key, day, weather_group, row_number() OVER (
        PARTITION BY request_key, day ORDER BY count(*) DESC, encode(weather_group)) AS place
      FROM l WHERE weather_group IS NOT NULL GROUP BY request_key, day, weather_group)
SELECT request_key, day, count(*) AS measurements, min(temperature_in_celsius) AS temperature_min,
       avg(temperature_in_celsius) AS temperature_mean, max(temperature_in_celsius) AS temperature_max,
       max(wind_speed_in_meter_per_second) AS wind_max, max(rain_in_mm_per_h) AS rain_max,
       any_value(g.weather_group) AS weather_group
FROM l LEFT JOIN (SELECT * FROM g WHERE place = 1) g USING (request_key, day) GROUP BY request_key, day
"""
NEIGHBOURS_SQL = f"""
WITH h AS (SELECT request_key AS k, measurement_time AS t, temperature_in_celsius AS c, radians(latitude) AS a, radians(longitude) AS o
           FROM ({HISTORY_SQL}) WHERE temperature_in_celsius IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT h.k AS request_key, h.t AS measurement_time, any_value(h.c) AS temperature_in_celsius, count(n.k) AS neighbours,
       avg(n.c) AS neighbour_temperature
FROM h LEFT JOIN h n ON n.k <> h.k AND floor(n.t / 600) = floor(h.t / 600)
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin((n.a - h.a) / 2), 2) + cos(h.a) * cos(n.a) * pow(sin((n.o - h.o) / 2), 2)))) <= 25
GROUP BY h.k, h.t
"""


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.measurement_history(read_table(spark, folder, "weather_messages"))


def measurement_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history as a table of its own, without the repeated polls of the raw topic."""
    table = f"{run_dir(spark, 'history')}/measurements.parquet"
    _history(spark, folder).write.parquet(table)
    return spark.read.parquet(table)


def daily_city_weather(spark: SparkSession, folder: str) -> DataFrame:
    """A day's weather per location, by its local date."""
    return history.daily_weather(_history(spark, folder))


def compare_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Measured temperatures beside those of other locations within 25 km, to find faulty readings."""
    return history.compare_neighbours(measurement_history(spark, folder))
