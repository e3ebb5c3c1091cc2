"""The weather history and the jobs on it, on measurements made up for the tests."""

import datetime as dt
import json
import math
import random

import pytest

from pyspark.sql import functions as F

from windsock.operators import history
from windsock.schema import ENVELOPE_SCHEMA

MEASURED = "time_of_data_calculation_as_unix_timestamp_in_utc"
T0 = dt.datetime(2024, 1, 1)


def message(partition, offset, second, key=b"Graz", **members):
    return (key, json.dumps(members).encode(), "weather", partition, offset, T0 + dt.timedelta(seconds=second), 0, None)


def test_the_latest_message_gives_the_whole_row(spark):
    rows = spark.createDataFrame([
        message(0, 5, 10, **{MEASURED: 100, "weather_group": "Rain", "temperature_in_celsius": 1.0}),
        message(1, 3, 10, **{MEASURED: 100, "temperature_in_celsius": 2.0}),
        message(1, 3, 10, **{MEASURED: 100, "temperature_in_celsius": 2.0}),
        message(1, 2, 10, **{MEASURED: 100, "temperature_in_celsius": 3.0}),
        message(2, 9, 9, **{MEASURED: 100, "temperature_in_celsius": 4.0}),
        message(0, 6, 11, b"graz", **{MEASURED: 100}), message(0, 7, 12, None, **{MEASURED: 100}),
        message(0, 8, 12, b"\xff", **{MEASURED: 100}), message(0, 9, 12, **{MEASURED: None})], ENVELOPE_SCHEMA)
    for order in (rows, rows.orderBy("offset")):
        found = {(row["request_key"], row["temperature_in_celsius"], row["weather_group"], row["polls"])
                 for row in history.measurement_history(order).collect()}
        assert found == {("Graz", 2.0, None, 4), ("graz", None, None, 1)}


def test_the_latest_row_is_picked_without_sorting(spark, small):
    topic = spark.read.parquet(f"{small}/weather_messages.parquet")
    plan = history.measurement_history(topic)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Window" not in plan


def test_values_are_moved_once(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        topic = spark.read.parquet(f"{small}/weather_messages.parquet")
        plan = history.measurement_history(topic)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the messages, and two for where the latest ones lie.
    assert plan.count("Exchange hashpartitioning") == 3


def test_only_cubes_at_the_ground_within_reach_are_searched(spark):
    radius = history.EARTH_RADIUS_KM
    cubes = spark.createDataFrame([(127, 0, 0), (127, -1, 0), (126, 0, 0), (128, 0, 0), (127, 1, 0)], "i long, j long, k long")
    place = [F.lit(radius), F.lit(20.0), F.lit(25.0)]
    found = cubes.where(history.within_reach(place, [F.col("i"), F.col("j"), F.col("k")], 50.0, 25.0)).collect()
    assert set(map(tuple, found)) == {(127, 0, 0), (127, -1, 0)}


WEATHER = ("request_key string, measurement_time long, temperature_in_celsius double, timezone_shift_in_seconds_from_utc double, "
           "wind_speed_in_meter_per_second double, rain_in_mm_per_h double, weather_group string")


def test_days_are_local_and_ties_go_to_the_first_name(spark):
    rows = spark.createDataFrame([
        ("a", 86399, 1.0, None, None, None, "Snow"), ("a", 100, 3.0, 0.0, 2.0, None, "Rain"), ("a", 200, None, 0.0, 1.0, None, None),
        ("a", 86399, 5.0, 1.0, None, 0.5, None), ("a", 10**17, 5.0, 1.0, None, 0.5, None)], WEATHER)
    found = sorted(map(tuple, history.daily_weather(rows).collect()))
    assert found == [("a", dt.date(1970, 1, 1), 3, 1.0, 2.0, 3.0, 2.0, None, "Rain"),
                     ("a", dt.date(1970, 1, 2), 1, 5.0, 5.0, 5.0, None, 0.5, None)]


def distance(one, two):
    a, b, across = math.radians(one[3]), math.radians(two[3]), math.radians(two[4] - one[4])
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(across / 2) ** 2)))


@pytest.mark.parametrize("cell_rows", [2, 2000])
def test_neighbours_are_those_of_all_pairs(spark, cell_rows):
    pick = random.Random(2)
    rows = [("pole", 0, 1.0, 90.0, 0.0), ("far side", 5, 2.0, 89.9, 180.0), ("odd", 5, 2.0, 91.0, 0.0), ("odd", 6, None, 1.0, 0.0)]
    # Crowds at the 180th meridian, at a pole and in a town, over two spans of ten minutes.
    for at in range(240):
        latitude, longitude = [(0.0, pick.choice([-180, 180])), (-89.9, pick.uniform(-180, 180)), (48.2, 16.4)][at % 3]
        longitude += pick.uniform(-0.4, 0.4)
        rows.append((f"k{at % 200}", pick.randrange(1200), float(at), latitude + pick.uniform(-0.1, 0.1), (longitude + 180) % 360 - 180))
    rows = list({row[:2]: row for row in rows}.values())
    table = spark.createDataFrame(rows, "request_key string, measurement_time long, temperature_in_celsius double, latitude double, longitude double")
    compared = history.compare_neighbours(table, cell_rows=cell_rows)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    found = {row[:2]: (row[2], row[3], row[4]) for row in map(tuple, compared.collect())}
    valid = [row for row in rows if row[2] is not None and abs(row[3]) <= 90]
    assert found.keys() == {row[:2] for row in valid}
    for one in valid:
        near = [two[2] for two in valid if two[0] != one[0] and two[1] // 600 == one[1] // 600 and distance(one, two) <= 25]
        assert found[one[:2]][:2] == (one[2], len(near))
        assert found[one[:2]][2] == (pytest.approx(sum(near) / len(near)) if near else None)
    assert sum(row[1] for row in found.values()) % 2 == 0 and max(row[1] for row in found.values()) > 20
