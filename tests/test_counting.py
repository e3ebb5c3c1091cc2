import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import brute
from windsock.plans import counting


def as_dict(df, *keys, value="count"):
    return {tuple(brute.naive(r[k]) if isinstance(r[k], dt.datetime) else r[k] for k in keys): r[value]
            for r in df.collect()}


@pytest.mark.parametrize("folder_name", ["odd", "small"])
def test_city_minutes_match_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = as_dict(counting.count_city_minutes(spark, folder), "window_start", "city_name")
    want = collections.Counter()
    for r in brute.rows(folder, "weather_messages"):
        want[(brute.minute(brute.naive(r["timestamp"])), brute.city(r["value"]))] += 1
    assert got == dict(want)


def test_counts_sum_to_rows_and_windows_are_a_minute(spark, odd):
    df = counting.count_city_minutes(spark, odd)
    total = df.agg(F.sum("count")).first()[0]
    assert total == spark.read.parquet(f"{odd}/weather_messages.parquet").count()
    assert df.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).count() == 0


def test_hours_are_the_sum_of_their_minutes(spark, odd):
    minutes = counting.count_city_minutes(spark, odd)
    rolled = (minutes.groupBy(F.date_trunc("hour", "window_start").alias("window_start"), "city_name")
              .agg(F.sum("count").alias("count")))
    hours = counting.count_city_hours(spark, odd)
    assert as_dict(rolled, "window_start", "city_name") == as_dict(hours, "window_start", "city_name")


def test_key_minutes_match_brute_force(spark, odd):
    got = as_dict(counting.count_key_minutes(spark, odd), "window_start", "request_key")
    want = collections.Counter()
    for r in brute.rows(odd, "weather_messages"):
        want[(brute.minute(brute.naive(r["timestamp"])), brute.text(r["key"]))] += 1
    assert got == dict(want)


def test_assigned_partitions_are_a_set_and_disjoint_sets_add_up(spark, odd):
    messages = spark.read.parquet(f"{odd}/weather_messages.parquet")
    a = as_dict(counting.count_partitions(messages, [3, 0, 3]), "window_start", "city_name")
    b = as_dict(counting.count_partitions(messages, [0, 3]), "window_start", "city_name")
    assert a == b
    rest = as_dict(counting.count_partitions(messages, [1, 2, 4, 5]), "window_start", "city_name")
    total = collections.Counter(a)
    total.update(rest)
    assert dict(total) == as_dict(counting.count_partitions(messages, None), "window_start", "city_name")


def test_measurement_time_windows(spark, odd):
    got = as_dict(counting.count_by_measurement_time(spark, odd), "window_start", "city_name")
    want = collections.Counter()
    for r in brute.rows(odd, "weather_messages"):
        d = brute.decode(r["value"])
        t = d["time_of_data_calculation_as_unix_timestamp_in_utc"]
        if t is not None:
            start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t - t % 600)
            want[(start, d["city_name"])] += 1
    assert got == dict(want)


def test_count_messages_carry_window_end_and_count_only(spark):
    # Two counts made up for the test, one of them for the null city.
    counts = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 1), "Wien", 2),
         (dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 2), None, 1)],
        "window_start timestamp, window_end timestamp, city_name string, count long")
    rows = counting.count_messages_of(counts).collect()
    values = sorted(bytes(r["value"].encode() if isinstance(r["value"], str) else r["value"]).decode()
                    for r in rows)
    assert values == ['{"timestamp":"2024-01-01T00:01:00.000Z","count":2}',
                      '{"timestamp":"2024-01-01T00:02:00.000Z","count":1}']
    headers = sorted((r["headers"][0]["key"], r["headers"][0]["value"]) for r in rows if r["headers"][0]["value"])
    assert headers == [("city_name", bytearray(b"Wien"))]
    assert all(r["key"] is None for r in rows)


def test_flagship_parses_only_the_city_and_stays_on_the_jvm(spark, small):
    plan = counting.count_city_minutes(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert set(re.findall(r"StructField\((#?\w+),", plan)) == {"city_name", "#end"}
    assert "temperature_in_celsius" not in plan


def test_unreadable_values_count_under_the_null_city(spark):
    from windsock.schema import ENVELOPE_SCHEMA

    t = dt.datetime(2024, 1, 1, 0, 0, 10)
    # Messages made up for the test: broken JSON, an empty object, no value, and a repeat.
    values = [b"{oops", b"{}", None, b'{"city_name": "Wien"}', b'{"city_name": "Wien"}']
    rows = [(None, v, "weather", 3, 0, t, 0, None) for v in values]
    got = as_dict(counting.city_counts(spark.createDataFrame(rows, ENVELOPE_SCHEMA)), "window_start", "city_name")
    assert got == {(dt.datetime(2024, 1, 1), None): 3, (dt.datetime(2024, 1, 1), "Wien"): 2}
