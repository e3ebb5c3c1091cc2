import math

from pyspark.sql import functions as F

import brute
from windsock.functions.encode import observation_json
from windsock.operators.decode import decode_observations
from windsock.plans import messages
from windsock.schema import ENVELOPE_SCHEMA, OBSERVATION_COLUMNS


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_decode_matches_brute_force(spark, odd):
    got = {(r["partition"], r["offset"]): r for r in messages.decode_observations(spark, odd).collect()}
    raw = brute.rows(odd, "weather_messages")
    assert len(got) == len({(r["partition"], r["offset"]) for r in raw})
    for r in raw:
        want = brute.decode(r["value"])
        row = got[(r["partition"], r["offset"])]
        for name in OBSERVATION_COLUMNS:
            assert same(row[name], want[name]), (r["offset"], name, row[name], want[name])


def test_one_row_per_message_repeats_included(spark, odd):
    assert messages.decode_observations(spark, odd).count() == len(brute.rows(odd, "weather_messages"))


def envelope_rows(spark, values):
    data = [(None, v.encode() if isinstance(v, str) else v, "weather", 0, i, None, 0, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_member_types_are_strict_and_independent(spark):
    # Values made up for the test: wrong types, fractions, exponent forms, bad bytes.
    values = [
        '{"city_name": 7, "temperature_in_celsius": "3.5", "humidity_in_percentage": 81}',
        '{"time_of_data_calculation_as_unix_timestamp_in_utc": 1772006400.0, "sunrise_as_unix_timestamp_in_utc": 2.5}',
        '{"sunset_as_unix_timestamp_in_utc": 1.7E9, "city_name": "Wien "}',
        '{"city_name": "Wien", "latitude": ',
        b'{"city_name": "\xff"}',
        '[{"city_name": "Wien"}]',
        None,
    ]
    rows = {r["offset"]: r for r in decode_observations(envelope_rows(spark, values)).collect()}
    assert rows[0]["city_name"] is None
    assert rows[0]["temperature_in_celsius"] is None
    assert rows[0]["humidity_in_percentage"] == 81.0
    assert rows[1]["time_of_data_calculation_as_unix_timestamp_in_utc"] == 1772006400
    assert rows[1]["sunrise_as_unix_timestamp_in_utc"] is None
    assert rows[2]["sunset_as_unix_timestamp_in_utc"] == 1700000000
    assert rows[2]["city_name"] == "Wien "
    for offset in (3, 4, 5, 6):
        assert all(rows[offset][c] is None for c in OBSERVATION_COLUMNS)


def test_encoding_a_valid_row_and_decoding_it_returns_it(spark, odd, tmp_path):
    decoded = messages.decode_observations(spark, odd)
    required = [c for c in OBSERVATION_COLUMNS if c not in ("rain_in_mm_per_h", "snow_in_mm_per_h")]
    decoded.dropna(subset=required).write.parquet(str(tmp_path / "valid"))
    valid = spark.read.parquet(str(tmp_path / "valid"))
    valid.select("topic", "partition", "offset", "timestamp",
                 F.lit(None).cast("binary").alias("key"),
                 observation_json(OBSERVATION_COLUMNS).cast("binary").alias("value")
                 ).write.parquet(str(tmp_path / "encoded"))
    encoded = spark.read.parquet(str(tmp_path / "encoded"))
    again = decode_observations(encoded)
    assert valid.count() > 0
    assert valid.exceptAll(again.select(*valid.columns)).count() == 0
    text = encoded.select(F.col("value").cast("string")).first()[0]
    assert '"rain_in_mm_per_h":null' in text or '"snow_in_mm_per_h":null' in text or "null" not in text


def test_only_whole_json_objects_are_read(spark):
    from windsock.functions import json as J

    # Values made up for the test, by whether they are one JSON object.
    values = {'{"a": 1}': True, ' {"a": 0, "a": 1}\n': True, "{}": True, '{"a": {"k": 1, "k": 2}}': True,
              '{"a": 1} x': False, '{"a": 1}{"a": 2}': False, '{"a": 1},{"a": 2}': False, '{"a": 1}],[{"a": 2}': False,
              "{'a': 1}": False, '{"a": NaN}': False, '{"a": 1': False, "[1]": False, "null": False, "": False}
    rows = spark.createDataFrame([(value,) for value in values], "text string").select(
        "text", J.is_json_object(F.col("text")).alias("whole"),
        F.try_variant_get(J.members(F.col("text"), ["a"])["a"], "$", "int").alias("a"),
        J.member_map(F.col("text")).isNotNull().alias("mapped")).collect()
    assert {r["text"]: r["whole"] for r in rows} == values
    assert [r["a"] for r in rows[:2]] == [1, 1] and all(r["a"] is None for r in rows if not r["whole"])
    assert not any(r["mapped"] for r in rows if not r["whole"])
