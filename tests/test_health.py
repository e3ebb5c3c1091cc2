import collections
import datetime as dt

import brute
from windsock.operators import health
from windsock.plans import counting, points


def test_polling_gaps_brute_force(spark, odd):
    minutes = collections.defaultdict(set)
    for r in brute.rows(odd, "weather_messages"):
        c = brute.city(r["value"])
        if c is not None:
            minutes[c].add(brute.minute(brute.naive(r["timestamp"])))
    want = set()
    for c, ms in minutes.items():
        ordered = sorted(ms)
        for a, b in zip(ordered, ordered[1:]):
            missing = int((b - a).total_seconds() // 60) - 1
            if missing >= 1:
                want.add((c, a + dt.timedelta(minutes=1), b, missing))
    got = {(r["city_name"], r["gap_start"], r["gap_end"], r["missing_windows"])
           for r in counting.polling_gaps(spark, odd).collect()}
    assert got == want


def test_gaps_of_built_rows(spark):
    t = dt.datetime(2026, 3, 1)
    # Window counts made up for the test: a two-minute hole, then none.
    rows = [(t + dt.timedelta(minutes=m), "A", 1) for m in (0, 3, 4)] + [(t, None, 1), (t + dt.timedelta(minutes=9), None, 1)]
    df = spark.createDataFrame(rows, "window_start timestamp, city_name string, count long")
    got = [(r["gap_start"], r["gap_end"], r["missing_windows"]) for r in health.polling_gaps(df).collect()]
    assert got == [(t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=3), 2)]


def test_feed_lag(spark, odd):
    lags = collections.defaultdict(list)
    for r in brute.rows(odd, "points"):
        hour = brute.naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
        lags[(r["bucket"], hour)].append((brute.naive(r["time"]) - brute.naive(r["timestamp"])).total_seconds())
    got = {(r["bucket"], r["hour"]): r for r in points.feed_lag(spark, odd).collect()}
    assert got.keys() == lags.keys()
    for k, values in lags.items():
        row = got[k]
        assert row["points"] == len(values)
        assert abs(row["max_lag_seconds"] - max(values)) < 1e-6
        assert abs(row["mean_lag_seconds"] - sum(values) / len(values)) < 1e-6
        assert row["p95_lag_seconds"] in [round(v, 6) for v in values] or any(
            abs(row["p95_lag_seconds"] - v) < 1e-6 for v in values)
