import collections
import datetime as dt
import re

from pyspark.sql import functions as F

import brute
from windsock.operators import counts as count_ops
from windsock.operators import points as point_ops
from windsock.plans import counting, points
from windsock.schema import POINT_SCHEMA


def tagset(tags):
    return tuple(sorted(dict(tags).items()))


def test_compact_points_matches_brute_force_and_is_idempotent(spark, odd):
    latest = {}  # by point field: its latest position and the values written there
    for r in brute.rows(odd, "points"):
        order = (brute.naive(r["timestamp"]), r["partition"], r["offset"])
        for field, value in dict(r["fields"]).items():
            key = (r["bucket"], r["measurement"], tagset(r["tags"]), brute.naive(r["time"]), field)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, {value})
            elif order == latest[key][0]:
                latest[key][1].add(value)
    compacted = points.compact_points(spark, odd)
    got = {(r["bucket"], r["measurement"], tuple((e["key"], e["value"]) for e in r["tags"]), r["time"], r["field"]):
           r["value"] for r in compacted.collect()}
    assert got.keys() == latest.keys()
    assert all(value in latest[key][1] for key, value in got.items())
    # Compacting the compacted points again changes nothing.
    again = compacted.select(
        "bucket", "measurement", F.map_from_entries("tags").alias("tags"),
        F.create_map("field", "value").alias("fields"), "time",
        F.col("time").alias("timestamp"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    assert point_ops.compact_points(again).exceptAll(compacted).count() == 0


def test_compaction_keeps_earlier_fields_absent_later(spark):
    t = dt.datetime(2026, 3, 1)
    # Two writes of one series and time, made up for the test; the later write lacks field b.
    data = [("weather", "m", {"city_name": "Wien"}, {"a": 1.0, "b": 2.0}, t, t, 0, 1),
            ("weather", "m", {"city_name": "Wien"}, {"a": 3.0}, t, t + dt.timedelta(seconds=1), 0, 2),
            ("weather", "m", {"city_name": "Wien"}, {"a": 3.0}, t, t + dt.timedelta(seconds=1), 0, 2)]
    got = {r["field"]: r["value"] for r in point_ops.compact_points(spark.createDataFrame(data, POINT_SCHEMA)).collect()}
    assert got == {"a": 3.0, "b": 2.0}


def test_tasks_of_the_merge_follow_the_number_of_points(spark, odd, monkeypatch):
    stored = spark.read.parquet(f"{odd}/points.parquet")
    monkeypatch.setattr(point_ops, "POINTS_PER_TASK", 10)
    tasks = -(-stored.count() // 10)
    for merge in (point_ops.compact_points, point_ops.hourly_points):
        plan = merge(stored)._jdf.queryExecution().executedPlan().toString()
        # Whole points are moved once, and all later steps work where they lie.
        assert plan.count("Exchange") == 1 and f", {tasks}), REPARTITION_BY_NUM" in plan


def test_a_busy_series_is_merged_by_many_tasks(spark, monkeypatch):
    # Points made up for the test: one series writes every second of one hour.
    monkeypatch.setattr(point_ops, "POINTS_PER_TASK", 100)
    start = dt.datetime(2026, 3, 1)
    data = [("weather", "m", {"city_name": "A"}, {"a": float(n)}, start + dt.timedelta(seconds=n), start, 0, n) for n in range(3600)]
    merged = point_ops.compact_points(spark.createDataFrame(data, POINT_SCHEMA))
    sizes = [row["count"] for row in merged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3600 and max(sizes) < 360


def test_expire_points_on_table(spark, odd):
    cutoff = dt.datetime(2026, 3, 4)
    raw = brute.rows(odd, "points")
    want = sum(1 for r in raw if r["bucket"] != "weather" or brute.naive(r["time"]) >= cutoff)
    out = points.expire_points(spark, odd)
    assert out.count() == want
    first = out.first()
    assert [e["key"] for e in first["tags"]] == sorted(e["key"] for e in first["tags"])


def test_line_protocol_escapes_and_sorts(spark):
    t = dt.datetime(2024, 1, 1)
    # A tag value with the characters that need escaping, made up for the test.
    data = [("weather", "kafka consumer,x", {"host": "h", "city_name": "St. Pölten,a=b", "empty": ""},
             {"z": 1.0, "a b": 1e7}, t, t, 0, 0),
            ("weather", "m", {"host": "h"}, {}, t, t, 0, 1)]
    lines = point_ops.line_protocol(spark.createDataFrame(data, POINT_SCHEMA)).collect()
    assert len(lines) == 1
    head, fields, stamp = re.split(r"(?<!\\) ", lines[0]["line"])
    assert head == "kafka\\ consumer\\,x,city_name=St.\\ Pölten\\,a\\=b,host=h"
    assert [f.split("=")[0] for f in fields.split(",")] == ["a\\ b", "z"]
    assert float(fields.split(",")[0].split("=")[1]) == 1e7
    assert stamp == "1704067200000000000"


def test_line_protocol_one_line_per_point(spark, odd):
    raw = brute.rows(odd, "points")
    assert points.export_line_protocol(spark, odd).count() == sum(1 for r in raw if r["fields"])


def test_series_cardinality(spark, odd):
    series = collections.defaultdict(set)
    times = collections.defaultdict(set)
    n = collections.Counter()
    for r in brute.rows(odd, "points"):
        s = (r["measurement"], tagset(r["tags"]))
        series[r["bucket"]].add(s)
        times[r["bucket"]].add((s, brute.naive(r["time"])))
        n[r["bucket"]] += 1
    got = {r["bucket"]: (r["series"], r["points"], r["distinct_times"])
           for r in points.series_cardinality(spark, odd).collect()}
    assert got == {b: (len(series[b]), n[b], len(times[b])) for b in n}


def test_raw_feed_points(spark, odd):
    got = {(r["partition"], r["offset"]): r for r in points.store_raw_points(spark, odd).collect()}
    want = collections.Counter()
    for r in brute.rows(odd, "weather_messages"):
        if r["value"] is None or len(r["value"]) > 1_000_000:
            continue
        o = brute.obj(r["value"])
        numbers = {k: float(v) for k, v in (o or {}).items() if brute.kind(v) == "number"}
        if numbers:
            want[(r["partition"], r["offset"])] += 1
            row = got[(r["partition"], r["offset"])]
            assert dict(row["fields"]) == numbers
            last = brute.last_header(r["headers"])
            assert row["city_name"] == (brute.text(last) if last is not brute.MISSING else None)
            assert row["bucket"] == "weather" and row["host"] == "spark-feed"
    assert points.store_raw_points(spark, odd).count() == sum(want.values())


def test_count_feed_points(spark, odd):
    rows = points.store_count_points(spark, odd).collect()
    want = 0
    for r in brute.rows(odd, "count_messages"):
        o = brute.obj(r["value"]) if r["value"] is not None and len(r["value"]) <= 1_000_000 else None
        if o is not None and brute.kind(o.get("count", brute.MISSING)) == "number":
            want += 1
    assert len(rows) == want
    assert all(r["bucket"] == "weather-processed" and "count" in r["fields"] for r in rows)
    assert all(r["time"] is None or r["time"].second == 0 for r in rows)


def test_latest_window_counts(spark, odd):
    best = {}
    snaps = collections.Counter()
    for r in brute.rows(odd, "count_messages"):
        o = brute.obj(r["value"])
        if o is None:
            continue
        ts, n = o.get("timestamp"), brute.strict(o.get("count", brute.MISSING), "bigint")
        if not isinstance(ts, str) or n is None:
            continue
        end = brute.naive(dt.datetime.fromisoformat(ts.replace("Z", "+00:00")))
        last = brute.last_header(r["headers"])
        city = brute.text(last) if last is not brute.MISSING else None
        key = (city, end)
        snaps[key] += 1
        order = (brute.naive(r["timestamp"]), r["offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, n)
    got = {(r["city_name"], r["window_end"]): (r["count"], r["snapshots"])
           for r in points.latest_window_counts(spark, odd).collect()}
    assert got == {k: (best[k][1], snaps[k]) for k in best}


def test_reconcile_statuses_with_null_cities(spark):
    t1, t2, t3 = (dt.datetime(2026, 3, 1, 0, m) for m in (1, 2, 3))
    schema = "city_name string, window_end timestamp, count long"
    published = spark.createDataFrame([(None, t1, 2), ("A", t1, 1), ("A", t2, 5), ("B", t3, 1)], schema)
    recomputed = spark.createDataFrame([(None, t1, 2), ("A", t1, 2), ("C", t2, 1)], schema)
    got = {(r["city_name"], r["window_end"]): (r["published"], r["recomputed"], r["status"])
           for r in count_ops.reconcile(published, recomputed).collect()}
    assert got == {(None, t1): (2, 2, "match"), ("A", t1): (1, 2, "differs"), ("A", t2): (5, None, "orphan"),
                   ("B", t3): (1, None, "orphan"), ("C", t2): (None, 1, "unpublished")}


def test_backfill_equals_compacted_final_snapshot(spark, odd):
    rebuilt = points.backfill_count_points(spark, odd)
    snapshot = counting.count_city_minutes(spark, odd)
    feed = point_ops.count_points(
        counting.count_messages_of(snapshot).select(
            "key", F.col("value").cast("binary").alias("value"), "headers",
            F.lit("weather-processed").alias("topic"), F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp")),
        "spark-feed", 1_000_000)
    compacted = point_ops.compact_points(point_ops.as_point_rows(feed))
    via_store = compacted.select(
        "bucket", "measurement",
        F.get(F.filter("tags", lambda e: e["key"] == "city_name"), 0)["value"].alias("city_name"),
        "time", F.col("value").alias("count"))
    assert rebuilt.exceptAll(via_store).count() == 0 and via_store.exceptAll(rebuilt).count() == 0


def test_line_files_hold_at_most_a_thousand_lines(spark, medium, tmp_path):
    import glob
    import os
    out = str(tmp_path / "lines")
    points.write_line_files(points.export_line_protocol(spark, medium), out, lines_per_file=1000)
    files = glob.glob(f"{out}/bucket=*/*.txt")
    assert files and all(sum(1 for _ in open(f)) <= 1000 for f in files)
    assert {os.path.basename(os.path.dirname(f)) for f in files} == {"bucket=weather", "bucket=weather-processed"}
    assert sum(sum(1 for _ in open(f)) for f in files) == points.export_line_protocol(spark, medium).count()


def as_text(rows):
    """Rows with maps as a sorted list of text, to compare whole tables."""
    return sorted(str({name: sorted(value.items()) if isinstance(value, dict) else value
                       for name, value in row.asDict().items()}) for row in rows.select(*points.POINT_COLUMNS).collect())


def test_backfill_replaces_whole_windows_in_the_table(spark, odd, tmp_path):
    table = "backfilled_points"
    before = spark.read.parquet(f"{odd}/points.parquet")
    points.store_points(before, table, str(tmp_path / "points"))
    assert as_text(points.read_stored_points(spark, table)) == as_text(before)
    rebuilt = points.count_points_from_raw(spark, odd)
    points.replace_count_windows(spark, table, rebuilt)
    after = points.read_stored_points(spark, table)
    times = [row["time"] for row in rebuilt.select("time").distinct().collect()]
    in_window = (F.col("bucket") == "weather-processed") & F.coalesce(F.col("time").isin(times), F.lit(False))
    assert as_text(after.where(~in_window)) == as_text(before.where(~in_window))
    counted = after.where(in_window).select("bucket", "measurement", F.col("tags")["city_name"].alias("city_name"),
                                            "time", F.col("fields")["count"].alias("count"))
    assert sorted(map(str, counted.collect())) == sorted(map(str, rebuilt.collect()))


def test_expired_points_leave_the_table(spark, odd, tmp_path):
    table = "expired_points"
    before = spark.read.parquet(f"{odd}/points.parquet")
    points.store_points(before, table, str(tmp_path / "points"))
    counted = {str(path) for path in (tmp_path / "points").glob("bucket=weather-processed/*/*.parquet")}
    points.expire_stored_points(spark, table, points.POINTS_AS_OF)
    kept = before.where("bucket <> 'weather' OR time >= TIMESTAMP '2026-03-04 00:00:00'")
    assert 0 < kept.count() < before.count()
    assert as_text(points.read_stored_points(spark, table)) == as_text(kept)
    # The other bucket was not written again.
    assert counted == {str(path) for path in (tmp_path / "points").glob("bucket=weather-processed/*/*.parquet")} != set()


def test_late_points_change_only_their_own_dates(spark, odd, tmp_path):
    table, path = "late_hourly_points", tmp_path / "hourly"
    raw = spark.read.parquet(f"{odd}/points.parquet").where("bucket = 'weather'")
    late = (F.to_date("time") == "2026-03-04") & (F.xxhash64("offset") % 3 == 0)
    points.store_hourly_points(raw.where(~late), table, str(path))
    before = {str(file) for file in path.glob("date=*/*.parquet")}
    points.store_hourly_points(raw, table, written=raw.where(late))
    after = {str(file) for file in path.glob("date=*/*.parquet")}
    assert before - after and {file.split("date=")[1][:10] for file in before ^ after} == {"2026-03-04"}
    whole = points.downsample_points(spark, odd)
    assert sorted(map(str, spark.table(table).drop("date").collect())) == sorted(map(str, whole.collect()))


def test_numeric_members_keep_only_numbers(spark):
    from windsock.functions.json import numeric_members

    # A value made up for the test: a number, a numeric string, a null, a float, a boolean.
    df = spark.createDataFrame([('{"a":1,"b":"2","c":null,"e":1.25,"f":true}',), ("{oops",), ("[1]",)], "v string")
    got = [r[0] for r in df.select(numeric_members(F.col("v"))).collect()]
    assert got[0] == {"a": 1.0, "e": 1.25} and got[1] is None and got[2] is None
