import collections
import datetime as dt
import unicodedata

import brute
from windsock.operators import audit
from windsock.plans import messages
from windsock.schema import ENVELOPE_SCHEMA


def distinct(raw):
    seen = {}
    for r in raw:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def test_delivery_report(spark, odd):
    want = collections.defaultdict(list)
    for r in brute.rows(odd, "weather_messages"):
        want[(r["topic"], r["partition"], brute.text(r["key"]))].append(r["offset"])
    got = {(r["topic"], r["partition"], r["request_key"]): (r["messages"], r["first_offset"], r["last_offset"])
           for r in messages.delivery_report(spark, odd).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def header_issues(r):
    headers = r["headers"]
    named = [h for h in (headers or []) if h["key"] == "city_name"]
    issues = []
    if not named:
        issues.append("missing")
    if len(named) >= 2:
        issues.append("repeated")
    if any(h["value"] is None or brute.text(h["value"]) is None for h in named):
        issues.append("not_utf8")
    last = named[-1]["value"] if named else None
    if r["key"] is not None and last is not None and bytes(r["key"]) != bytes(last):
        issues.append("differs_from_key")
    return issues


def test_header_audit(spark, odd):
    want = {(*k, i) for k, r in distinct(brute.rows(odd, "weather_messages")).items() for i in header_issues(r)}
    got = {(r["topic"], r["partition"], r["offset"], r["issue"]) for r in messages.header_audit(spark, odd).collect()}
    assert got == want
    assert messages.header_audit(spark, odd).count() == len(want)


def brute_late(raw):
    by_part = collections.defaultdict(list)
    for k, r in distinct(raw).items():
        by_part[(r["topic"], r["partition"])].append(r)
    late = {}
    for part, msgs in by_part.items():
        best = None
        for r in sorted(msgs, key=lambda m: m["offset"]):
            ts = brute.naive(r["timestamp"])
            if best is not None and ts < best:
                late[(*part, r["offset"])] = (best - ts).total_seconds()
            best = ts if best is None else max(best, ts)
    return late


def test_late_messages(spark, odd):
    want = brute_late(brute.rows(odd, "weather_messages"))
    got = {(r["topic"], r["partition"], r["offset"]): r["lateness_seconds"]
           for r in messages.late_messages(spark, odd).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_late_messages_across_blocks(spark):
    # Record times made up for the test: one late row right after a block boundary.
    base = dt.datetime(2026, 3, 1)
    data = [(None, None, "weather", 0, o, base + dt.timedelta(seconds=s), 0, None)
            for o, s in [(0, 10), (1, 20), (2, 30), (3, 5), (4, 40), (5, 35), (6, 50)]]
    df = spark.createDataFrame(data, ENVELOPE_SCHEMA)
    got = {r["offset"]: r["lateness_seconds"] for r in audit.late_messages(df, block=2).collect()}
    assert got == {3: 25.0, 5: 5.0}


def test_partition_skew(spark, odd):
    raw = brute.rows(odd, "weather_messages")
    per = collections.defaultdict(collections.Counter)
    for r in raw:
        per[(r["topic"], r["partition"])][bytes(r["key"]) if r["key"] is not None else None] += 1
    got = {(r["topic"], r["partition"]): r for r in messages.partition_skew(spark, odd).collect()}
    assert got.keys() == per.keys()
    for part, counts in per.items():
        keys = {k: n for k, n in counts.items() if k is not None}
        row = got[part]
        assert row["messages"] == sum(counts.values())
        assert row["distinct_keys"] == len(keys)
        top = min(keys, key=lambda k: (-keys[k], k)) if keys else None
        assert row["top_key"] == (top.decode("utf-8", "strict") if top is not None else None)
        assert row["top_key_messages"] == (keys[top] if top is not None else 0)
        assert abs(row["top_share"] - row["top_key_messages"] / row["messages"]) < 1e-12


def fold(name):
    return unicodedata.normalize("NFC", name).strip(" ").lower()


def test_key_city_mismatch(spark, odd):
    want = collections.Counter()
    for r in brute.rows(odd, "weather_messages"):
        if r["key"] is None:
            continue
        city = brute.city(r["value"])
        if city is None or city.encode() != bytes(r["key"]):
            want[(brute.text(r["key"]), city)] += 1
    got = {(r["request_key"], r["city_name"]): (r["messages"], r["cosmetic"])
           for r in messages.key_city_mismatch(spark, odd).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (key, city), (_, cosmetic) in got.items():
        assert cosmetic == (key is not None and city is not None and fold(key) == fold(city))


def test_repeated_polls(spark, odd):
    groups = collections.defaultdict(list)
    for k, r in distinct(brute.rows(odd, "weather_messages")).items():
        t = brute.decode(r["value"])["time_of_data_calculation_as_unix_timestamp_in_utc"]
        key = brute.text(r["key"])
        if key is not None and t is not None:
            groups[(key, t)].append(brute.naive(r["timestamp"]))
    want = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r["request_key"], r["measurement_time"]): (r["polls"], r["first_seen"], r["last_seen"])
           for r in messages.repeated_polls(spark, odd).collect()}
    assert got == want


def test_headers_to_tags(spark, odd):
    raw = brute.rows(odd, "weather_messages")
    got = sorted((r["partition"], r["offset"], r["city_name"] or "", r["host"])
                 for r in messages.headers_to_tags(spark, odd).collect())
    want = []
    for r in raw:
        last = brute.last_header(r["headers"])
        want.append((r["partition"], r["offset"], (brute.text(last) if last is not brute.MISSING else None) or "",
                     "spark-feed"))
    assert got == sorted(want)


def test_numeric_fields(spark, odd):
    want = collections.Counter()
    for r in brute.rows(odd, "weather_messages"):
        o = brute.obj(r["value"])
        for k, v in (o or {}).items():
            if brute.kind(v) == "number":
                want[(r["partition"], r["offset"], k, float(v))] += 1
    got = collections.Counter((r["partition"], r["offset"], r["field"], r["value"])
                              for r in messages.numeric_fields(spark, odd).collect())
    assert got == want


def test_oversize_and_dedupe_and_retention(spark, odd):
    raw = brute.rows(odd, "weather_messages")
    kept = messages.drop_oversize(spark, odd).collect()
    assert len(kept) == sum(1 for r in raw if r["value"] is None or len(r["value"]) <= 1_000_000)
    sizes = {r["value_bytes"] for r in kept}
    assert 1_000_000 in sizes and 1_000_001 not in sizes
    deduped = messages.dedupe_replayed_messages(spark, odd)
    assert deduped.count() == len(distinct(raw))
    assert deduped.dropDuplicates(["topic", "partition", "offset"]).count() == deduped.count()
    cutoff = dt.datetime(2026, 3, 10)
    assert messages.topic_retention(spark, odd).count() == sum(
        1 for r in raw if brute.naive(r["timestamp"]) >= cutoff)
    counted = brute.rows(odd, "count_messages")
    got = messages.count_topic_retention(spark, odd).collect()
    assert len(got) == sum(1 for r in counted if brute.naive(r["timestamp"]) >= cutoff)


def test_invalid_messages_match_brute_force(spark, odd):
    want = {}
    for k, r in distinct(brute.rows(odd, "weather_messages")).items():
        o = brute.obj(r["value"])
        size = len(r["value"]) if r["value"] is not None else None
        if o is None:
            want[k] = ("not_json", (), size)
            continue
        bad, _ = brute.check({name: o.get(name, brute.MISSING) for name in brute.NAMES})
        if bad:
            want[k] = ("invalid", tuple(bad), size)
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], tuple(r["bad_fields"]), r["value_bytes"])
           for r in messages.invalid_messages(spark, odd).collect()}
    assert got == want
