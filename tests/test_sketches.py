import collections

import brute
from windsock.plans import sketches


def test_distinct_cities_within_five_percent(spark, odd):
    exact = collections.defaultdict(set)
    for r in brute.rows(odd, "weather_messages"):
        c = brute.city(r["value"])
        if c is not None:
            exact[brute.naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)].add(c)
    got = {r["window_start"]: r["distinct_cities"] for r in sketches.approx_distinct_cities_per_hour(spark, odd).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - len(exact[h])) <= 0.05 * len(exact[h]) for h in exact)


def test_hot_keys_thresholds(spark, odd):
    raw = brute.rows(odd, "weather_messages")
    counts = collections.Counter(bytes(r["key"]) for r in raw if r["key"] is not None)
    total = len(raw)
    got = {r["request_key"]: r["share"] for r in sketches.approx_hot_keys(spark, odd).collect()}
    for key, n in counts.items():
        share = n / total
        name = key.decode()
        if share >= 0.02:
            assert abs(got[name] - share) <= 0.1 * share
        if share < 0.01:
            assert name not in got


def test_hot_keys_leave_out_nulls_and_stay_within_bounds(spark):
    from pyspark.sql import functions as F
    from windsock.operators.sketches import hot_keys

    # Of 100,000 rows 30% have no key, 20% share one, 3% another; all other keys occur once.
    n = F.col("id") % 100
    key = F.when(n < 30, None).when(n < 50, "busy").when(n < 53, "warm").otherwise(F.concat(F.lit("k"), F.col("id")))
    got = dict(hot_keys(spark.range(100_000).select(key.cast("binary").alias("key")), tracked=4096).collect())
    assert got.keys() == {"busy", "warm"}
    assert 0.2 <= got["busy"] <= 0.201 and 0.03 <= got["warm"] <= 0.031
    assert hot_keys(spark.range(0).select(F.lit(b"").alias("key"))).count() == 0


def test_size_quantiles_rank_bounds(spark, odd):
    sizes = collections.defaultdict(list)
    for r in brute.rows(odd, "weather_messages"):
        if r["value"] is not None:
            sizes[(r["topic"], r["partition"])].append(len(r["value"]))
    for row in sketches.approx_value_size_quantiles(spark, odd).collect():
        s = sorted(sizes[(row["topic"], row["partition"])])
        assert row["messages"] == len(s) and row["max_bytes"] == s[-1]
        for q, col in ((0.5, "p50_bytes"), (0.9, "p90_bytes"), (0.99, "p99_bytes")):
            v = row[col]
            assert v in s
            assert sum(x <= v for x in s) / len(s) >= q - 0.01
            assert sum(x < v for x in s) / len(s) <= q + 0.01
