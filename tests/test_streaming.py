import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from windsock.plans import  messages
from windsock.schema import ENVELOPE_SCHEMA
from windsock.streaming import decode
from windsock.streaming.common import read_batches, run_to_end, write_batch

T0 = dt.datetime(2024, 1, 1)


def bag(df):
    """The rows of a frame as a multiset, compared on the driver."""
    import collections
    cols = sorted(df.columns)
    return collections.Counter(tuple(_hashable(r[c]) for c in cols) for r in df.collect())


def _hashable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _hashable(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_hashable(x) for x in v)
    return v


def at(minutes, seconds=0.0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


# Messages made up for the test: V is Vienna, G is Graz.
STEPS = [
    [("Vienna", at(0)), ("Vienna", at(0, 59.999)), ("Vienna", at(1)), ("Graz", at(0, 30))],
    [("Vienna", at(10))],
    [("Vienna", at(0, 45))],
]


def write_step(spark, folder, step, rows, start):
    data = [(c.encode(), json.dumps({"city_name": c}).encode(), "weather", 3, start + i, ts, 0,
             [("city_name", c.encode())]) for i, (c, ts) in enumerate(rows)]
    spark.createDataFrame(data, ENVELOPE_SCHEMA).write.parquet(f"{folder}/step={step}")


def split_table(spark, folder, table, target, parts):
    rows = pq.read_table(f"{folder}/{table}.parquet")
    n = rows.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(rows.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{target}/part-{i}.parquet")


@pytest.fixture
def pieces(spark, odd, tmp_path):
    def make(table, parts=3):
        import os
        folder = tmp_path / f"pieces-{table}"
        os.makedirs(folder)
        split_table(spark, odd, table, str(folder), parts)
        return [str(p) for p in sorted(folder.iterdir())]
    return make


def grow(tmp_path, name, files):
    """Copy the pieces one at a time into a watched folder, yielding after each."""
    import shutil
    live = tmp_path / name
    live.mkdir()
    for f in files:
        shutil.copy(f, live)
        yield str(live)


def test_decode_stream_restarts_neither_lose_nor_repeat(spark, odd, pieces, tmp_path):
    schema = spark.read.parquet(f"{odd}/weather_messages.parquet").schema
    table, ckpt = str(tmp_path / "obs"), str(tmp_path / "ckpt")
    for live in grow(tmp_path, "live", pieces("weather_messages")):
        run_to_end(decode.start_decode(spark.readStream.schema(schema).parquet(live), table, ckpt))
    got = decode.read_observation_table(spark, table)
    want = messages.decode_observations(spark, odd)
    assert bag(got) == bag(want)


def test_replayed_batches_are_written_once(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    for writer in ("one", "one", "two"):
        write_batch(rows, out, writer, 7)
    assert read_batches(spark, out, "one").count() == 2
    assert read_batches(spark, out).count() == 4


def forget_commits(checkpoint):
    """Leave a checkpoint as a crash between a batch's write and its commit entry does."""
    entries = [p for p in checkpoint.rglob("*") if p.parent.name == "commits"]
    assert entries
    for entry in entries:
        entry.unlink()


def test_unfinished_and_second_attempts_are_not_read(spark, tmp_path):
    out = tmp_path / "out"
    write_batch(spark.range(3), str(out), "one", 0)
    for attempt in ("broken", "late"):
        spark.range(5).write.parquet(f"{out}/writer=one/batch=0/attempt={attempt}")
    (out / "writer=one" / "batch=0" / "attempt=broken" / "_SUCCESS").unlink()
    assert read_batches(spark, str(out)).count() == 3


def test_streams_read_whole_batches_once(spark, tmp_path):
    from windsock.streaming.common import stream_batches

    out = str(tmp_path / "out")
    broken = spark.range(20, numPartitions=4).select(F.when(F.col("id") < 15, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_batch(broken, out, "one", 0)
    for _ in range(2):
        write_batch(spark.range(3), out, "one", 0)
    seen = stream_batches(spark, out, "id long").writeStream.format("memory").queryName("whole_batches").trigger(availableNow=True).start()
    run_to_end(seen)
    assert sorted(row["id"] for row in spark.table("whole_batches").collect()) == [0, 1, 2]


def test_new_checkpoint_adds_to_an_old_observation_table(spark, small, tmp_path):
    from windsock.sources.tables import stream_table

    table = str(tmp_path / "observations")
    for checkpoint in ("one", "two"):
        run_to_end(decode.start_decode(stream_table(spark, small, "weather_messages"), table, str(tmp_path / checkpoint)))
    assert decode.read_observation_table(spark, table).count() == 2 * messages.decode_observations(spark, small).count()
