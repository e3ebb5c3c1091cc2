"""Topics stored as tables: retention, de-duplication, and rewrites of some partitions."""

from pyspark.sql import functions as F

from windsock.plans import messages
from windsock.sources.partitioned import keep_rows, replace_partitions


def as_text(rows):
    return sorted(map(str, rows.collect()))


def test_retention_rewrites_the_stored_topic(spark, odd, tmp_path):
    for name in ("weather_messages", "count_messages"):
        topic, table = spark.read.parquet(f"{odd}/{name}.parquet"), f"stored_{name}"
        messages.store_topic(topic, table, str(tmp_path / name))
        messages.expire_topic(spark, table, messages.TOPIC_AS_OF)
        after = messages.read_stored_topic(spark, table)
        assert after.columns == topic.columns
        assert as_text(after) == as_text(topic.where("timestamp >= TIMESTAMP '2026-03-10 00:00:00'"))
        messages.expire_topic(spark, table, "2027-01-01T00:00:00+00:00")
        assert messages.read_stored_topic(spark, table).count() == 0


def test_deduplicated_topic_keeps_every_column(spark, odd):
    topic = spark.read.parquet(f"{odd}/weather_messages.parquet")
    stored = messages.dedupe_replayed_messages(spark, odd)
    assert stored.columns == topic.columns
    assert as_text(stored) == as_text(topic.dropDuplicates(["topic", "partition", "offset"]))


def test_only_named_partitions_change(spark, tmp_path):
    table = "windsock_partitions"
    rows = spark.createDataFrame([(1, "007", 1), (2, None, 1), (3, "it's", 2), (4, "007", 2), (5, "7", 2)], "n int, part string, day int")
    replace_partitions(rows, table, ("part", "day"), str(tmp_path / "table"))
    replace_partitions(rows.where("n = 4").selectExpr("day", "n + 10 AS n", "part"), table, ("part", "day"))
    assert {tuple(row) for row in spark.table(table).collect()} == {(1, "007", 1), (2, None, 1), (3, "it's", 2), (14, "007", 2), (5, "7", 2)}
    # Partitions are rewritten from the table itself; those left empty disappear.
    replace_partitions(spark.createDataFrame([(6, "007", 1)], rows.schema).unionByName(spark.table(table).where("n = 1")), table, ("part", "day"))
    keep_rows(spark, table, ("part", "day"), F.col("n").isin(6, 14))
    assert {tuple(row) for row in spark.table(table).collect()} == {(6, "007", 1), (14, "007", 2)}
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2
    spark.sql(f"DROP TABLE {table}")


def test_an_empty_table_keeps_its_columns(spark, tmp_path):
    rows = spark.createDataFrame([], "n int, date date")
    replace_partitions(rows, "windsock_empty", ("date",), str(tmp_path / "empty"))
    assert spark.table("windsock_empty").dtypes == [("n", "int"), ("date", "date")]
    keep_rows(spark, "windsock_empty", ("date",), F.col("n") > 1)
    spark.sql("DROP TABLE windsock_empty")
