"""Topics as DataFrames in the Kafka source's envelope shape.

Two transports share one envelope schema: Kafka itself (needs the Spark
Kafka connector on the classpath) and Parquet folders partitioned by topic
and partition, which keep every column of the envelope including offsets.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def partition_set(partitions: Iterable[int] | None) -> tuple[int, ...]:
    """A partition list as a sorted tuple without repeats; empty means all."""
    return tuple(sorted(set(partitions or ())))


def assignment_name(partitions: Iterable[int] | None) -> str:
    """Name of the checkpoint for a partition list: equal sets share one name."""
    parts = partition_set(partitions)
    return "partitions-" + ("-".join(str(p) for p in parts) if parts else "all")


def only_partitions(messages: DataFrame, topic: str,
                    partitions: Iterable[int] | None) -> DataFrame:
    """Rows of ``topic`` restricted to a partition set (all when empty).

    On stored topics both predicates reach the Parquet scan.
    """
    rows = messages.where(F.col("topic") == topic)
    parts = partition_set(partitions)
    if parts:
        rows = rows.where(F.col("partition").isin(*parts))
    return rows


# ---------------------------------------------------------------- Kafka

def read_kafka(spark: SparkSession, servers: str, topic: str,
               partitions: Iterable[int] | None = None,
               starting_offsets: str = "latest", stream: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read ``topic`` from Kafka with headers, assigned partitions or all of them."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("includeHeaders", "true")
              .option("startingOffsets", starting_offsets))
    parts = partition_set(partitions)
    if parts:
        reader = reader.option("assign", json.dumps({topic: list(parts)}))
    else:
        reader = reader.option("subscribe", topic)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def kafka_writer_options(servers: str, topic: str) -> dict[str, str]:
    """Options for writing a (key, value, headers, partition) frame to Kafka."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Batch write of a (key, value, headers[, partition]) frame to Kafka."""
    (messages.write.format("kafka").options(**kafka_writer_options(servers, topic)).save())


# ---------------------------------------------------------------- Parquet transport

def with_offsets(messages: DataFrame, base: Column | int = 0) -> DataFrame:
    """Give each row of a batch a distinct offset ``base + i``, i from 0.

    Offsets are dense without a global sort: rows are numbered inside each
    Spark partition and shifted by the row counts of the partitions before
    it, a table with one row per partition that is small enough to broadcast.
    """
    base_col = base if isinstance(base, Column) else F.lit(base)
    tagged = (messages.withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(starts.select("_part", "_start", "_first")), "_part")
            .withColumn("offset", (base_col + F.col("_start") + F.col("_seq") - F.col("_first")).cast("long"))
            .drop("_part", "_seq", "_start", "_first"))


def envelope(messages: DataFrame, topic: str, timestamp: Column | None = None) -> DataFrame:
    """Complete a (key, value, headers, partition[, offset]) frame to the envelope."""
    cols = messages.columns
    return messages.select(
        (F.col("key") if "key" in cols else F.lit(None)).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(0)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else F.lit(None)).cast("long").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.col("headers").alias("headers"),
    )


