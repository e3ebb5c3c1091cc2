"""Continuous decoding of the raw topic into the flat observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windsock.functions.time import utc_date
from windsock.operators.decode import DECODED_COLUMNS, decode_observations
from windsock.streaming.common import read_batches, stream_id, with_trigger, write_batch


def start_decode(messages: DataFrame, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append decoded messages to a Parquet table partitioned by record date.

    A restart from the checkpoint neither loses nor repeats rows, and a new
    checkpoint adds to what the table holds.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, stream_id(batch), batch_id, partition_by=("date",))

    rows = decode_observations(messages).withColumn("date", utc_date("timestamp"))
    return with_trigger(rows.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint), trigger).start()


def read_observation_table(spark: SparkSession, table: str) -> DataFrame:
    """The observation table as written by :func:`start_decode`."""
    return read_batches(spark, table).select(*DECODED_COLUMNS)
