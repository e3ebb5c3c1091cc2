"""Helpers shared by the streaming jobs: triggers and batches that are kept once.

A stored stream output holds ``writer=<stream>/batch=<id>/attempt=<uuid>``
folders.  The writer is the id that Spark keeps in a stream's checkpoint, so
streams with other checkpoints write beside each other, and a restart goes on
where it stopped.  An attempt appears under its name once it is whole, and only
if no other attempt of its batch did, so that other streams can read the output.
"""

from __future__ import annotations

import threading
import uuid
from itertools import count

from py4j.protocol import Py4JJavaError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from windsock.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from windsock.sources.tables import FILES_PER_BATCH, file_system


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments; the default drains what is
    available and stops, which suits scheduled runs."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stream_id(batch: DataFrame) -> str:
    """Id of the stream that a ``foreachBatch`` batch belongs to; its checkpoint keeps it."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("not inside a micro-batch of a stream")
    return found


def committed_attempts(spark: SparkSession, path: str, writer: str = "*", batch_id: int | str = "*") -> list[str]:
    """Folder of the first finished attempt of each batch, in the order they finished."""
    fs, marks = file_system(spark, f"{path}/writer={writer}/batch={batch_id}/attempt=*/_SUCCESS")
    finished = sorted((mark.getModificationTime(), mark.getPath().getParent().toString())
                      for mark in fs.globStatus(marks) or [])
    first: dict[str, str] = {}
    for _, attempt in finished:
        first.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return list(first.values())


def newest_writer(spark: SparkSession, path: str) -> str:
    """The stream that finished the latest batch under ``path``."""
    attempts = committed_attempts(spark, path)
    if not attempts:
        raise RuntimeError(f"no batches under {path}")
    return attempts[-1].rsplit("/writer=", 1)[1].split("/")[0]


def read_batches(spark: SparkSession, path: str, writer: str = "*") -> DataFrame:
    """The finished batches under ``path`` as one frame with a ``batch`` column."""
    attempts = committed_attempts(spark, path, writer)
    return spark.read.option("basePath", path).parquet(*attempts).drop("writer", "attempt")


def read_batch(spark: SparkSession, path: str, writer: str, batch_id: int) -> DataFrame:
    """The rows one batch wrote."""
    attempts = committed_attempts(spark, path, writer, batch_id)
    return spark.read.option("basePath", path).parquet(*attempts).drop("writer", "batch", "attempt")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The messages that streams published to the stored topic at ``path``."""
    return read_batches(spark, path).select(*ENVELOPE_COLUMNS)


def stream_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The batches that other streams write under ``path``, now and later, as a stream; ``ddl`` names their columns."""
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return (spark.readStream.schema(f"{ddl}, writer string, batch long, attempt string")
            .option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path).drop("writer", "batch", "attempt"))


def stream_topic(spark: SparkSession, path: str) -> DataFrame:
    """The stored topic at ``path`` as a stream of messages."""
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ENVELOPE_SCHEMA)
    return stream_batches(spark, path, ddl).select(*ENVELOPE_COLUMNS)


def write_batch(rows: DataFrame, path: str, writer: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch of a stream at most once.

    Once an attempt has finished, a replay of the batch writes nothing.  The
    replay still computes its rows, because only then does a stateful query
    commit the batch's state.  Nothing is ever overwritten or removed.
    """
    if committed_attempts(rows.sparkSession, path, writer, batch_id):
        rows.write.format("noop").mode("overwrite").save()
        return
    attempt, batch = uuid.uuid4().hex, f"{path}/writer={writer}/batch={batch_id}"
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{batch}/_unfinished-{attempt}")
    fs, written = file_system(rows.sparkSession, f"{batch}/_unfinished-{attempt}")
    if not committed_attempts(rows.sparkSession, path, writer, batch_id):
        if not fs.rename(written, file_system(rows.sparkSession, f"{batch}/attempt={attempt}")[1]):
            raise RuntimeError(f"could not finish {batch}")


# Streams of one process claim their numbers one after the other.
CLAIMING = threading.Lock()

# A message's offset: 24 bits of batch id, 7 of writer number, 32 of row number.
WRITER_BITS, ROW_BITS = 7, 32


def first_offset(spark: SparkSession, path: str, writer: str, batch_id: int) -> int:
    """Where a batch's offsets start in the topic at ``path``.

    Offsets rise from batch to batch, and streams publishing to the same topic
    never share any: each claims a number there with its first batch.
    """
    return (batch_id << WRITER_BITS | writer_number(spark, path, writer)) << ROW_BITS


def writer_number(spark: SparkSession, path: str, writer: str) -> int:
    """The number that ``writer`` holds under ``path``; the next free one if it has none yet."""
    with CLAIMING:
        return _writer_number(spark, path, writer)


def _writer_number(spark: SparkSession, path: str, writer: str) -> int:
    for number in count():
        if number >> WRITER_BITS:
            raise RuntimeError(f"more than {number} streams publish to {path}")
        fs, claim = file_system(spark, f"{path}/_writers/{number}")
        if not fs.exists(claim):
            try:
                out = fs.create(claim, False)
            except Py4JJavaError:
                # Another process was faster, or the folder can't be written to.
                if not fs.exists(claim):
                    raise
                continue
            out.writeUTF(writer)
            out.close()
            return number
        if fs.getFileStatus(claim).getLen():
            held = fs.open(claim)
            holder = held.readUTF()
            held.close()
            if holder == writer:
                return number
