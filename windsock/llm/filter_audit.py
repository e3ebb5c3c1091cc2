"""How five document filters act together, kept up to date while documents arrive.

Four filters look at a document alone; the fifth refuses copies of a text that a
document with a smaller id holds.  A stream keeps the smallest id per text as its
state.  When a smaller one arrives, the document that held the place is taken back
from the counters of its part and counted anew as a copy.  Each micro-batch stores
only the changes of these counters; their sums tell how many documents of a part
fail which filters, from which every order of applying them follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windsock.llm.joined_texts import joined_bytes, word_values
from windsock.session import run_dir
from windsock.sources.tables import read_table, stream_table
from windsock.streaming.common import read_batches, run_to_end, stream_id, with_trigger, write_batch

# Few words, few different words, many capitals, signs of markup, copies of earlier texts.
FILTERS = "ABCDE"
FEW_WORDS, REPEATED_WORDS, CAPITALS, MARKUP, COPY = (1 << place for place in range(5))
MIN_WORDS, MIN_DIFFERENT, MAX_CAPITALS = 200, 50, 2
ORDERS = ["".join(order) for order in permutations(FILTERS)]

CAPITAL, SIGN = np.zeros(256, bool), np.zeros(256, bool)
CAPITAL[65:91] = True
SIGN[list(b"#$%&*|")] = True

# Texts whose state is kept together, on average.
GROUP_TEXTS = 200

CLASS = ["part", "failed", "good", "toxic"]
CHANGES = "part string, failed int, good boolean, toxic boolean, documents long"
TEXTS = "text_key binary, part string, failed int, good boolean, toxic boolean, id long, first long, later long"


def failed_alone(texts: pa.Array) -> pa.Array:
    """The filters that each text fails by itself, as a sum of their bits."""
    found = [np.empty(0, "int32")]
    for content, lengths in joined_bytes(texts):
        words, counts = word_values(content, lengths)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        different = np.array([len(np.unique(words[end - count:end])) for end, count in zip(np.cumsum(counts), counts)], "int64")
        characters, capitals, signs = (np.bincount(owner[where], minlength=len(lengths)) for where in (
            (content & 0xC0) != 0x80, CAPITAL[content], SIGN[content]))
        found.append((FEW_WORDS * (counts < MIN_WORDS) + REPEATED_WORDS * (100 * different < MIN_DIFFERENT * counts)
                      + CAPITALS * (100 * capitals > MAX_CAPITALS * characters) + MARKUP * (signs > 0)).astype("int32"))
    return pa.array(np.concatenate(found))


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and class of documents in a batch, however many copies it holds.

    ``first`` counts the documents with the text's smallest id in the batch, ``later`` the others.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        least = table.group_by("text_key").aggregate([("id", "min")])
        table = table.join(least, "text_key").combine_chunks()
        first = np.equal(table["id"].to_numpy(), table["id_min"].to_numpy()).astype("int64")
        table = table.append_column("first", pa.array(first)).append_column("later", pa.array(1 - first))
        merged = table.group_by(["text_key", *CLASS]).aggregate([("id_min", "min"), ("first", "sum"), ("later", "sum")])
        merged = merged.select(["text_key", *CLASS, "id_min_min", "first_sum", "later_sum"])
        yield from merged.rename_columns(["text_key", *CLASS, "id", "first", "later"]).combine_chunks().to_batches()


def update_texts(group: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters when documents arrive for a group of texts.

    The state holds, for each text, the smallest id and how many documents of which class have it.
    """
    rows = pd.concat(arrived, ignore_index=True).drop(columns="group").assign(held=False)
    if state.exists:
        holders = pa.ipc.open_stream(state.get[0]).read_pandas().assign(later=0, held=True)
        rows = pd.concat([holders, rows], ignore_index=True)
    least = rows["id"] == rows.groupby("text_key")["id"].transform("min")
    new, copies = ~rows["held"], rows.assign(failed=rows["failed"] | COPY)
    changes = pd.concat([
        rows[new & least].assign(documents=rows["first"]),
        copies[new].assign(documents=rows["later"] + rows["first"].where(~least, 0)),
        # The documents that held the place turn out to be copies.
        rows[~new & ~least].assign(documents=-rows["first"]),
        copies[~new & ~least].assign(documents=rows["first"])])
    holders = rows[least].groupby(["text_key", *CLASS, "id"], as_index=False)["first"].sum()
    kept = pa.BufferOutputStream()
    table = pa.Table.from_pandas(holders, preserve_index=False)
    with pa.ipc.new_stream(kept, table.schema) as writer:
        writer.write_table(table)
    state.update((kept.getvalue().to_pybytes(),))
    totals = changes.groupby(CLASS, as_index=False)["documents"].sum()
    yield totals[totals["documents"] != 0]


def start_audit(docs: DataFrame, labels: DataFrame, counters: str, checkpoint: str, groups: int, id_column: str = "doc_id",
                text_column: str = "text", part_column: str = "source", trigger: dict | None = None) -> StreamingQuery:
    """Count a stream of documents by part and failed filters, as changes under ``counters``.

    ``labels`` (the id column, ``quality``, ``toxic``) is read with every micro-batch.
    The state of all texts is kept in ``groups`` groups; a checkpoint needs the same
    number for as long as it is used, about one for every ``GROUP_TEXTS`` texts expected.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    judged = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("text_key"), F.arrow_udf(failed_alone, "int")(text).alias("failed"))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    classed = judged.join(known, "id", "left").select(
        "text_key", "part", "failed", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")],
        F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1)).alias("id"))
    texts = classed.mapInArrow(merge_copies, TEXTS).withColumn("group", F.pmod(F.xxhash64("text_key"), F.lit(groups)))
    changes = texts.groupBy("group").applyInPandasWithState(
        update_texts, CHANGES, "holders binary", "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*CLASS).agg(F.sum("documents").alias("documents")), counters, stream_id(batch), batch_id)

    writer = changes.writeStream.foreachBatch(keep).outputMode("update").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def compare_orders(classes: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``classes`` has ``part, failed, good, toxic, documents``.  See :func:`report`.
    """
    order, letter = F.col("filter_order"), F.substring("filter_order", F.col("step"), F.lit(1))
    failing = [F.when(F.col("failed").bitwiseAND(1 << place) != 0, F.instr(order, name)) for place, name in enumerate(FILTERS)]
    bit = F.element_at(F.array(*[F.lit(1 << place) for place in range(len(FILTERS))]), F.instr(F.lit(FILTERS), letter))
    steps = (classes.select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order"))
             .select("*", F.coalesce(F.least(*failing), F.lit(len(FILTERS) + 1)).alias("removed_at"), F.bit_count("failed").alias("filters"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .select("*", bit.alias("bit"), (F.col("failed").bitwiseAND(bit) != 0).alias("fails")))
    removed = F.col("removed_at") == F.col("step")

    def total(where, number=F.col("documents")):
        return F.sum(F.when(where, number).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("removed_at") > F.col("step")).alias("kept"), total(removed).alias("removed"),
        total(F.col("fails") & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"), total(removed & F.col("toxic")).alias("toxic_lost"),
        # Of all orders, each failed filter comes first in an equal share.
        total(F.col("fails"), F.col("documents") * F.expr(f"{len(ORDERS)} div filters")).alias("shapley"))


def report(spark: SparkSession, counters: str) -> DataFrame:
    """One row per part, order of the filters and step, over all documents counted so far.

    ``kept`` after the step, ``removed`` by it, ``redundant``: failing its filter but
    gone before, ``unique_fails``: failing no other filter, ``good_lost`` and
    ``toxic_lost``: removed here with that label, ``shapley``: removed by its filter,
    summed over all orders.  Null parts and texts count as empty.  Documents of equal
    id are no copies of each other; null ids count as largest.  Without documents
    there are no rows.
    """
    changes = read_batches(spark, counters)
    return compare_orders(changes.groupBy(*CLASS).agg(F.sum("documents").alias("documents")))


def audit_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, read file by file as a stream that ends with them."""
    root = run_dir(spark, "filter_audit")
    groups = read_table(spark, folder, "documents").count() // GROUP_TEXTS + 1
    run_to_end(start_audit(stream_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                           f"{root}/counters", f"{root}/checkpoint", groups))
    return report(spark, f"{root}/counters")
