"""From raw documents to training shards, one filter after the other.

Each stage reads what the one before it wrote, so a lost run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windsock.llm.decontamination import drop_leaks
from windsock.llm.mixing import alternating_weights, draw_mix
from windsock.llm.near_duplicates import keep_one_of_each
from windsock.llm.quality_rules import keep_readable
from windsock.llm.sharding import shard_documents
from windsock.session import run_dir
from windsock.sources.tables import read_table


def readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_readable(docs)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions, half as much text again; documents may recur once."""
    return draw_mix(docs, alternating_weights, share=1.5)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard."""
    return shard_documents(docs)


STAGES = [
    ("quality_rules", readable),
    ("near_duplicates", distinct),
    ("decontamination", unseen),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored in the shared folder."""
    target = run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{target}/{name}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
