"""Catalog tables of which whole partitions are replaced or dropped.

Partitions are replaced by Spark's dynamic partition overwrite, a setting that each
table carries from its start.  New files are written aside first, so a table can
be rewritten from its own contents.  Dropping a partition deletes its files in a
managed table; a table with a path of its own keeps them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.session import run_dir


def new_table(spark: SparkSession, job: str) -> tuple[str, str]:
    """An unused table name for one run of ``job``, and its path in the shared folder."""
    path = run_dir(spark, job)
    return f"{job}_{path.rsplit('/', 1)[1]}", f"{path}/table"


def replace_partitions(rows: DataFrame, table: str, partition_by: tuple[str, ...], path: str | None = None) -> None:
    """Make ``rows`` the whole contents of their partitions; the table's others stay as they are.

    A table that is not there yet is made, at ``path`` if given.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        rows.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    else:
        options = {"partitionOverwriteMode": "dynamic"} | ({"path": path} if path else {})
        rows.write.partitionBy(*partition_by).options(**options).saveAsTable(table)


def in_partitions(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows that lie in one of the ``listed`` partitions; null values are equal."""
    other = listed.select(*[F.col(name).alias(f"_{name}") for name in listed.columns])
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in listed.columns]
    return rows.join(other, reduce(Column.__and__, same), "left_semi")


def _spec(partition: dict) -> str:
    """A partition as SQL names it."""
    def literal(value) -> str:
        return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return "PARTITION (" + ", ".join(f"`{name}` = {literal(value)}" for name, value in partition.items()) + ")"


def keep_rows(spark: SparkSession, table: str, partition_by: tuple[str, ...], kept: Column) -> None:
    """Remove the rows for which ``kept`` is false or null.

    Only partitions that hold such rows are written again; those left empty are dropped.
    """
    stored, kept = spark.table(table), F.coalesce(kept, F.lit(False))
    # One row per partition that loses rows.
    touched = (stored.groupBy(*partition_by).agg(F.count_if(kept).alias("left"), F.count("*").alias("rows"))
               .where("left < rows").collect())
    partitions = [({name: row[name] for name in partition_by}, row["left"]) for row in touched]
    smaller = [tuple(partition.values()) for partition, left in partitions if left]
    if smaller:
        listed = spark.createDataFrame(smaller, stored.select(*partition_by).schema)
        replace_partitions(in_partitions(stored, listed).where(kept), table, partition_by)
    emptied = [_spec(partition) for partition, left in partitions if not left]
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(emptied)}")
