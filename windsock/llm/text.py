"""Column expressions and row keys shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsock.session import shared_dir
from windsock.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The runs of characters that are not ASCII white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is named."""
    return F.transform(F.array(value), use)[0]


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the folder that all executors share."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
