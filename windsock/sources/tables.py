"""Stored tables, one Parquet file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Files that a stream takes from a stored table at a time.
FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own type."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of table ``name``: every Parquet file called ``name``.parquet
    under ``folder`` (and, for a folder-shaped table, every file inside it).

    The schema is taken from the stored table, so new files must match it.
    A batch takes at most ``max_files_per_trigger`` files, so that a backlog is
    worked off in steps.
    """
    schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        # A file source needs a folder: watch the parent, keep only this name.
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(folder.rstrip("/")))
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
