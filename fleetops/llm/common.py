"""Helpers shared by the corpus operators: tables, words and written intermediate results."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetops.session import run_dir
from fleetops.sources.tables import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table below ``base``, with the schema stored in its files."""
    return spark.read.parquet(table_path(base, name))


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, GAP))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files, so the work is done once and survives lost executors.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_read(uri: str):
    """A shared file for range reads, from inside a task."""
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def open_write(uri: str):
    """A new shared file for writing from inside a task; its folder is created if needed.

    A retried task must take a new name, and only names that tasks return count as written.
    """
    fs, path = pafs.FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a short written table of work items out to a task each."""
    return df.repartition(max(1, df.count()))
