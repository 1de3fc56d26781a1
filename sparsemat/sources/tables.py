"""Reading the project's tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparsemat.session import fresh_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps read to the shared folder, and read it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_source_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table.

    The file stream source lists folders; a table stored as a single Parquet
    file is addressed through a one-file glob instead.
    """
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
