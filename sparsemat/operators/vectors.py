"""Sparse vectors and blocks: rows, columns and fixed-length slices of them as maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsemat.operators.cells import transpose


def _as_map(index: str, value: str = "v"):
    return F.map_from_entries(F.collect_list(F.struct(index, value)))


def row_vectors(entries: DataFrame, keys: Sequence[str] = ("matrix_id",)) -> DataFrame:
    """One map ``j -> v`` per non-empty row. ``entries`` must hold one row per coordinate."""
    return entries.groupBy(*keys, "i").agg(_as_map("j").alias("vec"))


def col_vectors(entries: DataFrame, keys: Sequence[str] = ("matrix_id",)) -> DataFrame:
    """One map ``i -> v`` per non-empty column."""
    return row_vectors(transpose(entries), keys).withColumnRenamed("i", "j")


def row_blocks(entries: DataFrame, block_len: int = 2, keys: Sequence[str] = ("matrix_id",)) -> DataFrame:
    """Each row cut into runs of ``block_len`` columns numbered from 0; zeros and empty blocks dropped."""
    if block_len < 1:
        raise ValueError("block length must be at least 1")
    nonzero = entries.where(F.col("v") != 0)
    blk = F.call_function("div", F.col("j") - 1, F.lit(block_len).cast("bigint"))
    return nonzero.withColumn("blk", blk).groupBy(*keys, "i", "blk").agg(_as_map("j").alias("vec"))


def col_blocks(entries: DataFrame, block_len: int = 2, keys: Sequence[str] = ("matrix_id",)) -> DataFrame:
    """Each column cut into runs of ``block_len`` rows numbered from 0; zeros and empty blocks dropped."""
    return row_blocks(transpose(entries), block_len, keys).withColumnRenamed("i", "j")
