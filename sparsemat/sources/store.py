"""The typed store: ``matrices`` (registry of shapes) and ``cells`` (raw entries).

A cell row is *valid* when its matrix is registered, its value is not NULL
and its coordinates lie inside the registered shape. Repeated rows all count.
An entry ``(i, j)`` is *present* when a valid cell lies there; its value is
the sum of those cells (which may be 0). Absent entries are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsemat.operators.joins import lookup_join
from sparsemat.sources.tables import stored
from sparsemat.types import DEC

CELL_COLUMNS = ["matrix_id", "i", "j", "v"]


def shapes(matrices: DataFrame) -> DataFrame:
    """``(matrix_id, n_rows, n_cols)`` of every registered matrix."""
    return matrices.select("matrix_id", "n_rows", "n_cols")


def _inside(row: str = "i", col: str = "j") -> F.Column:
    return (
        F.col(row).between(F.lit(1), F.col("n_rows"))
        & F.col(col).between(F.lit(1), F.col("n_cols"))
    )


def valid_cells(cells: DataFrame, matrices: DataFrame) -> DataFrame:
    """Cells of registered matrices with a value, inside the shape; repeated rows kept."""
    joined = lookup_join(cells.select(*CELL_COLUMNS), shapes(matrices), "matrix_id")
    return joined.where(F.col("v").isNotNull() & _inside()).select(*CELL_COLUMNS)


def quarantined_cells(cells: DataFrame, matrices: DataFrame) -> DataFrame:
    """Every cell row that is not valid, with the first reason it fails.

    ``unknown_matrix`` (not registered), ``null_value``, ``out_of_shape``.
    Together with ``valid_cells`` this holds every cell row exactly once.
    """
    reg = shapes(matrices).withColumn("_known", F.lit(True))
    joined = lookup_join(cells.select(*CELL_COLUMNS), reg, "matrix_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_matrix"))
        .when(F.col("v").isNull(), F.lit("null_value"))
        .when(~_inside(), F.lit("out_of_shape"))
    )
    return joined.select(*CELL_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def present_entries(valid: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per present coordinate, repeated cells added up (zeros kept).

    The aggregation is hash-partitioned on the full coordinate, so a matrix
    holding a large share of all cells still spreads over many tasks, and the
    partial (map-side) sum shrinks repeated coordinates before the shuffle.
    """
    keys = keys or ["matrix_id"]
    return valid.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def operand_entries(valid: DataFrame, keys: Sequence[str] = ("matrix_id",)) -> DataFrame:
    """Present entries with exact values, added up once and stored for all steps of a product.

    Values are summed in two halves of 32 bits, which no sum can wrap. ``v`` is
    BIGINT, or DECIMAL(38,0) if any of them needs more than 64 bits.
    """
    half, mask = 1 << 32, (1 << 32) - 1
    sums = valid.groupBy(*keys, "i", "j").agg(
        F.sum(F.shiftright("v", 32)).alias("_high"), F.sum(F.col("v").bitwiseAND(F.lit(mask))).alias("_low")
    )
    high, low = F.col("_high") + F.shiftright("_low", 32), F.col("_low").bitwiseAND(F.lit(mask))
    fits = high.between(F.lit(-(half >> 1)), F.lit((half >> 1) - 1))
    long, wide = F.shiftleft(high, 32).bitwiseOR(low), high.cast(DEC) * F.lit(half) + low
    entries = sums.select(*keys, "i", "j", F.when(fits, long).alias("v"), F.when(~fits, wide).cast(DEC).alias("wide"))
    entries = stored(entries, "entries")
    if entries.where(F.col("wide").isNotNull()).isEmpty():
        return entries.drop("wide")
    return entries.select(*keys, "i", "j", F.coalesce(F.col("v").cast(DEC), "wide").alias("v"))
