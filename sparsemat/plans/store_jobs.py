"""Jobs over the typed store (``cells`` + ``matrices``): cleaning, canonical forms, reshaping and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsemat.functions.names import result_name
from sparsemat.operators import cells as cell_ops
from sparsemat.operators import vectors
from sparsemat.operators.joins import balanced_join, lookup_join
from sparsemat.sources.store import operand_entries, present_entries, quarantined_cells, valid_cells
from sparsemat.sources.tables import read_table
from sparsemat.types import DEC


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cells"), read_table(spark, data_dir, "matrices")


def store_valid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_cells(*_store(spark, data_dir))


def store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return present_entries(store_valid_cells(spark, data_dir))


def quarantine_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell row that cannot belong to a matrix, with the reason (unknown matrix, null value, out of shape)."""
    return quarantined_cells(*_store(spark, data_dir))


def sum_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical store: one entry per matrix and coordinate, repeats added, zeros kept."""
    return store_entries(spark, data_dir)


def drop_stored_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cells without stored zeros; repeats stay as they are."""
    return cell_ops.drop_zeros(store_valid_cells(spark, data_dir))


def transpose_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid cell with row and column swapped."""
    return cell_ops.transpose(store_valid_cells(spark, data_dir))


def format_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid cell as its ``i<TAB>j<TAB>v`` text line."""
    return cell_ops.format_lines(store_valid_cells(spark, data_dir))


def sort_cells_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid cells in global row-major order on integer coordinates."""
    return cell_ops.sort_numeric(store_valid_cells(spark, data_dir))


def sort_cells_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid cells ordered with coordinates compared as text."""
    return cell_ops.sort_lexical(store_valid_cells(spark, data_dir))


def head_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten entries of every matrix in row-major order."""
    return cell_ops.head_cells(store_valid_cells(spark, data_dir), 10)


def row_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty row as a sparse map from column to value."""
    return vectors.row_vectors(store_entries(spark, data_dir))


def col_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty column as a sparse map from row to value."""
    return vectors.col_vectors(store_entries(spark, data_dir))


def row_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cut into blocks of two columns, zeros and empty blocks dropped."""
    return vectors.row_blocks(store_entries(spark, data_dir), 2)


def col_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns cut into blocks of two rows, zeros and empty blocks dropped."""
    return vectors.col_blocks(store_entries(spark, data_dir), 2)


def matrix_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered matrix: valid and invalid rows, present entries, repeats, zeros, total, empty rows/cols.

    Every figure is an algebraic aggregate (counts and sums), so partial
    aggregation keeps a matrix holding most of the cells from landing in
    one task.
    """
    cells, matrices = _store(spark, data_dir)
    reg = matrices.select("matrix_id", "n_rows", "n_cols")
    tagged = lookup_join(cells.select("matrix_id", "i", "j", "v"), reg, "matrix_id")
    ok = F.col("v").isNotNull() & F.col("i").between(1, F.col("n_rows")) & F.col("j").between(1, F.col("n_cols"))
    counts = tagged.groupBy("matrix_id").agg(
        F.count(F.when(ok, 1)).alias("n_valid"),
        F.count(F.when(~ok, 1)).alias("n_invalid"),
        F.sum(F.when(ok, F.col("v").cast(DEC))).alias("value_sum"),
    )
    entries = operand_entries(tagged.where(ok))
    per_entry = entries.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("n_present"), F.count(F.when(F.col("v") == 0, 1)).alias("n_zero")
    )
    used_rows = entries.select("matrix_id", "i").distinct().groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_ur"))
    used_cols = entries.select("matrix_id", "j").distinct().groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_uc"))
    zero = F.lit(0).cast("bigint")
    out = (
        reg.join(counts, "matrix_id", "left")
        .join(per_entry, "matrix_id", "left")
        .join(used_rows, "matrix_id", "left")
        .join(used_cols, "matrix_id", "left")
    )
    return out.select(
        "matrix_id",
        F.coalesce("n_valid", zero).alias("n_valid"),
        F.coalesce("n_invalid", zero).alias("n_invalid"),
        F.coalesce("n_present", zero).alias("n_present"),
        (F.coalesce("n_valid", zero) - F.coalesce("n_present", zero)).alias("n_repeated"),
        F.coalesce("n_zero", zero).alias("n_zero"),
        F.coalesce("value_sum", F.lit(0).cast(DEC)).alias("value_sum"),
        (F.col("n_rows") - F.coalesce("_ur", zero)).alias("empty_rows"),
        (F.col("n_cols") - F.coalesce("_uc", zero)).alias("empty_cols"),
    )


def latest_matrix_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (name, side): the newest registration (ties to the larger id) and how many there are."""
    matrices = read_table(spark, data_dir, "matrices")
    order = F.struct("created_at", "matrix_id")
    latest = F.max_by(F.struct("matrix_id", "n_rows", "n_cols", "created_at"), order)
    grouped = matrices.groupBy("name", "side").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_versions"))
    return grouped.select("name", "side", "l.matrix_id", "l.n_rows", "l.n_cols", "l.created_at", "n_versions")


def conformable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of registered matrices (itself included) with left columns = right rows.

    An equi-join on the inner dimension, split where one dimension is very common;
    matrices sharing one dimension meet only each other, never the whole registry.
    """
    matrices = read_table(spark, data_dir, "matrices")
    left = matrices.select(
        F.col("matrix_id").alias("left_id"), F.col("name").alias("ln"), "n_rows", F.col("n_cols").alias("inner")
    )
    right = matrices.select(
        F.col("matrix_id").alias("right_id"), F.col("name").alias("rn"), F.col("n_rows").alias("inner"), "n_cols"
    )
    return balanced_join(left, right, ["inner"]).select(
        "left_id",
        "right_id",
        "n_rows",
        "n_cols",
        result_name(F.col("ln"), F.col("rn"), F.col("n_rows"), F.col("n_cols")).alias("result_name"),
    )


