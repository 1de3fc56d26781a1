"""Jobs over every requested pair of matrices.

The pairs are the distinct ``(left_id, right_id)`` of ``multiply_requests``
whose matrices are registered and conform (left columns = right rows). Each
job tags the present entries of every left and right operand with their
pair and runs once for all pairs, keyed by ``(left_id, right_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sparsemat.operators import products, stats
from sparsemat.operators.joins import broadcastable, lookup_join
from sparsemat.sources.store import operand_entries, valid_cells
from sparsemat.sources.tables import read_table, stored

PAIR = ["left_id", "right_id"]


def requested_pairs(requests: DataFrame, matrices: DataFrame) -> DataFrame:
    """Distinct conformable ``(left_id, right_id)`` with both shapes."""
    left = matrices.select(
        F.col("matrix_id").alias("left_id"), F.col("n_rows").alias("left_rows"), F.col("n_cols").alias("inner")
    )
    right = matrices.select(
        F.col("matrix_id").alias("right_id"), F.col("n_rows").alias("_inner_r"), F.col("n_cols").alias("right_cols")
    )
    pairs = requests.select(*PAIR).distinct()
    return (
        pairs.join(left, "left_id")
        .join(right, "right_id")
        .where(F.col("inner") == F.col("_inner_r"))
        .select(*PAIR, "left_rows", "inner", "right_cols")
    )


def marked_long(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """Groups (``left_id``, ``right_id``, ``inner``) with ``_long_ok``, true where 64-bit sums are proven exact.

    The largest magnitudes of both operands times the inner dimension then stay
    below 2^62. Without 64-bit entries there is no such column.
    """
    if entries.schema["v"].dataType != LongType():
        return groups
    peaks = entries.groupBy("matrix_id").agg(F.max(F.abs(F.col("v").cast("double"))).alias("_peak"))
    for side in ("left", "right"):
        own = peaks.select(F.col("matrix_id").alias(f"{side}_id"), F.coalesce("_peak", F.lit(0)).alias(f"_{side}"))
        groups = groups.join(own, f"{side}_id", "left")
    zero = F.lit(0.0)
    ok = products.long_safe(F.coalesce("_left", zero), F.coalesce("_right", zero), F.col("inner"))
    return groups.withColumn(products.LONG_OK, ok).drop("_left", "_right")


def tag_operands(groups: DataFrame, entries: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Left operand ``keys + [i, k, va]``, with ``_long_ok`` if groups have it, and right operand ``keys + [k, j, vb]``.

    The list of groups (pairs or requests) is small and broadcast after its size
    is checked; a matrix used by several groups is copied once per group.
    """
    flag = [products.LONG_OK] if products.LONG_OK in groups.columns else []
    sides = [dict.fromkeys([*keys, "left_id", *flag]), dict.fromkeys([*keys, "right_id"])]
    bounded = broadcastable(groups.select(*dict.fromkeys([*keys, "left_id", "right_id"])))
    a, b = (
        lookup_join(entries.withColumnRenamed("matrix_id", side), groups.select(*own), side, small_is_bounded=bounded)
        for side, own in zip(("left_id", "right_id"), sides)
    )
    return products.left_operand(a, keys), products.right_operand(b, keys)


def pair_shapes(pairs: DataFrame) -> DataFrame:
    """Rows of the left and columns of the right operand per pair, which bound any inner index's work."""
    return pairs.select(*PAIR, F.col("left_rows").alias("n_rows"), F.col("right_cols").alias("n_cols"))


def inner_counts(groups: DataFrame, entries: DataFrame, keys: list[str]) -> DataFrame:
    """Entries per inner index of every group's operands: ``keys + [k, _nl, _nr]``.

    ``groups`` maps each group (pair or request) to its ``left_id`` and ``right_id``.
    """
    left_map = groups.select(*dict.fromkeys([*keys, "left_id"]))
    right_map = groups.select(*dict.fromkeys([*keys, "right_id"]))
    per_col = entries.groupBy("matrix_id", "j").agg(F.count(F.lit(1)).alias("_nl"))
    per_row = entries.groupBy("matrix_id", "i").agg(F.count(F.lit(1)).alias("_nr"))
    left = lookup_join(
        per_col.select(F.col("matrix_id").alias("left_id"), F.col("j").alias("k"), "_nl"),
        left_map,
        "left_id",
    )
    right = lookup_join(
        per_row.select(F.col("matrix_id").alias("right_id"), F.col("i").alias("k"), "_nr"),
        right_map,
        "right_id",
    )
    return left.join(right, keys + ["k"]).select(*keys, "k", "_nl", "_nr")


def cells_of(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """The cells of matrices that ``groups`` names as ``left_id`` or ``right_id``; the others are never shuffled."""
    ids = groups.select(F.explode(F.array("left_id", "right_id")).alias("matrix_id")).distinct()
    return lookup_join(cells, ids, "matrix_id", "left_semi")


def pair_inputs(
    spark: SparkSession, data_dir: str, multiplied: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame, dict]:
    """Requested pairs, their tagged operands, and, if they are to be ``multiplied``, the bounds that balance their joins.

    Pairs, entries and counts are stored once: every later step reads them instead of deriving them again.
    """
    matrices = read_table(spark, data_dir, "matrices")
    pairs = stored(requested_pairs(read_table(spark, data_dir, "multiply_requests"), matrices), "pairs")
    entries = operand_entries(valid_cells(cells_of(pairs, read_table(spark, data_dir, "cells")), matrices))
    if not multiplied:
        return pairs, *tag_operands(pairs, entries, PAIR), {}
    pairs = stored(marked_long(pairs, entries), "pairs")
    a, b = tag_operands(pairs, entries, PAIR)
    counts = stored(inner_counts(pairs, entries, PAIR), "inner-counts")
    return pairs, a, b, {"shapes": pair_shapes(pairs), "key_counts": counts}


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product term ``A(i,k)*B(k,j)`` of every requested pair, before summing."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.partial_products(a, b, PAIR, **bounds)


def scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row k of B scaled by each left entry A(i,k), as a sparse map."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.scaled_rows(a, b, PAIR, **bounds)


def row_col_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty left row beside each non-empty right column, both as sparse maps."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.row_col_pairs(a, b, PAIR, **bounds)


def aligned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the shared inner indices in order and the term of each."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.aligned_products(a, b, PAIR, **bounds)


def block_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of terms within blocks of two inner indices (non-zero entries only)."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.block_partials(a, b, PAIR, 2, **bounds)


def chunk_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, matched terms cut into chunks of two by position and summed."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.chunk_partials(a, b, PAIR, 2, **bounds)


def merge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product row as one sparse map, built by adding scaled rows."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.merge_rows(a, b, PAIR, **bounds)


def matmul_element_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested product by joining single entries on the inner index."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.matmul_element_by_element(a, b, PAIR, **bounds)


def matmul_row_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested product as one dot product per non-empty row and column."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.matmul_row_by_column(a, b, PAIR, **bounds)


def matmul_element_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested product by adding scaled rows of the right matrix."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.matmul_element_by_row(a, b, PAIR, **bounds)


def matmul_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested product by blocks of two inner indices, non-zero cells only."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.matmul_blocked(a, b, PAIR, 2, **bounds)


def matmul_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested product by aligned chunks of two matched terms."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return products.matmul_chunked(a, b, PAIR, 2, **bounds)


def request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: product terms, inner indices used and the busiest index's terms."""
    pairs, a, b, _ = pair_inputs(spark, data_dir, multiplied=False)
    return stats.fanout(pairs, a, b, PAIR)


def hot_inner_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: the five inner indices contributing most terms, with their share."""
    pairs, a, b, _ = pair_inputs(spark, data_dir, multiplied=False)
    return stats.hot_inner_indices(a, b, PAIR, 5)


def product_row_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: cells of the structural, all-pairs and non-zero row sets."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return stats.row_set_counts(pairs, a, b, PAIR, **bounds)


def product_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: non-zero cells, value total, min and max, for cheap comparison of results."""
    pairs, a, b, bounds = pair_inputs(spark, data_dir)
    return stats.product_summaries(pairs, a, b, PAIR, **bounds)


def pair_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requested pairs and the valid cells of their operands, repeated coordinates kept: enough for estimates."""
    cells, matrices, requests = (read_table(spark, data_dir, name) for name in ("cells", "matrices", "multiply_requests"))
    pairs = requested_pairs(requests, matrices)
    return pairs, *tag_operands(pairs, valid_cells(cells_of(pairs, cells), matrices), PAIR)


def approx_product_nnz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: estimated number of product cells, from HyperLogLog sketches."""
    pairs, a, b = pair_cells(spark, data_dir)
    return stats.approx_product_nnz(pairs, a, b, PAIR)


def approx_hot_inner_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: inner indices carrying about 1% or more of the terms, estimated from sketches."""
    _, a, b = pair_cells(spark, data_dir)
    return stats.approx_hot_inner_indices(a, b, PAIR)
