"""Sizing a product before running it: term counts, hot inner indices, row-set sizes, estimates.

The number of terms of a product is ``sum over k of nnz(A[:,k]) * nnz(B[k,:])``;
a single inner index can dominate it, which is the skew a large multiply has
to plan for. Exact statistics need only per-index counts (one aggregation
per operand), never the product itself; the estimates avoid even the
coordinate de-duplication by using HyperLogLog sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsemat.operators.joins import CELL_PARTS
from sparsemat.operators.products import joined_by_cell, matmul_element_by_element
from sparsemat.types import DEC

# HyperLogLog sketch size (log2 of buckets); 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# Entries of the left matrix that one task joins with sketches.
ENTRIES_PER_TASK = 500_000


def inner_terms(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Terms per inner index: ``keys + [k, n_terms]`` for k present on both sides."""
    keys = list(keys)
    na = a.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("_na"))
    nb = b.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("_nb"))
    return na.join(nb, keys + ["k"]).select(*keys, "k", (F.col("_na") * F.col("_nb")).alias("n_terms"))


def fanout(pairs: DataFrame, a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair: total terms, inner indices with a term, and the largest single index's terms."""
    keys = list(keys)
    per_pair = inner_terms(a, b, keys).groupBy(*keys).agg(
        F.sum("n_terms").alias("n_terms"),
        F.count(F.lit(1)).alias("n_inner"),
        F.max("n_terms").alias("max_k_terms"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.select(*keys).join(per_pair, keys, "left").select(
        *keys,
        F.coalesce("n_terms", zero).alias("n_terms"),
        F.coalesce("n_inner", zero).alias("n_inner"),
        F.coalesce("max_k_terms", zero).alias("max_k_terms"),
    )


def hot_inner_indices(a: DataFrame, b: DataFrame, keys: Sequence[str], top: int = 5) -> DataFrame:
    """The ``top`` inner indices with most terms per pair (ties to the smaller k) and their share."""
    keys = list(keys)
    terms = inner_terms(a, b, keys)
    ranked = Window.partitionBy(*keys).orderBy(F.col("n_terms").desc(), F.col("k").asc())
    totals = terms.groupBy(*keys).agg(F.sum("n_terms").alias("_total"))
    top_rows = (
        terms.withColumn("rank", F.row_number().over(ranked).cast("bigint"))
        .where(F.col("rank") <= top)
    )
    return top_rows.join(totals, keys).select(
        *keys, "rank", "k", "n_terms", (F.col("n_terms") / F.col("_total")).cast("double").alias("share")
    )


def row_set_counts(pairs: DataFrame, a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Per pair: cells of the structural, all-pairs and non-zero row sets."""
    keys = list(keys)
    cells = matmul_element_by_element(a, b, keys, **kw)
    structural = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_structural"),
        F.count(F.when(F.col("v") != 0, 1)).alias("n_nonzero"),
    )
    rows = a.groupBy(*keys).agg(F.countDistinct("i").alias("_rows"))
    cols = b.groupBy(*keys).agg(F.countDistinct("j").alias("_cols"))
    zero = F.lit(0).cast("bigint")
    return (
        pairs.select(*keys)
        .join(structural, keys, "left")
        .join(rows, keys, "left")
        .join(cols, keys, "left")
        .select(
            *keys,
            F.coalesce("n_structural", zero).alias("n_structural"),
            (F.coalesce("_rows", zero) * F.coalesce("_cols", zero)).alias("n_all_pairs"),
            F.coalesce("n_nonzero", zero).alias("n_nonzero"),
        )
    )


def product_summaries(pairs: DataFrame, a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Per pair: non-zero cells, value total (0 for an empty product), min and max over structural cells."""
    keys = list(keys)
    cells = matmul_element_by_element(a, b, keys, **kw)
    summary = cells.groupBy(*keys).agg(
        F.count(F.when(F.col("v") != 0, 1)).alias("n_nonzero"),
        F.sum("v").alias("v_sum"),
        F.min("v").alias("v_min"),
        F.max("v").alias("v_max"),
    )
    return pairs.select(*keys).join(summary, keys, "left").select(
        *keys,
        F.coalesce("n_nonzero", F.lit(0).cast("bigint")).alias("n_nonzero"),
        F.coalesce("v_sum", F.lit(0).cast(DEC)).alias("v_sum"),
        "v_min",
        "v_max",
    )


def approx_product_nnz(
    pairs: DataFrame, a: DataFrame, b: DataFrame, keys: Sequence[str], entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Estimated structural cells per pair, without forming the product.

    Each row ``k`` of B is summarised by a HyperLogLog sketch of its column
    indices; each row ``i`` of A unions the sketches of the rows it touches,
    which estimates how many distinct columns row ``i`` of the product
    reaches. The work is one join of A's entries with one sketch per inner
    index, so it grows with ``nnz(A)``, not with the number of terms. All sketches
    of a row are united in one task, so no union is shuffled. Repeated coordinates change nothing.
    """
    keys = list(keys)
    sketches = b.groupBy(*keys, "k").agg(F.hll_sketch_agg("j", HLL_LG_K).alias("_sk"))
    counts = a.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("_nl")).withColumn("_nr", F.lit(1))
    # A sketch stands for all columns of its row.
    whole = sketches.withColumn("j", F.lit(1).cast("bigint"))
    touched = joined_by_cell(
        a.select(*keys, "i", "k"), whole, keys, key_counts=counts, rows_per_task=entries_per_task, whole_rows=True
    )
    per_row = touched.groupBy(*keys, *CELL_PARTS, "i").agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("_n"))
    per_pair = per_row.groupBy(*keys).agg(F.sum("_n").cast("double").alias("est_cells"))
    return pairs.select(*keys).join(per_pair, keys, "left").select(
        *keys, F.coalesce("est_cells", F.lit(0.0)).alias("est_cells")
    )


def approx_hot_inner_indices(
    a_cells: DataFrame, b_cells: DataFrame, keys: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Inner indices whose estimated share of a pair's terms is at least ``min_share``.

    ``a_cells``/``b_cells`` are valid cells tagged with the pair (repeated
    coordinates allowed): distinct counts per index come from HyperLogLog,
    so repeated coordinates need no de-duplication shuffle. A sketch grows with
    what it counts, so many short columns and rows take little memory. The default
    threshold sits between the 1% that must be reported and the 0.5% that
    must not, leaving room for the sketch error.
    """
    keys = list(keys)
    na = a_cells.groupBy(*keys, "k").agg(F.hll_sketch_estimate(F.hll_sketch_agg("i", HLL_LG_K)).alias("_na"))
    nb = b_cells.groupBy(*keys, "k").agg(F.hll_sketch_estimate(F.hll_sketch_agg("j", HLL_LG_K)).alias("_nb"))
    terms = na.join(nb, keys + ["k"]).select(*keys, "k", (F.col("_na") * F.col("_nb")).alias("_t"))
    totals = terms.groupBy(*keys).agg(F.sum("_t").alias("_total"))
    share = (F.col("_t") / F.col("_total")).cast("double")
    return terms.join(totals, keys).select(*keys, "k", share.alias("share")).where(F.col("share") >= min_share)
