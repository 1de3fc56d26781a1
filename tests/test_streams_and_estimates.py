"""Streams fed in several batches with a restart, estimates against exact figures, and plan shape."""

import os

import pytest
from pyspark.sql import functions as F
from sparsemat.operators import stats
from sparsemat.plans import pair_jobs
from sparsemat.sources.tables import read_table


def _batches(spark, sf_small, n=3):
    """The line table split into ``n`` parts, with every tenth line delivered again in the last part."""
    lines = read_table(spark, sf_small, "entry_lines")
    parts = lines.randomSplit([1.0] * n, seed=5)
    copies = lines.where(F.col("line_no") % 10 == 0)
    parts[-1] = parts[-1].unionByName(copies)
    return parts


def test_approx_product_nnz_within_five_percent(spark, sf_small):
    est = {(r["left_id"], r["right_id"]): r["est_cells"] for r in pair_jobs.approx_product_nnz(spark, sf_small).collect()}
    exact = {
        (r["left_id"], r["right_id"]): r["n_structural"]
        for r in pair_jobs.product_row_set_counts(spark, sf_small).collect()
    }
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_approx_hot_indices_bracket_exact_shares(spark, sf_small):
    approx = {(r["left_id"], r["right_id"], r["k"]) for r in pair_jobs.approx_hot_inner_indices(spark, sf_small).collect()}
    terms = pair_jobs.request_fanout(spark, sf_small)
    pairs, a, b, _ = pair_jobs.pair_inputs(spark, sf_small)
    from sparsemat.operators.stats import inner_terms

    per_k = inner_terms(a, b, pair_jobs.PAIR).join(terms.select(*pair_jobs.PAIR, F.col("n_terms").alias("_t")), pair_jobs.PAIR)
    shares = {(r["left_id"], r["right_id"], r["k"]): r["n_terms"] / r["_t"] for r in per_k.collect()}
    for key, share in shares.items():
        if share >= 0.01:
            assert key in approx
        if share < 0.005:
            assert key not in approx


@pytest.mark.parametrize(
    "name",
    ["matmul_element_by_element", "matmul_element_by_row", "matmul_blocked", "matmul_chunked", "matmul_row_by_column"],
)
def test_product_plans_have_no_python_and_no_cross_join(spark, sf_small, name):
    plan = getattr(pair_jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def _shuffled_between(df, last, first):
    """Whether rows are shuffled between the two steps named, ``last`` being the later one."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan[plan.index(last) : plan.index(first)]


def test_unions_of_sketches_are_not_shuffled(spark):
    """Repeated coordinates count once, and a matrix cut into several tasks gives the same estimate."""
    a = spark.createDataFrame([("x", i, k) for i in range(1, 21) for k in (1, 2, 2)], "m STRING, i BIGINT, k BIGINT")
    b = spark.createDataFrame([("x", k, j) for k in (1, 2) for j in range(k, k + 9)] * 2, "m STRING, k BIGINT, j BIGINT")
    pairs = spark.createDataFrame([("x",), ("none",)], "m STRING")
    found = stats.approx_product_nnz(pairs, a, b, ["m"], entries_per_task=7)
    assert {r.m: round(r.est_cells) for r in found.collect()} == {"x": 200, "none": 0}
    assert not _shuffled_between(found, "[hll_union_agg", "[partial_hll_union_agg")


def test_short_rows_and_columns_take_small_sketches(spark):
    a = spark.createDataFrame([("x", i, k) for k in (1, 2) for i in range(k * 30)] * 2, "m STRING, i BIGINT, k BIGINT")
    b = spark.createDataFrame([("x", k, j) for k in (1, 2) for j in range(10)], "m STRING, k BIGINT, j BIGINT")
    found = stats.approx_hot_inner_indices(a, b, ["m"])
    assert {r.k: round(r.share, 2) for r in found.collect()} == {1: 0.33, 2: 0.67}
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()
