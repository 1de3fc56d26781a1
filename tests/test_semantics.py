"""Behaviour of the operators on small matrices built here, checked against NumPy or by hand."""

import os
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparsemat.functions.names import parse_matrix_name
from sparsemat.functions.text import fenced, line_status, parsed_fields
from sparsemat.operators import products
from sparsemat.operators.joins import balanced_join
from sparsemat.sources import coo_files
from sparsemat.sources.store import present_entries

KEY = ["m"]


def coo(spark, dense, key=1):
    rows = [(key, i + 1, j + 1, int(v)) for i, r in enumerate(dense) for j, v in enumerate(r) if v != 0]
    return spark.createDataFrame(rows, "m BIGINT, i BIGINT, j BIGINT, v BIGINT")


def operands(spark, a, b):
    return products.left_operand(coo(spark, a), KEY), products.right_operand(coo(spark, b), KEY)


def cells_of(df):
    return sorted((r["i"], r["j"], int(r["v"])) for r in df.collect())


# A sparse pair where one cell cancels to zero and one pairs a row and column sharing no index.
A_ROWSET = [[1, 1, 0], [0, 0, 2]]
B_ROWSET = [[3, 1], [-3, 0], [0, 4]]


@pytest.mark.parametrize(
    "strategy,expected",
    [
        ("element_by_element", [(1, 1, 0), (1, 2, 1), (2, 2, 8)]),
        ("element_by_row", [(1, 1, 0), (1, 2, 1), (2, 2, 8)]),
        ("chunked", [(1, 1, 0), (1, 2, 1), (2, 2, 8)]),
        ("row_by_column", [(1, 1, 0), (1, 2, 1), (2, 1, 0), (2, 2, 8)]),
        ("blocked", [(1, 2, 1), (2, 2, 8)]),
    ],
)
def test_row_sets(spark, strategy, expected):
    a, b = operands(spark, A_ROWSET, B_ROWSET)
    assert cells_of(products.matmul(a, b, KEY, strategy)) == expected


@pytest.mark.parametrize("strategy", products.STRATEGIES)
def test_sparse_sample_with_gaps(spark, strategy):
    # A 2x3 by 3x4 pair with an empty first row and gaps in the right operand.
    a, b = operands(spark, [[0, 0, 0], [7, 9, 10]], [[2, 1, 10, 0], [0, 2, 4, 5], [4, 9, 5, 8]])
    got = cells_of(products.matmul(a, b, KEY, strategy))
    assert got == [(2, 1, 54), (2, 2, 115), (2, 3, 156), (2, 4, 125)]


def test_dense_square_sample(spark):
    a = [[90, 78, 36], [61, 66, 40], [54, 27, 22]]
    b = [[84, 72, 10], [7, 80, 86], [25, 47, 30]]
    la, rb = operands(spark, a, b)
    expected = np.array(a) @ np.array(b)
    got = cells_of(products.matmul_element_by_element(la, rb, KEY))
    assert got == [(i + 1, j + 1, int(expected[i, j])) for i in range(3) for j in range(3)]


def test_repeated_coordinates_add_up(spark):
    raw = spark.createDataFrame([(1, 1, 1, 2), (1, 1, 1, 2)], "m BIGINT, i BIGINT, j BIGINT, v BIGINT")
    a = products.left_operand(present_entries(raw, KEY), KEY)
    b = products.right_operand(coo(spark, [[5]]), KEY)
    assert cells_of(products.matmul_element_by_element(a, b, KEY)) == [(1, 1, 20)]


def test_empty_operand_gives_no_rows(spark):
    a = products.left_operand(coo(spark, [[0, 0]]), KEY)
    b = products.right_operand(coo(spark, [[1], [2]]), KEY)
    for strategy in products.STRATEGIES:
        assert products.matmul(a, b, KEY, strategy).count() == 0


def test_products_beyond_64_bits_are_exact(spark):
    a, b = operands(spark, [[2**32]], [[2**32]])
    (row,) = products.matmul_element_by_element(a, b, KEY).collect()
    assert row["v"] == Decimal(2**64)


def test_long_fast_path_and_decimal_path_agree(spark):
    # Group 1 is marked safe for 64-bit sums; group 2 holds values whose products exceed 64 bits.
    a = spark.createDataFrame(
        [(1, 1, 1, 3, True), (1, 1, 2, -4, True), (2, 1, 1, 2**32, False), (2, 1, 2, 2**32, False)],
        f"m BIGINT, i BIGINT, k BIGINT, va BIGINT, {products.LONG_OK} BOOLEAN",
    )
    b = spark.createDataFrame(
        [(1, 1, 1, 5), (1, 2, 1, 7), (2, 1, 1, 2**32), (2, 2, 1, 2**32)], "m BIGINT, k BIGINT, j BIGINT, vb BIGINT"
    )
    got = {(r["m"], r["i"], r["j"]): r["v"] for r in products.matmul_element_by_element(a, b, KEY).collect()}
    assert got == {(1, 1, 1): Decimal(-13), (2, 1, 1): Decimal(2 * 2**64)}
    partials = products.block_partials(a, b, KEY, 1).collect()
    assert sorted(int(r["v"]) for r in partials) == sorted([15, -28, 2**64, 2**64])


@pytest.mark.parametrize("length", [1, 2, 7, 64])
def test_block_and_chunk_length_do_not_change_the_product(spark, length):
    rng = np.random.default_rng(7)
    da = rng.integers(-3, 4, size=(9, 11)) * (rng.random((9, 11)) < 0.5)
    db = rng.integers(-3, 4, size=(11, 6)) * (rng.random((11, 6)) < 0.5)
    a, b = operands(spark, da, db)
    exact = da @ db
    blocked = cells_of(products.matmul_blocked(a, b, KEY, length))
    assert blocked == [(i + 1, j + 1, int(exact[i, j])) for i in range(9) for j in range(6) if exact[i, j] != 0]
    chunked = cells_of(products.matmul_chunked(a, b, KEY, length))
    structural = cells_of(products.matmul_element_by_element(a, b, KEY))
    assert chunked == structural


def test_long_rows_are_cut_and_hot_indices_are_split(spark, monkeypatch):
    # Inner index 2 is full on both sides and makes nearly all terms.
    da, db = np.eye(12, 5, dtype=int), np.eye(5, 40, dtype=int)
    da[:, 1], db[1] = 3, np.arange(1, 41)
    a, b = operands(spark, da, db)
    expected = cells_of(products.matmul_element_by_element(a, b, KEY))
    monkeypatch.setattr(products, "SEGMENT", 7)
    assert cells_of(products.matmul_element_by_row(a, b, KEY, rows_per_task=50)) == expected
    rows = products.scaled_rows(a, b, KEY, rows_per_task=50).where("i = 4 and k = 2").collect()
    assert [{j: int(v) for j, v in r["vec"].items()} for r in rows] == [{j: 3 * j for j in range(1, 41)}]


@pytest.mark.parametrize(
    "multiply",
    [
        products.matmul_element_by_element,
        products.block_partials,
        products.matmul_element_by_row,
        products.matmul_row_by_column,
        products.chunk_partials,
        products.matmul_chunked,
        products.aligned_products,
    ],
)
def test_terms_are_added_up_where_they_arise(spark, multiply):
    a, b = operands(spark, np.ones((6, 5), dtype=int), np.ones((5, 4), dtype=int))
    plan = multiply(a, b, KEY)._jdf.queryExecution().executedPlan().toString()
    after_meeting = plan[: plan.rindex("REPARTITION_BY_NUM")]
    assert after_meeting.count("Exchange") == 1


def test_zero_length_is_refused(spark):
    a, b = operands(spark, [[1]], [[1]])
    with pytest.raises(ValueError):
        products.matmul_blocked(a, b, KEY, 0)
    with pytest.raises(ValueError):
        products.matmul(a, b, KEY, "no_such_strategy")


def test_salted_join_matches_plain_join(spark):
    # Every key is forced over the per-task limit, so both sides go through the salted path.
    rng = np.random.default_rng(3)
    da = rng.integers(1, 5, size=(30, 4))
    db = rng.integers(1, 5, size=(4, 20))
    a, b = operands(spark, da, db)
    salted = balanced_join(a, b, KEY + ["k"], rows_per_task=1)
    plain = a.join(b, KEY + ["k"])
    assert salted.count() == plain.count() == 30 * 4 * 20
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())
    exact = da @ db
    got = cells_of(products.matmul_element_by_element(a, b, KEY, rows_per_task=1))
    assert got == [(i + 1, j + 1, int(exact[i, j])) for i in range(30) for j in range(20)]


def test_matrix_names(spark):
    names = ["R_matrix_my_x_3_3", "result_a_X_b_2_4", "L_matrix_a_0_3", "l_matrix_a_2_2", "L_matrix_2_2", "notes"]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r["p"] for r in df.select(parse_matrix_name(F.col("n")).alias("p")).collect()]
    assert tuple(got[0]) == ("operand", "R", "my_x", 3, 3)
    assert tuple(got[1]) == ("result", None, "a_X_b", 2, 4)
    assert got[2:] == [None, None, None, None]


def test_line_rules(spark):
    # Made-up lines covering each rule, including a carriage return, signs and full-width digits.
    lines = {
        "1\t2\t3": "valid",
        " +1\t-0 \t7\r": "shape",
        "1\t2\t-7\r": "valid",
        "1\t2\t2.5": "number",
        "１\t２\t３": "number",
        "1 2 3": "fields",
        "1\t2\t3\t4": "fields",
        "1\t2\t": "number",
        "1\t2\t99999999999999999999": "number",
        "0\t1\t1": "shape",
        "3\t1\t1": "shape",
        " \t ": "blank",
    }
    df = spark.createDataFrame([(k,) for k in lines], "line STRING")
    pi, pj, pv = parsed_fields(F.col("line"))
    parsed = fenced(df, i=pi, j=pj, v=pv)
    status = line_status(F.col("line"), F.lit(2), F.lit(2), F.col("i"), F.col("j"), F.col("v"))
    got = {r["line"]: r["s"] for r in parsed.select("line", status.alias("s")).collect()}
    assert got == lines


def test_text_files_round_trip_and_job(spark, scratch):
    a = [[1, 0, 2], [0, 3, 0]]
    b = [[1, 1], [0, 2], [4, 0]]
    pa = os.path.join(scratch, "L_matrix_a_2_3")
    pb = os.path.join(scratch, "R_matrix_b_3_2")
    coo_files.write_coo(coo(spark, a).select("i", "j", "v"), pa)
    coo_files.write_coo(coo(spark, b).select("i", "j", "v"), pb)
    assert sorted(coo_files.read_coo(spark, pa).collect()) == sorted(coo(spark, a).select("i", "j", "v").collect())
    out = coo_files.multiply_files(spark, pa, pb, os.path.join(scratch, "out"), "row_by_column")
    exact = np.array(a) @ np.array(b)
    assert cells_of(out) == [(i + 1, j + 1, int(exact[i, j])) for i in range(2) for j in range(2)]
    assert os.path.isdir(os.path.join(scratch, "out", "result_a_X_b_2_2"))
    tagged = coo_files.read_tagged(spark, [pa, pb])
    assert tagged.where("side = 'L'").count() == 3 and tagged.where("side = 'R'").count() == 4
    with pytest.raises(ValueError):
        coo_files.multiply_files(spark, pa, pa, os.path.join(scratch, "bad"))


def test_read_coo_rejects_bad_lines(spark, scratch):
    path = os.path.join(scratch, "L_matrix_bad_2_2.txt")
    with open(path, "w") as fh:
        fh.write("1\t1\t3\n\n2\t2\t2.5\n")
    with pytest.raises(Exception):
        coo_files.read_coo(spark, path).collect()
