"""Jobs that write: reruns into the same folder, damaged files, restarts, and legal extreme values."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from sparsemat.operators import products, vectors
from sparsemat.operators.joins import balanced_join
from sparsemat.plans import pair_jobs
from sparsemat.sources import coo_files
from sparsemat.sources.store import operand_entries

LINES = "file_id BIGINT, line_no BIGINT, line STRING"
FILES = "file_id BIGINT, path STRING, n_bytes BIGINT, modified_at TIMESTAMP"
CELLS = "matrix_id BIGINT, i BIGINT, j BIGINT, v BIGINT"
MATRICES = "matrix_id BIGINT, name STRING, side STRING, n_rows BIGINT, n_cols BIGINT"
REQUESTS = "request_id BIGINT, left_id BIGINT, right_id BIGINT, engine STRING, algo INT, block_len INT, requested_at TIMESTAMP"
KEY = ["_m"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def operands(spark, a, b):
    left = spark.createDataFrame([(0, *x) for x in a], "_m INT, i BIGINT, k BIGINT, va BIGINT")
    return left, spark.createDataFrame([(0, *x) for x in b], "_m INT, k BIGINT, j BIGINT, vb BIGINT")


def test_smallest_long_and_far_indices(spark):
    matrices = spark.createDataFrame([(1, "a", "L", 1, 1), (2, "b", "R", 1, 1)], MATRICES)
    pairs = pair_jobs.requested_pairs(spark.createDataFrame([(1, 2)], "left_id BIGINT, right_id BIGINT"), matrices)
    entries = spark.createDataFrame([(1, 1, 1, -(2**63)), (2, 1, 1, 3)], CELLS)
    a, b = pair_jobs.tag_operands(pair_jobs.marked_long(pairs, entries), entries, pair_jobs.PAIR)
    assert products.matmul_element_by_element(a, b, pair_jobs.PAIR).first().v == -3 * 2**63
    a, b = operands(spark, [(1, 1, 2), (7, 2, 1)], [(1, 1, 3), (1, 3_000_000_000, 4)])
    found = products.matmul_row_by_column(a, b, KEY)
    assert rows(found.select("i", "j", "v")) == [(1, 1, 6), (1, 3_000_000_000, 8), (7, 1, 0), (7, 3_000_000_000, 0)]
    far = 2**60 + 3
    one = spark.createDataFrame([(1, 1, far, 5)], CELLS)
    assert vectors.row_blocks(one).first().blk == (far - 1) // 2


def test_hot_keys_are_split_on_both_sides(spark):
    left = spark.range(300).select(F.lit(1).alias("k"), F.col("id").alias("a")).unionByName(spark.sql("select 2 k, 1000L a"))
    right = spark.range(200).select(F.lit(1).alias("k"), F.col("id").alias("b")).unionByName(spark.sql("select 2 k, 1000L b"))
    joined = balanced_join(left, right, ["k"], rows_per_task=100)
    assert joined.count() == joined.distinct().count() == 300 * 200 + 1


def test_tagged_reading_checks_lines(spark, scratch):
    os.makedirs(f"{scratch}/L_matrix_a_2_2")
    with open(f"{scratch}/L_matrix_a_2_2/part-00000", "w") as file:
        file.write("1\t2\t3\n")
    assert rows(coo_files.read_tagged(spark, [f"{scratch}/L_matrix_a_2_2"])) == [("L", 1, 2, 3)]
    with open(f"{scratch}/L_matrix_a_2_2/part-00001", "w") as file:
        file.write("1\t9\t3\n")
    with pytest.raises(Exception, match="bad matrix line"):
        coo_files.read_tagged(spark, [f"{scratch}/L_matrix_a_2_2"]).collect()


def test_only_requested_matrices_are_aggregated(spark, sf_small, monkeypatch):
    add_up, summed = pair_jobs.operand_entries, []
    monkeypatch.setattr(pair_jobs, "operand_entries", lambda valid: summed.append(valid) or add_up(valid))
    pairs = pair_jobs.pair_inputs(spark, sf_small)[0]
    wanted = {matrix for pair in pairs.collect() for matrix in (pair.left_id, pair.right_id)}
    assert {row.matrix_id for row in summed[0].select("matrix_id").distinct().collect()} <= wanted


def test_negative_and_mixed_sums_are_exact(spark):
    values = [[-1], [-(2**63)], [2**63 - 1, 1], [-(2**63), -1], [2**40, -(2**41)], [-(2**32), 5], [0, 0]]
    cells = spark.createDataFrame([(k, 1, 1, v) for k, own in enumerate(values) for v in own], CELLS)
    assert {r.matrix_id: int(r.v) for r in operand_entries(cells).collect()} == dict(enumerate(map(sum, values)))
