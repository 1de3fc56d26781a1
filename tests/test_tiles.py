"""Products of packed tiles against NumPy, with tiles small enough to cut small matrices many times."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparsemat.operators import products

KEYS = ["name", "m"]


def entries(spark, given):
    rows = [(f"n{m}", m, int(i) + 1, int(j) + 1, int(a[i, j]), m != 4) for m, a in given.items() for i, j in np.argwhere(a)]
    return spark.createDataFrame(rows, "name string, m long, i long, j long, v long, _long_ok boolean")


def multiplied(spark, left, right, **kw) -> tuple[dict, dict]:
    """The cells found and those expected."""
    a, b = products.left_operand(entries(spark, left), KEYS), products.right_operand(entries(spark, right).drop("_long_ok"), KEYS)
    sizes = [side.groupBy(*KEYS, "k").agg(F.count(F.lit(1)).alias(n)) for side, n in ((a, "_nl"), (b, "_nr"))]
    rows = products.matmul_blocked(a, b, KEYS, key_counts=sizes[0].join(sizes[1], [*KEYS, "k"]), **kw).collect()
    found = {(r.m, r.i, r.j): int(r.v) for r in rows}
    assert len(found) == len(rows)
    true = {m: left[m].astype(object) @ right[m].astype(object) for m in left}
    return found, {(m, int(i) + 1, int(j) + 1): int(c[i, j]) for m, c in true.items() for i, j in np.argwhere(c != 0)}


def test_full_size_tiles_and_no_entries(spark):
    rng = np.random.default_rng(4)
    left, right = rng.integers(-9, 10, (600, 300)), rng.integers(-9, 10, (300, 520))
    found, expected = multiplied(spark, {1: left}, {1: right})
    assert found == expected
    assert multiplied(spark, {1: np.zeros((2, 2))}, {1: np.ones((2, 2))}) == ({}, {})
