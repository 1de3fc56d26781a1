"""Sums of product terms as whole arrays, compared with sums of single terms."""

import numpy as np
import pytest

from sparsemat.operators import products

KEY = ["_m"]


def test_groups_beyond_64_bits_are_multiplied_beside_the_others(spark):
    large = 2**62
    a = spark.createDataFrame([("x", 1, 1, 2, True), ("x", 1, 2, -2, True), ("x", 2, 9, 1, True), ("y", 1, 1, large, False)], "_m STRING, i BIGINT, k BIGINT, va BIGINT, _long_ok BOOLEAN")
    b = spark.createDataFrame([("x", 1, 5, 3), ("x", 2, 5, 3), ("y", 1, 1, large)], "_m STRING, k BIGINT, j BIGINT, vb BIGINT")
    found = products.matmul_element_by_element(a, b, KEY)
    assert sorted((r._m, r.i, r.j, int(r.v)) for r in found.collect()) == [("x", 1, 5, 0), ("y", 1, 1, large * large)]
    assert "MapInArrow" in found._jdf.queryExecution().toString()


def test_terms_are_aligned_as_arrays_where_they_fit(spark):
    """Inner indices ascend whatever the order of entries, and groups beyond 64 bits stand beside the others."""
    large = 2**62
    a = spark.createDataFrame([("x", 1, 9, 2, True), ("x", 1, 1, -2, True), ("x", 2, 9, 0, True), ("y", 1, 1, large, False)], "_m STRING, i BIGINT, k BIGINT, va BIGINT, _long_ok BOOLEAN")
    b = spark.createDataFrame([("x", 9, 5, 3), ("x", 1, 5, 4), ("x", 1, 6, 1), ("y", 1, 1, large)], "_m STRING, k BIGINT, j BIGINT, vb BIGINT")
    found = products.aligned_products(a, b, KEY)
    assert sorted((r._m, r.i, r.j, r.ks, [int(v) for v in r.products]) for r in found.collect()) == [
        ("x", 1, 5, [1, 9], [-8, 6]), ("x", 1, 6, [1], [-2]), ("x", 2, 5, [9], [0]), ("y", 1, 1, [1], [large * large])
    ]
    assert found.schema["products"].dataType.simpleString() == "array<decimal(38,0)>"
    assert "MapInArrow" in found._jdf.queryExecution().toString()
