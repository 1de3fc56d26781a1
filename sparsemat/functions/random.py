"""Reproducible random cell values.

A generated cell's value depends only on the seed and its coordinates, never
on partitioning, so the same request yields the same matrix however the work
is split: ``v = h mod 102`` where ``h`` is the unsigned integer of the first
8 hex digits of ``md5('<seed>:<i>:<j>')``. Values lie in 0..101 and zero
cells are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are drawn from 0..101 (modulus 102).
VALUE_MODULUS = 102


def seeded_value(seed: Column, i: Column, j: Column) -> Column:
    digest = F.md5(F.concat_ws(":", seed.cast("string"), i.cast("string"), j.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(VALUE_MODULUS))
