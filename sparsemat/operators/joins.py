"""Joins that stay balanced when one key holds a large share of the rows.

Two situations recur:

* ``lookup_join`` attaches a small keyed table (the matrix registry, the file
  listing, the requested pairs) to a large one. The small side is broadcast
  only when Spark's size estimate of it is within ``MAX_BROADCAST_BYTES``;
  beyond that bound the join is a shuffle join, and adaptive execution splits
  a skewed partition.
* ``balanced_join`` is the many-to-many join of matrix products (left entries
  meet right entries on the inner index). The work of one key is the number
  of rows it produces, ``n_left * n_right``, so a key that fills most rows of
  the left operand must not land in one task. Keys whose output exceeds
  ``rows_per_task`` are split into a grid: both sides are cut into parts by a
  hash of the row, and each part is copied to every part of the other side.
  Parts are derived from row content, so a recomputed task sends every
  row to the same bucket again.
* ``cut_by_cell`` prepares such a join when its terms are then added up per
  output cell. All terms of a cell meet in one task, so only the operands
  travel and never the terms, of which there can be hundreds per entry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest size in memory, as rows times row width, of a side broadcast to every executor.
MAX_BROADCAST_BYTES = 256 << 20
# Times that stored (compressed) data may grow in memory.
EXPANSION = 16
# Output rows one join task should produce for a single key before the key is split.
ROWS_PER_TASK = 20_000_000
# Largest number of hot keys whose parts are broadcast; those of more keys are joined by shuffle.
MAX_HOT_KEYS = 1_000_000
# Output rows per partition targeted for a join whose fan-out is known.
ROWS_PER_PARTITION = 2_000_000
# Part of the output's rows and part of its columns that a task holds.
CELL_PARTS = ["_row_part", "_col_part"]


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a plan's output; an upper bound for scans, filters, projections and aggregates."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcastable(small: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``small`` is proven small enough to broadcast.

    Spark's estimate bounds scans, filters and aggregates well but multiplies
    sizes across joins, so a small table derived by joins can look huge; when
    the estimate is over the bound, the rows are counted and taken at the width of their columns.
    """
    if estimated_bytes(small) * EXPANSION <= max_broadcast_bytes:
        return True
    texts = [f.name for f in small.schema if f.dataType.simpleString() == "string"]
    width = 16 + 24 * len(small.columns)
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(width)).cast("bigint")
    return (small.agg(F.sum(size)).first()[0] or 0) <= max_broadcast_bytes


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    small_is_bounded: bool | None = None,
) -> DataFrame:
    """Join ``big`` to a small table, broadcasting it only when its size is proven within bounds.

    Beyond the bound the join is a shuffle join; adaptive execution may still
    switch to a broadcast once it has measured the real size, and splits a
    skewed partition of ``big``. ``small_is_bounded`` passes a decision
    already taken for the same table.
    """
    bounded = broadcastable(small) if small_is_bounded is None else small_is_bounded
    if bounded:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def _hot_keys(counts: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Keys whose output ``_nl * _nr`` exceeds ``rows_per_task``, with the parts to cut each side into.

    Both sides are cut, in proportion to their sizes, so that the rows copied
    grow with the square root of the number of tasks and not with the number itself.
    """
    nl, nr = F.col("_nl").cast("double"), F.col("_nr").cast("double")
    tasks = F.ceil(nl * nr / rows_per_task)
    left_parts = F.greatest(F.lit(1.0), F.least(nl, F.ceil(F.sqrt(tasks * nl / nr))))
    hot = counts.where(nl * nr > rows_per_task).select(*keys, tasks.alias("_tasks"), left_parts.alias("_left_parts"))
    return hot.select(
        *keys, F.col("_left_parts").cast("int"), F.ceil(F.col("_tasks") / F.col("_left_parts")).cast("int").alias("_right_parts")
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    work_bound: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Inner equi-join on ``keys`` that splits keys producing more than ``rows_per_task`` rows.

    ``work_bound`` optionally holds, for groups of keys (a prefix such as the
    pair), an upper bound ``_bound`` on the rows any single key of the group
    can produce, typically derived from declared shapes. Groups whose bound
    is within ``rows_per_task`` need no statistics; when no group can exceed
    it, the statistics job is skipped altogether.

    ``key_counts`` optionally supplies, per join key, upper bounds ``_nl`` and
    ``_nr`` on the rows each side holds for it (for example counts of raw
    cells before repeated coordinates are added up); they replace the two
    aggregations over ``left`` and ``right``, which are usually far costlier
    to recompute.

    ``rows_per_partition`` is lower where each joined row takes much work.
    """
    keys = list(keys)
    risky = None
    if work_bound is not None:
        group = [c for c in work_bound.columns if c != "_bound"]
        risky = work_bound.where(F.col("_bound") > F.lit(rows_per_task)).select(*group)
        n_risky = risky.count()
        if n_risky == 0:
            return left.join(right, keys)
        risky = F.broadcast(risky) if n_risky <= MAX_HOT_KEYS else None
    if key_counts is not None:
        counts = key_counts.select(*keys, "_nl", "_nr")
    else:
        lrows, rrows = left, right
        if risky is not None:
            lrows, rrows = left.join(risky, group, "left_semi"), right.join(risky, group, "left_semi")
        nl = lrows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
        nr = rrows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
        counts = nl.join(nr, keys)
    # One pass over the per-key counts gives both the output size (which sets
    # the partition count; adaptive execution only sees input sizes) and the
    # number of keys that must be split.
    work = F.col("_nl") * F.col("_nr")
    plan = counts.agg(
        F.sum(work).alias("total"), F.count(F.when(work > F.lit(rows_per_task), 1)).alias("n_hot")
    ).first()
    total, n_hot = int(plan["total"] or 0), int(plan["n_hot"] or 0)
    n_parts = max(1, math.ceil(total / rows_per_partition))
    if n_hot == 0:
        if n_parts <= 1:
            return left.join(right, keys)
        return left.repartition(n_parts, *keys).join(right.repartition(n_parts, *keys), keys)
    hot = _hot_keys(counts, keys, rows_per_task)
    if n_hot <= MAX_HOT_KEYS:
        hot = F.broadcast(hot)

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row into one part of its own side, copied to every part of the other side."""
        cols = df.columns
        tagged = df.join(hot, keys, "left")
        part = F.pmod(F.xxhash64(*cols), F.coalesce(own, F.lit(1))).cast("int").alias(own)
        copies = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
        return tagged.select(*cols, part, F.explode(copies).alias(other))

    salted = [*keys, "_left_parts", "_right_parts"]
    l2 = spread(left, "_left_parts", "_right_parts").repartition(n_parts, *salted)
    r2 = spread(right, "_right_parts", "_left_parts").repartition(n_parts, *salted)
    return l2.join(r2, salted).drop("_left_parts", "_right_parts")


def cut_by_cell(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame,
    terms_per_task: int = ROWS_PER_PARTITION,
) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with ``CELL_PARTS``, and the number of tasks for groups of ``keys + CELL_PARTS``.

    ``left`` holds output rows ``i`` and ``right`` output columns ``j``. ``sizes`` holds, per group,
    ``_terms`` of its join, the entries ``_nl`` and ``_nr`` of both sides, ``_rows`` and ``_cols``,
    at least as many as the output has, and the fewest parts ``_least_rows`` and ``_least_cols`` to cut them into. A group with many terms is cut by rows and columns,
    in proportion to its sides: copies grow with the square root of the number of tasks.
    """
    keys = list(keys)
    tasks = F.ceil(F.col("_terms") / terms_per_task).cast("double")
    even = F.ceil(F.sqrt(tasks * F.col("_nl") / F.col("_nr")))
    row_parts = F.greatest(F.lit(1.0), F.col("_least_rows"), F.least(even, tasks, F.col("_rows")))
    col_parts = F.greatest(F.lit(1.0), F.col("_least_cols"), F.least(F.ceil(tasks / row_parts), F.col("_cols")))
    row_parts = F.greatest(row_parts, F.least(F.ceil(tasks / col_parts), F.col("_rows")))
    parts = sizes.select(*keys, row_parts.cast("int").alias("_row_parts"), col_parts.cast("int").alias("_col_parts"))
    n_tasks = max(1, math.ceil((sizes.agg(F.sum(F.col("_terms").cast("double"))).first()[0] or 0) / terms_per_task))
    bounded = broadcastable(parts)

    def cut(side: DataFrame, own: str, index: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(index), F.col(f"{own}s")).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        return lookup_join(side, parts, keys, small_is_bounded=bounded).select(*side.columns, part, copies)

    row_part, col_part = CELL_PARTS
    return cut(left, row_part, "i", col_part), cut(right, col_part, "j", row_part), n_tasks
