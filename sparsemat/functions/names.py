"""Matrix names: the shape of a stored matrix is recorded only in its name.

Operands are named ``L_matrix_<name>_<rows>_<cols>`` or
``R_matrix_<name>_<rows>_<cols>``; products ``result_<a>_X_<b>_<rows>_<cols>``.
Names may hold ``_`` themselves, so the shape is read from the right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand and result base names (less any .txt suffix), shape read from the right. Groups are side, operand name, result name, rows, cols.
MATRIX_NAME = r"^(?:([LR])_matrix_(.+)|result_(.+_X_.+))_([0-9]+)_([0-9]+)$"


def _positive(digits: Column) -> Column:
    n = digits.try_cast("bigint")
    return F.when(n >= 1, n)


def parse_matrix_name(base: Column) -> Column:
    """Struct ``(kind, side, name, n_rows, n_cols)`` for a matrix base name, or NULL.

    ``kind`` is ``operand`` or ``result``; ``side`` is ``L``/``R`` for operands
    and NULL for results. Prefixes are case-sensitive and both sizes must be
    positive integers.
    """
    side = F.regexp_extract(base, MATRIX_NAME, 1)
    rows = _positive(F.regexp_extract(base, MATRIX_NAME, 4))
    cols = _positive(F.regexp_extract(base, MATRIX_NAME, 5))
    is_operand = side != F.lit("")
    parsed = F.struct(
        F.when(is_operand, F.lit("operand")).otherwise(F.lit("result")).alias("kind"),
        F.when(is_operand, side).alias("side"),
        F.when(is_operand, F.regexp_extract(base, MATRIX_NAME, 2))
        .otherwise(F.regexp_extract(base, MATRIX_NAME, 3))
        .alias("name"),
        rows.alias("n_rows"),
        cols.alias("n_cols"),
    )
    return F.when(base.rlike(MATRIX_NAME) & rows.isNotNull() & cols.isNotNull(), parsed)


def base_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_path(path: Column) -> Column:
    """Path up to the last ``/`` (without it)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def without_txt(base: Column) -> Column:
    return F.regexp_replace(base, r"\.txt$", "")


def result_name(left_name: Column, right_name: Column, n_rows: Column, n_cols: Column) -> Column:
    """``result_<left>_X_<right>_<rows>_<cols>``, the name a product is written under."""
    return F.concat_ws(
        "_", F.lit("result"), left_name, F.lit("X"), right_name, n_rows.cast("string"), n_cols.cast("string")
    )


def operand_location(side: Column, name: Column, n_rows: Column, n_cols: Column) -> Column:
    """``<side>_matrix_<name>_<rows>_<cols>``, the conventional name of an operand."""
    return F.concat_ws("_", side, F.lit("matrix"), name, n_rows.cast("string"), n_cols.cast("string"))
