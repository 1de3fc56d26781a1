"""Parsing and rendering of the tab-separated entry format ``i<TAB>j<TAB>v``.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# An entry field: an optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def ascii_trim(col: Column) -> Column:
    """Strip ASCII white space from both ends."""
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def strict_long(field: Column) -> Column:
    """Read a trimmed field as a signed 64-bit integer; NULL for any other text or overflow."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def entry_fields(line: Column) -> Column:
    """Split a line on TAB, keeping empty trailing fields."""
    return F.split(line, "\t", -1)


def parsed_fields(line: Column) -> list[Column]:
    """The first three TAB fields of a line, trimmed and read as integers (NULL if missing or bad)."""
    parts = entry_fields(line)
    return [strict_long(ascii_trim(F.get(parts, n))) for n in range(3)]


def is_blank(line: Column) -> Column:
    return ascii_trim(line) == F.lit("")


def line_status(line: Column, n_rows: Column, n_cols: Column, i: Column, j: Column, v: Column) -> Column:
    """Outcome of checking one line against a matrix shape, given its parsed fields.

    ``blank`` (only white space), ``fields`` (not exactly three TAB fields),
    ``number`` (a field is not a 64-bit integer), ``shape`` (an index outside
    ``1..n_rows`` x ``1..n_cols``), else ``valid``. The first failing rule wins.
    Pass the parsed fields as columns of an earlier projection so each field
    is parsed once.
    """
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(F.size(entry_fields(line)) != 3, F.lit("fields"))
        .when(i.isNull() | j.isNull() | v.isNull(), F.lit("number"))
        .when(
            (i < 1) | (i > n_rows) | (j < 1) | (j > n_cols),
            F.lit("shape"),
        )
        .otherwise(F.lit("valid"))
    )


def format_entry(i: Column, j: Column, v: Column) -> Column:
    """Render an entry as ``i<TAB>j<TAB>v`` in plain decimal, with no line end."""
    return F.concat_ws("\t", i.cast("string"), j.cast("string"), v.cast("string"))


def render_dense(vals: Column) -> Column:
    """Render an array of numbers like the dense viewer: ``[7, 9, 10]``."""
    return F.concat(F.lit("["), F.array_join(F.transform(vals, lambda x: x.cast("string")), ", "), F.lit("]"))


def fenced(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed columns that later filters cannot be rewritten in terms of.

    Predicate pushdown substitutes a column's defining expression into every
    filter and join condition below it; for the wide parsing expressions used
    here that duplicates them many times over and overflows generated code.
    Emitting the columns from a one-row generator keeps them as plain
    attributes, so filters on them stay above this point and each expression
    is evaluated once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
