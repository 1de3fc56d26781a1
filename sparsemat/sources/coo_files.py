"""Text COO files as the project writes them: ``i<TAB>j<TAB>v`` lines, no header.

A matrix is a ``.txt`` file or a directory of ``part-*`` files whose base
name carries the shape (``L_matrix_a_3_4``, ``result_a_X_b_3_5``). Lines are
read with Spark's text source, so a directory of any number of part files
is one distributed scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsemat.functions import names
from sparsemat.functions.text import fenced, format_entry, is_blank, line_status, parsed_fields
from sparsemat.operators import products
from sparsemat.types import DEC


def matrix_shape(path: str) -> tuple[str, str | None, str, int, int]:
    """``(kind, side, name, n_rows, n_cols)`` from a matrix path (file or directory)."""
    base = os.path.basename(path.rstrip("/"))
    if base.endswith(".txt"):
        base = base[: -len(".txt")]
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(names.parse_matrix_name(F.lit(base)).alias("p")).first()["p"]
    if row is None:
        raise ValueError(f"{path!r} is not named like a matrix (L_matrix_<name>_<r>_<c> or result_<a>_X_<b>_<r>_<c>)")
    return row["kind"], row["side"], row["name"], int(row["n_rows"]), int(row["n_cols"])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def _checked(lines: DataFrame, n_rows: Column, n_cols: Column) -> DataFrame:
    """Parse each line into ``i``, ``j``, ``v``, raising an error at a bad one."""
    pi, pj, pv = parsed_fields(F.col("line"))
    parsed = fenced(lines, i=pi, j=pj, v=pv)
    status = line_status(F.col("line"), n_rows, n_cols, F.col("i"), F.col("j"), F.col("v"))
    checked = parsed.withColumn("_status", status)
    bad = F.concat(F.lit("bad matrix line ("), F.col("_status"), F.lit("): "), F.col("line"))
    return checked.where(F.when(F.col("_status") == "valid", F.lit(True)).otherwise(F.raise_error(bad)))


def read_coo(spark: SparkSession, path: str, n_rows: int | None = None, n_cols: int | None = None) -> DataFrame:
    """Read one matrix as ``(i, j, v)``, failing on any bad line.

    Blank lines are skipped. The shape comes from the path's name unless
    given; a line with other than three fields, a non-integer field or an
    index outside the shape raises an error when the rows are read.
    """
    if n_rows is None or n_cols is None:
        _, _, _, n_rows, n_cols = matrix_shape(path)
    lines = _lines(spark, path).where(~is_blank(F.col("line")))
    return _checked(lines, F.lit(n_rows), F.lit(n_cols)).select("i", "j", "v")


def format_lines(m: DataFrame) -> DataFrame:
    """Each entry rendered as one ``value`` line, as the text writer expects."""
    return m.select(format_entry(F.col("i"), F.col("j"), F.col("v")).alias("value"))


def write_coo(m: DataFrame, path: str) -> None:
    """Write entries as tab-separated part files under ``path``, replacing earlier output."""
    format_lines(m).write.mode("overwrite").text(path)


def read_tagged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scan several operands at once: ``(side, i, j, v)`` with side ``L``/``R`` from each file's or folder's name.

    Files that are not operands (results, notes) are dropped. The side is
    taken from the file name, or from its parent folder for part files. A bad
    line raises an error when the rows are read.
    """
    raw = spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"))
    base = names.base_name(F.col("_path"))
    parent = names.base_name(names.parent_path(F.col("_path")))
    own = F.regexp_extract(base, r"^([LR])_matrix_", 1)
    side = F.when(own != "", own).otherwise(F.regexp_extract(parent, r"^([LR])_matrix_", 1))
    own_name, parent_name = names.without_txt(base), names.without_txt(parent)
    shape = names.parse_matrix_name(F.when(own != "", own_name).otherwise(parent_name))
    operands = fenced(raw.where(~is_blank(F.col("line")) & side.isin("L", "R")), side=side, shape=shape)
    return _checked(operands, F.col("shape.n_rows"), F.col("shape.n_cols")).select("side", "i", "j", "v")


def multiply_files(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    out_dir: str,
    strategy: str = "element_by_element",
    block_len: int = 2,
) -> DataFrame:
    """The whole file job: check shapes, read both operands, multiply, write under the result name.

    Raises ``ValueError`` before any Spark job when the shapes do not conform
    or the strategy is unknown. Returns the written product read back.
    """
    if strategy not in products.STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    if block_len < 1:
        raise ValueError("block length must be at least 1")
    _, _, a_name, a_rows, a_cols = matrix_shape(path_a)
    _, _, b_name, b_rows, b_cols = matrix_shape(path_b)
    if a_cols != b_rows:
        raise ValueError(f"cannot multiply {a_rows}x{a_cols} by {b_rows}x{b_cols}")
    a = read_coo(spark, path_a, a_rows, a_cols).groupBy("i", "j").agg(F.sum("v").alias("v"))
    b = read_coo(spark, path_b, b_rows, b_cols).groupBy("i", "j").agg(F.sum("v").alias("v"))
    key = F.lit(0).alias("_m")
    a = products.left_operand(a.select(key, "*"), ["_m"])
    b = products.right_operand(b.select(key, "*"), ["_m"])
    product = products.matmul(a, b, ["_m"], strategy, block_len).select("i", "j", F.col("v").cast(DEC).alias("v"))
    target = f"{out_dir.rstrip('/')}/result_{a_name}_X_{b_name}_{a_rows}_{b_cols}"
    write_coo(product.orderBy("i", "j"), target)
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(target).select(
        F.get(parts, 0).cast("bigint").alias("i"), F.get(parts, 1).cast("bigint").alias("j"), F.get(parts, 2).cast(DEC).alias("v")
    )
