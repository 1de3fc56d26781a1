"""The text store: ``matrix_files`` (a listing of stored files) and ``entry_lines`` (their lines).

A *location* is a ``.txt`` file or a part-file directory whose base name
(less ``.txt``) is an operand or result name carrying the shape
(see :mod:`sparsemat.functions.names`). A file belongs to the location it is,
or to the one it lies directly in; its lines are that location's entries.
Lines are identified by ``(file_id, line_no)``; delivered copies count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsemat.functions import names
from sparsemat.functions.text import fenced, is_blank, line_status, parsed_fields
from sparsemat.operators.joins import lookup_join

LOCATION_COLUMNS = ["location", "folder", "kind", "side", "name", "n_rows", "n_cols"]


def file_locations(files: DataFrame) -> DataFrame:
    """Each file that belongs to a location, with the location's attributes.

    Columns: file_id, path, n_bytes, modified_at, location, folder, kind,
    side, name, n_rows, n_cols.
    """
    path = F.col("path")
    base = names.base_name(path)
    # Staged projections keep each parse in its own expression, so code
    # generation never inlines the name patterns more than once.
    named = files.select(
        "file_id",
        "path",
        "n_bytes",
        "modified_at",
        names.parent_path(path).alias("_parent"),
        F.when(base.endswith(".txt"), names.without_txt(base)).alias("_own_name"),
    )
    parsed = fenced(
        named,
        _own=names.parse_matrix_name(F.col("_own_name")),
        _enc=names.parse_matrix_name(names.without_txt(names.base_name(F.col("_parent")))),
    )
    own = F.col("_own").isNotNull()
    chosen = parsed.select(
        "file_id",
        "path",
        "n_bytes",
        "modified_at",
        F.when(own, F.col("path")).when(F.col("_enc").isNotNull(), F.col("_parent")).alias("location"),
        F.when(own, F.col("_own")).otherwise(F.col("_enc")).alias("a"),
    )
    return chosen.where(F.col("location").isNotNull()).select(
        "file_id",
        "path",
        "n_bytes",
        "modified_at",
        "location",
        names.parent_path(F.col("location")).alias("folder"),
        "a.kind",
        "a.side",
        "a.name",
        "a.n_rows",
        "a.n_cols",
    )


def catalog(files: DataFrame) -> DataFrame:
    """One row per location: attributes, number of files (markers included) and their bytes."""
    return file_locations(files).groupBy(*LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(file_id, line_no)`` once; copies are exact, so any one of them stands for the line."""
    return lines.dropDuplicates(["file_id", "line_no"])


def classified_lines(files: DataFrame, lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of location files with their outcome.

    Columns: location, folder, kind, side, file_id, line_no, line, status, i, j, v.
    ``status`` is blank, fields, number, shape or valid; i, j, v are set only
    for valid lines. ``extra`` names further columns of the lines to keep.
    """
    locs = file_locations(files).select("file_id", *LOCATION_COLUMNS)
    joined = lookup_join(distinct_lines(lines).select("file_id", "line_no", "line", *extra), locs, "file_id")
    pi, pj, pv = parsed_fields(F.col("line"))
    parsed = fenced(joined, _i=pi, _j=pj, _v=pv)
    i, j, v = F.col("_i"), F.col("_j"), F.col("_v")
    status = line_status(F.col("line"), F.col("n_rows"), F.col("n_cols"), i, j, v)
    checked = parsed.select("*", status.alias("status"))
    valid = F.col("status") == F.lit("valid")
    return checked.select(
        "location",
        "folder",
        "kind",
        "side",
        "file_id",
        "line_no",
        "line",
        "status",
        F.when(valid, i).alias("i"),
        F.when(valid, j).alias("j"),
        F.when(valid, v).alias("v"),
        *extra,
    )


def valid_entries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid lines of every location: location, folder, kind, side, file_id, line_no, i, j, v.

    Lines are parsed and filtered first, so that delivered copies are removed
    over numbers alone and no text is shuffled.
    """
    locs = file_locations(files).select("file_id", *LOCATION_COLUMNS)
    joined = lookup_join(lines.select("file_id", "line_no", "line"), locs.select("file_id", "n_rows", "n_cols"), "file_id")
    pi, pj, pv = parsed_fields(F.col("line"))
    parsed = fenced(joined, i=pi, j=pj, v=pv)
    status = line_status(F.col("line"), F.col("n_rows"), F.col("n_cols"), F.col("i"), F.col("j"), F.col("v"))
    once = parsed.where(status == "valid").select("file_id", "line_no", "i", "j", "v").distinct()
    return lookup_join(once, locs, "file_id").select(
        "location", "folder", "kind", "side", "file_id", "line_no", "i", "j", "v"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Cast the first three TAB fields of every non-blank distinct line; bad fields become NULL."""
    i, j, v = parsed_fields(F.col("line"))
    return (
        distinct_lines(lines)
        .where(~is_blank(F.col("line")))
        .select("file_id", "line_no", i.alias("i"), j.alias("j"), v.alias("v"))
    )


def ready_folders(files: DataFrame) -> DataFrame:
    """Per folder with an operand: counts per side, the single operands and whether they conform.

    Columns: folder, n_left, n_right, left, right, ready, result_name, plus the
    shapes and names of the single left and right operands.
    """
    ops = catalog(files).where(F.col("kind") == "operand")
    is_l = F.col("side") == "L"
    is_r = F.col("side") == "R"
    per = ops.groupBy("folder").agg(
        F.count(F.when(is_l, 1)).alias("n_left"),
        F.count(F.when(is_r, 1)).alias("n_right"),
        F.max(F.when(is_l, F.struct("location", "name", "n_rows", "n_cols"))).alias("l"),
        F.max(F.when(is_r, F.struct("location", "name", "n_rows", "n_cols"))).alias("r"),
    )
    single = (F.col("n_left") == 1) & (F.col("n_right") == 1)
    ready = single & (F.col("l.n_cols") == F.col("r.n_rows"))
    return per.select(
        "folder",
        "n_left",
        "n_right",
        F.when(F.col("n_left") == 1, F.col("l.location")).alias("left"),
        F.when(F.col("n_right") == 1, F.col("r.location")).alias("right"),
        ready.alias("ready"),
        F.when(ready, names.result_name(F.col("l.name"), F.col("r.name"), F.col("l.n_rows"), F.col("r.n_cols"))).alias(
            "result_name"
        ),
        F.col("l.n_rows").alias("left_rows"),
        F.col("l.n_cols").alias("inner"),
        F.col("r.n_cols").alias("right_cols"),
    )
