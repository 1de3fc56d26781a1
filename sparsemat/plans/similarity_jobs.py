"""The most similar other column of every column, by the cosine of their values.

The product of a matrix's transpose with the matrix holds every pair of columns
that share a row. A pair's terms are added up in the task that forms them, and only
the best partner of each column leaves it.

Where these pairs are many for the columns, NumPy multiplies whole tiles of columns,
which also covers the pairs that share no row (cosine 0). In all other matrices such
pairs are never formed: they matter only to columns whose other pairs are all
negative, and one of them is then looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsemat.operators.joins import CELL_PARTS, balanced_join, lookup_join
from sparsemat.operators.products import joined_by_cell
from sparsemat.sources.store import operand_entries, valid_cells
from sparsemat.sources.tables import read_table, stored

COLUMN = ["matrix_id", "j"]
# Columns of a tile, and rows of it that travel together.
SIDE = 512
ROWS = 256
# Terms that each pair of a matrix's tiles must hold on average for NumPy to multiply them.
MIN_TERMS = 16_384
# Pieces of tiles that one task multiplies.
PIECES_PER_TASK = 32


def _column_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Entries of ``left`` beside those of ``right`` in the same row, whose columns are renamed ``other_...``."""
    renamed = right.select("matrix_id", "i", *[F.col(c).alias(f"other_{c}") for c in right.columns if c not in ("matrix_id", "i")])
    return balanced_join(left, renamed, ["matrix_id", "i"])


def _best_partners(entries: DataFrame, squares: DataFrame) -> DataFrame:
    """Per column that shares a row with others: how many it shares one with, and the best of them."""
    # A lone entry of a row meets no other column.
    shared = entries.groupBy("matrix_id", "i").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("matrix_id", "i")
    measured = entries.join(shared, ["matrix_id", "i"]).join(squares, COLUMN)
    left = measured.select("matrix_id", F.col("j").alias("i"), F.col("i").alias("k"), "v", "square")
    right = measured.select("matrix_id", F.col("i").alias("k"), "j", F.col("v").alias("other_v"), F.col("square").alias("other_square"))
    sums = (
        joined_by_cell(left, right, ["matrix_id"])
        .where("i < j")
        .groupBy("matrix_id", *CELL_PARTS, "i", "j")
        .agg(
            F.sum(F.col("v") * F.col("other_v")).alias("dot"),
            F.any_value("square").alias("square"),
            F.any_value("other_square").alias("other_square"),
        )
        .select("matrix_id", F.col("i").alias("j"), F.col("j").alias("other_j"), "dot", "square", "other_square")
    )
    cosine = F.col("dot") / F.sqrt(F.col("square") * F.col("other_square"))
    both = F.array(F.struct("j", F.col("other_j").alias("to")), F.struct(F.col("other_j").alias("j"), F.col("j").alias("to")))
    pairs = sums.select("matrix_id", cosine.alias("cosine"), F.inline(both))
    return pairs.groupBy(*COLUMN).agg(
        F.count(F.lit(1)).alias("n_linked"), F.max("cosine").alias("cosine"), F.max_by("to", "cosine").alias("nearest_j")
    )


def _unlinked_partners(wanted: DataFrame, entries: DataFrame, squares: DataFrame) -> DataFrame:
    """For each wanted column one that shares no row with it: ``matrix_id, j, free_j``.

    The columns of a matrix are numbered in order. A column linked to ``n`` others
    must leave one of the first ``n + 2`` numbers free, so no more are compared.
    """
    most = wanted.agg(F.max("n_linked")).first()[0] or 0
    in_order = Window.partitionBy("matrix_id").orderBy("j")
    numbered = squares.select(*COLUMN, F.row_number().over(in_order).alias("number")).where(F.col("number") <= most + 2)
    places = numbered.select("matrix_id", F.col("j").alias("other_j"), "number")
    own = entries.join(wanted.where("n_linked > 0").select(*COLUMN), COLUMN).select("matrix_id", "i", "j")
    linked = _column_pairs(own, entries.select("matrix_id", "i", "j")).select(*COLUMN, "other_j").distinct()
    taken = linked.union(wanted.where("n_linked = 0").select(*COLUMN, F.col("j").alias("other_j")))
    taken = taken.join(places, ["matrix_id", "other_j"])
    rank = F.row_number().over(Window.partitionBy(*COLUMN).orderBy("number"))
    gaps = taken.withColumn("rank", rank).groupBy(*COLUMN).agg(F.count_if(F.col("rank") == F.col("number")).alias("n"))
    free = wanted.select(*COLUMN).join(gaps, COLUMN, "left")
    free = free.select(*COLUMN, (F.coalesce("n", F.lit(0)) + 1).alias("number"))
    return lookup_join(free, places, ["matrix_id", "number"]).select(*COLUMN, F.col("other_j").alias("free_j"))


def _tile_of_column(j: str = "j") -> F.Column:
    return F.call_function("div", F.col(j) - 1, F.lit(SIDE).cast("bigint"))


def _full_matrices(entries: DataFrame, squares: DataFrame) -> DataFrame:
    """The matrices whose pairs of tiles hold ``MIN_TERMS`` terms or more on average, with their ``tiles``."""
    tiles = squares.groupBy("matrix_id").agg(F.collect_set(_tile_of_column()).alias("tiles"))
    in_row = entries.groupBy("matrix_id", "i").agg(F.count(F.lit(1)).cast("double").alias("n"))
    terms = in_row.groupBy("matrix_id").agg(F.sum(F.col("n") * F.col("n")).alias("terms"))
    n_tiles = F.size("tiles").cast("double")
    full = tiles.join(terms, "matrix_id").where(F.col("terms") >= MIN_TERMS * n_tiles * n_tiles)
    return stored(full.select("matrix_id", "tiles"), "full-matrices")


def _best_of_tiles(left: int, right: int, dots: np.ndarray, squares: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``j, nearest_j, cosine`` of the columns of both tiles, each with its best partner in the other tile."""
    used = [np.flatnonzero(side) for side in squares]
    if not all(map(len, used)):
        return
    cosines = dots[np.ix_(*used)] / np.sqrt(np.outer(squares[0][used[0]], squares[1][used[1]]))
    own, other = (tile * len(dots) + 1 + side for tile, side in zip((left, right), used))
    if left == right:
        if len(own) == 1:
            return
        np.fill_diagonal(cosines, -np.inf)
    yield own, other[cosines.argmax(axis=1)], cosines.max(axis=1)
    if left != right:
        yield other, own[cosines.argmax(axis=0)], cosines.max(axis=0)


def _multiplied_tiles(batches: Iterator[pa.RecordBatch], width: int, height: int) -> Iterator[pa.RecordBatch]:
    """Best partners within each pair of tiles, whose pieces arrive one pair after another, in the order of their rows."""
    names = ["matrix_id", "j", "nearest_j", "cosine"]
    key, held = None, None

    def closed() -> Iterator[pa.RecordBatch]:
        if key is not None:
            for found in _best_of_tiles(*key[1:], dots, squares):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), key[0])), *map(pa.array, found)], names=names)

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("matrix_id", "left", "right", "block", "tile")]
        for row, (*pair, block, tile) in enumerate(zip(*columns)):
            if tuple(pair) != key:
                yield from closed()
                key, held = tuple(pair), None
                dots, squares = np.zeros((width, width)), np.zeros((2, width))
            places, values = (batch.column(name)[row].values.to_numpy() for name in ("places", "vs"))
            piece = np.zeros((height, width))
            piece.ravel()[places] = values
            filled = np.zeros(height, bool)
            filled[places // width] = True
            sides = [side for side in (0, 1) if tile == key[1 + side]]
            squares[sides] += np.bincount(places % width, values * values, width)
            if len(sides) == 2:
                dots += piece[filled].T @ piece[filled]
            elif held is not None and held[0] == block:
                # The left tile's piece comes first.
                both = filled & held[2]
                if both.any():
                    dots += held[1][both].T @ piece[both]
            else:
                held = block, piece, filled
    yield from closed()


def _best_in_tiles(entries: DataFrame, full: DataFrame) -> DataFrame:
    """``matrix_id, j, nearest_j, cosine`` of every column of the ``full`` matrices that has another beside it."""
    place = (F.pmod(F.col("i") - 1, F.lit(ROWS)) * SIDE + F.pmod(F.col("j") - 1, F.lit(SIDE))).cast("int")
    block = F.call_function("div", F.col("i") - 1, F.lit(ROWS).cast("bigint")).alias("block")
    pieces = lookup_join(entries, full.select("matrix_id"), "matrix_id", "left_semi")
    pieces = pieces.groupBy("matrix_id", block, _tile_of_column().alias("tile")).agg(
        F.collect_list(F.struct(place.alias("place"), "v")).alias("entries")
    )
    pieces = stored(
        pieces.select("matrix_id", "block", "tile", F.col("entries.place").alias("places"), F.col("entries.v").alias("vs")), "column-tiles"
    )
    met = lookup_join(pieces, full, "matrix_id")
    n_tasks = max(1, math.ceil((met.agg(F.sum(F.size("tiles"))).first()[0] or 0) / PIECES_PER_TASK))
    pair = ["matrix_id", "left", "right"]
    met = met.withColumn("other", F.explode("tiles")).select(
        "matrix_id", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"), "block", "tile", "places", "vs"
    )
    ordered = met.repartition(n_tasks, *pair).sortWithinPartitions(*pair, "block", "tile")
    width, height = SIDE, ROWS
    found = ordered.mapInArrow(lambda batches: _multiplied_tiles(batches, width, height), "matrix_id long, j long, nearest_j long, cosine double")
    return found.groupBy(*COLUMN).agg(F.max_by("nearest_j", "cosine").alias("nearest_j"), F.max("cosine").alias("cosine"))


def most_similar_columns(cells: DataFrame, matrices: DataFrame) -> DataFrame:
    """``matrix_id, j, nearest_j, cosine`` of every column with a value other than 0.

    Repeated cells add up first. Any of several equally near columns may be named.
    Both results are NULL for the only such column of a matrix.
    """
    entries = operand_entries(valid_cells(cells, matrices)).where("v != 0")
    entries = entries.select("matrix_id", "i", "j", F.col("v").cast("double").alias("v"))
    squares = stored(entries.groupBy(*COLUMN).agg(F.sum(F.col("v") * F.col("v")).alias("square")), "column-squares")
    full = _full_matrices(entries, squares)
    in_tiles = lookup_join(squares.select(*COLUMN), full.select("matrix_id"), "matrix_id", "left_semi")
    in_tiles = in_tiles.join(_best_in_tiles(entries, full), COLUMN, "left")
    entries, squares = (lookup_join(df, full.select("matrix_id"), "matrix_id", "left_anti") for df in (entries, squares))
    return in_tiles.select(*COLUMN, "nearest_j", "cosine").unionByName(_most_similar_of_few(entries, squares))


def _most_similar_of_few(entries: DataFrame, squares: DataFrame) -> DataFrame:
    """The same for matrices in which few pairs of columns share a row."""
    widths = squares.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("n_columns"))
    found = squares.select(*COLUMN).join(_best_partners(entries, squares), COLUMN, "left")
    found = found.withColumn("n_linked", F.coalesce("n_linked", F.lit(0)))
    found = stored(lookup_join(found, widths, "matrix_id"), "near-columns")
    below_zero = (F.coalesce("cosine", F.lit(-1.0)) < 0) & (F.col("n_linked") < F.col("n_columns") - 1)
    free = _unlinked_partners(found.where(below_zero), entries, squares)
    return found.join(free, COLUMN, "left").select(
        *COLUMN,
        F.coalesce("free_j", "nearest_j").alias("nearest_j"),
        F.when(F.col("free_j").isNotNull(), 0.0).otherwise(F.col("cosine")).alias("cosine"),
    )


def nearest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar other column of every column of every registered matrix."""
    return most_similar_columns(read_table(spark, data_dir, "cells"), read_table(spark, data_dir, "matrices"))
