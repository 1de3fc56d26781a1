"""Matrix products over many operand pairs at once.

Operands arrive as present entries already tagged with the pair they belong
to: the left matrix ``A`` as ``keys + [i, k, va]`` and the right matrix ``B``
as ``keys + [k, j, vb]`` (one row per coordinate; see :func:`left_operand`
and :func:`right_operand`). ``keys`` identifies the pair or request, so one
job multiplies every pair.

Products are exact: every term is computed as DECIMAL(38,0) and sums fail
rather than wrap beyond it.

The strategies differ in how they treat zero cells:

* *structural* - cell ``(i, j)`` appears when row ``i`` of A and column ``j``
  of B share a present index, even if the terms cancel
  (element by element, element by row, chunked);
* *all pairs* - every non-empty row of A with every non-empty column of B,
  0 where they share nothing (row by column);
* *non-zero* - only cells whose sum is not 0 (blocked).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sparsemat.operators.joins import CELL_PARTS, ROWS_PER_PARTITION, ROWS_PER_TASK, balanced_join, cut_by_cell, lookup_join
from sparsemat.operators.sums import aligned_by_cell, summed_by_cell
from sparsemat.operators.tiles import MIN_TERMS, packed, tile_products, well_filled
from sparsemat.sources.tables import stored
from sparsemat.types import DEC

STRATEGIES = ("element_by_element", "row_by_column", "element_by_row", "blocked", "chunked")


# Operand column marking groups whose sums provably fit in 64 bits (see ``long_safe``).
LONG_OK = "_long_ok"
# Largest magnitude a 64-bit partial sum may reach on the fast path.
LONG_LIMIT = float(2**62)
# Terms that one task holds where they are kept apart instead of being added up at once.
KEPT_TERMS_PER_TASK = 500_000
# Entries that a task gathers of one row of the right matrix, or one column of the left, before they are cut.
SEGMENT = 1_000_000


def long_safe(max_left: Column, max_right: Column, inner: Column) -> Column:
    """True when ``max|A| * max|B| * inner`` stays below 2^62, so every term and every sum fits in a long."""
    bound = max_left.cast("double") * max_right.cast("double") * inner.cast("double")
    return F.coalesce(bound < F.lit(LONG_LIMIT), F.lit(False))


def left_operand(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Present entries ``(.., i, j, v)`` as a left operand ``(.., i, k, va)``.

    A ``_long_ok`` column, when present, travels with the operand and lets
    sums of its group run in 64-bit arithmetic.
    """
    extra = [LONG_OK] if LONG_OK in entries.columns else []
    return entries.select(*keys, "i", F.col("j").alias("k"), F.col("v").alias("va"), *extra)


def right_operand(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Present entries ``(.., i, j, v)`` as a right operand ``(.., k, j, vb)``."""
    return entries.select(*keys, F.col("i").alias("k"), "j", F.col("v").alias("vb"))


def _bound(shapes: DataFrame | None, keys: Sequence[str], work: Column) -> DataFrame | None:
    """Per-group upper bound on one join key's output rows, from declared shapes (``n_rows``, ``n_cols``)."""
    if shapes is None:
        return None
    return shapes.select(*keys, work.alias("_bound"))


def _exact(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast(DEC)


def _term(joined: DataFrame) -> Column:
    """The exact product ``va * vb``, formed in 64 bits where the operand group is marked safe."""
    exact = _exact("va") * _exact("vb")
    return F.when(F.col(LONG_OK), _exact(F.col("va") * F.col("vb"))).otherwise(exact) if LONG_OK in joined.columns else exact


def _block_of(index: Column, length: int | Column) -> Column:
    length = F.lit(length) if isinstance(length, int) else length
    return F.call_function("div", index - 1, length.cast("bigint"))


def _check_length(length: int | Column) -> None:
    if isinstance(length, int) and length < 1:
        raise ValueError("block and chunk lengths must be at least 1")


def partial_products(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    shapes: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Every term ``A(i,k) * B(k,j)``: the inner equi-join on ``k``. Columns ``keys + [i, k, j, v]``.

    ``shapes`` (``keys + [n_rows, n_cols]``: rows of A, columns of B) bounds
    the terms one inner index can produce, so the skew check runs only for
    groups large enough to need it; ``key_counts`` (``keys + [k, _nl, _nr]``,
    upper bounds of the entries per inner index on each side) replaces the
    statistics pass over the operands.
    """
    keys = list(keys)
    bound = _bound(shapes, keys, F.col("n_rows") * F.col("n_cols"))
    joined = balanced_join(a, b, keys + ["k"], rows_per_task, bound, key_counts)
    return joined.select(*keys, "i", "k", "j", _term(joined).alias("v"))


def _sum_cells(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    return terms.groupBy(*keys, *CELL_PARTS, "i", "j").agg(F.sum("v").alias("v")).drop(*CELL_PARTS)


def _sizes(keys: Sequence[str], shapes: DataFrame | None, key_counts: DataFrame) -> DataFrame:
    """What ``cut_by_cell`` has to know of each group, from its entries per inner index and its shape."""
    nl, nr = F.col("_nl").cast("double"), F.col("_nr").cast("double")
    sums = key_counts.groupBy(*keys).agg(
        F.sum(nl * nr).alias("_terms"),
        F.sum(nl).alias("_nl"),
        F.sum(nr).alias("_nr"),
        F.ceil(F.max(nl) / SEGMENT).alias("_least_rows"),
        F.ceil(F.max(nr) / SEGMENT).alias("_least_cols"),
    )
    if shapes is None:
        return stored(sums.withColumns({"_rows": F.col("_nl"), "_cols": F.col("_nr")}), "product-sizes")
    rows, cols = F.col("n_rows").cast("double").alias("_rows"), F.col("n_cols").cast("double").alias("_cols")
    return stored(lookup_join(sums, shapes.select(*keys, rows, cols), keys), "product-sizes")


def _met_by_cell(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    shapes: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_PARTITION,
    key_counts: DataFrame | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Per inner index, the entries of column ``k`` of A as ``_entries`` and of row ``k`` of B as ``_row``.

    Both are cut by ``CELL_PARTS``, so none has to fit in one task, and all that adds to an output cell
    lies in one task. Later aggregations by ``keys + CELL_PARTS`` and more need no shuffle. With ``whole_rows`` all that
    adds to an output row lies in one task, and B is copied to every task of its product.
    """
    counts = entry_counts(a, b, keys) if key_counts is None else key_counts
    sizes = _sizes(keys, shapes, counts)
    if whole_rows:
        sizes = sizes.withColumns({"_cols": F.lit(1.0), "_least_cols": F.lit(1)})
    a, b, n_tasks = cut_by_cell(a, b, keys, sizes, rows_per_task)
    group = [*keys, *CELL_PARTS, "k"]
    left, right = (F.struct(*[c for c in side.columns if c not in group]) for side in (a, b))
    none = F.lit(None)
    rows = a.select(*group, left.alias("_l"), none.cast(b.select(right).schema[0].dataType).alias("_r")).unionByName(
        b.select(*group, none.cast(a.select(left).schema[0].dataType).alias("_l"), right.alias("_r"))
    )
    met = rows.repartition(n_tasks, *keys, *CELL_PARTS).groupBy(*group)
    return met.agg(F.collect_list("_l").alias("_entries"), F.collect_list("_r").alias("_row"))


def _beside_rows(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Each entry of A beside row ``k`` of B, gathered as ``_row``, placed like :func:`_met_by_cell`."""
    return _met_by_cell(a, b, keys, **kw).select(*keys, *CELL_PARTS, "k", F.inline("_entries"), "_row")


def joined_by_cell(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Entries of A beside those of B at the same inner index, all of an output cell in one task."""
    rows = _beside_rows(a, b, keys, **kw)
    return rows.select(*[c for c in rows.columns if c != "_row"], F.inline("_row"))


def _sum_products(joined: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact ``sum(va * vb)`` per group: 64-bit where the operand group is marked safe, else DECIMAL(38,0)."""
    if LONG_OK not in joined.columns:
        return joined.groupBy(*group).agg(F.sum(_exact("va") * _exact("vb")).alias("v"))
    fast = F.col(LONG_OK)
    sums = joined.groupBy(*group).agg(
        F.sum(F.when(fast, F.col("va") * F.col("vb"))).alias("_sl"),
        F.sum(F.when(~fast, _exact("va") * _exact("vb"))).alias("_sd"),
    )
    return sums.select(*group, F.coalesce(F.col("_sl").cast(DEC), F.col("_sd")).alias("v"))


def _by_width(
    a: DataFrame, b: DataFrame, keys: Sequence[str], short: Callable[..., DataFrame], exact: Callable[..., DataFrame]
) -> DataFrame:
    """``short(a, b)`` for groups whose sums provably fit in 64 bits, beside ``exact(a, b)`` for the others."""
    if LONG_OK not in a.columns or {a.schema["va"].dataType, b.schema["vb"].dataType} != {LongType()}:
        return exact(a, b)
    wide = a.where(~F.col(LONG_OK))
    found = short(a.where(LONG_OK).drop(LONG_OK), b)
    if wide.isEmpty():
        return found
    own = lookup_join(b, wide.select(*keys).distinct(), keys, "left_semi")
    return found.unionByName(exact(wide.drop(LONG_OK), own))


def matmul_element_by_element(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Join single entries on the inner index and sum per output cell (structural row set).

    Groups whose sums provably fit in 64 bits are added up as arrays, the others as DECIMAL(38,0).
    """
    keys = list(keys)

    def short(a: DataFrame, b: DataFrame) -> DataFrame:
        return summed_by_cell(_met_by_cell(a, b, keys, **kw), keys, CELL_PARTS).withColumn("v", _exact("v"))

    def exact(a: DataFrame, b: DataFrame) -> DataFrame:
        return _sum_products(joined_by_cell(a, b, keys, **kw), [*keys, *CELL_PARTS, "i", "j"]).drop(*CELL_PARTS)

    return _by_width(a, b, keys, short, exact)


def entry_counts(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entries of both sides per inner index: ``keys + [k, _nl, _nr]``."""
    left, right = (side.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias(n)) for side, n in ((a, "_nl"), (b, "_nr")))
    return left.join(right, [*keys, "k"])


def scaled_rows(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    shapes: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Row ``k`` of B scaled by each entry ``A(i,k)``: ``keys + [i, k, vec]`` with ``vec: j -> A(i,k)*B(k,j)``."""
    rows = b.groupBy(*keys, "k").agg(F.collect_list(F.struct("j", "vb")).alias("_row"))
    counts = entry_counts(a, b, keys) if key_counts is None else key_counts
    bound = _bound(shapes, keys, F.col("n_rows") * F.col("n_cols"))
    joined = balanced_join(a, rows, [*keys, "k"], rows_per_task, bound, counts)
    scaled = F.transform("_row", lambda e: F.struct(e["j"], _exact("va") * _exact(e["vb"])))
    return joined.select(*keys, "i", "k", F.map_from_entries(scaled).alias("vec"))


def _merged_cells(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Cells ``keys + CELL_PARTS + [i, j, v]`` from rows of B beside the entries of A that scale them."""
    joined = _beside_rows(a, b, keys, **kw)
    flags = [LONG_OK] if LONG_OK in joined.columns else []
    return _sum_products(joined.select(*keys, *CELL_PARTS, "i", "va", *flags, F.inline("_row")), [*keys, *CELL_PARTS, "i", "j"])


def matmul_element_by_row(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Scale rows of B by entries of A and add the scaled rows per output cell (structural row set).

    Long rows of B are cut by columns, so that no row has to fit in one task.
    """
    return _merged_cells(a, b, keys, **kw).drop(*CELL_PARTS)


def merge_rows(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Add up the scaled rows of each left row into one product row: ``keys + [i, vec]``.

    What a task holds of a row travels as one piece.
    """
    cells = _merged_cells(a, b, keys, **kw)
    pieces = cells.groupBy(*keys, *CELL_PARTS, "i").agg(F.collect_list(F.struct("j", "v")).alias("_piece"))
    whole = pieces.groupBy(*keys, "i").agg(F.flatten(F.collect_list("_piece")).alias("_row"))
    return whole.select(*keys, "i", F.map_from_entries("_row").alias("vec"))


def product_rows(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Each non-empty row of the product as ``keys + [i, entries]``, with ``entries`` an array of ``(j, v)``.

    Rows are complete where their terms arise, so no cell is shuffled. Right matrices are copied
    instead, which pays where products have more cells than those copies (see :func:`wide_groups`).
    """
    cells = _merged_cells(a, b, keys, whole_rows=True, **kw)
    rows = cells.groupBy(*keys, *CELL_PARTS, "i").agg(F.collect_list(F.struct("j", "v")).alias("entries"))
    return rows.drop(*CELL_PARTS)


def wide_groups(key_counts: DataFrame, shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The groups whose products have more cells than all copies of the right matrix that :func:`product_rows` makes."""
    terms = F.sum(F.col("_nl").cast("double") * F.col("_nr"))
    copied = F.ceil(terms / ROWS_PER_PARTITION) * F.sum("_nr")
    sizes = key_counts.groupBy(*keys).agg(copied.alias("_copied")).join(shapes, list(keys))
    return stored(sizes.where(F.col("_copied") <= F.col("n_rows").cast("double") * F.col("n_cols")).select(*keys), "wide-groups")


def _outer_sizes(keys: Sequence[str], rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Sizes of the joins of all given rows with all given columns of a group."""
    n_rows = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_nl"))
    n_cols = cols.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_nr"))
    sizes = n_rows.join(n_cols, keys).select(
        *keys, (F.col("_nl") * F.col("_nr")).alias("_terms"), "_nl", "_nr", F.col("_nl").alias("_rows"), F.col("_nr").alias("_cols")
    ).withColumns({"_least_rows": F.lit(1), "_least_cols": F.lit(1)})
    return stored(sizes, "grid-sizes")


def row_col_pairs(a: DataFrame, b: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_PARTITION, **kw) -> DataFrame:
    """Each non-empty row of A beside each non-empty column of B: ``keys + [i, j, a_vec, b_vec]``.

    Vectors are gathered before they meet: only they travel, never the pairs.
    """
    keys = list(keys)
    avec = a.groupBy(*keys, "i").agg(F.map_from_entries(F.collect_list(F.struct("k", "va"))).alias("a_vec"))
    bvec = b.groupBy(*keys, "j").agg(F.map_from_entries(F.collect_list(F.struct("k", "vb"))).alias("b_vec"))
    sizes = _outer_sizes(keys, a.select(*keys, "i").distinct(), b.select(*keys, "j").distinct())
    rows, cols, n_tasks = cut_by_cell(avec, bvec, keys, sizes, rows_per_task)
    rows, cols = (side.repartition(n_tasks, *keys, *CELL_PARTS) for side in (rows, cols))
    return rows.join(cols, [*keys, *CELL_PARTS]).select(*keys, "i", "j", "a_vec", "b_vec")


def matmul_row_by_column(
    a: DataFrame, b: DataFrame, keys: Sequence[str], shapes: DataFrame | None = None, key_counts: DataFrame | None = None, **kw
) -> DataFrame:
    """One dot product per non-empty row of A and non-empty column of B (all-pairs row set).

    Every such row and column also has a 0 at inner index 0, where all of them meet.
    """
    keys = list(keys)
    flags = [LONG_OK] if LONG_OK in a.columns else []
    rows = a.select(*keys, "i", *flags).distinct()
    cols = b.select(*keys, "j").distinct()
    outer = _outer_sizes(keys, rows, cols).select(*keys, F.lit(0).cast("bigint").alias("k"), "_nl", "_nr")
    counts = (entry_counts(a, b, keys) if key_counts is None else key_counts).select(*keys, "k", "_nl", "_nr")
    index = F.lit(0).cast("bigint").alias("k")
    a0 = rows.select(*keys, "i", index, F.lit(0).cast(a.schema["va"].dataType).alias("va"), *flags)
    b0 = cols.select(*keys, index, "j", F.lit(0).cast(b.schema["vb"].dataType).alias("vb"))
    a, b = a.select(a0.columns).unionByName(a0), b.select(b0.columns).unionByName(b0)
    return matmul_element_by_element(a, b, keys, shapes=shapes, key_counts=counts.unionByName(outer), **kw)


def aligned_products(a: DataFrame, b: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Per cell sharing an inner index: the shared ``ks`` ascending and their ``products`` in that order.

    Terms that provably fit in 64 bits are put in order as arrays, the others one by one.
    """
    keys = list(keys)
    kw = {"rows_per_task": KEPT_TERMS_PER_TASK} | kw

    def short(a: DataFrame, b: DataFrame) -> DataFrame:
        cells = aligned_by_cell(_met_by_cell(a, b, keys, **kw), keys, CELL_PARTS)
        return cells.withColumn("products", F.col("products").cast(ArrayType(DEC)))

    def exact(a: DataFrame, b: DataFrame) -> DataFrame:
        joined = joined_by_cell(a, b, keys, **kw)
        ordered = F.sort_array(F.collect_list(F.struct("k", _term(joined).alias("v"))))
        grouped = joined.groupBy(*keys, *CELL_PARTS, "i", "j").agg(ordered.alias("_t"))
        ks, terms = (F.transform("_t", lambda t: t[name]).alias(to) for name, to in (("k", "ks"), ("v", "products")))
        return grouped.select(*keys, "i", "j", ks, terms)

    return _by_width(a, b, keys, short, exact)


def _block_sums(a: DataFrame, b: DataFrame, keys: Sequence[str], block_len: int | Column, **kw) -> DataFrame:
    """:func:`block_partials` with ``CELL_PARTS``."""
    _check_length(block_len)
    joined = joined_by_cell(a.where("va != 0"), b.where("vb != 0"), keys, **{"rows_per_task": KEPT_TERMS_PER_TASK} | kw)
    blocked = joined.withColumn("blk", _block_of(F.col("k"), block_len))
    return _sum_products(blocked, [*keys, *CELL_PARTS, "i", "j", "blk"])


def block_partials(
    a: DataFrame, b: DataFrame, keys: Sequence[str], block_len: int | Column = 2, **kw
) -> DataFrame:
    """Sums of terms within blocks of ``block_len`` consecutive inner indices, zero entries dropped first.

    Columns ``keys + [i, j, blk, v]``; block ``blk`` holds ``k`` with ``(k-1) div block_len = blk``.
    """
    return _block_sums(a, b, keys, block_len, **kw).drop(*CELL_PARTS)


def matmul_blocked(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    block_len: int | Column = 2,
    min_terms: int = MIN_TERMS,
    key_counts: DataFrame | None = None,
    **kw,
) -> DataFrame:
    """Multiply block by block and keep the non-zero cells (non-zero row set).

    Where 64-bit sums are proven exact and ``key_counts`` show that tiles hold
    ``min_terms`` terms a pair, whole tiles are multiplied, each covering many
    blocks. All other groups sum block partials per cell. Cells do not depend on ``block_len``.
    """
    _check_length(block_len)
    keys = list(keys)
    a, b = a.where(F.col("va") != 0), b.where(F.col("vb") != 0)
    if LONG_OK not in a.columns or key_counts is None:
        partials = _block_sums(a, b, keys, block_len, key_counts=key_counts, **kw)
        return _sum_cells(partials, keys).where(F.col("v") != 0)
    a_tiles = stored(packed(a.where(LONG_OK), keys, "i", "va", "a"), "left-tiles")
    b_tiles = stored(packed(b.join(a_tiles.select(*keys).distinct(), keys, "left_semi"), keys, "j", "vb", "b"), "right-tiles")
    tiled = well_filled(a_tiles, b_tiles, key_counts, keys, min_terms)
    whole = tile_products(lookup_join(a_tiles, tiled, keys), b_tiles, keys).withColumn("v", _exact("v"))
    rest = lookup_join(a, tiled, keys, "left_anti")
    if rest.isEmpty():
        return whole
    counts = lookup_join(key_counts, tiled, keys, "left_anti")
    partials = _block_sums(rest, b, keys, block_len, key_counts=counts, **kw)
    return whole.unionByName(_sum_cells(partials, keys).where(F.col("v") != 0))


def _chunk_sums(a: DataFrame, b: DataFrame, keys: Sequence[str], chunk_len: int | Column, **kw) -> DataFrame:
    """:func:`chunk_partials` with ``CELL_PARTS``."""
    _check_length(chunk_len)
    joined = joined_by_cell(a, b, keys, **{"rows_per_task": KEPT_TERMS_PER_TASK} | kw)
    pos = F.row_number().over(Window.partitionBy(*keys, *CELL_PARTS, "i", "j").orderBy("k"))
    length = F.lit(chunk_len) if isinstance(chunk_len, int) else chunk_len
    chunked = joined.withColumn("chunk", F.floor((pos - 1) / length).cast("bigint"))
    return _sum_products(chunked, [*keys, *CELL_PARTS, "i", "j", "chunk"])


def chunk_partials(
    a: DataFrame, b: DataFrame, keys: Sequence[str], chunk_len: int | Column = 2, **kw
) -> DataFrame:
    """Per cell, the matched terms in ascending ``k`` cut into chunks of ``chunk_len`` by position and summed.

    Columns ``keys + [i, j, chunk, v]``. The window is partitioned by the output
    cell, whose size is bounded by the inner dimension.
    """
    return _chunk_sums(a, b, keys, chunk_len, **kw).drop(*CELL_PARTS)


def matmul_chunked(a: DataFrame, b: DataFrame, keys: Sequence[str], chunk_len: int | Column = 2, **kw) -> DataFrame:
    """Align rows with columns, sum chunks of matched terms, then sum the chunks (structural row set)."""
    return _sum_cells(_chunk_sums(a, b, keys, chunk_len, **kw), keys)


def matmul(a: DataFrame, b: DataFrame, keys: Sequence[str], strategy: str = "element_by_element", block_len: int = 2, **kw) -> DataFrame:
    """Multiply with a named strategy; ``block_len`` is the block or chunk length where one applies."""
    if strategy == "element_by_element":
        return matmul_element_by_element(a, b, keys, **kw)
    if strategy == "row_by_column":
        return matmul_row_by_column(a, b, keys, **kw)
    if strategy == "element_by_row":
        return matmul_element_by_row(a, b, keys, **kw)
    if strategy == "blocked":
        return matmul_blocked(a, b, keys, block_len, **kw)
    if strategy == "chunked":
        return matmul_chunked(a, b, keys, block_len, **kw)
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")
