"""Nearest columns and index ranks against plain NumPy versions."""

import numpy as np
import pytest

from sparsemat.plans import similarity_jobs
from sparsemat.plans.similarity_jobs import most_similar_columns


def tables(spark, given: dict[int, np.ndarray], more_cells=()):
    cells = [(m, int(i) + 1, int(j) + 1, int(a[i, j])) for m, a in given.items() for i, j in np.argwhere(a)]
    shapes = [(m, *a.shape) for m, a in given.items()]
    return (
        spark.createDataFrame([*cells, *more_cells], "matrix_id long, i long, j long, v long"),
        spark.createDataFrame(shapes, "matrix_id long, n_rows long, n_cols long"),
    )


def sparse(rng, n_rows: int, n_cols: int, share: float) -> np.ndarray:
    return rng.integers(-9, 10, (n_rows, n_cols)) * (rng.random((n_rows, n_cols)) < share)


def check_nearest(found, given: dict[int, np.ndarray]) -> None:
    rows = {(r.matrix_id, r.j): r for r in found.collect()}
    expected = 0
    for m, a in given.items():
        a = a.astype(float)
        used = [j for j in range(a.shape[1]) if a[:, j].any()]
        expected += len(used)
        for j in used:
            cosines = {o + 1: a[:, j] @ a[:, o] / np.linalg.norm(a[:, j]) / np.linalg.norm(a[:, o]) for o in used if o != j}
            row = rows[m, j + 1]
            if not cosines:
                assert row.nearest_j is None and row.cosine is None
                continue
            assert row.cosine == pytest.approx(max(cosines.values()), abs=1e-9)
            assert cosines[row.nearest_j] == pytest.approx(row.cosine, abs=1e-9)
    assert len(rows) == expected


def test_nearest_columns(spark, monkeypatch):
    rng = np.random.default_rng(5)
    given = {
        1: sparse(rng, 12, 9, 0.4),
        2: sparse(rng, 30, 20, 0.08),
        3: np.array([[1, -1, 0, 0], [0, 0, 2, 0], [0, 0, 0, 3]]),  # columns 1 and 2 only share a negative pair
        4: np.array([[1, -1], [0, -1]]),  # the only pair is negative
        5: np.array([[0, 7], [0, 1]]),  # one column with values
        6: np.zeros((3, 3), dtype=int),
        7: np.eye(5, dtype=int),
        8: np.array([[2**62, 2**62], [1, 2**62]]),
        9: np.array([[1, -1, -1, 0], [0, 0, 0, 1]]),
    }
    check_nearest(most_similar_columns(*tables(spark, given)), given)
    # A full row whose work is cut into many parts gives the same result.
    join = similarity_jobs.balanced_join
    monkeypatch.setattr(similarity_jobs, "balanced_join", lambda *args: join(*args, rows_per_task=5))
    by_cell = similarity_jobs.joined_by_cell
    monkeypatch.setattr(similarity_jobs, "joined_by_cell", lambda *args: by_cell(*args, rows_per_task=5))
    check_nearest(most_similar_columns(*tables(spark, given)), given)


def test_nearest_columns_in_tiles(spark, monkeypatch):
    """Tiles much smaller than the matrices, with empty ones between them."""
    for name, value in {"SIDE": 4, "ROWS": 3, "MIN_TERMS": 0, "PIECES_PER_TASK": 5}.items():
        monkeypatch.setattr(similarity_jobs, name, value)
    rng = np.random.default_rng(6)
    gap = sparse(rng, 10, 17, 0.5)
    gap[:, 4:12] = 0
    given = {
        1: sparse(rng, 12, 9, 0.4),
        2: sparse(rng, 31, 20, 0.08),
        3: gap,
        4: np.array([[1, -1], [0, -1]]),
        5: np.array([[0, 7], [0, 1]]),
        6: np.array([[1, -1, 0, 0, 0], [0, 0, 0, 0, 3]]),
    }
    check_nearest(most_similar_columns(*tables(spark, given)), given)


def test_many_pairs_of_columns_are_never_shuffled(spark):
    given = {1: np.arange(1, 601)[None, :]}
    found = most_similar_columns(*tables(spark, given))
    assert "MapInArrow" in found._jdf.queryExecution().optimizedPlan().toString()
    check_nearest(found, given)


def exact_ranks(a: np.ndarray) -> np.ndarray:
    n = len(a)
    links = (a != 0).astype(float)
    out = links.sum(axis=1)
    moves = np.where(out[:, None] > 0, links / np.maximum(out, 1)[:, None], 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
