"""DuckDB reference SQL for the store jobs, over tables registered as views under their names.

These state what each job returns, independently of the Spark plan, and are
used by the tests to check the jobs on small and dirty inputs.
"""

# Cells of registered matrices with a value, inside the registered shape.
VALID_CELLS = """
valid AS (
  SELECT c.matrix_id, c.i, c.j, c.v
  FROM cells c JOIN matrices m ON c.matrix_id = m.matrix_id
  WHERE c.v IS NOT NULL AND c.i BETWEEN 1 AND m.n_rows AND c.j BETWEEN 1 AND m.n_cols
)"""

# Present entries: one row per coordinate, repeats added up.
ENTRIES = VALID_CELLS + """,
entries AS (
  SELECT matrix_id, i, j, CAST(SUM(v) AS BIGINT) AS v FROM valid GROUP BY matrix_id, i, j
)"""

QUARANTINE_STORE_CELLS = """
SELECT c.matrix_id, c.i, c.j, c.v,
  CASE WHEN m.matrix_id IS NULL THEN 'unknown_matrix'
       WHEN c.v IS NULL THEN 'null_value'
       ELSE 'out_of_shape' END AS reason
FROM cells c LEFT JOIN matrices m ON c.matrix_id = m.matrix_id
WHERE m.matrix_id IS NULL OR c.v IS NULL
   OR NOT (c.i BETWEEN 1 AND m.n_rows AND c.j BETWEEN 1 AND m.n_cols)
"""

SUM_DUPLICATE_CELLS = "WITH" + ENTRIES + "\nSELECT matrix_id, i, j, v FROM entries"

DROP_STORED_ZEROS = "WITH" + VALID_CELLS + "\nSELECT matrix_id, i, j, v FROM valid WHERE v <> 0"

TRANSPOSE_MATRICES = "WITH" + VALID_CELLS + "\nSELECT matrix_id, j AS i, i AS j, v FROM valid"

FORMAT_CELL_LINES = "WITH" + VALID_CELLS + """
SELECT matrix_id, CAST(i AS VARCHAR) || chr(9) || CAST(j AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS line
FROM valid"""

SORT_CELLS_NUMERIC = "WITH" + VALID_CELLS + "\nSELECT matrix_id, i, j, v FROM valid ORDER BY matrix_id, i, j"

SORT_CELLS_LEXICAL = "WITH" + VALID_CELLS + """
SELECT matrix_id, i, j, v FROM valid
ORDER BY matrix_id, CAST(i AS VARCHAR) COLLATE C, CAST(j AS VARCHAR) COLLATE C"""

HEAD_CELLS = "WITH" + ENTRIES + """
SELECT * FROM (
  SELECT matrix_id, CAST(row_number() OVER (PARTITION BY matrix_id ORDER BY i, j) AS BIGINT) AS rank, i, j, v
  FROM entries) WHERE rank <= 10"""

ROW_VECTORS = "WITH" + ENTRIES + """
SELECT matrix_id, i, string_agg(j || ':' || v, ',' ORDER BY j) AS vec FROM entries GROUP BY matrix_id, i"""

COL_VECTORS = "WITH" + ENTRIES + """
SELECT matrix_id, j, string_agg(i || ':' || v, ',' ORDER BY i) AS vec FROM entries GROUP BY matrix_id, j"""

ROW_BLOCKS = "WITH" + ENTRIES + """
SELECT matrix_id, i, (j - 1) // 2 AS blk, string_agg(j || ':' || v, ',' ORDER BY j) AS vec
FROM entries WHERE v <> 0 GROUP BY matrix_id, i, (j - 1) // 2"""

COL_BLOCKS = "WITH" + ENTRIES + """
SELECT matrix_id, j, (i - 1) // 2 AS blk, string_agg(i || ':' || v, ',' ORDER BY i) AS vec
FROM entries WHERE v <> 0 GROUP BY matrix_id, j, (i - 1) // 2"""

MATRIX_PROFILES = """
WITH tagged AS (
  SELECT c.matrix_id, c.i, c.j, c.v,
         c.v IS NOT NULL AND c.i BETWEEN 1 AND m.n_rows AND c.j BETWEEN 1 AND m.n_cols AS ok
  FROM cells c JOIN matrices m ON c.matrix_id = m.matrix_id
), counts AS (
  SELECT matrix_id, COUNT(*) FILTER (WHERE ok) AS n_valid, COUNT(*) FILTER (WHERE NOT ok) AS n_invalid,
         SUM(v) FILTER (WHERE ok) AS value_sum
  FROM tagged GROUP BY matrix_id
), entries AS (
  SELECT matrix_id, i, j, SUM(v) AS v FROM tagged WHERE ok GROUP BY matrix_id, i, j
), ent AS (
  SELECT matrix_id, COUNT(*) AS n_present, COUNT(*) FILTER (WHERE v = 0) AS n_zero,
         COUNT(DISTINCT i) AS n_rows_used, COUNT(DISTINCT j) AS n_cols_used
  FROM entries GROUP BY matrix_id
)
SELECT m.matrix_id,
  COALESCE(c.n_valid, 0) AS n_valid, COALESCE(c.n_invalid, 0) AS n_invalid,
  COALESCE(e.n_present, 0) AS n_present, COALESCE(c.n_valid, 0) - COALESCE(e.n_present, 0) AS n_repeated,
  COALESCE(e.n_zero, 0) AS n_zero, CAST(COALESCE(c.value_sum, 0) AS DECIMAL(38,0)) AS value_sum,
  m.n_rows - COALESCE(e.n_rows_used, 0) AS empty_rows, m.n_cols - COALESCE(e.n_cols_used, 0) AS empty_cols
FROM matrices m LEFT JOIN counts c ON c.matrix_id = m.matrix_id LEFT JOIN ent e ON e.matrix_id = m.matrix_id
"""

LATEST_MATRIX_VERSIONS = """
SELECT name, side, arg_max(matrix_id, (created_at, matrix_id)) AS matrix_id,
  arg_max(n_rows, (created_at, matrix_id)) AS n_rows, arg_max(n_cols, (created_at, matrix_id)) AS n_cols,
  max(created_at) AS created_at, COUNT(*) AS n_versions
FROM matrices GROUP BY name, side
"""

CONFORMABLE_PAIRS = """
SELECT l.matrix_id AS left_id, r.matrix_id AS right_id, l.n_rows, r.n_cols,
  'result_' || l.name || '_X_' || r.name || '_' || l.n_rows || '_' || r.n_cols AS result_name
FROM matrices l JOIN matrices r ON l.n_cols = r.n_rows
"""
