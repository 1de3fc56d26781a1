"""DuckDB reference SQL for the jobs over requested pairs (tables registered as views under their names)."""

from sparsemat.plans.store_sql import ENTRIES

# Requested conformable pairs and their tagged operands.
PAIRS = ENTRIES + """,
pairs AS (
  SELECT DISTINCT q.left_id, q.right_id
  FROM multiply_requests q
  JOIN matrices l ON l.matrix_id = q.left_id
  JOIN matrices r ON r.matrix_id = q.right_id
  WHERE l.n_cols = r.n_rows
), a AS (
  SELECT p.left_id, p.right_id, e.i, e.j AS k, e.v AS va FROM pairs p JOIN entries e ON e.matrix_id = p.left_id
), b AS (
  SELECT p.left_id, p.right_id, e.i AS k, e.j, e.v AS vb FROM pairs p JOIN entries e ON e.matrix_id = p.right_id
), terms AS (
  SELECT a.left_id, a.right_id, a.i, a.k, b.j, CAST(a.va AS HUGEINT) * b.vb AS v
  FROM a JOIN b ON a.left_id = b.left_id AND a.right_id = b.right_id AND a.k = b.k
), structural AS (
  SELECT left_id, right_id, i, j, SUM(v) AS v FROM terms GROUP BY left_id, right_id, i, j
)"""

PARTIAL_PRODUCTS = "WITH" + PAIRS + """
SELECT left_id, right_id, i, k, j, CAST(v AS DECIMAL(38,0)) AS v FROM terms"""

MATMUL_STRUCTURAL = "WITH" + PAIRS + """
SELECT left_id, right_id, i, j, CAST(v AS DECIMAL(38,0)) AS v FROM structural"""

MATMUL_NONZERO = MATMUL_STRUCTURAL + " WHERE v <> 0"

MATMUL_ALL_PAIRS = "WITH" + PAIRS + """,
rows_ AS (SELECT DISTINCT left_id, right_id, i FROM a),
cols_ AS (SELECT DISTINCT left_id, right_id, j FROM b)
SELECT r.left_id, r.right_id, r.i, c.j, CAST(COALESCE(s.v, 0) AS DECIMAL(38,0)) AS v
FROM rows_ r JOIN cols_ c ON r.left_id = c.left_id AND r.right_id = c.right_id
LEFT JOIN structural s ON s.left_id = r.left_id AND s.right_id = r.right_id AND s.i = r.i AND s.j = c.j"""

BLOCK_PARTIALS = "WITH" + PAIRS + """
SELECT left_id, right_id, i, j, (k - 1) // 2 AS blk, CAST(SUM(v) AS DECIMAL(38,0)) AS v
FROM terms t
WHERE EXISTS (SELECT 1 FROM a WHERE a.left_id = t.left_id AND a.right_id = t.right_id AND a.i = t.i AND a.k = t.k AND a.va <> 0)
  AND EXISTS (SELECT 1 FROM b WHERE b.left_id = t.left_id AND b.right_id = t.right_id AND b.k = t.k AND b.j = t.j AND b.vb <> 0)
GROUP BY left_id, right_id, i, j, (k - 1) // 2"""

CHUNK_PARTIALS = "WITH" + PAIRS + """
SELECT left_id, right_id, i, j, chunk, CAST(SUM(v) AS DECIMAL(38,0)) AS v FROM (
  SELECT *, (row_number() OVER (PARTITION BY left_id, right_id, i, j ORDER BY k) - 1) // 2 AS chunk FROM terms)
GROUP BY left_id, right_id, i, j, chunk"""

ALIGNED_PRODUCTS = "WITH" + PAIRS + """
SELECT left_id, right_id, i, j, string_agg(CAST(k AS VARCHAR), ',' ORDER BY k) AS ks,
  string_agg(CAST(v AS VARCHAR), ',' ORDER BY k) AS products
FROM terms GROUP BY left_id, right_id, i, j"""

MERGE_ROWS = "WITH" + PAIRS + """
SELECT left_id, right_id, i, string_agg(j || ':' || v, ',' ORDER BY j) AS vec
FROM structural GROUP BY left_id, right_id, i"""

SCALED_ROWS = "WITH" + PAIRS + """
SELECT left_id, right_id, i, k, string_agg(j || ':' || v, ',' ORDER BY j) AS vec
FROM terms GROUP BY left_id, right_id, i, k"""

ROW_COL_PAIRS = "WITH" + PAIRS + """,
av AS (SELECT left_id, right_id, i, string_agg(k || ':' || va, ',' ORDER BY k) AS a_vec FROM a GROUP BY ALL),
bv AS (SELECT left_id, right_id, j, string_agg(k || ':' || vb, ',' ORDER BY k) AS b_vec FROM b GROUP BY ALL)
SELECT av.left_id, av.right_id, av.i, bv.j, av.a_vec, bv.b_vec
FROM av JOIN bv ON av.left_id = bv.left_id AND av.right_id = bv.right_id"""

INNER_TERMS = PAIRS + """,
kt AS (
  SELECT x.left_id, x.right_id, x.k, x.n * y.n AS n_terms
  FROM (SELECT left_id, right_id, k, COUNT(*) AS n FROM a GROUP BY ALL) x
  JOIN (SELECT left_id, right_id, k, COUNT(*) AS n FROM b GROUP BY ALL) y
    ON x.left_id = y.left_id AND x.right_id = y.right_id AND x.k = y.k
)"""

REQUEST_FANOUT = "WITH" + INNER_TERMS + """
SELECT p.left_id, p.right_id, CAST(COALESCE(SUM(kt.n_terms), 0) AS BIGINT) AS n_terms,
  COUNT(kt.k) AS n_inner, CAST(COALESCE(MAX(kt.n_terms), 0) AS BIGINT) AS max_k_terms
FROM pairs p LEFT JOIN kt ON kt.left_id = p.left_id AND kt.right_id = p.right_id
GROUP BY p.left_id, p.right_id"""

HOT_INNER_INDICES = "WITH" + INNER_TERMS + """
SELECT * FROM (
  SELECT left_id, right_id,
    CAST(row_number() OVER (PARTITION BY left_id, right_id ORDER BY n_terms DESC, k) AS BIGINT) AS rank,
    k, n_terms, n_terms / SUM(n_terms) OVER (PARTITION BY left_id, right_id) AS share
  FROM kt) WHERE rank <= 5"""

PRODUCT_ROW_SET_COUNTS = "WITH" + PAIRS + """
SELECT p.left_id, p.right_id,
  (SELECT COUNT(*) FROM structural s WHERE s.left_id = p.left_id AND s.right_id = p.right_id) AS n_structural,
  (SELECT COUNT(DISTINCT i) FROM a WHERE a.left_id = p.left_id AND a.right_id = p.right_id)
   * (SELECT COUNT(DISTINCT j) FROM b WHERE b.left_id = p.left_id AND b.right_id = p.right_id) AS n_all_pairs,
  (SELECT COUNT(*) FROM structural s WHERE s.left_id = p.left_id AND s.right_id = p.right_id AND s.v <> 0) AS n_nonzero
FROM pairs p"""

PRODUCT_SUMMARIES = "WITH" + PAIRS + """
SELECT p.left_id, p.right_id, COUNT(s.v) FILTER (WHERE s.v <> 0) AS n_nonzero,
  CAST(COALESCE(SUM(s.v), 0) AS DECIMAL(38,0)) AS v_sum,
  CAST(MIN(s.v) AS DECIMAL(38,0)) AS v_min, CAST(MAX(s.v) AS DECIMAL(38,0)) AS v_max
FROM pairs p LEFT JOIN structural s ON s.left_id = p.left_id AND s.right_id = p.right_id
GROUP BY p.left_id, p.right_id"""
