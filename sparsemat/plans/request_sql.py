"""DuckDB reference SQL for the request jobs and the squares of stored matrices."""

from sparsemat.plans.store_sql import ENTRIES

SQUARE_SELF_PRODUCTS = "WITH" + ENTRIES + """,
sq AS (SELECT matrix_id FROM matrices WHERE n_rows = n_cols)
SELECT a.matrix_id, a.i, b.j, CAST(SUM(CAST(a.v AS HUGEINT) * b.v) AS DECIMAL(38,0)) AS v
FROM entries a JOIN entries b ON a.matrix_id = b.matrix_id AND a.j = b.i
WHERE a.matrix_id IN (SELECT matrix_id FROM sq)
GROUP BY a.matrix_id, a.i, b.j"""


VALIDATE_REQUESTS = """
WITH chk AS (
  SELECT q.request_id, q.left_id, q.right_id, q.requested_at,
    CASE WHEN l.matrix_id IS NULL OR r.matrix_id IS NULL THEN 'unknown_matrix'
         WHEN l.n_cols <> r.n_rows THEN 'shape'
         WHEN lower(trim(q.engine, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) NOT IN ('spark', 'hadoop')
              OR q.algo IS NULL OR q.algo NOT BETWEEN 0 AND 3 THEN 'strategy'
         WHEN q.algo = 3 AND COALESCE(q.block_len, 2) < 1 THEN 'block_len'
         ELSE 'ok' END AS status,
    CASE q.algo WHEN 0 THEN 'element_by_element' WHEN 1 THEN 'row_by_column' WHEN 2 THEN 'element_by_row'
      WHEN 3 THEN CASE WHEN lower(trim(q.engine, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'spark'
                       THEN 'blocked' ELSE 'chunked' END END AS strategy,
    CAST(COALESCE(q.block_len, 2) AS INTEGER) AS block_len,
    'result_' || l.name || '_X_' || r.name || '_' || l.n_rows || '_' || r.n_cols AS result_name
  FROM multiply_requests q
  LEFT JOIN matrices l ON l.matrix_id = q.left_id
  LEFT JOIN matrices r ON r.matrix_id = q.right_id
), firsts AS (
  SELECT left_id, right_id, strategy, arg_min(request_id, (requested_at, request_id)) AS first_request_id
  FROM chk WHERE status = 'ok' GROUP BY ALL
)
SELECT c.request_id, c.status,
  CASE WHEN c.status = 'ok' THEN c.strategy END AS strategy,
  CASE WHEN c.status = 'ok' THEN c.block_len END AS block_len,
  CASE WHEN c.status = 'ok' THEN f.first_request_id END AS first_request_id,
  CASE WHEN c.status = 'ok' THEN c.result_name END AS result_name
FROM chk c LEFT JOIN firsts f
  ON c.status = 'ok' AND f.left_id = c.left_id AND f.right_id = c.right_id AND f.strategy = c.strategy
"""

RUN_MULTIPLY_REQUESTS = "WITH" + ENTRIES + """,
chk AS (
  SELECT q.*, lower(trim(q.engine, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS eng
  FROM multiply_requests q
  JOIN matrices l ON l.matrix_id = q.left_id JOIN matrices r ON r.matrix_id = q.right_id
  WHERE l.n_cols = r.n_rows
), ok AS (
  SELECT *, CASE WHEN algo = 3 THEN eng ELSE '' END AS eng_key FROM chk
  WHERE eng IN ('spark', 'hadoop') AND algo BETWEEN 0 AND 3 AND NOT (algo = 3 AND COALESCE(block_len, 2) < 1)
), runs AS (
  SELECT arg_min(request_id, (requested_at, request_id)) AS request_id, left_id, right_id, algo, eng_key
  FROM ok GROUP BY left_id, right_id, algo, eng_key
), terms AS (
  SELECT q.request_id, a.i, b.j, CAST(a.v AS HUGEINT) * b.v AS v
  FROM runs q JOIN entries a ON a.matrix_id = q.left_id JOIN entries b ON b.matrix_id = q.right_id AND a.j = b.i
), structural AS (
  SELECT request_id, i, j, SUM(v) AS v FROM terms GROUP BY ALL
), grid AS (
  SELECT q.request_id, r.i, c.j
  FROM runs q JOIN (SELECT DISTINCT matrix_id, i FROM entries) r ON r.matrix_id = q.left_id
  JOIN (SELECT DISTINCT matrix_id, j FROM entries) c ON c.matrix_id = q.right_id
  WHERE q.algo = 1
)
SELECT s.request_id, s.i, s.j, CAST(s.v AS DECIMAL(38,0)) AS v FROM structural s JOIN runs q USING (request_id)
WHERE q.algo IN (0, 2) OR (q.algo = 3 AND (q.eng_key = 'hadoop' OR s.v <> 0))
UNION ALL
SELECT g.request_id, g.i, g.j, CAST(COALESCE(s.v, 0) AS DECIMAL(38,0)) AS v
FROM grid g LEFT JOIN structural s USING (request_id, i, j)
"""

# Zero cells count for nothing here, so every strategy has the same figures.
PUBLISH_RESULTS = "WITH" + ENTRIES + """,
ok AS (
  SELECT q.*, 'result_' || l.name || '_X_' || r.name || '_' || l.n_rows || '_' || r.n_cols AS result_name,
    lower(trim(q.engine, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS eng
  FROM multiply_requests q
  JOIN matrices l ON l.matrix_id = q.left_id JOIN matrices r ON r.matrix_id = q.right_id AND l.n_cols = r.n_rows
), runs AS (
  SELECT result_name, left_id, right_id, min((requested_at, request_id)) AS run
  FROM ok WHERE eng IN ('spark', 'hadoop') AND algo BETWEEN 0 AND 3 AND NOT (algo = 3 AND COALESCE(block_len, 2) < 1)
  GROUP BY result_name, left_id, right_id, algo, CASE WHEN algo = 3 THEN eng END
), latest AS (
  SELECT result_name, max(run)[2] AS request_id, COUNT(*) - 1 AS n_replaced,
    arg_max(left_id, run) AS left_id, arg_max(right_id, run) AS right_id
  FROM runs GROUP BY result_name
), found AS (
  SELECT q.result_name, SUM(CAST(a.v AS HUGEINT) * b.v) AS v
  FROM latest q JOIN entries a ON a.matrix_id = q.left_id JOIN entries b ON b.matrix_id = q.right_id AND a.j = b.i
  GROUP BY q.result_name, a.i, b.j
), sums AS (SELECT result_name, COUNT(*) FILTER (WHERE v <> 0) AS n_nonzero, SUM(v) AS v_sum FROM found GROUP BY result_name)
SELECT result_name, request_id, n_replaced, COALESCE(n_nonzero, 0) AS n_nonzero, CAST(COALESCE(v_sum, 0) AS DECIMAL(38,0)) AS v_sum
FROM latest LEFT JOIN sums USING (result_name)"""
