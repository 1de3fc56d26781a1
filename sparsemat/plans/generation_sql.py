"""DuckDB reference SQL for the generation jobs."""

_CHECKED = """
chk AS (
  SELECT *, upper(trim(side, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS s,
    CASE WHEN upper(trim(side, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) NOT IN ('L', 'R') THEN 'side'
         WHEN n_rows < 1 OR n_cols < 1 THEN 'shape'
         WHEN seed IS NULL THEN 'seed' ELSE 'ok' END AS status
  FROM gen_specs
), loc AS (
  SELECT *, CASE WHEN status = 'ok' THEN s || '_matrix_' || name || '_' || n_rows || '_' || n_cols END AS location FROM chk
), kept AS (
  SELECT location, arg_max(spec_id, (requested_at, spec_id)) AS kept_spec_id FROM loc WHERE status = 'ok' GROUP BY location
), counted AS (
  SELECT loc.* FROM loc JOIN kept ON kept.location = loc.location AND kept.kept_spec_id = loc.spec_id
)"""

VALIDATE_GEN_SPECS = "WITH" + _CHECKED + """
SELECT loc.spec_id, loc.status, loc.location, kept.kept_spec_id FROM loc LEFT JOIN kept USING (location)"""

INDEX_GRID_SPECS = "WITH" + _CHECKED + """
SELECT spec_id, r.i, c.j, CAST(0 AS BIGINT) AS v
FROM counted, range(1, n_rows + 1) r(i), range(1, n_cols + 1) c(j)"""

GENERATE_MATRICES = "WITH" + _CHECKED + """
SELECT * FROM (
  SELECT spec_id, location, r.i, c.j,
    CAST(('0x' || substr(md5(seed || ':' || r.i || ':' || c.j), 1, 8))::BIGINT % 102 AS BIGINT) AS v
  FROM counted, range(1, n_rows + 1) r(i), range(1, n_cols + 1) c(j)) WHERE v <> 0"""
