"""DuckDB reference SQL for the text-store jobs (tables registered as views under their names)."""

# ASCII white space as a DuckDB trim set.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
# Operand and result base names; the shape is read from the right.
_OP = r"'^([LR])_matrix_(.+)_([0-9]+)_([0-9]+)$'"
_RES = r"'^result_(.+_X_.+)_([0-9]+)_([0-9]+)$'"


def _name_ok(x: str) -> str:
    return (
        f"((regexp_matches({x}, {_OP}) AND TRY_CAST(regexp_extract({x}, {_OP}, 3) AS BIGINT) >= 1"
        f" AND TRY_CAST(regexp_extract({x}, {_OP}, 4) AS BIGINT) >= 1)"
        f" OR (regexp_matches({x}, {_RES}) AND TRY_CAST(regexp_extract({x}, {_RES}, 2) AS BIGINT) >= 1"
        f" AND TRY_CAST(regexp_extract({x}, {_RES}, 3) AS BIGINT) >= 1))"
    )


def _field(n: int) -> str:
    f = f"trim(parts[{n}], {_WS})"
    return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS BIGINT) END"


# Files of locations with the location's attributes.
LOCATED_FILES = f"""
f0 AS (
  SELECT file_id, path, n_bytes, modified_at,
    regexp_extract(path, '([^/]*)$', 1) AS base, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent
  FROM matrix_files
), f1 AS (
  SELECT *, CASE WHEN base LIKE '%.txt' THEN regexp_replace(base, '\\.txt$', '') END AS own,
    regexp_replace(regexp_extract(parent, '([^/]*)$', 1), '\\.txt$', '') AS pname
  FROM f0
), f2 AS (
  SELECT *, COALESCE({_name_ok('own')}, false) AS own_ok, COALESCE({_name_ok('pname')}, false) AS par_ok FROM f1
), located AS (
  SELECT file_id, path, n_bytes, modified_at,
    CASE WHEN own_ok THEN path ELSE parent END AS location,
    CASE WHEN own_ok THEN own ELSE pname END AS nm
  FROM f2 WHERE own_ok OR par_ok
), lf AS (
  SELECT file_id, path, n_bytes, modified_at, location,
    regexp_extract(location, '^(.*)/[^/]*$', 1) AS folder,
    CASE WHEN regexp_matches(nm, {_OP}) THEN 'operand' ELSE 'result' END AS kind,
    CASE WHEN regexp_matches(nm, {_OP}) THEN regexp_extract(nm, {_OP}, 1) END AS side,
    CASE WHEN regexp_matches(nm, {_OP}) THEN regexp_extract(nm, {_OP}, 2) ELSE regexp_extract(nm, {_RES}, 1) END AS name,
    CAST(CASE WHEN regexp_matches(nm, {_OP}) THEN regexp_extract(nm, {_OP}, 3) ELSE regexp_extract(nm, {_RES}, 2) END AS BIGINT) AS n_rows,
    CAST(CASE WHEN regexp_matches(nm, {_OP}) THEN regexp_extract(nm, {_OP}, 4) ELSE regexp_extract(nm, {_RES}, 3) END AS BIGINT) AS n_cols
  FROM located
)"""

# Distinct lines of location files with their outcome.
CLASSIFIED = LOCATED_FILES + f""",
dl AS (SELECT DISTINCT file_id, line_no, line FROM entry_lines),
c0 AS (
  SELECT lf.location, lf.folder, lf.kind, lf.side, lf.n_rows, lf.n_cols, dl.file_id, dl.line_no, dl.line,
    string_split(dl.line, chr(9)) AS parts
  FROM dl JOIN lf ON lf.file_id = dl.file_id
), c1 AS (
  SELECT *, {_field(1)} AS pi, {_field(2)} AS pj, {_field(3)} AS pv FROM c0
), cl AS (
  SELECT location, folder, kind, side, file_id, line_no, line,
    CASE WHEN trim(line, {_WS}) = '' THEN 'blank'
         WHEN len(parts) <> 3 THEN 'fields'
         WHEN pi IS NULL OR pj IS NULL OR pv IS NULL THEN 'number'
         WHEN NOT (pi BETWEEN 1 AND n_rows AND pj BETWEEN 1 AND n_cols) THEN 'shape'
         ELSE 'valid' END AS status,
    pi AS i, pj AS j, pv AS v
  FROM c1
), ve AS (SELECT * FROM cl WHERE status = 'valid')"""

CATALOG_MATRIX_FILES = "WITH" + LOCATED_FILES + """
SELECT location, folder, kind, side, name, n_rows, n_cols, COUNT(*) AS n_files, CAST(SUM(n_bytes) AS BIGINT) AS n_bytes
FROM lf GROUP BY location, folder, kind, side, name, n_rows, n_cols"""

LOAD_TEXT_MATRICES = "WITH" + CLASSIFIED + """
SELECT location, file_id, line_no, i, j, v FROM ve"""

QUARANTINE_BAD_LINES = "WITH" + CLASSIFIED + """
SELECT file_id, line_no, location, line, status AS reason FROM cl WHERE status IN ('fields', 'number', 'shape')"""

TEXT_VALIDATION_REPORT = "WITH" + CLASSIFIED + """,
per AS (
  SELECT file_id, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE status = 'valid') AS n_valid,
    COUNT(*) FILTER (WHERE status IN ('fields', 'number', 'shape')) AS n_bad,
    COUNT(*) FILTER (WHERE status = 'blank') AS n_blank
  FROM cl GROUP BY file_id
), delivered AS (SELECT file_id, COUNT(*) AS n FROM entry_lines GROUP BY file_id)
SELECT lf.file_id, lf.path, lf.location, COALESCE(n_lines, 0) AS n_lines, COALESCE(n_valid, 0) AS n_valid,
  COALESCE(n_bad, 0) AS n_bad, COALESCE(n_blank, 0) AS n_blank, COALESCE(d.n, 0) - COALESCE(n_lines, 0) AS n_copies
FROM lf LEFT JOIN per USING (file_id) LEFT JOIN delivered d USING (file_id)"""

TAG_OPERAND_ENTRIES = "WITH" + CLASSIFIED + """
SELECT folder, side, file_id, line_no, i, j, v FROM ve WHERE kind = 'operand'"""

PARSE_ENTRY_LINES = f"""
WITH dl AS (SELECT DISTINCT file_id, line_no, line FROM entry_lines),
p AS (SELECT file_id, line_no, string_split(line, chr(9)) AS parts FROM dl WHERE trim(line, {_WS}) <> '')
SELECT file_id, line_no, {_field(1)} AS i, {_field(2)} AS j, {_field(3)} AS v FROM p"""

# Per folder with an operand location: the single left and right operands and whether they conform.
FOLDERS = LOCATED_FILES + """,
locs AS (SELECT DISTINCT location, folder, kind, side, name, n_rows, n_cols FROM lf),
fo AS (
  SELECT folder,
    COUNT(*) FILTER (WHERE side = 'L') AS n_left, COUNT(*) FILTER (WHERE side = 'R') AS n_right,
    max(location) FILTER (WHERE side = 'L') AS l_loc, max(location) FILTER (WHERE side = 'R') AS r_loc,
    max(name) FILTER (WHERE side = 'L') AS l_name, max(name) FILTER (WHERE side = 'R') AS r_name,
    max(n_rows) FILTER (WHERE side = 'L') AS l_rows, max(n_cols) FILTER (WHERE side = 'L') AS l_cols,
    max(n_rows) FILTER (WHERE side = 'R') AS r_rows, max(n_cols) FILTER (WHERE side = 'R') AS r_cols
  FROM locs WHERE kind = 'operand' GROUP BY folder
), fc AS (
  SELECT folder, n_left, n_right,
    CASE WHEN n_left = 1 THEN l_loc END AS "left", CASE WHEN n_right = 1 THEN r_loc END AS "right",
    (n_left = 1 AND n_right = 1 AND l_cols = r_rows) AS ready,
    CASE WHEN n_left = 1 AND n_right = 1 AND l_cols = r_rows
      THEN 'result_' || l_name || '_X_' || r_name || '_' || l_rows || '_' || r_cols END AS result_name,
    l_rows, r_cols
  FROM fo
)"""

FOLDER_CHECKS = "WITH" + FOLDERS + """
SELECT folder, n_left, n_right, "left", "right", ready, result_name FROM fc"""

PENDING_TEXT_FOLDERS = "WITH" + FOLDERS + """,
lat AS (SELECT location, folder, kind, max(modified_at) AS latest FROM lf GROUP BY ALL),
ops AS (
  SELECT fc.folder, max(lat.latest) AS ops_latest FROM fc JOIN lat
    ON lat.folder = fc.folder AND lat.location IN (fc."left", fc."right")
  WHERE fc.ready GROUP BY fc.folder
), res AS (
  SELECT folder, regexp_replace(regexp_extract(location, '([^/]*)$', 1), '\\.txt$', '') AS result_name,
    max(latest) AS res_latest
  FROM lat WHERE kind = 'result' GROUP BY ALL
)
SELECT fc.folder, fc.result_name, COALESCE(res.res_latest >= ops.ops_latest, false) AS done
FROM fc LEFT JOIN ops USING (folder) LEFT JOIN res ON res.folder = fc.folder AND res.result_name = fc.result_name
WHERE fc.ready"""

# Product of every ready folder (structural row set).
FOLDER_PRODUCTS = CLASSIFIED + ",\n" + FOLDERS.replace(LOCATED_FILES + ",\n", "", 1) + """,
fe AS (
  SELECT ve.folder, ve.side, ve.i, ve.j, SUM(ve.v) AS v FROM ve JOIN fc ON fc.folder = ve.folder AND fc.ready
  WHERE (ve.side = 'L' AND ve.location = fc."left") OR (ve.side = 'R' AND ve.location = fc."right")
  GROUP BY ALL
), fp AS (
  SELECT a.folder, a.i, b.j, SUM(CAST(a.v AS HUGEINT) * b.v) AS v
  FROM fe a JOIN fe b ON a.folder = b.folder AND a.side = 'L' AND b.side = 'R' AND a.j = b.i
  GROUP BY ALL
)"""

MULTIPLY_TEXT_FOLDERS = "WITH" + FOLDER_PRODUCTS + """
SELECT folder, i, j, CAST(v AS DECIMAL(38,0)) AS v FROM fp"""

DENSE_FOLDER_PRODUCTS = "WITH" + FOLDER_PRODUCTS + """,
grid AS (
  SELECT fc.folder, r.i, c.j FROM fc, range(1, fc.l_rows + 1) r(i), range(1, fc.r_cols + 1) c(j) WHERE fc.ready
), filled AS (
  SELECT g.folder, g.i, g.j, CAST(COALESCE(fp.v, 0) AS DECIMAL(38,0)) AS v
  FROM grid g LEFT JOIN fp USING (folder, i, j)
)
SELECT folder, i, string_agg(CAST(v AS VARCHAR), ',' ORDER BY j) AS vals,
  '[' || string_agg(CAST(v AS VARCHAR), ', ' ORDER BY j) || ']' AS text
FROM filled GROUP BY folder, i"""

ZERO_FILL = "WITH" + CLASSIFIED + """,
sh AS (SELECT DISTINCT location, n_rows, n_cols FROM lf),
grid AS (SELECT sh.location, r.i, c.j FROM sh, range(1, sh.n_rows + 1) r(i), range(1, sh.n_cols + 1) c(j)),
ent AS (SELECT location, i, j, SUM(v) AS v FROM ve GROUP BY ALL)
SELECT g.location, g.i, g.j, CAST(COALESCE(ent.v, 0) AS BIGINT) AS v FROM grid g LEFT JOIN ent USING (location, i, j)"""

DENSE_ROWS = ZERO_FILL.replace(
    "SELECT g.location, g.i, g.j, CAST(COALESCE(ent.v, 0) AS BIGINT) AS v FROM grid g LEFT JOIN ent USING (location, i, j)",
    """, filled AS (
  SELECT g.location, g.i, g.j, CAST(COALESCE(ent.v, 0) AS BIGINT) AS v FROM grid g LEFT JOIN ent USING (location, i, j)
)
SELECT location, i, string_agg(CAST(v AS VARCHAR), ',' ORDER BY j) AS vals,
  '[' || string_agg(CAST(v AS VARCHAR), ', ' ORDER BY j) || ']' AS text
FROM filled GROUP BY location, i""",
)

STREAM_CELL_TOTALS = "WITH" + CLASSIFIED + """
SELECT location, i, j, COUNT(*) AS n_entries, CAST(SUM(v) AS DECIMAL(38,0)) AS v FROM ve GROUP BY location, i, j"""

STREAM_CATALOG_FILES = "WITH" + LOCATED_FILES + """
SELECT location, kind, side, name, n_rows, n_cols, COUNT(*) AS n_files, CAST(SUM(n_bytes) AS BIGINT) AS n_bytes
FROM lf GROUP BY location, kind, side, name, n_rows, n_cols"""

# Cells of folder products that differ with and without the entries of late lines.
REFRESH_FOLDER_PRODUCTS = "WITH" + CLASSIFIED + ",\n" + FOLDERS.replace(LOCATED_FILES + ",\n", "", 1) + """,
timed AS (
  SELECT ve.folder, ve.side, ve.i, ve.j, CAST(ve.v AS HUGEINT) AS v, t.late
  FROM ve JOIN (
    SELECT DISTINCT l.file_id, l.line_no, l.read_at > f.modified_at + INTERVAL 24 HOURS AS late
    FROM entry_lines l JOIN matrix_files f USING (file_id)
  ) t USING (file_id, line_no)
  JOIN fc ON fc.folder = ve.folder AND fc.ready
  WHERE ve.kind = 'operand'
), touched AS (SELECT DISTINCT folder FROM timed WHERE late),
ent AS (
  SELECT folder, side, i, j, SUM(v) AS new_v, SUM(CASE WHEN late THEN 0 ELSE v END) AS old_v
  FROM timed SEMI JOIN touched USING (folder) GROUP BY ALL
)
SELECT a.folder, a.i, b.j, CAST(SUM(a.old_v * b.old_v) AS DECIMAL(38,0)) AS old_v,
  CAST(SUM(a.new_v * b.new_v) AS DECIMAL(38,0)) AS new_v
FROM ent a JOIN ent b ON a.folder = b.folder AND a.j = b.i AND a.side = 'L' AND b.side = 'R'
GROUP BY a.folder, a.i, b.j HAVING SUM(a.old_v * b.old_v) <> SUM(a.new_v * b.new_v)"""

# What the lines of each UTC day change in each location.
LOAD_NEW_LINES = "WITH" + CLASSIFIED + """,
landed AS (SELECT DISTINCT file_id, line_no, CAST(read_at AS DATE) AS load_date FROM entry_lines),
taken AS (SELECT cl.*, load_date FROM cl JOIN landed USING (file_id, line_no) WHERE status <> 'blank'),
cells_of_day AS (SELECT location, load_date, i, j, SUM(v) AS v FROM taken WHERE status = 'valid' GROUP BY ALL),
gains AS (SELECT location, load_date, COUNT(*) FILTER (WHERE v <> 0) AS n_changed, SUM(v) AS gain FROM cells_of_day GROUP BY ALL),
counts AS (
  SELECT location, load_date, COUNT(*) FILTER (WHERE status = 'valid') AS n_valid,
    COUNT(*) FILTER (WHERE status <> 'valid') AS n_bad
  FROM taken GROUP BY ALL
)
SELECT location, load_date, n_valid, n_bad, COALESCE(n_changed, 0) AS n_changed,
  CAST(SUM(COALESCE(gain, 0)) OVER (PARTITION BY location ORDER BY load_date) AS DECIMAL(38,0)) AS v_sum
FROM counts LEFT JOIN gains USING (location, load_date)"""
