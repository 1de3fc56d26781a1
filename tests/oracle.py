"""Compare a Spark result with DuckDB SQL run over the same Parquet tables.

Maps render as ``k:v`` pairs joined by commas in key order and arrays as
comma-joined values, matching how the reference SQL renders them; decimals
compare as integers. Rows compare as a multiset, so order never matters.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(x):
    if isinstance(x, dict):
        return ",".join(f"{k}:{_norm(v)}" for k, v in sorted(x.items()))
    if isinstance(x, (list, tuple)):
        return ",".join(str(_norm(v)) for v in x)
    if isinstance(x, Decimal):
        return int(x)
    if isinstance(x, float):
        return round(x, 9)
    if hasattr(x, "tzinfo") and x.tzinfo is not None:
        return x.replace(tzinfo=None)
    return x


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, rows = duck(data_dir, sql)
    return cols, [tuple(_norm(v) for v in row) for row in rows]


def diff(spark_rows: list[tuple], duck_rows_: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows_)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"spark has {sum((a - b).values())} extra, e.g. {only_a}; sql has {sum((b - a).values())} extra, e.g. {only_b}"
