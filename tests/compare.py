"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("novel_lines", "name_dictionary", "name_list_lines", "pair_count_lines",
          "adjacency_lines", "round_states", "lineitem", "documents")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


# Sums of doubles differ by summation order; values rounded to six decimals
# can then land on both sides of a rounding boundary.
TOLERANCE = 1e-9


def _split(row):
    exact = tuple(_norm(v, 12) for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(got, rows) -> bool:
    """Equal as multisets when doubles may differ by a relative TOLERANCE."""
    if len(got) != len(rows):
        return False
    left = sorted(_split(tuple(r)) for r in got)
    right = sorted(_split(tuple(r)) for r in rows)
    for (ka, fa), (kb, fb) in zip(left, right):
        if ka != kb or len(fa) != len(fb):
            return False
        for x, y in zip(fa, fb):
            if not math.isclose(x, y, rel_tol=TOLERANCE, abs_tol=TOLERANCE):
                return False
    return True


def same_rows(spark_df, data_dir: str, sql: str, digits: int = 6):
    """(ok, message): the Spark rows equal the SQL rows as multisets, by column name."""
    cols, rows = duckdb_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in rows)
    if a == b:
        return True, f"{len(got)} rows equal"
    if _close(got, rows):
        return True, f"{len(got)} rows equal within {TOLERANCE:g}"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark {len(got)} vs sql {len(rows)}; only spark {only_a}; only sql {only_b}"
