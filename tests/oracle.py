"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "player_merged_stats",
    "player_salaries",
    "stat_feed_basic",
    "stat_feed_advanced",
    "salary_scrape_raw",
    "franchises",
]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _clean(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(value):
    if value is None:
        return (0, 0, "")
    if isinstance(value, bool):
        return (1, 0, float(value))
    if isinstance(value, (int, float)):
        return (1, 0, round(float(value), 6))
    return (1, 1, str(value))


def _sorted(rows):
    cleaned = [tuple(_clean(v) for v in row) for row in rows]
    return sorted(cleaned, key=lambda r: tuple(_sort_key(v) for v in r))


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, check_columns: bool = True):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    columns, want = duck_rows(sql, tables_dir)
    got = spark_df.collect()
    if check_columns:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_rows, want_rows = _sorted(got), _sorted(want)
    for i, (g, w) in enumerate(zip(got_rows, want_rows)):
        for j, (a, b) in enumerate(zip(g, w)):
            assert _equal(a, b, rel), f"row {i} column {columns[j]}: {a!r} != {b!r}\n{g}\n{w}"
