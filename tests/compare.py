"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

FEEDS = (
    "price_history", "news_archive", "news_tagged", "mining_news", "freight_indices",
    "tanker_rates", "customs_lines", "trade_flows", "trade_availability", "crop_balances",
    "oil_balances", "commodity_crosswalk", "event_records",
)


def plan_sql(name: str) -> str:
    """Text of an independent SQL file shipped beside the plans."""
    return resources.files("riskloom.plans").joinpath(name).read_text(encoding="utf-8")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for feed in FEEDS:
        path = os.path.join(root, f"{feed}.parquet")
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(g, w, abs_tol: float) -> bool:
    if g == w:
        return True
    if abs_tol and len(g) == len(w):
        return all(
            a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= abs_tol)
            for a, b in zip(g, w)
        )
    return False


def assert_same_rows(spark_df, root: str, sql: str, digits: int = 6, abs_tol: float = 0.0) -> int:
    """Assert equal column names and equal row multisets; returns the row count.

    ``abs_tol`` lets doubles differ by that much, for values rounded at a
    tie that the two engines' math libraries resolve one ulp apart.
    """
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if not _close(g, w, abs_tol)]
    assert not diffs, diffs[:5]
    return len(got)
