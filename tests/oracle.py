"""Compare an analysis with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import importlib
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tally.sources.tables import DOMAIN_TABLES

DOMAINS = ("card", "ev", "hotel", "retail", "tables", "orders", "stays")


def statements() -> dict[str, tuple[object, str]]:
    """Every analysis that has a DuckDB statement: name -> (function, sql).

    The analysis ``<domain>_<name>`` is ``tally.plans.<domain>.<name>`` and
    its statement the constant ``<NAME>_SQL`` beside it.
    """
    found = {}
    for domain in DOMAINS:
        try:
            module = importlib.import_module(f"tally.plans.{domain}")
        except ModuleNotFoundError:
            continue
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    key = name if domain == "tables" else f"{domain}_{name}"
                    found[key] = (fn, value)
    return found


def run_duckdb(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in DOMAIN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, root: str) -> None:
    """Assert the Spark result and the DuckDB statement give the same rows and columns."""
    cols, expected = run_duckdb(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ; only in SQL: {missing}; only in Spark: {extra}")
