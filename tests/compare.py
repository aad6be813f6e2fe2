"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "trade_extract", "trade_flows", "tariff_schedule", "bound_tariff_lines", "hs_cpc_lines",
    "hs_cpc_links", "sector_maps", "hs_bec_lines", "use_categories", "end_use_lists",
    "bound_tariff_update", "activity_maps",
)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rel_close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_rel_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, root: str, ordered: bool = False, rel: float = 1e-6) -> int:
    """Assert the Spark rows equal the DuckDB rows as a multiset (or in order).

    Floats compare to a relative tolerance; returns the row count.
    """
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = [tuple(_norm(v, 12) for v in r) for r in got]
    e = [tuple(_norm(v, 12) for v in r) for r in expected]
    if not ordered:
        key = lambda r: tuple((x is None, str(x) if not isinstance(x, float) else round(x, 4))
                              for x in r)
        g, e = sorted(g, key=key), sorted(e, key=key)
    if Counter(g) == Counter(e):
        return len(got)
    bad = [(a, b) for a, b in zip(g, e) if not _rel_close(a, b, rel)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
    return len(got)
