"""Size-checked broadcasting of dimension tables.

Schedules, crosswalks and code sets are bounded by the size of a
classification (a few thousand codes, a few hundred partners), not by the
trade volume.  They are broadcast to the scans of the fact table so the big
side is never shuffled for a lookup -- but only after a check proves the
bound: a table over the limit is joined by Spark's shuffle join instead.

Filters and aggregations of a table never have more rows than the table, so
a bound proved on a source also covers the lookups derived from it.  Callers
that already hold such a proof pass ``broadcast=True``/``False`` to the
operators; ``None`` makes the operator check for itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task, in rows.
BROADCAST_ROW_LIMIT = 2_000_000


def table_sizes(measures: list[tuple[DataFrame, Column]]) -> list[int]:
    """Evaluate one global aggregate per table (a row count, a sum of list sizes) in one job.

    Each aggregate is combined per task before a single merge, so even a
    table far over the limit is measured without moving its rows.
    """
    if not measures:
        return []
    parts = [
        df.agg(F.coalesce(expr.cast("bigint"), F.lit(0)).alias("n"))
        .select(F.lit(i).alias("i"), "n")
        for i, (df, expr) in enumerate(measures)
    ]
    found = {r.i: r.n for r in reduce(DataFrame.unionByName, parts).collect()}
    return [found[i] for i in range(len(measures))]


def row_count() -> Column:
    """The aggregate counting a table's rows."""
    return F.count(F.lit(1))


def within_rows(dfs: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[bool]:
    """Whether each table holds at most ``max_rows`` rows, checked in one Spark job."""
    return [n <= max_rows for n in table_sizes([(df, row_count()) for df in dfs])]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if within_rows([df], max_rows)[0] else df


def lookup_side(df: DataFrame, broadcast: bool | None) -> DataFrame:
    """The lookup side of a join: broadcast as decided, or after its own size check."""
    if broadcast is None:
        return broadcast_if_small(df)
    return F.broadcast(df) if broadcast else df
