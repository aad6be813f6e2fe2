"""Helpers shared by the jobs: reading a tables folder and picking request partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators.quality import InputError
from sectorflow.plans.pipeline import DEFAULT_MAP, Crosswalks, build_crosswalks
from sectorflow.sources.readers import read_input

REPORT_YEAR = 2023


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name`` of the tables folder ``root``, with its declared schema."""
    return read_input(spark, root, name)


def crosswalks(spark: SparkSession, root: str, map_id: str | None = DEFAULT_MAP,
               schedules: tuple[DataFrame, ...] = (), maps: str = "sector_maps") -> Crosswalks:
    """Crosswalk lookups built from the folder's correspondence, maps and end-use lists.

    ``maps`` names the table of mappings: to commodity sectors or to activities.
    ``schedules`` the job will attach are size-checked in the same job.
    """
    return build_crosswalks(
        table(spark, root, "hs_cpc_links"),
        table(spark, root, maps),
        table(spark, root, "end_use_lists"),
        map_id,
        schedules,
    )


def top_partners(trade: DataFrame, n: int, all_needed: bool = True) -> list[str]:
    """The ``n`` partner names with the most trade rows, ties to the smaller name.

    Counting is a distributed aggregation; only the ``n`` names reach the
    driver, where they become request arguments.  Trade with fewer partners
    raises :class:`sectorflow.operators.quality.InputError`, unless not ``all_needed``.
    """
    rows = (
        trade.where(F.col("partner_name").isNotNull())
        .groupBy("partner_name")
        .count()
        .orderBy(F.col("count").desc(), F.col("partner_name").asc())
        .limit(n)
        .collect()
    )
    if all_needed and len(rows) < n:
        raise InputError(f"the report needs {n} partner(s); trade has {len(rows)}")
    return [r.partner_name for r in rows]
