"""Jobs for sector series that recover dropped trade or show what was known at an earlier date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.common import crosswalks, table
from sectorflow.operators.cleaning import kept_trade_lines
from sectorflow.plans import series


def sector_series_bridged(spark: SparkSession, root: str) -> DataFrame:
    """The WORLD series with trade in codes without a CPC link placed through their heading."""
    sched = table(spark, root, "tariff_schedule")
    return series.bridged_sector_series(
        table(spark, root, "trade_flows"), table(spark, root, "hs_cpc_links"),
        crosswalks(spark, root, schedules=(sched,)), sched)


_BRIDGED_LINKS = """
newer AS (SELECT DISTINCT product_code AS hs6 FROM trade_flows
          WHERE product_code NOT IN (SELECT hs6 FROM hs_cpc_links)),
by4 AS (SELECT n.hs6, l.cpc FROM newer n JOIN hs_cpc_links l ON substr(l.hs6, 1, 4) = substr(n.hs6, 1, 4)),
by2 AS (SELECT n.hs6, l.cpc FROM newer n JOIN hs_cpc_links l ON substr(l.hs6, 1, 2) = substr(n.hs6, 1, 2)
        WHERE n.hs6 NOT IN (SELECT hs6 FROM by4)),
all_links AS (SELECT hs6, cpc FROM hs_cpc_links UNION ALL SELECT * FROM by4 UNION ALL SELECT * FROM by2)"""

# As the plain series, on the longer list of links; the plain series gives what was not bridged.
SECTOR_SERIES_BRIDGED_SQL = f"""
WITH whole AS ({R.rollup_ctes().replace("WITH ", "WITH " + _BRIDGED_LINKS + ",", 1)
               .replace("AS n FROM hs_cpc_links)", "AS n FROM all_links)") + R.merged("sam_rows", "WORLD")}),
plain AS ({R.rollup_ctes() + R.merged("sam_rows", "WORLD")})
SELECT w.*, w.trade_value - coalesce(p.trade_value, 0) AS bridged_value
FROM whole w LEFT JOIN plain p ON p.indicator = w.indicator AND p.year IS NOT DISTINCT FROM w.year AND p.sam = w.sam"""


def sector_value_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Sector trade values as known at the end of each calendar year of deliveries."""
    return series.sector_value_vintages(kept_trade_lines(table(spark, root, "trade_extract")),
                                        crosswalks(spark, root))


SECTOR_VALUE_VINTAGES_SQL = f"""
WITH lines AS (
    SELECT year(extract_ts)::BIGINT AS vintage, trd_desc_en AS indicator, trd_yr::BIGINT AS year,
           substr(CASE WHEN length(commodtiy_code) >= 8 THEN commodtiy_code
                       ELSE lpad(commodtiy_code, 8, '0') END, 1, 6) AS hs6, replace(value_sr, ',', '')::DOUBLE AS value
    FROM trade_extract
    WHERE commodtiy_code IS NOT NULL AND value_sr IS NOT NULL AND country_desc_en IS NOT NULL
      AND trd_desc_en IS NOT NULL AND trd_desc_en <> 'Rexports'),
links_n AS (SELECT hs6, cpc, count(*) OVER (PARTITION BY hs6) AS n FROM hs_cpc_links),{R.lookup()},
parts AS (SELECT t.vintage, t.indicator, t.year, b.sam, sum(t.value / l.n) AS value
          FROM lines t JOIN links_n l ON l.hs6 = t.hs6 JOIN best b ON b.cpc = l.cpc GROUP BY ALL),
firsts AS (SELECT indicator, year, sam, min(vintage) AS v FROM parts GROUP BY ALL),
grid AS (SELECT d.vintage, f.indicator, f.year, f.sam
         FROM firsts f JOIN (SELECT DISTINCT vintage FROM lines) d ON d.vintage >= f.v)
SELECT g.vintage, g.indicator, g.year, g.sam, coalesce(p.value, 0) AS added_value,
       sum(coalesce(p.value, 0)) OVER (PARTITION BY g.indicator, g.year, g.sam ORDER BY g.vintage) AS known_value
FROM grid g LEFT JOIN parts p ON p.vintage = g.vintage AND p.indicator = g.indicator
                             AND p.year IS NOT DISTINCT FROM g.year AND p.sam = g.sam"""
