"""Jobs that show what a change of inputs does to sector results, before a model takes it over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.cleaning import CLEANED_BOUND_CTE, CLEANED_LINKS_CTE
from sectorflow.jobs.common import REPORT_YEAR, crosswalks, table
from sectorflow.operators.cleaning import clean_bound_tariffs, clean_concordance
from sectorflow.operators.quality import require_trade_inputs
from sectorflow.operators.tariffs import IMPORTS
from sectorflow.plans import changes
from sectorflow.plans.pipeline import DEFAULT_MAP, sector_rollup
from sectorflow.sources.readers import flatten_sector_map


def _trade_of_year(spark: SparkSession, root: str) -> DataFrame:
    trade = table(spark, root, "trade_flows")
    require_trade_inputs(trade, [], REPORT_YEAR)
    return trade.where(F.col("year") == REPORT_YEAR)


def base_year_update(spark: SparkSession, root: str) -> DataFrame:
    """Each import sector's tariff before and after a new trade year and bound-rate delivery, and why it moves."""
    trade = table(spark, root, "trade_flows")
    for year in (REPORT_YEAR - 1, REPORT_YEAR):
        require_trade_inputs(trade, [], year)
    old = clean_bound_tariffs(table(spark, root, "bound_tariff_lines"))
    new = clean_bound_tariffs(table(spark, root, "bound_tariff_update"))
    return changes.base_year_update(trade, crosswalks(spark, root, schedules=(old, new)), old, new,
                                    REPORT_YEAR - 1, REPORT_YEAR)


def _bound_run(year: int, lines: str) -> str:
    ctes = R.rollup_ctes(where=f"t.year = {year} AND t.indicator = 'Imports'", own=False, schedule="c_bound")
    rates = CLEANED_BOUND_CTE.replace("bound_tariff_lines", lines)
    return ctes.replace("WITH ", "WITH " + rates + ",", 1) + R.merged("sam_rows", "WORLD")


BASE_YEAR_UPDATE_SQL = f"""
WITH a AS ({_bound_run(2022, "bound_tariff_lines")}), b AS ({_bound_run(2022, "bound_tariff_update")}),
c AS ({_bound_run(2023, "bound_tariff_update")}),
r AS (SELECT sam, coalesce(a.trade_value, 0) AS old_value, coalesce(c.trade_value, 0) AS new_value,
             coalesce(a.tariff, 0) AS old_tariff, coalesce(c.tariff, 0) AS new_tariff, coalesce(b.tariff, 0) AS mid
      FROM a FULL JOIN c USING (sam) LEFT JOIN b USING (sam))
SELECT sam, old_value, new_value, old_tariff, new_tariff,
       CASE WHEN abs(mid - old_tariff) < 1e-9 THEN 0 ELSE mid - old_tariff END AS rate_part,
       CASE WHEN abs(new_tariff - mid) < 1e-9 THEN 0 ELSE new_tariff - mid END AS mix_part FROM r"""


def free_trade_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per partner and sector: the import tariff if that partner's goods entered free of duty."""
    sched = table(spark, root, "tariff_schedule")
    trade = table(spark, root, "trade_flows").where((F.col("year") == REPORT_YEAR) & (F.col("indicator") == IMPORTS))
    return changes.free_trade_scan(sector_rollup(trade, crosswalks(spark, root, schedules=(sched,)), sched))


# Each partner's scenario is run by itself: the sector's rates are averaged again with that partner's at 0.
FREE_TRADE_SCAN_SQL = R.rollup_ctes(where="t.year = 2023 AND t.indicator = 'Imports'") + f""",
base AS (SELECT sam, {R.weighted('tariff', 'trade_value')} AS base_tariff FROM sam_rows GROUP BY sam),
free AS (SELECT p.partner_name, p.sam, {R.weighted(
    '(CASE WHEN o.partner_name = p.partner_name THEN 0 ELSE o.tariff END)', 'o.trade_value')} AS free_tariff
         FROM sam_rows p JOIN sam_rows o ON o.sam = p.sam GROUP BY p.partner_name, p.sam)
SELECT s.partner_name, s.sam, s.trade_value, b.base_tariff, f.free_tariff, b.base_tariff - f.free_tariff AS tariff_cut
FROM sam_rows s JOIN base b ON b.sam = s.sam JOIN free f ON f.sam = s.sam AND f.partner_name = s.partner_name"""


def link_update_effect(spark: SparkSession, root: str) -> DataFrame:
    """The trade that sectors gain and lose when the next HS-to-CPC correspondence is deployed."""
    maps = table(spark, root, "sector_maps").where(F.col("map_id") == DEFAULT_MAP)
    return changes.link_update_effect(
        _trade_of_year(spark, root), table(spark, root, "hs_cpc_links"),
        clean_concordance(table(spark, root, "hs_cpc_lines")), flatten_sector_map(maps))


def _placed(links: str) -> str:
    """Value per flow, code and sector over the table ``links``, row by row."""
    return f"""
    SELECT t.indicator, t.product_code, f.sam,
           sum(t.value / coalesce(l.n, 1)) AS value
    FROM trade_flows t
    LEFT JOIN (SELECT hs6, cpc, count(*) OVER (PARTITION BY hs6) AS n FROM {links}) l ON l.hs6 = t.product_code
    LEFT JOIN (SELECT c.cpc, arg_max(p.sam, length(p.p) * 1000000 + p.sector_pos) AS sam
               FROM (SELECT DISTINCT cpc FROM {links}) c
               JOIN (SELECT sam, sector_pos, unnest(cpc_prefixes) AS p FROM sector_maps WHERE map_id = 'coarse-22') p
                 ON starts_with(c.cpc, p.p) GROUP BY c.cpc) f ON f.cpc = l.cpc
    WHERE t.year = 2023 GROUP BY ALL"""


LINK_UPDATE_EFFECT_SQL = f"""
WITH {CLEANED_LINKS_CTE}, o AS ({_placed("hs_cpc_links")}), n AS ({_placed("c_links")}),
d AS (SELECT coalesce(o.indicator, n.indicator) AS indicator, coalesce(o.sam, n.sam) AS sam,
             coalesce(o.value, 0) AS ov, coalesce(n.value, 0) AS nv
      FROM o FULL JOIN n ON o.indicator = n.indicator AND o.product_code = n.product_code
                        AND coalesce(o.sam, '?') = coalesce(n.sam, '?'))
SELECT indicator, sam, sum(ov) AS old_value, sum(nv) AS new_value,
       sum(CASE WHEN nv - ov >= 0.01 THEN nv - ov ELSE 0 END) AS gained_value,
       sum(CASE WHEN ov - nv >= 0.01 THEN ov - nv ELSE 0 END) AS lost_value
FROM d GROUP BY indicator, sam"""


def sector_map_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The part of each sector's trade that every sector of another mapping takes."""
    maps = table(spark, root, "sector_maps")
    map_ids = sorted(r.map_id for r in maps.select("map_id").distinct().collect())  # a few mappings
    return changes.sector_map_bridge(_trade_of_year(spark, root), table(spark, root, "hs_cpc_links"),
                                     flatten_sector_map(maps), map_ids)


SECTOR_MAP_BRIDGE_SQL = "WITH " + R.lookup("true").lstrip(",\n") + """,
places AS (SELECT m.map_id, c.cpc, b.sam FROM (SELECT DISTINCT map_id FROM sector_maps) m CROSS JOIN codes c
           LEFT JOIN best b ON b.map_id = m.map_id AND b.cpc = c.cpc),
parts AS (SELECT t.indicator, l.cpc, t.value / l.n AS value FROM trade_flows t
          JOIN (SELECT hs6, cpc, count(*) OVER (PARTITION BY hs6) AS n FROM hs_cpc_links) l ON l.hs6 = t.product_code
          WHERE t.year = 2023),
s AS (SELECT o.map_id AS old_map, n.map_id AS new_map, p.indicator, o.sam AS old_sam, n.sam AS new_sam,
             sum(p.value) AS trade_value
      FROM parts p JOIN places o ON o.cpc = p.cpc JOIN places n ON n.cpc = p.cpc AND n.map_id <> o.map_id GROUP BY ALL)
SELECT *, trade_value / nullif(sum(trade_value) OVER (PARTITION BY old_map, new_map, indicator, old_sam), 0)
       AS old_share FROM s"""
