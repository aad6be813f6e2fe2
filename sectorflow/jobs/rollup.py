"""Roll-up jobs: every step from trade rows to per-partner sector rows.

Each job reads the input tables of a folder and returns one DataFrame.  The
``*_SQL`` constants beside them state the same result in DuckDB SQL over the
same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.common import REPORT_YEAR, crosswalks, table, top_partners
from sectorflow.operators import crosswalk as X
from sectorflow.operators import rollup as U
from sectorflow.operators import tariffs as T
from sectorflow.plans import pipeline
from sectorflow.plans.reports import world_report_all_maps
from sectorflow.plans.pipeline import (
    RateSpec, product_rows, sector_rollup,
)
from sectorflow.sources.readers import flatten_sector_map, load_code_set

FINE_MAP = "fine-400"


def _trade(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trade_flows")


def _schedule(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "tariff_schedule")


def _intermediates(spark: SparkSession, root: str) -> DataFrame:
    return load_code_set(table(spark, root, "end_use_lists"))


# --- rate attachment -------------------------------------------------------

def merge_trade_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Every trade row with one rate: its partner's own rate, else WORLD, else null."""
    return T.merge_trade_tariffs(_trade(spark, root), _schedule(spark, root))


MERGE_TRADE_TARIFFS_SQL = "WITH " + R.override_rates().lstrip(",\n") + "," + R.rated_trade() + \
    "\nSELECT indicator, year, partner_name, product_code, value, tariff FROM rated"


def merge_trade_tariffs_stack(spark: SparkSession, root: str) -> DataFrame:
    """Every trade row repeated once per matching WORLD or own schedule row."""
    return T.merge_trade_tariffs_stack(_trade(spark, root), _schedule(spark, root))


MERGE_TRADE_TARIFFS_STACK_SQL = """
SELECT t.indicator, t.year, t.partner_name, t.product_code, t.value, s.value AS tariff
FROM trade_flows t LEFT JOIN tariff_schedule s
  ON s.indicator = t.indicator AND s.product_code = t.product_code
 AND (s.partner_name = t.partner_name OR s.partner_name = 'WORLD')"""


def zero_intermediate_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Rated trade rows with intermediate imports exempt and missing import rates 0."""
    rated = T.merge_trade_tariffs(_trade(spark, root), _schedule(spark, root))
    return T.zero_intermediate_tariffs(rated, _intermediates(spark, root))


ZERO_INTERMEDIATE_TARIFFS_SQL = "WITH " + R.INTERMEDIATE_CODES + "," + R.override_rates() + \
    "," + R.rated_trade() + "," + R.zeroed() + \
    "\nSELECT indicator, year, partner_name, product_code, value, tariff FROM zeroed"


def expand_world_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """The literal wildcard schedule: WORLD rates copied to every trading partner."""
    return T.expand_world_tariffs(_schedule(spark, root), T.trading_partners(_trade(spark, root)))


EXPAND_WORLD_TARIFFS_SQL = """
SELECT s.indicator, p.partner_name, s.product_code, s.value
FROM tariff_schedule s, (SELECT DISTINCT partner_name FROM trade_flows) p
WHERE s.partner_name = 'WORLD'
UNION ALL
SELECT indicator, partner_name, product_code, value FROM tariff_schedule
WHERE partner_name <> 'WORLD'"""


def uniform_tariffs(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """The default schedule of a year: 100% WORLD on every traded flow and code."""
    return T.uniform_tariffs(_trade(spark, root), year)


UNIFORM_TARIFFS_SQL = """
SELECT DISTINCT indicator, 'WORLD' AS partner_name, product_code, 100.0 AS value
FROM trade_flows WHERE year = 2023"""


def partner_tariffs(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Scenario schedule: the two busiest partners at 10% and 20% on the codes they import."""
    trade = _trade(spark, root)
    p1, p2 = top_partners(trade, 2)
    return T.partner_tariffs(trade, year, {p1: 10.0, p2: 20.0})


PARTNER_TARIFFS_SQL = f"""
SELECT DISTINCT 'Imports' AS indicator, t.partner_name, t.product_code,
       CASE WHEN p.k = 1 THEN 10.0 ELSE 20.0 END AS value
FROM trade_flows t JOIN {R.TOP2_RANKED} p ON p.partner_name = t.partner_name
WHERE t.year = 2023 AND t.indicator = 'Imports'"""


def filter_trade(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows of the two busiest partners, every year, rows unchanged."""
    trade = _trade(spark, root)
    return pipeline.filter_trade(trade, years=None, partners=top_partners(trade, 2, all_needed=False))


FILTER_TRADE_SQL = f"SELECT * FROM trade_flows WHERE partner_name IN {R.TOP2}"


def tariff_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Schedule keys with repeated rows or partner rates overlapping a WORLD rate."""
    return T.tariff_key_conflicts(_schedule(spark, root))


TARIFF_KEY_CONFLICTS_SQL = """
WITH k AS (SELECT indicator, partner_name, product_code, count(*) AS n_rows,
                  count(DISTINCT value) AS n_rates FROM tariff_schedule GROUP BY ALL),
w AS (SELECT DISTINCT indicator, product_code FROM tariff_schedule WHERE partner_name = 'WORLD')
SELECT k.*, (k.partner_name <> 'WORLD' AND w.product_code IS NOT NULL) AS world_overlap
FROM k LEFT JOIN w ON w.indicator = k.indicator AND w.product_code = k.product_code
WHERE k.n_rows >= 2 OR (k.partner_name <> 'WORLD' AND w.product_code IS NOT NULL)"""


# --- roll-up levels ---------------------------------------------------------

def _products(spark: SparkSession, root: str) -> DataFrame:
    return product_rows(
        _trade(spark, root), _intermediates(spark, root), [RateSpec(schedule=_schedule(spark, root))]
    )


def aggregate_by_hs6(spark: SparkSession, root: str) -> DataFrame:
    """Trade summed per flow, year, partner and product, carrying its exempted rate."""
    return _products(spark, root)


_HS6_CTES = "WITH " + R.INTERMEDIATE_CODES + "," + R.override_rates() + "," + R.rated_trade() + \
    "," + R.zeroed() + "," + R.HS6
AGGREGATE_BY_HS6_SQL = _HS6_CTES + "\nSELECT * FROM hs6"


def map_hs6_to_cpc(spark: SparkSession, root: str) -> DataFrame:
    """Product rows split equally over their CPC link rows; unlinked rows keep a null CPC."""
    return X.map_hs6_to_cpc(_products(spark, root), table(spark, root, "hs_cpc_links"))


MAP_HS6_TO_CPC_SQL = _HS6_CTES + "," + R.SPLIT + "\nSELECT * FROM split"


def aggregate_by_cpc(spark: SparkSession, root: str) -> DataFrame:
    """Split rows rolled up per CPC code with a value-weighted tariff."""
    sched = _schedule(spark, root)
    cw = crosswalks(spark, root, schedules=(sched,))
    products = product_rows(_trade(spark, root), cw.intermediates,
                            [RateSpec(schedule=sched, broadcast=cw.schedule_broadcast(sched))],
                            cw.broadcast)
    return U.rollup_hs6_to_cpc(products, cw.weights, broadcast=cw.broadcast)


AGGREGATE_BY_CPC_SQL = _HS6_CTES + "," + R.SPLIT + "," + R.CPC + "\nSELECT * FROM cpc_rows"


def _fine_cpc_rows(spark: SparkSession, root: str):
    sched = _schedule(spark, root)
    cw = crosswalks(spark, root, FINE_MAP, schedules=(sched,))
    products = product_rows(_trade(spark, root), cw.intermediates,
                            [RateSpec(schedule=sched, broadcast=cw.schedule_broadcast(sched))],
                            cw.broadcast)
    return U.rollup_hs6_to_cpc(products, cw.weights, broadcast=cw.broadcast), cw


def map_cpc_to_sam(spark: SparkSession, root: str) -> DataFrame:
    """CPC rows tagged with their fine-400 sector by longest prefix; row count unchanged."""
    cpc, cw = _fine_cpc_rows(spark, root)
    return X.map_cpc_to_sam(cpc, cw.lookup, broadcast=cw.broadcast)


MAP_CPC_TO_SAM_SQL = _HS6_CTES + "," + R.SPLIT + "," + R.CPC + "," + \
    R.lookup("map_id = 'fine-400'") + \
    "\nSELECT c.*, b.sam FROM cpc_rows c LEFT JOIN best b ON b.cpc = c.cpc"


def aggregate_by_sam(spark: SparkSession, root: str) -> DataFrame:
    """CPC rows rolled up per fine-400 sector with a value-weighted tariff."""
    cpc, cw = _fine_cpc_rows(spark, root)
    return U.rollup_cpc_to_sam(cpc, cw.lookup, broadcast=cw.broadcast)


AGGREGATE_BY_SAM_SQL = R.rollup_ctes(maps="map_id = 'fine-400'") + "\nSELECT * FROM sam_rows"


def aggregate_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per-partner fine-400 sector rows merged per flow, year and sector as AGG_COUNTRY."""
    return U.aggregate_countries(aggregate_by_sam(spark, root), U.AGG_COUNTRY)


AGGREGATE_COUNTRIES_SQL = R.rollup_ctes(maps="map_id = 'fine-400'") + \
    R.merged("sam_rows", "AGG_COUNTRY")


def product_weighted_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Trade-weighted tariff of each product across partners, per flow and year."""
    return U.product_weighted_tariff(_products(spark, root))


PRODUCT_WEIGHTED_TARIFF_SQL = _HS6_CTES + f"""
SELECT indicator, year, product_code, sum(trade_value) AS trade_value,
       {R.weighted('tariff', 'trade_value')} AS tariff
FROM hs6 GROUP BY ALL"""


# --- whole roll-ups ----------------------------------------------------------

def sector_rollup_all(spark: SparkSession, root: str) -> DataFrame:
    """Per flow, year, partner and coarse-22 sector: value and weighted tariff, all years."""
    sched = _schedule(spark, root)
    return sector_rollup(_trade(spark, root), crosswalks(spark, root, schedules=(sched,)), sched)


SECTOR_ROLLUP_ALL_SQL = R.rollup_ctes() + "\nSELECT * FROM sam_rows"


def sector_rollup_stack(spark: SparkSession, root: str) -> DataFrame:
    """The per-partner roll-up under the literal attachment: overlaps count twice."""
    sched = _schedule(spark, root)
    return sector_rollup(_trade(spark, root), crosswalks(spark, root, schedules=(sched,)), sched,
                         mode="stack")


SECTOR_ROLLUP_STACK_SQL = "WITH " + R.INTERMEDIATE_CODES + """,
rated AS (SELECT t.*, s.value AS tariff,
                 CASE WHEN s.partner_name IS NULL THEN NULL
                      WHEN s.partner_name = 'WORLD' THEN 0 ELSE 1 END AS rk
          FROM trade_flows t LEFT JOIN tariff_schedule s
            ON s.indicator = t.indicator AND s.product_code = t.product_code
           AND (s.partner_name = t.partner_name OR s.partner_name = 'WORLD'))""" + "," + \
    R.zeroed() + """,
hs6 AS (SELECT indicator, year, partner_name, product_code, sum(value) AS trade_value,
               coalesce(arg_min(tariff, rk * 1e9 + tariff) FILTER (WHERE tariff IS NOT NULL), 0)
               AS tariff FROM zeroed GROUP BY ALL)""" + "," + R.SPLIT + "," + R.CPC + "," + \
    R.lookup() + "," + R.SAM + "\nSELECT * FROM sam_rows"


def world_sector_series(spark: SparkSession, root: str) -> DataFrame:
    """WORLD sector rows for every year: all partners merged, own rates overriding."""
    rows = sector_rollup_all(spark, root)
    return U.aggregate_countries(rows, T.WORLD)


WORLD_SECTOR_SERIES_SQL = R.rollup_ctes() + R.merged("sam_rows", "WORLD")


def cpc_sector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every correspondence CPC code resolved to its sector under each mapping."""
    maps = table(spark, root, "sector_maps")
    map_ids = [r.map_id for r in maps.select("map_id").distinct().collect()]
    return X.cpc_sector_lookup(table(spark, root, "hs_cpc_links").select("cpc"),
                               flatten_sector_map(maps), sorted(map_ids))


CPC_SECTOR_LOOKUP_SQL = "WITH " + R.lookup("true").lstrip(",\n") + """,
grid AS (SELECT m.map_id, c.cpc FROM (SELECT DISTINCT map_id FROM sector_maps) m, codes c)
SELECT g.map_id, g.cpc, b.sam, b.prefix_len::INTEGER AS prefix_len
FROM grid g LEFT JOIN best b ON b.map_id = g.map_id AND b.cpc = g.cpc"""


def flatten_sector_map_job(spark: SparkSession, root: str) -> DataFrame:
    """Every mapping flattened to one row per listed prefix, in file order."""
    return flatten_sector_map(table(spark, root, "sector_maps")).drop("sector_pos")


FLATTEN_SECTOR_MAP_SQL = """
WITH s AS (SELECT *, coalesce(sum(len(cpc_prefixes)) OVER (PARTITION BY map_id ORDER BY sector_pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sector_maps),
e AS (SELECT map_id, sam, off, unnest(cpc_prefixes) AS cpc_prefix,
             unnest(range(len(cpc_prefixes))) AS pos FROM s)
SELECT map_id, (off + pos)::BIGINT AS ordinal, cpc_prefix, sam FROM e"""


def duplicate_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Prefixes listed more than once in a mapping, and the sector that wins them."""
    return X.duplicate_prefixes(flatten_sector_map(table(spark, root, "sector_maps")))


DUPLICATE_PREFIXES_SQL = """
WITH f AS (SELECT map_id, sector_pos, sam, unnest(cpc_prefixes) AS cpc_prefix FROM sector_maps)
SELECT map_id, cpc_prefix, count(*) AS n_listings, list_sort(list_distinct(list(sam))) AS sectors,
       arg_max(sam, sector_pos) AS winner
FROM f GROUP BY map_id, cpc_prefix HAVING count(*) >= 2"""


def split_hs6_codes(spark: SparkSession, root: str) -> DataFrame:
    """HS6 codes whose value divides over several CPC link rows."""
    return X.split_hs6_codes(table(spark, root, "hs_cpc_links"))


SPLIT_HS6_CODES_SQL = """
SELECT hs6, count(*) AS n_links, count(DISTINCT cpc) AS n_cpc,
       list_sort(list_distinct(list(cpc))) AS cpcs
FROM hs_cpc_links GROUP BY hs6 HAVING count(*) >= 2"""


def sector_report_by_map(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """The uniform WORLD report of a year under every mapping at once, tagged by map_id."""
    return world_report_all_maps(spark, _trade(spark, root), crosswalks(spark, root, None), year)


SECTOR_REPORT_BY_MAP_SQL = R.rollup_ctes(where="t.year = 2023", rate="100", maps="true").replace(
    "sam_rows AS (SELECT c.indicator", "sam_rows AS (SELECT b.map_id, c.indicator"
) + R.merged("sam_rows", "WORLD", "map_id, indicator, year")


def sector_report_activity_map(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """The uniform WORLD report of a year by activity (industry), for every activity mapping."""
    return world_report_all_maps(spark, _trade(spark, root),
                                 crosswalks(spark, root, None, maps="activity_maps"), year)


SECTOR_REPORT_ACTIVITY_MAP_SQL = SECTOR_REPORT_BY_MAP_SQL.replace("sector_maps", "activity_maps")


