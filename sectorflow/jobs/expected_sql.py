"""Building blocks of the DuckDB statements that state what the jobs return.

The jobs' tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the rows.  They
restate each rule in plain SQL, row by row (a literal split per link row, a
prefix match by ``starts_with``), independent of the Spark plans.
"""

from __future__ import annotations

# The top partners of trade_flows by row count, ties to the smaller name.
TOP1 = ("(SELECT partner_name FROM trade_flows WHERE partner_name IS NOT NULL "
        "GROUP BY partner_name ORDER BY count(*) DESC, partner_name LIMIT 1)")
TOP2 = ("(SELECT partner_name FROM trade_flows WHERE partner_name IS NOT NULL "
        "GROUP BY partner_name ORDER BY count(*) DESC, partner_name LIMIT 2)")
TOP2_RANKED = ("(SELECT partner_name, row_number() OVER (ORDER BY count(*) DESC, partner_name)"
               " AS k FROM trade_flows WHERE partner_name IS NOT NULL GROUP BY partner_name"
               " ORDER BY 2 LIMIT 2)")

INTERMEDIATE_CODES = """
inter AS (SELECT DISTINCT unnest(hs6_codes) AS code FROM end_use_lists
          WHERE category = 'Intermediate')"""


def weighted(rate: str, value: str) -> str:
    """Weighted mean of ``rate`` by positive ``value``, 0 without any; exact when rates agree."""
    r = f"CASE WHEN {value} > 0 THEN coalesce({rate}, 0) END"
    return (f"coalesce(CASE WHEN min({r}) = max({r}) THEN min({r}) ELSE"
            f" sum(CASE WHEN {value} > 0 THEN coalesce({rate}, 0) * {value} END)"
            f" / sum(CASE WHEN {value} > 0 THEN {value} END) END, 0)")


def override_rates(schedule: str = "tariff_schedule", own: bool = True) -> str:
    """CTEs ``own_r`` and ``world_r``: lowest non-null rate per key."""
    own_sql = (f"own_r AS (SELECT indicator, partner_name, product_code, min(value) AS r "
               f"FROM {schedule} WHERE value IS NOT NULL AND partner_name <> 'WORLD' "
               f"GROUP BY ALL)" if own else
               "own_r AS (SELECT NULL::VARCHAR AS indicator, NULL::VARCHAR AS partner_name, "
               "NULL::VARCHAR AS product_code, NULL::DOUBLE AS r WHERE false)")
    return f"""
{own_sql},
world_r AS (SELECT indicator, product_code, min(value) AS r FROM {schedule}
            WHERE value IS NOT NULL AND partner_name = 'WORLD' GROUP BY ALL)"""


def rated_trade(where: str = "true", rate: str | None = None) -> str:
    """CTE ``rated``: trade rows with the override rate (or a constant ``rate``)."""
    if rate is not None:
        return f"""
rated AS (SELECT t.*, {rate}::DOUBLE AS tariff FROM trade_flows t WHERE {where})"""
    return f"""
rated AS (SELECT t.*, coalesce(o.r, w.r) AS tariff FROM trade_flows t
          LEFT JOIN own_r o ON o.indicator = t.indicator AND o.partner_name = t.partner_name
                           AND o.product_code = t.product_code
          LEFT JOIN world_r w ON w.indicator = t.indicator AND w.product_code = t.product_code
          WHERE {where})"""


def zeroed(source: str = "rated", exempt: bool = True) -> str:
    """CTE ``zeroed``: the intermediate exemption and missing import rates as 0."""
    inter = "WHEN product_code IN (SELECT code FROM inter) THEN 0 " if exempt else ""
    return f"""
zeroed AS (SELECT * REPLACE (CASE WHEN indicator = 'Imports'
                                  THEN CASE {inter}WHEN tariff IS NULL THEN 0 ELSE tariff END
                                  ELSE tariff END AS tariff) FROM {source})"""


HS6 = """
hs6 AS (SELECT indicator, year, partner_name, product_code, sum(value) AS trade_value,
               coalesce(min(tariff), 0) AS tariff FROM zeroed GROUP BY ALL)"""

SPLIT = """
links_n AS (SELECT hs6, cpc, count(*) OVER (PARTITION BY hs6) AS n FROM hs_cpc_links),
split AS (SELECT h.indicator, h.year, h.partner_name, h.product_code, l.cpc,
                 h.trade_value / coalesce(l.n, 1) AS trade_value, h.tariff
          FROM hs6 h LEFT JOIN links_n l ON l.hs6 = h.product_code)"""

CPC = f"""
cpc_rows AS (SELECT indicator, year, partner_name, cpc, sum(trade_value) AS trade_value,
                    {weighted('tariff', 'trade_value')} AS tariff
             FROM split WHERE cpc IS NOT NULL GROUP BY ALL)"""


def lookup(maps: str = "map_id = 'coarse-22'") -> str:
    """CTE ``best``: sector of each correspondence CPC code by longest prefix, per map."""
    return f"""
flat AS (SELECT map_id, sector_pos, sam, unnest(cpc_prefixes) AS p FROM sector_maps
         WHERE {maps}),
codes AS (SELECT DISTINCT cpc FROM hs_cpc_links),
best AS (SELECT f.map_id, c.cpc, arg_max(f.sam, length(f.p) * 1000000 + f.sector_pos) AS sam,
                max(length(f.p)) AS prefix_len
         FROM codes c JOIN flat f ON starts_with(c.cpc, f.p) GROUP BY f.map_id, c.cpc)"""


SAM = f"""
sam_rows AS (SELECT c.indicator, c.year, c.partner_name, b.sam, sum(c.trade_value) AS trade_value,
                    {weighted('c.tariff', 'c.trade_value')} AS tariff
             FROM cpc_rows c JOIN best b ON b.cpc = c.cpc GROUP BY ALL)"""


def rollup_ctes(where: str = "true", rate: str | None = None, exempt: bool = True,
                maps: str = "map_id = 'coarse-22'", schedule: str = "tariff_schedule",
                own: bool = True) -> str:
    """All CTEs from trade to per-partner sector rows ``sam_rows``."""
    parts = [INTERMEDIATE_CODES]
    if rate is None:
        parts.append(override_rates(schedule, own))
    parts += [rated_trade(where, rate), zeroed("rated", exempt), HS6, SPLIT, CPC, lookup(maps), SAM]
    return "WITH " + ",".join(parts)


def merged(source: str, label: str, keys: str = "indicator, year") -> str:
    """Select merging partner rows of ``source`` per ``keys`` and sector under ``label``."""
    return f"""
SELECT {keys}, '{label}' AS partner_name, sam, sum(trade_value) AS trade_value,
       {weighted('tariff', 'trade_value')} AS tariff
FROM {source} GROUP BY {keys}, sam"""
