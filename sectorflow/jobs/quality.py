"""Data-quality jobs over the input tables and raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.common import REPORT_YEAR, crosswalks, table, top_partners
from sectorflow.operators import cleaning as C
from sectorflow.operators import quality as Q
from sectorflow.operators.tariffs import merge_trade_tariffs
from sectorflow.sources.readers import load_tariffs, table_path


def _trade(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trade_flows")


def _request(trade: DataFrame) -> list[str]:
    """The checked request: the busiest partner, its lower-cased form and an unknown name."""
    (p1,) = top_partners(trade, 1)
    return [p1, p1.lower(), "NOWHERE LAND"]


def validate_trade_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Findings of a 2023 request against trade: unknown partners, a missing year."""
    trade = _trade(spark, root)
    return Q.validate_trade_inputs(trade, _request(trade), REPORT_YEAR)


VALIDATE_TRADE_INPUTS_SQL = f"""
WITH p AS (SELECT list_sort(list(DISTINCT partner_name)) AS av FROM trade_flows
           WHERE partner_name IS NOT NULL),
y AS (SELECT list_transform(list_sort(list(DISTINCT year)), lambda x: x::VARCHAR) AS av,
             list_contains(list(DISTINCT year), 2023) AS has FROM trade_flows WHERE year IS NOT NULL),
req AS (SELECT DISTINCT v FROM (SELECT {R.TOP1} AS v UNION ALL SELECT lower({R.TOP1})
                                UNION ALL SELECT 'NOWHERE LAND'))
SELECT 'partner' AS check_name, req.v AS value, p.av AS available FROM req, p
WHERE NOT list_contains(p.av, req.v)
UNION ALL
SELECT 'year', '2023', y.av FROM y WHERE NOT coalesce(y.has, false)"""


def validate_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the tariff schedule against the four report rules, for the busiest partner."""
    trade = _trade(spark, root)
    (p1,) = top_partners(trade, 1)
    return Q.validate_tariffs(spark, load_tariffs(spark, table_path(root, "tariff_schedule")),
                              [p1])


VALIDATE_TARIFFS_SQL = f"""
SELECT 'indicator' AS rule, indicator AS value, count(*) AS n_rows FROM tariff_schedule
WHERE indicator IS NULL OR indicator NOT IN ('Imports', 'Exports') GROUP BY indicator
UNION ALL
SELECT 'partner', partner_name, count(*) FROM tariff_schedule
WHERE partner_name IS NULL OR partner_name NOT IN ('WORLD', {R.TOP1}) GROUP BY partner_name
UNION ALL
SELECT 'code', product_code, count(*) FROM tariff_schedule
WHERE product_code IS NULL OR length(product_code) <> 6 GROUP BY product_code"""


def check_partners(spark: SparkSession, root: str) -> DataFrame:
    """Whether each requested name occurs as a trade partner; never fails."""
    trade = _trade(spark, root)
    p1, p2 = top_partners(trade, 2)
    return Q.check_partners(spark, trade, [p1, p2, "WORLD", p1.lower()])


CHECK_PARTNERS_SQL = f"""
WITH n AS (SELECT DISTINCT name FROM (SELECT partner_name AS name FROM {R.TOP2}
           UNION ALL SELECT 'WORLD' UNION ALL SELECT lower({R.TOP1})))
SELECT name, name IN (SELECT partner_name FROM trade_flows WHERE partner_name IS NOT NULL) AS found
FROM n"""


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per flow and year: value lost without a CPC link or a coarse-22 sector; split codes."""
    cw = crosswalks(spark, root)
    return Q.mapping_coverage(_trade(spark, root), table(spark, root, "hs_cpc_links"), cw.lookup,
                              broadcast=cw.broadcast)


MAPPING_COVERAGE_SQL = "WITH " + R.lookup().lstrip(",\n") + """,
ln AS (SELECT hs6, cpc, count(*) OVER (PARTITION BY hs6) AS n FROM hs_cpc_links),
facts AS (SELECT ln.hs6, max(ln.n) AS n,
                 sum(CASE WHEN b.sam IS NULL THEN 1.0 / ln.n ELSE 0 END) AS lost
          FROM ln LEFT JOIN best b ON b.cpc = ln.cpc GROUP BY ln.hs6)
SELECT t.indicator, t.year, sum(t.value) AS total_value,
       coalesce(sum(CASE WHEN f.n IS NULL THEN t.value END), 0) AS no_cpc_value,
       coalesce(sum(t.value * f.lost), 0) AS no_sam_value,
       count(DISTINCT CASE WHEN f.n IS NULL THEN t.product_code END) AS no_cpc_codes,
       count(DISTINCT CASE WHEN f.n >= 2 THEN t.product_code END) AS split_codes
FROM trade_flows t LEFT JOIN facts f ON f.hs6 = t.product_code
GROUP BY t.indicator, t.year"""


def unmapped_trade_codes(spark: SparkSession, root: str) -> DataFrame:
    """Traded codes without any CPC link, with the value dropped from sector results."""
    return Q.unmapped_trade_codes(_trade(spark, root), table(spark, root, "hs_cpc_links"))


UNMAPPED_TRADE_CODES_SQL = """
SELECT indicator, product_code, sum(value) AS trade_value, count(DISTINCT partner_name) AS n_partners
FROM trade_flows WHERE product_code NOT IN (SELECT hs6 FROM hs_cpc_links)
GROUP BY indicator, product_code"""


def unrated_trade(spark: SparkSession, root: str) -> DataFrame:
    """Per flow and year: value and codes no schedule rate reaches, before the exemption."""
    rated = merge_trade_tariffs(_trade(spark, root), table(spark, root, "tariff_schedule"))
    return Q.unrated_trade(rated)


UNRATED_TRADE_SQL = "WITH " + R.override_rates().lstrip(",\n") + "," + R.rated_trade() + """
SELECT indicator, year, count(*) AS n_rows, sum(value) AS total_value,
       coalesce(sum(CASE WHEN tariff IS NULL THEN value END), 0) AS unrated_value,
       count(DISTINCT CASE WHEN tariff IS NULL THEN product_code END) AS unrated_codes
FROM rated GROUP BY indicator, year"""


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade lines delivered more than once."""
    return Q.redelivered_lines(table(spark, root, "trade_extract"))


REDELIVERED_LINES_SQL = """
SELECT line_id, count(*) AS n_copies, min(extract_ts)::TIMESTAMP AS first_ts,
       max(extract_ts)::TIMESTAMP AS last_ts
FROM trade_extract GROUP BY line_id HAVING count(*) >= 2"""


def late_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per trade year: kept raw lines, and lines and value delivered over 90 days late."""
    return C.late_trade_lines(table(spark, root, "trade_extract"), 90)


LATE_TRADE_LINES_SQL = """
WITH k AS (SELECT trd_yr::BIGINT AS year, replace(value_sr, ',', '')::DOUBLE AS value,
                  floor((epoch(extract_ts) - epoch(make_timestamptz(trd_yr::BIGINT + 1, 1, 1, 0, 0, 0,
                        'UTC'))) / 86400)::BIGINT AS delay
           FROM trade_extract
           WHERE commodtiy_code IS NOT NULL AND value_sr IS NOT NULL AND country_desc_en IS NOT NULL
             AND trd_desc_en IS NOT NULL AND trd_desc_en <> 'Rexports')
SELECT year, count(*) AS n_lines, count(*) FILTER (WHERE delay > 90) AS n_late,
       coalesce(sum(value) FILTER (WHERE delay > 90), 0) AS late_value, max(delay) AS max_delay_days
FROM k GROUP BY year"""


def partner_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw partner names that differ only by case or surrounding white space."""
    return Q.partner_name_variants(table(spark, root, "trade_extract"))


PARTNER_NAME_VARIANTS_SQL = """
WITH s AS (SELECT country_desc_en AS name, count(*) AS n,
                  upper(regexp_replace(country_desc_en, '^\\s+|\\s+$', '', 'g')) AS norm
           FROM trade_extract WHERE country_desc_en IS NOT NULL GROUP BY country_desc_en)
SELECT norm, list_sort(list(name)) AS variants, sum(n)::BIGINT AS n_lines
FROM s GROUP BY norm HAVING count(*) >= 2"""

