"""SQL jobs: registering tables, parameterised SQL queries and exporting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.common import REPORT_YEAR, table, top_partners
from sectorflow.jobs.rollup import sector_rollup_all
from sectorflow.operators.cleaning import clean_bound_tariffs
from sectorflow.plans import sql as S
from sectorflow.session import work_dir
from sectorflow.sources.catalog import register_tables as register
from sectorflow.sources.readers import load_code_set, table_path
from sectorflow.sources.schemas import SECTOR_ROWS
from sectorflow.sources.sinks import export_result as export, read_exported


def _views(spark: SparkSession, root: str, trade: str = "trade", rates: str = "bound_rates"
           ) -> None:
    """Session views over the folder: cleaned trade, and bound rates cleaned from raw lines."""
    table(spark, root, "trade_flows").createOrReplaceTempView(trade)
    clean_bound_tariffs(table(spark, root, "bound_tariff_lines"), with_keys=False) \
        .createOrReplaceTempView(rates)


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the folder's trade (recreated) and rates (if absent) as SQL tables."""
    return register(spark, table_path(root, "trade_flows"), table_path(root, "tariff_schedule"),
                    trade_table="trade_flows", rates_table="tariff_schedule")


def sql_trade_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows of 2022 and 2023 for the busiest partner, by a parameterised SQL query."""
    _views(spark, root, trade="sf_trade")
    (p1,) = top_partners(table(spark, root, "trade_flows"), 1)
    return S.sql_trade_filter(spark, [2022, 2023], p1, trade_table="sf_trade")


SQL_TRADE_FILTER_SQL = f"""
SELECT * FROM trade_flows WHERE year IN (2022, 2023) AND partner_name = {R.TOP1}"""


def sql_tariff_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Bound rates of every code in the Capital end-use list, by SQL."""
    _views(spark, root, trade="sf_trade", rates="sf_bound_rates")
    codes = load_code_set(table(spark, root, "end_use_lists"), "Capital")
    return S.sql_tariff_lookup(spark, codes, rates_table="sf_bound_rates")


SQL_TARIFF_LOOKUP_SQL = """
WITH r AS (SELECT CASE WHEN length(product_code) >= 6 THEN product_code
                       ELSE lpad(product_code, 6, '0') END AS product_code,
                  avg(coalesce(value, 0)) AS value
           FROM bound_tariff_lines WHERE product_code <> '999999' GROUP BY ALL)
SELECT product_code, value FROM r
WHERE product_code IN (SELECT unnest(hs6_codes) FROM end_use_lists WHERE category = 'Capital')"""


def sql_trade_with_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """2023 trade joined to bound rates on the product code only, by SQL."""
    _views(spark, root, trade="sf_trade", rates="sf_bound_rates")
    return S.sql_trade_with_tariffs(spark, REPORT_YEAR, trade_table="sf_trade",
                                    rates_table="sf_bound_rates")


SQL_TRADE_WITH_TARIFFS_SQL = """
WITH r AS (SELECT CASE WHEN length(product_code) >= 6 THEN product_code
                       ELSE lpad(product_code, 6, '0') END AS product_code,
                  avg(coalesce(value, 0)) AS value
           FROM bound_tariff_lines WHERE product_code <> '999999' GROUP BY ALL)
SELECT t.year, t.product_code, t.partner_name, t.value AS trade_value, r.value AS bound_tariff_pct
FROM trade_flows t LEFT JOIN r ON r.product_code = t.product_code WHERE t.year = 2023"""


def export_result(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Write the per-partner sector roll-up as CSV (or JSON lines) and read it back."""
    path = export(sector_rollup_all(spark, root), work_dir(spark, f"export-{fmt}"), fmt)
    return read_exported(spark, path, SECTOR_ROWS, fmt)


EXPORT_RESULT_SQL = R.rollup_ctes() + "\nSELECT * FROM sam_rows"
