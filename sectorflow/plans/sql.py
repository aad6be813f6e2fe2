"""SQL access: parameterised statements over registered tables, and SQL files.

Statements take table names and values as named parameters
(``IDENTIFIER(:table)``, ``:years``), so request values are never spliced
into SQL text.  Catalyst parses, plans and runs every statement; a SQL file
is handed to ``spark.sql`` as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.sources.catalog import RATES_TABLE, TRADE_TABLE
from sectorflow.sources.sinks import export_result

TRADE_FILTER = """
SELECT indicator, year, partner_name, product_code, value
FROM IDENTIFIER(:trade_table)
WHERE year IN ({years}) AND partner_name = :partner"""

TARIFF_LOOKUP = """
SELECT product_code, value FROM IDENTIFIER(:rates_table)
WHERE product_code IN (SELECT code FROM IDENTIFIER(:codes_view))"""

TRADE_WITH_TARIFFS = """
SELECT t.year, t.product_code, t.partner_name, t.value AS trade_value,
       r.value AS bound_tariff_pct
FROM IDENTIFIER(:trade_table) t
LEFT JOIN IDENTIFIER(:rates_table) r ON t.product_code = r.product_code
WHERE t.year = :year"""


def sql_trade_filter(spark: SparkSession, years: Sequence[int], partner: str,
                     trade_table: str = TRADE_TABLE) -> DataFrame:
    """Trade rows of the given years and one partner (exact, case-sensitive match).

    Each year is a parameter of its own, so the years reach the scan and prune its partitions.
    """
    named = {f"year_{i}": int(y) for i, y in enumerate(years)}
    statement = TRADE_FILTER.format(years=", ".join(f":{n}" for n in named) or "NULL")
    return spark.sql(statement, args={"trade_table": trade_table, "partner": partner} | named)


def sql_tariff_lookup(spark: SparkSession, codes: DataFrame, rates_table: str = RATES_TABLE,
                      codes_view: str = "requested_codes") -> DataFrame:
    """Rates for the product codes in ``codes(code)``, matched exactly as text.

    The codes are a table, not a literal list, so thousands of codes become a
    semi join rather than a giant ``IN`` list.
    """
    codes.select(F.col(codes.columns[0]).alias("code")).createOrReplaceTempView(codes_view)
    return spark.sql(TARIFF_LOOKUP, args={"rates_table": rates_table, "codes_view": codes_view})


def sql_trade_with_tariffs(spark: SparkSession, year: int, trade_table: str = TRADE_TABLE,
                           rates_table: str = RATES_TABLE) -> DataFrame:
    """One year of trade left-joined to rates on the product code only (exports rated too)."""
    return spark.sql(TRADE_WITH_TARIFFS, args={
        "trade_table": trade_table, "rates_table": rates_table, "year": int(year),
    })


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The statement text of a SQL file, read through Spark so any file system works."""
    return spark.read.text(path, wholetext=True).first()["value"]


def run_sql_file(spark: SparkSession, path: str, output: str | None = None,
                 fmt: str = "csv") -> DataFrame:
    """Run the statement of a SQL file; with ``output``, also write its rows there.

    A leading comment and a trailing semicolon are accepted by Spark's
    parser.  Rows are written as CSV with a header (default) or JSON lines,
    keeping types and nulls.
    """
    result = spark.sql(read_sql_file(spark, path))
    if output is not None:
        export_result(result, output, fmt)
    return result
