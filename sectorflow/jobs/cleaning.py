"""Cleaning jobs: raw deliveries to cleaned, stored and registered tables.

Trade and bound rates are SQL tables with lasting locations in the session's
shared folder: each delivery replaces the one before.  Other results go to a
fresh folder there.  Jobs return the stored rows read back, so what they
return is what later jobs will read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.common import REPORT_YEAR, table
from sectorflow.operators import cleaning as C
from sectorflow.operators.crosswalk import link_weights, sector_lookup
from sectorflow.operators.quality import require_trade_inputs
from sectorflow.operators.tariffs import WORLD
from sectorflow.plans.pipeline import Crosswalks, sector_report
from sectorflow.session import table_dir, work_dir
from sectorflow.sources import schemas
from sectorflow.sources.catalog import RATES_TABLE, TRADE_TABLE, store_table
from sectorflow.sources.readers import (
    flatten_sector_map, load_code_set, read_code_lists, read_parquet,
    table_path,
)
from sectorflow.sources.readers import load_tariffs as read_schedule
from sectorflow.sources.readers import read_raw_csv
from sectorflow.sources.sinks import write_code_lists, write_parquet

# --- trade -------------------------------------------------------------------------

def store_trade(spark: SparkSession, trade: DataFrame, path: str,
                table_name: str = TRADE_TABLE) -> DataFrame:
    """Store cleaned trade by year as the SQL table ``table_name``, in place of what it held."""
    return store_table(spark, table_name, trade, path, partition_by="year")


def clean_trade_extract(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade lines to the cleaned trade table, stored by year and registered as ``trade``."""
    cleaned = C.clean_trade_extract(table(spark, root, "trade_extract"))
    return store_trade(spark, cleaned, table_dir(spark, TRADE_TABLE))


CLEANED_TRADE_CTE = """
c_trade AS (SELECT trd_desc_en AS indicator, trd_yr::BIGINT AS year, country_desc_en AS partner_name,
                   substr(CASE WHEN length(commodtiy_code) >= 8 THEN commodtiy_code
                               ELSE lpad(commodtiy_code, 8, '0') END, 1, 6) AS product_code,
                   sum(replace(value_sr, ',', '')::DOUBLE) AS value
            FROM trade_extract
            WHERE commodtiy_code IS NOT NULL AND value_sr IS NOT NULL AND country_desc_en IS NOT NULL
              AND trd_desc_en IS NOT NULL AND trd_desc_en <> 'Rexports'
            GROUP BY ALL)"""

CLEAN_TRADE_EXTRACT_SQL = "WITH " + CLEANED_TRADE_CTE + "\nSELECT * FROM c_trade"


def quarantine_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Set unusable raw trade lines aside with a reason, and clean and store all others.

    One bad line so neither vanishes nor stops a delivery.
    """
    lines = table(spark, root, "trade_extract").withColumn("reason", C.reject_reason())
    path = work_dir(spark, "rejected_lines")
    write_parquet(lines.where("reason is not null"), path)
    store_trade(spark, C.clean_trade_extract(lines.where("reason is null")), table_dir(spark, TRADE_TABLE))
    return spark.read.schema(lines.schema).parquet(path)


QUARANTINE_TRADE_LINES_SQL = """
SELECT * FROM (
    SELECT *, CASE WHEN commodtiy_code IS NULL THEN 'no code' WHEN value_sr IS NULL THEN 'no value'
                   WHEN country_desc_en IS NULL THEN 'no partner' WHEN trd_desc_en IS NULL THEN 'no flow'
                   WHEN trd_desc_en = 'Rexports' THEN 're-export'
                   WHEN NOT regexp_full_match(trd_yr, '[0-9]+') THEN 'bad year'
                   WHEN NOT regexp_full_match(replace(value_sr, ',', ''), '-?[0-9]+([.][0-9]+)?')
                   THEN 'bad value' END AS reason
    FROM trade_extract)
WHERE reason IS NOT NULL"""


def clean_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean a raw trade delivery stored as CSV with a header, every column read as text."""
    raw = read_raw_csv(spark, path, list(C.RAW_TRADE_HEADERS))
    return C.clean_trade_extract(C.trade_extract_from_csv(raw))


# --- rates and correspondence ----------------------------------------------------------

def clean_bound_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Raw bound-rate lines to the WORLD import schedule, stored and registered as ``bound_rates``."""
    schedule = C.clean_bound_tariffs(table(spark, root, "bound_tariff_lines"))
    return store_table(spark, RATES_TABLE, schedule, table_dir(spark, RATES_TABLE))


def bound_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Product codes whose cleaned bound rate the next delivery adds, removes or changes.

    Returns product_code, change_type, old_rate, new_rate and rate_change (new minus old).
    """
    return C.rate_changes(*[C.clean_bound_tariffs(table(spark, root, name), with_keys=False)
                            for name in ("bound_tariff_lines", "bound_tariff_update")])


BOUND_RATE_CHANGES_SQL = """
WITH lines AS (SELECT 'old' AS delivery, product_code, value FROM bound_tariff_lines
               UNION ALL SELECT 'new', product_code, value FROM bound_tariff_update),
r AS (SELECT CASE WHEN length(product_code) >= 6 THEN product_code
                  ELSE lpad(product_code, 6, '0') END AS code,
             avg(coalesce(value, 0)) FILTER (WHERE delivery = 'old') AS old_rate,
             avg(coalesce(value, 0)) FILTER (WHERE delivery = 'new') AS new_rate
      FROM lines WHERE product_code <> '999999' GROUP BY ALL)
SELECT code AS product_code, CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed'
                                  ELSE 'changed' END AS change_type,
       old_rate, new_rate, new_rate - old_rate AS rate_change
FROM r WHERE old_rate IS NULL OR new_rate IS NULL OR abs(new_rate - old_rate) > 1e-9"""


CLEANED_BOUND_CTE = """
c_bound AS (SELECT 'Imports' AS indicator, 'WORLD' AS partner_name,
                   CASE WHEN length(product_code) >= 6 THEN product_code
                        ELSE lpad(product_code, 6, '0') END AS product_code,
                   avg(coalesce(value, 0)) AS value
            FROM bound_tariff_lines WHERE product_code <> '999999' GROUP BY ALL)"""

CLEAN_BOUND_TARIFFS_SQL = "WITH " + CLEANED_BOUND_CTE + "\nSELECT * FROM c_bound"


def clean_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Raw HS-to-CPC lines to 6- and 5-character codes, every line kept, stored as Parquet."""
    links = C.clean_concordance(table(spark, root, "hs_cpc_lines"))
    path = work_dir(spark, "hs_cpc_links")
    write_parquet(links, path)
    return read_parquet(spark, path, schemas.CONCORDANCE)


CLEANED_LINKS_CTE = """
c_links AS (SELECT CASE WHEN length(replace(hs_2017, '.', '')) >= 6 THEN replace(hs_2017, '.', '')
                        ELSE lpad(replace(hs_2017, '.', ''), 6, '0') END AS hs6,
                   CASE WHEN length(cpc_ver_21) >= 5 THEN cpc_ver_21
                        ELSE lpad(cpc_ver_21, 5, '0') END AS cpc
            FROM hs_cpc_lines)"""

CLEAN_CONCORDANCE_SQL = "WITH " + CLEANED_LINKS_CTE + "\nSELECT * FROM c_links"


# --- end-use classification -----------------------------------------------------------------

def clean_hs_bec(spark: SparkSession, root: str) -> DataFrame:
    """The usable HS-to-BEC links of the raw sheet."""
    return C.clean_hs_bec(table(spark, root, "hs_bec_lines"))


_CLEAN_BEC = """
c_bec AS (SELECT coalesce(hs17, '') AS hs17, coalesce(bec4, '') AS bec4 FROM hs_bec_lines
          WHERE coalesce(hs17, '') NOT IN ('', '999999', 'NULL', 'missing')
            AND coalesce(bec4, '') NOT IN ('', '999999', 'NULL', 'missing'))"""

CLEAN_HS_BEC_SQL = "WITH " + _CLEAN_BEC + "\nSELECT * FROM c_bec"


def invert_category_map(spark: SparkSession, root: str) -> DataFrame:
    """Each BEC code with the first category (by position) listing it."""
    return C.invert_category_map(table(spark, root, "use_categories"))


_INVERT = """
inv AS (SELECT bec4, arg_min(category, category_pos) AS category
        FROM (SELECT category, category_pos, unnest(bec4_codes) AS bec4 FROM use_categories)
        GROUP BY bec4)"""

INVERT_CATEGORY_MAP_SQL = "WITH " + _INVERT + "\nSELECT * FROM inv"


def _pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    inv = C.invert_category_map(table(spark, root, "use_categories"))
    links = C.clean_hs_bec(table(spark, root, "hs_bec_lines"))
    return inv, C.classify_end_use(links, inv)


def classify_end_use(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category, HS6) pairs reached through the cleaned BEC links."""
    return _pairs(spark, root)[1]


_CLASSIFY = _CLEAN_BEC + "," + _INVERT + """,
pairs AS (SELECT DISTINCT i.category, b.hs17 AS hs6 FROM c_bec b JOIN inv i ON i.bec4 = b.bec4)"""

CLASSIFY_END_USE_SQL = "WITH " + _CLASSIFY + "\nSELECT * FROM pairs"


def end_use_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct HS6 codes per end-use category, zero included."""
    inv, pairs = _pairs(spark, root)
    return C.end_use_counts(inv, pairs)


END_USE_COUNTS_SQL = "WITH " + _CLASSIFY + """
SELECT o.category, count(DISTINCT p.hs6) AS n_codes
FROM (SELECT DISTINCT category FROM inv) o LEFT JOIN pairs p ON p.category = o.category
GROUP BY o.category"""


def build_end_use_lists(spark: SparkSession, root: str) -> DataFrame:
    """End-use code lists derived from the raw sheet, stored as one JSON object and read back."""
    inv, pairs = _pairs(spark, root)
    path = write_code_lists(C.build_end_use_lists(inv, pairs), work_dir(spark, "end_use_lists"))
    return read_code_lists(spark, path)


BUILD_END_USE_LISTS_SQL = "WITH " + _CLASSIFY + """
SELECT o.category, coalesce(list_sort(list(DISTINCT p.hs6) FILTER (WHERE p.hs6 IS NOT NULL)),
                            []::VARCHAR[]) AS hs6_codes
FROM (SELECT DISTINCT category FROM inv) o LEFT JOIN pairs p ON p.category = o.category
GROUP BY o.category"""


def end_use_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """HS6 codes the deployed end-use lists place in more than one category."""
    return C.end_use_overlaps(table(spark, root, "end_use_lists"))


END_USE_OVERLAPS_SQL = """
WITH e AS (SELECT DISTINCT category, unnest(hs6_codes) AS hs6 FROM end_use_lists)
SELECT hs6, list_sort(list(category)) AS categories,
       list_contains(list(category), 'Intermediate') AS intermediate
FROM e GROUP BY hs6 HAVING count(*) >= 2"""


def write_code_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """The deployed end-use lists stored as one JSON object, then read back."""
    path = write_code_lists(table(spark, root, "end_use_lists"), work_dir(spark, "code_lists"))
    return read_code_lists(spark, path)


WRITE_CODE_LISTS_SQL = """
SELECT category, list_sort(list_distinct(flatten(list(hs6_codes)))) AS hs6_codes
FROM end_use_lists GROUP BY category"""


# --- loaders --------------------------------------------------------------------------

def load_trade(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trade read with its declared schema, failing on a missing or retyped column."""
    return table(spark, root, "trade_flows")


LOAD_TRADE_SQL = "SELECT indicator, year, partner_name, product_code, value FROM trade_flows"


def load_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """A tariff schedule with all of its file's columns."""
    return read_schedule(spark, table_path(root, "tariff_schedule"))


LOAD_TARIFFS_SQL = "SELECT * FROM tariff_schedule"


def load_concordance(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned HS6-to-CPC correspondence with its declared schema."""
    return table(spark, root, "hs_cpc_links")


LOAD_CONCORDANCE_SQL = "SELECT hs6, cpc FROM hs_cpc_links"


def load_code_set_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct intermediate HS6 codes of the end-use lists."""
    return load_code_set(table(spark, root, "end_use_lists"))


LOAD_CODE_SET_SQL = """
SELECT DISTINCT unnest(hs6_codes) AS hs6 FROM end_use_lists WHERE category = 'Intermediate'"""


# --- end to end --------------------------------------------------------------------

def raw_to_sector_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """From raw deliveries to the WORLD bound-rate sector report of ``year``.

    Cleans trade, bound rates, the correspondence and the end-use sheet;
    stores each (trade partitioned by year), registers trade and rates as SQL
    tables and stores the end-use code lists; then reads the stored tables
    back -- cutting the cleaning lineage -- and runs the report on them.  The
    schedule is not validated: codes that are not 6 characters match no trade.
    """
    base = work_dir(spark, "raw_run")
    trade, rates = clean_trade_extract(spark, root), clean_bound_tariffs(spark, root)
    write_parquet(C.clean_concordance(table(spark, root, "hs_cpc_lines")), f"{base}/hs_cpc_links")
    inv, pairs = _pairs(spark, root)
    write_code_lists(C.build_end_use_lists(inv, pairs), f"{base}/end_use_lists")

    links = read_parquet(spark, f"{base}/hs_cpc_links", schemas.CONCORDANCE)
    lists = read_code_lists(spark, f"{base}/end_use_lists")
    maps = table(spark, root, "sector_maps").where(F.col("map_id") == "coarse-22")
    cw = Crosswalks(link_weights(links),
                    sector_lookup(links.select("cpc"), flatten_sector_map(maps)).drop("map_id"),
                    load_code_set(lists))
    require_trade_inputs(trade, [], year)
    return sector_report(spark, trade, cw, year=year, partners=WORLD, tariffs=rates,
                         validate=False)


_RAW_ROLLUP = R.rollup_ctes(where="t.year = 2023", own=False, schedule="c_bound")
_RAW_ROLLUP = (
    _RAW_ROLLUP.replace(R.INTERMEDIATE_CODES, CLEANED_TRADE_CTE + "," + CLEANED_BOUND_CTE + "," + CLEANED_LINKS_CTE
                        + "," + _CLASSIFY + """,
inter AS (SELECT DISTINCT hs6 AS code FROM pairs WHERE category = 'Intermediate')""")
    .replace("FROM trade_flows t", "FROM c_trade t")
    .replace("FROM hs_cpc_links", "FROM c_links")
)
RAW_TO_SECTOR_REPORT_SQL = _RAW_ROLLUP + R.merged("sam_rows", "WORLD")

