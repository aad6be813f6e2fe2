"""Cleaning and classification jobs: raw deliveries to the cleaned input tables.

Raw columns are read as text and stay text until a rule says otherwise, so
codes keep their leading zeros.  Padding never shortens a code
(:func:`sectorflow.functions.pad_code`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.codes import pad_code, parse_amount, strip_all
from sectorflow.operators.dimensions import broadcast_if_small
from sectorflow.operators.tariffs import IMPORTS, WORLD

RE_EXPORTS = "Rexports"
RESERVED_BOUND_CODE = "999999"
# Placeholder values that mark an unusable cell of the HS-to-BEC sheet.
BEC_JUNK = ("", "999999", "NULL", "missing")


# Column names of a raw trade delivery as exported to CSV, and the extract
# columns they fill.
RAW_TRADE_HEADERS = {
    "TRD_DESC_EN": "trd_desc_en",
    "TRD_YR": "trd_yr",
    "COUNTRY_DESC_EN": "country_desc_en",
    "COMMODTIY_CODE": "commodtiy_code",
    "VALUE(S.R)": "value_sr",
}


def trade_extract_from_csv(raw: DataFrame, headers: dict[str, str] = RAW_TRADE_HEADERS
                           ) -> DataFrame:
    """Rename the text columns of a raw CSV trade delivery to the extract's names.

    Every column stays text; codes keep their leading zeros and amounts their
    commas until the cleaning rules parse them.
    """
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in headers.items()])


def kept_trade_lines(extract: DataFrame, code_width: int = 8) -> DataFrame:
    """Raw trade lines that survive cleaning, renamed, before summing.

    Lines with a null code, value or partner are dropped, then lines whose
    flow is null or exactly ``Rexports``.  The code is padded with '0' to
    ``code_width`` characters (never shortened) and its first 6 kept; the
    value loses its commas and is parsed as a number, failing on text that
    is not one.  Other columns of the extract are carried along.
    """
    kept = extract.where(
        F.col("commodtiy_code").isNotNull()
        & F.col("value_sr").isNotNull()
        & F.col("country_desc_en").isNotNull()
        & F.col("trd_desc_en").isNotNull()
        & (F.col("trd_desc_en") != RE_EXPORTS)
    )
    return kept.select(
        F.col("trd_desc_en").alias("indicator"),
        F.col("trd_yr").cast("bigint").alias("year"),
        F.col("country_desc_en").alias("partner_name"),
        F.substring(pad_code("commodtiy_code", code_width), 1, 6).alias("product_code"),
        parse_amount("value_sr").alias("value"),
        *[c for c in extract.columns if c in ("line_id", "extract_ts")],
    )


def reject_reason() -> Column:
    """Why a raw trade line cannot enter the cleaned table; null for a line that can.

    The first reason in this order counts.  A null year is none; one of more
    digits than a whole number holds is a bad one.
    """
    amount = strip_all("value_sr", ",")
    return (
        F.when(F.col("commodtiy_code").isNull(), "no code")
        .when(F.col("value_sr").isNull(), "no value")
        .when(F.col("country_desc_en").isNull(), "no partner")
        .when(F.col("trd_desc_en").isNull(), "no flow")
        .when(F.col("trd_desc_en") == RE_EXPORTS, "re-export")
        .when(~F.col("trd_yr").rlike(r"\A[0-9]{1,18}\z"), "bad year")
        .when(~amount.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), "bad value")
    )


def clean_trade_extract(extract: DataFrame, code_width: int = 8) -> DataFrame:
    """Raw trade lines to cleaned trade: one summed value per flow, year, partner and code.

    A null year is its own group; lines delivered twice count twice; text is
    kept as given, so case and trailing spaces keep names apart.  The sum is
    partially aggregated on the map side before the shuffle.
    """
    return (
        kept_trade_lines(extract, code_width)
        .groupBy("indicator", "year", "partner_name", "product_code")
        .agg(F.sum("value").alias("value"))
    )


def late_trade_lines(extract: DataFrame, days: int = 90) -> DataFrame:
    """Per trade year: kept lines, lines delivered more than ``days`` after the year closed.

    The delay is the time from midnight UTC of 1 January after the line's
    year to its delivery, in whole days rounded down.  Lines with a null year
    form their own row and count as not late.
    """
    lines = kept_trade_lines(extract)
    year_end = F.make_timestamp(
        (F.col("year") + 1).cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
        F.lit("UTC"),
    )
    seconds = F.unix_seconds(F.col("extract_ts")) - F.unix_seconds(year_end)
    delay = F.floor(seconds / F.lit(86400)).cast("bigint")
    late = delay > days
    return (
        lines.withColumn("delay", delay)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(late, F.lit(1))).alias("n_late"),
            F.coalesce(F.sum(F.when(late, F.col("value"))), F.lit(0.0)).alias("late_value"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def clean_bound_tariffs(lines: DataFrame, with_keys: bool = True) -> DataFrame:
    """Raw bound-rate lines to the worldwide import schedule, one mean rate per code.

    Code ``999999`` is reserved and dropped.  Codes are padded to 6 (a longer
    code stays as it is).  A missing rate counts as 0 before the plain mean.
    With ``with_keys`` the schedule gets ``indicator`` Imports and
    ``partner_name`` WORLD; otherwise it is ``product_code, value``.
    """
    means = (
        lines.where(F.col("product_code") != RESERVED_BOUND_CODE)
        .groupBy(pad_code("product_code", 6).alias("product_code"))
        .agg(F.avg(F.coalesce(F.col("value"), F.lit(0.0))).alias("value"))
    )
    if not with_keys:
        return means
    return means.select(
        F.lit(IMPORTS).alias("indicator"), F.lit(WORLD).alias("partner_name"),
        "product_code", "value",
    )


def rate_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Codes that only one of two ``product_code, value`` schedules has, or that they rate apart."""
    both = old.withColumnRenamed("value", "old_rate").join(
        new.withColumnRenamed("value", "new_rate"), "product_code", "full")
    kind = F.when(F.col("old_rate").isNull(), "added").when(F.col("new_rate").isNull(), "removed")
    change = F.col("new_rate") - F.col("old_rate")
    return both.select("product_code", kind.otherwise("changed").alias("change_type"), "old_rate",
                       "new_rate", change.alias("rate_change")) \
        .where(F.col("rate_change").isNull() | (F.abs("rate_change") > tolerance))


def clean_concordance(lines: DataFrame) -> DataFrame:
    """Raw HS-to-CPC lines to 6-character HS and 5-character CPC codes, every line kept."""
    return lines.select(
        pad_code(strip_all("hs_2017", "."), 6).alias("hs6"),
        pad_code("cpc_ver_21", 5).alias("cpc"),
    )


def clean_hs_bec(sheet: DataFrame) -> DataFrame:
    """Usable HS-to-BEC links: neither code empty or a placeholder; repeated lines stay."""
    hs = F.coalesce(F.col("hs17").cast("string"), F.lit(""))
    bec = F.coalesce(F.col("bec4").cast("string"), F.lit(""))
    return sheet.select(hs.alias("hs17"), bec.alias("bec4")).where(
        ~F.col("hs17").isin(*BEC_JUNK) & ~F.col("bec4").isin(*BEC_JUNK)
    )


def invert_category_map(categories: DataFrame) -> DataFrame:
    """Give each BEC code the category of lowest position that lists it."""
    return (
        categories.select("category", "category_pos", F.explode("bec4_codes").alias("bec4"))
        .groupBy("bec4")
        .agg(F.min_by("category", "category_pos").alias("category"))
    )


def classify_end_use(links: DataFrame, bec_categories: DataFrame) -> DataFrame:
    """Distinct ``(category, hs6)`` pairs reached through cleaned HS-to-BEC links.

    ``bec_categories`` is :func:`invert_category_map`.  BEC codes without a
    category drop out; a code may land in several categories.
    """
    return (
        links.join(broadcast_if_small(bec_categories), "bec4", "inner")
        .select("category", F.col("hs17").alias("hs6"))
        .distinct()
    )


def end_use_counts(bec_categories: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct HS6 codes per category owning a BEC code; 0 for a category without any."""
    owners = bec_categories.select("category").distinct()
    counts = pairs.groupBy("category").agg(F.count_distinct("hs6").alias("n_codes"))
    return owners.join(counts, "category", "left").select(
        "category", F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes")
    )


def build_end_use_lists(bec_categories: DataFrame, pairs: DataFrame) -> DataFrame:
    """Code lists per category owning a BEC code: its distinct HS6 codes, sorted.

    A category with BEC codes but no HS code gets an empty list.  Each list is
    bounded by the number of HS6 codes in the classification.
    """
    owners = bec_categories.select("category").distinct()
    lists = pairs.groupBy("category").agg(F.array_sort(F.collect_set("hs6")).alias("hs6_codes"))
    return owners.join(lists, "category", "left").select(
        "category",
        F.coalesce("hs6_codes", F.array().cast("array<string>")).alias("hs6_codes"),
    )


def end_use_overlaps(lists: DataFrame, flagged: str = "Intermediate") -> DataFrame:
    """Codes that the end-use lists place in two or more categories.

    Repeats inside one list do not count.  ``intermediate`` tells whether
    ``flagged`` is among the categories, since such a listing exempts a code.
    """
    return (
        lists.select("category", F.explode("hs6_codes").alias("hs6"))
        .distinct()
        .groupBy("hs6")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
        .where(F.size("categories") >= 2)
        .withColumn("intermediate", F.array_contains("categories", flagged))
    )


def end_use_trade_shares(trade: DataFrame, lists: DataFrame, categories: list[str]) -> DataFrame:
    """Per flow, year and category: value of goods in the category, and its share.

    ``categories`` are the category names to report (every one gets a row per
    flow and year, with value 0 where no trade matches).  A code in several
    categories counts in each; repeats inside a list count once.  Trade is
    first reduced per flow, year and code, so the category join sees one row
    per traded product.
    """
    members = (
        lists.select("category", F.explode("hs6_codes").alias("product_code")).distinct()
    )
    per_code = trade.groupBy("indicator", "year", "product_code").agg(
        F.sum("value").alias("value")
    )
    totals = per_code.groupBy("indicator", "year").agg(F.sum("value").alias("total"))
    in_category = (
        per_code.join(broadcast_if_small(members), "product_code", "inner")
        .groupBy("indicator", "year", "category")
        .agg(F.sum("value").alias("value"))
    )
    grid = totals.select(
        "indicator", "year", "total",
        F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"),
    )
    return grid.join(
        in_category, [grid.indicator.eqNullSafe(in_category.indicator),
                      grid.year.eqNullSafe(in_category.year),
                      grid.category == in_category.category], "left"
    ).select(
        grid.indicator, grid.year, grid.category,
        F.coalesce(in_category.value, F.lit(0.0)).alias("value"),
        F.try_divide(F.coalesce(in_category.value, F.lit(0.0)),
                     F.when(grid.total != 0, grid.total)).alias("share"),
    )
