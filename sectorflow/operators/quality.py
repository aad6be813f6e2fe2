"""Data-quality operators.

Each check returns its findings as a DataFrame, computed on the executors,
so it scales with the data and can be inspected or stored.  Guards wrap a
check and raise :class:`InputError` on its first finding; they bring only
the findings to the driver, whose number is bounded by the request (a few
names and a year) or by the few sample codes shown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators.crosswalk import link_weights
from sectorflow.operators.dimensions import broadcast_if_small, lookup_side
from sectorflow.operators.tariffs import EXPORTS, IMPORTS, WORLD
from sectorflow.sources.schemas import TARIFF_COLUMNS


class InputError(ValueError):
    """A report request or an input table fails a check."""


def validate_trade_inputs(trade: DataFrame, partners: Sequence[str], year: int | None
                          ) -> DataFrame:
    """Check that each requested partner and the year occur in trade.

    One finding per requested name not equal to some ``partner_name``
    (``check_name`` 'partner', ``available`` = all partner names sorted by
    code point), and one for the year when no row has it (``available`` =
    the non-null years as text, sorted numerically).  The checks are
    independent: a partner that trades, but not in that year, passes.

    Each task reduces its rows to sets of distinct partners and years before
    they are merged, so the one-row summary holds only distinct values,
    bounded by the number of partners and years.
    """
    names = [str(p) for p in dict.fromkeys(partners)]
    summary = trade.agg(
        F.array_sort(F.collect_set("partner_name")).alias("partners"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    requested = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    partner_findings = summary.select(
        F.explode(F.array_except(requested, F.col("partners"))).alias("value"),
        F.col("partners").alias("available"),
    ).select(F.lit("partner").alias("check_name"), "value", "available")
    if year is None:
        return partner_findings
    year_findings = summary.where(~F.array_contains("years", F.lit(year))).select(
        F.lit("year").alias("check_name"),
        F.lit(str(year)).alias("value"),
        F.transform("years", lambda v: v.cast("string")).alias("available"),
    )
    return partner_findings.unionByName(year_findings)


def require_trade_inputs(trade: DataFrame, partners: Sequence[str], year: int | None) -> None:
    """Guard: raise :class:`InputError` naming the first finding of :func:`validate_trade_inputs`.

    The passing case is probed cheaply: one ``limit(1)`` existence test per
    requested name and one for the year.  Each stops at its first matching
    row (partition pruning or Parquet statistics often answer the year
    without reading data), so a valid request reads only until each value
    is found.  Only
    a failing request pays for the full findings with their lists of
    available values.
    """
    names = [str(p) for p in dict.fromkeys(partners)]
    probes = [F.col("partner_name") == n for n in names]
    if year is not None:
        probes.append(F.col("year") == year)
    if all(trade.where(cond).limit(1).collect() for cond in probes):
        return
    findings = validate_trade_inputs(trade, partners, year).collect()
    if findings:
        f = findings[0]
        raise InputError(
            f"{f.check_name} {f.value!r} does not occur in trade; available: "
            + ", ".join(f.available)
        )


TARIFF_RULES = ("columns", "indicator", "partner", "code")


def validate_tariffs(spark: SparkSession, schedule: DataFrame, partners: Sequence[str],
                     world_request: bool = False) -> DataFrame:
    """Check a schedule against the four rules a report requires.

    Rules, in order: ``columns`` (exactly indicator, partner_name,
    product_code, value: one finding per missing or extra column, n_rows
    null); ``indicator`` (Imports or Exports: one finding per other value,
    null included); ``partner`` (WORLD or a requested name; a WORLD request
    admits only WORLD); ``code`` (exactly 6 characters).  ``n_rows`` counts
    the schedule rows bearing the value.  The column rule reads only the
    schema; the other three run in one pass over the schedule.
    """
    cols = schedule.columns
    bad_cols = [c for c in cols if c not in TARIFF_COLUMNS] + [
        c for c in TARIFF_COLUMNS if c not in cols
    ]
    col_findings = spark.createDataFrame(
        [("columns", c, None) for c in bad_cols], "rule string, value string, n_rows bigint"
    )
    checks = []
    allowed = [WORLD] if world_request else list(dict.fromkeys([WORLD, *partners]))
    if "indicator" in cols:
        ind = F.col("indicator")
        checks.append(F.when(ind.isNull() | ~ind.isin(IMPORTS, EXPORTS),
                             F.struct(F.lit("indicator").alias("rule"), ind.alias("value"))))
    if "partner_name" in cols:
        p = F.col("partner_name")
        checks.append(F.when(p.isNull() | ~p.isin(*allowed),
                             F.struct(F.lit("partner").alias("rule"), p.alias("value"))))
    if "product_code" in cols:
        c = F.col("product_code")
        checks.append(F.when(c.isNull() | (F.length(c) != 6),
                             F.struct(F.lit("code").alias("rule"), c.alias("value"))))
    if not checks:
        return col_findings
    row_findings = (
        schedule.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
        .groupBy(F.col("f.rule").alias("rule"), F.col("f.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return col_findings.unionByName(row_findings)


def require_valid_tariffs(spark: SparkSession, schedule: DataFrame, partners: Sequence[str],
                          world_request: bool = False, samples: int = 5) -> None:
    """Guard: raise at the first failing rule, in rule order, with up to ``samples`` values."""
    findings = validate_tariffs(spark, schedule, partners, world_request)
    failing = {r.rule: r.n for r in findings.groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
               .collect()}
    for rule in TARIFF_RULES:
        if rule in failing:
            shown = [r.value for r in findings.where(F.col("rule") == rule)
                     .orderBy(F.col("value").asc_nulls_first()).limit(samples).collect()]
            raise InputError(
                f"tariff schedule fails rule {rule!r}: {failing[rule]} bad value(s), "
                f"e.g. {shown}"
            )


def check_partners(spark: SparkSession, trade: DataFrame, names: Sequence[str]) -> DataFrame:
    """Which requested names occur as partners in trade; never fails.

    One row per distinct name with ``found``.  WORLD is an ordinary name here.
    """
    requested = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    partners = (
        trade.select(F.col("partner_name").alias("name")).distinct().withColumn("found", F.lit(True))
    )
    return requested.join(partners, "name", "left").select(
        "name", F.coalesce("found", F.lit(False)).alias("found")
    )


def mapping_coverage(trade: DataFrame, links: DataFrame, lookup: DataFrame,
                     broadcast: bool | None = None) -> DataFrame:
    """Per flow and year: value lost for want of a CPC link or a sector, and split codes.

    ``lookup(cpc, sam)`` is one mapping's sector lookup.  ``no_sam_value`` is
    the equal-split share of value going to CPC codes without a sector.  The
    per-code facts (link count, unmapped share) come from the crosswalk
    tables.  Trade is first summed per flow, year and code (partial sums on
    the map side), so the code counts are plain counts over one row per
    code -- no distinct aggregation multiplies the rows before the shuffle.
    ``broadcast`` is a size decision already made for the crosswalk lookups.
    """
    weights = link_weights(links)
    code_facts = (
        weights.join(lookup_side(lookup.select("cpc", "sam"), broadcast), "cpc", "left")
        .groupBy("hs6")
        .agg(
            F.max("n_links").alias("n_links"),
            F.sum(F.when(F.col("sam").isNull(), F.col("share")).otherwise(0.0)).alias("lost"),
        )
        .select(F.col("hs6").alias("product_code"), "n_links", "lost")
    )
    per_code = trade.groupBy("indicator", "year", "product_code").agg(
        F.sum("value").alias("value")
    )
    rows = per_code.join(lookup_side(code_facts, broadcast), "product_code", "left")
    no_link = F.col("n_links").isNull()
    coded = F.col("product_code").isNotNull()
    return rows.groupBy("indicator", "year").agg(
        F.sum("value").alias("total_value"),
        F.coalesce(F.sum(F.when(no_link, F.col("value"))), F.lit(0.0)).alias("no_cpc_value"),
        F.coalesce(F.sum(F.col("value") * F.col("lost")), F.lit(0.0)).alias("no_sam_value"),
        F.count(F.when(no_link & coded, F.lit(1))).alias("no_cpc_codes"),
        F.count(F.when(F.col("n_links") >= 2, F.lit(1))).alias("split_codes"),
    )


def unmapped_trade_codes(trade: DataFrame, links: DataFrame) -> DataFrame:
    """Traded codes with no CPC link, with the value dropped from sector results."""
    linked = links.select(F.col("hs6").alias("product_code")).distinct()
    return (
        trade.join(broadcast_if_small(linked), "product_code", "left_anti")
        .groupBy("indicator", "product_code")
        .agg(
            F.sum("value").alias("trade_value"),
            F.count_distinct("partner_name").alias("n_partners"),
        )
    )


def unrated_trade(rated: DataFrame, rate_col: str = "tariff") -> DataFrame:
    """Per flow and year: rows, total value, and the value and codes no rate reaches.

    Rows are first reduced per flow, year and code (whether any of the
    code's rows went unrated), so the code count is a plain count.
    """
    none = F.col(rate_col).isNull()
    per_code = rated.groupBy("indicator", "year", "product_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("value"),
        F.sum(F.when(none, F.col("value"))).alias("unrated"),
        F.max(none).alias("any_unrated"),
    )
    coded = F.col("product_code").isNotNull()
    return per_code.groupBy("indicator", "year").agg(
        F.sum("n").alias("n_rows"),
        F.sum("value").alias("total_value"),
        F.coalesce(F.sum("unrated"), F.lit(0.0)).alias("unrated_value"),
        F.count(F.when(F.col("any_unrated") & coded, F.lit(1))).alias("unrated_codes"),
    )


def redelivered_lines(extract: DataFrame) -> DataFrame:
    """Raw lines delivered more than once, with first and last delivery times."""
    return (
        extract.groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("extract_ts").alias("first_ts"),
            F.max("extract_ts").alias("last_ts"),
        )
        .where(F.col("n_copies") >= 2)
    )


def partner_name_variants(extract: DataFrame) -> DataFrame:
    """Raw partner names differing only by case or surrounding white space.

    ``norm`` trims Unicode white space at both ends and upper-cases.  One row
    per norm with two or more distinct spellings, sorted by code point, and
    the number of lines bearing any of them.  Names are first counted per
    spelling, so the final grouping sees one row per spelling.
    """
    spellings = (
        extract.where(F.col("country_desc_en").isNotNull())
        .groupBy(F.col("country_desc_en").alias("name"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", F.upper(F.regexp_replace("name", r"(?U)^\s+|\s+$", "")))
    )
    return (
        spellings.groupBy("norm")
        .agg(
            F.array_sort(F.collect_list("name")).alias("variants"),
            F.sum("n").alias("n_lines"),
        )
        .where(F.size("variants") >= 2)
    )
