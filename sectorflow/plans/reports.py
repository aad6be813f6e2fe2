"""Reports built on sector results: scenario comparisons, reconciliation, shares, rankings.

Inputs are sector-level rows (a few per sector and partner), so these steps
are small; they are still expressed as joins and aggregations so they run
where the data is.  One-sided comparisons use full outer joins, so a sector
present on only one side is reported, not lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.weighted import weighted_avg
from sectorflow.operators.quality import require_trade_inputs
from sectorflow.operators.rollup import aggregate_countries, fill_missing
from sectorflow.operators.tariffs import IMPORTS, WORLD
from sectorflow.plans.pipeline import Crosswalks, RateSpec, product_rows, sector_rows


def imports_of(rows: DataFrame) -> DataFrame:
    """The Imports rows of a sector result."""
    return rows.where(F.col("indicator") == IMPORTS)


def world_report_all_maps(spark: SparkSession, trade: DataFrame, crosswalks: Crosswalks,
                          year: int, validate: bool = True) -> DataFrame:
    """The uniform-schedule WORLD report of ``year`` under every mapping in one pass.

    ``crosswalks`` must resolve every mapping (``map_id`` in its lookup): the
    CPC rows are computed once and tagged with one sector per mapping before
    the last roll-up.
    """
    if validate:
        require_trade_inputs(trade, [], year)
    products = product_rows(trade.where(F.col("year") == year), crosswalks.intermediates,
                            [RateSpec()], crosswalks.broadcast)
    rows = sector_rows(products, crosswalks)
    return fill_missing(aggregate_countries(rows, WORLD))


def compare_scenarios(with_rows: DataFrame, without_rows: DataFrame) -> DataFrame:
    """Import tariffs per sector from two runs side by side; a missing side is 0."""
    a = imports_of(with_rows).select("sam", F.col("tariff").alias("tariff_with"))
    b = imports_of(without_rows).select("sam", F.col("tariff").alias("tariff_without"))
    return a.join(b, "sam", "full").fillna(0.0, ["tariff_with", "tariff_without"])


def compare_partners(parts: DataFrame, first: str, second: str) -> DataFrame:
    """Two partners' import values and tariffs beside their combined tariff, by sector.

    ``parts`` are sector rows of these two partners for one year; one pass gives both
    sides and the merged tariff.  Missing values are 0; rows are ordered by sector.
    """
    def of(partner: str, column: str) -> Column:
        return F.max(F.when(F.col("partner_name") == partner, F.col(column)))

    compared = imports_of(parts).groupBy("sam").agg(
        of(first, "trade_value").alias("p1_value"), of(first, "tariff").alias("p1_tariff"),
        of(second, "trade_value").alias("p2_value"), of(second, "tariff").alias("p2_tariff"),
        weighted_avg("tariff", "trade_value").alias("combined_tariff"),
    )
    return compared.fillna(0.0).orderBy("sam")


def within(a: Column, b: Column, rtol: float) -> Column:
    """``|a - b| <= rtol * max(|a|, |b|)``."""
    return F.abs(a - b) <= F.lit(rtol) * F.greatest(F.abs(a), F.abs(b))


def reconcile_rollup(parts: DataFrame, combined: DataFrame, rtol: float = 1e-6) -> DataFrame:
    """Check that merging separate partner runs equals the combined run, per import sector.

    ``parts`` stacks the single-partner sector rows; they are merged per
    sector with the roll-up's weighting and matched to ``combined`` by a full
    outer join.  ``ok`` needs both sides present and value and tariff within
    ``rtol`` of the larger magnitude.
    """
    merged = imports_of(parts).groupBy("sam").agg(
        F.sum("trade_value").alias("parts_value"),
        weighted_avg("tariff", "trade_value").alias("parts_tariff"),
    )
    whole = imports_of(combined).select(
        "sam", F.col("trade_value").alias("combined_value"),
        F.col("tariff").alias("combined_tariff"),
    )
    joined = merged.join(whole, "sam", "full")
    ok = (
        F.col("parts_value").isNotNull() & F.col("combined_value").isNotNull()
        & within(F.col("parts_value"), F.col("combined_value"), rtol)
        & within(F.col("parts_tariff"), F.col("combined_tariff"), rtol)
    )
    return joined.select(
        "sam", "parts_value", "parts_tariff", "combined_value", "combined_tariff",
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def intermediate_share(report: DataFrame) -> DataFrame:
    """Each import sector's intermediate share, ``100 - tariff`` under the uniform 100% run."""
    return (
        imports_of(report)
        .select("sam", "tariff", (F.lit(100.0) - F.col("tariff")).alias("share"))
        .orderBy(F.col("share").desc(), F.col("sam").asc())
    )


def intermediate_summary(report: DataFrame) -> DataFrame:
    """Counts of import sectors at exactly 0%, exactly 100%, and all of them."""
    return imports_of(report).agg(
        F.count_if(F.col("tariff") == 0.0).alias("n_zero"),
        F.count_if(F.col("tariff") == 100.0).alias("n_full"),
        F.count(F.lit(1)).alias("n_sectors"),
    )


def intermediate_effect(uniform: DataFrame, bound: DataFrame) -> DataFrame:
    """Per import sector: uniform and bound-rate tariffs and the implied intermediate share."""
    u = imports_of(uniform).select("sam", F.col("tariff").alias("uniform_tariff"))
    b = imports_of(bound).select("sam", F.col("tariff").alias("bound_tariff"))
    return (
        u.join(b, "sam", "full")
        .fillna(0.0, ["uniform_tariff", "bound_tariff"])
        .withColumn("intermediate_share", F.lit(100.0) - F.col("uniform_tariff"))
        .orderBy(F.col("intermediate_share").desc(), F.col("sam").asc())
    )


def top_partners_by_sector(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest partners of each sector with value, share of the sector and tariff.

    The window per sector holds one row per partner, so its size is bounded
    by the number of partners, whatever the trade volume.
    """
    by_value = Window.partitionBy("sam").orderBy(F.col("trade_value").desc(),
                                                 F.col("partner_name").asc())
    whole = Window.partitionBy("sam")
    total = F.sum("trade_value").over(whole)
    ranked = rows.select(
        "sam", "partner_name", "trade_value", "tariff",
        F.row_number().over(by_value).alias("partner_rank"),
        F.try_divide(F.col("trade_value"), F.when(total != 0, total)).alias("share"),
    )
    return ranked.where(F.col("partner_rank") <= n).select(
        "sam", "partner_rank", "partner_name", "trade_value", "share", "tariff"
    )


def preference_margin(rows: DataFrame, own_col: str = "own_tariff",
                      world_col: str = "world_tariff") -> DataFrame:
    """Per partner and sector: tariff with WORLD rates only, with own rates, and the margin.

    ``rows`` carries both tariff columns computed in one roll-up pass, so
    they share their trade values.
    """
    return rows.select(
        "partner_name", "sam", "trade_value", world_col, own_col,
        (F.col(world_col) - F.col(own_col)).alias("margin"),
    )


def approx_distinct_products(trade: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct product codes per flow, year and partner.

    A mergeable HLL sketch per group (exact while a group holds few codes,
    about 0.8% relative error at ``lg_config_k=14`` beyond).  Sketches are
    built per task and merged, so no group's codes are ever gathered.
    """
    return trade.groupBy("indicator", "year", "partner_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_code", lg_config_k)).alias("n_products")
    )


def approx_rate_quantiles(split_rows: DataFrame, probs: Sequence[float] = (0.5, 0.9),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of row-level rates per sector, with the exact row count.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("tariff", list(probs), accuracy)
    return split_rows.groupBy("sam").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    ).select("sam", "n_rows", *[F.col("_q")[i].alias(f"p{round(p * 100)}")
                                for i, p in enumerate(probs)])


def sector_tariff_trend(series: DataFrame) -> DataFrame:
    """Year-over-year change of each flow and sector's value and tariff.

    ``series`` holds one row per flow, year and sector (a WORLD series).  The
    window per flow and sector holds one row per year, so its size is the
    number of years.  The first year of a sector, and the null year, have no
    previous year; their changes are null.
    """
    by_year = Window.partitionBy("indicator", "sam").orderBy("year")
    dated = series.where(F.col("year").isNotNull())
    prev_year = F.lag("year").over(by_year)
    prev_value = F.lag("trade_value").over(by_year)
    prev_tariff = F.lag("tariff").over(by_year)
    return dated.select(
        "indicator", "sam", "year", "trade_value", "tariff",
        prev_year.alias("prev_year"),
        (F.col("trade_value") - prev_value).alias("value_change"),
        (F.col("tariff") - prev_tariff).alias("tariff_change"),
    )


def rate_source_coverage(rated: DataFrame) -> DataFrame:
    """Per flow and partner: trade value rated by own rates, by WORLD rates, and unrated.

    ``rated`` carries ``rate_source`` from the override attachment.  Shares
    are of the partner's total value, null when that total is 0.
    """
    total = F.sum("value")
    part = lambda src: F.coalesce(F.sum(F.when(F.col("rate_source") == src, F.col("value"))),
                                  F.lit(0.0))
    unrated = F.coalesce(F.sum(F.when(F.col("rate_source").isNull(), F.col("value"))), F.lit(0.0))
    out = rated.groupBy("indicator", "partner_name").agg(
        total.alias("total_value"), part("own").alias("own_value"),
        part("world").alias("world_value"), unrated.alias("unrated_value"),
    )
    share = lambda c: F.try_divide(F.col(c), F.when(F.col("total_value") != 0, F.col("total_value")))
    return out.select(
        "indicator", "partner_name", "total_value", "own_value", "world_value", "unrated_value",
        share("own_value").alias("own_share"), share("world_value").alias("world_share"),
    )
