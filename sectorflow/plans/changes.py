"""What a change of inputs does to sector results: new rates, links, mappings or trade terms.

Each report runs both sides of the change in one pass over trade and compares
them sector by sector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.operators.crosswalk import cpc_sector_lookup, link_weights, sector_lookup
from sectorflow.operators.dimensions import lookup_side
from sectorflow.operators.rollup import aggregate_countries
from sectorflow.operators.tariffs import IMPORTS, WORLD
from sectorflow.plans.pipeline import Crosswalks, RateSpec, sector_rollup


def _unless_tiny(amount: Column, least: float) -> Column:
    """``amount``, or 0 where it is only a rounding difference."""
    return F.when(F.abs(amount) < least, 0.0).otherwise(amount)


def base_year_update(trade: DataFrame, crosswalks: Crosswalks, old_rates: DataFrame, new_rates: DataFrame,
                     old_year: int, new_year: int) -> DataFrame:
    """Why each import sector's tariff moves when both the trade year and the rates are renewed.

    The old year is weighted with both schedules, so the move splits in two:
    ``rate_part`` is what the new rates change on the old trade, ``mix_part``
    what the new trade changes under the new rates.  The parts add up to
    ``new_tariff - old_tariff``.  A sector without trade in one of the years
    has value 0 and tariff 0 there.  Intermediate imports stay exempt.
    """
    rows = trade.where(F.col("year").isin(old_year, new_year) & (F.col("indicator") == IMPORTS))
    specs = [RateSpec("under_old", old_rates, own_rates=False), RateSpec("under_new", new_rates, own_rates=False)]
    names = [s.name for s in specs]
    merged = aggregate_countries(sector_rollup(rows, crosswalks, specs=specs), WORLD, names)

    def of(year: int, column: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("year") == year, F.col(column))), F.lit(0.0))

    sides = merged.groupBy("sam").agg(
        of(old_year, "trade_value").alias("old_value"), of(new_year, "trade_value").alias("new_value"),
        of(old_year, "under_old").alias("old_tariff"), of(new_year, "under_new").alias("new_tariff"),
        of(old_year, "under_new").alias("between"))
    return sides.select(
        "sam", "old_value", "new_value", "old_tariff", "new_tariff",
        _unless_tiny(F.col("between") - F.col("old_tariff"), 1e-9).alias("rate_part"),
        _unless_tiny(F.col("new_tariff") - F.col("between"), 1e-9).alias("mix_part"))


def free_trade_scan(sector_rows: DataFrame) -> DataFrame:
    """Each sector's import tariff if one partner's goods entered free, for every partner at once.

    ``sector_rows`` are the per-partner import rows of one year.  A partner's
    ``tariff_cut`` is its part of the sector's weighted tariff, so the cuts of
    a sector add up to its ``base_tariff``.  Only positive values carry weight.
    """
    sector = Window.partitionBy("sam")  # one row per partner
    weight = F.greatest("trade_value", F.lit(0.0))
    total = F.sum(weight).over(sector)
    cuts = sector_rows.withColumn("tariff_cut", F.when(weight > 0, F.col("tariff") * weight / total).otherwise(0.0))
    cuts = cuts.withColumn("base_tariff", F.sum("tariff_cut").over(sector))
    return cuts.select("partner_name", "sam", "trade_value", "base_tariff",
                       _unless_tiny(F.col("base_tariff") - F.col("tariff_cut"), 1e-9).alias("free_tariff"), "tariff_cut")


def _placed_shares(codes: DataFrame, links: DataFrame, flat_map: DataFrame) -> DataFrame:
    """The share of each code's value in each sector; null is the sector of what has no link or no sector."""
    weights = link_weights(links).select("hs6", "cpc", "share")
    sectors = sector_lookup(links.select("cpc"), flat_map).select("cpc", "sam")
    placed = codes.join(weights, "hs6", "left").join(sectors, "cpc", "left")
    return placed.groupBy("hs6", "sam").agg(F.sum(F.coalesce("share", F.lit(1.0))).alias("share"))


def link_update_effect(trade: DataFrame, old_links: DataFrame, new_links: DataFrame, flat_map: DataFrame) -> DataFrame:
    """How much trade every sector gains and loses when one correspondence replaces another.

    Gains and losses are counted per product code, so they show movements
    that cancel out in a sector's total.  The row with a null sector holds the
    trade without a link or a sector: its loss is the trade that comes back.
    """
    products = trade.groupBy("indicator", F.col("product_code").alias("hs6")).agg(F.sum("value").alias("value"))
    codes = products.select("hs6").distinct()
    none = F.lit(0.0)
    old = _placed_shares(codes, old_links, flat_map).select("hs6", "sam", F.col("share").alias("old"), none.alias("new"))
    new = _placed_shares(codes, new_links, flat_map).select("hs6", "sam", none.alias("old"), F.col("share").alias("new"))
    shares = old.unionByName(new).groupBy("hs6", "sam").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    moved = products.join(lookup_side(shares, None), "hs6").select(
        "indicator", "sam", (F.col("value") * F.col("old")).alias("old"), (F.col("value") * F.col("new")).alias("new"))
    change = _unless_tiny(F.col("new") - F.col("old"), 0.01)
    return moved.withColumn("change", change).groupBy("indicator", "sam").agg(
        F.sum("old").alias("old_value"), F.sum("new").alias("new_value"),
        F.sum(F.greatest("change", none)).alias("gained_value"),
        F.sum(F.greatest(-F.col("change"), none)).alias("lost_value"))


def sector_map_bridge(trade: DataFrame, links: DataFrame, flat_map: DataFrame, map_ids: Sequence[str]) -> DataFrame:
    """How much of each sector's trade every sector of another mapping takes, for all pairs of mappings.

    ``old_share`` is the part of the old sector's value that goes to the new
    one; it carries accounts kept by the old sectors over to the new ones.
    Codes that a mapping leaves out form a sector of their own, null.
    """
    products = trade.groupBy("indicator", F.col("product_code").alias("hs6")).agg(F.sum("value").alias("value"))
    weights = link_weights(links).select("hs6", "cpc", "share")
    by_cpc = products.join(lookup_side(weights, None), "hs6").groupBy("indicator", "cpc").agg(
        F.sum(F.col("value") * F.col("share")).alias("value"))
    sectors = cpc_sector_lookup(links.select("cpc"), flat_map, map_ids).groupBy("cpc").agg(
        F.collect_list(F.struct("map_id", "sam")).alias("places"))  # one for each mapping
    both = by_cpc.join(lookup_side(sectors, None), "cpc").withColumn("old", F.explode("places")) \
        .withColumn("new", F.explode("places")).where("old.map_id <> new.map_id")
    keys = ["old_map", "new_map", "indicator", "old_sam"]
    sums = both.groupBy(F.col("old.map_id").alias("old_map"), F.col("new.map_id").alias("new_map"), "indicator",
                        F.col("old.sam").alias("old_sam"), F.col("new.sam").alias("new_sam")) \
        .agg(F.sum("value").alias("trade_value"))
    whole = F.sum("trade_value").over(Window.partitionBy(*keys))
    return sums.withColumn("old_share", F.try_divide("trade_value", F.nullif(whole, F.lit(0.0))))
