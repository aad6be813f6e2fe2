"""Sector series over time: trade in codes without links, and values as they were once known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.operators.crosswalk import bridged_weights, sector_shares
from sectorflow.operators.dimensions import lookup_side
from sectorflow.operators.rollup import aggregate_by_cpc, aggregate_countries, rollup_cpc_to_sam
from sectorflow.operators.tariffs import WORLD
from sectorflow.plans.pipeline import Crosswalks, RateSpec, product_rows


def bridged_sector_series(trade: DataFrame, links: DataFrame, crosswalks: Crosswalks,
                          schedule: DataFrame) -> DataFrame:
    """WORLD sector rows for every year, with trade placed through its heading where it has no link.

    Newer product codes often lack a CPC link, and their trade would drop out.
    Here it follows the links of the codes under the same 4-digit heading, or
    else under the same 2-digit chapter, in equal parts; its own rate and
    exemption stay.  ``bridged_value`` is the part of ``trade_value`` that came
    this way, so both series can be told apart.
    """
    rates = RateSpec(schedule=schedule, broadcast=crosswalks.schedule_broadcast(schedule))
    products = product_rows(trade, crosswalks.intermediates, [rates], crosswalks.broadcast)
    traded = trade.select(F.col("product_code").alias("hs6"))
    shares = bridged_weights(links, traded).withColumnRenamed("hs6", "product_code")
    parts = products.join(lookup_side(shares, None), "product_code").withColumn(
        "trade_value", F.col("trade_value") * F.col("share")).withColumn(
        "bridged_value", F.when(F.col("borrowed"), F.col("trade_value")).otherwise(0.0))
    more = ["bridged_value"]
    sectors = rollup_cpc_to_sam(aggregate_by_cpc(parts, sum_cols=more), crosswalks.lookup,
                                broadcast=crosswalks.broadcast, sum_cols=more)
    return aggregate_countries(sectors, WORLD, sum_cols=more)


def sector_value_vintages(lines: DataFrame, crosswalks: Crosswalks) -> DataFrame:
    """Sector values as known at the end of each calendar year (UTC) in which lines were delivered.

    ``lines`` are kept trade lines with ``extract_ts``.  Per flow, trade year
    and sector there is a row for every such year from the first that brings
    the sector a value: ``added_value`` came in that year, ``known_value`` up
    to its end.  Later deliveries add vintages and never change earlier ones.
    """
    day = F.floor(F.unix_seconds("extract_ts") / 86400).cast("int")
    lines = lines.withColumn("vintage", F.year(F.date_from_unix_date(day)).cast("bigint"))
    keys = ["indicator", "year"]
    products = lines.groupBy("vintage", *keys, "product_code").agg(F.sum("value").alias("value"))
    shares = sector_shares(crosswalks.weights, crosswalks.lookup).withColumnRenamed("hs6", "product_code")
    added = products.join(lookup_side(shares, crosswalks.broadcast), "product_code").groupBy(
        "vintage", *keys, "sam").agg(F.sum(F.col("value") * F.col("share")).alias("value"))
    vintages = sorted(r.vintage for r in lines.select("vintage").distinct().collect())  # a few years
    by_vintage = added.groupBy(*keys, "sam").agg(
        F.map_from_entries(F.collect_list(F.struct("vintage", "value"))).alias("added"))
    every = F.array(*[F.lit(v).cast("bigint") for v in vintages]).cast("array<bigint>")
    first = F.array_min(F.map_keys("added"))
    rows = by_vintage.select(*keys, "sam", "added", F.explode(F.filter(every, lambda v: v >= first)).alias("vintage"))
    so_far = Window.partitionBy(*keys, "sam").orderBy("vintage").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("added_value", F.coalesce(F.try_element_at("added", F.col("vintage")), F.lit(0.0)))
    return rows.select("vintage", *keys, "sam", "added_value", F.sum("added_value").over(so_far).alias("known_value"))
