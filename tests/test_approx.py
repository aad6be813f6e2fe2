"""Approximate queries against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sectorflow.jobs import reports
from sectorflow.jobs.common import table
from sectorflow.plans.reports import approx_distinct_products, approx_rate_quantiles


def test_distinct_products_within_tolerance(spark, sf01):
    trade = table(spark, sf01, "trade_flows")
    keys = ["indicator", "year", "partner_name"]
    exact = trade.groupBy(*keys).agg(F.count_distinct("product_code").alias("exact"))
    approx = approx_distinct_products(trade)
    cond = [approx[k].eqNullSafe(exact[k]) for k in keys]
    rows = approx.join(exact, cond, "full").select("n_products", "exact").collect()
    assert len(rows) == exact.count() and all(r.n_products is not None for r in rows)
    good = sum(abs(r.n_products - r.exact) <= 0.05 * r.exact for r in rows)
    assert good >= 0.95 * len(rows)
    assert all(r.n_products == r.exact for r in rows if r.exact < 100)


def test_distinct_products_on_large_groups(spark):
    df = spark.range(0, 20000).select(
        F.lit("Imports").alias("indicator"), F.lit(2023).cast("bigint").alias("year"),
        (F.col("id") % 3).cast("string").alias("partner_name"),
        F.format_string("%06d", F.col("id")).alias("product_code"))
    for r in approx_distinct_products(df).collect():
        assert abs(r.n_products - 20000 / 3) <= 0.05 * 20000 / 3


def test_rate_quantiles_rank_error(spark):
    rates = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("sam"), ((F.col("id") * 37) % 1000 / 10.0).alias("tariff"))
    exact = {}
    for r in rates.groupBy("sam").agg(F.sort_array(F.collect_list("tariff")).alias("v")).collect():
        exact[r.sam] = r.v
    for r in approx_rate_quantiles(rates).collect():
        values, n = exact[r.sam], len(exact[r.sam])
        assert r.n_rows == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_sector_quantiles_job_runs_on_all_sectors(spark, sf01):
    df = reports.approx_sector_tariff_quantiles(spark, sf01)
    assert df.columns == ["sam", "n_rows", "p50", "p90"]
    assert df.where(F.col("p50") > F.col("p90")).count() == 0
