"""Physical plans: filters reach the scan, lookups are broadcast, nothing runs in Python."""

from __future__ import annotations

import re

from sectorflow.jobs import reports, rollup


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_shuffles_only_for_its_three_aggregations(spark, sf01):
    text = plan_text(rollup.sector_rollup_all(spark, sf01))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SortMergeJoin" not in text
    fact_shuffles = re.findall(r"Exchange hashpartitioning\(indicator#\d+, year#\d+L, "
                               r"partner_name#\d+, (\w+)#", text)
    assert sorted(set(fact_shuffles)) == ["cpc", "product_code", "sam"]


def test_year_filter_reaches_the_scan(spark, sf01):
    text = plan_text(reports.sector_report_world(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(year,2023\)", text)
    assert "BroadcastHashJoin" in text


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan_text(reports.approx_distinct_products(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("value" not in s for s in schemas)


def test_every_fact_shuffle_is_pre_aggregated(spark, sf01):
    """Each roll-up shuffle moves partial sums, so a hot key cannot pile raw rows on one task."""
    df = rollup.sector_rollup_all(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(indicator#\d+, year#\d+L, partner_name#\d+", line):
            below = "\n".join(lines[i + 1:i + 3])
            assert "partial_sum" in below, line
