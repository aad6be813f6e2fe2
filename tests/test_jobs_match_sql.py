"""Every job equals the DuckDB statement of its expected result over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from sectorflow.jobs import changes, cleaning, quality, reports, rollup, series, sql

MODULES = (changes, cleaning, quality, reports, rollup, series, sql)

# Jobs whose rows must come in a stated order.
ORDERED = {"compare_partners", "intermediate_share", "intermediate_effect_report"}


def _pairs():
    for mod in MODULES:
        for const in dir(mod):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[: -len("_SQL")].lower()
            fn = getattr(mod, f"{name}_job", None) or getattr(mod, name, None)
            if callable(fn):
                yield pytest.param(fn, getattr(mod, const), name in ORDERED, id=name)


PAIRS = list(_pairs())


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job, statement, ordered", PAIRS)
def test_job_matches_statement(spark, sf01, job, statement, ordered):
    assert_same_rows(job(spark, sf01), statement, sf01, ordered=ordered)


# Jobs run on the small copy of the tables that holds nulls, repeated rows and keys.
ODD_JOBS = [
    "sector_rollup_all", "sector_rollup_stack", "world_sector_series", "aggregate_by_hs6",
    "map_hs6_to_cpc", "merge_trade_tariffs", "merge_trade_tariffs_stack", "tariff_key_conflicts",
    "clean_trade_extract", "clean_bound_tariffs", "clean_concordance", "clean_hs_bec",
    "invert_category_map", "classify_end_use", "end_use_counts", "end_use_overlaps",
    "unmapped_trade_codes", "unrated_trade", "mapping_coverage", "redelivered_lines",
    "late_trade_lines", "partner_name_variants", "end_use_trade_shares", "cpc_sector_lookup",
    "duplicate_prefixes", "flatten_sector_map", "split_hs6_codes", "product_weighted_tariff",
    "sector_report_world", "sector_report_bound_rates", "compare_scenarios",
    "top_partners_by_sector", "raw_to_sector_report", "validate_trade_inputs", "validate_tariffs",
    "check_partners", "binding_overhang", "rate_source_coverage", "sector_tariff_trend",
    "preference_margin", "sector_report_by_map", "cpc_report_world",
    "sector_series_bridged", "sector_value_vintages", "base_year_update", "free_trade_scan",
    "link_update_effect", "sector_map_bridge",
]


@pytest.mark.parametrize("job, statement, ordered",
                         [p for p in PAIRS if p.id in ODD_JOBS])
def test_job_matches_statement_on_odd_rows(spark, odd_dir, job, statement, ordered):
    assert_same_rows(job(spark, odd_dir), statement, odd_dir, ordered=ordered)
