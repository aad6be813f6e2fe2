"""Change reports and request lists on hand-worked rows."""

from __future__ import annotations

import pytest

from sectorflow.plans import changes
from sectorflow.plans.pipeline import build_crosswalks, sector_report
from sectorflow.plans.requests import ReportRequest, report_request_batch
from sectorflow.sources import schemas
from sectorflow.sources.readers import flatten_sector_map

LINKS = [("010121", "02111"), ("020110", "21111"), ("030110", "02112"), ("030110", "21112")]
MAPS = [("coarse-22", 0, "X-LIVE", ["0"]), ("coarse-22", 1, "X-FOOD", ["2"]), ("other", 0, "Y-ALL", ["02", "21111"])]
TRADE = [
    ("Imports", 2022, "A", "010121", 100.0), ("Imports", 2022, "A", "020110", 10.0),
    ("Imports", 2023, "A", "010121", 50.0), ("Imports", 2023, "B", "030110", 100.0),
    ("Imports", 2023, "B", "990000", 7.0), ("Exports", 2023, "B", "010121", -5.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    links = spark.createDataFrame(LINKS, schemas.CONCORDANCE)
    maps = spark.createDataFrame(MAPS, schemas.SECTOR_MAPS)
    lists = spark.createDataFrame([("Intermediate", ["000000"])], schemas.END_USE_LISTS)
    return spark.createDataFrame(TRADE, schemas.TRADE), links, maps, build_crosswalks(links, maps, lists)


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_tariff_moves_split_into_rates_and_mix(spark, tables):
    trade, _, _, crosswalks = tables
    old = spark.createDataFrame([("Imports", "WORLD", "010121", 4.0), ("Imports", "WORLD", "020110", 5.0)], schemas.TARIFFS)
    new = spark.createDataFrame([("Imports", "WORLD", "010121", 6.0), ("Imports", "WORLD", "030110", 12.0)], schemas.TARIFFS)
    found = rows(changes.base_year_update(trade, crosswalks, old, new, 2022, 2023), "sam")
    assert found == {("X-LIVE",): (100.0, 100.0, 4.0, 9.0, 2.0, 3.0), ("X-FOOD",): (10.0, 50.0, 5.0, 12.0, -5.0, 12.0)}
    same = rows(changes.base_year_update(trade, crosswalks, old, old, 2022, 2023), "sam")
    assert all(parts[4] == 0 for parts in same.values())


def test_free_trade_takes_a_partners_part_of_the_tariff(spark):
    sectors = spark.createDataFrame(
        [("A", "S", 30.0, 10.0), ("B", "S", 10.0, 2.0), ("C", "S", -9.0, 50.0), ("C", "T", -1.0, 5.0)],
        "partner_name string, sam string, trade_value double, tariff double")
    assert rows(changes.free_trade_scan(sectors), "partner_name", "sam") == {
        ("A", "S"): (30.0, 8.0, 0.5, 7.5), ("B", "S"): (10.0, 8.0, 7.5, 0.5), ("C", "S"): (-9.0, 8.0, 8.0, 0.0),
        ("C", "T"): (-1.0, 0.0, 0.0, 0.0)}


def test_new_links_move_trade_and_bring_some_back(spark, tables):
    trade, links, maps, _ = tables
    new = spark.createDataFrame([("010121", "21111"), ("030110", "02112"), ("990000", "02111"), ("990000", "70000")],
                                schemas.CONCORDANCE)
    flat = flatten_sector_map(maps.where("map_id = 'coarse-22'"))
    found = changes.link_update_effect(trade.where("year = 2023 and indicator = 'Imports'"), links, new, flat)
    assert rows(found, "indicator", "sam") == {
        ("Imports", "X-LIVE"): (100.0, 103.5, 53.5, 50.0), ("Imports", "X-FOOD"): (50.0, 50.0, 50.0, 50.0),
        ("Imports", None): (7.0, 3.5, 0.0, 3.5)}


def test_mappings_are_bridged_both_ways(spark, tables):
    trade, links, maps, _ = tables
    found = rows(changes.sector_map_bridge(trade.where("year = 2023"), links, flatten_sector_map(maps), ["coarse-22", "other"]),
                 "old_map", "indicator", "old_sam", "new_sam")
    assert found == {
        ("coarse-22", "Imports", "X-LIVE", "Y-ALL"): ("other", 100.0, 1.0),
        ("coarse-22", "Imports", "X-FOOD", None): ("other", 50.0, 1.0),
        ("coarse-22", "Exports", "X-LIVE", "Y-ALL"): ("other", -5.0, 1.0),
        ("other", "Imports", "Y-ALL", "X-LIVE"): ("coarse-22", 100.0, 1.0),
        ("other", "Imports", None, "X-FOOD"): ("coarse-22", 50.0, 1.0),
        ("other", "Exports", "Y-ALL", "X-LIVE"): ("coarse-22", -5.0, 1.0)}


def test_requests_equal_single_reports_and_bad_ones_stop_no_other(spark, tables):
    trade, _, _, crosswalks = tables
    asked = [ReportRequest(1, "WORLD", 2023), ReportRequest(2, "B", 2023), ReportRequest(3, "A, B", 2023),
             ReportRequest(4, ["A", "A"], 2022), ReportRequest(5, "WORLD,A", 2023), ReportRequest(6, "A", 1990)]
    found = report_request_batch(trade, crosswalks, asked).collect()
    assert {(r.request_id, r.problem, r.sam) for r in found if r.problem} == {(5, "WORLD", None), (6, "1990", None)}
    for r in asked[:4]:
        single = sector_report(spark, trade, crosswalks, year=r.year, partners=r.partners).collect()
        assert {tuple(x)[2:] for x in found if x.request_id == r.request_id} == {tuple(x) for x in single}


def test_only_bad_requests(spark, tables):
    found = report_request_batch(tables[0], tables[3], [ReportRequest(1, "NOBODY", 2023)]).collect()
    assert [(r.request_id, r.problem) for r in found] == [(1, "NOBODY")]
