"""Sector series on hand-worked rows: borrowed links at each level, and vintages of late deliveries."""

from __future__ import annotations

import pytest

from sectorflow.operators.cleaning import kept_trade_lines
from sectorflow.plans.pipeline import build_crosswalks
from sectorflow.plans.series import bridged_sector_series, sector_value_vintages
from sectorflow.sources import schemas

LINKS = [("010121", "02111"), ("010129", "02112"), ("010129", "51000"), ("010511", "02151"), ("990000", "99999")]
MAPS = [("coarse-22", 0, "X-A", ["0"]), ("coarse-22", 1, "X-B", ["5"])]


@pytest.fixture(scope="module")
def tables(spark):
    links = spark.createDataFrame(LINKS, schemas.CONCORDANCE)
    lists = spark.createDataFrame([("Intermediate", ["010199"])], "category string, hs6_codes array<string>")
    return links, build_crosswalks(links, spark.createDataFrame(MAPS, schemas.SECTOR_MAPS), lists)


def test_codes_without_links_borrow_them(spark, tables):
    links, crosswalks = tables
    trade = spark.createDataFrame([
        ("Imports", 2023, "A", "010121", 90.0),   # its own link
        ("Imports", 2023, "A", "010122", 30.0),   # heading 0101: three link rows, one of them to sector B
        ("Imports", 2023, "B", "019900", 40.0),   # chapter 01: four link rows, one of them to sector B
        ("Imports", 2023, "B", "770000", 500.0),  # no chapter either
        ("Exports", None, "B", "010199", 3.0),
    ], schemas.TRADE)
    rates = spark.createDataFrame([("Imports", "WORLD", "010121", 10.0), ("Imports", "WORLD", "010122", 4.0)], schemas.TARIFFS)
    found = {(r.indicator, r.year, r.sam): (r.trade_value, r.tariff, r.bridged_value)
             for r in bridged_sector_series(trade, links, crosswalks, rates).collect()}
    assert found == {
        ("Imports", 2023, "X-A"): (pytest.approx(140), pytest.approx((90 * 10 + 20 * 4) / 140), pytest.approx(50)),
        ("Imports", 2023, "X-B"): (pytest.approx(20), pytest.approx(10 * 4 / 20), pytest.approx(20)),
        ("Exports", None, "X-A"): (pytest.approx(2), 0.0, pytest.approx(2)),
        ("Exports", None, "X-B"): (pytest.approx(1), 0.0, pytest.approx(1)),
    }


def vintages(spark, crosswalks, lines):
    raw = spark.createDataFrame(
        [("Imports", year, "A", code, value, at) for year, code, value, at in lines],
        "trd_desc_en string, trd_yr string, country_desc_en string, commodtiy_code string, value_sr string, at string")
    kept = kept_trade_lines(raw.selectExpr("* except (at)", "cast(at as timestamp) as extract_ts"))
    return {tuple(r) for r in sector_value_vintages(kept, crosswalks).collect()}


def test_later_deliveries_leave_earlier_vintages(spark, tables):
    """Made-up deliveries; a line at the turn of the year counts in the year that it has in UTC."""
    lines = [("2020", "1012900", "100", "2020-12-31T23:59:59Z"), ("2020", "1012100", "7", "2022-01-01T00:00:00Z"),
             ("2021", "77000000", "9", "2021-06-01T00:00:00Z")]
    early = vintages(spark, tables[1], lines)
    assert early == {(v, "Imports", 2020, s, a, k) for v, s, a, k in (
        (2020, "X-A", 50.0, 50.0), (2021, "X-A", 0.0, 50.0), (2022, "X-A", 7.0, 57.0),
        (2020, "X-B", 50.0, 50.0), (2021, "X-B", 0.0, 50.0), (2022, "X-B", 0.0, 50.0))}
    later = vintages(spark, tables[1], [*lines, ("2020", "1012100", "-5", "2023-03-01T00:00:00Z")])
    assert early == {r for r in later if r[0] < 2023} and (2023, "Imports", 2020, "X-A", -5.0, 52.0) in later
