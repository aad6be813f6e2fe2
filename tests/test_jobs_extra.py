"""Jobs whose output is a stored artefact: checked by exact round trips."""

from __future__ import annotations

import json

import pytest

from compare import duck_rows
from sectorflow.jobs import reports, sql
from sectorflow.operators.cleaning import reject_reason
from sectorflow.operators.quality import InputError
from sectorflow.plans.reports import reconcile_rollup


def test_result_document_holds_the_report(spark, sf01):
    doc = reports.sector_report_document(spark, sf01).collect()
    assert len(doc) == 1
    row = doc[0]
    _, expected = duck_rows(reports.SECTOR_REPORT_WORLD_SQL, sf01)
    got = sorted((d.indicator, d.sam, round(d.trade_value, 4), round(d.tariff, 6)) for d in row.data)
    want = sorted((e[0], e[3], round(e[4], 4), round(e[5], 6)) for e in expected)
    assert got == want
    imports = {e[3]: e for e in expected if e[0] == "Imports"}
    assert set(row.imports) == set(imports)
    for sam, v in row.imports.items():
        assert abs(v.trade_value - imports[sam][4]) <= 1e-6 * max(1.0, abs(v.trade_value))
    assert set(row.exports) == {e[3] for e in expected if e[0] == "Exports"}
    _, codes = duck_rows("SELECT DISTINCT unnest(hs6_codes) FROM end_use_lists "
                         "WHERE category = 'Intermediate' ORDER BY 1", sf01)
    assert row.intermediate_hs6 == [c[0] for c in codes]


def test_reconciliation_reports_every_kind_of_mismatch(spark):
    columns = "indicator string, year long, partner_name string, sam string, trade_value double, tariff double"
    parts = [("Imports", 2023, "A", "same", 6.0, 10.0), ("Imports", 2023, "B", "same", 4.0, 20.0),
             ("Imports", 2023, "A", "value", 5.0, 10.0), ("Imports", 2023, "A", "rate", 5.0, 10.0),
             ("Imports", 2023, "A", "parts only", 5.0, 10.0)]
    whole = [("Imports", 2023, "AGG", "same", 10.0, 14.0), ("Imports", 2023, "AGG", "value", 6.0, 10.0),
             ("Imports", 2023, "AGG", "rate", 5.0, 11.0), ("Imports", 2023, "AGG", "whole only", 5.0, 10.0)]
    found = reconcile_rollup(spark.createDataFrame(parts, columns), spark.createDataFrame(whole, columns))
    assert {r.sam: r.ok for r in found.collect()} == {
        "same": True, "value": False, "rate": False, "parts only": False, "whole only": False}


def test_unusable_trade_lines_get_their_first_reason(spark):
    # lines made up for this test, most of them deliberately damaged
    rows = [("Imports", "2023", "A", "1", "1,234.50", None), ("Imports", None, "A", "1", "-7", None),
            (None, "x", None, None, None, "no code"), (None, "x", None, "1", None, "no value"),
            (None, "x", None, "1", "x", "no partner"), (None, "x", "A", "1", "x", "no flow"),
            ("Rexports", "x", "A", "1", "x", "re-export"), ("Imports", "20x3", "A", "1", "x", "bad year"),
            ("Imports", "2023", "A", "1", "1e5", "bad value"), ("Imports", "2023", "A", "1", "12\n", "bad value"),
            ("Imports", "", "A", "1", "1", "bad year"), ("Imports", "2023", "A", "1", "", "bad value")]
    lines = spark.createDataFrame(rows, "trd_desc_en string, trd_yr string, country_desc_en string, "
                                        "commodtiy_code string, value_sr string, expected string")
    assert lines.where(~reject_reason().eqNullSafe(lines.expected)).collect() == []


def test_report_on_own_files(spark, sf01, tmp_path):
    trade = spark.read.parquet(f"{sf01}/trade_flows.parquet")
    a, b = [r[0] for r in trade.where("year = 2023").select("partner_name").distinct().orderBy("partner_name").take(2)]
    sectors = spark.read.parquet(f"{sf01}/sector_maps.parquet").where("map_id = 'coarse-22'").orderBy("sector_pos")
    (tmp_path / "map.json").write_text(json.dumps({r.sam: r.cpc_prefixes for r in sectors.collect()}))
    codes = trade.select("indicator", "product_code").distinct()
    codes.selectExpr("indicator", "'WORLD' partner_name", "product_code", "100D value").write.parquet(f"{tmp_path}/rates")
    codes.selectExpr("indicator", f"'{b}' partner_name", "product_code", "100D value").write.parquet(f"{tmp_path}/other")

    def rows(report):
        return sorted((r.indicator, r.sam, round(r.trade_value, 2), round(r.tariff, 6)) for r in report.collect())

    found = reports.scenario_report(spark, sf01, f"{tmp_path}/rates", f"{tmp_path}/map.json", [a, b])
    assert rows(found) == rows(reports._report(spark, sf01, partners=[a, b]))
    with pytest.raises(InputError):  # a rate for a partner that was not requested
        reports.scenario_report(spark, sf01, f"{tmp_path}/other", f"{tmp_path}/map.json", [a])
