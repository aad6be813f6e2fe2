"""A hand-worked roll-up and the edge cases of each rule, on rows the tests build.

The trade, rates, links and prefixes here are made up for the test; their
expected results are worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sectorflow.functions.weighted import weighted_avg
from sectorflow.operators import cleaning as C
from sectorflow.operators import crosswalk as X
from sectorflow.operators import quality as Q
from sectorflow.operators import tariffs as T
from sectorflow.plans.pipeline import (
    Crosswalks, build_crosswalks, filter_trade, parse_partner_request, sector_pipeline,
    sector_report, sector_rollup,
)
from sectorflow.sources import schemas
from sectorflow.sources.readers import flatten_sector_map, sector_map_from_dict

TRADE_ROWS = [
    ("Imports", 2023, "A", "010121", 100.0),   # plain row
    ("Imports", 2023, "A", "020110", 300.0),   # splits across two CPC codes
    ("Imports", 2023, "A", "260111", 200.0),   # intermediate good
    ("Imports", 2023, "A", "999000", 50.0),    # no CPC link
    ("Exports", 2023, "A", "260111", 80.0),    # export of an intermediate
    ("Imports", 2022, "A", "010121", 999.0),   # other year
    ("Imports", 2023, "B", "010121", 400.0),   # second partner
    ("Imports", 2023, "B", "030111", 60.0),    # no rate
    ("Imports", 2023, "B", "710000", 40.0),    # CPC with no sector
]
RATES = [("Imports", "WORLD", "010121", 10.0), ("Imports", "WORLD", "020110", 20.0),
         ("Imports", "WORLD", "260111", 5.0)]
LINKS = [("010121", "02131"), ("020110", "21111"), ("020110", "02199"), ("260111", "14100"),
         ("030111", "04111"), ("710000", "30000")]
MAPS = [("m", 0, "S-FARM", ["0"]), ("m", 1, "S-LIVE", ["021"]), ("m", 2, "S-FOOD", ["2"]),
        ("m", 3, "S-ORE", ["14"])]


@pytest.fixture(scope="module")
def case(spark):
    trade = spark.createDataFrame(TRADE_ROWS, schemas.TRADE)
    rates = spark.createDataFrame(RATES, schemas.TARIFFS)
    links = spark.createDataFrame(LINKS, schemas.CONCORDANCE)
    maps = spark.createDataFrame(MAPS, schemas.SECTOR_MAPS)
    lists = spark.createDataFrame([("Intermediate", ["260111"])], schemas.END_USE_LISTS)
    return trade, rates, links, maps, lists, build_crosswalks(links, maps, lists, "m")


def rows_of(df, *keys):
    return {tuple(r[k] for k in keys): (round(r.trade_value, 6), round(r.tariff, 6))
            for r in df.collect()}


def test_single_partner_and_merged_runs(spark, case):
    trade, rates, *_, cw = case
    a = rows_of(sector_report(spark, trade, cw, year=2023, partners="A", tariffs=rates),
                "indicator", "sam")
    assert a == {("Imports", "S-LIVE"): (250.0, 16.0), ("Imports", "S-FOOD"): (150.0, 20.0),
                 ("Imports", "S-ORE"): (200.0, 0.0), ("Exports", "S-ORE"): (80.0, 0.0)}
    b = rows_of(sector_report(spark, trade, cw, year=2023, partners="B", tariffs=rates),
                "indicator", "sam")
    assert b == {("Imports", "S-LIVE"): (400.0, 10.0), ("Imports", "S-FARM"): (60.0, 0.0)}
    for request in ("A,B", "WORLD"):
        both = rows_of(sector_report(spark, trade, cw, year=2023, partners=request,
                                     tariffs=rates), "indicator", "sam")
        assert both[("Imports", "S-LIVE")] == (650.0, 12.307692)
        assert both[("Imports", "S-FOOD")] == (150.0, 20.0)
        assert both[("Imports", "S-FARM")] == (60.0, 0.0)


def test_exemption_switch_and_uniform_schedule(spark, case):
    trade, rates, *_, cw = case
    off = rows_of(sector_report(spark, trade, cw, year=2023, partners="A", tariffs=rates,
                                exempt=False), "indicator", "sam")
    assert off[("Imports", "S-ORE")] == (200.0, 5.0)
    uniform = rows_of(sector_report(spark, trade, cw, year=2023, partners="A"),
                      "indicator", "sam")
    assert {k: v[1] for k, v in uniform.items()} == {
        ("Imports", "S-LIVE"): 100.0, ("Imports", "S-FOOD"): 100.0,
        ("Imports", "S-ORE"): 0.0, ("Exports", "S-ORE"): 100.0}


def test_override_and_stack_disagree_only_on_overlap(spark, case):
    trade, rates, links, maps, lists, cw = case
    overlapping = rates.unionByName(
        spark.createDataFrame([("Imports", "A", "010121", 2.0)], schemas.TARIFFS))
    a = trade.where((F.col("partner_name") == "A") & (F.col("year") == 2023))
    over = rows_of(sector_rollup(a, cw, overlapping), "indicator", "sam")
    stack = rows_of(sector_rollup(a, cw, overlapping, mode="stack"), "indicator", "sam")
    assert over[("Imports", "S-LIVE")] == (250.0, 12.8)
    assert stack[("Imports", "S-LIVE")] == (350.0, 14.285714)
    same = rows_of(sector_rollup(a, cw, rates, mode="stack"), "indicator", "sam")
    assert same == rows_of(sector_rollup(a, cw, rates), "indicator", "sam")


def test_weighted_average_edge_cases(spark):
    data = [("a", 10.0, 100.0), ("a", None, 100.0),
            ("b", 10.0, 100.0), ("b", 50.0, -100.0), ("b", 70.0, None),
            ("c", 10.0, 0.0), ("c", 20.0, 0.0),
            ("d", 100.0, 1.0 / 3), ("d", 100.0, 1.0 / 7), ("d", 100.0, 0.1)]
    df = spark.createDataFrame(data, "k string, t double, w double")
    got = {r.k: r.avg for r in df.groupBy("k").agg(weighted_avg("t", "w").alias("avg")).collect()}
    assert got == {"a": 5.0, "b": 10.0, "c": 0.0, "d": 100.0}


def test_split_counts_repeated_pairs(spark):
    rows = spark.createDataFrame([("Imports", 2023, "A", "111111", 100.0, 1.0)],
                                 "indicator string, year bigint, partner_name string, "
                                 "product_code string, trade_value double, tariff double")
    links = spark.createDataFrame([("111111", "00001"), ("111111", "00001")], schemas.CONCORDANCE)
    out = X.map_hs6_to_cpc(rows, links).collect()
    assert sorted(r.trade_value for r in out) == [50.0, 50.0]
    none = X.map_hs6_to_cpc(rows.withColumn("product_code", F.lit("222222")), links).collect()
    assert [(r.cpc, r.trade_value) for r in none] == [(None, 100.0)]


def test_prefix_lookup_longest_then_greatest_position(spark):
    maps = spark.createDataFrame(
        [("m", 0, "X", ["448"]), ("m", 1, "Y", ["448"]), ("m", 2, "Z", ["44"]),
         ("m", 3, "ALL", [""]), ("m", 4, "EMPTY", [])], schemas.SECTOR_MAPS)
    codes = spark.createDataFrame([("44812",), ("44999",), ("12345",), (None,)], "cpc string")
    got = {r.cpc: (r.sam, r.prefix_len)
           for r in X.sector_lookup(codes, flatten_sector_map(maps)).collect()}
    assert got == {"44812": ("Y", 3), "44999": ("Z", 2), "12345": ("ALL", 0)}


def test_raw_cleaning_rules(spark):
    extract = spark.createDataFrame(
        [(1, "Imports", "2023", "A", "1012100", "d", "p", "1,200", None),
         (2, "Rexports", "2023", "A", "1012100", "d", "p", "5", None),
         (3, None, "2023", "A", "1012100", "d", "p", "5", None),
         (4, "Imports", "2023", None, "1012100", "d", "p", "5", None),
         (5, "Imports", None, "A ", "123456", "d", "p", "1,234.50", None),
         (5, "Imports", None, "A ", "123456", "d", "p", "1,234.50", None)],
        schemas.TRADE_EXTRACT)
    got = {tuple(r) for r in C.clean_trade_extract(extract).collect()}
    assert got == {("Imports", None, "A ", "001234", 2469.0),
                   ("Imports", 2023, "A", "010121", 1200.0)}
    bound = spark.createDataFrame([("10121", 10.0, ""), ("10121", None, ""), ("999999", 1.0, ""),
                                   ("1234567", 3.0, "")], schemas.BOUND_TARIFF_LINES)
    assert sorted((r.product_code, r.value) for r in C.clean_bound_tariffs(bound).collect()) == [
        ("010121", 5.0), ("1234567", 3.0)]
    lines = spark.createDataFrame([("0101.30", "2132"), ("101.30", "02132")], schemas.HS_CPC_LINES)
    assert sorted(tuple(r) for r in C.clean_concordance(lines).collect()) == [
        ("010130", "02132"), ("010130", "02132")]


def test_bad_amount_fails_the_job(spark):
    extract = spark.createDataFrame([(1, "Imports", "2023", "A", "01012100", "d", "p", "12x", None)],
                                    schemas.TRADE_EXTRACT)
    with pytest.raises(Exception):
        C.clean_trade_extract(extract).collect()


def test_end_use_first_category_wins_and_codes_may_repeat(spark):
    cats = spark.createDataFrame([("Intermediate", 0, ["321", "5"]), ("Final", 1, ["321", "51"]),
                                  ("Unused", 2, ["999"])], schemas.USE_CATEGORIES)
    inv = {r.bec4: r.category for r in C.invert_category_map(cats).collect()}
    assert inv == {"321": "Intermediate", "5": "Intermediate", "51": "Final", "999": "Unused"}
    sheet = spark.createDataFrame([("111111", "321", ""), ("111111", "51", ""), ("222222", "NULL", ""),
                                   (None, "5", ""), ("333333", "77", "")], schemas.HS_BEC_LINES)
    pairs = C.classify_end_use(C.clean_hs_bec(sheet), C.invert_category_map(cats))
    assert sorted(tuple(r) for r in pairs.collect()) == [("Final", "111111"),
                                                        ("Intermediate", "111111")]
    lists = {r.category: r.hs6_codes
             for r in C.build_end_use_lists(C.invert_category_map(cats), pairs).collect()}
    assert lists == {"Intermediate": ["111111"], "Final": ["111111"], "Unused": []}


def test_request_checks(spark, case):
    trade, rates, *_ = case
    found = {(r.check_name, r.value): r.available
             for r in Q.validate_trade_inputs(trade, ["a", "A"], 1900).collect()}
    assert found == {("partner", "a"): ["A", "B"], ("year", "1900"): ["2022", "2023"]}
    with pytest.raises(Q.InputError, match="partner 'a'"):
        Q.require_trade_inputs(trade, ["a"], 2023)
    Q.require_trade_inputs(trade, ["B"], 2022)


def test_schedule_rules(spark):
    bad = spark.createDataFrame([("Rexports", "C", "12345", 1.0, "x"), ("Imports", "WORLD", "123456", 1.0, "y")],
                                "indicator string, partner_name string, product_code string, "
                                "value double, extra string")
    got = {(r.rule, r.value): r.n_rows for r in Q.validate_tariffs(spark, bad, ["A"]).collect()}
    assert got == {("columns", "extra"): None, ("indicator", "Rexports"): 1, ("partner", "C"): 1,
                   ("code", "12345"): 1}
    with pytest.raises(Q.InputError, match="columns"):
        Q.require_valid_tariffs(spark, bad, ["A"])


def test_partner_request_rules():
    assert parse_partner_request("WORLD").is_world
    assert parse_partner_request(" A ").names == ["A"] and parse_partner_request("A").label is None
    r = parse_partner_request("A, A")
    assert r.names == ["A"] and r.label == "AGG_COUNTRY"
    assert parse_partner_request(["A,B"]).names == ["A,B"]
    assert not parse_partner_request("WORLD, A").is_world


def test_trade_filter_rules(spark, case):
    trade, rates, *_, cw = case
    assert filter_trade(trade).count() == len(TRADE_ROWS)
    assert filter_trade(trade, years=[], partners=None).count() == 0
    assert filter_trade(trade, partners=["a"]).count() == 0
    assert filter_trade(trade, years=[2022], partners=["A"]).count() == 1
    rows, codes = sector_pipeline(trade, cw, rates, years=[2023], partners=["A", "B"])
    assert {r.partner_name for r in rows.collect()} == {"A", "B"}
    assert [r.hs6 for r in codes.collect()] == ["260111"]


def test_sector_map_from_dict(spark):
    maps = sector_map_from_dict(spark, {"S-B": ["1", "12"], "S-A": [], "S-C": ["448"]}, "m")
    flat = [(r.ordinal, r.cpc_prefix, r.sam) for r in flatten_sector_map(maps).orderBy("ordinal").collect()]
    assert flat == [(0, "1", "S-B"), (1, "12", "S-B"), (2, "448", "S-C")]


def test_partner_without_trade_that_year_gives_no_rows(spark, case):
    trade, rates, *_, cw = case
    assert sector_report(spark, trade, cw, year=2022, partners="B", tariffs=rates).count() == 0


def test_roll_up_conserves_value_and_rows(spark, case):
    trade, rates, links, maps, lists, cw = case
    total = trade.where(F.col("year") == 2023).agg(F.sum("value")).first()[0]
    products = T.merge_trade_tariffs(trade, rates)
    split = X.map_hs6_to_cpc(products.withColumnRenamed("value", "trade_value"), links)
    assert split.where(F.col("year") == 2023).agg(F.sum("trade_value")).first()[0] == total
    cpc = split.where(F.col("cpc").isNotNull())
    assert X.map_cpc_to_sam(cpc, cw.lookup).count() == cpc.count()


def test_results_do_not_depend_on_partitioning(spark, case):
    trade, rates, *_, cw = case
    one = rows_of(sector_rollup(trade.coalesce(1), cw, rates), "indicator", "year", "partner_name", "sam")
    many = rows_of(sector_rollup(trade.repartition(7), cw, rates), "indicator", "year", "partner_name", "sam")
    assert one == many


def test_crosswalks_are_dataclass(case):
    assert isinstance(case[-1], Crosswalks)
