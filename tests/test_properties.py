"""The Spark roll-up against a plain-Python brute force, on random small inputs.

Each example draws trade rows (with repeats, zero and negative values),
rates (repeated keys, overlapping WORLD and own rates, nulls), links
(repeated pairs, unlinked codes) and nested prefixes, computes the sector
rows by the written rules in Python, and compares with the Spark result.
All data here is made up by the test.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sectorflow.plans.pipeline import build_crosswalks, sector_rollup
from sectorflow.sources import schemas

CODES = ["010101", "020202", "030303", "040404"]
CPCS = ["01111", "01222", "21111", "31111", "99999"]
PREFIXES = [("S-A", ["0"]), ("S-B", ["01", "2"]), ("S-C", ["012"]), ("S-D", ["012"])]
PARTNERS = ["P", "Q"]
INTERMEDIATE = {"030303"}

trade_rows = st.lists(st.tuples(
    st.sampled_from(["Imports", "Exports"]), st.sampled_from([2022, 2023]),
    st.sampled_from(PARTNERS), st.sampled_from(CODES),
    st.integers(-50, 500).map(float)), min_size=1, max_size=25)
rate_rows = st.lists(st.tuples(
    st.sampled_from(["Imports", "Exports"]), st.sampled_from(["WORLD", *PARTNERS]),
    st.sampled_from(CODES), st.one_of(st.none(), st.integers(0, 40).map(float))), max_size=12)
link_rows = st.lists(st.tuples(st.sampled_from(CODES[:3]), st.sampled_from(CPCS)),
                     min_size=1, max_size=8)


def weighted(pairs):
    """Mean of rates by positive weights; 0 without any."""
    den = sum(w for _, w in pairs if w > 0)
    if den == 0:
        return 0.0
    return sum((r or 0.0) * w for r, w in pairs if w > 0) / den


def brute_force(trade, rates, links):
    own, world = defaultdict(list), defaultdict(list)
    for ind, partner, code, value in rates:
        if value is None:
            continue
        (world[(ind, code)] if partner == "WORLD" else own[(ind, partner, code)]).append(value)
    hs6 = defaultdict(float)
    for ind, year, partner, code, value in trade:
        hs6[(ind, year, partner, code)] += value
    n_links = defaultdict(int)
    for code, _ in links:
        n_links[code] += 1
    best = {}
    for cpc in CPCS:
        hits = [(len(p), pos, sam) for pos, (sam, ps) in enumerate(PREFIXES) for p in ps
                if cpc.startswith(p)]
        if hits:
            best[cpc] = max(hits)[2]
    cpc_rows = defaultdict(list)
    for (ind, year, partner, code), value in hs6.items():
        rate = min(own[(ind, partner, code)], default=None)
        if rate is None:
            rate = min(world[(ind, code)], default=None)
        if ind == "Imports":
            rate = 0.0 if code in INTERMEDIATE or rate is None else rate
        rate = 0.0 if rate is None else rate
        for link_code, cpc in links:
            if link_code == code:
                cpc_rows[(ind, year, partner, cpc)].append((rate, value / n_links[code]))
    sam_rows = defaultdict(list)
    for (ind, year, partner, cpc), parts in cpc_rows.items():
        if cpc in best:
            sam_rows[(ind, year, partner, best[cpc])].append(
                (weighted(parts), sum(w for _, w in parts)))
    return {k: (sum(w for _, w in v), weighted(v)) for k, v in sam_rows.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trade=trade_rows, rates=rate_rows, links=link_rows)
def test_rollup_equals_brute_force(spark, trade, rates, links):
    maps = spark.createDataFrame(
        [("m", pos, sam, ps) for pos, (sam, ps) in enumerate(PREFIXES)], schemas.SECTOR_MAPS)
    lists = spark.createDataFrame([("Intermediate", sorted(INTERMEDIATE))], schemas.END_USE_LISTS)
    cw = build_crosswalks(spark.createDataFrame(links, schemas.CONCORDANCE), maps, lists, "m")
    got = sector_rollup(spark.createDataFrame(trade, schemas.TRADE), cw,
                        spark.createDataFrame(rates, schemas.TARIFFS))
    spark_rows = {(r.indicator, r.year, r.partner_name, r.sam): (r.trade_value, r.tariff)
                  for r in got.collect()}
    expected = brute_force(trade, rates, links)
    assert spark_rows.keys() == expected.keys()
    for k, (value, tariff) in expected.items():
        assert abs(spark_rows[k][0] - value) <= 1e-6 * max(1.0, abs(value))
        assert abs(spark_rows[k][1] - tariff) <= 1e-6 * max(1.0, abs(tariff))
