"""Report jobs: sector reports for a year and a partner request, and reports built on them.

Each job reads the input tables of a folder and returns one DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.weighted import weighted_avg
from sectorflow.jobs import expected_sql as R
from sectorflow.jobs.cleaning import CLEANED_BOUND_CTE as C_SQL_BOUND
from sectorflow.jobs.common import REPORT_YEAR, crosswalks, table, top_partners
from sectorflow.jobs.rollup import world_sector_series
from sectorflow.operators import cleaning as C
from sectorflow.operators import crosswalk as X
from sectorflow.operators.dimensions import broadcast_if_small
from sectorflow.operators.quality import require_trade_inputs
from sectorflow.operators.rollup import (
    AGG_COUNTRY, aggregate_countries, fill_missing, rollup_hs6_to_cpc,
)
from sectorflow.operators.tariffs import IMPORTS, WORLD, merge_trade_tariffs
from sectorflow.plans import reports as P
from sectorflow.plans.pipeline import (
    RateSpec, build_crosswalks, filter_trade, product_rows, result_document, sector_report, sector_rollup,
)
from sectorflow.session import work_dir
from sectorflow.sources.readers import load_tariffs, read_sector_map_json, table_path
from sectorflow.sources.sinks import write_result_json


def _trade(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "trade_flows")


def _world_schedule(spark: SparkSession, root: str) -> DataFrame:
    schedule = load_tariffs(spark, table_path(root, "tariff_schedule"))  # extra columns stay for validation
    return schedule.where(F.col("partner_name") == WORLD)


def _report(spark: SparkSession, root: str, trade: DataFrame | None = None, **kw) -> DataFrame:
    trade = _trade(spark, root) if trade is None else trade
    schedules = (kw["tariffs"],) if kw.get("tariffs") is not None else ()
    return sector_report(spark, trade, crosswalks(spark, root, schedules=schedules),
                         year=kw.pop("year", REPORT_YEAR), **kw)


def _uniform_world(where: str = "t.year = 2023") -> str:
    return R.rollup_ctes(where=where, rate="100") + R.merged("sam_rows", "WORLD")


def _bound_world(exempt: bool = True) -> str:
    return R.rollup_ctes(where="t.year = 2023", exempt=exempt, own=False) + \
        R.merged("sam_rows", "WORLD")


# --- sector reports -----------------------------------------------------------

def sector_report_world(spark: SparkSession, root: str) -> DataFrame:
    """2023 WORLD report: all partners merged, uniform 100% schedule, intermediates exempt."""
    return _report(spark, root)


SECTOR_REPORT_WORLD_SQL = _uniform_world()


def sector_report_partner(spark: SparkSession, root: str) -> DataFrame:
    """2023 uniform-schedule report for the partner with the most trade rows."""
    trade = _trade(spark, root)
    (p1,) = top_partners(trade, 1)
    return _report(spark, root, trade, partners=[p1])


SECTOR_REPORT_PARTNER_SQL = R.rollup_ctes(where=f"t.year = 2023 AND t.partner_name = {R.TOP1}",
                                          rate="100") + "\nSELECT * FROM sam_rows"


def sector_report_partners(spark: SparkSession, root: str) -> DataFrame:
    """2023 uniform-schedule report for the two busiest partners merged as AGG_COUNTRY."""
    trade = _trade(spark, root)
    p1, p2 = top_partners(trade, 2)
    return _report(spark, root, trade, partners=[p1, p2])


SECTOR_REPORT_PARTNERS_SQL = R.rollup_ctes(
    where=f"t.year = 2023 AND t.partner_name IN {R.TOP2}", rate="100"
) + R.merged("sam_rows", AGG_COUNTRY)


def sector_report_partners_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The merged uniform-schedule report of the two busiest partners for every trade year at once."""
    trade = _trade(spark, root)
    partners = top_partners(trade, 2)
    require_trade_inputs(trade, partners, None)
    rows = filter_trade(trade, partners=partners).where(F.col("year").isNotNull())
    return fill_missing(aggregate_countries(sector_rollup(rows, crosswalks(spark, root)), AGG_COUNTRY))


SECTOR_REPORT_PARTNERS_BY_YEAR_SQL = R.rollup_ctes(
    where=f"t.year IS NOT NULL AND t.partner_name IN {R.TOP2}", rate="100"
) + R.merged("sam_rows", AGG_COUNTRY)


def scenario_report(spark: SparkSession, root: str, schedule_path: str, map_path: str,
                    partners: list[str], year: int = REPORT_YEAR) -> DataFrame:
    """A validated report on a user's own files: a rate schedule and a sector map in JSON.

    The schedule may hold WORLD rates and rates of the requested partners, which override them.
    Any other column, flow, partner or code rejects the run.
    """
    schedule = load_tariffs(spark, schedule_path)
    walks = build_crosswalks(table(spark, root, "hs_cpc_links"), read_sector_map_json(spark, map_path, "own"),
                             table(spark, root, "end_use_lists"), "own", (schedule,))
    return sector_report(spark, _trade(spark, root), walks, year=year, partners=partners, tariffs=schedule)


def sector_report_bound_rates(spark: SparkSession, root: str) -> DataFrame:
    """2023 WORLD report on the schedule's worldwide rates, after validating that schedule."""
    return _report(spark, root, tariffs=_world_schedule(spark, root))


SECTOR_REPORT_BOUND_RATES_SQL = _bound_world()


def sector_report_document(spark: SparkSession, root: str) -> DataFrame:
    """The 2023 WORLD uniform report nested into one document, also stored as JSON."""
    cw = crosswalks(spark, root)
    report = sector_report(spark, _trade(spark, root), cw, year=REPORT_YEAR)
    doc = result_document(report, cw.intermediates)
    path = write_result_json(doc, work_dir(spark, "documents"), [WORLD], REPORT_YEAR)
    return spark.read.schema(doc.schema).json(path)


# --- reports built on sector results -------------------------------------------

def compare_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """2023 WORLD import tariffs per sector on bound rates, with and without the exemption.

    Both scenarios are weighted in the same pass over trade.
    """
    sched = _world_schedule(spark, root)
    specs = [RateSpec("tariff_with", sched, own_rates=False, exempt=True),
             RateSpec("tariff_without", sched, own_rates=False, exempt=False)]
    rows = sector_report(spark, _trade(spark, root), crosswalks(spark, root, schedules=(sched,)),
                         year=REPORT_YEAR, tariffs=sched, specs=specs)
    return P.imports_of(rows).select("sam", "tariff_with", "tariff_without")


COMPARE_SCENARIOS_SQL = f"""
WITH a AS ({_bound_world(True)}), b AS ({_bound_world(False)})
SELECT coalesce(a.sam, b.sam) AS sam, coalesce(a.tariff, 0) AS tariff_with,
       coalesce(b.tariff, 0) AS tariff_without
FROM (SELECT * FROM a WHERE indicator = 'Imports') a
FULL JOIN (SELECT * FROM b WHERE indicator = 'Imports') b ON a.sam = b.sam"""


def _scenario_parts(spark: SparkSession, root: str) -> tuple[DataFrame, RateSpec, list[str]]:
    """2023 rows of the two busiest partners, and flat import rates of 10% and 20% for them.

    The rates hold for every code that a partner imports, so no schedule is built or joined.
    """
    trade = _trade(spark, root)
    p1, p2 = top_partners(trade, 2)
    rate = F.when(F.col("indicator") == IMPORTS, F.when(F.col("partner_name") == p1, 10.0).otherwise(20.0))
    return filter_trade(trade, [REPORT_YEAR], [p1, p2]), RateSpec(constant=rate), [p1, p2]


def compare_partners(spark: SparkSession, root: str) -> DataFrame:
    """Two partners' 2023 import values and tariffs beside their combined tariff."""
    rows, rates, (p1, p2) = _scenario_parts(spark, root)
    return P.compare_partners(sector_rollup(rows, crosswalks(spark, root), specs=[rates]), p1, p2)


_SCENARIO_SCHEDULE = f"""
sched AS (SELECT DISTINCT 'Imports' AS indicator, t.partner_name, t.product_code,
                 CASE WHEN p.k = 1 THEN 10.0 ELSE 20.0 END AS value
          FROM trade_flows t JOIN {R.TOP2_RANKED} p ON p.partner_name = t.partner_name
          WHERE t.year = 2023 AND t.indicator = 'Imports')"""


def _scenario_rollup(where: str) -> str:
    ctes = R.rollup_ctes(where=where, schedule="sched")
    return ctes.replace("WITH ", "WITH " + _SCENARIO_SCHEDULE + ",", 1)


_PARTS_SQL = _scenario_rollup(f"t.year = 2023 AND t.partner_name IN {R.TOP2}") + \
    "\nSELECT * FROM sam_rows WHERE indicator = 'Imports'"

COMPARE_PARTNERS_SQL = f"""
WITH parts AS ({_PARTS_SQL}),
ranked AS (SELECT p.*, k.k FROM parts p JOIN {R.TOP2_RANKED} k ON k.partner_name = p.partner_name),
comb AS ({R.merged('parts', 'AGG_COUNTRY')})
SELECT s.sam,
       coalesce(max(CASE WHEN s.k = 1 THEN s.trade_value END), 0) AS p1_value,
       coalesce(max(CASE WHEN s.k = 1 THEN s.tariff END), 0) AS p1_tariff,
       coalesce(max(CASE WHEN s.k = 2 THEN s.trade_value END), 0) AS p2_value,
       coalesce(max(CASE WHEN s.k = 2 THEN s.tariff END), 0) AS p2_tariff,
       coalesce(max(c.tariff), 0) AS combined_tariff
FROM ranked s LEFT JOIN comb c ON c.sam = s.sam
GROUP BY s.sam ORDER BY s.sam"""


def reconcile_partner_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Check, per import sector, that merged single-partner runs equal the combined run.

    The two single-partner runs and the combined run are separate pipeline
    runs over trade, so the check exercises the roll-up's merge for real.
    """
    rows, rates, (p1, p2) = _scenario_parts(spark, root)
    cw = crosswalks(spark, root)
    run_a = sector_rollup(rows.where(F.col("partner_name") == p1), cw, specs=[rates])
    run_b = sector_rollup(rows.where(F.col("partner_name") == p2), cw, specs=[rates])
    run_c = aggregate_countries(sector_rollup(rows, cw, specs=[rates]), AGG_COUNTRY)
    return P.reconcile_rollup(run_a.unionByName(run_b), run_c)


RECONCILE_PARTNER_ROLLUP_SQL = f"""
WITH parts AS ({_PARTS_SQL}),
m AS ({R.merged('parts', 'AGG_COUNTRY')})
SELECT sam, trade_value AS parts_value, tariff AS parts_tariff, trade_value AS combined_value,
       tariff AS combined_tariff, true AS ok FROM m"""


def intermediate_share(spark: SparkSession, root: str) -> DataFrame:
    """Each 2023 import sector's intermediate share, ``100 - tariff`` of the uniform run."""
    return P.intermediate_share(_report(spark, root))


INTERMEDIATE_SHARE_SQL = f"""
SELECT sam, tariff, 100 - tariff AS share FROM ({_uniform_world()}) r
WHERE indicator = 'Imports' ORDER BY share DESC, sam"""


def intermediate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of 2023 import sectors wholly intermediate (0%), wholly final (100%), and all."""
    return P.intermediate_summary(_report(spark, root))


INTERMEDIATE_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE tariff = 0) AS n_zero, count(*) FILTER (WHERE tariff = 100) AS n_full,
       count(*) AS n_sectors FROM ({_uniform_world()}) r WHERE indicator = 'Imports'"""


def intermediate_effect_report(spark: SparkSession, root: str) -> DataFrame:
    """Per 2023 import sector: uniform and bound-rate tariffs and the intermediate share.

    Both scenarios share their trade values, so they are weighted in one pass.
    """
    sched = _world_schedule(spark, root)
    specs = [RateSpec("uniform_tariff"),
             RateSpec("bound_tariff", sched, own_rates=False)]
    rows = sector_report(spark, _trade(spark, root), crosswalks(spark, root, schedules=(sched,)),
                         year=REPORT_YEAR, tariffs=sched, specs=specs)
    return (
        P.imports_of(rows)
        .select("sam", "uniform_tariff", "bound_tariff",
                (F.lit(100.0) - F.col("uniform_tariff")).alias("intermediate_share"))
        .orderBy(F.col("intermediate_share").desc(), F.col("sam").asc())
    )


INTERMEDIATE_EFFECT_REPORT_SQL = f"""
WITH u AS ({_uniform_world()}), b AS ({_bound_world()})
SELECT coalesce(u.sam, b.sam) AS sam, coalesce(u.tariff, 0) AS uniform_tariff,
       coalesce(b.tariff, 0) AS bound_tariff, 100 - coalesce(u.tariff, 0) AS intermediate_share
FROM (SELECT * FROM u WHERE indicator = 'Imports') u
FULL JOIN (SELECT * FROM b WHERE indicator = 'Imports') b ON u.sam = b.sam
ORDER BY intermediate_share DESC, sam"""


def top_partners_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """The five largest 2023 import partners of each sector, with value, share and tariff."""
    trade = _trade(spark, root).where(F.col("year") == REPORT_YEAR)
    sched = table(spark, root, "tariff_schedule")
    rows = sector_rollup(trade, crosswalks(spark, root, schedules=(sched,)), sched)
    return P.top_partners_by_sector(P.imports_of(rows), 5)


TOP_PARTNERS_BY_SECTOR_SQL = R.rollup_ctes(where="t.year = 2023") + """,
r AS (SELECT *, row_number() OVER (PARTITION BY sam ORDER BY trade_value DESC, partner_name)
                AS partner_rank,
             sum(trade_value) OVER (PARTITION BY sam) AS tot
      FROM sam_rows WHERE indicator = 'Imports')
SELECT sam, partner_rank::INTEGER AS partner_rank, partner_name, trade_value,
       CASE WHEN tot <> 0 THEN trade_value / tot END AS share, tariff
FROM r WHERE partner_rank <= 5"""


def preference_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per partner with own rates and 2023 import sector: WORLD-only vs own-rate tariff."""
    sched = table(spark, root, "tariff_schedule")
    own_partners = (
        sched.where(F.col("partner_name") != WORLD).select("partner_name").distinct()
    )
    trade = _trade(spark, root).where(
        (F.col("year") == REPORT_YEAR) & (F.col("indicator") == IMPORTS)
    ).join(broadcast_if_small(own_partners), "partner_name", "left_semi")
    specs = [RateSpec("own_tariff", sched), RateSpec("world_tariff", sched, own_rates=False)]
    rows = sector_rollup(trade, crosswalks(spark, root, schedules=(sched,)), specs=specs)
    return P.preference_margin(rows)


PREFERENCE_MARGIN_SQL = f"""
WITH o AS ({R.rollup_ctes(where="t.year = 2023")} SELECT * FROM sam_rows),
w AS ({R.rollup_ctes(where="t.year = 2023", own=False)} SELECT * FROM sam_rows)
SELECT o.partner_name, o.sam, o.trade_value, w.tariff AS world_tariff, o.tariff AS own_tariff,
       w.tariff - o.tariff AS margin
FROM o JOIN w ON w.indicator = o.indicator AND w.partner_name = o.partner_name AND w.sam = o.sam
WHERE o.indicator = 'Imports'
  AND o.partner_name IN (SELECT partner_name FROM tariff_schedule WHERE partner_name <> 'WORLD')"""


# --- distributions and shares ----------------------------------------------------

def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct product codes per flow, year and partner (HLL sketch)."""
    return P.approx_distinct_products(_trade(spark, root))


def approx_sector_tariff_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of 2023 product-level import rates per sector."""
    sched = table(spark, root, "tariff_schedule")
    cw = crosswalks(spark, root, schedules=(sched,))
    trade = _trade(spark, root).where(
        (F.col("year") == REPORT_YEAR) & (F.col("indicator") == IMPORTS)
    )
    products = product_rows(
        trade, cw.intermediates,
        [RateSpec(schedule=sched, broadcast=cw.schedule_broadcast(sched))], cw.broadcast,
    )
    split = X.map_hs6_to_cpc(products, table(spark, root, "hs_cpc_links"),
                             broadcast=cw.broadcast)
    tagged = X.map_cpc_to_sam(split.where(F.col("cpc").isNotNull()), cw.lookup,
                              broadcast=cw.broadcast)
    return P.approx_rate_quantiles(tagged.where(F.col("sam").isNotNull()))


def end_use_trade_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per flow, year and end-use category: value of the category's goods and its share."""
    lists = table(spark, root, "end_use_lists")
    names = sorted(r.category for r in lists.select("category").distinct().collect())
    return C.end_use_trade_shares(_trade(spark, root), lists, names)


END_USE_TRADE_SHARES_SQL = """
WITH m AS (SELECT DISTINCT category, unnest(hs6_codes) AS code FROM end_use_lists),
g AS (SELECT indicator, year, sum(value) AS total FROM trade_flows GROUP BY ALL),
v AS (SELECT t.indicator, t.year, m.category, sum(t.value) AS value
      FROM trade_flows t JOIN m ON m.code = t.product_code GROUP BY ALL)
SELECT g.indicator, g.year, c.category, coalesce(v.value, 0) AS value,
       CASE WHEN g.total <> 0 THEN coalesce(v.value, 0) / g.total END AS share
FROM g CROSS JOIN (SELECT DISTINCT category FROM end_use_lists) c
LEFT JOIN v ON v.indicator IS NOT DISTINCT FROM g.indicator AND v.year IS NOT DISTINCT FROM g.year
           AND v.category = c.category"""


# --- further reports ----------------------------------------------------------------

def sector_tariff_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of WORLD sector values and tariffs (own rates overriding)."""
    return P.sector_tariff_trend(world_sector_series(spark, root))


SECTOR_TARIFF_TREND_SQL = "WITH s AS (" + R.rollup_ctes() + R.merged("sam_rows", "WORLD") + """)
SELECT indicator, sam, year, trade_value, tariff,
       lag(year) OVER w AS prev_year,
       trade_value - lag(trade_value) OVER w AS value_change,
       tariff - lag(tariff) OVER w AS tariff_change
FROM s WHERE year IS NOT NULL
WINDOW w AS (PARTITION BY indicator, sam ORDER BY year)"""


def rate_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per flow and partner in 2023: value rated by own rates, by WORLD rates, and unrated."""
    trade = _trade(spark, root).where(F.col("year") == REPORT_YEAR)
    rated = merge_trade_tariffs(trade, table(spark, root, "tariff_schedule"), with_source=True)
    return P.rate_source_coverage(rated)


RATE_SOURCE_COVERAGE_SQL = "WITH " + R.override_rates().lstrip(",\n") + """,
r AS (SELECT t.indicator, t.partner_name, t.value,
             CASE WHEN o.r IS NOT NULL THEN 'own' WHEN w.r IS NOT NULL THEN 'world' END AS src
      FROM trade_flows t
      LEFT JOIN own_r o ON o.indicator = t.indicator AND o.partner_name = t.partner_name
                       AND o.product_code = t.product_code
      LEFT JOIN world_r w ON w.indicator = t.indicator AND w.product_code = t.product_code
      WHERE t.year = 2023),
g AS (SELECT indicator, partner_name, sum(value) AS total_value,
             coalesce(sum(CASE WHEN src = 'own' THEN value END), 0) AS own_value,
             coalesce(sum(CASE WHEN src = 'world' THEN value END), 0) AS world_value,
             coalesce(sum(CASE WHEN src IS NULL THEN value END), 0) AS unrated_value
      FROM r GROUP BY indicator, partner_name)
SELECT *, CASE WHEN total_value <> 0 THEN own_value / total_value END AS own_share,
       CASE WHEN total_value <> 0 THEN world_value / total_value END AS world_share FROM g"""


def cpc_report_world(spark: SparkSession, root: str) -> DataFrame:
    """2023 WORLD rows at CPC level: the uniform-schedule report one level below sectors."""
    trade = _trade(spark, root)
    require_trade_inputs(trade, [], REPORT_YEAR)
    cw = crosswalks(spark, root)
    products = product_rows(trade.where(F.col("year") == REPORT_YEAR), cw.intermediates,
                            [RateSpec()], cw.broadcast)
    cpc = rollup_hs6_to_cpc(products, cw.weights, broadcast=cw.broadcast)
    merged = cpc.groupBy("indicator", "year", "cpc").agg(
        F.sum("trade_value").alias("trade_value"),
        weighted_avg("tariff", "trade_value").alias("tariff"),
    )
    return merged.select("indicator", "year", F.lit(WORLD).alias("partner_name"), "cpc",
                         "trade_value", "tariff")


CPC_REPORT_WORLD_SQL = "WITH " + R.INTERMEDIATE_CODES + "," + R.rated_trade("t.year = 2023", "100") \
    + "," + R.zeroed() + "," + R.HS6 + "," + R.SPLIT + "," + R.CPC + f"""
SELECT indicator, year, 'WORLD' AS partner_name, cpc, sum(trade_value) AS trade_value,
       {R.weighted('tariff', 'trade_value')} AS tariff
FROM cpc_rows GROUP BY indicator, year, cpc"""


def binding_overhang(spark: SparkSession, root: str) -> DataFrame:
    """Per 2023 import sector: bound and applied WORLD tariffs and the room between them.

    The bound (ceiling) rates come from the cleaned bound-rate lines, the
    applied rates from the schedule's WORLD rows; both are weighted by the
    same values in one pass, without the intermediate exemption, since the
    comparison is between legal rates.  ``overhang = bound - applied``.
    """
    trade = _trade(spark, root)
    require_trade_inputs(trade, [], REPORT_YEAR)
    bound = C.clean_bound_tariffs(table(spark, root, "bound_tariff_lines"))
    applied = _world_schedule(spark, root)
    specs = [RateSpec("bound_tariff", bound, own_rates=False, exempt=False),
             RateSpec("applied_tariff", applied, own_rates=False, exempt=False)]
    rows = sector_report(spark, trade, crosswalks(spark, root, schedules=(bound, applied)),
                         year=REPORT_YEAR, validate=False, specs=specs)
    return P.imports_of(rows).select(
        "sam", "trade_value", "bound_tariff", "applied_tariff",
        (F.col("bound_tariff") - F.col("applied_tariff")).alias("overhang"),
    )


def _overhang_side(schedule_cte: str, schedule: str) -> str:
    ctes = R.rollup_ctes(where="t.year = 2023 AND t.indicator = 'Imports'", exempt=False,
                         own=False, schedule=schedule)
    if schedule_cte:
        ctes = ctes.replace("WITH ", "WITH " + schedule_cte + ",", 1)
    return ctes + R.merged("sam_rows", "WORLD")


BINDING_OVERHANG_SQL = f"""
WITH b AS ({_overhang_side(C_SQL_BOUND, "c_bound")}),
a AS ({_overhang_side("", "tariff_schedule")})
SELECT b.sam, b.trade_value, b.tariff AS bound_tariff, a.tariff AS applied_tariff,
       b.tariff - a.tariff AS overhang
FROM b JOIN a ON a.sam = b.sam"""
