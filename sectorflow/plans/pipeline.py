"""The sector roll-up and the sector report.

Plan of :func:`sector_rollup` (one lazy chain, planned by Catalyst as one query)::

    trade ─ sum per (flow, year, partner, product)      shuffle 1, map-side combine
          ─ attach rates: own, then WORLD               broadcast hash joins
          ─ exempt intermediate imports                 broadcast hash join
          ─ allocate to CPC by link shares              broadcast hash join
          ─ roll up per (flow, year, partner, CPC)      shuffle 2, map-side combine
          ─ tag sector by longest prefix                broadcast hash join
          ─ roll up per (flow, year, partner, sector)   shuffle 3, map-side combine

Product values are summed before any rate is attached: a rate depends only
on the flow, partner and code, so summing first is exact and shrinks the
rows every later step touches.  The dimension tables are reduced to one
lookup row per key and broadcast after a size check, so the fact table is
shuffled only by the three aggregations, each on its full key -- never by a
lone partner or sector key that one hot partner could overload.

Several rate scenarios can run in the same pass (:class:`RateSpec`): each is
one more column, weighted by the same values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators.crosswalk import link_weights, sector_lookup
from sectorflow.operators.dimensions import (
    BROADCAST_ROW_LIMIT, row_count, table_sizes, within_rows,
)
from sectorflow.operators.quality import require_trade_inputs, require_valid_tariffs
from sectorflow.operators.rollup import (
    AGG_COUNTRY, FLOW_KEYS, aggregate_countries, fill_missing, rollup_cpc_to_sam,
    rollup_hs6_to_cpc,
)
from sectorflow.operators.tariffs import (
    IMPORTS, WORLD, exempt_rate, intermediate_flag, merge_trade_tariffs,
    stacked_rates,
)
from sectorflow.sources.readers import flatten_sector_map, load_code_set

DEFAULT_MAP = "coarse-22"
UNIFORM_RATE = 100.0


@dataclass(frozen=True)
class Crosswalks:
    """The lookups a roll-up needs, each bounded by a classification's size.

    ``weights``: link shares per ``(hs6, cpc)``; ``lookup``: sector of each
    CPC code (``cpc, sam``, plus ``map_id`` when several mappings are
    resolved at once); ``intermediates``: the intermediate code set ``hs6``.
    ``broadcast``: whether all three were proved small enough to broadcast
    (``None``: not checked, each join checks for itself).  ``schedules``:
    rate schedules checked in the same job, each with its decision.
    """

    weights: DataFrame
    lookup: DataFrame
    intermediates: DataFrame
    broadcast: bool | None = None
    schedules: tuple[tuple[DataFrame, bool], ...] = ()

    def schedule_broadcast(self, schedule: DataFrame | None) -> bool | None:
        """The size decision made for ``schedule`` when the crosswalks were built, if any."""
        return next((ok for df, ok in self.schedules if df is schedule), None)


def build_crosswalks(links: DataFrame, sector_maps: DataFrame, end_use_lists: DataFrame,
                     map_id: str | None = DEFAULT_MAP,
                     schedules: Sequence[DataFrame] = ()) -> Crosswalks:
    """Resolve the lookups of one mapping, or of every mapping with ``map_id=None``.

    Sectors are resolved for the distinct CPC codes of the correspondence,
    a superset of the codes trade can reach, so the fact table is never read
    to build a lookup.

    The size bounds of all lookups are proved in one Spark job of global
    aggregates over the source tables: link rows bound the link shares and
    the distinct CPC codes; listed prefixes bound the flattened map; the
    listed intermediate codes bound the code set; and the lookup holds at
    most one row per CPC code and mapping.  Rate ``schedules`` the caller
    will use are counted in the same job.
    """
    maps = sector_maps if map_id is None else sector_maps.where(F.col("map_id") == map_id)
    flat = flatten_sector_map(maps)
    codes = load_code_set(end_use_lists)
    n_links, n_prefixes, n_maps, n_codes, *n_schedules = table_sizes([
        (links, row_count()),
        (maps, F.sum(F.size("cpc_prefixes"))),
        (maps, F.count_distinct("map_id")),
        (end_use_lists, F.sum(F.size("hs6_codes"))),
        *[(sched, row_count()) for sched in schedules],
    ])
    limit = BROADCAST_ROW_LIMIT
    checked = tuple((sched, n <= limit) for sched, n in zip(schedules, n_schedules))
    small = n_links <= limit and n_codes <= limit and n_links * n_maps <= limit
    lookup = sector_lookup(links.select("cpc"), flat, broadcast=n_prefixes <= limit)
    if map_id is not None:
        lookup = lookup.drop("map_id")
    return Crosswalks(link_weights(links), lookup, codes, small, checked)


@dataclass(frozen=True)
class RateSpec:
    """One rate scenario: where rates come from and how imports are exempted.

    ``schedule``: a rate schedule, or None for the flat ``constant`` rate
    (the uniform default schedule rates every traded code, so each row gets
    it without a join); a column gives each flow or partner its own flat rate.  ``own_rates``: let partner rates override WORLD.
    ``exempt``: zero intermediate imports.  Missing import rates become 0
    and missing export rates count as 0 in either case.  ``broadcast``: a
    size decision for the schedule made beforehand (``None``: check it).
    """

    name: str = "tariff"
    schedule: DataFrame | None = None
    constant: float | Column = UNIFORM_RATE
    own_rates: bool = True
    exempt: bool = True
    broadcast: bool | None = None


def product_rows(trade: DataFrame, intermediates: DataFrame,
                 specs: Sequence[RateSpec] = (RateSpec(),),
                 broadcast: bool | None = None) -> DataFrame:
    """Product-level rows with one rate column per scenario.

    ``indicator, year, partner_name, product_code, trade_value, <rates>``:
    value summed per key (a null year its own group), rates attached,
    intermediate imports exempted, and missing rates read as 0.  Each
    distinct schedule is size-checked once; ``broadcast`` is the decision
    for the code set.
    """
    rows = trade.groupBy(*FLOW_KEYS, "product_code").agg(F.sum("value").alias("trade_value"))
    unchecked = {id(s.schedule): s.schedule for s in specs
                 if s.schedule is not None and s.broadcast is None}
    small = dict(zip(unchecked, within_rows(list(unchecked.values()))))
    small.update({id(s.schedule): s.broadcast for s in specs if s.broadcast is not None})
    for s in specs:
        if s.schedule is None:
            rows = rows.withColumn(s.name, F.lit(s.constant).cast("double"))
        else:
            rows = merge_trade_tariffs(rows, s.schedule, s.name, own_rates=s.own_rates,
                                       broadcast=small[id(s.schedule)])
    if any(s.exempt for s in specs):
        rows = intermediate_flag(rows, intermediates, broadcast=broadcast)
    return rows.select(
        *FLOW_KEYS, "product_code", "trade_value",
        *[F.coalesce(exempt_rate(s.name, s.exempt), F.lit(0.0)).alias(s.name) for s in specs],
    )


def product_rows_stack(trade: DataFrame, schedule: DataFrame, intermediates: DataFrame,
                       exempt: bool = True, broadcast: bool | None = None,
                       schedule_broadcast: bool | None = None) -> DataFrame:
    """Product-level rows under the literal (stacked) rate attachment.

    Every matching schedule row repeats the trade row and the exemption
    applies to each copy.  Per key, the value sums every copy and the rate
    is the first non-null one, WORLD rows ranking before own rows and the
    lowest rate first within a rank; 0 if none.  Which rows match depends on
    the key alone, so values are summed once and multiplied by the number of
    matches; no trade row is ever repeated.
    """
    rows = trade.groupBy(*FLOW_KEYS, "product_code").agg(F.sum("value").alias("trade_value"))
    rows = stacked_rates(rows, schedule, broadcast=schedule_broadcast)
    if exempt:
        rows = intermediate_flag(rows, intermediates, broadcast=broadcast)
    return rows.select(
        *FLOW_KEYS, "product_code",
        (F.col("trade_value") * F.greatest("n_rates", F.lit(1))).alias("trade_value"),
        F.coalesce(exempt_rate("tariff", exempt), F.lit(0.0)).alias("tariff"),
    )


def sector_rows(products: DataFrame, crosswalks: Crosswalks,
                rate_cols: Sequence[str] = ("tariff",)) -> DataFrame:
    """Roll product rows up to CPC codes, then to sectors, weighting each rate column."""
    cpc = rollup_hs6_to_cpc(products, crosswalks.weights, rate_cols,
                            broadcast=crosswalks.broadcast)
    return rollup_cpc_to_sam(cpc, crosswalks.lookup, rate_cols, broadcast=crosswalks.broadcast)


def sector_rollup(trade: DataFrame, crosswalks: Crosswalks,
                  tariffs: DataFrame | float | None = None, *, exempt: bool = True,
                  mode: str = "override",
                  specs: Sequence[RateSpec] | None = None) -> DataFrame:
    """Per-partner sector rows: trade value and weighted rates per flow, year, partner, sector.

    ``tariffs`` is a schedule, or a flat rate (``None``: the uniform 100%).
    ``mode`` 'override' lets own rates win over WORLD; 'stack' attaches
    rates literally, counting overlapped values twice.  ``specs`` replaces
    ``tariffs``/``exempt`` with several scenarios computed in one pass.  No
    request or schedule validation happens here.
    """
    if specs is None:
        if isinstance(tariffs, DataFrame):
            specs = [RateSpec(schedule=tariffs, exempt=exempt)]
        else:
            rate = UNIFORM_RATE if tariffs is None else float(tariffs)
            specs = [RateSpec(constant=rate, exempt=exempt)]
    specs = [
        replace(s, broadcast=crosswalks.schedule_broadcast(s.schedule))
        if s.schedule is not None and s.broadcast is None else s
        for s in specs
    ]
    if mode == "stack":
        if len(specs) != 1 or specs[0].schedule is None:
            raise ValueError("the stacked attachment needs exactly one schedule")
        products = product_rows_stack(trade, specs[0].schedule, crosswalks.intermediates,
                                      specs[0].exempt, crosswalks.broadcast,
                                      specs[0].broadcast)
        return sector_rows(products, crosswalks)
    if mode != "override":
        raise ValueError(f"unknown rate mode {mode!r}; use 'override' or 'stack'")
    products = product_rows(trade, crosswalks.intermediates, specs, crosswalks.broadcast)
    return sector_rows(products, crosswalks, [s.name for s in specs])


def filter_trade(trade: DataFrame, years: Sequence[int] | None = None,
                 partners: Sequence[str] | None = None) -> DataFrame:
    """Keep trade rows of the given years and partners.

    ``None`` skips a filter; an empty list keeps no rows.  Names match
    exactly (case and spaces count).  Both become ``IN`` filters that Spark
    pushes into the Parquet scan (and prunes year partitions with).
    """
    if years is not None:
        trade = trade.where(F.col("year").isin([int(y) for y in years]) if years else F.lit(False))
    if partners is not None:
        trade = trade.where(F.col("partner_name").isin(list(partners)) if partners else F.lit(False))
    return trade


def sector_pipeline(trade: DataFrame, crosswalks: Crosswalks,
                    tariffs: DataFrame | float | None = None, *,
                    years: Sequence[int] | None = None, partners: Sequence[str] | None = None,
                    exempt: bool = True, mode: str = "override") -> tuple[DataFrame, DataFrame]:
    """Per-partner sector rows for any years and partners, without validation.

    Returns ``(rows, intermediate codes)``: one row per flow, year, partner
    and sector, and the code set used for the exemption.
    """
    rows = sector_rollup(filter_trade(trade, years, partners), crosswalks, tariffs,
                         exempt=exempt, mode=mode)
    return rows, crosswalks.intermediates


@dataclass(frozen=True)
class PartnerRequest:
    """A parsed partner request: the names, and the label of merged rows."""

    names: list[str]
    is_world: bool
    label: str | None


def parse_partner_request(partners: str | Sequence[str]) -> PartnerRequest:
    """Read a partner request.

    A string is split on commas, a list is not; every name is trimmed.
    ``WORLD`` alone means all partners, merged and labelled WORLD.  One name
    keeps its own label; several names (even a repeated one) are merged and
    labelled AGG_COUNTRY, each distinct name counted once.
    """
    raw = partners.split(",") if isinstance(partners, str) else list(partners)
    raw = [p.strip() for p in raw]
    if raw == [WORLD]:
        return PartnerRequest([], True, WORLD)
    return PartnerRequest(list(dict.fromkeys(raw)), False, AGG_COUNTRY if len(raw) > 1 else None)


def sector_report(spark: SparkSession, trade: DataFrame, crosswalks: Crosswalks, *,
                  year: int, partners: str | Sequence[str] = WORLD,
                  tariffs: DataFrame | None = None, exempt: bool = True,
                  validate: bool = True, specs: Sequence[RateSpec] | None = None
                  ) -> DataFrame:
    """Sector trade values and effective tariffs for one year and a partner request.

    Checks the request against trade (each partner and the year must occur)
    and, when a schedule is given, the schedule's four rules; either failure
    raises :class:`sectorflow.operators.quality.InputError`.  Without a
    schedule every traded code is rated 100% (exports included).  WORLD or
    several partners are merged into one row per flow and sector.  Nulls in
    the result become 0.
    """
    req = parse_partner_request(partners)
    if validate:
        require_trade_inputs(trade, req.names, year)
        if tariffs is not None:
            require_valid_tariffs(spark, tariffs, req.names, req.is_world)
    rows = trade.where(F.col("year") == year)
    if not req.is_world:
        rows = rows.where(F.col("partner_name").isin(req.names))
    if specs is None:
        specs = [RateSpec(schedule=tariffs, exempt=exempt)]
    rate_cols = [s.name for s in specs]
    result = sector_rollup(rows, crosswalks, specs=specs)
    if req.label is not None:
        result = aggregate_countries(result, req.label, rate_cols)
    return fill_missing(result, ["trade_value", *rate_cols])


def result_document(report: DataFrame, intermediates: DataFrame) -> DataFrame:
    """Nest a sector report into one row.

    ``data``: every report row as a struct; ``imports`` and ``exports``:
    maps from sector to ``(trade_value, tariff)``; ``intermediate_hs6``: the
    whole intermediate code set, sorted by code point, traded or not.  The
    report and the code set are stacked and reduced in a single aggregation.
    Its size is bounded by the number of sectors and of intermediate codes.
    """
    row = F.struct("indicator", "year", "partner_name", "sam", "trade_value", "tariff")
    stacked = report.select(row.alias("r"), F.lit(None).cast("string").alias("code")).unionByName(
        intermediates.select(F.lit(None).cast(row_type(report)).alias("r"),
                             F.col("hs6").alias("code"))
    )

    def sector_map(flow: str):
        entry = F.struct(F.col("r.sam"), F.struct(F.col("r.trade_value"), F.col("r.tariff")))
        picked = F.collect_list(F.when(F.col("r.indicator") == flow, entry))
        empty = F.map_from_entries(F.array().cast(
            "array<struct<sam:string,v:struct<trade_value:double,tariff:double>>>"))
        return F.coalesce(F.map_from_entries(picked), empty)

    return stacked.agg(
        F.collect_list("r").alias("data"),
        sector_map(IMPORTS).alias("imports"),
        sector_map("Exports").alias("exports"),
        F.array_sort(F.collect_set("code")).alias("intermediate_hs6"),
    )


def row_type(report: DataFrame) -> str:
    """DDL type of a report row struct."""
    fields = ("indicator", "year", "partner_name", "sam", "trade_value", "tariff")
    types = dict(report.dtypes)
    return "struct<" + ",".join(f"{f}:{types[f]}" for f in fields) + ">"
