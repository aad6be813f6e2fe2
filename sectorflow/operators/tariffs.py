"""Rate schedules and their attachment to trade rows.

A schedule has rows ``indicator, partner_name, product_code, value`` (a rate
in percent).  ``partner_name`` WORLD applies to every partner.  Two ways to
attach rates exist:

* override (default): a partner's own rate wins over the worldwide one, and
  repeated keys collapse to their lowest non-null rate, so every trade row
  keeps exactly one rate;
* stack: the literal attachment, where every matching worldwide and own rate
  row repeats the trade row, so an overlap counts the trade value twice.

Both are equi-joins on size-checked broadcast lookups; the fact table is
never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorflow.operators.dimensions import lookup_side, within_rows

WORLD = "WORLD"
IMPORTS = "Imports"
EXPORTS = "Exports"


def _trade_columns(df: DataFrame, extra: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in extra]


def own_and_world_rates(schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce a schedule to one rate per key: the lowest non-null value.

    Returns ``(own, world)``: own rates keyed by indicator, partner and code,
    worldwide rates keyed by indicator and code.  A key whose rates are all
    null has no row, so its trade falls back to the worldwide rate.
    """
    rated = schedule.where(F.col("value").isNotNull())
    own = (
        rated.where(F.col("partner_name") != WORLD)
        .groupBy("indicator", "partner_name", "product_code")
        .agg(F.min("value").alias("_own_rate"))
    )
    world = (
        rated.where(F.col("partner_name") == WORLD)
        .groupBy("indicator", "product_code")
        .agg(F.min("value").alias("_world_rate"))
    )
    return own, world


def merge_trade_tariffs(trade: DataFrame, schedule: DataFrame, rate_col: str = "tariff",
                        own_rates: bool = True, broadcast: bool | None = None,
                        with_source: bool = False) -> DataFrame:
    """Attach one rate to each trade row; a partner's own rate overrides WORLD.

    The rate is the lowest non-null schedule value with the row's indicator,
    partner and code; else the lowest non-null WORLD value with its indicator
    and code; else null.  Rates apply to every year.  The row count never
    changes.  With ``own_rates=False`` only the worldwide rates are used.
    The schedule's size is checked once (``broadcast=None``); both reduced
    lookups are smaller than it.  With ``with_source`` a column
    ``rate_source`` tells where the rate came from: 'own', 'world' or null.
    """
    cols = _trade_columns(trade, [rate_col])
    if broadcast is None:
        (broadcast,) = within_rows([schedule])
    own, world = own_and_world_rates(schedule)
    out = trade
    rate = F.col("_world_rate")
    if own_rates:
        out = out.join(
            lookup_side(own, broadcast), ["indicator", "partner_name", "product_code"], "left"
        )
        rate = F.coalesce(F.col("_own_rate"), rate)
    out = out.join(lookup_side(world, broadcast), ["indicator", "product_code"], "left")
    extra = []
    if with_source:
        source = F.when(F.col("_world_rate").isNotNull(), F.lit("world"))
        if own_rates:
            source = F.when(F.col("_own_rate").isNotNull(), F.lit("own")).otherwise(source)
        extra = [source.alias("rate_source")]
    return out.select(*cols, rate.alias(rate_col), *extra)


def merge_trade_tariffs_stack(trade: DataFrame, schedule: DataFrame,
                              rate_col: str = "tariff", broadcast: bool | None = None
                              ) -> DataFrame:
    """Attach rates literally: one output row per matching schedule row.

    A schedule row matches when it has the trade row's indicator and code and
    either the row's partner or WORLD.  Its value (null included) becomes the
    rate.  A trade row with no match keeps one row with a null rate.  The
    matching rates of each key are gathered into a small array (bounded by
    the repeats of one schedule key) and exploded, so trade is scanned once.
    """
    cols = _trade_columns(trade, [rate_col])
    joined = _with_stack(trade, schedule, F.collect_list(F.struct("value")), broadcast)
    empty = F.array().cast("array<struct<value:double>>")
    matches = F.concat(F.coalesce("_world", empty), F.coalesce("_own", empty))
    return joined.select(*cols, F.explode_outer(matches).alias("_m")).select(
        *cols, F.col("_m.value").alias(rate_col))


def stacked_rates(rows: DataFrame, schedule: DataFrame, rate_col: str = "tariff",
                  broadcast: bool | None = None) -> DataFrame:
    """What the literal attachment comes to per row: the first rate, and ``n_rates`` matches.

    The first rate is the lowest of the WORLD rows, else of the partner's own
    rows; null if none has one.  On Imports a missing value counts as 0.
    """
    cols = _trade_columns(rows, [rate_col])
    value = F.when(F.col("indicator") == IMPORTS, F.coalesce("value", F.lit(0.0))).otherwise(F.col("value"))
    found = F.struct(F.count(F.lit(1)).alias("n"), F.min(value).alias("rate"))
    none = F.lit(0).cast("long")
    return _with_stack(rows, schedule, found, broadcast).select(
        *cols, F.coalesce(F.col("_world.rate"), F.col("_own.rate")).alias(rate_col),
        (F.coalesce(F.col("_world.n"), none) + F.coalesce(F.col("_own.n"), none)).alias("n_rates"))


def _with_stack(rows: DataFrame, schedule: DataFrame, summary: Column, broadcast: bool | None
                ) -> DataFrame:
    """Join the summary of all matching WORLD rows as ``_world``, and of the own rows as ``_own``."""
    if broadcast is None:
        (broadcast,) = within_rows([schedule])
    is_world, code = F.col("partner_name") == WORLD, ["indicator", "product_code"]
    world = schedule.where(is_world).groupBy(*code).agg(summary.alias("_world"))
    own = schedule.where(~is_world).groupBy(*code, "partner_name").agg(summary.alias("_own"))
    return rows.join(lookup_side(own, broadcast), [*code, "partner_name"], "left").join(
        lookup_side(world, broadcast), code, "left")


def intermediate_flag(df: DataFrame, codes: DataFrame, code_col: str = "product_code",
                      flag: str = "_intermediate", broadcast: bool | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row's code is in the code set ``codes(hs6)``."""
    marks = codes.select(F.col("hs6").alias(code_col)).distinct().withColumn(flag, F.lit(True))
    return df.join(lookup_side(marks, broadcast), code_col, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def exempt_rate(rate: str, exempt: bool = True, flag: str = "_intermediate"):
    """The rate after the intermediate exemption, as a column expression.

    On Imports an intermediate code gets 0 (when ``exempt``) and a missing
    rate becomes 0; Exports rows keep their rate, nulls included.
    """
    on_imports = F.coalesce(F.col(rate), F.lit(0.0))
    if exempt:
        on_imports = F.when(F.col(flag), F.lit(0.0)).otherwise(on_imports)
    return F.when(F.col("indicator") == IMPORTS, on_imports).otherwise(F.col(rate))


def zero_intermediate_tariffs(df: DataFrame, intermediates: DataFrame,
                              rate_cols: Sequence[str] = ("tariff",),
                              exempt: bool = True, broadcast: bool | None = None) -> DataFrame:
    """Exempt intermediate imports: their rate becomes 0, other missing import rates 0.

    Values never change, so exempt goods still weigh in later averages.
    Exports rows are unchanged.  With ``exempt=False`` only the missing
    import rates become 0.
    """
    cols = df.columns
    flagged = intermediate_flag(df, intermediates, broadcast=broadcast) if exempt else df
    return flagged.select(
        *[exempt_rate(c, exempt).alias(c) if c in rate_cols else F.col(c) for c in cols]
    )


def uniform_tariffs(trade: DataFrame, year: int, rate: float = 100.0) -> DataFrame:
    """The default schedule: ``rate`` for WORLD on every traded flow and code of ``year``."""
    return (
        trade.where(F.col("year") == year)
        .select("indicator", "product_code")
        .distinct()
        .select(
            "indicator",
            F.lit(WORLD).alias("partner_name"),
            "product_code",
            F.lit(float(rate)).alias("value"),
        )
    )


def partner_tariffs(trade: DataFrame, year: int, rates: dict[str, float]) -> DataFrame:
    """A scenario schedule: one flat rate per partner on each code it imports in ``year``.

    Schedules of several partners are stacked.  ``rates`` maps a partner name
    to its rate; it is a request argument, so it becomes a literal column.
    """
    rate_map = F.create_map(*[x for n, r in rates.items() for x in (F.lit(n), F.lit(float(r)))])
    return (
        trade.where(
            (F.col("year") == year)
            & (F.col("indicator") == IMPORTS)
            & F.col("partner_name").isin(list(rates))
        )
        .select("partner_name", "product_code")
        .distinct()
        .select(
            F.lit(IMPORTS).alias("indicator"),
            "partner_name",
            "product_code",
            rate_map[F.col("partner_name")].alias("value"),
        )
    )


def expand_world_tariffs(schedule: DataFrame, partners: DataFrame) -> DataFrame:
    """Copy every WORLD rate to each ``partner_name`` of ``partners``, then append own rates.

    This writes the wildcard out literally: one row per WORLD row and
    partner.  The roll-ups never need it -- they resolve WORLD by a second
    equi-join -- but it shows the literal schedule each partner faces.  The
    result is every pair of the two, so they are cross-joined.
    """
    world = schedule.where(F.col("partner_name") == WORLD)
    copied = world.drop("partner_name").crossJoin(partners.select("partner_name")).select(
        "indicator", "partner_name", "product_code", "value"
    )
    specific = schedule.where(
        F.col("partner_name").isNull() | (F.col("partner_name") != WORLD)
    ).select("indicator", "partner_name", "product_code", "value")
    return copied.unionByName(specific)


def trading_partners(trade: DataFrame) -> DataFrame:
    """The distinct partner names of trade."""
    return trade.select("partner_name").where(F.col("partner_name").isNotNull()).distinct()


def tariff_key_conflicts(schedule: DataFrame) -> DataFrame:
    """Schedule keys that make rate matching ambiguous.

    One row per ``(indicator, partner_name, product_code)`` with two or more
    rows, or whose partner is not WORLD while a WORLD row with the same
    indicator and code exists: ``n_rows``, ``n_rates`` (distinct non-null
    values) and ``world_overlap``.
    """
    keys = schedule.groupBy("indicator", "partner_name", "product_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_rates"),
    )
    world_keys = (
        schedule.where(F.col("partner_name") == WORLD)
        .select("indicator", "product_code")
        .distinct()
        .withColumn("_world", F.lit(True))
    )
    flagged = keys.join(world_keys, ["indicator", "product_code"], "left").withColumn(
        "world_overlap", F.coalesce(F.col("_world"), F.lit(False)) & (F.col("partner_name") != WORLD)
    )
    return flagged.where((F.col("n_rows") >= 2) | F.col("world_overlap")).select(
        "indicator", "partner_name", "product_code", "n_rows", "n_rates",
        F.coalesce("world_overlap", F.lit(False)).alias("world_overlap"),
    )
