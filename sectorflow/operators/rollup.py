"""Weighted roll-ups: product level to CPC, CPC to sector, partners to an aggregate.

Each level sums the trade value and takes the value-weighted average of
every rate column, weighting only positive values (see
:func:`sectorflow.functions.weighted_avg`).  The levels are kept as a
cascade, each weighting by the values of the level below: fusing them into
one average would differ as soon as a value is negative.

Every level is one ``groupBy().agg()``: Spark combines partial sums on the
map side before the shuffle, so a hot partner or product never sends its raw
rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.weighted import weighted_avg
from sectorflow.operators.dimensions import lookup_side

FLOW_KEYS = ("indicator", "year", "partner_name")
AGG_COUNTRY = "AGG_COUNTRY"


def _rolled(df: DataFrame, keys: Sequence[str], rate_cols: Sequence[str],
            value_col: str = "trade_value", sum_cols: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias("trade_value"),
        *[weighted_avg(r, value_col).alias(r) for r in rate_cols],
        *[F.sum(c).alias(c) for c in sum_cols],
    )


def aggregate_by_cpc(split_rows: DataFrame, rate_cols: Sequence[str] = ("tariff",),
                     keys: Sequence[str] = FLOW_KEYS, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Roll rows that carry a ``cpc`` up to CPC codes; rows without one drop out.

    ``sum_cols`` are further amounts to add up, here and at the levels above.
    """
    return _rolled(split_rows.where(F.col("cpc").isNotNull()), [*keys, "cpc"], rate_cols,
                   sum_cols=sum_cols)


def rollup_hs6_to_cpc(hs6_rows: DataFrame, weights: DataFrame,
                      rate_cols: Sequence[str] = ("tariff",),
                      keys: Sequence[str] = FLOW_KEYS,
                      broadcast: bool | None = None) -> DataFrame:
    """Allocate product rows to CPC codes by their link shares and roll them up.

    ``weights`` is :func:`sectorflow.operators.crosswalk.link_weights`.  This
    equals splitting every row over its link rows and then rolling up by CPC,
    with one joined row per distinct pair instead of one per link row.
    Products without links drop out.
    """
    shares = weights.select(F.col("hs6").alias("product_code"), "cpc", "share")
    allocated = hs6_rows.join(lookup_side(shares, broadcast), "product_code", "inner").withColumn(
        "trade_value", F.col("trade_value") * F.col("share")
    )
    return _rolled(allocated, [*keys, "cpc"], rate_cols)


def aggregate_by_sam(sector_rows: DataFrame, rate_cols: Sequence[str] = ("tariff",),
                     keys: Sequence[str] = FLOW_KEYS) -> DataFrame:
    """Roll sector-tagged CPC rows up to sectors; rows without a sector drop out.

    Sectors with no trade get no row.  Weights are CPC-level values.
    """
    return _rolled(sector_rows.where(F.col("sam").isNotNull()), [*keys, "sam"], rate_cols)


def rollup_cpc_to_sam(cpc_rows: DataFrame, lookup: DataFrame,
                      rate_cols: Sequence[str] = ("tariff",),
                      keys: Sequence[str] = FLOW_KEYS,
                      broadcast: bool | None = None, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Tag CPC rows with their sector from ``lookup(cpc, sam[, map_id])`` and roll up.

    With a ``map_id`` column in the lookup, every mapping is rolled up in the
    same pass and ``map_id`` leads the keys.
    """
    by_map = "map_id" in lookup.columns
    cols = ["map_id", "cpc", "sam"] if by_map else ["cpc", "sam"]
    tagged = cpc_rows.join(lookup_side(lookup.select(*cols), broadcast), "cpc", "inner")
    out_keys = ["map_id", *keys] if by_map else list(keys)
    return _rolled(tagged, [*out_keys, "sam"], rate_cols, sum_cols=sum_cols)


def aggregate_countries(sector_rows: DataFrame, label: str = AGG_COUNTRY,
                        rate_cols: Sequence[str] = ("tariff",),
                        keys: Sequence[str] = ("indicator", "year"),
                        sum_cols: Sequence[str] = ()) -> DataFrame:
    """Merge per-partner sector rows into one row per flow, year and sector.

    ``partner_name`` becomes ``label`` (AGG_COUNTRY, or WORLD for all
    partners).  Each flow is weighted by its own values.
    """
    extra = [k for k in sector_rows.columns if k == "map_id"]
    merged = _rolled(sector_rows, [*extra, *keys, "sam"], rate_cols, sum_cols=sum_cols)
    return merged.select(
        *extra, *keys, F.lit(label).alias("partner_name"), "sam", "trade_value", *rate_cols, *sum_cols
    )


def product_weighted_tariff(hs6_rows: DataFrame, rate_cols: Sequence[str] = ("tariff",)
                            ) -> DataFrame:
    """Trade-weighted rate of each product across partners, per flow and year."""
    return _rolled(hs6_rows, ["indicator", "year", "product_code"], rate_cols)


def fill_missing(df: DataFrame, cols: Sequence[str] = ("trade_value", "tariff")) -> DataFrame:
    """Replace nulls in the result columns with 0.0."""
    return df.fillna(0.0, subset=list(cols))
