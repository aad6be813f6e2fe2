"""Crosswalks: equal-split allocation from HS6 to CPC, and longest-prefix sector lookup.

Both crosswalks are dimension tables bounded by the classifications (a few
thousand HS6 and CPC codes).  They are reduced to one lookup row per key,
checked for size and broadcast, so the fact rows stream through a hash join
without a shuffle.

The longest-prefix match is a theta join (``startswith``) that Spark would
plan as a nested loop.  It is rewritten as an equi-join: each distinct CPC
code is exploded into its prefixes of every length (the empty prefix
included) and joined to the flattened mapping on the prefix text; the
winner per code is the longest prefix, then the greatest sector position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.operators.dimensions import lookup_side


def link_weights(links: DataFrame) -> DataFrame:
    """One row per distinct ``(hs6, cpc)`` with ``share = pair count / link rows of the hs6``.

    A pair listed twice takes twice the share, as two equal-split rows would.
    The shares of one HS6 code sum to 1.
    """
    per_hs6 = Window.partitionBy("hs6")
    return (
        links.groupBy("hs6", "cpc")
        .agg(F.count(F.lit(1)).alias("n_pair"))
        .withColumn("n_links", F.sum("n_pair").over(per_hs6))
        .select("hs6", "cpc", (F.col("n_pair") / F.col("n_links")).alias("share"), "n_links")
    )


def bridged_weights(links: DataFrame, codes: DataFrame, levels: Sequence[int] = (4, 2)) -> DataFrame:
    """:func:`link_weights`, with borrowed shares for the ``codes(hs6)`` that have no link.

    Such a code takes the link rows of all codes that share its first
    characters, as many as the first of ``levels`` at which there are any;
    without any it gets none.  ``borrowed`` tells the two kinds apart.
    """
    weights = link_weights(links).select("hs6", "cpc", "share", F.lit(False).alias("borrowed"))
    missing = codes.select("hs6").distinct().join(links.select("hs6").distinct(), "hs6", "left_anti")
    for length in levels:
        heading = F.substring("hs6", 1, length)
        lent = link_weights(links.select(heading.alias("hs6"), "cpc")).withColumnRenamed("hs6", "_heading")
        found = missing.withColumn("_heading", heading).join(lent, "_heading")
        weights = weights.unionByName(found.select("hs6", "cpc", "share", F.lit(True).alias("borrowed")))
        missing = missing.join(lent.select("_heading").distinct(), heading == F.col("_heading"), "left_anti")
    return weights


def sector_shares(weights: DataFrame, lookup: DataFrame) -> DataFrame:
    """The share of each HS6 code's value that goes to each sector: ``hs6, sam, share``."""
    return weights.join(lookup.select("cpc", "sam"), "cpc").groupBy("hs6", "sam").agg(F.sum("share").alias("share"))


def map_hs6_to_cpc(rows: DataFrame, links: DataFrame, code_col: str = "product_code",
                   value_col: str = "trade_value", broadcast: bool | None = None) -> DataFrame:
    """Split each product-level row equally over the link rows of its code.

    With N link rows for the code (repeated pairs counted), the row becomes N
    rows, each with its ``cpc`` and ``value / N``; with none, one row with a
    null ``cpc`` and the full value.  Other columns are copied, so the total
    value is conserved.
    """
    per_hs6 = Window.partitionBy("hs6")
    split = links.select(
        F.col("hs6").alias(code_col), "cpc", F.count(F.lit(1)).over(per_hs6).alias("_n")
    )
    cols = rows.columns
    joined = rows.join(lookup_side(split, broadcast), code_col, "left")
    out = [
        (F.col(value_col) / F.coalesce(F.col("_n"), F.lit(1))).alias(value_col)
        if c == value_col else F.col(c)
        for c in cols
    ]
    at = cols.index(code_col) + 1
    return joined.select(*out[:at], F.col("cpc"), *out[at:])


def code_prefixes(codes: DataFrame, code_col: str = "cpc") -> DataFrame:
    """Every prefix of every code: ``code_col, prefix_len, cpc_prefix`` (length 0 included)."""
    return codes.select(
        code_col,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.length(code_col)),
                lambda k: F.substring(F.col(code_col), F.lit(1), k),
            )
        ).alias("prefix_len", "cpc_prefix"),
    )


def sector_lookup(codes: DataFrame, flat_map: DataFrame, code_col: str = "cpc",
                  broadcast: bool | None = None) -> DataFrame:
    """Resolve each distinct code to its sector, per mapping, by longest prefix.

    ``flat_map`` has ``map_id, cpc_prefix, sam, sector_pos`` (see
    :func:`sectorflow.sources.readers.flatten_sector_map`).  Returns
    ``map_id, code_col, sam, prefix_len`` for the codes that match at least
    one prefix: the longest matching prefix wins, and among sectors listing
    that same prefix the greatest ``sector_pos``.  Codes are compared exactly.
    """
    prefixes = code_prefixes(codes.select(code_col).where(F.col(code_col).isNotNull()).distinct(),
                             code_col)
    entries = flat_map.select("map_id", "cpc_prefix", "sam", "sector_pos")
    hits = prefixes.join(lookup_side(entries, broadcast), "cpc_prefix", "inner")
    rank = F.struct(F.col("prefix_len"), F.col("sector_pos"))
    return hits.groupBy("map_id", code_col).agg(
        F.max_by(F.struct("sam", "prefix_len"), rank).alias("_best")
    ).select(
        "map_id", code_col, F.col("_best.sam").alias("sam"),
        F.col("_best.prefix_len").cast("int").alias("prefix_len"),
    )


def map_cpc_to_sam(rows: DataFrame, lookup: DataFrame, code_col: str = "cpc",
                   broadcast: bool | None = None) -> DataFrame:
    """Add ``sam`` to each row from a one-mapping lookup; unmatched or null codes get null.

    The lookup holds at most one row per code, so the row count never changes.
    """
    cols = rows.columns
    sectors = lookup.select(code_col, "sam")
    return rows.join(lookup_side(sectors, broadcast), code_col, "left").select(*cols, "sam")


def cpc_sector_lookup(codes: DataFrame, flat_map: DataFrame, map_ids: Sequence[str],
                      code_col: str = "cpc", broadcast: bool | None = None) -> DataFrame:
    """One row per mapping in ``map_ids`` and distinct code: its sector, or null.

    ``map_ids`` names the mappings to report (a handful of configurations);
    codes that no prefix of a mapping reaches get a row with null ``sam`` and
    ``prefix_len``.
    """
    distinct = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    grid = distinct.select(
        F.explode(F.array(*[F.lit(m) for m in map_ids])).alias("map_id"), code_col
    )
    found = sector_lookup(distinct, flat_map, code_col, broadcast)
    return grid.join(found, ["map_id", code_col], "left").select(
        "map_id", code_col, "sam", "prefix_len"
    )


def duplicate_prefixes(flat_map: DataFrame) -> DataFrame:
    """Prefixes listed two or more times in a mapping, with the sector that wins them.

    ``n_listings`` counts the listings, ``sectors`` the distinct listing
    sectors (sorted) and ``winner`` is the listing sector with the greatest
    ``sector_pos``, as in the longest-prefix lookup.
    """
    return (
        flat_map.groupBy("map_id", "cpc_prefix")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.array_sort(F.collect_set("sam")).alias("sectors"),
            F.max_by("sam", "sector_pos").alias("winner"),
        )
        .where(F.col("n_listings") >= 2)
    )


def split_hs6_codes(links: DataFrame) -> DataFrame:
    """HS6 codes whose value is divided over several link rows.

    ``n_links`` counts the rows (the divisor of the value), ``n_cpc`` the
    distinct CPC codes and ``cpcs`` lists them sorted.
    """
    return (
        links.groupBy("hs6")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_distinct("cpc").alias("n_cpc"),
            F.array_sort(F.collect_set("cpc")).alias("cpcs"),
        )
        .where(F.col("n_links") >= 2)
    )
