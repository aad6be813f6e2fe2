"""Shards cut from a Hilbert curve through several metadata dimensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.llm.tables import row_key, running_totals, with_row_key

#: Steps per dimension, as a power of two.
STEP_BITS = 8


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of points in rows of `axes`, each coordinate below 2**bits."""
    x = [axes[:, k].astype(np.int64) for k in range(axes.shape[1])]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(n):
            far = (x[k] & bit) != 0
            swap = np.where(far, 0, (x[0] ^ x[k]) & below)
            x[0] = np.where(far, x[0] ^ below, x[0] ^ swap)
            if k:
                x[k] = x[k] ^ swap
    for k in range(1, n):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((x[-1] & (1 << level)) != 0, turn ^ ((1 << level) - 1), turn)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            index = (index << 1) | (((x[k] ^ turn) >> level) & 1)
    return index


def quantise(rows: DataFrame, columns: Sequence[str], bits: int = STEP_BITS) -> DataFrame:
    """Add `step_<column>`: the column's value as one of 2**bits steps that hold about equal rows.

    Numbers are cut at approximate quantiles. Other values lie in order on a line, each as wide as
    its share of the rows, and take the step of their middle; their distinct values form a table of
    one row each. Null comes first.
    """
    steps, numbers = 1 << bits, []
    for c in columns:
        if isinstance(rows.schema[c].dataType, T.NumericType):
            numbers.append(c)
            continue
        line = Window.orderBy(F.col(c).asc_nulls_first())
        values = rows.groupBy(c).agg(F.count("*").alias("rows_of_value"))
        middle = F.sum("rows_of_value").over(line) - F.col("rows_of_value") / 2
        share = middle / F.sum("rows_of_value").over(Window.partitionBy())
        values = values.select(F.col(c).alias("value_of"),
                               F.floor(share * steps).cast("long").alias(f"step_{c}"))
        rows = rows.join(values, F.col(c).eqNullSafe(F.col("value_of"))).drop("value_of")
    if numbers:
        shares = [k / steps for k in range(1, steps)]
        cuts = rows.agg(*[F.percentile_approx(c, shares, 20 * steps).alias(c) for c in numbers]).first()
        for c in numbers:
            at = [float(x) for x in cuts[c] or []]
            rows = rows.withColumn(f"step_{c}", _step(at)(F.col(c).cast("double")))
    return rows


def _step(cuts: list[float]):
    @F.pandas_udf(T.LongType())
    def step(values: pd.Series) -> pd.Series:
        found = np.searchsorted(np.array(cuts), values.to_numpy(np.float64, na_value=-np.inf))
        return pd.Series(found.astype(np.int64))

    return step


def curve_shards(rows: DataFrame, dimensions: Sequence[str], size: str, shards: int,
                 order: Sequence[str] = (), bits: int = STEP_BITS) -> DataFrame:
    """Add `curve`, `shard` and `slot`: rows in Hilbert order, cut into runs of near equal size.

    Rows that are close in every dimension come to lie in the same few shards, so each shard covers
    a small range of each dimension and a reader can pass over most shards by their value ranges.
    `slot` counts a shard's rows from 0 in curve order; `order` breaks ties. Sizes must be positive.
    A row larger than a shard's share takes the place of several shards, which may then be empty.
    """
    @F.pandas_udf(T.LongType())
    def curve(*steps: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack([s.to_numpy(np.int64) for s in steps]), bits))

    rows = quantise(rows, dimensions, bits)
    names = [f"step_{c}" for c in dimensions]
    rows = rows.withColumn("curve", curve(*names)).drop(*names).withColumn("one", F.lit(1).cast("long"))
    placed = running_totals(rows, [], ("curve", *order), {"reach": size, "rank": "one"})
    total = rows.agg(F.sum(size)).first()[0] or 1
    middle = F.col("reach") * 2 - F.col(size)  # twice the place of the row's middle
    placed = placed.withColumn("shard", F.least(
        F.floor(middle.cast("decimal(38,0)") * shards / (2 * total)).cast("int"), F.lit(shards - 1)))
    first = placed.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return placed.join(F.broadcast(first), "shard").withColumn(
        "slot", F.col("rank") - F.col("first_rank")).drop("reach", "rank", "first_rank", "one")


def document_shards(docs: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source", "size")
                    ) -> DataFrame:
    """The shard and slot of every document, without its text.

    Returns doc_id, lang, source, row_key, row_nth, size (UTF-8 bytes of the text plus 1; a null text
    has none), text_crc32, curve, shard and slot. Nulls are values of their own and repeated rows
    get slots each. Documents alike in every dimension stand in order of their text's checksum, so
    equal texts are neighbours there.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id", "lang", "source", row_key("doc_id", "lang", "source", "text").alias("row_key"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    narrow = narrow.withColumn("row_nth", F.row_number().over(
        Window.partitionBy("row_key").orderBy("row_key")))
    return curve_shards(narrow, dimensions, "size", shards, ("text_crc32", "doc_id", "row_nth"))


def sharded_documents(docs: DataFrame, shards: int) -> DataFrame:
    """All columns of `docs` with `shard` and `slot`, rows dealt out by shard and sorted by slot.

    Columns of `docs` that have one of the two names give way to it.
    """
    placed = document_shards(docs, shards).select("row_key", "row_nth", "shard", "slot")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "lang", "source", "text")
    rows = with_row_key(rows, "doc_id", "lang", "source", "text").join(placed, ["row_key", "row_nth"])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.select(*kept, "shard", "slot").repartitionByRange("shard", "slot") \
        .sortWithinPartitions("shard", "slot")
