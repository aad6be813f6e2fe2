"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.llm.tables import annotate, row_key, running_totals, with_row_key
from sectorflow.llm.words import hash_words

#: Expected copies are whole numbers of this unit, so that their sums are exact in any order.
UNIT_BITS = 30


def cycled_weight(source: Column, weights: tuple[int, ...] = (5, 2, 1)) -> Column:
    """The weights in turn, for sources in code-point order with null last."""
    turn = (F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % len(weights)
    return F.element_at(F.array(*[F.lit(w) for w in weights]), turn + 1)


def source_targets(sources: DataFrame, total: Column | None = None, most: int = 3) -> DataFrame:
    """Add to a table of sources (source_size, weight) each one's `target` size.

    Targets share the total size by weight. None exceeds `most` times its source's size; what is cut
    there goes to the others by weight. That is a common level L with target = min(most * size,
    L * weight), found from running sums over the sources in the order in which they reach their
    cap. The table has one row per source.
    """
    cap, weight = F.col("source_size") * most, F.col("weight")
    by_cap = Window.orderBy(cap / weight, "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    total = F.sum("source_size").over(everywhere) if total is None else total
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0))
    shared = F.sum("weight").over(everywhere) - F.coalesce(F.sum(weight).over(before), F.lit(0))
    level = left / shared
    # the first source whose cap the level does not reach sets the level for all after it
    leveled = sources.withColumn("level", level).withColumn("open", F.col("level") * weight <= cap)
    chosen = F.min(F.when(F.col("open"), F.struct(cap / weight, F.col("source").isNotNull(),
                                                  F.col("source"), F.col("level")))
                   ).over(everywhere)["level"]
    return leveled.withColumn("target", F.least(cap.cast("double"), F.coalesce(
        chosen * weight, cap.cast("double")))).drop("level", "open")


def systematic_copies(rows: DataFrame, expected: str, group: str, order: tuple[str, ...],
                      seed: int = 0) -> DataFrame:
    """Add `copies`: how often to take each row, so that rows come `expected` times on average.

    The expected copies are summed along `order` within each group, shifted by one random offset
    per group, and a row is taken once for every whole number that its own share crosses. So a row
    expected x times comes floor(x) or ceil(x) times, and any stretch of a group in that order is
    taken to within one row of its due. The offset depends on the seed and the group alone.
    """
    unit = 1 << UNIT_BITS
    units = rows.withColumn("units", F.round(F.col(expected) * unit).cast("long"))
    summed = running_totals(units, [group], order, {"reach": "units"})
    offset = F.pmod(F.xxhash64(F.lit(seed), group), F.lit(unit))
    crossed = F.shiftright(F.col("reach") + offset, UNIT_BITS) - F.shiftright(
        F.col("reach") - F.col("units") + offset, UNIT_BITS)
    return summed.withColumn("copies", crossed).drop("units", "reach")


def mix_sources(docs: DataFrame, size: str, seed: int = 0) -> DataFrame:
    """Decide how often each document is taken so that every source reaches its target size.

    `docs` has `source` and the column `size`; the result adds source_size, target and copies. Rows
    are sampled along their size, so large and small documents are taken alike. A null source is a
    source of its own; documents of size 0, and sources of such documents only, are taken 0 times or
    as their source's others; an empty table stays empty. Repeated rows are sampled as separate rows.
    """
    sources = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    sources = sources.withColumn("weight", cycled_weight(F.col("source")))
    targets = source_targets(sources).select(
        F.col("source").alias("of_source"), "source_size", "target")
    placed = docs.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    placed = placed.withColumn("expected", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    others = [c for c in docs.columns if c not in (size, "source", "text")]
    return systematic_copies(placed, "expected", "source", (size, *others), seed).drop("expected")


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, with a key that finds its row again."""
    def measure(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        return [pa.array(np.diff(hash_words(data, bounds).first))]

    rows = docs.select("doc_id", "source", "text", row_key("doc_id", "source", "text").alias("row_key"))
    sizes = annotate(rows, ["doc_id", "source", "row_key"],
                     T.StructType([T.StructField("size", T.LongType())]), measure)
    return sizes.withColumn("row_nth", F.row_number().over(
        Window.partitionBy("row_key").orderBy("row_key")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with the columns of `docs`."""
    taken = mix_sources(document_words(docs), "size", seed).where("copies > 0").select(
        "row_key", "row_nth", "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
    rows = with_row_key(rows, "doc_id", "source", "text").join(taken, ["row_key", "row_nth"])
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
