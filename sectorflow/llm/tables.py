"""Reading corpus tables, storing steps in the shared folder, and measuring whole texts in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.llm.words import SMALL_SLICE, text_slices
from sectorflow.session import work_dir

#: Characters that separate words, for Java's regular expressions.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in the shared work area and read it back.

    Later steps start from the files, so a lost executor costs them no earlier work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def annotate(docs: DataFrame, keep: Sequence[str], fields: T.StructType,
             measure: Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]],
             text: str = "text") -> DataFrame:
    """The columns `keep` of every row with `fields` computed from its whole text.

    `measure` gets the bytes of several texts and each text's bounds, and returns one array per
    field. A null text counts as empty. A kept column named like a new field gives way to it.
    """
    keep = [c for c in keep if c not in fields.names]
    schema = T.StructType([docs.schema[c] for c in keep] + list(fields))
    carried = docs.select(*dict.fromkeys([*keep, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_slices(batch, text, SMALL_SLICE):
                held = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*held, *measure(data, bounds)], schema.names)

    return carried.mapInArrow(run, schema)


def row_key(*columns: str) -> Column:
    """One long that stands for the values of `columns`, nulls included."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def with_row_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add `row_key` and `row_nth`, which number the rows that agree in `columns`.

    Two tables made from the same rows match one to one on the pair, repeated rows included.
    """
    df = df.withColumn("row_key", row_key(*columns))
    return df.withColumn("row_nth", F.row_number().over(
        Window.partitionBy("row_key").orderBy("row_key")))


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str],
                   totals: dict[str, str]) -> DataFrame:
    """Add running totals of whole-number columns over all rows of a group, in order.

    `totals` maps a new column to the one it sums, the row itself included. The rows are dealt
    out by ranges of group and order, so a large group spreads over many tasks; each range then
    starts from the sum of the ranges before it.
    """
    ranged = stored(
        rows.repartitionByRange(*group, *order).withColumn("range_no", F.spark_partition_id()),
        "ranges")
    inside = Window.partitionBy(*group, "range_no").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*group, "range_no").agg(
        *[F.sum(c).alias(f"{name}_sum") for name, c in totals.items()])
    starts = starts.select(
        F.struct(*group, "range_no").alias("range_of"),
        *[F.coalesce(F.sum(f"{n}_sum").over(earlier), F.lit(0)).alias(f"{n}_start") for n in totals])
    summed = ranged.withColumns({n: F.sum(c).over(inside) for n, c in totals.items()})
    joined = summed.join(starts, F.struct(*group, "range_no").eqNullSafe(F.col("range_of")))
    return joined.select(*rows.columns, *[(F.col(n) + F.col(f"{n}_start")).alias(n) for n in totals])
