"""Incremental ingestion of raw trade lines into the cleaned trade table.

Raw deliveries arrive as Parquet files in a folder.  A Structured Streaming
query cleans each batch with the rules of the batch job
(:func:`sectorflow.operators.cleaning.clean_trade_extract`), sums it per
``(indicator, year, partner_name, product_code)`` and writes the sums as the
batch's own partition of one Parquet table.  Spark's checkpoint fixes which
files belong to a batch, so a batch that runs again after a failure replaces
its partition with the same rows and touches no other.

The values of a key add up over batches.  :func:`read_trade_table` sums them,
which gives one row per key at any time between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sectorflow.operators.cleaning import clean_trade_extract
from sectorflow.sources import schemas

TRADE_KEYS = ("indicator", "year", "partner_name", "product_code")
BATCH_SUMS = T.StructType([*schemas.TRADE.fields, T.StructField("batch_id", T.LongType())])


def read_raw_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trade lines arriving as Parquet files in ``source``, oldest files first."""
    return (
        spark.readStream.schema(schemas.TRADE_EXTRACT)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def write_batch(sums: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's sums, in place of an earlier try of the same batch."""
    sums.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "year").parquet(path)


def ingest_trade_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                        files_per_batch: int = 1,
                        on_years: Callable[[SparkSession, list], None] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingestion of ``source`` into the cleaned trade table at ``table_path``.

    ``checkpoint`` records progress; restarting with the same folder resumes
    where the last committed batch ended.  With ``available_now`` the query
    processes what has arrived and stops.  ``on_years`` is called with the
    years that a batch changed, once they can be read.
    """
    # A table without rows, so that it can be read before its first batch.
    spark.createDataFrame([], BATCH_SUMS).write.mode("ignore") \
        .partitionBy("batch_id", "year").parquet(table_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_trade_extract(batch), table_path, batch_id)
        if on_years is not None:
            written = spark.read.schema(BATCH_SUMS).parquet(table_path).where(F.col("batch_id") == batch_id)
            years = [r.year for r in written.select("year").distinct().collect()]
            if years:
                on_years(spark, years)

    writer = (
        read_raw_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned trade table maintained by the stream: one summed row per key.

    A filter on ``year`` reaches the partitions, so other years are not read.
    """
    return (
        spark.read.schema(BATCH_SUMS).parquet(path)
        .groupBy(*TRADE_KEYS).agg(F.sum("value").alias("value"))
        .select(*schemas.TRADE.fieldNames())
    )
