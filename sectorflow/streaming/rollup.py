"""Streaming sector roll-up: WORLD sector rows kept current as raw lines arrive.

The weighted roll-up is not additive -- a product's positive weight depends
on its whole sum -- so it cannot be updated by increments.  Instead, after
each micro-batch has been added to the cleaned trade table, the sector
rows of the years that batch touched are recomputed from that table and
replace those years in the result table.  Recomputing is idempotent, so the
restart guarantees of the ingestion carry over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorflow.operators.rollup import aggregate_countries
from sectorflow.operators.tariffs import WORLD
from sectorflow.operators.dimensions import within_rows
from sectorflow.plans.pipeline import Crosswalks, RateSpec, sector_rollup
from sectorflow.sources.schemas import SECTOR_ROWS
from sectorflow.streaming.ingest import ingest_trade_stream, read_trade_table


def world_rows_for_years(trade: DataFrame, years: list, rates: RateSpec,
                         crosswalks: Crosswalks) -> DataFrame:
    """WORLD sector rows of the given years (null year included when listed)."""
    in_years = F.col("year").isin([y for y in years if y is not None])
    if None in years:
        in_years = in_years | F.col("year").isNull()
    rows = sector_rollup(trade.where(in_years), crosswalks, specs=[rates])
    return aggregate_countries(rows, WORLD).select(*SECTOR_ROWS.fieldNames())


def stream_sector_rollup(spark: SparkSession, source: str, trade_path: str, result_path: str,
                         checkpoint: str, schedule: DataFrame, crosswalks: Crosswalks, *,
                         files_per_batch: int = 1, available_now: bool = True
                         ) -> StreamingQuery:
    """Ingest ``source`` into ``trade_path`` and keep WORLD sector rows in ``result_path``.

    The result table is partitioned by year; each batch rewrites only the
    years it touched.  The schedule's size is checked once, at start.
    """
    (small,) = within_rows([schedule])
    rates = RateSpec(schedule=schedule, broadcast=small)

    def refresh(session: SparkSession, years: list) -> None:
        rows = world_rows_for_years(read_trade_table(session, trade_path), years, rates,
                                    crosswalks)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("year").parquet(result_path)

    return ingest_trade_stream(spark, source, trade_path, checkpoint,
                               files_per_batch=files_per_batch, on_years=refresh,
                               available_now=available_now)


def read_sector_table(spark: SparkSession, path: str) -> DataFrame:
    """The WORLD sector rows maintained by the stream."""
    return spark.read.schema(SECTOR_ROWS).parquet(path).select(*SECTOR_ROWS.fieldNames())
