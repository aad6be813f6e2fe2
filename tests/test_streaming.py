"""Streaming ingestion: restarts neither lose nor repeat a line, and the end state equals batch.

The raw lines are made up for the test: a repeated delivery, a late line for
an old year, a line with no year, and lines the cleaning rules drop.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sectorflow.operators.cleaning import clean_trade_extract
from sectorflow.operators.rollup import aggregate_countries
from sectorflow.plans.pipeline import build_crosswalks, sector_rollup
from sectorflow.session import work_dir
from sectorflow.sources import schemas
from sectorflow.streaming.ingest import ingest_trade_stream, read_trade_table
from sectorflow.streaming.rollup import read_sector_table, stream_sector_rollup


def ts(y, m=1, d=15):
    return dt.datetime(y, m, d, 12, 0, 0)


BATCHES = [
    [(1, "Imports", "2023", "A", "01012100", "x", "p", "100", ts(2024)),
     (2, "Imports", "2023", "A", "02011000", "x", "p", "1,000", ts(2024)),
     (2, "Imports", "2023", "A", "02011000", "x", "p", "1,000", ts(2024, 2))],
    [(3, "Exports", "2023", "B", "1012100", "x", "p", "50.5", ts(2024, 3)),
     (4, "Rexports", "2023", "B", "01012100", "x", "p", "7", ts(2024, 3)),
     (5, "Imports", None, "B", "01012100", "x", "p", "9", ts(2024, 3))],
    [(6, "Imports", "2021", "A", "01012100", "x", "p", "1", ts(2025)),
     (7, "Imports", "2023", "A", "01012100", "x", "p", "25", ts(2025)),
     (8, "Imports", "2023", None, "01012100", "x", "p", "25", ts(2025))],
]


def land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.TRADE_EXTRACT).repartition(1).write.mode("append") \
        .parquet(folder)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_ingest_survives_restart_and_equals_batch(spark):
    base = work_dir(spark, "stream-test")
    landing, table, cp = f"{base}/landing", f"{base}/trade", f"{base}/cp"
    land(spark, landing, BATCHES[0])
    ingest_trade_stream(spark, landing, table, cp).awaitTermination()
    first = as_set(read_trade_table(spark, table))
    assert first == {("Imports", 2023, "A", "010121", 100.0),
                     ("Imports", 2023, "A", "020110", 2000.0)}
    land(spark, landing, BATCHES[1])
    land(spark, landing, BATCHES[2])
    ingest_trade_stream(spark, landing, table, cp).awaitTermination()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.TRADE_EXTRACT)
    assert as_set(read_trade_table(spark, table)) == as_set(clean_trade_extract(everything))
    ingest_trade_stream(spark, landing, table, cp).awaitTermination()
    assert as_set(read_trade_table(spark, table)) == as_set(clean_trade_extract(everything))


def test_an_interrupted_batch_counts_once(spark):
    """The second batch fails after it has written its rows, and runs again after a restart."""
    base = work_dir(spark, "stop-test")
    landing, table, cp = f"{base}/landing", f"{base}/trade", f"{base}/cp"
    land(spark, landing, BATCHES[0])
    ingest_trade_stream(spark, landing, table, cp).awaitTermination()

    def stop(session, years):
        assert set(years) == {2021, 2023}
        raise RuntimeError("stopped for the test")

    land(spark, landing, BATCHES[2])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        ingest_trade_stream(spark, landing, table, cp, on_years=stop).awaitTermination()
    ingest_trade_stream(spark, landing, table, cp).awaitTermination()
    everything = spark.createDataFrame(BATCHES[0] + BATCHES[2], schemas.TRADE_EXTRACT)
    assert as_set(read_trade_table(spark, table)) == as_set(clean_trade_extract(everything))


def test_a_year_filter_reaches_the_partitions(spark):
    base = work_dir(spark, "prune-test")
    land(spark, f"{base}/landing", BATCHES[2])
    ingest_trade_stream(spark, f"{base}/landing", f"{base}/trade", f"{base}/cp").awaitTermination()
    one_year = read_trade_table(spark, f"{base}/trade").where(F.col("year") == 2021)
    assert as_set(one_year) == {("Imports", 2021, "A", "010121", 1.0)}
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "(year#" in plan.split("PartitionFilters")[1].split("]")[0]


def test_stream_sector_rollup_equals_batch(spark):
    links = spark.createDataFrame([("010121", "02131"), ("020110", "21111")], schemas.CONCORDANCE)
    maps = spark.createDataFrame([("m", 0, "S-LIVE", ["021"]), ("m", 1, "S-FOOD", ["2"])],
                                 schemas.SECTOR_MAPS)
    lists = spark.createDataFrame([("Intermediate", ["020110"])], schemas.END_USE_LISTS)
    schedule = spark.createDataFrame([("Imports", "WORLD", "010121", 10.0),
                                      ("Exports", "WORLD", "010121", 4.0)], schemas.TARIFFS)
    cw = build_crosswalks(links, maps, lists, "m")
    base = work_dir(spark, "sector-stream-test")
    landing = f"{base}/landing"
    for rows in BATCHES:
        land(spark, landing, rows)
    stream_sector_rollup(spark, landing, f"{base}/trade", f"{base}/sectors", f"{base}/cp",
                         schedule, cw).awaitTermination()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], schemas.TRADE_EXTRACT)
    batch = aggregate_countries(sector_rollup(clean_trade_extract(everything), cw, schedule),
                                "WORLD")
    got = {(r.indicator, r.year, r.sam): (round(r.trade_value, 9), round(r.tariff, 9))
           for r in read_sector_table(spark, f"{base}/sectors").collect()}
    want = {(r.indicator, r.year, r.sam): (round(r.trade_value, 9), round(r.tariff, 9))
            for r in batch.collect()}
    assert got == want
    assert got[("Imports", 2023, "S-LIVE")] == (125.0, 10.0)
    assert ("Imports", None, "S-LIVE") in got
    assert read_sector_table(spark, f"{base}/sectors").where(F.col("year").isNull()).count() == 1
