"""Writers and readers: every round trip returns exactly what was written.

Names, codes and rates below are made up for the test; they include commas,
quotes, ampersands, non-ASCII letters, surrounding spaces and nulls.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sectorflow.session import work_dir
from sectorflow.sources import readers, schemas
from sectorflow.sources.readers import (
     read_raw_csv, read_sector_map_json,
)

ODD_ROWS = [
    ("Imports", 2023, "LISGU & ETHTEN", "X-A", 1.5, 0.1),
    ("Exports", None, "KÅRDA, NORTH", "X-B", -2.0, None),
    ("Imports", 2024, ' "QUOTED" ', "X-C", 1e-300, 100.0),
    ("Imports", 2024, "MULTI\nLINE", None, 123456789.123456789, 12.3456789012345),
]


def test_sector_map_json_keeps_file_order(spark):
    folder = work_dir(spark, "map")
    text = '{"S-B": ["1", "12"], "S-A": [], "S-C": ["", "448"]}'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    rows = [tuple(r) for r in read_sector_map_json(spark, folder, "m").orderBy("sector_pos").collect()]
    assert rows == [("m", 0, "S-B", ["1", "12"]), ("m", 1, "S-A", []), ("m", 2, "S-C", ["", "448"])]


def test_raw_csv_keeps_codes_as_text(spark):
    folder = work_dir(spark, "raw")
    lines = ['"HS 2017","CPC Ver. 2.1","VALUE(S.R)"', '0101.30,02132,"1,234"', '101.30,2132,5']
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    df = read_raw_csv(spark, folder, ["HS 2017", "CPC Ver. 2.1", "VALUE(S.R)"])
    assert sorted(tuple(r) for r in df.collect()) == [("0101.30", "02132", "1,234"),
                                                      ("101.30", "2132", "5")]


def test_stored_trade_is_replaced_by_the_next_delivery(spark):
    from sectorflow.jobs.cleaning import store_trade
    from sectorflow.sources.readers import SchemaMismatch, load_trade, read_partitioned

    trade = spark.createDataFrame([("Imports", 2023, "A", "010121", 1.0),
                                   ("Exports", None, "B", "020202", 2.0)], schemas.TRADE)
    path = work_dir(spark, "stored-trade")
    store_trade(spark, trade.withColumn("year", F.lit(2020).cast("long")), path, "stored_trade_test")
    back = store_trade(spark, trade, path, "stored_trade_test")
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in schemas.TRADE.fields]
    want = {tuple(r) for r in trade.collect()}
    assert {tuple(r) for r in back.collect()} == want
    named = spark.table("stored_trade_test")
    assert named.schema["year"].dataType == schemas.TRADE["year"].dataType
    assert {tuple(r) for r in named.select(*trade.columns).collect()} == want
    (copy,) = Path(path.removeprefix("file:")).iterdir()
    assert {tuple(r) for r in read_partitioned(spark, str(copy), schemas.TRADE).collect()} == want
    bad = work_dir(spark, "bad-trade")
    trade.withColumn("value", F.col("value").cast("float")).write.parquet(bad)
    try:
        load_trade(spark, bad)
    except SchemaMismatch as err:
        assert "value is float" in str(err)
    else:
        raise AssertionError("a retyped column must be refused")


def test_failed_delivery_leaves_the_stored_table(spark):
    """Made-up raw lines: a good delivery, one with an amount that is none, and a good one again."""
    from sectorflow.jobs.cleaning import store_trade
    from sectorflow.operators.cleaning import clean_trade_extract

    def lines(*amounts: str):
        return spark.createDataFrame([("Imports", "2023", "A", f"1012{i}00", a) for i, a in enumerate(amounts)],
                                     "trd_desc_en string, trd_yr string, country_desc_en string, commodtiy_code string, value_sr string")

    def held() -> list[float]:
        return sorted(r.value for r in spark.table("failed_delivery_test").collect())

    path = work_dir(spark, "failed-delivery")
    store_trade(spark, clean_trade_extract(lines("1", "2", "3")), path, "failed_delivery_test")
    with pytest.raises(Exception, match="not an amount"):
        store_trade(spark, clean_trade_extract(lines("5", "n/a")), path, "failed_delivery_test")
    assert held() == [1.0, 2.0, 3.0] and len(list(Path(path.removeprefix("file:")).iterdir())) == 1
    store_trade(spark, clean_trade_extract(lines("1,000")), path, "failed_delivery_test")
    assert held() == [1000.0] and len(list(Path(path.removeprefix("file:")).iterdir())) == 1
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("failed_delivery_test_")]


def test_only_folders_of_this_run_are_deleted(spark, tmp_path):
    from sectorflow.session import discard

    (tmp_path / "kept").mkdir()
    assert not discard(spark, str(tmp_path / "kept")) and (tmp_path / "kept").exists()


def test_malformed_records_keep_their_text(spark):
    """Made-up records: one too short, one too long, and a sound one with a line break and empty text."""
    folder = work_dir(spark, "malformed")
    lines = ['a,b,c', '1,2', '"x\ny","",', '1,2,3,4']
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    df = read_raw_csv(spark, folder, multi_line=True, malformed="bad")
    assert [tuple(r) for r in df.where("bad is null").collect()] == [("x\ny", "", None, None)]
    assert sorted(r.bad.strip() for r in df.where("bad is not null").collect()) == ["1,2", "1,2,3,4"]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_csv(spark, folder, multi_line=True).collect()


def test_large_csv_files_with_line_breaks_are_read_by_several_tasks(spark, monkeypatch):
    """Made-up records, some damaged: one large file reads by parts as it does whole."""
    pick = random.Random(5)
    fields = ['"x\ny"', '"\n\n"', '"a,b"', '"say ""hi"""', '""', '', 'plain', '"\n"",\n"', ' "no" ', 'in"ch', '"""\n"', '"é\r\n"']
    records = [",".join(pick.choices(fields, k=pick.choice([3, 3, 3, 3, 2, 4]))) for _ in range(400)]
    folder = work_dir(spark, "large")
    text = "\n".join(["a,b,c", *records, '"last","\n\n",end'])
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)

    def read():
        rows = read_raw_csv(spark, folder, multi_line=True, malformed="bad")
        return rows, Counter((r.a, r.b, r.c, None) if r.bad is None else r.bad.strip("\n") for r in rows.collect())

    _, whole = read()
    monkeypatch.setattr(readers, "WHOLE_FILE_BYTES", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        rows, parts = read()
        assert parts == whole and whole.total() == 401
        assert rows.rdd.getNumPartitions() > 1
        assert read_raw_csv(spark, folder, ["b"], multi_line=True, malformed="bad").columns == ["b", "bad"]
        with pytest.raises(Exception, match="(?i)malformed"):
            read_raw_csv(spark, folder, multi_line=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
