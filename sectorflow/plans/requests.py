"""Many report requests answered in one run over trade."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.weighted import weighted_avg
from sectorflow.operators.rollup import fill_missing
from sectorflow.plans.pipeline import Crosswalks, parse_partner_request, sector_rollup


class ReportRequest(NamedTuple):
    """A numbered request: partners as in :func:`sectorflow.plans.pipeline.parse_partner_request`."""

    request_id: int
    partners: str | Sequence[str]
    year: int


def request_problems(trade: DataFrame, requests: Sequence[ReportRequest]) -> dict[int, str]:
    """For each request that cannot be answered, the first partner or else the year that trade lacks."""
    names = {r.request_id: parse_partner_request(r.partners).names for r in requests}
    asked = sorted({n for some in names.values() for n in some})
    years = sorted({r.year for r in requests})
    found = trade.where(F.col("partner_name").isin(asked)).select("partner_name", F.lit(None).cast("bigint").alias("year")) \
        .distinct().union(trade.where(F.col("year").isin(years)).select(F.lit(None).cast("string"), "year").distinct())
    known = {value for row in found.collect() for value in row if value is not None}  # at most what was asked for
    lacking = {r.request_id: [str(v) for v in (*names[r.request_id], r.year) if v not in known] for r in requests}
    return {number: values[0] for number, values in lacking.items() if values}


def report_request_batch(trade: DataFrame, crosswalks: Crosswalks, requests: Sequence[ReportRequest]) -> DataFrame:
    """The sector reports of all requests on the uniform schedule, numbered by ``request_id``.

    Trade is read and rolled up once, for the partners and years that the
    requests need, and each request then picks its partners' sector rows.  A
    request for a partner or year that trade lacks gets one row that names it
    as its ``problem`` and stops no other request.
    """
    spark = trade.sparkSession
    problems = request_problems(trade, requests)
    good = [(r, parse_partner_request(r.partners)) for r in requests if r.request_id not in problems]
    picks = [(r.request_id, q.label, r.year, name) for r, q in good for name in (q.names or [None])]
    wanted = F.broadcast(spark.createDataFrame(  # as long as the list of requests
        picks, "request_id bigint, label string, for_year bigint, only_partner string"))
    whole_years = sorted({r.year for r, q in good if q.is_world})
    partners = sorted({name for _, q in good for name in q.names})
    needed = trade.where(F.col("year").isin(sorted({r.year for r, _ in good}))
                         & (F.col("year").isin(whole_years) | F.col("partner_name").isin(partners)))
    rows = sector_rollup(needed, crosswalks)
    picked = rows.join(wanted, (F.col("year") == F.col("for_year")) & (
        F.col("only_partner").isNull() | (F.col("only_partner") == F.col("partner_name"))))
    reports = picked.groupBy("request_id", "label", "indicator", "year", "sam").agg(
        F.sum("trade_value").alias("trade_value"), weighted_avg("tariff", "trade_value").alias("merged"),
        F.max("tariff").alias("own"), F.max("partner_name").alias("partner"))  # one row where nothing is merged
    reports = fill_missing(reports.select(
        "request_id", F.lit(None).cast("string").alias("problem"), "indicator", "year",
        F.coalesce("label", "partner").alias("partner_name"), "sam", "trade_value",
        F.when(F.col("label").isNull(), F.col("own")).otherwise(F.col("merged")).alias("tariff")))
    failed = spark.createDataFrame(sorted(problems.items()), "request_id bigint, problem string")
    return reports.unionByName(failed, allowMissingColumns=True)
