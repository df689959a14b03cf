"""Streaming forms end equal to the batch forms, across files, restarts and redeliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import same_rows
from fixtures import UTC, inserts_of
from pyspark.sql import functions as F

from dealflow.operators import inserts as I
from dealflow.operators.reports import region_totals
from dealflow.sources.tables import load_table
from dealflow.streaming import inserts as S
from dealflow.streaming.requests import hourly_counts, request_stream, run_hourly_counts


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return load_table(spark, sf001, "deal_inserts")


def _deliveries(raw, folder):
    """Every batch split over two deliveries, then a repeat of some rows."""
    odd = F.col("row_no") % 2 == 1
    raw.where(odd).write.parquet(f"{folder}/d1")
    raw.where(~odd).write.parquet(f"{folder}/d2")
    raw.where(F.col("batch_id") % 7 == 0).write.parquet(f"{folder}/d3")
    return [f"{folder}/d1", f"{folder}/d2", f"{folder}/d3"]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0]])
def test_split_batches_with_stops_between_end_as_one_load(spark, raw, scratch, order):
    parts = _deliveries(raw, f"{scratch}/parts")
    for i in order:
        spark.read.parquet(parts[i]).write.parquet(f"{scratch}/landing/arrival={i}")
        stream = lambda: S.insert_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
        S.run_batch_sums(stream(), f"{scratch}/sums").awaitTermination()
        S.dedup_stream(stream(), f"{scratch}/rows", f"{scratch}/rows_checkpoint").awaitTermination()
    expected, rows = I.accepted_rows(raw), spark.read.parquet(f"{scratch}/rows")
    assert same_rows(I.accepted_rows(rows), expected)
    assert same_rows(I.upsert_by_sale_id(rows), I.upsert_by_sale_id(raw))
    sums = S.accepted_sums(spark, f"{scratch}/sums")
    assert same_rows(S.region_report(sums), region_totals(expected.select(*I.DEAL_COLUMNS)))
    daily = (expected.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "region")
             .agg(F.count(F.lit(1)).alias("deal_count"), F.sum("amount").alias("total_amount")))
    assert same_rows(S.daily_report(sums).drop("closed_amount"), daily)


def test_a_bad_row_that_arrives_last_rejects_its_batch(spark, scratch):
    at = dt.datetime(2025, 3, 10, tzinfo=UTC)
    row = lambda batch, n, amount, day: (batch, n, at, str(n), "p", "North", amount, "s", "c", day, "Closed")
    arrivals = [[row(1, 1, "10", "2025-03-09"), row(2, 1, "20", "2025-03-09"), row(2, 2, "5", "2025-01-01")],
                [row(1, 2, "not a number", "2025-03-09")]]
    for i, rows in enumerate(arrivals):
        inserts_of(spark, rows).write.parquet(f"{scratch}/landing/arrival={i}")
        S.run_batch_sums(S.insert_stream(spark, f"{scratch}/landing/*"), f"{scratch}/sums", 30).awaitTermination()
        sums = S.accepted_sums(spark, f"{scratch}/sums")
        assert S.region_report(sums).first()["total_amount"] == (35, 25)[i]
    # The row dated 68 days before its load is late by more than the 30 days allowed.
    assert [(r["sale_date"], r["total_amount"]) for r in S.daily_report(sums).collect()] == [(dt.date(2025, 3, 9), 20)]


def test_stream_dedup_passes_each_row_once(spark, raw, scratch):
    parts = _deliveries(raw, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    for i, part in enumerate(parts):
        spark.read.parquet(part).write.mode("append").parquet(f"{landing}/arrival={i}")
        S.dedup_stream(S.insert_stream(spark, f"{landing}/*", 1), f"{scratch}/out",
                       f"{scratch}/ck").awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == raw.select("batch_id", "row_no").distinct().count()
    assert out.groupBy("batch_id", "row_no").count().where(F.col("count") > 1).count() == 0


def test_hourly_request_counts_equal_batch_counts(spark, sf001, scratch):
    requests = load_table(spark, sf001, "api_requests")
    requests.repartition(3).write.parquet(f"{scratch}/in")
    run_hourly_counts(request_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    expected = hourly_counts(requests)
    assert same_rows(got, expected)
