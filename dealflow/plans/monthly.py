"""Deals stored by calendar month, so that reports limited by date read only the months they need.

Rows lie in one folder per month of their ``sale_date`` (null dates in one of
their own), below ``months`` in a store laid out as in ``dealflow.plans.loads``.
A load appends files to the months its rows belong to and leaves all others as
they are. Each row names the run that stored it and counts once that run is
committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.dates import as_of_date, month_cutoff, month_start
from dealflow.operators.inserts import DEAL_COLUMNS
from dealflow.operators.reports import last_month_sales
from dealflow.plans.loads import commit_run, commits, decide_batches, latest_run, next_seq, pending_batches
from dealflow.schemas import DEALS, MONEY_SUM

STORED = T.StructType([*DEALS.fields, T.StructField("run", T.StringType()), T.StructField("loaded", T.BooleanType()), T.StructField("month", T.DateType())])


def _store(rows: DataFrame, store: str, run: str, loaded: bool) -> None:
    rows = rows.select(*DEAL_COLUMNS, F.lit(run).alias("run"), F.lit(loaded).alias("loaded"), month_start("sale_date").alias("month"))
    # Rebalancing makes few files per month, yet splits a month that holds much of the data.
    rows.hint("rebalance", F.col("month")).write.mode("append").partitionBy("month").parquet(f"{store}/months")


def load_by_month(spark: SparkSession, deals: DataFrame, inserts: DataFrame, store: str, max_batches: int | None = None) -> None:
    """Store the given deals, if the store is new, then every accepted batch that it doesn't hold yet."""
    latest = latest_run(spark, store)
    if latest is None:
        latest = (uuid.uuid4().hex, 1)
        _store(deals, store, latest[0], loaded=False)
        commit_run(spark, store, *latest)
    run = uuid.uuid4().hex
    rows = decide_batches(spark, pending_batches(spark, inserts, store, max_batches), f"{store}/runs/{run}")
    _store(rows, store, run, loaded=True)
    commit_run(spark, store, run, next_seq(latest))


def deals_by_month(spark: SparkSession, store: str) -> DataFrame:
    """All stored deals, with their ``month``; a filter on it keeps other months from being read."""
    rows = spark.read.schema(STORED).parquet(f"{store}/months")
    return rows.join(commits(spark, store).select(F.col("run_id").alias("run")), on="run", how="left_semi")


def stored_months(spark: SparkSession, store: str) -> DataFrame:
    """Per stored month: its deals, how many of them came from insert batches, and their total amount."""
    return deals_by_month(spark, store).groupBy("month").agg(
        F.count(F.lit(1)).alias("deal_count"), F.count_if("loaded").alias("loaded_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))


def last_month_from_store(spark: SparkSession, store: str, as_of=None, product=None) -> DataFrame:
    """The live trailing-month report, read from the months since its cutoff."""
    recent = F.col("month") >= month_start(month_cutoff(as_of_date(as_of)))
    return last_month_sales(deals_by_month(spark, store).where(recent), as_of, product)
