"""Declared constraints on write, appends by column name, and freshness of the live query."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixtures import seed_deals
from pyspark.sql import functions as F

from dealflow.functions.dates import days_ago
from dealflow.operators.reports import last_month_sales
from dealflow.sources.appends import append_rows, conform
from dealflow.sources.tables import load_deals


def one(spark, **over):
    row = dict(sale_id=1, product="p", region="North", amount=D("1.00"), stage="s", customer_name="c",
               sale_date=dt.date(2025, 1, 1), status="Open")
    row.update(over)
    cols = list(row)
    return spark.createDataFrame([tuple(row[c] for c in cols)],
                                 "sale_id bigint, product string, region string, amount decimal(20,2), "
                                 "stage string, customer_name string, sale_date date, status string").select(*cols)


@pytest.mark.parametrize("over", [{"sale_id": None}, {"region": "r" * 21}, {"amount": D("10000000000.00")}])
def test_broken_constraints_raise(spark, over):
    with pytest.raises(Exception):
        conform(one(spark, **over), "deals").collect()


def test_conforming_row_passes(spark):
    assert conform(one(spark, region="r" * 20), "deals").count() == 1


def test_append_then_live_query_sees_it(spark, scratch):
    path = f"{scratch}/deals.parquet"
    relative = seed_deals(spark).withColumn("sale_date", days_ago(15))
    append_rows(relative, "deals", path)
    before = last_month_sales(load_deals(spark, scratch)).agg(F.sum("deal_count")).first()[0]
    append_rows(one(spark, sale_id=99, sale_date=None).withColumn("sale_date", days_ago(0)), "deals", path)
    after = last_month_sales(load_deals(spark, scratch)).agg(F.sum("deal_count")).first()[0]
    assert (before, after) == (11, 12)
    append_rows(one(spark, sale_id=99).withColumn("sale_date", days_ago(40)), "deals", path)
    assert load_deals(spark, scratch).where(F.col("sale_id") == 99).count() == 2  # no key: both kept
    assert last_month_sales(load_deals(spark, scratch)).agg(F.sum("deal_count")).first()[0] == 12


def test_constraint_job_writes_its_report_then_fails(spark, scratch, sf001):
    from dealflow.operators.quality import ConstraintViolation, conform_tables
    from dealflow.sources.tables import load_table
    tables = {t: load_table(spark, sf001, t) for t in ("deals", "products", "accounts")}
    with pytest.raises(ConstraintViolation):
        conform_tables(tables, f"{scratch}/violations")
    report = spark.read.parquet(f"{scratch}/violations")
    assert report.count() == 15 and report.where(F.col("violations") > 0).count() > 0
    clean = {"deals": seed_deals(spark)}
    assert conform_tables(clean, f"{scratch}/clean").where(F.col("violations") > 0).count() == 0
