"""Physical plans: pushed filters, pruned columns, one scan per refresh, no Python in core reports,
no nested-loop or cartesian joins anywhere."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from dealflow import runs
from dealflow.operators import names as N
from dealflow.operators import reports as R
from dealflow.plans.mart import sales_mart
from dealflow.plans.refresh import both_reports
from dealflow.sources.tables import load_deals, load_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trailing_month_filters_reach_the_scan(spark, sf001):
    text = plan(R.last_month_sales(load_deals(spark, sf001), dt.date(2026, 6, 30), "Kelpa Payroll"))
    assert "PushedFilters: [IsNotNull(sale_date), IsNotNull(product), GreaterThanOrEqual(sale_date,2026-05-30)" in text
    assert "EqualTo(product,Kelpa Payroll)" in text
    assert "ReadSchema: struct<product:string,region:string,amount:decimal(12,2),sale_date:date,status:string>" in text


def test_region_report_reads_only_its_columns(spark, sf001):
    text = plan(R.region_totals(load_deals(spark, sf001)))
    assert "ReadSchema: struct<region:string,amount:decimal(12,2),status:string>" in text
    assert "partial_sum(amount" in text  # aggregated on the map side before the shuffle


def test_request_reports_read_only_their_columns(spark, sf001):
    text = plan(runs.approx_latency_percentiles(spark, sf001))
    assert "ReadSchema: struct<request_id:string,route:string,duration_ms:int>" in text


def test_refresh_scans_deals_once(spark, sf001):
    text = plan(both_reports(load_deals(spark, sf001)))
    assert len(re.findall(r"\(\d+\) Scan parquet", text)) == 1 and "Expand" in text


@pytest.mark.parametrize("name, scans", [("totals_cube", 1), ("top_deals_per_region", 1), ("trailing_month_series", 1),
                                         ("median_deal_size_by_product", 2)])
def test_reports_scan_deals_no_more_than_needed(spark, sf001, name, scans):
    text = plan(getattr(runs, name)(spark, sf001))
    assert len(re.findall(r"\(\d+\) Scan parquet", text)) == scans


def test_top_deals_are_limited_before_the_shuffle(spark, sf001):
    text = plan(runs.top_deals_per_region(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["region_totals", "product_totals", "product_region_totals", "last_month_sales",
                                  "summary_totals", "totals_cube", "monthly_by_region", "trailing_month_series",
                                  "request_replay_last_month", "top_deals_per_region", "load_batch_audit"])
def test_core_reports_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(runs, name)(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("name", ["request_replay_last_month", "trailing_month_series", "deal_account_fuzzy_match",
                                  "industry_totals", "new_vs_repeat_customers", "customer_region_mismatch",
                                  "dormant_accounts", "snapshot_lag_by_region", "region_share"])
def test_no_pairwise_joins(spark, sf001, name):
    text = plan(getattr(runs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["deal_account_fuzzy_match", "account_name_resolution", "product_name_resolution",
                                  "account_key_totals", "account_name_components", "clean_region_totals",
                                  "column_value_audit"])
def test_python_keys_run_on_distinct_values_only(spark, sf001, name):
    lines = plan(getattr(runs, name)(spark, sf001)).split("\n\n\n")[0].splitlines()
    python_steps = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert python_steps
    for i in python_steps:
        assert "Aggregate" in lines[i + 1] or "Union" in lines[i + 1], lines[i + 1]
        assert "Scan" not in lines[i + 1]


def test_spelling_neighbourhoods_are_not_broadcast(spark, scratch):
    spark.createDataFrame([("acme", "acne")], "a string, b string").write.parquet(f"{scratch}/names")  # small, so Spark would broadcast it
    names = spark.read.parquet(f"{scratch}/names")
    text = plan(N._within(names.select("a"), names.select("b"), "a", "b", 2))
    assert "SortMergeJoin" in text and "BroadcastExchange" not in text


def test_the_mart_moves_deals_once(spark, sf001):
    text = plan(sales_mart(*[load_table(spark, sf001, t) for t in ("deals", "products", "accounts")]))
    # Besides deals: products by key, accounts by key and accounts to their customer's deals.
    assert len(re.findall(r"[ -]Exchange \(\d+\)", text.split("\n\n\n")[0])) == 4


def test_distinct_deals_are_counted_after_the_shuffle(spark, sf001):
    tree = plan(runs.distinct_deals(spark, sf001)).split("\n\n\n")[0]
    assert "HashAggregate" not in tree.split("Exchange")[1]


def test_duplicate_sale_ids_move_no_texts(spark, sf001):
    text = plan(runs.duplicate_sale_ids(spark, sf001))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert len(moved) == 1 and "product" not in moved[0] and "customer_name" not in moved[0]


def test_column_values_are_counted_by_place(spark, sf001):
    keys = re.findall(r"Keys \[\d+\]: \[.*value#.*\]", plan(runs.column_profile(spark, sf001)))
    assert keys and all(k.startswith("Keys [2]: [place#") for k in keys)
