"""Jobs that store deals and answer from what they stored, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from compare import same_rows
from fixtures import SEED_DAY, UTC, accounts_of, deals_of, edge_deals, inserts_of, products_of, seed_deals
from pyspark.sql import functions as F

from dealflow.operators.inserts import DEAL_COLUMNS, accepted_rows, report_changes, upsert_by_sale_id
from dealflow.operators.names import customer_cohort_retention
from dealflow.operators.reports import last_month_sales, region_totals
from dealflow.plans import loads, monthly
from dealflow.plans.refresh import read_region_report
from dealflow.plans.warehouse import initial_load
from dealflow.schemas import DEALS
from dealflow.sources.exports import export_records, read_export
from dealflow.sources.tables import load_deals
from dealflow.streaming import inserts as streams


def row(batch, n, amount="10", day="2024-07-14", at=dt.datetime(2024, 7, 15, 9, tzinfo=UTC), region="North", sale_id=None):
    return (batch, n, at, sale_id or str(batch * 10 + n), "Kelda", region, amount, "s", "c", day, "Closed")


@pytest.fixture(scope="module")
def batches(spark):
    """Three batches: a good one, one with an amount beyond the column's limit, one with dates relative to its load."""
    rows = [row(1, 1), row(1, 2, "5.005"), row(2, 1, "7"), row(2, 2, "9999999999.999"), row(3, 1, "20", "CURRENT_DATE() - 3"), row(3, 2, "1", "CURRENT_DATE() - 90")]
    return inserts_of(spark, rows + rows[:1])


def test_live_report_after_loads_in_one_run_or_several(spark, batches, scratch):
    deals, both = seed_deals(spark), seed_deals(spark).unionByName(accepted_rows(batches).select(*DEAL_COLUMNS))
    report = lambda rows, store: loads.live_report_after_load(spark, deals, rows, f"{scratch}/{store}", SEED_DAY)
    expected = last_month_sales(both, SEED_DAY)
    assert expected.where("product = 'Kelda' and region = 'North'").first()["deal_count"] == 1 + 2 + 1
    assert same_rows(report(batches, "one"), expected)
    report(batches.where("batch_id = 3"), "several")
    assert same_rows(report(batches, "several"), expected) and same_rows(report(batches, "several"), expected)


def test_streamed_batches_reach_the_reports_once(spark, batches, scratch):
    deals, store = seed_deals(spark), f"{scratch}/store"
    loads.load_insert_batches(spark, batches.where("batch_id = 3"), store)
    expected = accepted_rows(batches)
    for i, part in enumerate(["row_no = 2", "row_no = 1", "batch_id = 1"]):  # a batch in pieces, then again
        batches.where(part).write.parquet(f"{scratch}/landing/arrival={i}")
        streams.stream_into_store(streams.insert_stream(spark, f"{scratch}/landing/*"), store).awaitTermination()
    assert same_rows(loads.loaded_rows(spark, store).select(expected.columns), expected)
    assert {r["batch_id"] for r in loads.quarantined_rows(spark, store).collect()} == {2}
    keyed = loads.store_keyed_deals(spark, store)
    assert same_rows(keyed, upsert_by_sale_id(batches)) and same_rows(loads.merge_deals(spark, batches, store), keyed)
    assert region_totals(loads.current_deals(spark, deals, store)).agg(F.sum("deal_count")).first()[0] == 11 + 4


def test_stream_reports_survive_an_amount_beyond_the_limit(spark, batches, scratch):
    batches.write.parquet(f"{scratch}/landing/a")
    streams.run_batch_sums(streams.insert_stream(spark, f"{scratch}/landing/*"), f"{scratch}/sums", 30).awaitTermination()
    sums, good = streams.accepted_sums(spark, f"{scratch}/sums"), accepted_rows(batches).select(*DEAL_COLUMNS)
    assert same_rows(streams.region_report(sums), region_totals(good))
    assert {(r["sale_date"].isoformat(), r["deal_count"]) for r in streams.daily_report(sums).collect()} == {("2024-07-14", 2), ("2024-07-12", 1)}


def test_reruns_leave_the_store_alone(spark, scratch):
    at = lambda d: dt.datetime(2024, 7, d, 9, tzinfo=UTC)
    first = [row(1, 1, "10", sale_id="5"), row(1, 2, "7", "CURRENT_DATE() - 1", region="Lone", sale_id="6")]
    again = [(2, r[1], at(20), *r[3:]) for r in first]  # the same batch once more, five days later
    equal = [row(3, 4, "10", at=at(21), sale_id="5")]   # one equal row in a batch of its own
    rows, store = inserts_of(spark, first + again + again + equal), f"{scratch}/store"
    deals = seed_deals(spark).unionByName(accepted_rows(inserts_of(spark, first[:1])).select(*DEAL_COLUMNS))
    expected = deals.unionByName(accepted_rows(rows.where("batch_id != 2")).select(*DEAL_COLUMNS))
    for _ in range(2):  # a second run, with every batch delivered again, changes nothing
        report = loads.roll_back_reruns(spark, deals, rows, store)
        assert same_rows(report.drop("removed_deals", "removed_amount"), region_totals(expected))
        assert {tuple(r) for r in report.select("region", "removed_deals", "removed_amount").where("removed_deals > 0").collect()} == {("North", 1, D("10.00")), ("Lone", 1, D("7.00"))}
        assert same_rows(loads.current_deals(spark, deals, store), expected)
        assert same_rows(read_region_report(spark, store, exact=True), region_totals(expected))
    more = inserts_of(spark, [row(9, 1, "1")])
    both = expected.unionByName(accepted_rows(more).select(*DEAL_COLUMNS))
    assert same_rows(loads.incremental_refresh(spark, deals, more, store), region_totals(both))


def test_initial_load_turns_bad_rows_away_alone(spark, scratch):
    deals = seed_deals(spark).unionByName(deals_of(spark, [(1, None, "r" * 21, None, None, None, None, None), (1, "\u00e9" * 50, None, None, None, None, None, None)] * 2))
    tables = {"deals": deals, "products": products_of(spark, [(1, "p", None, "t" * 21)]), "accounts": accounts_of(spark, [])}
    counts = {tuple(r) for r in initial_load(tables, f"{scratch}/w").collect()}
    assert counts == {("deals", 15, 13, 2), ("products", 1, 0, 1), ("accounts", 0, 0, 0)}
    assert same_rows(load_deals(spark, f"{scratch}/w"), deals.where("region is null or length(region) < 21"))
    with pytest.raises(Exception):  # only a new folder is filled
        initial_load(tables, f"{scratch}/w")


def test_export_gives_every_value_back(spark, scratch):
    odd = deals_of(spark, [(2**63 - 1, 'quo"te\\', " pad\t", D("9999999999.99"), "line\nbreak", "\u540d \U0001f600", dt.date(1999, 1, 2), ""), (-5, "", None, D("-0.10"), None, None, None, None)] * 2)
    export_records(seed_deals(spark), f"{scratch}/x")
    folder = export_records(odd, f"{scratch}/x")
    back = read_export(spark, f"{scratch}/x", DEALS)
    assert dict(back.dtypes)["amount"] == "double"
    assert same_rows(back.withColumn("amount", F.round("amount", 2).cast("decimal(12,2)")), odd)
    text = "".join(open(f"{folder}/{p}").read() for p in os.listdir(folder) if p.startswith("part-"))
    assert text.count('"region":null') == 2 and '"sale_date":"1999-01-02"' in text and '"amount":-0.1,' in text


def test_months_touched_by_a_load_alone_change(spark, batches, scratch):
    store, deals = f"{scratch}/m", seed_deals(spark).unionByName(edge_deals(spark))
    monthly.load_by_month(spark, deals, batches.where("batch_id = 0"), store)
    files = lambda: {(m, f) for m in os.listdir(f"{store}/months") if m.startswith("month=") for f in os.listdir(f"{store}/months/{m}") if f.endswith(".parquet")}
    before = files()
    monthly.load_by_month(spark, deals, batches, store)
    assert {m for m, _ in files() - before} == {"month=2024-07-01", "month=2024-04-01"} and before <= files()
    monthly.load_by_month(spark, deals, batches, store)
    every = deals.unionByName(accepted_rows(batches).select(*DEAL_COLUMNS))
    assert same_rows(monthly.deals_by_month(spark, store).select(*DEAL_COLUMNS), every)
    months = {r["month"]: tuple(r)[1:] for r in monthly.stored_months(spark, store).collect()}
    assert months[None] == (1, 0, None) and months[dt.date(2024, 7, 1)][1] == 3 and months[dt.date(2024, 4, 1)][:2] == (2, 1)
    report = monthly.last_month_from_store(spark, store, SEED_DAY)
    assert same_rows(report, last_month_sales(every, SEED_DAY))
    plan = report._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-06-01" in plan


def test_changes_of_each_refresh(spark):
    day = lambda d, h, s=0: dt.datetime(2024, 7, d, h, 0, s, tzinfo=UTC)
    rows = [row(1, 1, at=day(1, 2)), row(2, 1, "5", at=day(1, 2, 1)), row(2, 2, None, at=day(1, 2, 1), region="New"), row(3, 1, "bad", at=day(2, 1))]
    found = {tuple(r) for r in report_changes(seed_deals(spark), inserts_of(spark, rows)).collect()}
    at = lambda d: day(d, 2).replace(tzinfo=None)
    assert {(r[0].astimezone(UTC).replace(tzinfo=None), *r[1:]) for r in found} == {
        (at(1), "region", "North", 3, D("8570.50"), 1, D("10.00"), False), (at(1), "product", "Kelda", 6, D("16496.25"), 1, D("10.00"), False),
        (at(2), "region", "North", 4, D("8575.50"), 1, D("5.00"), False), (at(2), "region", "New", 1, None, 1, D("0.00"), True),
        (at(2), "product", "Kelda", 8, D("16501.25"), 2, D("5.00"), False)}


def test_cohorts_merge_spellings(spark):
    deal = lambda name, day, amount: (1, "p", "r", amount and D(amount), "s", name, day and dt.date.fromisoformat(day), "Open")
    rows = [deal("Acme Co", "2024-01-31", "1"), deal(" ACME  co", "2024-03-01", None), deal("\uff21cme Co", "2024-03-09", None), deal("Brell", "2024-01-02", "4"),
            deal("Brell", "2025-01-02", "2"), deal(" ", "2024-01-01", "9"), deal("Brell", None, "9")]
    jan = dt.date(2024, 1, 1)
    assert {tuple(r) for r in customer_cohort_retention(deals_of(spark, rows)).collect()} == {
        (jan, 0, 2, 2, 1.0, 2, D("5.00")), (jan, 2, 1, 2, 0.5, 2, None), (jan, 12, 1, 2, 0.5, 1, D("2.00"))}
