"""Raw insert rows: the load rules, whole-batch acceptance, once-only loads and incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from compare import same_rows
from fixtures import UTC, inserts_of, seed_deals
from pyspark.sql import functions as F

from dealflow.functions.rules import coerced_columns, failing_rules
from dealflow.operators import inserts as I
from dealflow.operators import reports as R
from dealflow.plans import loads as L

T0 = dt.datetime(2025, 3, 10, 1, 30, tzinfo=UTC)


def one_row(spark, **values):
    base = dict(sale_id="7", product="prod1", region="North", amount="100", stage="Proposal",
                customer_name="Acme", sale_date="2025-03-01", status="Open")
    base.update(values)
    row = (1, 1, T0, base["sale_id"], base["product"], base["region"], base["amount"], base["stage"],
           base["customer_name"], base["sale_date"], base["status"])
    return inserts_of(spark, [row])


def rules_of(spark, **values):
    return one_row(spark, **values).select(failing_rules()).first()[0]


def coerced(spark, **values):
    return one_row(spark, **values).select(*coerced_columns()).first()


@pytest.mark.parametrize("values,rules", [
    ({}, []),
    ({"sale_id": None}, ["sale_id:null"]),
    ({"sale_id": "12a"}, ["sale_id:format"]),
    ({"sale_id": " 12"}, ["sale_id:format"]),
    ({"sale_id": "12\n"}, ["sale_id:format"]),
    ({"amount": "12\n"}, ["amount:format"]),
    ({"sale_date": "2025-03-01\n"}, ["sale_date:format"]),
    ({"sale_id": "9223372036854775808"}, ["sale_id:format"]),
    ({"sale_id": "-9223372036854775808"}, []),
    ({"product": "p" * 51}, ["product:length"]),
    ({"product": "é" * 50}, []),
    ({"region": "r" * 21}, ["region:length"]),
    ({"amount": "TBD"}, ["amount:format"]),
    ({"amount": ".5"}, ["amount:format"]),
    ({"amount": "5."}, ["amount:format"]),
    ({"amount": "1e5"}, ["amount:format"]),
    ({"amount": "12345678901"}, ["amount:range"]),
    ({"amount": "9999999999.995"}, ["amount:range"]),
    ({"amount": "-9999999999.994"}, []),
    ({"amount": "000000000000001.5"}, []),
    ({"amount": None, "sale_date": None, "product": None}, []),
    ({"stage": "s" * 31}, ["stage:length"]),
    ({"customer_name": "c" * 101}, ["customer_name:length"]),
    ({"sale_date": "2025-02-30"}, ["sale_date:format"]),
    ({"sale_date": "03/15/2025"}, ["sale_date:format"]),
    ({"sale_date": "2025-3-01"}, ["sale_date:format"]),
    ({"sale_date": "CURRENT_DATE() -3"}, ["sale_date:format"]),
    ({"sale_date": "CURRENT_DATE() - 3"}, []),
    ({"status": "s" * 21}, ["status:length"]),
    ({"sale_id": None, "amount": "TBD", "status": "x" * 30}, ["sale_id:null", "amount:format", "status:length"]),
])
def test_rules_in_order(spark, values, rules):
    assert rules_of(spark, **values) == rules


@pytest.mark.parametrize("raw,value", [("85000", "85000.00"), ("850.5", "850.50"), ("1234.567", "1234.57"),
                                       ("1234.565", "1234.57"), ("-1234.565", "-1234.57"), ("0.004", "0.00"),
                                       ("9999999999.994", "9999999999.99")])
def test_amount_rounds_half_away_from_zero(spark, raw, value):
    assert coerced(spark, amount=raw)["amount"] == D(value)


def test_relative_date_counts_back_from_the_utc_load_day(spark):
    assert coerced(spark, sale_date="CURRENT_DATE() - 3")["sale_date"] == dt.date(2025, 3, 7)
    assert coerced(spark, sale_date="2024-02-29")["sale_date"] == dt.date(2024, 2, 29)


def _batch(bid, loaded, rows):
    return [(bid, i + 1, loaded, *r) for i, r in enumerate(rows)]


GOOD = ("1", "prod1", "North", "100", "Proposal", "Acme", "2025-03-01", "Closed")
GOOD2 = ("2", "prod2", "South", "50.5", "Proposal", "Beta", "CURRENT_DATE() - 40", "Open")
BAD = ("x", "prod1", "North", "100", "Proposal", "Acme", "2025-03-01", "Open")


def sample_inserts(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=5), T0 + dt.timedelta(days=2)
    rows = (_batch(1, t1, [GOOD, GOOD2]) + _batch(2, t2, [GOOD, BAD]) + _batch(1, t1, [GOOD, GOOD2])
            + _batch(3, t3, [GOOD, GOOD2]))
    return inserts_of(spark, rows)


def test_whole_batches_accepted_once(spark):
    accepted = I.accepted_rows(sample_inserts(spark)).orderBy("batch_id", "row_no").collect()
    assert [(r["batch_id"], r["row_no"]) for r in accepted] == [(1, 1), (1, 2), (3, 1), (3, 2)]
    assert accepted[1]["amount"] == D("50.50") and accepted[1]["sale_date"] == dt.date(2025, 1, 29)
    quarantined = I.rejected_rows(sample_inserts(spark)).orderBy("row_no").collect()
    assert [(r["batch_id"], r["failing_rules"]) for r in quarantined] == [(2, []), (2, ["sale_id:format"])]


def test_batch_audit(spark):
    audit = {r["batch_id"]: r for r in I.batch_audit(sample_inserts(spark)).collect()}
    assert (audit[1]["rows"], audit[1]["accepted"], audit[1]["first_rule"]) == (2, True, None)
    assert (audit[2]["bad_rows"], audit[2]["first_bad_row"], audit[2]["first_rule"]) == (1, 2, "sale_id:format")


def test_rerun_batches(spark):
    reruns = [tuple(r) for r in I.rerun_batches(sample_inserts(spark)).collect()]
    assert reruns == [(3, 1, 2, T0.replace(tzinfo=None) + dt.timedelta(days=2))]


def test_back_dated_loads(spark):
    rows = I.back_dated_loads(sample_inserts(spark), 30).collect()
    assert [(r["load_month"], r["region"], r["rows"], r["max_lag_days"]) for r in rows] == [
        (dt.date(2025, 3, 1), "South", 2, 40)]  # relative dates resolve against each batch's own load day


def test_upsert_latest_load_wins_and_counts_versions(spark):
    table = {r["sale_id"]: r for r in I.upsert_by_sale_id(sample_inserts(spark)).collect()}
    assert table[1]["batch_id"] == 3 and table[1]["versions"] == 2
    shuffled = I.upsert_by_sale_id(sample_inserts(spark).repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, table.values()))


def test_load_job_loads_each_batch_once(spark, scratch):
    inserts = sample_inserts(spark)
    first = L.load_insert_batches(spark, inserts, scratch)
    assert first.count() == 4
    again = L.load_insert_batches(spark, inserts, scratch)
    assert again.count() == 0
    assert L.loaded_rows(spark, scratch).count() == 4
    assert spark.read.parquet(*[f"{scratch}/runs/{r}/quarantine" for r, _ in L.committed_runs(spark, scratch)]
                              ).count() == 2


def test_uncommitted_run_is_ignored_and_redone(spark, scratch):
    inserts = sample_inserts(spark)
    # A run that stopped after writing its rows but before its commit record.
    L.decide_batches(spark, inserts, f"{scratch}/runs/stopped")
    assert L.loaded_rows(spark, scratch) is None
    assert L.load_insert_batches(spark, inserts, scratch).count() == 4
    assert L.loaded_rows(spark, scratch).count() == 4


def test_incremental_runs_in_chunks_equal_one_run(spark, scratch, sf001):
    from dealflow.sources.tables import load_deals, load_table
    deals, inserts = load_deals(spark, sf001), load_table(spark, sf001, "deal_inserts")
    one, many = f"{scratch}/one", f"{scratch}/many"
    whole = L.incremental_refresh(spark, deals, inserts, one)
    L.decide_batches(spark, inserts, f"{many}/runs/stopped")  # a stopped run leaves files but no commit
    parts = 0
    while True:
        out = L.incremental_refresh(spark, deals, inserts, many, max_batches=70)
        parts += 1
        if L.committed_runs(spark, many) and spark.read.parquet(
                f"{many}/runs/{L.committed_runs(spark, many)[-1][0]}/rows").count() == 0:
            break
    assert parts >= 3
    assert same_rows(out, whole)
    from dealflow.sources.snapshots import published_version
    for snap in ("by_region", "by_product"):
        texts = []
        for root in (one, many):
            folder = f"{published_version(spark, root)}/{snap}"
            part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
            texts.append(open(os.path.join(folder, part)).read())
        assert texts[0] == texts[1]
    exact = R.region_totals(L.current_deals(spark, deals, one))
    assert same_rows(exact, whole)


def test_loads_and_refreshes_share_a_store_and_reach_the_live_report(spark, scratch):
    deals, inserts = seed_deals(spark), sample_inserts(spark)
    day = dt.date(2000, 1, 1)
    L.load_insert_batches(spark, inserts, scratch, max_batches=1)
    L.incremental_refresh(spark, deals, inserts, scratch, max_batches=1)
    L.load_insert_batches(spark, inserts, scratch)
    report = L.incremental_refresh(spark, deals, inserts, scratch)
    everything = deals.unionByName(I.accepted_rows(inserts).select(*I.DEAL_COLUMNS))
    assert same_rows(report, R.region_totals(everything))
    assert same_rows(R.last_month_sales(L.current_deals(spark, deals, scratch), day), R.last_month_sales(everything, day))


def test_merging_again_changes_nothing(spark, scratch):
    inserts = sample_inserts(spark)
    first = L.merge_deals(spark, inserts, scratch)
    assert same_rows(first, I.upsert_by_sale_id(inserts))
    assert same_rows(L.merge_deals(spark, inserts, scratch), first)


def test_as_known_at_law(spark, sf001):
    from dealflow.sources.tables import load_deals, load_table
    deals, inserts = load_deals(spark, sf001), load_table(spark, sf001, "deal_inserts")
    last = inserts.agg(F.max("loaded_at")).first()[0]
    late = R.region_totals(I.deals_as_known_at(deals, inserts, last + dt.timedelta(days=1)))
    everything = R.region_totals(deals.unionByName(I.accepted_rows(inserts).select(*I.DEAL_COLUMNS)))
    assert same_rows(late, everything)
    early = R.region_totals(I.deals_as_known_at(deals, inserts, dt.datetime(2000, 1, 1, tzinfo=UTC)))
    assert same_rows(early, R.region_totals(deals))


def test_lag_by_region_deltas(spark):
    deals = seed_deals(spark)
    inserts = sample_inserts(spark)
    lag = {r["region"]: r for r in I.lag_by_region(deals, inserts, T0 + dt.timedelta(days=3),
                                                   T0 + dt.timedelta(days=1)).collect()}
    assert lag["North"]["delta_deals"] == 1 and lag["North"]["delta_total"] == D("100.00")
    assert lag["South"]["cached_deals"] == 5 and lag["South"]["live_deals"] == 6


def test_values_that_move_between_neighbouring_columns_are_no_rerun(spark):
    row = lambda batch, product, region: (batch, 1, T0, "1", product, region, "5", "s", "c", "2025-01-01", "Open")
    assert I.rerun_batches(inserts_of(spark, [row(1, "A", None), row(2, None, "A")])).count() == 0
    assert I.rerun_batches(inserts_of(spark, [row(1, "A", None), row(2, "A", None)])).count() == 1
