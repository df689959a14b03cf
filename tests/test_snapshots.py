"""Snapshot refresh, strict snapshot reads, the dashboard panels and money formatting."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from fixtures import SEED_DAY, deals_of, edge_deals, empty, seed_deals, seed_totals
from pyspark.sql import functions as F

from dealflow.functions.money import format_currency
from dealflow.operators import reports as R
from dealflow.plans import refresh as RF
from dealflow.plans.dashboard import dashboard_panels
from dealflow.sources.snapshots import latest_publication, read_snapshot, write_snapshot


def _text(path):
    part = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(path, part[0])) as fh:
        return fh.read()


def test_refresh_writes_ordered_arrays_and_counts(spark, scratch):
    counts = RF.refresh_snapshots(edge_deals(spark), scratch).collect()
    assert [tuple(r) for r in counts] == [(3, 4)]
    region = _text(RF.snapshot_path(spark, scratch, "region")).strip()
    assert region.startswith('[{"region":"X","total_amount":17.00,"deal_count":4,"avg_deal_size":5.666667,')
    assert '{"region":"Y","total_amount":null,"deal_count":1,"avg_deal_size":null,"closed_amount":null,' in region
    assert region.index('"region":null') < region.index('"region":"Y"')  # null totals last


def test_refresh_twice_gives_identical_snapshots(spark, scratch):
    RF.refresh_snapshots(seed_deals(spark), scratch)
    first = _text(RF.snapshot_path(spark, scratch, "product"))
    RF.refresh_snapshots(seed_deals(spark), scratch)
    assert _text(RF.snapshot_path(spark, scratch, "product")) == first


def test_refresh_of_empty_deals(spark, scratch):
    assert [tuple(r) for r in RF.refresh_snapshots(empty(spark), scratch).collect()] == [(0, 0)]
    assert _text(RF.snapshot_path(spark, scratch, "region")).strip() == "[]"
    assert RF.read_region_report(spark, scratch).count() == 0


def test_snapshot_reads_as_doubles_and_round_trips(spark, scratch):
    RF.refresh_snapshots(seed_deals(spark), scratch)
    cached = RF.read_region_report(spark, scratch)
    assert dict(cached.dtypes)["total_amount"] == "double"
    exact = [tuple(r) for r in RF.read_region_report(spark, scratch, exact=True).collect()]
    assert exact == [tuple(r) for r in R.region_totals(seed_deals(spark)).collect()]


def test_snapshot_lags_until_the_next_refresh(spark, scratch):
    deals = seed_deals(spark)
    RF.refresh_snapshots(deals, scratch)
    more = deals.unionByName(deals_of(spark, [(99, "Kelda", "Inland", D("200000"), "s", "c", SEED_DAY, "Closed")]))
    before = R.last_month_sales(deals, SEED_DAY).agg(F.sum("deal_count")).first()[0]
    assert R.last_month_sales(more, SEED_DAY).agg(F.sum("deal_count")).first()[0] == before + 1
    cached = lambda: RF.read_region_report(spark, scratch).where(F.col("region") == "Inland").first()["total_amount"]
    assert cached() == 3468.0
    RF.refresh_snapshots(more, scratch)
    assert cached() == 203468.0


@pytest.mark.parametrize("content", [
    '[{"region":"X","total_amount":1.0,"deal_count":1',            # truncated
    'not json at all',                                              # unparsable
    '[{"REGION":"X","total_amount":1.0,"deal_count":1}]',           # key differs in case
])
def test_bad_snapshot_fails(spark, scratch, content):
    folder = f"{scratch}/by_region"
    os.makedirs(folder)
    with open(f"{folder}/part-00000.txt", "w") as fh:
        fh.write(content)
    with pytest.raises(Exception):
        read_snapshot(spark, folder, "region").collect()


def test_report_that_lost_lines_or_files_fails(spark, scratch):
    deals = seed_deals(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the snapshot has several files
    try:
        RF.refresh_snapshots(deals, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    folder, records = latest_publication(spark, scratch)
    parts = {p: open(f"{folder}/by_region/{p}").read() for p in sorted(os.listdir(f"{folder}/by_region")) if p.startswith("part-")}
    lines = [line for text in parts.values() for line in text.splitlines()]
    assert records["by_region"] == len(lines) == 4 and sum(map(bool, parts.values())) > 1
    for kept in range(4):  # cut after every line, down to a file of zero bytes
        os.makedirs(f"{scratch}/cut{kept}")
        with open(f"{scratch}/cut{kept}/part-0.txt", "w") as out:
            out.write("\n".join(lines[:kept]))
        with pytest.raises(Exception, match="truncated"):
            read_snapshot(spark, f"{scratch}/cut{kept}", "region").collect()
    for lost in [p for p, text in parts.items() if text]:
        for p, text in parts.items():
            os.makedirs(f"{scratch}/without-{lost}", exist_ok=True)
            if p != lost:
                with open(f"{scratch}/without-{lost}/{p}", "w") as out:
                    out.write(text)
        with pytest.raises(Exception, match="truncated"):
            read_snapshot(spark, f"{scratch}/without-{lost}", "region", records=records["by_region"]).count()


def test_missing_snapshot_fails(spark, scratch):
    with pytest.raises(Exception):
        read_snapshot(spark, f"{scratch}/nothing_here", "region").collect()


def test_consistency_check(spark, scratch):
    RF.refresh_snapshots(edge_deals(spark), scratch)
    row = RF.snapshot_consistency(spark, scratch).first()
    assert (row["region_total"], row["region_deals"], row["consistent"]) == (D("18.00"), 6, True)


def test_cluster_job_writes_the_same_snapshots(spark, scratch, sf001):
    a, b = f"{scratch}/daily", f"{scratch}/cluster"
    from dealflow.sources.tables import load_deals
    RF.refresh_snapshots(load_deals(spark, sf001), a)
    out = RF.cluster_refresh_job(spark, ["--source-format", "parquet", "--source-option",
                                         f"path={sf001}/deals.parquet", "--output", b]).first()
    assert out["rows_read"] == load_deals(spark, sf001).count()
    for report in ("region", "product"):
        assert _text(RF.snapshot_path(spark, a, report)) == _text(RF.snapshot_path(spark, b, report))
    assert spark.read.json(f"{b}/_commits").count() == 1


@pytest.mark.parametrize("value,text", [("2.50", "$3"), ("1234.50", "$1,235"), ("-1234.50", "-$1,235"),
                                        (None, "$0"), ("-0.40", "-$0"), ("1000000.49", "$1,000,000")])
def test_currency_text(spark, value, text):
    df = spark.createDataFrame([(D(value) if value else None,)], "v decimal(22,2)")
    assert df.select(format_currency("v")).first()[0] == text


def test_dashboard_has_four_panels(spark, scratch):
    RF.refresh_snapshots(seed_deals(spark), scratch)
    panels = dashboard_panels(spark, seed_deals(spark), scratch, SEED_DAY).collect()
    by = {}
    for r in panels:
        by.setdefault(r["panel"], []).append(r)
    assert sorted(by) == ["by_product", "by_region", "last_month", "summary"]
    assert len(by["by_region"]) == 4 and len(by["by_product"]) == 3
    assert len(by["last_month"]) == len(seed_totals("product", "region", since=dt.date(2024, 6, 15)))
    summary = by["summary"][0]
    assert (summary["deal_count"], summary["total_amount"], summary["closed_amount"], summary["open_amount"]) == (
        11, "$32,909", "$28,351", "$4,559")
    assert summary["avg_deal_size"] is None and summary["region"] is None
    assert by["by_region"][0]["avg_deal_size"] == "$4,041"
    assert all(r["open_amount"] is None for r in by["last_month"])


def test_a_snapshot_over_many_files_is_one_array(spark, scratch):
    report = spark.range(500).select(
        F.concat(F.lit("r"), "id").alias("region"), (F.col("id") % 50).cast("decimal(22,2)").alias("total_amount"),
        F.lit(1).cast("long").alias("deal_count"), F.lit(None).cast("decimal(16,6)").alias("avg_deal_size"),
        *[F.lit(0).cast("decimal(22,2)").alias(c) for c in ("closed_amount", "open_amount")])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows end in one file
    try:
        write_snapshot(report, f"{scratch}/many", ["region"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    parts = sorted(f for f in os.listdir(f"{scratch}/many") if f.startswith("part-"))
    assert len(parts) > 1
    records = json.loads("".join(open(f"{scratch}/many/{p}").read() for p in parts))
    back = read_snapshot(spark, f"{scratch}/many", "region", exact=True).collect()
    expected = report.orderBy(F.desc("total_amount"), "region").collect()
    assert [r["region"] for r in records] == [r["region"] for r in back] == [r["region"] for r in expected]


def test_unfinished_publication_is_not_seen(spark, scratch):
    from dealflow.sources.snapshots import VERSIONS
    RF.refresh_snapshots(seed_deals(spark), scratch)
    before = [tuple(r) for r in RF.read_region_report(spark, scratch).collect()]
    # A later run wrote its region snapshot and then stopped before publishing.
    write_snapshot(R.region_totals(edge_deals(spark)), f"{scratch}/{VERSIONS}/v-stopped/by_region", ["region"])
    assert [tuple(r) for r in RF.read_region_report(spark, scratch).collect()] == before
    RF.refresh_snapshots(edge_deals(spark), scratch)
    assert RF.read_region_report(spark, scratch).count() == 3
    assert RF.read_product_report(spark, scratch).count() == 4
