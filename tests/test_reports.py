"""Pipeline reports on the sample seed and on odd rows (ordering, nulls, buckets)."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from fixtures import SEED_DAY, deals_of, edge_deals, empty, seed_deals, seed_totals
from pyspark.sql import functions as F

from dealflow.functions.dates import last_day_counted
from dealflow.operators import calendar as C
from dealflow.operators import reports as R


def as_tuples(df):
    return [tuple(r) for r in df.collect()]


def average(total, count):
    return (total / count).quantize(D("0.000001"), ROUND_HALF_UP)


def test_region_report_on_seed_in_order(spark):
    rows = as_tuples(R.region_totals(seed_deals(spark)))
    assert rows == [(r, t, n, average(t, n), c, o) for r, t, n, c, o in seed_totals("region")]
    assert R.region_totals(seed_deals(spark)).schema.simpleString() == (
        "struct<region:string,total_amount:decimal(22,2),deal_count:bigint,avg_deal_size:decimal(16,6),"
        "closed_amount:decimal(22,2),open_amount:decimal(22,2)>")


def test_product_report_on_seed(spark):
    rows = as_tuples(R.product_totals(seed_deals(spark)))
    assert rows == [(p, t, n, average(t, n)) for p, t, n, _, _ in seed_totals("product")]


CUTOFF = dt.date(2024, 6, 15)


def test_last_month_keeps_the_cutoff_day(spark):
    rows = as_tuples(R.last_month_sales(seed_deals(spark), SEED_DAY))
    assert rows == [r[:5] for r in seed_totals("product", "region", since=CUTOFF)]
    assert ("Kelda", "North", D("1250.00"), 1, D("0.00")) in rows  # the deal of the cutoff day, not the day before


def test_last_month_breaks_ties_by_key(spark):
    day = dt.date(2024, 7, 1)
    rows = deals_of(spark, [(i, p, r, D("5"), "s", "c", day, "Open") for i, (p, r) in enumerate([("b", "x"), ("a", "y"), ("a", "x")])])
    assert [r[:2] for r in as_tuples(R.last_month_sales(rows, day))] == [("a", "x"), ("a", "y"), ("b", "x")]


def test_last_month_for_one_product_reports_its_filter(spark):
    rows = as_tuples(R.last_month_sales_endpoint(seed_deals(spark), SEED_DAY, "Kelda"))
    assert rows == [r[:5] + ("Kelda",) for r in seed_totals("product", "region", since=CUTOFF, product="Kelda")]
    for no_filter in (None, "", "All"):
        out = R.last_month_sales_endpoint(seed_deals(spark), SEED_DAY, no_filter)
        assert out.count() == len(seed_totals("product", "region", since=CUTOFF)) and {r["filter"] for r in out.collect()} == {"All"}


@pytest.mark.parametrize("product,expected", [("all", 0), ("x' OR '1'='1", 0), ("O'Neil", 1)])
def test_product_value_is_data_not_query_text(spark, product, expected):
    out = R.last_month_sales(edge_deals(spark), dt.date(2025, 3, 31), product)
    assert out.count() == expected


def test_summary_on_seed_and_on_empty_input(spark):
    assert as_tuples(R.summary_totals(seed_deals(spark))) == seed_totals()
    assert as_tuples(R.summary_totals(empty(spark))) == [(D("0.00"), 0, D("0.00"), D("0.00"))]
    assert as_tuples(R.summary_totals(edge_deals(spark))) == [(D("18.00"), 6, D("10.00"), D("3.00"))]


def test_region_report_edge_rows(spark):
    rows = as_tuples(R.region_totals(edge_deals(spark)))
    assert rows == [
        ("X", D("17.00"), 4, D("5.666667"), D("10.00"), D("2.00")),
        (None, D("1.00"), 1, D("1.000000"), D("0.00"), D("1.00")),
        ("Y", None, 1, None, None, D("0.00")),
    ]


def test_closed_plus_open_plus_null_status_is_total(spark, sf001):
    from dealflow.sources.tables import load_deals
    deals = load_deals(spark, sf001)
    report = R.region_totals(deals).collect()
    null_status = {r["region"]: r["s"] for r in deals.where(F.col("status").isNull())
                   .groupBy("region").agg(F.sum("amount").alias("s")).collect()}
    for r in report:
        parts = (r["closed_amount"] or 0) + (r["open_amount"] or 0) + (null_status.get(r["region"]) or 0)
        assert parts == (r["total_amount"] or 0)


def test_trailing_cutoff_clamps_month_end(spark):
    kept = R.last_month_sales(edge_deals(spark), dt.date(2025, 3, 31))
    assert kept.agg(F.sum("deal_count")).first()[0] == 4  # ids 1, 3, 3 and 6
    assert as_tuples(R.last_month_sales(empty(spark), dt.date(2025, 3, 31))) == []


def test_empty_input_gives_empty_reports(spark):
    for report in (R.region_totals, R.product_totals, R.product_region_totals):
        assert report(empty(spark)).count() == 0


def test_totals_cube_levels_and_grand_row_on_empty(spark):
    cube = R.totals_cube(edge_deals(spark)).collect()
    levels = {r["level"] for r in cube}
    assert levels == {"region", "product", "region_product", "all"}
    grand = [r for r in cube if r["level"] == "all"][0]
    assert grand["deal_count"] == 6 and grand["total_amount"] == D("18.00")
    nulls = [r for r in cube if r["level"] == "region" and r["region"] is None]
    assert len(nulls) == 1 and nulls[0]["deal_count"] == 1
    empty_cube = as_tuples(R.totals_cube(empty(spark)))
    assert empty_cube == [("all", None, None, None, 0, None, None)]


def test_deal_size_bands_bounds(spark):
    rows = deals_of(spark, [(i, "p", "R", D(a) if a is not None else None, "s", "c", dt.date(2025, 1, 1), "Open")
                            for i, a in enumerate(["-5", "0", "9999.99", "10000", "500000", None])])
    got = {(r["band"], r["band_low"], r["band_high"], r["deal_count"]) for r in R.deal_size_bands(rows).collect()}
    assert got == {(0, None, D("0.00"), 1), (1, D("0.00"), D("10000.00"), 2), (2, D("10000.00"), D("50000.00"), 1),
                   (5, D("500000.00"), None, 1), (-1, None, None, 1)}


def test_last_day_counted_matches_brute_force(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 3)]
    df = spark.createDataFrame([(d,) for d in days], "t date")
    got = {r["t"]: r["last"] for r in df.select("t", last_day_counted("t").alias("last")).collect()}
    probe = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(900)], "d date")
    cut = {r["d"]: r["c"] for r in probe.select("d", F.add_months("d", -1).alias("c")).collect()}
    for t in days:
        brute = max(d for d, c in cut.items() if c <= t)
        assert got[t] == brute


def test_trailing_series_slices_equal_single_day_reports(spark):
    deals = edge_deals(spark).unionByName(seed_deals(spark))
    series = C.trailing_month_series(deals, "2024-07-10", "2025-04-05")
    for day in [SEED_DAY, dt.date(2025, 2, 20), dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 31),
                dt.date(2025, 4, 5)]:
        alone = set(as_tuples(R.last_month_sales(deals, day)))
        sliced = set(as_tuples(series.where(F.col("as_of") == day).drop("as_of")))
        assert sliced == alone, day


def test_month_comparisons_need_the_exact_earlier_month(spark):
    rows = deals_of(spark, [
        (1, "p", "R", D("10"), "s", "c", dt.date(2024, 1, 5), "Closed"),
        (2, "p", "R", D("30"), "s", "c", dt.date(2024, 3, 5), "Closed"),
        (3, "p", "R", D("20"), "s", "c", dt.date(2025, 1, 9), "Open"),
    ])
    mom = {r["month"]: r["prev_total"] for r in C.month_over_month_by_product(rows).collect()}
    assert mom[dt.date(2024, 3, 1)] is None  # February had no deals
    yoy = {r["month"]: (r["prior_total"], r["prior_closed"], r["growth"])
           for r in C.year_over_year_by_region(rows).collect()}
    assert yoy[dt.date(2025, 1, 1)] == (D("10.00"), D("10.00"), 1.0)
