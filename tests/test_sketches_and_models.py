"""Approximate answers within their stated error, and the close model's holdout quality."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import math

import pytest
from fixtures import accounts_of, deals_of
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.operators import models
from dealflow.operators import ranking as RK
from dealflow.sources.tables import load_deals, load_table


@pytest.fixture(scope="module")
def deals(spark, sf001):
    return load_deals(spark, sf001).cache()


def test_approx_distinct_within_five_percent(deals):
    exact = {r["region"]: r["distinct_customers"] for r in RK.distinct_customers_by_region(deals).collect()}
    for r in RK.approx_distinct_customers_by_region(deals).collect():
        e = exact[r["region"]]
        assert abs(r["distinct_customers"] - e) <= (1 if e < 20 else 0.05 * e)


def _rank_error_ok(df, key, value, got, quantiles, slack):
    ranked = df.where(F.col(value).isNotNull()).select(key, value)
    rows = {}
    for r in ranked.collect():
        rows.setdefault(r[key], []).append(r[value])
    for row in got:
        vals = sorted(rows.get(row[key], []))
        n = len(vals)
        for name, q in quantiles:
            v = row[name]
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack * n + 1e-9


def test_approx_quantiles_rank_error(deals):
    got = RK.approx_quantiles_by(deals).collect()
    _rank_error_ok(deals, "product", "amount", got, [("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)], 0.01)


def test_approx_top_customers_bounds(deals):
    n = deals.count()
    exact = {r["customer_name"]: r["c"] for r in deals.where(F.col("customer_name").isNotNull())
             .groupBy("customer_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = RK.approx_top_by_count(deals.repartition(8), "customer_name", 20, counters=200).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["deal_count_est"] - exact[r["customer_name"]]) <= n / 201
    twentieth = sorted(exact.values(), reverse=True)[19]
    names = {r["customer_name"] for r in got}
    assert all(name in names for name, c in exact.items() if c > twentieth + 0.002 * n + n / 201)


def test_exact_median_and_percentiles_match_python(spark, sf001, deals):
    med = {r["product"]: r["median_amount"] for r in RK.median_by(deals).collect()}
    vals = {}
    for r in deals.where(F.col("amount").isNotNull()).select("product", "amount").collect():
        vals.setdefault(r[0], []).append(r[1])
    for product, v in vals.items():
        v.sort()
        k = len(v)
        assert med[product] == (v[(k - 1) // 2] + v[k // 2]) / 2


def test_close_model_quality(spark, sf001, deals):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = models.scored_deals(deals, load_table(spark, sf001, "accounts")).cache()
    holdout = scored.where(F.col("set") == "holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_close", labelCol="label").evaluate(holdout)
    mean_p, share = holdout.agg(F.avg("p_close"), F.avg("label")).first()
    assert auc >= 0.65 and abs(mean_p - share) <= 0.03
    assert scored.where((F.col("p_close") < 0) | (F.col("p_close") > 1)).count() == 0
    assert holdout.where(F.pmod("sale_id", F.lit(5)) != 0).count() == 0
    assert scored.where(F.col("set") == "open").count() > 0


def test_deals_of_one_customer_are_spread_and_not_sorted(spark):
    deals = deals_of(spark, [(i, "p", "r", D(i), "s", "Big", dt.date(2025, 1, 1), "Open") for i in range(1, 801)])
    accounts = accounts_of(spark, [(1, "Big", "Finance", "Large", "r")])
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = models.deal_features(deals, accounts).withColumn("task", F.spark_partition_id()).collect()
        plan = models.deal_features(deals, accounts)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r["sale_id"] for r in rows) == list(range(1, 801))
    assert {(r["industry_f"], r["company_size_f"]) for r in rows} == {("Finance", "Large")}
    assert max(Counter(r["task"] for r in rows).values()) < 500
    assert "SortMergeJoin" not in plan


def test_segments_cover_every_account(spark, sf001, deals):
    accounts = load_table(spark, sf001, "accounts")
    seg = models.account_segments(accounts, deals)
    assert seg.count() == accounts.select("customer_id", "customer_name").distinct().count()
    assert seg.select("segment").distinct().count() >= 2


def test_forecast_has_every_region_and_horizon(spark, deals):
    out = models.monthly_bookings_forecast(deals, horizon=3)
    per = out.groupBy("region").count().collect()
    assert per and all(r["count"] == 3 for r in per)
    assert out.where(F.col("forecast_closed") < 0).count() == 0
    w = Window.partitionBy("region").orderBy("month")
    assert out.withColumn("gap", F.months_between("month", F.lag("month").over(w))).where(
        F.col("gap") != 1).count() == 0


def test_forecast_continues_a_line_and_covers_every_region(spark):
    from fixtures import deals_of
    months = [dt.date(2025 + m // 12, m % 12 + 1, 10) for m in range(18)]
    rows = [(m, "p", "line", D(100 + 10 * m), "s", "c", day, "Closed") for m, day in enumerate(months)]
    rows.append((99, "p", "later", D(5), "s", "c", dt.date(2027, 1, 1), "Closed"))
    out = models.monthly_bookings_forecast(deals_of(spark, rows), as_of=dt.date(2026, 6, 30), horizon=2).collect()
    assert {(r["region"], r["month"]): float(r["forecast_closed"]) for r in out} == {
        ("line", dt.date(2026, 7, 1)): 280.0, ("line", dt.date(2026, 8, 1)): 290.0,
        ("later", dt.date(2026, 7, 1)): 0.0, ("later", dt.date(2026, 8, 1)): 0.0}


def test_weighted_amount_covers_every_open_deal(spark, sf001, deals):
    from dealflow.sources.tables import load_table
    out = {r["region"]: r["open_amount"] for r in models.weighted_open_amount(deals, load_table(spark, sf001, "accounts")).collect()}
    plain = deals.where("status <> 'Closed'").groupBy("region").agg(F.sum("amount").alias("s")).collect()
    assert out == {r["region"]: r["s"] for r in plain}
