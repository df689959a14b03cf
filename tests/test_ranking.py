"""Exact medians and top-k per group against brute force on made-up values with odd shapes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from fixtures import deals_of
from pyspark.sql import functions as F

from dealflow.operators import ranking as RK


def _rows(values_by_product):
    rows, i = [], 0
    for product, values in values_by_product.items():
        for v in values:
            i += 1
            rows.append((i, product, "R" if i % 3 else None, v, "s", f"c{i % 5}", dt.date(2025, 1, 1 + i % 28),
                         "Closed" if i % 2 else "Open"))
    return rows


def test_median_brute_force(spark):
    rng = random.Random(5)
    values = {
        "powers": [D(2 ** e) for e in range(-6, 30)] + [D("0.01"), D("1024.00"), D("1023.99")],
        "signs": [D(rng.randint(-10 ** 6, 10 ** 6)) / 100 for _ in range(301)] + [D(0)] * 7,
        "same": [D("5.00")] * 10,
        "one": [D("-3.33")],
        "two": [D("0.01"), D("0.02")],
        None: [D(rng.randint(1, 10 ** 12)) / 100 for _ in range(200)],
        "none": [None, None],
    }
    deals = deals_of(spark, _rows(values))
    got = {r["product"]: (r["amounts"], r["median_amount"]) for r in RK.median_by(deals).collect()}
    for product, vals in values.items():
        present = sorted(v for v in vals if v is not None)
        n = len(present)
        want = None if n == 0 else ((present[(n - 1) // 2] + present[n // 2]) / 2).quantize(D("0.001"))
        assert got[product] == (n, want), product


def test_top_k_brute_force_with_ties(spark):
    rng = random.Random(9)
    vals = {"a": [D(rng.choice([100, 200, 300, 300, 300])) for _ in range(500)],
            "b": [D("7.00")] * 40, "c": [D(rng.randint(1, 10 ** 6)) for _ in range(3)]}
    deals = deals_of(spark, _rows(vals)).withColumn("region", F.col("product"))
    got = [tuple(r) for r in RK.top_deals_per_region(deals, 10).orderBy("region", "rank").collect()]
    rows = sorted(deals.collect(), key=lambda r: (r["region"], -r["amount"], r["sale_id"]))
    want = []
    for region in sorted(vals):
        mine = [r for r in rows if r["region"] == region][:10]
        want += [(region, i + 1, r["sale_id"], r["product"], r["customer_name"], r["amount"], r["sale_date"],
                  r["status"]) for i, r in enumerate(mine)]
    assert got == want
