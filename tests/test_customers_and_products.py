"""Bundles, cross-selling, search index, outliers, the mart and active customers against plain Python over the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D
from fractions import Fraction
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from fixtures import accounts_of, deals_of, edge_deals, empty, products_of

from dealflow.functions.text import clean_text
from dealflow.operators import anomalies, baskets
from dealflow.operators.suggestions import search_suggestions
from dealflow.plans import activity, mart
from dealflow.sources.tables import load_table


def key(name):
    return clean_text(name, True)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {name: load_table(spark, odd, name) for name in ("deals", "products", "accounts")}


@pytest.fixture(scope="module")
def rows(tables):
    return tables["deals"].collect()


@pytest.fixture(scope="module")
def bought(rows, tables):
    """(customer, month, product) of closed deals of catalogue products."""
    catalogue = {key(r["product_name"]) for r in tables["products"].collect()} - {None}
    found = {(key(r["customer_name"]), r["sale_date"] and r["sale_date"].replace(day=1), key(r["product"])) for r in rows if r["status"] == "Closed"}
    return {f for f in found if f[0] is not None and f[2] in catalogue}


def test_bundles(tables, bought):
    held = defaultdict(set)
    for customer, month, product in bought:
        if month:
            held[customer, month].add(product)
    counts = Counter(s for items in held.values() for n in (1, 2, 3, 4) for s in combinations(sorted(items), n))
    least = max(20, -(-len(held) * 2 // 100))
    share = {s: n / len(held) for s, n in counts.items()}
    want = {s: (n, share[s], share[s] / np.prod([share[i,] for i in s])) for s, n in counts.items() if len(s) > 1 and n >= least}
    got = {tuple(r["products"]): r for r in baskets.product_bundles(tables["deals"], tables["products"]).collect()}
    assert want and {s for s in got if len(s) <= 4} == set(want)
    assert all((got[s]["baskets"], got[s]["support"], got[s]["lift"]) == (n, pytest.approx(p), pytest.approx(x)) for s, (n, p, x) in want.items())


def test_equal_baskets_are_searched_once(spark):
    counts = {("a", "b", "c"): 10**9, ("a", "c"): 5, ("b", "d"): 4, ("c",): 3}
    found = baskets.frequent_sets(spark.createDataFrame([(list(k), n) for k, n in counts.items()], "items array<string>, n long"), 5)
    got = {tuple(r["products"]): r["baskets"] for sets in found for r in sets.collect()}
    sets = {s for items in counts for n in (1, 2, 3) for s in combinations(items, n)}
    want = {s: sum(n for items, n in counts.items() if set(s) <= set(items)) for s in sets}
    assert got == {s: n for s, n in want.items() if n >= 5}


def test_bundles_without_baskets(spark, tables):
    assert baskets.product_bundles(empty(spark), tables["products"]).count() == 0
    assert baskets.cross_sell_recommendations(empty(spark), tables["products"]).count() == 0


def test_cross_selling(tables, bought):
    owned, buyers = defaultdict(set), defaultdict(set)
    for customer, _, product in bought:
        owned[customer].add(product)
        buyers[product].add(customer)
    share = {(b, p): Fraction(len(buyers[b] & buyers[p]), len(buyers[b])) for b in buyers for p in buyers}
    want = set()
    for customer, have in owned.items():
        offers = [min((-share[b, p], p, b) for b in have) for p in buyers if p not in have]
        want |= {(customer, i + 1, p, float(-s), b) for i, (s, p, b) in enumerate(sorted(o for o in offers if o[0])[:3])}
    got = baskets.cross_sell_recommendations(tables["deals"], tables["products"]).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_search_index(tables, rows):
    counts = Counter((kind, key(r[column])) for r in rows for kind, column in (("customer", "customer_name"), ("product", "product")) if key(r[column]))
    index = defaultdict(list)
    for (kind, name), n in counts.items():
        words = name.split(" ")
        tails = [" ".join(words[i:]) for i in range(len(words))]
        for prefix in {t[:i] for t in tails for i in range(1, len(t) + 1)}:
            if not prefix.endswith(" "):
                index[prefix].append((-n, kind, name))
    want = {(prefix, i + 1, kind, name, -n) for prefix, found in index.items() for i, (n, kind, name) in enumerate(sorted(found)[:10])}
    got = search_suggestions(tables["deals"]).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_outliers(tables, rows):
    amounts = defaultdict(list)
    for r in rows:
        if r["amount"] is not None and r["amount"] > 0:
            amounts[key(r["product"])].append(r["amount"])
    typical = {k: median(v) for k, v in amounts.items()}
    for factor in (3, 20):
        want = Counter((r["sale_id"], key(r["product"]), r["region"], r["customer_name"], r["sale_date"], r["amount"]) for r in rows
                       if r["amount"] is not None and key(r["product"]) in typical and abs(r["amount"]) >= factor * typical[key(r["product"])])
        got = anomalies.outlier_deal_amounts(tables["deals"], factor).collect()
        assert want and Counter(tuple(r)[:6] for r in got) == want
        assert all(r["typical_amount"] == typical[r["product_key"]] and r["ratio"] == pytest.approx(float(abs(r["amount"]) / r["typical_amount"])) for r in got)


def test_mart(spark, tables, rows, scratch):
    def attributes(table, name, *columns):
        seen = defaultdict(lambda: [set() for _ in columns])
        for r in tables[table].collect():
            for held, c in zip(seen[key(r[name])], columns):
                held |= {r[c]} - {None}
        seen.pop(None, None)
        return defaultdict(lambda: (None,) * len(columns), {k: tuple(min(h) if len(h) == 1 else None for h in v) for k, v in seen.items()})

    products, accounts = attributes("products", "product_name", "category", "price_tier"), attributes("accounts", "customer_name", "industry", "company_size")
    counts = Counter((r["sale_id"], r["sale_date"], r["amount"], r["stage"], r["status"], key(r["product"]), key(r["customer_name"]), key(r["region"])) for r in rows)
    want = {(*k, *products[k[5]], *accounts[k[6]], n) for k, n in counts.items()}
    mart.build_sales_mart(edge_deals(spark), products_of(spark, []), accounts_of(spark, []), scratch)
    assert mart.read_sales_mart(spark, scratch).count() == 6
    got = mart.build_sales_mart(tables["deals"], tables["products"], tables["accounts"], scratch).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_active_customers(spark, tables, rows, scratch):
    activity.store_daily_customers(tables["deals"], f"{scratch}/days")
    dated = sorted((r["sale_date"], key(r["customer_name"])) for r in rows if r["sale_date"] and key(r["customer_name"]))

    def year_before(day):
        return dt.date(day.year - 1, 2, 28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)

    start, end = dt.date(2022, 12, 20), dt.date(2024, 3, 2)
    got = {r["day"]: r for r in activity.active_customers_by_day(spark, f"{scratch}/days", start, end).collect()}
    assert sorted(got) == [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    for day, r in got.items():
        names = [n for d, n in dated if year_before(day) <= d <= day]
        exact = len(set(names))
        assert r["deal_count"] == len(names) and abs(r["active_customers"] - exact) <= max(2, 0.05 * exact), day
    none = activity.active_customers_by_day(spark, f"{scratch}/days", "1960-01-01", "1960-01-03", months=1).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0)] * 3


def test_level_shifts_tell_breaks_from_noise():
    rng = np.random.default_rng(4)
    noise = rng.lognormal(10, 0.6, 900)
    assert anomalies.level_shifts(noise, 28, 1.5) == []
    shifted = noise * np.repeat([1, 3, 0.8], 300)
    found = anomalies.level_shifts(shifted, 28, 1.5)
    assert len(found) == 2 and abs(found[0] - 300) <= 5 and abs(found[1] - 600) <= 5
    spike = noise.copy()
    spike[450:453] *= 1000  # a few huge days aren't a lasting shift
    assert anomalies.level_shifts(spike, 28, 1.5) == []


def test_breaks_of_one_region(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    rng = np.random.default_rng(1)
    rows = [(i, "p", region, D(int((300 if i >= 100 and region else 100) * rng.uniform(0.8, 1.2))), "s", "c", day(i), "Open") for i in range(200) for region in ("East", None)]
    rows += [(1, "p", "East", None, "s", "c", day(5), "Open"), (1, "p", "East", D(10**9), "s", "c", day(900), "Open"), (1, "p", "One", D(5), "s", "c", day(1), "Open"), (1, "p", "East", D(5), "s", "c", None, "Open")]
    got = anomalies.regional_bookings_breaks(deals_of(spark, rows), day(199)).collect()
    assert [(r["region"], r["days_before"], r["days_after"]) for r in got] == [("East", 100, 100)] and got[0]["break_date"] == day(100)
