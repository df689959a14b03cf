"""Name keys, spelling-distance matches and components against brute force on small made-up names."""

from __future__ import annotations

import itertools

from fixtures import accounts_of, deals_of, products_of
from pyspark.sql import functions as F

from dealflow.functions.text import clean_text, name_key, value_key
from dealflow.operators import names as N
from dealflow.operators import matching as MT


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_keys_fold_case_width_and_space(spark):
    df = spark.createDataFrame([("  ＡＣＭＥ\tCorp ",), ("acme corp",), ("Straße",), ("",), ("   ",), (None,)], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys == ["acme corp", "acme corp", "strasse", None, None, None]
    assert [r[0] for r in df.select(value_key("n")).collect()][1:] == ["acme corp", "strasse", None, None, None]
    assert clean_text("Ｎｏｒｔｈ", nfkc=False) == "ｎｏｒｔｈ"


# Made-up account and deal names: close spellings, a chain of one-letter edits, non-ASCII letters.
ACCOUNTS = [(1, "Acme Corp", "Tech", "Large", "North"), (2, "ACME corp ", "Tech", "Large", "north"),
            (3, "Acne Corp", "Retail", "Small", "South"), (4, "Bolt Ltd", None, None, None),
            (5, "Bolt Ltd", "Energy", "Small", "East"), (6, "Élan", "Food", "Medium", "West"),
            (7, "Zed", "Food", "Small", "West"), (8, None, "Food", "Small", "West")]
DEAL_NAMES = ["Acme Corp", "Acmf Corp", "Acmfx Corp", "Bolt Ltd.", "Elan", "Zzz", "Ze", "", None, "Bolt Ltd"]


def _deals(spark):
    return deals_of(spark, [(i, "p", "North", None, "s", n, None, "Open") for i, n in enumerate(DEAL_NAMES)])


def test_fuzzy_match_equals_brute_force(spark):
    got = {(r["deal_name_key"], r["customer_id"], r["distance"])
           for r in N.deal_account_fuzzy_match(_deals(spark), accounts_of(spark, ACCOUNTS)).collect()}
    acct_keys = {(cid, clean_text(n, True)) for cid, n, *_ in ACCOUNTS if n is not None}
    known = {k for _, k in acct_keys}
    deal_keys = {clean_text(n, True) for n in DEAL_NAMES if n is not None} - {None} - known
    brute = {(d, cid, lev(d, k)) for d in deal_keys for cid, k in acct_keys if k and lev(d, k) <= 2}
    assert got == brute and got


def test_components_equal_union_find(spark):
    got = {r["name_key"]: (r["component_key"], r["component_size"], list(r["account_ids"]))
           for r in N.account_name_components(_deals(spark), accounts_of(spark, ACCOUNTS)).collect()}
    nodes = sorted({clean_text(n, True) for n in [a[1] for a in ACCOUNTS] + DEAL_NAMES if n is not None} - {None})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(nodes, 2):
        if lev(a, b) == 1:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    for root, members in comps.items():
        ids = sorted({cid for cid, name, *_ in ACCOUNTS if name and clean_text(name, True) in members})
        for m in members:
            assert got[m] == (min(members), len(members), ids)
    assert got["acmfx corp"][0] == "acme corp"  # two edits away, joined through a chain


def test_account_resolution_and_key_totals(spark):
    res = {r["raw_name"]: r for r in N.account_name_resolution(_deals(spark), accounts_of(spark, ACCOUNTS)).collect()}
    assert list(res["ACME corp "]["account_ids"]) == [1, 2] and res["ACME corp "]["deal_count"] == 0
    assert res[""]["name_key"] is None and list(res[""]["account_ids"]) == []
    totals = {r["name_key"]: r for r in N.account_key_totals(_deals(spark)).collect()}
    assert totals["bolt ltd"]["deal_count"] == 1 and totals[None]["deal_count"] == 2


def test_dimension_matching(spark):
    deals = _deals(spark)
    accounts = accounts_of(spark, ACCOUNTS)
    by = {(r["industry"], r["company_size"]): r["deal_count"] for r in MT.industry_totals(deals, accounts).collect()}
    assert by[("Tech", "Large")] == 1 and by[("Energy", "Small")] == 1
    assert sum(by.values()) == len(DEAL_NAMES)
    products = products_of(spark, [(1, "p", "Cat", "SMB"), (1, "p", "Cat", "Enterprise")])
    tiers = {(r["category"], r["price_tier"]) for r in MT.category_tier_totals(deals, products).collect()}
    assert tiers == {("Cat", "unresolved")}
    unknown = {r["customer_name"] for r in MT.unknown_customers(deals, accounts).collect()}
    assert "Acmf Corp" in unknown and "Acme Corp" not in unknown and "" in unknown
    mismatch = MT.customer_region_mismatch(deals, accounts).collect()
    assert [(r["customer_name"], list(r["account_regions"])) for r in mismatch] == [("Bolt Ltd", ["East"])]
    assert MT.customer_region_mismatch(deals.withColumn("region", F.lit("West")), accounts).where(
        F.col("customer_name") == "Acme Corp").first()["account_regions"] == ["North"]


def test_a_long_chain_is_one_component(spark):
    from dealflow.operators.components import connected_components
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5), (None, 3)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}
