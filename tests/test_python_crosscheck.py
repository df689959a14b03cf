"""Queries without SQL, checked against plain-Python computations of their stated rules."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from paths import data_dir

from dealflow import runs
from dealflow.functions.text import clean_text

SCALES = ["sf0.01", "odd"]


def table(scale, name):
    return pq.read_table(os.path.join(data_dir(), scale, f"{name}.parquet")).to_pylist()


def python_rules(r):
    out = []
    sid = r["sale_id"]
    if sid is None:
        out.append("sale_id:null")
    elif not re.fullmatch(r"-?[0-9]+", sid) or not (-2 ** 63 <= int(sid) < 2 ** 63):
        out.append("sale_id:format")
    for col, limit in (("product", 50), ("region", 20)):
        if r[col] is not None and len(r[col]) > limit:
            out.append(f"{col}:length")
    a = r["amount"]
    if a is not None:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", a):
            out.append("amount:format")
        elif abs(Decimal(a).quantize(Decimal("0.01"), ROUND_HALF_UP)) >= 10 ** 10:
            out.append("amount:range")
    for col, limit in (("stage", 30), ("customer_name", 100)):
        if r[col] is not None and len(r[col]) > limit:
            out.append(f"{col}:length")
    d = r["sale_date"]
    if d is not None and python_date(d, r["loaded_at"]) is None:
        out.append("sale_date:format")
    if r["status"] is not None and len(r["status"]) > 20:
        out.append("status:length")
    return out


def python_date(d, loaded_at):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        try:
            return dt.date.fromisoformat(d)
        except ValueError:
            return None
    m = re.fullmatch(r"CURRENT_DATE\(\) - ([0-9]+)", d)
    if m:
        try:
            return loaded_at.astimezone(dt.timezone.utc).date() - dt.timedelta(days=int(m.group(1)))
        except OverflowError:
            return None
    return None


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


def _unique_rows(scale):
    rows = {}
    for r in table(scale, "deal_inserts"):
        rows[(r["batch_id"], r["row_no"])] = r
    return rows


def test_batch_audit_and_loads(spark, scale):
    rows = _unique_rows(scale)
    batches = defaultdict(list)
    for (b, n), r in rows.items():
        batches[b].append((n, python_rules(r), r))
    want_audit = {}
    accepted = Counter()
    quarantined = Counter()
    for b, items in batches.items():
        bad = sorted((n, rules) for n, rules, _ in items if rules)
        want_audit[b] = (len(items), len(bad), not bad, bad[0][0] if bad else None, bad[0][1][0] if bad else None)
        for n, rules, r in items:
            if bad:
                quarantined[(b, n, tuple(rules))] += 1
            else:
                amount = (Decimal(r["amount"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
                          if r["amount"] is not None else None)
                date = python_date(r["sale_date"], r["loaded_at"]) if r["sale_date"] is not None else None
                accepted[(b, n, int(r["sale_id"]), r["product"], r["region"], amount, r["stage"],
                          r["customer_name"], date, r["status"])] += 1
    root = os.path.join(data_dir(), scale)
    got_audit = {r["batch_id"]: (r["rows"], r["bad_rows"], r["accepted"], r["first_bad_row"], r["first_rule"])
                 for r in runs.load_batch_audit(spark, root).collect()}
    assert got_audit == want_audit
    got_q = Counter((r["batch_id"], r["row_no"], tuple(r["failing_rules"]))
                    for r in runs.quarantined_insert_rows(spark, root).collect())
    assert got_q == quarantined
    got_a = Counter(tuple(r) for r in runs.load_insert_batches(spark, root).collect())
    assert got_a == accepted


def test_clean_region_totals(spark, scale):
    deals = table(scale, "deals")
    want = defaultdict(lambda: [set(), Decimal(0), 0, 0, False])
    for r in deals:
        k = clean_text(r["region"], False)
        w = want[k]
        if r["region"] is not None:
            w[0].add(r["region"])
        if r["amount"] is not None:
            w[1] += r["amount"]
            w[3] += 1
            w[4] = True
        w[2] += 1
    got = {r["region_key"]: r for r in runs.clean_region_totals(spark, os.path.join(data_dir(), scale)).collect()}
    assert set(got) == set(want)
    for k, (spellings, total, count, n, any_amount) in want.items():
        g = got[k]
        assert (g["spellings"], g["deal_count"]) == (len(spellings), count)
        assert g["total_amount"] == (total if any_amount else None)
        if n:
            assert g["avg_deal_size"] == (total / n).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def test_column_value_audit(spark, scale):
    audited = {"deals": ["product", "region", "stage", "status"],
               "accounts": ["industry", "company_size", "region"]}
    want = {}
    for t, cols in audited.items():
        rows = table(scale, t)
        for c in cols:
            counts = Counter(r[c] for r in rows)
            by_key = defaultdict(list)
            for raw, n in counts.items():
                by_key[clean_text(raw, False)].append((raw, n))
            for key, items in by_key.items():
                best = None if key is None else sorted(items, key=lambda x: (-x[1], x[0]))[0][0]
                for raw, n in items:
                    want[(t, c, raw)] = (key, n, best)
    got = {(r["table_name"], r["column_name"], r["raw_value"]): (r["value_key"], r["rows"], r["canonical_value"])
           for r in runs.column_value_audit(spark, os.path.join(data_dir(), scale)).collect()}
    assert got == want


def test_column_profile(spark, scale):
    want = {}
    for t in ("deals", "products", "accounts"):
        tab = pq.read_table(os.path.join(data_dir(), scale, f"{t}.parquet"))
        rows = tab.to_pylist()
        for c in tab.column_names:
            vals = [r[c] for r in rows]
            present = [v for v in vals if v is not None]
            text = isinstance(present[0], str) if present else str(tab.schema.field(c).type) == "string"
            want[(t, c)] = (len(vals), len(vals) - len(present), len(set(present)),
                            max((len(v) for v in present), default=None) if text else None,
                            sum(v == "" for v in present) if text else None,
                            sum(v != v.strip() for v in present) if text else None)
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:]
           for r in runs.column_profile(spark, os.path.join(data_dir(), scale)).collect()}
    assert got == want


def test_name_resolution_and_key_totals(spark, scale):
    deals, accounts = table(scale, "deals"), table(scale, "accounts")
    ids_by_key = defaultdict(set)
    for a in accounts:
        k = clean_text(a["customer_name"], True)
        if k is not None:
            ids_by_key[k].add(a["customer_id"])
    counts = Counter(r["customer_name"] for r in deals if r["customer_name"] is not None)
    raws = set(counts) | {a["customer_name"] for a in accounts if a["customer_name"] is not None}
    want = {}
    for raw in raws:
        k = clean_text(raw, True)
        want[raw] = (k, sorted(ids_by_key.get(k, [])) if k else [], counts.get(raw, 0))
    got = {r["raw_name"]: (r["name_key"], list(r["account_ids"]), r["deal_count"])
           for r in runs.account_name_resolution(spark, os.path.join(data_dir(), scale)).collect()}
    assert got == want
    totals = defaultdict(lambda: [set(), 0])
    for r in deals:
        k = clean_text(r["customer_name"], True)
        if r["customer_name"] is not None:
            totals[k][0].add(r["customer_name"])
        totals[k][1] += 1
    got_totals = {r["name_key"]: (r["spellings"], r["deal_count"])
                  for r in runs.account_key_totals(spark, os.path.join(data_dir(), scale)).collect()}
    assert got_totals == {k: (len(v[0]), v[1]) for k, v in totals.items()}


def test_rerun_batches(spark, scale):
    content = defaultdict(set)
    loaded = {}
    values = ["sale_id", "product", "region", "amount", "stage", "customer_name", "sale_date", "status"]
    for (b, n), r in _unique_rows(scale).items():
        content[b].add((n, *[r[c] for c in values]))
        loaded[b] = r["loaded_at"]
    groups = defaultdict(list)
    for b, rows in content.items():
        groups[frozenset(rows)].append(b)
    want = set()
    for members in groups.values():
        original = min(members, key=lambda b: (loaded[b], b))
        want |= {(b, original, len(content[b])) for b in members if b != original}
    got = {(r["batch_id"], r["original_batch_id"], r["rows"])
           for r in runs.rerun_batches(spark, os.path.join(data_dir(), scale)).collect()}
    assert got == want


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_customer_region_mismatch(spark, scale):
    deals, accounts = table(scale, "deals"), table(scale, "accounts")
    homes = defaultdict(set)
    for a in accounts:
        if a["customer_name"] is not None and a["region"] is not None:
            homes[a["customer_name"]].add(a["region"])
    want = defaultdict(lambda: [0, Decimal(0), False])
    for d in deals:
        name, region = d["customer_name"], d["region"]
        if name in homes and region is not None and region not in homes[name]:
            w = want[(name, region)]
            w[0] += 1
            if d["amount"] is not None:
                w[1] += d["amount"]
                w[2] = True
    got = {(r["customer_name"], r["deal_region"]): (list(r["account_regions"]), r["deal_count"], r["total_amount"])
           for r in runs.customer_region_mismatch(spark, os.path.join(data_dir(), scale)).collect()}
    assert got == {k: (sorted(homes[k[0]]), v[0], v[1] if v[2] else None) for k, v in want.items()}


def test_fuzzy_matches_and_components(spark, scale):
    deals, accounts = table(scale, "deals"), table(scale, "accounts")
    acct = {(a["customer_id"], a["customer_name"]) for a in accounts if a["customer_name"] is not None}
    acct_keys = {(cid, name, clean_text(name, True)) for cid, name in acct}
    known = {k for _, _, k in acct_keys if k is not None}
    deal_keys = {clean_text(d["customer_name"], True) for d in deals if d["customer_name"] is not None}
    unknown = {k for k in deal_keys if k is not None and k not in known}
    want = set()
    for u in unknown:
        for cid, name, k in acct_keys:
            if k is not None and abs(len(k) - len(u)) <= 2:
                dist = _lev(u, k)
                if dist <= 2:
                    want.add((u, cid, name, dist))
    root = os.path.join(data_dir(), scale)
    got = {tuple(r) for r in runs.deal_account_fuzzy_match(spark, root).collect()}
    assert got == want

    nodes = sorted((known | deal_keys) - {None})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_len = defaultdict(list)
    for n in nodes:
        by_len[len(n)].append(n)
    for n in nodes:
        for m in by_len[len(n)] + by_len[len(n) + 1]:
            if m > n and _one_edit(n, m):
                a, b = find(n), find(m)
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    ids = defaultdict(set)
    for cid, _, k in acct_keys:
        if k is not None:
            ids[find(k)].add(cid)
    got_c = {r["name_key"]: (r["component_key"], r["component_size"], list(r["account_ids"]))
             for r in runs.account_name_components(spark, root).collect()}
    assert got_c == {n: (min(members[find(n)]), len(members[find(n)]), sorted(ids[find(n)])) for n in nodes}


def test_product_name_resolution(spark, scale):
    deals, products = table(scale, "deals"), table(scale, "products")
    ids_by_key = defaultdict(set)
    for p in products:
        k = clean_text(p["product_name"], True)
        if k is not None:
            ids_by_key[k].add(p["product_id"])
    counts = Counter(d["product"] for d in deals if d["product"] is not None)
    raws = set(counts) | {p["product_name"] for p in products if p["product_name"] is not None}
    want = {}
    for raw in raws:
        k = clean_text(raw, True)
        want[raw] = (k, sorted(ids_by_key.get(k, [])) if k else [], counts.get(raw, 0))
    got = {r["raw_product"]: (r["product_key"], list(r["product_ids"]), r["deal_count"])
           for r in runs.product_name_resolution(spark, os.path.join(data_dir(), scale)).collect()}
    assert got == want
