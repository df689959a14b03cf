"""Laws that hold for any deals: generated tables with nulls, repeats, variants and negatives."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from fixtures import deals_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealflow.operators import reports as R
from dealflow.operators import quality as Q

REGIONS = st.sampled_from(["North", "north ", "South", "", None, "East"])
PRODUCTS = st.sampled_from(["A", "a", "B", "O'Neil", None, ""])
STATUSES = st.sampled_from(["Closed", "closed", "Closed ", "Open", "Pending", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-10 ** 6, max_value=10 ** 9, places=2, allow_nan=False))
DATES = st.one_of(st.none(), st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2230, 12, 31)))
ROW = st.tuples(st.integers(1, 30), PRODUCTS, REGIONS, AMOUNTS, st.sampled_from(["Closed Won", "Proposal", None]),
                st.sampled_from(["Acme", "acme", None]), DATES, STATUSES)


def tuples(df):
    return Counter(map(tuple, df.collect()))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=0, max_size=40))
def test_report_laws(spark, rows):
    rows = rows + rows[:3]  # exact repeats
    deals = deals_of(spark, rows)
    by_region = R.region_totals(deals)
    summary = R.pipeline_summary(by_region).first()
    total = sum((r[3] for r in rows if r[3] is not None), D(0))
    assert summary["total_pipeline"] == total and summary["total_deals"] == len(rows)
    by_product = R.product_totals(deals).agg(F.sum("total_amount"), F.sum("deal_count")).first()
    assert (by_product[0] or D(0)) == total and (by_product[1] or 0) == len(rows)
    for r in by_region.collect():
        null_status = sum((x[3] for x in rows if x[2] == r["region"] and x[7] is None and x[3] is not None), D(0))
        assert (r["closed_amount"] or 0) + (r["open_amount"] or 0) + null_status == (r["total_amount"] or 0)
    assert tuples(R.region_totals(deals.repartition(5))) == tuples(by_region)
    once = Q.distinct_deals(deals)
    assert once.agg(F.sum("copies")).first()[0] == (len(rows) or None)
    assert tuples(Q.distinct_deals(once.drop("copies")).drop("copies")) == tuples(once.drop("copies"))
    as_of = dt.date(2025, 3, 31)
    series_day = R.last_month_sales(deals, as_of)
    kept = [x for x in rows if x[6] is not None and x[6] >= dt.date(2025, 2, 28)]
    assert (series_day.agg(F.sum("deal_count")).first()[0] or 0) == len(kept)
