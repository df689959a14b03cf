"""The dashboard's four display tables as one DataFrame with a ``panel`` column.

'by_region' and 'by_product' are the stored snapshots (not recomputed),
'last_month' is the live trailing-month query with no product filter, and
'summary' is summed from the cached region rows. Money is shown as whole
dollars; deal counts stay numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.money import format_currency
from dealflow.operators.reports import last_month_sales_endpoint, pipeline_summary
from dealflow.plans.refresh import read_product_report, read_region_report

PANEL_COLUMNS = ["panel", "product", "region", "deal_count", "total_amount", "avg_deal_size",
                 "closed_amount", "open_amount"]
MONEY_COLUMNS = ["total_amount", "avg_deal_size", "closed_amount", "open_amount"]


def _panel(df: DataFrame, name: str) -> DataFrame:
    cols = []
    for c in PANEL_COLUMNS:
        if c == "panel":
            cols.append(F.lit(name).alias("panel"))
        elif c not in df.columns:
            cols.append(F.lit(None).cast("bigint" if c == "deal_count" else "string").alias(c))
        elif c in MONEY_COLUMNS:
            cols.append(format_currency(c).alias(c))
        else:
            cols.append(F.col(c).cast("bigint" if c == "deal_count" else "string").alias(c))
    return df.select(*cols)


def dashboard_panels(spark: SparkSession, deals: DataFrame, snapshot_root: str, as_of=None) -> DataFrame:
    by_region = read_region_report(spark, snapshot_root, exact=True, ordered=False)
    by_product = read_product_report(spark, snapshot_root, exact=True, ordered=False)
    live = last_month_sales_endpoint(deals, as_of)
    summary = pipeline_summary(by_region).select(
        F.col("total_deals").alias("deal_count"), F.col("total_pipeline").alias("total_amount"),
        "closed_amount", "open_amount")
    return (_panel(by_region, "by_region")
            .unionByName(_panel(by_product, "by_product"))
            .unionByName(_panel(live.drop("filter"), "last_month"))
            .unionByName(_panel(summary, "summary")))
