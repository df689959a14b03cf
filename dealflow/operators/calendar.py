"""Reports over calendar time: month-over-month, year-over-year, trailing series, aging.

Month comparisons run on the aggregated (key, month) rows, never on deals:
the months are numbered and a range frame of exactly one (or twelve)
months looks up the earlier month, so a gap in the history gives null
rather than the previous row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions import measures as M
from dealflow.functions.dates import as_of_date, last_day_counted, month_start
from dealflow.functions.reference_sql import CLOSED_SUM
from dealflow.schemas import MONEY, MONEY_SUM


def _month_number(col: str = "month"):
    return F.year(col) * 12 + F.month(col)


def month_over_month_by_product(deals: DataFrame) -> DataFrame:
    """Per product and month: total, count, and the change from the month just before."""
    monthly = (deals.where(F.col("sale_date").isNotNull())
               .withColumn("month", month_start("sale_date"))
               .groupBy("product", "month").agg(M.total_amount(), M.deal_count()))
    prev = Window.partitionBy("product").orderBy(_month_number()).rangeBetween(-1, -1)
    out = monthly.withColumn("prev_total", F.first("total_amount").over(prev))
    change = (F.col("total_amount") - F.col("prev_total")).cast("decimal(23,2)")
    pct = F.when(F.col("prev_total") != 0, change.cast("double") / F.col("prev_total").cast("double"))
    return out.select("product", "month", "total_amount", "deal_count", "prev_total",
                      change.alias("change"), pct.alias("pct_change"))


def year_over_year_by_region(deals: DataFrame) -> DataFrame:
    """Per region and month: totals against the same month a year earlier."""
    monthly = (deals.where(F.col("sale_date").isNotNull())
               .withColumn("month", month_start("sale_date"))
               .groupBy("region", "month").agg(M.total_amount(), M.closed_amount(), M.deal_count()))
    prior = Window.partitionBy("region").orderBy(_month_number()).rangeBetween(-12, -12)
    out = (monthly.withColumn("prior_total", F.first("total_amount").over(prior))
           .withColumn("prior_closed", F.first("closed_amount").over(prior)))
    growth = F.when(F.col("prior_total") != 0,
                    (F.col("total_amount") - F.col("prior_total")).cast("double")
                    / F.col("prior_total").cast("double"))
    return out.select("region", "month", "total_amount", "closed_amount", "deal_count",
                      "prior_total", "prior_closed", growth.alias("growth"))


def _date(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def trailing_month_series(deals: DataFrame, start_date, end_date) -> DataFrame:
    """The last-month report for every as-of day in [start_date, end_date].

    Work grows with (keys x dates), not (deals x days): deals are reduced to
    daily partial sums per (product, region), and a descending running sum
    gives, for each date t, the totals of all dates >= t. These are the
    answer for the as-of days that still count t but no longer the key's
    next earlier date, so each date is expanded to just those days.
    """
    start, end = _date(start_date), _date(end_date)
    first_cutoff = F.add_months(F.lit(start), -1)
    daily = (deals.where(F.col("sale_date") >= first_cutoff)
             .groupBy("product", "region", "sale_date")
             .agg(F.sum("amount").cast(MONEY_SUM).alias("s"), F.count(F.lit(1)).alias("n"),
                  F.sum(M.amount_when(M.is_closed())).cast(MONEY_SUM).alias("c")))
    latest_first = Window.partitionBy("product", "region").orderBy(F.desc("sale_date"))
    suffix = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    sums = daily.select(
        "product", "region", "sale_date", F.lead("sale_date").over(latest_first).alias("earlier"),
        F.sum("s").over(suffix).cast(MONEY_SUM).alias("total_amount"),
        F.sum("n").over(suffix).cast("bigint").alias("deal_count"),
        F.sum("c").over(suffix).cast(MONEY_SUM).alias("closed_amount"))
    first = F.greatest(F.lit(start), F.date_add(last_day_counted("earlier"), 1))  # a null is skipped
    last = F.least(F.lit(end), last_day_counted("sale_date"))
    days = F.when(first <= last, F.sequence(first, last))
    return sums.select(F.explode(days).alias("as_of"), "product", "region", "total_amount", "deal_count",
                       "closed_amount")


AGE_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]  # upper day bound, label


def open_amount_aging(deals: DataFrame, as_of) -> DataFrame:
    """Open deals by region and age bucket as of a date."""
    anchor = as_of_date(as_of)
    kept = deals.where(M.is_open() & (F.col("sale_date") <= anchor))
    age = F.datediff(anchor, F.col("sale_date"))
    bucket = F.lit("over_365")
    for bound, label in reversed(AGE_BUCKETS):
        bucket = F.when(age <= bound, F.lit(label)).otherwise(bucket)
    return (kept.withColumn("bucket", bucket).groupBy("region", "bucket").agg(
        F.count(F.lit(1)).alias("open_deals"), F.sum("amount").cast(MONEY_SUM).alias("open_amount"),
        F.min("sale_date").alias("oldest_sale_date")))


def quarter_to_date_closed(deals: DataFrame, as_of) -> DataFrame:
    """Closed amount per region quarter-to-date, against the same span a year earlier."""
    anchor = as_of_date(as_of)
    prior_anchor = F.add_months(anchor, -12)
    cur_start, prior_start = F.trunc(anchor, "quarter"), F.trunc(prior_anchor, "quarter")
    date = F.col("sale_date")
    in_cur = (date >= cur_start) & (date <= anchor)
    in_prior = (date >= prior_start) & (date <= prior_anchor)
    kept = deals.where(M.is_closed() & (in_cur | in_prior)).select(
        "region", "amount", in_cur.alias("cur"), in_prior.alias("prior"))
    zero = F.lit(0).cast(MONEY)
    return kept.groupBy("region").agg(
        F.coalesce(F.sum(F.when(F.col("cur"), F.col("amount"))), zero).cast(MONEY_SUM).alias("qtd_closed"),
        F.count(F.when(F.col("cur"), 1)).alias("qtd_deals"),
        F.coalesce(F.sum(F.when(F.col("prior"), F.col("amount"))), zero).cast(MONEY_SUM).alias("prior_closed"),
        F.count(F.when(F.col("prior"), 1)).alias("prior_deals"))


def new_vs_repeat_customers(deals: DataFrame) -> DataFrame:
    """Per month: deals from customers in their first month versus returning customers.

    Deals are first reduced to (customer, month) partials, so the window
    that finds each customer's first month runs over months, not deals:
    one account holding a tenth of all deals costs one row per month.
    """
    per = (deals.where(F.col("sale_date").isNotNull() & F.col("customer_name").isNotNull())
           .withColumn("month", month_start("sale_date"))
           .groupBy("customer_name", "month")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_SUM).alias("s")))
    first = F.min("month").over(Window.partitionBy("customer_name"))
    kind = F.when(F.col("month") == first, F.lit("new")).otherwise(F.lit("repeat"))
    return (per.withColumn("kind", kind).groupBy("month", "kind").agg(
        F.sum("n").alias("deal_count"), F.count(F.lit(1)).alias("customers"),
        F.sum("s").cast(MONEY_SUM).alias("total_amount")))


# ---- reference SQL (DuckDB) over the tables as views, with the default parameters ----

MONTH_OVER_MONTH_BY_PRODUCT_SQL = """
WITH m AS (
  SELECT product, CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(amount) AS total_amount,
         COUNT(*) AS deal_count
  FROM deals WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT m.product, m.month, m.total_amount, m.deal_count, p.total_amount AS prev_total,
       m.total_amount - p.total_amount AS change,
       CASE WHEN p.total_amount <> 0
            THEN CAST(m.total_amount - p.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) END AS pct_change
FROM m LEFT JOIN m AS p
  ON p.product IS NOT DISTINCT FROM m.product AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

YEAR_OVER_YEAR_BY_REGION_SQL = f"""
WITH m AS (
  SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(amount) AS total_amount,
         {CLOSED_SUM} AS closed_amount, COUNT(*) AS deal_count
  FROM deals WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT m.region, m.month, m.total_amount, m.closed_amount, m.deal_count,
       p.total_amount AS prior_total, p.closed_amount AS prior_closed,
       CASE WHEN p.total_amount <> 0
            THEN CAST(m.total_amount - p.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) END AS growth
FROM m LEFT JOIN m AS p
  ON p.region IS NOT DISTINCT FROM m.region AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""

TRAILING_MONTH_SERIES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS as_of
              FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) AS t(d))
SELECT days.as_of, product, region, SUM(amount) AS total_amount, COUNT(*) AS deal_count,
       {CLOSED_SUM} AS closed_amount
FROM days JOIN deals ON deals.sale_date >= CAST(days.as_of - INTERVAL 1 MONTH AS DATE)
GROUP BY days.as_of, product, region
"""

OPEN_AMOUNT_AGING_SQL = """
WITH o AS (
  SELECT region, amount, sale_date, DATE '2026-06-30' - sale_date AS age
  FROM deals WHERE status <> 'Closed' AND sale_date <= DATE '2026-06-30')
SELECT region,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE 'over_365' END AS bucket,
       COUNT(*) AS open_deals, SUM(amount) AS open_amount, MIN(sale_date) AS oldest_sale_date
FROM o GROUP BY 1, 2
"""

QUARTER_TO_DATE_CLOSED_SQL = """
WITH k AS (
  SELECT region, amount,
         sale_date BETWEEN CAST(date_trunc('quarter', DATE '2026-06-30') AS DATE) AND DATE '2026-06-30' AS cur,
         sale_date BETWEEN CAST(date_trunc('quarter', DATE '2026-06-30' - INTERVAL 12 MONTH) AS DATE)
                       AND CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) AS prior
  FROM deals WHERE status = 'Closed')
SELECT region,
       CAST(COALESCE(SUM(amount) FILTER (WHERE cur), 0) AS DECIMAL(22,2)) AS qtd_closed,
       COUNT(*) FILTER (WHERE cur) AS qtd_deals,
       CAST(COALESCE(SUM(amount) FILTER (WHERE prior), 0) AS DECIMAL(22,2)) AS prior_closed,
       COUNT(*) FILTER (WHERE prior) AS prior_deals
FROM k WHERE cur OR prior GROUP BY region
"""

NEW_VS_REPEAT_CUSTOMERS_SQL = """
WITH d AS (
  SELECT customer_name, amount, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM deals WHERE sale_date IS NOT NULL AND customer_name IS NOT NULL),
f AS (SELECT customer_name, MIN(month) AS first_month FROM d GROUP BY customer_name)
SELECT d.month, CASE WHEN d.month = f.first_month THEN 'new' ELSE 'repeat' END AS kind,
       COUNT(*) AS deal_count, COUNT(DISTINCT d.customer_name) AS customers, SUM(amount) AS total_amount
FROM d JOIN f USING (customer_name) GROUP BY 1, 2
"""
