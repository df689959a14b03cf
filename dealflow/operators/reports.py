"""The pipeline reports: totals by region, product, product and region, trailing month.

Each report is one hash aggregate over the deals (partial aggregation on
the map side, so a hot region or product costs no more than a cold one
at the shuffle), followed by a sort of the few result groups.
Keys are grouped exactly as stored: a null key is its own group and case
or white-space variants are separate groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.dates import in_trailing_month, month_start
from dealflow.functions.reference_sql import CLOSED_SUM, OPEN_SUM, exact_avg
from dealflow.schemas import MONEY_SUM
from dealflow.sources.snapshots import report_order

ALL_PRODUCTS = "All"  # the product value that, like a missing or empty one, means no filter


def order_by_total(df: DataFrame, keys: list[str], total: str = "total_amount") -> DataFrame:
    """Largest total first, null totals last, then keys ascending."""
    return df.orderBy(*report_order(total, keys))


def pipeline_by(deals: DataFrame, keys: list[str], measures) -> DataFrame:
    """Group deals by ``keys`` and compute ``measures``; null keys form groups."""
    return deals.groupBy(*keys).agg(*measures)


def region_totals(deals: DataFrame) -> DataFrame:
    """Per region: total, count, average, closed and open amounts; largest total first."""
    report = pipeline_by(deals, ["region"], [
        M.total_amount(), M.deal_count(), M.avg_deal_size(), M.closed_amount(), M.open_amount()])
    return order_by_total(report, ["region"])


def product_totals(deals: DataFrame) -> DataFrame:
    """Per product: total, count and average; largest total first."""
    report = pipeline_by(deals, ["product"], [M.total_amount(), M.deal_count(), M.avg_deal_size()])
    return order_by_total(report, ["product"])


def product_region_totals(deals: DataFrame) -> DataFrame:
    """Per product and region over all history, with the closed/open split."""
    report = pipeline_by(deals, ["product", "region"], [
        M.total_amount(), M.deal_count(), M.avg_deal_size(), M.closed_amount(), M.open_amount()])
    return order_by_total(report, ["product", "region"])


def is_product_filter(product) -> bool:
    """A missing, empty or 'All' product means no filter."""
    return product is not None and product != "" and product != ALL_PRODUCTS


def filter_product(deals: DataFrame, product) -> DataFrame:
    """Keep deals of exactly this product, unless the value means no filter.

    The value is bound as a literal, never spliced into query text.
    """
    if not is_product_filter(product):
        return deals
    return deals.where(F.col("product") == F.lit(product))


def last_month_sales(deals: DataFrame, as_of=None, product=None) -> DataFrame:
    """Per product and region: totals of deals dated on or after one month before ``as_of``.

    There is no upper bound, so future-dated deals count. Both filters are
    plain column predicates and reach the Parquet scan as pushed filters.
    """
    kept = filter_product(deals.where(in_trailing_month("sale_date", as_of)), product)
    report = pipeline_by(kept, ["product", "region"], [M.total_amount(), M.deal_count(), M.closed_amount()])
    return order_by_total(report, ["product", "region"])


def last_month_sales_endpoint(deals: DataFrame, as_of=None, product=None) -> DataFrame:
    """The live last-month panel: ``last_month_sales`` plus the filter it applied."""
    label = product if product is not None and product != "" else ALL_PRODUCTS
    return last_month_sales(deals, as_of, product).withColumn("filter", F.lit(label))


def pipeline_summary(by_region: DataFrame) -> DataFrame:
    """One row summed from region-report rows, from 0: nulls add nothing, no rows give zeros."""
    return by_region.agg(
        M.sum_from_zero("total_amount", "total_pipeline"),
        F.coalesce(F.sum("deal_count"), F.lit(0)).cast("bigint").alias("total_deals"),
        M.sum_from_zero("closed_amount"),
        M.sum_from_zero("open_amount"),
    )


def summary_totals(deals: DataFrame) -> DataFrame:
    """The dashboard summary over the region report of ``deals``."""
    return pipeline_summary(region_totals(deals))


def monthly_by_region(deals: DataFrame) -> DataFrame:
    """Per calendar month of the deal date and region; a null date is the null month."""
    report = (deals.withColumn("month", month_start("sale_date"))
              .groupBy("month", "region")
              .agg(M.total_amount(), M.deal_count(), M.closed_amount(), M.open_amount()))
    return report.orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("region"))


def stage_status_totals(deals: DataFrame) -> DataFrame:
    """Count and amount per raw (stage, status) pair, with the rows lacking an amount."""
    return deals.groupBy("stage", "status").agg(
        M.deal_count(), M.total_amount(),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"))


def status_stage_conflicts(deals: DataFrame) -> DataFrame:
    """Deals where exactly one of stage 'Closed Won' and status 'Closed' holds, per pair."""
    won = F.coalesce(F.col("stage") == F.lit("Closed Won"), F.lit(False))
    closed = F.coalesce(M.is_closed(), F.lit(False))
    return (deals.where(won != closed)
            .groupBy("stage", "status").agg(M.deal_count(), M.total_amount()))


def close_rate_by_region(deals: DataFrame) -> DataFrame:
    """Per region: deals, deals with a known status, closed deals and their share."""
    closed = F.count(F.when(M.is_closed(), 1))
    known = F.count("status")
    return deals.groupBy("region").agg(
        M.deal_count(),
        known.alias("known_status"),
        closed.alias("closed_deals"),
        F.when(known > 0, closed / known).cast("double").alias("close_rate"),
        M.closed_amount(),
    )


def region_share(deals: DataFrame) -> DataFrame:
    """Each region's total and its share of the overall total.

    The overall total is a window over the few region groups (one row per
    region after the aggregate), not a second pass over the deals.
    """
    from pyspark.sql.window import Window

    by_region = deals.groupBy("region").agg(M.total_amount())
    overall = F.sum("total_amount").over(Window.partitionBy())
    share = F.when(overall != 0, F.col("total_amount").cast("double") / overall.cast("double"))
    return by_region.select("region", "total_amount", share.alias("share"))


def totals_cube(deals: DataFrame) -> DataFrame:
    """Region, product, region-by-product and grand totals from one scan.

    The deals are aggregated to one row per (region, product) first; only
    those few rows are expanded to the four levels. ``grouping_id`` tells a
    rolled-up column from a null key. An added pair without deals makes the
    grand total exist even when there are none; other levels leave it out.
    """
    pairs = deals.groupBy("region", "product").agg(M.total_amount(), M.deal_count(), M.closed_amount(), M.open_amount())
    no_deals = deals.sparkSession.range(1).select(
        *[F.lit(0 if f.name == "deal_count" else None).cast(f.dataType).alias(f.name) for f in pairs.schema])
    sums = [F.sum(c).cast(pairs.schema[c].dataType).alias(c)
            for c in ("total_amount", "deal_count", "closed_amount", "open_amount")]
    gid = F.grouping_id("region", "product")
    cube = pairs.unionByName(no_deals).cube("region", "product").agg(*sums, gid.alias("gid"))
    level = (F.when(F.col("gid") == 0, "region_product").when(F.col("gid") == 1, "region")
             .when(F.col("gid") == 2, "product").otherwise("all"))
    return cube.where((F.col("deal_count") > 0) | (F.col("gid") == 3)).select(
        level.alias("level"), "region", "product", "total_amount", "deal_count", "closed_amount", "open_amount")


def clean_region_totals(deals: DataFrame, key_fn) -> DataFrame:
    """The region report with region spellings merged by a cleaned key.

    Deals are first aggregated per raw region (partial sums and counts),
    the cleaning runs on those few raw values only, and the partials are
    merged per key, so the average is never an average of averages.
    """
    raw = deals.groupBy("region").agg(
        F.sum("amount").cast(MONEY_SUM).alias("s"), F.count("amount").alias("n"),
        M.deal_count(), M.closed_amount(), M.open_amount())
    keyed = raw.withColumn("region_key", key_fn(F.col("region")))
    merged = keyed.groupBy("region_key").agg(
        F.count("region").alias("spellings"),
        F.sum("s").cast(MONEY_SUM).alias("total_amount"),
        F.sum("deal_count").alias("deal_count"),
        F.sum("n").alias("n"),
        F.sum("closed_amount").cast(MONEY_SUM).alias("closed_amount"),
        F.sum("open_amount").cast(MONEY_SUM).alias("open_amount"))
    return merged.select(
        "region_key", "spellings", "total_amount", "deal_count",
        M.average_of(F.col("total_amount"), F.col("n")).alias("avg_deal_size"),
        "closed_amount", "open_amount")


def account_deal_history(deals: DataFrame) -> DataFrame:
    """Per exact customer name: first and last deal dates, counts and amounts."""
    return (deals.where(F.col("customer_name").isNotNull())
            .groupBy("customer_name").agg(
                F.min("sale_date").alias("first_sale_date"),
                F.max("sale_date").alias("last_sale_date"),
                M.deal_count(), M.total_amount(), M.closed_amount(),
                F.count(F.when(M.is_open(), 1)).alias("open_deals")))


def deal_size_bands(deals: DataFrame, edges=(0, 10000, 50000, 100000, 500000)) -> DataFrame:
    """Count and amount per region and deal-size band.

    Band i holds ``edges[i-1] <= amount < edges[i]``; band 0 is below the
    first edge, the last band at or above the last edge, band -1 null amounts.
    The band is a chain of comparisons evaluated in the generated code.
    """
    edges = [float(e) if not isinstance(e, (int,)) else e for e in edges]
    amount = F.col("amount")
    band = F.when(amount.isNull(), F.lit(-1))
    for i, edge in enumerate(edges):
        band = band.when(amount < F.lit(edge).cast("decimal(22,2)"), F.lit(i))
    band = band.otherwise(F.lit(len(edges)))
    lows = [None] + list(edges)
    highs = list(edges) + [None]

    def bound(values):
        expr = F.lit(None).cast("decimal(12,2)")
        for i, v in enumerate(values):
            if v is not None:
                expr = F.when(F.col("band") == i, F.lit(v).cast("decimal(12,2)")).otherwise(expr)
        return expr

    return (deals.withColumn("band", band.cast("int"))
            .groupBy("region", "band").agg(M.deal_count(), M.total_amount())
            .select("region", "band", bound(lows).alias("band_low"), bound(highs).alias("band_high"),
                    "deal_count", "total_amount"))


# ---- reference SQL (DuckDB) over the tables as views, with the default parameters ----

REGION_TOTALS_SQL = f"""
SELECT region, SUM(amount) AS total_amount, COUNT(*) AS deal_count, {exact_avg()} AS avg_deal_size,
       {CLOSED_SUM} AS closed_amount, {OPEN_SUM} AS open_amount
FROM deals GROUP BY region
"""

PRODUCT_TOTALS_SQL = f"""
SELECT product, SUM(amount) AS total_amount, COUNT(*) AS deal_count, {exact_avg()} AS avg_deal_size
FROM deals GROUP BY product
"""

PRODUCT_REGION_TOTALS_SQL = f"""
SELECT product, region, SUM(amount) AS total_amount, COUNT(*) AS deal_count,
       {exact_avg()} AS avg_deal_size, {CLOSED_SUM} AS closed_amount, {OPEN_SUM} AS open_amount
FROM deals GROUP BY product, region
"""

LAST_MONTH_SALES_SQL = f"""
SELECT product, region, SUM(amount) AS total_amount, COUNT(*) AS deal_count, {CLOSED_SUM} AS closed_amount
FROM deals WHERE sale_date >= CAST(DATE '2026-06-30' - INTERVAL 1 MONTH AS DATE)
GROUP BY product, region
"""

LAST_MONTH_SALES_ENDPOINT_SQL = f"""
SELECT product, region, SUM(amount) AS total_amount, COUNT(*) AS deal_count, {CLOSED_SUM} AS closed_amount,
       'All' AS filter
FROM deals WHERE sale_date >= CAST(DATE '2026-06-30' - INTERVAL 1 MONTH AS DATE)
GROUP BY product, region
"""

SUMMARY_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(32,2)) AS total_pipeline, COUNT(*) AS total_deals,
       CAST(COALESCE({CLOSED_SUM}, 0) AS DECIMAL(32,2)) AS closed_amount,
       CAST(COALESCE({OPEN_SUM}, 0) AS DECIMAL(32,2)) AS open_amount
FROM deals
"""

MONTHLY_BY_REGION_SQL = f"""
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, region, SUM(amount) AS total_amount,
       COUNT(*) AS deal_count, {CLOSED_SUM} AS closed_amount, {OPEN_SUM} AS open_amount
FROM deals GROUP BY 1, 2
"""

STAGE_STATUS_TOTALS_SQL = """
SELECT stage, status, COUNT(*) AS deal_count, SUM(amount) AS total_amount,
       COUNT(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM deals GROUP BY stage, status
"""

STATUS_STAGE_CONFLICTS_SQL = """
SELECT stage, status, COUNT(*) AS deal_count, SUM(amount) AS total_amount
FROM deals
WHERE COALESCE(stage = 'Closed Won', FALSE) <> COALESCE(status = 'Closed', FALSE)
GROUP BY stage, status
"""

CLOSE_RATE_BY_REGION_SQL = f"""
SELECT region, COUNT(*) AS deal_count, COUNT(status) AS known_status,
       COUNT(*) FILTER (WHERE status = 'Closed') AS closed_deals,
       CASE WHEN COUNT(status) > 0
            THEN CAST(COUNT(*) FILTER (WHERE status = 'Closed') AS DOUBLE) / COUNT(status) END AS close_rate,
       {CLOSED_SUM} AS closed_amount
FROM deals GROUP BY region
"""

REGION_SHARE_SQL = """
WITH r AS (SELECT region, SUM(amount) AS total_amount FROM deals GROUP BY region)
SELECT region, total_amount,
       CASE WHEN SUM(total_amount) OVER () <> 0
            THEN CAST(total_amount AS DOUBLE) / CAST(SUM(total_amount) OVER () AS DOUBLE) END AS share
FROM r
"""

TOTALS_CUBE_SQL = f"""
SELECT 'region' AS level, region, NULL AS product, SUM(amount) AS total_amount, COUNT(*) AS deal_count,
       {CLOSED_SUM} AS closed_amount, {OPEN_SUM} AS open_amount FROM deals GROUP BY region
UNION ALL
SELECT 'product', NULL, product, SUM(amount), COUNT(*), {CLOSED_SUM}, {OPEN_SUM} FROM deals GROUP BY product
UNION ALL
SELECT 'region_product', region, product, SUM(amount), COUNT(*), {CLOSED_SUM}, {OPEN_SUM}
FROM deals GROUP BY region, product
UNION ALL
SELECT 'all', NULL, NULL, SUM(amount), COUNT(*), {CLOSED_SUM}, {OPEN_SUM} FROM deals
"""

ACCOUNT_DEAL_HISTORY_SQL = f"""
SELECT customer_name, MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date,
       COUNT(*) AS deal_count, SUM(amount) AS total_amount, {CLOSED_SUM} AS closed_amount,
       COUNT(*) FILTER (WHERE status <> 'Closed') AS open_deals
FROM deals WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

DEAL_SIZE_BANDS_SQL = """
WITH b AS (
  SELECT region, amount,
         CASE WHEN amount IS NULL THEN -1 WHEN amount < 0 THEN 0 WHEN amount < 10000 THEN 1
              WHEN amount < 50000 THEN 2 WHEN amount < 100000 THEN 3 WHEN amount < 500000 THEN 4
              ELSE 5 END AS band
  FROM deals)
SELECT region, band,
       CAST(CASE band WHEN 1 THEN 0 WHEN 2 THEN 10000 WHEN 3 THEN 50000 WHEN 4 THEN 100000
                      WHEN 5 THEN 500000 END AS DECIMAL(12,2)) AS band_low,
       CAST(CASE band WHEN 0 THEN 0 WHEN 1 THEN 10000 WHEN 2 THEN 50000 WHEN 3 THEN 100000
                      WHEN 4 THEN 500000 END AS DECIMAL(12,2)) AS band_high,
       COUNT(*) AS deal_count, SUM(amount) AS total_amount
FROM b GROUP BY region, band
"""

SNAPSHOT_CONSISTENCY_SQL = """
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(32,2)) AS region_total,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(32,2)) AS product_total,
       COUNT(*) AS region_deals, COUNT(*) AS product_deals, TRUE AS consistent
FROM deals
"""


ACTIVE_PIPELINE_BY_STAGE_SQL = """
SELECT stage, region, count(*) AS open_deals, CAST(sum(amount) AS DECIMAL(22,2)) AS open_amount
FROM deals WHERE status <> 'Closed' GROUP BY stage, region"""

PRODUCT_REGION_CLOSED_SHARE_SQL = """
SELECT product, region, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS deal_count,
       count(*) FILTER (status = 'Closed') AS closed_deals,
       CAST(sum(CASE WHEN status = 'Closed' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS closed_amount,
       CAST(sum(CASE WHEN status = 'Closed' THEN amount ELSE 0 END) AS DOUBLE) / nullif(CAST(sum(amount) AS DOUBLE), 0) AS closed_share
FROM deals GROUP BY product, region"""


def active_pipeline_by_stage(deals: DataFrame) -> DataFrame:
    """Open deals and their amount per stage and region: where value waits to be closed."""
    return deals.where(M.is_open()).groupBy("stage", "region").agg(
        F.count(F.lit(1)).alias("open_deals"), F.sum("amount").cast(MONEY_SUM).alias("open_amount"))


def product_region_closed_share(deals: DataFrame) -> DataFrame:
    """Per product and region, how much of the total amount is closed."""
    totals = deals.groupBy("product", "region").agg(
        M.total_amount(), M.deal_count(), F.count_if(F.coalesce(M.is_closed(), F.lit(False))).alias("closed_deals"), M.closed_amount())
    share = F.try_divide(F.col("closed_amount").cast("double"), F.col("total_amount").cast("double"))
    return totals.withColumn("closed_share", share)
