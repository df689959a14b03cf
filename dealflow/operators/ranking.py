"""Rankings, medians, quantiles and distinct counts per group.

Groups here are skewed (a few regions, one product with a fifth of the
deals, one account with a tenth), so no operator sorts or collects a
whole group's rows in one task:

* top-k per region keeps each task's own top k before the shuffle, so only
  a few rows per task and region are ranked together;
* the exact median refines a histogram of magnitude buckets and ranks only
  the values in the buckets holding the middle ranks;
* approximate quantiles and distinct counts use mergeable sketches
  (Greenwald-Khanna in ``percentile_approx``, HyperLogLog++).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions import measures as M
from dealflow.schemas import MONEY_SUM


def top_deals_per_region(deals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest deals of each region by amount, ties broken by id, date, names, status.

    Spark pushes the limit on ``row_number`` below the shuffle: every task
    sends at most ``k`` rows per region, so one scan is enough and no task
    ranks a whole region.
    """
    order = [F.desc("amount"), F.asc("sale_id"), F.asc_nulls_first("sale_date"),
             F.asc_nulls_first("product"), F.asc_nulls_first("customer_name"), F.asc_nulls_first("status")]
    rank = F.row_number().over(Window.partitionBy("region").orderBy(*order))
    ranked = deals.where(F.col("amount").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "sale_id", "product", "customer_name",
                         "amount", "sale_date", "status")


def top_accounts_by_closed(deals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest closed amount (exact names, variants separate).

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end.
    """
    per = (deals.where(M.is_closed() & F.col("customer_name").isNotNull())
           .groupBy("customer_name")
           .agg(F.sum("amount").cast(MONEY_SUM).alias("closed_amount"), F.count(F.lit(1)).alias("closed_deals"))
           .where(F.col("closed_amount").isNotNull()))
    top = per.orderBy(F.desc("closed_amount"), F.asc("customer_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("closed_amount"), F.asc("customer_name")))
    return top.select(rank.cast("int").alias("rank"), "customer_name", "closed_amount", "closed_deals")


MANTISSA_STEPS = 64  # histogram buckets per power of two: each spans under 1.6% of its values


def magnitude_bucket(value) -> "F.Column":
    """A bucket number that never decreases as the value grows (0 for zero, signed otherwise).

    Buckets follow the binary exponent of the value and 64 steps of its
    mantissa, so they are narrow relative to the value at every scale.
    """
    x = F.abs(value.cast("double"))
    e = F.floor(F.log2(x))
    step = F.least(F.floor((x / F.pow(F.lit(2.0), e) - 1) * MANTISSA_STEPS), F.lit(MANTISSA_STEPS))
    magnitude = (e + 2000) * MANTISSA_STEPS + step
    return F.when(x == 0, F.lit(0)).otherwise(F.signum(value.cast("double")) * magnitude).cast("long")


def median_by(deals: DataFrame, key: str = "product", value: str = "amount") -> DataFrame:
    """Exact median of ``value`` per ``key``; the mean of the two middle values for even counts.

    Two passes, neither holding a whole group in one task: a histogram of
    counts per (key, magnitude bucket) locates the buckets holding the two
    middle ranks, then only values in those buckets are counted exactly
    and ranked. Every step is a hash aggregate or a window over one key's
    buckets (at most a few thousand rows).
    """
    rows = deals.select(key, value, magnitude_bucket(F.col(value)).alias("b"))
    # Null values share a bucket of count 0: it never holds a middle rank, but keeps keys that have no values.
    hist = rows.groupBy(key, "b").agg(F.count(value).alias("c"))
    w = Window.partitionBy(key).orderBy("b")
    hist = (hist.withColumn("upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("n", F.sum("c").over(Window.partitionBy(key))))
    lo_k, hi_k = F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2)

    def holds(k):
        return (F.col("upto") - F.col("c") < k) & (F.col("upto") >= k)

    targets = hist.where(holds(lo_k) | holds(hi_k) | (F.col("n") == 0)).select(
        F.col(key).alias("t_key"), F.col("b").alias("t_b"), (F.col("upto") - F.col("c")).alias("before"),
        lo_k.alias("lo_k"), hi_k.alias("hi_k"), "n")
    inside = rows.join(targets, rows[key].eqNullSafe(targets["t_key"]) & rows["b"].eqNullSafe(targets["t_b"]))
    counts = inside.groupBy(key, "b", "before", "lo_k", "hi_k", "n", value).agg(F.count(F.lit(1)).alias("c"))
    wb = Window.partitionBy(key, "b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.col("before") + F.sum("c").over(wb))

    def covers(k):
        return (F.col("upto") - F.col("c") < k) & (F.col("upto") >= k)

    picked = ranked.groupBy(key, "n").agg(
        F.max(F.when(covers(F.col("lo_k")), F.col(value))).alias("v1"),
        F.max(F.when(covers(F.col("hi_k")), F.col(value))).alias("v2"))
    median = ((F.col("v1") + F.col("v2")) / 2).cast("decimal(15,3)")
    return picked.select(key, F.col("n").alias("amounts"), median.alias("median_amount"))


def approx_quantiles_by(deals: DataFrame, key: str = "product", value: str = "amount",
                        quantiles=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key from a mergeable sketch; rank error at most 1/accuracy."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    out = deals.groupBy(key).agg(F.count(value).alias("amounts"), q.alias("q"))
    return out.select(key, "amounts", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def distinct_customers_by_region(deals: DataFrame) -> DataFrame:
    """Exact distinct and repeat customer names per region, from (region, name) partial counts."""
    per = deals.groupBy("region", "customer_name").agg(F.count(F.lit(1)).alias("c"))
    named = F.col("customer_name").isNotNull()
    return per.groupBy("region").agg(
        F.sum("c").alias("deals"),
        F.count(F.when(named, 1)).alias("distinct_customers"),
        F.count(F.when(named & (F.col("c") > 1), 1)).alias("repeat_customers"))


def approx_distinct_customers_by_region(deals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customer names per region estimated with HyperLogLog++ (relative sd ``rsd``)."""
    return deals.groupBy("region").agg(
        F.count(F.lit(1)).alias("deals"),
        F.approx_count_distinct("customer_name", rsd).alias("distinct_customers"))


def approx_top_by_count(df: DataFrame, column: str = "customer_name", top: int = 20,
                        counters: int = 5000) -> DataFrame:
    """The most frequent values of ``column``, from Spark's mergeable frequent-items sketch.

    Counts are off by at most N/(counters+1) for N rows, and no task's memory
    depends on the number of distinct values. Values that the sketch can't tell
    from rare ones are left out, so there may be fewer than ``top``.
    """
    # The sketch's error is 3.5 N over its table size, of which it fills three quarters.
    tracked = math.ceil(3.5 * 0.75 * (counters + 1))
    found = (df.where(F.col(column).isNotNull()).select(F.col(column).alias("item"))
             .agg(F.expr(f"approx_top_k(item, {top}, {tracked})").alias("found")).select(F.inline("found")))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("item")))
    return found.select(rank.cast("int").alias("rank"), F.col("item").alias(column), F.col("count").alias("deal_count_est"))


# ---- reference SQL (DuckDB) over the tables as views ---------------------------------

TOP_DEALS_PER_REGION_SQL = """
WITH r AS (
  SELECT region, sale_id, product, customer_name, amount, sale_date, status,
         ROW_NUMBER() OVER (PARTITION BY region ORDER BY amount DESC, sale_id ASC,
                            sale_date ASC NULLS FIRST, product ASC NULLS FIRST,
                            customer_name ASC NULLS FIRST, status ASC NULLS FIRST) AS rank
  FROM deals WHERE amount IS NOT NULL)
SELECT region, CAST(rank AS INTEGER) AS rank, sale_id, product, customer_name, amount, sale_date, status
FROM r WHERE rank <= 10
"""

TOP_ACCOUNTS_BY_CLOSED_SQL = """
WITH c AS (
  SELECT customer_name, SUM(amount) AS closed_amount, COUNT(*) AS closed_deals
  FROM deals WHERE status = 'Closed' AND customer_name IS NOT NULL GROUP BY customer_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY closed_amount DESC, customer_name ASC) AS rank
      FROM c WHERE closed_amount IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, customer_name, closed_amount, closed_deals FROM r WHERE rank <= 100
"""

MEDIAN_DEAL_SIZE_BY_PRODUCT_SQL = """
WITH r AS (
  SELECT product, amount, ROW_NUMBER() OVER (PARTITION BY product ORDER BY amount) AS rn,
         COUNT(*) OVER (PARTITION BY product) AS n
  FROM deals WHERE amount IS NOT NULL),
m AS (
  SELECT product,
         CAST((MIN(amount) FILTER (WHERE rn = (n + 1) // 2) + MIN(amount) FILTER (WHERE rn = n // 2 + 1)) * 0.5
              AS DECIMAL(15,3)) AS median_amount
  FROM r GROUP BY product),
a AS (SELECT product, COUNT(amount) AS amounts FROM deals GROUP BY product)
SELECT a.product, a.amounts, m.median_amount
FROM a LEFT JOIN m ON a.product IS NOT DISTINCT FROM m.product
"""

DISTINCT_CUSTOMERS_BY_REGION_SQL = """
WITH p AS (SELECT region, customer_name, COUNT(*) AS c FROM deals GROUP BY region, customer_name)
SELECT region, SUM(c) AS deals, COUNT(customer_name) AS distinct_customers,
       COUNT(*) FILTER (WHERE customer_name IS NOT NULL AND c > 1) AS repeat_customers
FROM p GROUP BY region
"""
