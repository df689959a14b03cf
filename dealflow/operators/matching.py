"""Deals matched to the dimension tables by name.

Deals carry product and customer names, not ids. Every operator here
first reduces the deals to one row of partial sums per distinct name (a
hash aggregate with map-side combine, so the account holding a tenth of
the deals is one row), and only then joins with the dimension, which is
itself reduced to one row per name. The joins therefore never see the
fact rows; Spark's adaptive execution broadcasts whichever side turns out
small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.reference_sql import CLOSED_SUM, exact_avg
from dealflow.schemas import MONEY_SUM

NO_ACCOUNT = "no_account"
NO_PRODUCT = "no_product"
UNRESOLVED = "unresolved"


def _partials(deals: DataFrame, key: str) -> DataFrame:
    return deals.groupBy(key).agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.sum("amount").cast(MONEY_SUM).alias("s"),
        F.count("amount").alias("n"),
        F.sum(M.amount_when(M.is_closed())).cast(MONEY_SUM).alias("closed"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"))


def _single_value(column: str):
    """The one distinct non-null value among a name's rows, else 'unresolved'."""
    return F.when(F.count_distinct(column) == 1, F.min(column)).otherwise(F.lit(UNRESOLVED))


def industry_totals(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deal totals per account industry and company size."""
    names = accounts.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        _single_value("industry").alias("industry"), _single_value("company_size").alias("company_size"))
    per = _partials(deals, "customer_name")
    joined = per.join(names, on="customer_name", how="left")
    return (joined.select(F.coalesce("industry", F.lit(NO_ACCOUNT)).alias("industry"),
                          F.coalesce("company_size", F.lit(NO_ACCOUNT)).alias("company_size"),
                          "deal_count", "s", "closed")
            .groupBy("industry", "company_size").agg(
                F.sum("deal_count").alias("deal_count"),
                F.sum("s").cast(MONEY_SUM).alias("total_amount"),
                F.sum("closed").cast(MONEY_SUM).alias("closed_amount")))


def category_tier_totals(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deal totals per product category and price tier."""
    names = (products.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        _single_value("category").alias("category"), _single_value("price_tier").alias("price_tier"))
        .withColumnRenamed("product_name", "product"))
    per = _partials(deals, "product")
    joined = per.join(names, on="product", how="left")
    merged = (joined.select(F.coalesce("category", F.lit(NO_PRODUCT)).alias("category"),
                            F.coalesce("price_tier", F.lit(NO_PRODUCT)).alias("price_tier"),
                            "deal_count", "s", "n")
              .groupBy("category", "price_tier").agg(
                  F.sum("deal_count").alias("deal_count"), F.sum("s").cast(MONEY_SUM).alias("total_amount"),
                  F.sum("n").alias("n")))
    return merged.select("category", "price_tier", "deal_count", "total_amount",
                         M.average_of(F.col("total_amount"), F.col("n")).alias("avg_deal_size"))


def unknown_customers(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer names on deals that equal no account name exactly."""
    per = _partials(deals.where(F.col("customer_name").isNotNull()), "customer_name")
    known = accounts.select("customer_name").where(F.col("customer_name").isNotNull()).distinct()
    return per.join(known, on="customer_name", how="left_anti").select(
        "customer_name", "deal_count", F.col("s").alias("total_amount"), "first_sale_date", "last_sale_date")


def unknown_products(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Product names on deals (the empty string included) that equal no catalog name exactly."""
    per = _partials(deals.where(F.col("product").isNotNull()), "product")
    known = (products.select(F.col("product_name").alias("product"))
             .where(F.col("product").isNotNull()).distinct())
    return per.join(known, on="product", how="left_anti").select(
        "product", "deal_count", F.col("s").alias("total_amount"), "last_sale_date")


def customer_region_mismatch(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deals booked in a region that is none of their matched account's home regions."""
    homes = (accounts.where(F.col("customer_name").isNotNull() & F.col("region").isNotNull())
             .groupBy("customer_name").agg(F.array_sort(F.collect_set("region")).alias("account_regions")))
    per = (deals.where(F.col("region").isNotNull() & F.col("customer_name").isNotNull())
           .groupBy("customer_name", "region")
           .agg(F.count(F.lit(1)).alias("deal_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount")))
    joined = per.join(homes, on="customer_name", how="inner")
    return joined.where(~F.array_contains("account_regions", F.col("region"))).select(
        "customer_name", F.col("region").alias("deal_region"), "account_regions", "deal_count", "total_amount")


def dormant_accounts(deals: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Accounts with no deal in the twelve months up to ``as_of``."""
    from dealflow.functions.dates import as_of_date

    anchor = as_of_date(as_of)
    per = (deals.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.max(F.when(F.col("sale_date") <= anchor, F.col("sale_date"))).alias("last_deal_date"),
        F.count(F.lit(1)).alias("deals_ever")))
    pairs = accounts.select("customer_id", "customer_name").distinct()
    joined = pairs.join(per, on="customer_name", how="left")
    dormant = F.col("last_deal_date").isNull() | (F.col("last_deal_date") < F.add_months(anchor, -12))
    return joined.where(dormant).select(
        "customer_id", "customer_name", "last_deal_date",
        F.coalesce("deals_ever", F.lit(0)).cast("bigint").alias("deals_ever"))


# ---- reference SQL (DuckDB) over the tables as views, with the default parameters ----

INDUSTRY_TOTALS_SQL = f"""
WITH n AS (
  SELECT customer_name,
         CASE WHEN COUNT(DISTINCT industry) = 1 THEN MIN(industry) ELSE 'unresolved' END AS industry,
         CASE WHEN COUNT(DISTINCT company_size) = 1 THEN MIN(company_size) ELSE 'unresolved' END AS company_size
  FROM accounts WHERE customer_name IS NOT NULL GROUP BY customer_name)
SELECT COALESCE(n.industry, 'no_account') AS industry, COALESCE(n.company_size, 'no_account') AS company_size,
       COUNT(*) AS deal_count, SUM(amount) AS total_amount, {CLOSED_SUM} AS closed_amount
FROM deals d LEFT JOIN n ON d.customer_name = n.customer_name
GROUP BY 1, 2
"""

CATEGORY_TIER_TOTALS_SQL = f"""
WITH n AS (
  SELECT product_name,
         CASE WHEN COUNT(DISTINCT category) = 1 THEN MIN(category) ELSE 'unresolved' END AS category,
         CASE WHEN COUNT(DISTINCT price_tier) = 1 THEN MIN(price_tier) ELSE 'unresolved' END AS price_tier
  FROM products WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT COALESCE(n.category, 'no_product') AS category, COALESCE(n.price_tier, 'no_product') AS price_tier,
       COUNT(*) AS deal_count, SUM(amount) AS total_amount, {exact_avg()} AS avg_deal_size
FROM deals d LEFT JOIN n ON d.product = n.product_name
GROUP BY 1, 2
"""

UNKNOWN_CUSTOMERS_SQL = """
SELECT customer_name, COUNT(*) AS deal_count, SUM(amount) AS total_amount,
       MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date
FROM deals d
WHERE customer_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_name = d.customer_name)
GROUP BY customer_name
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product, COUNT(*) AS deal_count, SUM(amount) AS total_amount, MAX(sale_date) AS last_sale_date
FROM deals d
WHERE product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name = d.product)
GROUP BY product
"""

DORMANT_ACCOUNTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, customer_name FROM accounts),
d AS (
  SELECT customer_name, MAX(sale_date) FILTER (WHERE sale_date <= DATE '2026-06-30') AS last_deal_date,
         COUNT(*) AS deals_ever
  FROM deals WHERE customer_name IS NOT NULL GROUP BY customer_name)
SELECT a.customer_id, a.customer_name, d.last_deal_date, COALESCE(d.deals_ever, 0) AS deals_ever
FROM a LEFT JOIN d ON a.customer_name = d.customer_name
WHERE d.last_deal_date IS NULL OR d.last_deal_date < CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE)
"""
