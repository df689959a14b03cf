"""Name resolution: normalized keys, spelling-distance matches and duplicate-account components.

Keys are computed once per distinct raw name (NFKC, trimmed, white space
collapsed, case-folded). Spelling-distance search never compares all
pairs: each key is expanded into its deletion neighbourhood (the key with
up to k characters removed, k = the distance bound); two keys within
Levenshtein distance k always share a neighbourhood string, so an equi-join
on neighbourhood strings yields every candidate pair, and Spark's built-in
``levenshtein`` confirms the distance. Components of the distance-1 graph
are found by iterated min-label propagation, each round cut from its
lineage with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.operators.components import connected_components
from dealflow.functions import measures as M
from dealflow.functions.dates import month_start
from dealflow.functions.text import name_key
from dealflow.schemas import MONEY_SUM



def _keyed(names: DataFrame, raw: str, key: str = "name_key") -> DataFrame:
    return names.withColumn(key, name_key(F.col(raw)))


def name_resolution(deals: DataFrame, dim: DataFrame, deal_col: str, dim_col: str, id_col: str,
                    raw_out: str, key_out: str, ids_out: str) -> DataFrame:
    """Every raw name in deals or the dimension, its key and the dimension ids sharing that key."""
    deal_counts = (deals.where(F.col(deal_col).isNotNull()).groupBy(deal_col)
                   .agg(F.count(F.lit(1)).alias("deal_count")).withColumnRenamed(deal_col, raw_out))
    dim_names = dim.where(F.col(dim_col).isNotNull()).select(F.col(dim_col).alias(raw_out)).distinct()
    raw = deal_counts.select(raw_out).unionByName(dim_names).distinct()
    keyed = _keyed(raw, raw_out, key_out)
    dim_keys = (dim.where(F.col(dim_col).isNotNull()).select(F.col(dim_col).alias(raw_out), id_col).distinct()
                .join(keyed, on=raw_out)
                .where(F.col(key_out).isNotNull())
                .groupBy(key_out).agg(F.array_sort(F.collect_set(id_col)).alias(ids_out)))
    out = (keyed.join(dim_keys, on=key_out, how="left")
           .join(deal_counts, on=raw_out, how="left"))
    return out.select(raw_out, key_out,
                      F.coalesce(F.col(ids_out), F.array().cast("array<bigint>")).alias(ids_out),
                      F.coalesce("deal_count", F.lit(0)).cast("bigint").alias("deal_count"))


def account_name_resolution(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    return name_resolution(deals, accounts, "customer_name", "customer_name", "customer_id",
                           "raw_name", "name_key", "account_ids")


def product_name_resolution(deals: DataFrame, products: DataFrame) -> DataFrame:
    return name_resolution(deals, products, "product", "product_name", "product_id",
                           "raw_product", "product_key", "product_ids")


def account_key_totals(deals: DataFrame) -> DataFrame:
    """Deal totals per normalized customer-name key, spelling variants merged."""
    per = deals.groupBy("customer_name").agg(
        M.deal_count(), F.sum("amount").cast(MONEY_SUM).alias("s"),
        M.closed_amount(), M.open_amount(), F.max("sale_date").alias("last_sale_date"))
    keyed = _keyed(per, "customer_name")
    return keyed.groupBy("name_key").agg(
        F.count("customer_name").alias("spellings"),
        F.sum("deal_count").alias("deal_count"),
        F.sum("s").cast(MONEY_SUM).alias("total_amount"),
        F.sum("closed_amount").cast(MONEY_SUM).alias("closed_amount"),
        F.sum("open_amount").cast(MONEY_SUM).alias("open_amount"),
        F.max("last_sale_date").alias("last_sale_date"))


def _drop_each(s: Column) -> Column:
    """All strings made by removing one character of ``s`` (code-point positions)."""
    n = F.length(s)
    dropped = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n)))
    return F.when(n > 0, dropped).otherwise(F.array().cast("array<string>"))


def deletion_neighbourhood(s: Column, k: int) -> Column:
    """``s`` and every string made from it by deleting up to ``k`` characters (distinct)."""
    level = F.array(s)
    out = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, _drop_each)))
        out = F.array_union(out, level)
    return out


def _within(left: DataFrame, right: DataFrame, lkey: str, rkey: str, k: int) -> DataFrame:
    """All (left, right) pairs of distinct keys within Levenshtein distance ``k``, via shared deletion strings.

    The strings meet as 64-bit hashes; a pair that only shares a hash falls to the check of its distance.
    A name has hundreds of them, which Spark's estimate of a table's size doesn't know: without the hint it
    would broadcast them all. For the same reason, names are dealt out to a set number of tasks.
    """
    def hashes(key):
        return F.explode(F.transform(deletion_neighbourhood(F.col(key), k), lambda s: F.xxhash64(s))).alias("v")

    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lv, rv = left.repartition(parts, F.xxhash64(lkey)).select(lkey, hashes(lkey)), right.repartition(parts, F.xxhash64(rkey)).select(rkey, hashes(rkey))
    pairs = lv.join(rv.hint("merge"), on="v").select(lkey, rkey).distinct()
    return pairs.withColumn("distance", F.levenshtein(F.col(lkey), F.col(rkey))).where(F.col("distance") <= k)


def deal_account_fuzzy_match(deals: DataFrame, accounts: DataFrame, max_distance: int = 2) -> DataFrame:
    """Accounts within a small spelling distance of deal names that match no account key."""
    deal_keys = _keyed(deals.where(F.col("customer_name").isNotNull()).select("customer_name").distinct(),
                       "customer_name", "deal_name_key").select("deal_name_key").where(
        F.col("deal_name_key").isNotNull()).distinct()
    acct = _keyed(accounts.select("customer_id", F.col("customer_name").alias("account_name")).distinct()
                  .where(F.col("account_name").isNotNull()), "account_name", "account_key")
    acct_keys = acct.select("account_key").where(F.col("account_key").isNotNull()).distinct()
    unknown = deal_keys.join(acct_keys, deal_keys["deal_name_key"] == acct_keys["account_key"], "left_anti")
    close = _within(unknown, acct_keys, "deal_name_key", "account_key", max_distance)
    return (close.join(acct, on="account_key")
            .select("deal_name_key", "customer_id", "account_name", F.col("distance").cast("int")))


def account_name_components(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Components of customer-name keys that chain together by one-character edits."""
    acct = _keyed(accounts.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name")
                  .distinct(), "customer_name")
    deal_names = _keyed(deals.where(F.col("customer_name").isNotNull()).select("customer_name").distinct(),
                        "customer_name")
    nodes = (acct.select("name_key").unionByName(deal_names.select("name_key"))
             .where(F.col("name_key").isNotNull()).distinct())
    pairs = _within(nodes.withColumnRenamed("name_key", "src"), nodes.withColumnRenamed("name_key", "dst"),
                    "src", "dst", 1).where(F.col("distance") == 1)
    groups = connected_components(pairs, "src", "dst")
    labels = (nodes.join(groups, nodes["name_key"] == groups["node"], "left")
              .select(F.col("name_key").alias("node"), F.coalesce("component", "name_key").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    ids = (acct.join(labels, acct["name_key"] == labels["node"])
           .groupBy("label").agg(F.array_sort(F.collect_set("customer_id")).alias("account_ids")))
    return (labels.join(sizes, on="label").join(ids, on="label", how="left")
            .select(F.col("node").alias("name_key"), F.col("label").alias("component_key"), "component_size",
                    F.coalesce("account_ids", F.array().cast("array<bigint>")).alias("account_ids")))


def customer_cohort_retention(deals: DataFrame) -> DataFrame:
    """Customers by the month of their first deal, and how many of them deal in each later month.

    Deals are reduced to one row per customer and month before anything is
    ordered, so a window holds one customer's months, never its deals.
    """
    named = deals.where("sale_date is not null and customer_name is not null").groupBy("customer_name", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    keys = named.select("customer_name").distinct().withColumn("customer", name_key("customer_name")).where("customer is not null")
    months = named.join(keys, on="customer_name").groupBy("customer", "month").agg(F.sum("deals").alias("deals"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("deals").alias("deal_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    # Every customer of a cohort has a deal in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "deal_count", "total_amount")
