"""What customers buy together: product bundles and cross-selling, over closed deals of catalogue products.

Names count by their key, so spellings of one customer or product agree.
Deals are reduced to distinct purchases first; arrays hold catalogue
products only, so no array grows with the deals. Equal baskets are counted
and then searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions import measures as M
from dealflow.functions.dates import month_start
from dealflow.functions.text import keyed_values

BUNDLES = "products array<string>, baskets bigint, support double, lift double"


def purchases(deals: DataFrame, products: DataFrame, *more: str) -> DataFrame:
    """(customer_key, product_key, ``more``) of closed deals, once per spelling; products outside the catalogue are left out."""
    raw = deals.where(M.is_closed()).select("customer_name", "product", *more).dropna().distinct()
    catalogue = keyed_values(products, "product_name", key="product_key").select("product_key").distinct()
    sold = keyed_values(raw, "product", key="product_key").join(catalogue, on="product_key", how="left_semi")
    buyers = keyed_values(raw, "customer_name", key="customer_key").where("customer_key is not null")
    return raw.join(sold, on="product").join(buyers, on="customer_name").select("customer_key", "product_key", *more)


def frequent_sets(baskets: DataFrame, least: int) -> Iterator[DataFrame]:
    """``products`` and ``baskets`` of all sets that at least ``least`` baskets contain: first single products, then pairs, and so on.

    ``baskets`` has different sorted arrays ``items``, each with the number ``n`` of baskets that are equal to it.
    """
    # ``rest`` holds the items that may still join ``products``: those behind its last one.
    grown = baskets.select(F.array().cast("array<string>").alias("products"), F.col("items").alias("rest"), "n")
    while True:
        longer = grown.select("products", "rest", "n", F.posexplode("rest").alias("at", "item")).select(
            F.concat("products", F.array("item")).alias("products"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n")
        found = longer.groupBy("products").agg(F.sum("n").alias("baskets")).where(F.col("baskets") >= least).checkpoint()
        if found.isEmpty():
            return
        yield found
        grown = (longer.where(F.size("rest") > 0).join(found, on="products", how="left_semi")
                 .groupBy("products", "rest").agg(F.sum("n").alias("n")).checkpoint())


def product_bundles(deals: DataFrame, products: DataFrame, min_support: float = 0.02, min_baskets: int = 20) -> DataFrame:
    """Sets of two or more products that many customers buy within one calendar month.

    A basket is what one customer buys in one month. A set is reported when at
    least ``min_support`` of all baskets, and ``min_baskets`` of them, contain it.
    ``lift`` compares its support with that of products bought independently.
    """
    bought = purchases(deals.withColumn("month", month_start("sale_date")), products, "month")
    held = bought.groupBy("customer_key", "month").agg(F.sort_array(F.collect_set("product_key")).alias("items"))
    baskets = held.groupBy("items").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = baskets.agg(F.sum("n")).first()[0] or 0
    least = max(min_baskets, math.ceil(Decimal(str(min_support)) * total), 1)
    # A set is at most as frequent as its rarest product, so rare products need not enter the search.
    single = baskets.select(F.explode("items").alias("product_key"), "n").groupBy("product_key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint()
    frequent = single.agg(F.sort_array(F.collect_list("product_key")).alias("frequent"))
    searched = baskets.crossJoin(F.broadcast(frequent)).groupBy(F.array_intersect("items", "frequent").alias("items")).agg(F.sum("n").alias("n"))
    sets = [found for found in frequent_sets(searched.where(F.size("items") > 1), least)][1:]
    if not sets:
        return deals.sparkSession.createDataFrame([], BUNDLES)
    members = reduce(DataFrame.unionByName, sets).select("products", "baskets", F.explode("products").alias("product_key"))
    expected = members.join(single, on="product_key").groupBy("products", "baskets").agg(F.product(F.col("n") / total).alias("expected"))
    support = F.col("baskets") / F.lit(total)
    return expected.select("products", "baskets", support.alias("support"), (support / F.col("expected")).alias("lift"))


def cross_sell_recommendations(deals: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """For each customer, up to ``k`` products it hasn't bought but that buyers of one of its products often have.

    The score of a product is the largest share of buyers of any one owned
    product who have it too. Customers who own the same products get the same
    answer, so it is worked out once per distinct set. Of each owned product
    only the ``k`` best partners outside the set are looked at: whatever ranks
    behind them there also ranks behind them overall.
    """
    owners = purchases(deals, products).groupBy("customer_key").agg(F.sort_array(F.collect_set("product_key")).alias("owned")).checkpoint()
    sets = owners.groupBy("owned").agg(F.count(F.lit(1)).alias("customers"))
    both = (sets.select("customers", "owned", F.explode("owned").alias("based_on"))
            .select("customers", "based_on", F.explode("owned").alias("product_key"))
            .groupBy("based_on", "product_key").agg(F.sum("customers").alias("n")))
    having = both.where("based_on = product_key").select("based_on", F.col("n").alias("buyers"))
    # Shares compare exactly as decimals of 19 places, for up to a billion customers.
    exact = -(F.col("n").cast("decimal(18,0)") / F.col("buyers").cast("decimal(18,0)"))
    partner = F.struct(exact.alias("order"), "product_key", (F.col("n") / F.col("buyers")).alias("score"))
    partners = both.where("based_on != product_key").join(having, on="based_on").groupBy("based_on").agg(F.sort_array(F.collect_list(partner)).alias("partners"))
    offers = sets.select("owned", F.explode("owned").alias("based_on")).join(partners, on="based_on")
    fresh = F.slice(F.filter("partners", lambda p: ~F.array_contains("owned", p["product_key"])), 1, k)
    best = offers.select("owned", "based_on", F.explode(fresh).alias("p")).groupBy("owned", "p.product_key").agg(F.min(F.struct("p.order", "based_on", "p.score")).alias("b"))
    rank = F.row_number().over(Window.partitionBy("owned").orderBy("b.order", "product_key"))
    top = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return owners.join(top, on="owned").select("customer_key", "rank", "product_key", "b.score", "b.based_on")
