"""The index behind the dashboard's search box: what to offer for each text someone begins to type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions.text import name_key


def search_suggestions(deals: DataFrame, k: int = 10) -> DataFrame:
    """For every beginning of a customer's or product's name, or of a later word in it, the ``k`` entries with most deals.

    Deals are counted per name before names are expanded, so the index grows
    with the names. The limit on the rank runs before the shuffle too, so a
    single letter that begins a third of all names stays cheap.
    """
    sides = {"customer": "customer_name", "product": "product"}
    counts = [deals.where(F.col(column).isNotNull()).groupBy(F.lit(kind).alias("kind"), F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("n")) for kind, column in sides.items()]
    entries = (counts[0].unionByName(counts[1]).withColumn("entry_key", name_key("name")).where("entry_key is not null")
               .groupBy("kind", "entry_key").agg(F.sum("n").alias("deal_count")))
    size = F.length("entry_key")
    starts = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (F.substring("entry_key", i - 1, F.lit(1)) == " "))
    beginnings = F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), size - i + 1), lambda n: F.substring("entry_key", i, n))))
    prefixes = entries.select("kind", "entry_key", "deal_count", F.explode(F.array_distinct(beginnings)).alias("prefix")).where(~F.col("prefix").endswith(" "))
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("deal_count"), "kind", "entry_key"))
    return prefixes.withColumn("rank", rank).where(F.col("rank") <= k).select("prefix", "rank", "kind", "entry_key", "deal_count")
