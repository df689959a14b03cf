"""Active customers over any range of dates, answered from one stored summary per day.

A summary holds a day's number of deals and a sketch of its distinct customers.
Sketches merge, so a customer with deals on several days counts once, and no
range needs the deals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions.dates import month_start
from dealflow.functions.text import keyed_values

SKETCH_BITS = 14  # 2^14 registers: a standard error below 1 %, and at most 16 KB a day


def store_daily_customers(deals: DataFrame, path: str) -> None:
    """Write one summary per deal date to the new folder ``path``; deals without date or customer don't count."""
    per = deals.where("sale_date is not null and customer_name is not null").groupBy(F.col("sale_date").alias("day"), "customer_name").agg(F.count(F.lit(1)).alias("n"))
    keys = keyed_values(deals, "customer_name", key="customer_key").where("customer_key is not null")
    days = per.join(keys, on="customer_name").groupBy("day").agg(F.sum("n").alias("deals"), F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"))
    days.write.parquet(path)


def active_customers_by_day(spark: SparkSession, path: str, start, end, months: int = 12) -> DataFrame:
    """For each day from ``start`` to ``end``, deals and distinct customers of the ``months`` up to it.

    A window is the end of its first month, the whole months after that, and
    the beginning of its last month. Each of these is merged once and shared, so a
    day costs three merges instead of one for every day of its window.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(F.trunc(F.add_months(first, -months), "month"), F.last_day(last))).alias("day"))
    days = days.join(spark.read.parquet(path), on="day", how="left").withColumn("month", month_start("day"))
    # Merging no sketch at all would give an empty one of another size, which doesn't merge with the rest.
    deals, some, customers = F.sum("deals"), F.count("customers"), F.hll_union_agg("customers")

    def running(order):
        w = Window.partitionBy("month").orderBy(order)
        return days.select("day", "month", deals.over(w).alias("deals"), F.when(some.over(w) > 0, customers.over(w)).alias("customers"))

    begun, ended = running(F.asc("day")), running(F.desc("day"))
    asked = days.where(F.col("day").between(first, last)).select("day", "month")
    parts = [begun.where(F.col("day").between(first, last)).select("day", "deals", "customers"),
             asked.select("day", F.add_months("day", -months).alias("first_day")).join(ended.withColumnRenamed("day", "first_day"), on="first_day").select("day", "deals", "customers")]
    if months > 1:
        whole = begun.where(F.col("day") == F.last_day("day")).select(F.explode(F.sequence(F.lit(1), F.lit(months - 1))).alias("later"), "month", "deals", "customers")
        between = whole.groupBy(F.add_months("month", F.col("later")).alias("month")).agg(deals.alias("deals"), F.when(some > 0, customers).alias("customers"))
        parts.append(asked.join(between, on="month").select("day", "deals", "customers"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("day").agg(F.coalesce(deals, F.lit(0)).alias("deal_count"), F.when(some > 0, F.hll_sketch_estimate(customers)).otherwise(0).alias("active_customers"))
