"""The sales mart: deals with repeats merged, names cleaned, and the attributes of their product and customer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dealflow.functions.text import name_key

KEPT = ["sale_id", "sale_date", "amount", "stage", "status"]
KEYS = {"product": "product_key", "customer_name": "customer_key", "region": "region_key"}
LOG = "mart_log"
SPREAD = 16


def _attributes(dimension: DataFrame, name: str, key: str, columns: list[str]) -> DataFrame:
    """One row per name key; an attribute on which its rows disagree is null."""
    keyed = dimension.select(name_key(name).alias(key), *columns).where(F.col(key).isNotNull())
    return keyed.groupBy(key).agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns])


def sales_mart(deals: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per distinct deal after its names are cleaned; ``copies`` says how many deals rows stand behind it.

    Deals are moved once: they meet their customer's attributes in the partitions in which their repeats are
    merged. A customer's deals are spread over ``SPREAD`` of these, since a few customers have a large share.
    """
    spread = F.pmod(F.xxhash64("sale_id"), F.lit(SPREAD)).cast("int").alias("part")
    rows = deals.select(*KEPT, *[name_key(name).alias(key) for name, key in KEYS.items()], spread)
    customers = _attributes(accounts, "customer_name", "customer_key", ["industry", "company_size"])
    customers = customers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.join(customers.hint("merge"), on=["customer_key", "part"], how="left")
    rows = rows.groupBy("part", *KEPT, *KEYS.values(), "industry", "company_size").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.join(_attributes(products, "product_name", "product_key", ["category", "price_tier"]), on="product_key", how="left")
    return rows.select(*KEPT, *KEYS.values(), "category", "price_tier", "industry", "company_size", "copies")


def read_sales_mart(spark: SparkSession, store: str) -> DataFrame:
    """The mart that was built last."""
    latest = spark.read.parquet(f"{store}/{LOG}").orderBy(F.desc("seq")).first()
    return spark.read.parquet(f"{store}/mart/{latest['version']}")


def build_sales_mart(deals: DataFrame, products: DataFrame, accounts: DataFrame, store: str) -> DataFrame:
    """Build the mart anew and put it in the place of the earlier one.

    It is written whole to a folder of its own, and readers move to it with one
    record in a log; a build that stops before leaves the earlier mart in use.
    One build at a time is assumed.
    """
    spark, version = deals.sparkSession, uuid.uuid4().hex
    sales_mart(deals, products, accounts).write.parquet(f"{store}/mart/{version}")
    try:
        seq = spark.read.parquet(f"{store}/{LOG}").agg(F.max("seq")).first()[0] + 1
    except AnalysisException:
        seq = 1  # the first build
    spark.createDataFrame([(version, seq)], "version string, seq bigint").write.mode("append").parquet(f"{store}/{LOG}")
    return read_sales_mart(spark, store)
