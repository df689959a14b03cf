"""Declared schemas of the stored tables and of the published reports.

The warehouse declares bounded strings (VARCHAR(n)); Spark has no checked
varchar, so lengths live in ``DECLARED_LENGTHS`` and are enforced by
``dealflow.operators.quality.conform_report``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)        # NUMBER(12,2) on the fact table
MONEY_SUM = T.DecimalType(22, 2)    # sum of MONEY, as Spark derives it
MONEY_TOTAL = T.DecimalType(32, 2)  # sum of MONEY_SUM
AVERAGE = T.DecimalType(16, 6)      # avg of MONEY, as Spark derives it

DEALS = T.StructType([
    T.StructField("sale_id", T.LongType(), False),
    T.StructField("product", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("stage", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price_tier", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("region", T.StringType()),
])

DEAL_INSERTS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("row_no", T.IntegerType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("sale_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("status", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("route", T.StringType(), False),
    T.StructField("query_params", T.StructType([T.StructField("product", T.StringType())])),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("duration_ms", T.IntegerType(), False),
])

TABLES = {
    "deals": DEALS,
    "products": PRODUCTS,
    "accounts": ACCOUNTS,
    "deal_inserts": DEAL_INSERTS,
    "api_requests": API_REQUESTS,
}

# Not-null ids and VARCHAR lengths declared on the warehouse tables.
NOT_NULL = {
    "deals": ["sale_id"],
    "products": ["product_id"],
    "accounts": ["customer_id"],
}
DECLARED_LENGTHS = {
    "deals": {"product": 50, "region": 20, "stage": 30, "customer_name": 100, "status": 20},
    "products": {"product_name": 50, "category": 30, "price_tier": 20},
    "accounts": {"customer_name": 100, "industry": 50, "company_size": 20, "region": 20},
}

# Published reports (snapshot records), in column order.
REGION_REPORT = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("total_amount", MONEY_SUM),
    T.StructField("deal_count", T.LongType()),
    T.StructField("avg_deal_size", AVERAGE),
    T.StructField("closed_amount", MONEY_SUM),
    T.StructField("open_amount", MONEY_SUM),
])

PRODUCT_REPORT = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("total_amount", MONEY_SUM),
    T.StructField("deal_count", T.LongType()),
    T.StructField("avg_deal_size", AVERAGE),
])

REPORTS = {"region": REGION_REPORT, "product": PRODUCT_REPORT}


def as_floating(schema: T.StructType) -> T.StructType:
    """The same record schema with every decimal read as a double."""
    return T.StructType([
        T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType, f.nullable)
        for f in schema.fields
    ])
