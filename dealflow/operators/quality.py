"""Data-quality audits: duplicates, declared constraints, column profiles, value spellings.

Audits over many columns turn the table into long (column, value) rows
with ``posexplode`` and aggregate once, so every column is profiled in a
single scan and exact distinct counts come from a two-level aggregate
(per value, then per column) instead of one distinct aggregate per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dealflow.functions.text import value_key
from dealflow.schemas import DECLARED_LENGTHS, MONEY_SUM, NOT_NULL

DEAL_COLUMNS = ["sale_id", "product", "region", "amount", "stage", "customer_name", "sale_date", "status"]
WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]|[\s\x{1c}-\x{1f}]$"


def distinct_deals(deals: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed to one, with the number of copies (nulls compare equal).

    Most rows occur once, so they are dealt out before they are counted: tasks that
    read the table needn't hold all their rows.
    """
    return deals.repartition(*DEAL_COLUMNS).groupBy(*DEAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_sale_ids(deals: DataFrame) -> DataFrame:
    """Sale ids on more than one row, and whether those rows are exact copies.

    Rows of one sale id are told apart by a 64-bit hash of their other columns, so
    no texts are moved. The hash skips nulls, so it also takes in where they are.
    """
    others = [c for c in DEAL_COLUMNS if c != "sale_id"]
    content = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    rows = deals.select("sale_id", "amount", content.alias("content")).repartition("sale_id")
    copies = rows.groupBy("sale_id", "content").agg(F.count(F.lit(1)).alias("copies"), F.sum("amount").alias("amount"))
    per = copies.groupBy("sale_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    return per.where(F.col("row_count") > 1).select(
        "sale_id", "row_count", "distinct_rows", (F.col("distinct_rows") == 1).alias("exact_copies"),
        "total_amount")


def _constraints(table: str):
    rows = [(c, "not_null", None) for c in NOT_NULL.get(table, [])]
    rows += [(c, "max_length", n) for c, n in DECLARED_LENGTHS.get(table, {}).items()]
    return rows


def conform_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared constraint (one row per constraint, zeros included)."""
    parts = []
    for table, df in tables.items():
        checks = _constraints(table)
        aggs = []
        for column, rule, limit in checks:
            broken = F.col(column).isNull() if rule == "not_null" else F.length(column) > F.lit(limit)
            aggs.append(F.count(F.when(broken, 1)).alias(f"{column}:{rule}"))
        counts = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(rule).alias("rule"), F.lit(limit).cast("int").alias("limit_value"),
                     F.col(f"`{column}:{rule}`").alias("violations"))
            for column, rule, limit in checks]))
        parts.append(counts.select(stacked.alias("v")).select("v.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """Raised by ``conform_tables`` when a declared constraint is broken."""


def conform_tables(tables: dict[str, DataFrame], report_path: str) -> DataFrame:
    """Write the violation report, then fail when any constraint is broken."""
    conform_report(tables).write.mode("overwrite").parquet(report_path)
    report = tables[next(iter(tables))].sparkSession.read.parquet(report_path)
    broken = report.where(F.col("violations") > 0).count()
    if broken:
        raise ConstraintViolation(f"{broken} declared constraints are broken; see {report_path}")
    return report


def _column_profile(df: DataFrame, table: str) -> DataFrame:
    """The profile of one table; while values are counted, a column goes by its place."""
    fields = df.schema.fields
    per_value = (df.select(F.posexplode(F.array(*[F.col(f.name).cast("string") for f in fields])).alias("place", "value"))
                 .groupBy("place", "value").agg(F.count(F.lit(1)).alias("c")))
    v = F.col("value")
    profile = per_value.groupBy("place").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.count(v).alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.sum(F.when(v == "", F.col("c")).otherwise(0)).alias("empty_strings"),
        F.sum(F.when(v.rlike(WHITESPACE), F.col("c")).otherwise(0)).alias("padded"))
    name = F.get(F.array(*[F.lit(f.name) for f in fields]), F.col("place"))
    text = F.get(F.array(*[F.lit(isinstance(f.dataType, T.StringType)) for f in fields]), F.col("place"))
    return profile.select(
        F.lit(table).alias("table_name"), name.alias("column_name"), "rows", "nulls", "distinct_values",
        F.when(text, F.col("max_length")).alias("max_length"),
        F.when(text, F.col("empty_strings")).cast("bigint").alias("empty_strings"),
        F.when(text, F.col("padded")).cast("bigint").alias("padded"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, exact distinct values and string facts for every column of every table."""
    return reduce(DataFrame.unionByName, [_column_profile(df, table) for table, df in tables.items()])


AUDITED = {
    "deals": ["product", "region", "stage", "status"],
    "accounts": ["industry", "company_size", "region"],
}


def column_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw spellings of each categorical column and the canonical value each folds to."""
    parts = []
    for table, columns in AUDITED.items():
        df = tables[table]
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("x"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "x.*")
                     .groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    keyed = values.withColumn("value_key", value_key(F.col("raw_value")))
    best = Window.partitionBy("table_name", "column_name", "value_key").orderBy(
        F.desc("rows"), F.asc("raw_value"))
    canonical = F.first("raw_value").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return keyed.select("table_name", "column_name", "raw_value", "value_key", "rows",
                        F.when(F.col("value_key").isNotNull(), canonical).alias("canonical_value"))


# ---- reference SQL (DuckDB) over the tables as views ---------------------------------

DISTINCT_DEALS_SQL = """
SELECT sale_id, product, region, amount, stage, customer_name, sale_date, status, COUNT(*) AS copies
FROM deals GROUP BY ALL
"""

DUPLICATE_SALE_IDS_SQL = """
WITH c AS (
  SELECT sale_id, product, region, amount, stage, customer_name, sale_date, status, COUNT(*) AS copies
  FROM deals GROUP BY ALL)
SELECT sale_id, SUM(copies) AS row_count, COUNT(*) AS distinct_rows, COUNT(*) = 1 AS exact_copies,
       CAST(SUM(amount * copies) AS DECIMAL(22,2)) AS total_amount
FROM c GROUP BY sale_id HAVING SUM(copies) > 1
"""

CONFORM_TABLES_SQL = """
SELECT 'deals' AS table_name, 'sale_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS limit_value,
       COUNT(*) FILTER (WHERE sale_id IS NULL) AS violations FROM deals
UNION ALL SELECT 'deals', 'product', 'max_length', 50, COUNT(*) FILTER (WHERE length(product) > 50) FROM deals
UNION ALL SELECT 'deals', 'region', 'max_length', 20, COUNT(*) FILTER (WHERE length(region) > 20) FROM deals
UNION ALL SELECT 'deals', 'stage', 'max_length', 30, COUNT(*) FILTER (WHERE length(stage) > 30) FROM deals
UNION ALL SELECT 'deals', 'customer_name', 'max_length', 100,
                 COUNT(*) FILTER (WHERE length(customer_name) > 100) FROM deals
UNION ALL SELECT 'deals', 'status', 'max_length', 20, COUNT(*) FILTER (WHERE length(status) > 20) FROM deals
UNION ALL SELECT 'products', 'product_id', 'not_null', NULL, COUNT(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'products', 'product_name', 'max_length', 50,
                 COUNT(*) FILTER (WHERE length(product_name) > 50) FROM products
UNION ALL SELECT 'products', 'category', 'max_length', 30, COUNT(*) FILTER (WHERE length(category) > 30) FROM products
UNION ALL SELECT 'products', 'price_tier', 'max_length', 20,
                 COUNT(*) FILTER (WHERE length(price_tier) > 20) FROM products
UNION ALL SELECT 'accounts', 'customer_id', 'not_null', NULL,
                 COUNT(*) FILTER (WHERE customer_id IS NULL) FROM accounts
UNION ALL SELECT 'accounts', 'customer_name', 'max_length', 100,
                 COUNT(*) FILTER (WHERE length(customer_name) > 100) FROM accounts
UNION ALL SELECT 'accounts', 'industry', 'max_length', 50, COUNT(*) FILTER (WHERE length(industry) > 50) FROM accounts
UNION ALL SELECT 'accounts', 'company_size', 'max_length', 20,
                 COUNT(*) FILTER (WHERE length(company_size) > 20) FROM accounts
UNION ALL SELECT 'accounts', 'region', 'max_length', 20, COUNT(*) FILTER (WHERE length(region) > 20) FROM accounts
"""
