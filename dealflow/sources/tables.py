"""Reading the stored tables.

Tables are read with their declared schema so that a drifted file fails at
the scan instead of producing silently re-typed columns. Each call builds a
new lazy scan, so files appended since the last call are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.schemas import TABLES


def read_table(spark: SparkSession, format: str, schema=None, **options) -> DataFrame:
    """Read a whole table through any connector Spark knows (parquet, jdbc, json, ...)."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader.load()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the pipeline's stored tables below ``root``, typed as declared.

    The declared schema is given to the reader, so no file footers are read
    to infer it and a file whose column types drifted fails at the scan.
    Nullability is not enforced by Parquet readers, so the declared
    not-null ids are checked by ``conform_report`` rather than trusted here.
    """
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_deals(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "deals")


def read_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """Run ``query`` inside a JDBC source and read back only its result.

    Filters and aggregation in the query are answered by the source; Spark
    only receives the result rows. Pass ``partitionColumn``/``lowerBound``/
    ``upperBound``/``numPartitions`` with ``dbtable`` instead of ``query``
    to split a large read across tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def read_table_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, **options) -> DataFrame:
    """Read a whole source table in parallel slices of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (warehouses report upper-case names for unquoted identifiers)."""
    return df.toDF(*[c.lower() for c in df.columns])
