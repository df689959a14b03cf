"""Whole tables as JSON records, for consumers outside the warehouse.

One record a line, in parallel; decimals become floating-point numbers, dates
text, and nulls are written, so that they stay apart from empty strings. An
export is a folder of its own; a record appended to ``_exports`` makes it the
current one, so readers never see half of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.money import decimals_to_double
from dealflow.schemas import as_floating

LOG = "_exports"


def export_records(df: DataFrame, root: str) -> str:
    """Write ``df`` as the current export below ``root``, in place of any earlier one; returns its folder."""
    name = f"export-{uuid.uuid4().hex}"
    decimals_to_double(df).write.option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(f"{root}/{name}")
    log = df.sparkSession.createDataFrame([(name,)], "name string").withColumn("exported_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{root}/{LOG}")
    return f"{root}/{name}"


def read_export(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The records of the current export of a table with ``schema``."""
    name = spark.read.parquet(f"{root}/{LOG}").agg(F.max_by("name", "exported_at")).first()[0]
    return spark.read.schema(as_floating(schema)).option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").json(f"{root}/{name}")
