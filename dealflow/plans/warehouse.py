"""First load of the warehouse: create the declared tables and insert the given rows.

Each row is an insert of its own, so one that breaks a declared constraint is
turned away alone and kept beside the table. The check is a column expression in
the same pass that writes the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.schemas import DECLARED_LENGTHS, NOT_NULL, TABLES
from dealflow.sources.appends import append_rows
from dealflow.sources.tables import load_table, table_path


def breaks_constraint(table: str) -> Column:
    """Whether a row has a null id or a string over its declared length (in code points; nulls have none)."""
    broken = [F.col(c).isNull() for c in NOT_NULL.get(table, [])]
    broken += [F.coalesce(F.length(c) > limit, F.lit(False)) for c, limit in DECLARED_LENGTHS.get(table, {}).items()]
    return reduce(lambda a, b: a | b, broken, F.lit(False))


def initial_load(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Create ``tables`` below the new folder ``root`` and fill them; per table, the rows given, stored and rejected.

    Inserts have no key: repeated rows and ids are all stored, values exactly.
    """
    counts = []
    for name, rows in tables.items():
        spark, rejected = rows.sparkSession, f"{root}/rejected/{name}"
        spark.createDataFrame([], TABLES[name]).write.mode("errorifexists").parquet(table_path(root, name))
        append_rows(rows.where(~breaks_constraint(name)), name, table_path(root, name))
        rows.where(breaks_constraint(name)).write.parquet(rejected)
        each = [rows, load_table(spark, root, name), spark.read.schema(rows.schema).parquet(rejected)]
        sides = reduce(DataFrame.unionAll, [side.select(F.lit(i).alias("side")) for i, side in enumerate(each)])
        counted = [F.count_if(F.col("side") == i).alias(c) for i, c in enumerate(("rows_given", "rows_stored", "rows_rejected"))]
        counts.append(sides.agg(*counted).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
