"""Holding rows to the declared table constraints, and appending them to a stored table.

``conform`` casts each column to its declared type and guards the declared
constraints with ``raise_error``: a null id or a string longer than its
VARCHAR length fails the write instead of being stored. The guards are
plain column expressions, so they run in the same generated code as the
write, with no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.schemas import DECLARED_LENGTHS, NOT_NULL, TABLES


def conform(df: DataFrame, table: str) -> DataFrame:
    """The rows of ``df`` as ``table``'s declared columns, failing on any broken constraint.

    Columns are matched by name; values are cast with ANSI rules, so an
    amount beyond NUMBER(12,2) or an unparsable date raises too.
    """
    schema = TABLES[table]
    lengths = DECLARED_LENGTHS.get(table, {})
    required = set(NOT_NULL.get(table, []))
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if field.name in required:
            value = F.when(value.isNull(), F.raise_error(F.lit(f"{table}.{field.name} is null"))).otherwise(value)
        if field.name in lengths:
            limit = lengths[field.name]
            value = F.when(F.length(value) > limit,
                           F.raise_error(F.concat(F.lit(f"{table}.{field.name} is longer than {limit}: "),
                                                  value))).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def append_rows(df: DataFrame, table: str, path: str) -> None:
    """Append ``df`` to the stored table at ``path`` by column name, after ``conform``.

    Plain inserts: repeated ids and repeated rows are kept, as the table has no key.
    """
    conform(df, table).write.mode("append").parquet(path)
