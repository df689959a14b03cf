"""Normalized keys for names and categorical values.

``value_key``: trim, collapse inner white space to one space, case-fold.
``name_key``: the same after Unicode NFKC normalization, so that full-width
letters, ligatures and composed/decomposed accents of one name agree.
Empty results become null.

Spark has no NFKC normalization or full Unicode case folding among its
built-in functions, so both run as Arrow-batched pandas UDFs. Callers apply
them to the distinct raw values (after a ``distinct`` or an aggregate), not
to every fact row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_text(value, nfkc: bool):
    """Python form of the key rule, for one value."""
    if value is None:
        return None
    if nfkc:
        value = unicodedata.normalize("NFKC", value)
    value = " ".join(value.split()).casefold()
    return value or None


def _keys(values: pd.Series, nfkc: bool) -> pd.Series:
    """The key of each value, worked out once for all its repeats in a batch."""
    known = {v: clean_text(v, nfkc) for v in set(values)}
    return pd.Series([known[v] for v in values], dtype=object)


@F.pandas_udf(T.StringType())
def _value_key(values: pd.Series) -> pd.Series:
    return _keys(values, False)


@F.pandas_udf(T.StringType())
def _name_key(values: pd.Series) -> pd.Series:
    return _keys(values, True)


# Marked non-deterministic only so that the optimizer never moves a filter on a
# key below the distinct or aggregate that feeds it, which would run Python
# once per fact row instead of once per distinct value. The functions are pure.
_value_key_udf = _value_key.asNondeterministic()
_name_key_udf = _name_key.asNondeterministic()


def value_key(col) -> Column:
    return _value_key_udf(F.col(col) if isinstance(col, str) else col)


def name_key(col) -> Column:
    return _name_key_udf(F.col(col) if isinstance(col, str) else col)


def keyed_values(df: DataFrame, column: str, key_fn=name_key, key: str = "key") -> DataFrame:
    """Distinct raw values of ``column`` with their key; the UDF sees each value once."""
    return df.select(column).distinct().withColumn(key, key_fn(F.col(column)))
