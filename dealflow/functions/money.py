"""Money for display and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def format_currency(col) -> Column:
    """Whole US dollars with thousands separators: '$1,235', '-$1,235'; null prints '$0'.

    Halves round away from zero (``round`` is half-up on decimals, while
    ``format_number`` alone would round half to even), and the sign comes
    from the unrounded value, so -0.4 prints '-$0'.
    """
    value = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0))
    sign = F.when(value < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.concat(sign, F.format_number(F.round(F.abs(value), 0), 0))


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column as a double, for consumers that want floats."""
    return df.select([
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])
