"""The pipeline's measures as aggregate column expressions.

All of them stay inside Spark's hash aggregate (partial on the map side,
final after the shuffle), so skewed keys are absorbed before the exchange.

Semantics kept from the warehouse SQL:
  * a deal is closed only when ``status`` is exactly ``'Closed'``;
  * open means a non-null status other than exactly ``'Closed'``, so a null
    status counts in the total but in neither bucket;
  * conditional sums add 0 for rows that do not match, so a group with no
    matching row gives 0, while an all-null amount column gives null;
  * the deal count counts rows, null amounts and repeated rows included;
  * the average skips null amounts and is rounded half up to 6 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.schemas import AVERAGE, MONEY, MONEY_SUM, MONEY_TOTAL

CLOSED = "Closed"  # the one status value that means a won, closed deal


def is_closed(status: str = "status") -> Column:
    """True when the status is exactly 'Closed'; null for a null status."""
    return F.col(status) == F.lit(CLOSED)


def is_open(status: str = "status") -> Column:
    """True for a non-null status other than exactly 'Closed'; null for a null status."""
    return F.col(status) != F.lit(CLOSED)


def amount_when(condition: Column, amount: str = "amount") -> Column:
    """The row's amount when the condition holds, else 0 (a null condition gives 0)."""
    return F.when(condition, F.col(amount)).otherwise(F.lit(0).cast(MONEY))


def total_amount(amount: str = "amount") -> Column:
    return F.sum(amount).cast(MONEY_SUM).alias("total_amount")


def deal_count() -> Column:
    return F.count(F.lit(1)).alias("deal_count")


def avg_deal_size(amount: str = "amount") -> Column:
    return F.avg(amount).cast(AVERAGE).alias("avg_deal_size")


def closed_amount(amount: str = "amount", status: str = "status") -> Column:
    return F.sum(amount_when(is_closed(status), amount)).cast(MONEY_SUM).alias("closed_amount")


def open_amount(amount: str = "amount", status: str = "status") -> Column:
    return F.sum(amount_when(is_open(status), amount)).cast(MONEY_SUM).alias("open_amount")


def row_count(df):
    """One-row DataFrame with the number of rows, as a distributed count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def average_of(total: Column, count: Column) -> Column:
    """Mean from a sum and a count of non-null values, rounded like ``avg``.

    Used where partial sums are merged (incremental and streaming reports),
    so the average is never an average of averages.
    """
    return F.when(count > 0, (total.cast(MONEY_SUM) / count.cast("decimal(20,0)"))).cast(AVERAGE)


def sum_from_zero(column, alias: str | None = None) -> Column:
    """Sum of a money column that starts from 0: nulls add nothing, no rows give 0."""
    name = alias or column
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_TOTAL).alias(name)
