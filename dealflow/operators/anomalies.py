"""Deals and periods that stand out: amounts far beyond their product's usual size, and lasting shifts in bookings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import as_of_date
from dealflow.functions.text import keyed_values
from dealflow.operators.ranking import median_by


def outlier_deal_amounts(deals: DataFrame, factor: int = 20) -> DataFrame:
    """Deals whose amount, positive or negative, is at least ``factor`` times the median positive amount of their product.

    Spellings of a product count as one; deals without a product are a group of their own.
    """
    keyed = deals.join(keyed_values(deals, "product", key="product_key"), on="product", how="left")
    typical = median_by(keyed.where("amount > 0"), "product_key", "amount").select(F.col("product_key").alias("_key"), F.col("median_amount").alias("typical_amount"))
    size = F.abs("amount")
    return (keyed.join(typical, keyed["product_key"].eqNullSafe(typical["_key"])).where(size >= F.lit(factor) * F.col("typical_amount"))
            .select("sale_id", "product_key", "region", "customer_name", "sale_date", "amount", "typical_amount",
                    (size.cast("double") / F.col("typical_amount").cast("double")).alias("ratio")))


def level_shifts(values: np.ndarray, shortest: int, strictness: float) -> list[int]:
    """Positions at which the level of a series shifts for at least ``shortest`` values on both sides.

    Seeded binary segmentation: intervals of many lengths, each overlapping the
    next by half, are searched for the split that separates their means best.
    Of all splits that stand out from the noise, those found in the shortest
    interval are taken first, and intervals that hold a taken one are passed over.
    In the end each break moves to the best split between its neighbours.
    """
    n, active = len(values), values[values != 0]
    if n < 2 * shortest or not len(active):
        return []
    y = np.arcsinh(np.clip(values / np.median(np.abs(active)), -10, 10))  # a few huge days weigh little
    steps = np.diff(y)[(values[1:] != 0) | (values[:-1] != 0)]
    noise = np.median(np.abs(steps - np.median(steps))) / 0.6745 / np.sqrt(2) or steps.std() / np.sqrt(2)
    limit = strictness * noise * np.sqrt(2 * np.log(n))
    sums, found, length = np.concatenate([[0], np.cumsum(y)]), [], float(n)

    def best_split(a: int, b: int) -> tuple[float, int]:
        cut = np.arange(a + shortest, b - shortest + 1)
        left, right = cut - a, b - cut
        gain = np.abs((sums[cut] - sums[a]) / left - (sums[b] - sums[cut]) / right) * np.sqrt(left * right / (b - a))
        return gain.max(), int(cut[gain.argmax()])

    while length >= 2 * shortest:
        size = int(length)
        for a in {*range(0, n - size + 1, max(1, size // 2)), n - size}:
            gain, cut = best_split(a, a + size)
            if gain > limit:
                found.append((size, -gain, a, cut))
        length /= np.sqrt(2)
    breaks: list[int] = []
    for size, _, a, cut in sorted(found):
        if not any(a < b < a + size for b in breaks):
            breaks.append(cut)
    ends = [0, *sorted(breaks), n]
    for i in range(1, len(ends) - 1):
        if ends[i + 1] - ends[i - 1] >= 2 * shortest:
            ends[i] = best_split(ends[i - 1], ends[i + 1])[1]
    return ends[1:-1]


def regional_bookings_breaks(deals: DataFrame, as_of=None, shortest: int = 28, strictness: float = 1.5) -> DataFrame:
    """Days on which a region's level of daily bookings shifted for at least ``shortest`` days.

    Deals are summed per region and day first; one task then holds one region's
    days, however many deals these have. Days without deals count as 0, and
    deals dated after ``as_of`` are left out. Levels are average daily amounts
    of the whole stretch from one break to the next; a null region is a region.
    """
    daily = deals.where((F.col("sale_date") <= as_of_date(as_of)) & F.col("amount").isNotNull()).groupBy("region", "sale_date").agg(F.sum("amount").cast("double").alias("amount"))

    def breaks(days: pd.DataFrame) -> pd.DataFrame:
        at = days["sale_date"].map(lambda d: d.toordinal()).to_numpy()
        first = at.min()
        values = np.zeros(at.max() - first + 1)
        values[at - first] = days["amount"]
        cuts = [0, *level_shifts(values, shortest, strictness), len(values)]
        rows = [(days["region"].iloc[0], pd.Timestamp.fromordinal(int(first + b)).date(), values[a:b].mean(), values[b:c].mean(), b - a, c - b) for a, b, c in zip(cuts, cuts[1:], cuts[2:])]
        return pd.DataFrame(rows, columns=["region", "break_date", "level_before", "level_after", "days_before", "days_after"])

    return daily.groupBy("region").applyInPandas(breaks, "region string, break_date date, level_before double, level_after double, days_before int, days_after int")
