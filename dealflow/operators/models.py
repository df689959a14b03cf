"""Learned views of the pipeline: close likelihood, expected pipeline, forecasts, account segments.

Models are Spark ML estimators (distributed L-BFGS logistic regression,
k-means), fitted on features built with DataFrame expressions; nothing is
collected to the Spark driver but model coefficients. Features come only
from what is known when a deal is opened (product, region, amount, date,
the matched account's industry and size), never from stage or status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.functions.dates import as_of_date, month_start
from dealflow.schemas import MONEY_SUM

UNKNOWN = "unknown"
CATEGORICAL = ["product", "region", "industry", "company_size", "month_of_year"]
CATEGORY_SLOTS = 4096  # places that category values are hashed to, however many spellings there are
SPREAD = 8  # tasks among which the deals of one customer are dealt out when accounts are joined
MODEL_AS_OF = dt.date(2026, 6, 30)


def account_attributes(accounts: DataFrame) -> DataFrame:
    """Per exact customer name: its single distinct non-null industry and size, else 'unknown'."""
    def single(c):
        return F.when(F.count_distinct(c) == 1, F.min(c)).otherwise(F.lit(UNKNOWN)).alias(c)
    return (accounts.where(F.col("customer_name").isNotNull())
            .groupBy("customer_name").agg(single("industry"), single("company_size")))


def deal_features(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deals with what the model may know of them.

    One customer may have a large part of the deals, so its deals are spread over
    several tasks. Accounts are hashed, which spares a task from sorting its deals.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("place")
    attrs = account_attributes(accounts).select("*", places).hint("shuffle_hash")
    place = F.pmod(F.xxhash64("sale_id"), F.lit(SPREAD)).cast("int")
    joined = deals.withColumn("place", place).join(attrs, on=["customer_name", "place"], how="left").drop("place")
    amount = F.col("amount").cast("double")
    def level(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNKNOWN)).otherwise(F.col(c)).alias(f"{c}_f")

    return joined.select(
        "*", level("product"), level("region"), level("industry"), level("company_size"),
        F.month("sale_date").cast("string").alias("month_of_year_f"),
        F.coalesce(F.signum(amount) * F.log1p(F.abs(amount)), F.lit(0.0)).alias("log_amount"),
        F.coalesce(F.year("sale_date") + F.dayofyear("sale_date") / 366.0, F.lit(float(MODEL_AS_OF.year))).alias("year_frac"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=[f"{c}_f" for c in CATEGORICAL], outputCol="categories", numFeatures=CATEGORY_SLOTS),
        VectorAssembler(inputCols=["categories", "log_amount", "year_frac"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, tol=1e-5, regParam=0.001)])


def scored_deals(deals: DataFrame, accounts: DataFrame, as_of=MODEL_AS_OF, every_open: bool = False) -> DataFrame:
    """Held-out mature deals and open deals with their learned probability of closing.

    Open deals are those up to 179 days old, or with ``every_open`` all of them,
    whatever their date.

    Mature deals (known status, amount and date, 180 to 1095 days old) are
    labeled closed or not; those whose sale_id is divisible by 5 are held
    out for evaluation and the rest train the model.
    """
    anchor = as_of_date(as_of)
    age = F.datediff(anchor, F.col("sale_date"))
    feats = deal_features(deals, accounts).withColumn("age", age)
    labeled = (feats.where(F.col("status").isNotNull() & F.col("amount").isNotNull()
                           & F.col("sale_date").isNotNull() & age.between(180, 1095))
               .withColumn("label", M.is_closed().cast("double")))
    holdout = F.pmod(F.col("sale_id"), F.lit(5)) == 0
    # The fit passes over the training rows once per optimizer iteration; keep them (memory, spilling to disk) for its duration.
    train = labeled.where(~holdout).select(*[f"{c}_f" for c in CATEGORICAL], "log_amount", "year_frac", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline().fit(train)
    finally:
        train.unpersist()
    wanted = M.is_open() if every_open else M.is_open() & age.between(0, 179)
    open_deals = feats.where(wanted).withColumn("label", F.lit(None).cast("double"))
    scoring = (labeled.where(holdout).withColumn("set", F.lit("holdout"))
               .unionByName(open_deals.withColumn("set", F.lit("open"))))
    scored = model.transform(scoring)
    return scored.withColumn("p_close", vector_to_array("probability")[1])


def close_likelihood(deals: DataFrame, accounts: DataFrame, as_of=MODEL_AS_OF) -> DataFrame:
    return scored_deals(deals, accounts, as_of).select("sale_id", "set", "p_close")


def weighted_open_amount(deals: DataFrame, accounts: DataFrame, as_of=MODEL_AS_OF) -> DataFrame:
    """Per region: all open deals, their amount, and the amount weighted by the chance to close."""
    opened = scored_deals(deals, accounts, as_of, every_open=True).where(F.col("set") == "open")
    return opened.groupBy("region").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.sum("amount").cast(MONEY_SUM).alias("open_amount"),
        F.sum(F.col("amount").cast("double") * F.col("p_close")).cast(MONEY_SUM).alias("expected_amount"),
        F.avg("p_close").alias("mean_p_close"))


def monthly_bookings_forecast(deals: DataFrame, as_of=MODEL_AS_OF, horizon: int = 3) -> DataFrame:
    """Closed amount per region for the ``horizon`` months after the last complete one, from a trend.

    A month is complete if the as-of date is its last day or later. The history
    runs from a region's first month with closed deals to the last complete
    one; months without any count as 0. The trend is a least-squares line,
    fitted from sums. A region without such a history is forecast at 0.
    """
    next_month = month_start(F.date_add(as_of_date(as_of), 1))
    number = lambda date: F.year(date) * 12 + F.month(date)
    past = F.when(F.col("sale_date") < next_month, number(F.col("sale_date")))
    monthly = deals.where(M.is_closed()).groupBy("region", past.alias("i")).agg(F.sum("amount").cast("double").alias("y"))
    held = F.when(F.col("i").isNotNull(), F.coalesce("y", F.lit(0.0)))
    fit = monthly.groupBy("region").agg(F.min("i").alias("first"), F.coalesce(F.sum(held), F.lit(0.0)).alias("sy"),
                                        F.sum(held * F.col("i")).alias("siy"))
    n = F.col("n")
    fit = fit.withColumn("n", F.coalesce(number(next_month) - F.col("first"), F.lit(0)).cast("bigint"))
    fit = fit.withColumn("sxy", F.col("siy") - F.col("first") * F.col("sy")).withColumn("sx", n * (n - 1) / 2)
    spread = n * (n - 1) * (2 * n - 1) / 6 * n - F.col("sx") * F.col("sx")
    fit = fit.withColumn("slope", F.when(n > 1, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(0.0))
    fit = fit.withColumn("level", F.when(n > 0, (F.col("sy") - F.col("slope") * F.col("sx")) / n).otherwise(0.0))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    return ahead.select(
        "region", F.add_months(next_month, F.col("h")).alias("month"),
        F.greatest(F.col("level") + F.col("slope") * (n + F.col("h")), F.lit(0.0)).cast(MONEY_SUM).alias("forecast_closed"),
        n.alias("history_months"), F.col("slope").alias("monthly_trend"))


def account_segments(accounts: DataFrame, deals: DataFrame, as_of=MODEL_AS_OF, k: int = 4,
                     seed: int = 7) -> DataFrame:
    """Accounts clustered by deal behaviour: count, typical size, close rate, recency.

    Behaviour is aggregated per exact customer name (one hash aggregate over
    the deals), joined to the distinct accounts, standardized and clustered
    with k-means. Accounts without deals form segment -1.
    """
    anchor = as_of_date(as_of)
    behaviour = deals.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.percentile_approx(F.col("amount").cast("double"), 0.5, 1000).alias("typical_size"),
        (F.count(F.when(M.is_closed(), 1)) / F.greatest(F.count("status"), F.lit(1))).alias("close_rate"),
        F.datediff(anchor, F.max(F.when(F.col("sale_date") <= anchor, F.col("sale_date")))).alias("days_since_last"))
    pairs = accounts.select("customer_id", "customer_name").distinct()
    joined = pairs.join(behaviour, on="customer_name", how="left")
    active = joined.where(F.col("deal_count").isNotNull())
    feats = active.select(
        "*", F.log1p(F.col("deal_count").cast("double")).alias("f_count"),
        F.log1p(F.greatest(F.coalesce("typical_size", F.lit(0.0)), F.lit(0.0))).alias("f_size"),
        F.coalesce("close_rate", F.lit(0.0)).alias("f_rate"),
        F.log1p(F.greatest(F.coalesce("days_since_last", F.lit(100000)), F.lit(0)).cast("double")).alias("f_recency"))
    assembler = VectorAssembler(inputCols=["f_count", "f_size", "f_rate", "f_recency"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    finally:
        feats.unpersist()
    cols = ["customer_id", "customer_name", "deal_count", "typical_size", "close_rate", "days_since_last"]
    segmented = model.transform(feats).select(*cols, F.col("segment").cast("int"))
    idle = joined.where(F.col("deal_count").isNull()).select(
        "customer_id", "customer_name", F.lit(0).cast("bigint").alias("deal_count"),
        F.lit(None).cast("double").alias("typical_size"), F.lit(None).cast("double").alias("close_rate"),
        F.lit(None).cast("int").alias("days_since_last"), F.lit(-1).alias("segment"))
    return segmented.unionByName(idle)
