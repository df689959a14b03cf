"""The snapshot refresh: recompute the region and product reports and replace both snapshots.

Both reports come from one scan of the deals: a GROUPING SETS aggregate
expands each row once per report before the partial aggregate, and
``grouping_id`` tells the two reports (and a rolled-up column from a null
key) apart. The small combined result is written once to a staging table
in the shared folder, so both snapshots describe the same read of the
deals even if an executor is lost or the deals change mid-run. Both
snapshots are then published together (``publish_snapshots``): readers
switch from the previous pair to the new one only when both are written,
and any failure raises instead of leaving a half-published pair.
"""

from __future__ import annotations

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions import measures as M
from dealflow.sources.snapshots import publish_snapshots, published_version, read_published
from dealflow.sources.tables import read_table

log = logging.getLogger(__name__)

REGION_SNAPSHOT = "by_region"
PRODUCT_SNAPSHOT = "by_product"
REGION_COLUMNS = ["region", "total_amount", "deal_count", "avg_deal_size", "closed_amount", "open_amount"]
PRODUCT_COLUMNS = ["product", "total_amount", "deal_count", "avg_deal_size"]


def snapshot_path(spark: SparkSession, root: str, report: str) -> str:
    """The currently published region or product snapshot below ``root``."""
    return f"{published_version(spark, root)}/{REGION_SNAPSHOT if report == 'region' else PRODUCT_SNAPSHOT}"


def both_reports(deals: DataFrame) -> DataFrame:
    """Region and product reports from one scan; ``gid`` 1 marks region rows, 2 product rows."""
    return deals.groupingSets([["region"], ["product"]], "region", "product").agg(
        M.total_amount(), M.deal_count(), M.avg_deal_size(), M.closed_amount(), M.open_amount(),
        F.grouping_id().alias("gid"))


def stage_reports(deals: DataFrame, root: str) -> DataFrame:
    """Write the combined aggregate once and return the durable copy."""
    spark = deals.sparkSession
    path = f"{root.rstrip('/')}/_staging/run-{uuid.uuid4().hex}"
    both_reports(deals).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_reports(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_region = staged.where(F.col("gid") == 1).select(*REGION_COLUMNS)
    by_product = staged.where(F.col("gid") == 2).select(*PRODUCT_COLUMNS)
    return by_region, by_product


def publish(staged: DataFrame, root: str) -> tuple[int, int]:
    """Publish both snapshots from the staged aggregate; return the records written to each."""
    groups = {r["gid"]: r["n"] for r in staged.groupBy("gid").agg(F.count(F.lit(1)).alias("n")).collect()}
    by_region, by_product = split_reports(staged)
    counts = publish_snapshots({
        REGION_SNAPSHOT: (by_region, ["region"], groups.get(1, 0)),
        PRODUCT_SNAPSHOT: (by_product, ["product"], groups.get(2, 0)),
    }, root)
    return counts[REGION_SNAPSHOT], counts[PRODUCT_SNAPSHOT]


def refresh_snapshots(deals: DataFrame, root: str) -> DataFrame:
    """Daily refresh: both reports from one read, both snapshots replaced, group counts returned."""
    spark = deals.sparkSession
    regions, products = publish(stage_reports(deals, root), root)
    log.info("published %d region and %d product records to %s", regions, products, root)
    return spark.createDataFrame([(regions, products)], "regions_processed bigint, products_processed bigint")


def read_region_report(spark: SparkSession, root: str, exact: bool = False, ordered: bool = True) -> DataFrame:
    return read_published(spark, root, REGION_SNAPSHOT, "region", exact=exact, ordered=ordered)


def read_product_report(spark: SparkSession, root: str, exact: bool = False, ordered: bool = True) -> DataFrame:
    return read_published(spark, root, PRODUCT_SNAPSHOT, "product", exact=exact, ordered=ordered)


def snapshot_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Both snapshots must describe the same deals: equal grand totals and deal counts."""
    region = read_region_report(spark, root, exact=True, ordered=False).select(
        F.lit(True).alias("is_region"), "total_amount", "deal_count")
    product = read_product_report(spark, root, exact=True, ordered=False).select(
        F.lit(False).alias("is_region"), "total_amount", "deal_count")
    side = F.col("is_region")
    totals = region.unionByName(product).agg(
        M.sum_from_zero(F.when(side, F.col("total_amount")), "region_total"),
        M.sum_from_zero(F.when(~side, F.col("total_amount")), "product_total"),
        F.coalesce(F.sum(F.when(side, F.col("deal_count"))), F.lit(0)).cast("bigint").alias("region_deals"),
        F.coalesce(F.sum(F.when(~side, F.col("deal_count"))), F.lit(0)).cast("bigint").alias("product_deals"))
    return totals.withColumn(
        "consistent",
        (F.col("region_total") == F.col("product_total")) & (F.col("region_deals") == F.col("product_deals")))


def refresh_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records held by each stored snapshot, counted by Spark from the snapshots themselves.

    A null region or product is a record of its own and counts (a distinct
    count of the key would drop it).
    """
    region = read_region_report(spark, root, exact=True, ordered=False).select(F.lit(1).alias("r"), F.lit(0).alias("p"))
    product = read_product_report(spark, root, exact=True, ordered=False).select(F.lit(0).alias("r"), F.lit(1).alias("p"))
    return region.unionByName(product).agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("regions_processed"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("products_processed"))


def parse_job_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="dealflow-refresh", description=cluster_refresh_job.__doc__)
    parser.add_argument("--source-format", default="parquet", help="connector: parquet, jdbc, ...")
    parser.add_argument("--source-option", action="append", default=[],
                        help="connector option as key=value (path=..., url=..., dbtable=...)")
    parser.add_argument("--output", required=True, help="folder holding the two snapshots")
    return parser.parse_args(argv)


def cluster_refresh_job(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Cluster entry point: read the whole deals table through a connector, publish, commit.

    The run is committed by writing a marker after both snapshots are in
    place; a failed run writes no marker and can simply be run again.
    """
    args = parse_job_args(argv)
    options = dict(opt.split("=", 1) for opt in args.source_option)
    deals = read_table(spark, args.source_format, **options)
    deals = deals.toDF(*[c.lower() for c in deals.columns])
    staged = stage_reports(deals, args.output)
    rows_read = staged.where(F.col("gid") == 1).agg(F.coalesce(F.sum("deal_count"), F.lit(0))).first()[0]
    log.info("read %d deals rows", rows_read)
    regions, products = publish(staged, args.output)
    run_id = uuid.uuid4().hex
    (spark.createDataFrame([(run_id, int(rows_read), regions, products)],
                           "run_id string, rows_read bigint, regions_processed bigint, products_processed bigint")
     .write.mode("append").json(f"{args.output.rstrip('/')}/_commits"))
    return spark.createDataFrame([(int(rows_read), regions, products)],
                                 "rows_read bigint, regions_processed bigint, products_processed bigint")
