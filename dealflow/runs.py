"""Every job as a function of (spark, root): read the tables below ``root``, run, return a DataFrame.

These are the runnable forms a scheduler or a notebook calls. Parameters
that a job takes (an as-of date, a product filter, a time range) get the
defaults below; call the operator functions directly to choose others.
Jobs with side effects write below a fresh run folder in the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dealflow.functions.text import value_key
from dealflow.operators import anomalies as AN
from dealflow.operators import baskets as B
from dealflow.operators import calendar as C
from dealflow.operators import inserts as I
from dealflow.operators import matching as MT
from dealflow.operators import names as N
from dealflow.operators import quality as Q
from dealflow.operators import ranking as RK
from dealflow.operators import reports as R
from dealflow.operators import requests as RQ
from dealflow.operators import suggestions
from dealflow.plans import dashboard as D
from dealflow.plans import refresh as RF
from dealflow.schemas import DEALS
from dealflow.session import new_run_dir
from dealflow.sources.tables import load_table

AS_OF = dt.date(2026, 6, 30)           # default as-of date of the trailing and dated reports
AT = dt.datetime(2026, 3, 15, 14, 30, tzinfo=dt.timezone.utc)  # default moment of the as-known-at reports
PRODUCT_FILTER = None                   # the last-month endpoint's default: no product filter


def _deals(spark, root):
    return load_table(spark, root, "deals")


def region_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.region_totals(_deals(spark, root))


def product_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.product_totals(_deals(spark, root))


def product_region_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.product_region_totals(_deals(spark, root))


def last_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.last_month_sales(_deals(spark, root), AS_OF)


def last_month_sales_endpoint(spark: SparkSession, root: str) -> DataFrame:
    return R.last_month_sales_endpoint(_deals(spark, root), AS_OF, PRODUCT_FILTER)


def summary_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.summary_totals(_deals(spark, root))


def daily_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    return RF.refresh_snapshots(_deals(spark, root), new_run_dir(spark, "snapshots"))


def cluster_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    output = new_run_dir(spark, "cluster_refresh")
    return RF.cluster_refresh_job(spark, [
        "--source-format", "parquet", "--source-option", f"path={root.rstrip('/')}/deals.parquet",
        "--output", output])


def _refreshed(spark, root) -> str:
    out = new_run_dir(spark, "snapshots")
    RF.refresh_snapshots(_deals(spark, root), out)
    return out


def region_report_endpoint(spark: SparkSession, root: str) -> DataFrame:
    return RF.read_region_report(spark, _refreshed(spark, root))


def product_report_endpoint(spark: SparkSession, root: str) -> DataFrame:
    return RF.read_product_report(spark, _refreshed(spark, root))


def snapshot_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return RF.snapshot_consistency(spark, _refreshed(spark, root))


def refresh_counts(spark: SparkSession, root: str) -> DataFrame:
    return RF.refresh_counts(spark, _refreshed(spark, root))


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    return D.dashboard_panels(spark, _deals(spark, root), _refreshed(spark, root), AS_OF)



def _t(spark, root, name):
    return load_table(spark, root, name)


def _stored(spark, root):
    return {name: _t(spark, root, name) for name in ("deals", "products", "accounts")}


SERIES_START = dt.date(2026, 6, 1)   # default range of the trailing-month series
SERIES_END = dt.date(2026, 6, 30)
ACTIVE_START = dt.date(2023, 1, 1)   # first day of the active-customers series, which ends at AS_OF


def monthly_by_region(spark, root):
    return R.monthly_by_region(_deals(spark, root))


def stage_status_totals(spark, root):
    return R.stage_status_totals(_deals(spark, root))


def status_stage_conflicts(spark, root):
    return R.status_stage_conflicts(_deals(spark, root))


def close_rate_by_region(spark, root):
    return R.close_rate_by_region(_deals(spark, root))


def region_share(spark, root):
    return R.region_share(_deals(spark, root))


def totals_cube(spark, root):
    return R.totals_cube(_deals(spark, root))


def clean_region_totals(spark, root):
    return R.clean_region_totals(_deals(spark, root), value_key)


def account_deal_history(spark, root):
    return R.account_deal_history(_deals(spark, root))


def deal_size_bands(spark, root):
    return R.deal_size_bands(_deals(spark, root))


def month_over_month_by_product(spark, root):
    return C.month_over_month_by_product(_deals(spark, root))


def year_over_year_by_region(spark, root):
    return C.year_over_year_by_region(_deals(spark, root))


def trailing_month_series(spark, root):
    return C.trailing_month_series(_deals(spark, root), SERIES_START, SERIES_END)


def open_amount_aging(spark, root):
    return C.open_amount_aging(_deals(spark, root), AS_OF)


def quarter_to_date_closed(spark, root):
    return C.quarter_to_date_closed(_deals(spark, root), AS_OF)


def new_vs_repeat_customers(spark, root):
    return C.new_vs_repeat_customers(_deals(spark, root))


def top_deals_per_region(spark, root):
    return RK.top_deals_per_region(_deals(spark, root))


def top_accounts_by_closed(spark, root):
    return RK.top_accounts_by_closed(_deals(spark, root))


def median_deal_size_by_product(spark, root):
    return RK.median_by(_deals(spark, root), "product", "amount")


def approx_deal_size_quantiles(spark, root):
    return RK.approx_quantiles_by(_deals(spark, root), "product", "amount")


def distinct_customers_by_region(spark, root):
    return RK.distinct_customers_by_region(_deals(spark, root))


def approx_distinct_customers_by_region(spark, root):
    return RK.approx_distinct_customers_by_region(_deals(spark, root))


def duplicate_sale_ids(spark, root):
    return Q.duplicate_sale_ids(_deals(spark, root))


def distinct_deals(spark, root):
    return Q.distinct_deals(_deals(spark, root))


def conform_tables(spark, root):
    """The violation report, written and read back; ``quality.conform_tables`` also fails on violations."""
    path = new_run_dir(spark, "violations")
    Q.conform_report(_stored(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def column_profile(spark, root):
    return Q.column_profile(_stored(spark, root))


def column_value_audit(spark, root):
    return Q.column_value_audit(_stored(spark, root))


def industry_totals(spark, root):
    return MT.industry_totals(_deals(spark, root), _t(spark, root, "accounts"))


def category_tier_totals(spark, root):
    return MT.category_tier_totals(_deals(spark, root), _t(spark, root, "products"))


def unknown_customers(spark, root):
    return MT.unknown_customers(_deals(spark, root), _t(spark, root, "accounts"))


def unknown_products(spark, root):
    return MT.unknown_products(_deals(spark, root), _t(spark, root, "products"))


def customer_region_mismatch(spark, root):
    return MT.customer_region_mismatch(_deals(spark, root), _t(spark, root, "accounts"))


def dormant_accounts(spark, root):
    return MT.dormant_accounts(_deals(spark, root), _t(spark, root, "accounts"), AS_OF)


def account_name_resolution(spark, root):
    return N.account_name_resolution(_deals(spark, root), _t(spark, root, "accounts"))


def product_name_resolution(spark, root):
    return N.product_name_resolution(_deals(spark, root), _t(spark, root, "products"))


def account_key_totals(spark, root):
    return N.account_key_totals(_deals(spark, root))


def customer_cohort_retention(spark, root):
    return N.customer_cohort_retention(_deals(spark, root))


def deal_account_fuzzy_match(spark, root):
    return N.deal_account_fuzzy_match(_deals(spark, root), _t(spark, root, "accounts"))


def account_name_components(spark, root):
    return N.account_name_components(_deals(spark, root), _t(spark, root, "accounts"))


def product_bundles(spark, root):
    return B.product_bundles(_deals(spark, root), _t(spark, root, "products"))


def cross_sell_recommendations(spark, root):
    return B.cross_sell_recommendations(_deals(spark, root), _t(spark, root, "products"))


def search_suggestions(spark, root):
    return suggestions.search_suggestions(_deals(spark, root))


def outlier_deal_amounts(spark, root):
    return AN.outlier_deal_amounts(_deals(spark, root))


def regional_bookings_breaks(spark, root):
    return AN.regional_bookings_breaks(_deals(spark, root), AS_OF)


# ---- the request log ---------------------------------------------------------

def request_volume_by_route_day(spark, root):
    return RQ.request_volume_by_route_day(_t(spark, root, "api_requests"))


def endpoint_latency_percentiles(spark, root):
    return RQ.endpoint_latency_percentiles(_t(spark, root, "api_requests"))


def approx_latency_percentiles(spark, root):
    return RQ.approx_latency_percentiles(_t(spark, root, "api_requests"))


def endpoint_outages(spark, root):
    return RQ.endpoint_outages(_t(spark, root, "api_requests"))


def cached_response_age(spark, root):
    return RQ.cached_response_age(_t(spark, root, "api_requests"))


def filter_value_audit(spark, root):
    return RQ.filter_value_audit(_t(spark, root, "api_requests"), _t(spark, root, "products"),
                                 _deals(spark, root))


def request_replay_last_month(spark, root):
    return RQ.request_replay_last_month(_t(spark, root, "api_requests"), _deals(spark, root))


# ---- raw insert batches ------------------------------------------------------

def load_batch_audit(spark, root):
    return I.batch_audit(_t(spark, root, "deal_inserts"))


def quarantined_insert_rows(spark, root):
    return I.rejected_rows(_t(spark, root, "deal_inserts"))


def back_dated_loads(spark, root):
    return I.back_dated_loads(_t(spark, root, "deal_inserts"))


def rerun_batches(spark, root):
    return I.rerun_batches(_t(spark, root, "deal_inserts"))


def upsert_deals_by_sale_id(spark, root):
    from dealflow.plans.loads import merge_deals
    return merge_deals(spark, _t(spark, root, "deal_inserts"), new_run_dir(spark, "deal_store"))


def region_totals_as_known_at(spark, root):
    deals = I.deals_as_known_at(_deals(spark, root), _t(spark, root, "deal_inserts"), AT)
    return R.region_totals(deals)


def snapshot_lag_by_region(spark, root):
    from dealflow.functions.dates import last_refresh_before_value
    return I.lag_by_region(_deals(spark, root), _t(spark, root, "deal_inserts"), AT,
                           last_refresh_before_value(AT))


def load_insert_batches(spark, root):
    from dealflow.plans.loads import load_insert_batches as load
    return load(spark, _t(spark, root, "deal_inserts"), new_run_dir(spark, "deal_store"))


def live_report_after_load(spark, root):
    from dealflow.plans.loads import live_report_after_load as report
    return report(spark, _deals(spark, root), _t(spark, root, "deal_inserts"), new_run_dir(spark, "deal_store"), AS_OF)


def warehouse_initial_load(spark, root):
    from dealflow.plans.warehouse import initial_load
    return initial_load(_stored(spark, root), new_run_dir(spark, "warehouse"))


def deals_json_export(spark, root):
    from dealflow.sources.exports import export_records, read_export
    folder = new_run_dir(spark, "export")
    export_records(_deals(spark, root), folder)
    return read_export(spark, folder, DEALS)


def monthly_deals_store(spark, root):
    from dealflow.plans.monthly import load_by_month, stored_months
    store = new_run_dir(spark, "monthly_store")
    load_by_month(spark, _deals(spark, root), _t(spark, root, "deal_inserts"), store)
    return stored_months(spark, store)


def report_change_history(spark, root):
    return I.report_changes(_deals(spark, root), _t(spark, root, "deal_inserts"))


def rerun_batch_rollback(spark, root):
    from dealflow.plans.loads import roll_back_reruns
    return roll_back_reruns(spark, _deals(spark, root), _t(spark, root, "deal_inserts"), new_run_dir(spark, "deal_store"))


def sales_mart_build(spark, root):
    from dealflow.plans.mart import build_sales_mart
    return build_sales_mart(_deals(spark, root), _t(spark, root, "products"), _t(spark, root, "accounts"), new_run_dir(spark, "sales_mart"))


def active_customers_by_day(spark, root):
    from dealflow.plans.activity import active_customers_by_day as active, store_daily_customers
    summaries = new_run_dir(spark, "daily_customers")
    store_daily_customers(_deals(spark, root), summaries)
    return active(spark, summaries, ACTIVE_START, AS_OF)


def bookmarked_incremental_refresh(spark, root):
    from dealflow.plans.loads import incremental_refresh
    return incremental_refresh(spark, _deals(spark, root), _t(spark, root, "deal_inserts"),
                               new_run_dir(spark, "deal_store"))


# ---- streams ------------------------------------------------------------------

LATENESS_DAYS = 30  # how long after its deal date a row may be loaded to count in the watermarked totals


def _stream_source(root: str, name: str) -> str:
    """A file stream source lists folders or globs; the bracket glob names exactly one table file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _batch_sums(spark, root, lateness_days=None):
    from dealflow.streaming.inserts import accepted_sums, insert_stream, run_batch_sums
    store = new_run_dir(spark, "insert_stream")
    run_batch_sums(insert_stream(spark, _stream_source(root, "deal_inserts")), store, lateness_days).awaitTermination()
    return accepted_sums(spark, store)


def _streamed_store(spark, root) -> str:
    """A store whose deals include what the stream of insert batches has brought."""
    from dealflow.streaming.inserts import insert_stream, stream_into_store
    store = new_run_dir(spark, "deal_store")
    stream_into_store(insert_stream(spark, _stream_source(root, "deal_inserts")), store).awaitTermination()
    return store


def stream_load_insert_batches(spark, root):
    """Rows that the stream has loaded, as reports read them; rejected batches go to a quarantine table."""
    from dealflow.plans.loads import loaded_rows, quarantined_rows
    store = _streamed_store(spark, root)
    quarantined_rows(spark, store).write.parquet(f"{store}/stream/quarantine")
    return loaded_rows(spark, store).drop("loaded_at")


def stream_region_totals(spark, root):
    from dealflow.streaming.inserts import region_report
    return region_report(_batch_sums(spark, root))


def stream_daily_region_totals(spark, root):
    from dealflow.streaming.inserts import daily_report
    return daily_report(_batch_sums(spark, root))


def stream_watermarked_daily_totals(spark, root):
    from dealflow.streaming.inserts import daily_report
    return daily_report(_batch_sums(spark, root, LATENESS_DAYS))


def stream_upsert_deals(spark, root):
    from dealflow.plans.loads import store_keyed_deals
    return store_keyed_deals(spark, _streamed_store(spark, root))


def stream_dedup_inserts(spark, root):
    from dealflow.streaming.inserts import dedup_stream, insert_stream
    base = new_run_dir(spark, "dedup_stream")
    dedup_stream(insert_stream(spark, _stream_source(root, "deal_inserts")), f"{base}/out",
                 f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_request_counts_hourly(spark, root):
    from dealflow.streaming.requests import request_stream, run_hourly_counts
    base = new_run_dir(spark, "request_stream")
    run_hourly_counts(request_stream(spark, _stream_source(root, "api_requests")), f"{base}/out",
                      f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


# ---- learned views and sketches ---------------------------------------------------

def close_likelihood_model(spark, root):
    from dealflow.operators.models import close_likelihood
    return close_likelihood(_deals(spark, root), _t(spark, root, "accounts"), AS_OF)


def weighted_open_amount(spark, root):
    from dealflow.operators.models import weighted_open_amount as weighted
    return weighted(_deals(spark, root), _t(spark, root, "accounts"), AS_OF)


def monthly_bookings_forecast(spark, root):
    from dealflow.operators.models import monthly_bookings_forecast as forecast
    return forecast(_deals(spark, root), AS_OF)


def account_segments(spark, root):
    from dealflow.operators.models import account_segments as segments
    return segments(_t(spark, root, "accounts"), _deals(spark, root), AS_OF)


def approx_top_customers(spark, root):
    return RK.approx_top_by_count(_deals(spark, root), "customer_name", 20)


# ---- the original report names ---------------------------------------------------

def last_month_sales_for_product(spark, root):
    """The trailing-month query for the product with the most deals (chosen from the deals)."""
    from pyspark.sql import functions as F
    deals = _deals(spark, root)
    top = (deals.where(F.col("product").isNotNull() & (F.col("product") != ""))
           .groupBy("product").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("product")).first())
    return R.last_month_sales_endpoint(deals, AS_OF, top["product"] if top else None)


def scan_table(spark, root):
    """The whole deals table read through the generic connector reader, names lower-cased."""
    from dealflow.sources.tables import normalize_columns, read_table
    return normalize_columns(read_table(spark, "parquet", path=f"{root.rstrip('/')}/deals.parquet"))


def active_pipeline_by_stage(spark, root):
    return R.active_pipeline_by_stage(_deals(spark, root))


def product_region_closed_share(spark, root):
    return R.product_region_closed_share(_deals(spark, root))
