"""Raw insert batches: validation, acceptance, audits, re-runs and keyed merges.

A batch is one INSERT statement and loads whole or not at all. Deliveries
can repeat (identical rows with the same ``batch_id`` and ``row_no``), so
every operator first keeps one copy of each (batch_id, row_no).

Plan shape: copies are removed by a hash aggregate keyed on all columns
(rows equal in batch_id and row_no are exact copies, so this is the same
as keeping one row per key, without buffering any values). The per-batch
verdict is a partial aggregate over batch_id, joined back to the rows, so
even a batch holding a large share of all rows is split across tasks (the
adaptive skew join splits its side of the join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealflow.functions import measures as M
from dealflow.functions.dates import MICROS_PER_DAY, last_refresh_before, month_start, utc_date
from dealflow.functions.rules import coerced_columns, failing_rules
from dealflow.schemas import MONEY_SUM

RAW_VALUES = ["sale_id", "product", "region", "amount", "stage", "customer_name", "sale_date", "status"]
DEAL_COLUMNS = ["sale_id", "product", "region", "amount", "stage", "customer_name", "sale_date", "status"]


def unique_rows(inserts: DataFrame) -> DataFrame:
    """One copy of each (batch_id, row_no); repeated deliveries are identical rows."""
    return inserts.distinct()


def ruled_rows(inserts: DataFrame) -> DataFrame:
    """Unique raw rows with the rules each breaks (empty when the row conforms)."""
    return unique_rows(inserts).withColumn("failing_rules", failing_rules())


def checked_rows(inserts: DataFrame) -> DataFrame:
    """Unique raw rows with the rules each breaks and whether its whole batch is accepted.

    The verdict is a partial aggregate over the rows as delivered: repeats
    don't change it, so they are removed once only, from the rows themselves.
    """
    verdict = inserts.groupBy("batch_id").agg(F.min(F.size(failing_rules()) == 0).alias("batch_accepted"))
    return ruled_rows(inserts).join(verdict, on="batch_id")


def accepted_rows(inserts: DataFrame, with_load_time: bool = False) -> DataFrame:
    """Rows of accepted batches, typed as deals, with batch_id and row_no."""
    rows = checked_rows(inserts).where(F.col("batch_accepted"))
    extra = [F.col("loaded_at")] if with_load_time else []
    return rows.select(F.col("batch_id"), F.col("row_no"), *coerced_columns(), *extra)


def rejected_rows(inserts: DataFrame) -> DataFrame:
    """Every raw row of each rejected batch, with the rules it breaks (empty for good rows)."""
    return (checked_rows(inserts).where(~F.col("batch_accepted"))
            .select("batch_id", "row_no", "loaded_at", *RAW_VALUES, "failing_rules"))


def batch_audit(inserts: DataFrame) -> DataFrame:
    """Per batch: size, arrival, bad rows, acceptance and the first failing rule."""
    rows = unique_rows(inserts).withColumn("failing_rules", failing_rules())
    bad = F.size("failing_rules") > 0
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.when(bad, 1)).alias("bad_rows"),
        (F.count(F.when(bad, 1)) == 0).alias("accepted"),
        F.min(F.when(bad, F.col("row_no"))).alias("first_bad_row"),
        F.min_by(F.when(bad, F.col("failing_rules")[0]), F.when(bad, F.col("row_no"))).alias("first_rule"),
    )


def batch_content_key() -> list:
    return [F.col("row_no")] + [F.col(c) for c in RAW_VALUES]


def _row_hash(salt: str):
    """A 64-bit hash of one row's content, as an exact decimal so that sums never overflow."""
    nulls = [F.col(c).isNull() for c in RAW_VALUES]  # a hash skips nulls, so where they stand is hashed too
    return F.xxhash64(F.lit(salt), *batch_content_key(), *nulls).cast("decimal(20,0)")


def rerun_batches(inserts: DataFrame) -> DataFrame:
    """Batches whose content repeats an earlier batch under a new batch_id.

    Content is the set of (row_no, raw values). Each batch is reduced to an
    order-free fingerprint: its row count and the sums of two independent
    64-bit row hashes (about 2^-128 chance that different contents agree).
    Sums are partial aggregates, so no batch is ever gathered in one place.
    Batches sharing a fingerprint form a group whose original is the
    earliest load, ties to the smaller batch_id.
    """
    rows = unique_rows(inserts)
    per_batch = rows.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash("a")).alias("h1"),
        F.sum(_row_hash("b")).alias("h2"))
    group = Window.partitionBy("rows", "h1", "h2")
    original = F.min_by(F.col("batch_id"), F.struct("loaded_at", "batch_id")).over(group)
    return (per_batch.withColumn("original_batch_id", original)
            .where(F.col("batch_id") != F.col("original_batch_id"))
            .select("batch_id", "original_batch_id", "rows", "loaded_at"))


def back_dated_loads(inserts: DataFrame, lag_days: int = 30) -> DataFrame:
    """Accepted deal value that arrived more than ``lag_days`` after its deal date."""
    rows = accepted_rows(inserts, with_load_time=True).where(F.col("sale_date").isNotNull())
    load_day = utc_date("loaded_at")
    rows = rows.withColumn("lag", F.datediff(load_day, F.col("sale_date"))).where(F.col("lag") > lag_days)
    return (rows.withColumn("load_month", month_start(load_day))
            .groupBy("load_month", "region").agg(
                F.count(F.lit(1)).alias("rows"), M.total_amount(),
                F.max("lag").cast("int").alias("max_lag_days")))


def latest_by_sale_id(accepted: DataFrame, versions_in: str | None = None) -> DataFrame:
    """One row per sale_id: the latest load wins (loaded_at, then batch_id, then row_no).

    A hash aggregate with ``max_by`` keeps only the running winner per key on
    the map side, so a reused id costs no sort. ``versions_in`` names a
    column that already counts versions (when merging into a keyed table).
    """
    order = F.struct("loaded_at", "batch_id", "row_no")
    winner = F.max_by(F.struct(*DEAL_COLUMNS[1:], "batch_id", "loaded_at", "row_no"), order)
    versions = F.sum(versions_in) if versions_in else F.count(F.lit(1))
    merged = accepted.groupBy("sale_id").agg(winner.alias("w"), versions.cast("bigint").alias("versions"))
    return merged.select("sale_id", *[F.col("w")[c].alias(c) for c in DEAL_COLUMNS[1:]],
                         F.col("w")["batch_id"].alias("batch_id"), F.col("w")["loaded_at"].alias("loaded_at"),
                         F.col("w")["row_no"].alias("row_no"), "versions")


def upsert_by_sale_id(inserts: DataFrame) -> DataFrame:
    """The keyed deals table after merging every accepted insert row."""
    return latest_by_sale_id(accepted_rows(inserts, with_load_time=True)).drop("row_no")


def deals_as_known_at(deals: DataFrame, inserts: DataFrame, at) -> DataFrame:
    """Base deals plus the accepted rows of every batch loaded at or before ``at``."""
    arrived = inserts.where(F.col("loaded_at") <= F.lit(at))
    return deals.select(*DEAL_COLUMNS).unionByName(accepted_rows(arrived).select(*DEAL_COLUMNS))


def lag_by_region(deals: DataFrame, inserts: DataFrame, at, cached_at) -> DataFrame:
    """Totals per region at ``at`` against those at ``cached_at``, from one aggregate.

    Each row is tagged with whether it was already present at ``cached_at``;
    both columns come out of a single pass over the rows.
    """
    arrived = accepted_rows(inserts.where(F.col("loaded_at") <= F.lit(at)), with_load_time=True)
    tagged = (deals.select("region", "amount", F.lit(True).alias("cached"))
              .unionByName(arrived.select("region", "amount",
                                          (F.col("loaded_at") <= F.lit(cached_at)).alias("cached"))))
    per = tagged.groupBy("region").agg(
        F.sum(F.when(F.col("cached"), F.col("amount"))).cast(MONEY_SUM).alias("cached_total"),
        F.sum("amount").cast(MONEY_SUM).alias("live_total"),
        F.count(F.when(F.col("cached"), 1)).alias("cached_deals"),
        F.count(F.lit(1)).alias("live_deals"))
    return per.select(
        "region", "cached_total", "live_total", "cached_deals", "live_deals",
        (F.coalesce("live_total", F.lit(0)) - F.coalesce("cached_total", F.lit(0))).cast("decimal(23,2)")
        .alias("delta_total"),
        (F.col("live_deals") - F.col("cached_deals")).alias("delta_deals"))


def report_changes(deals: DataFrame, inserts: DataFrame) -> DataFrame:
    """For every daily refresh, the groups of both reports that gained rows since the one before, and their new totals.

    Rows are reduced to one per refresh and group before running totals are
    taken, so a window holds one group's refreshes, however many deals it has.
    """
    at = F.unix_micros("loaded_at") + (MICROS_PER_DAY - 1)  # the first refresh at or after the load
    added = accepted_rows(inserts, with_load_time=True).withColumn("refreshed_at", last_refresh_before(F.timestamp_micros(at)))
    rows = deals.select(F.lit(None).cast("timestamp").alias("refreshed_at"), "region", "product", "amount").unionByName(
        added.select("refreshed_at", "region", "product", "amount"))
    both = rows.groupBy("refreshed_at", "region", "product").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    group = F.explode(F.array(*[F.struct(F.lit(r).alias("report"), F.col(r).alias("group_key")) for r in ("region", "product")]))
    each = both.select("refreshed_at", "n", "amount", group.alias("g")).groupBy("refreshed_at", "g.report", "g.group_key").agg(
        F.sum("n").alias("added_deals"), F.sum("amount").cast(MONEY_SUM).alias("added"))
    upto = Window.partitionBy("report", "group_key").orderBy(F.col("refreshed_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("deal_count", F.sum("added_deals").over(upto)).withColumn("total_amount", F.sum("added").over(upto).cast(MONEY_SUM))
    return each.where("refreshed_at is not null").select(
        "refreshed_at", "report", "group_key", "deal_count", "total_amount", "added_deals",
        F.coalesce("added", F.lit(0)).cast(MONEY_SUM).alias("added_amount"), (F.col("deal_count") == F.col("added_deals")).alias("is_new"))
