"""Loading raw insert batches into deals, once each, and keeping the snapshots current.

Store layout (a folder in shared storage)::

    runs/<run_id>/rows        accepted rows of the run (deals columns + batch_id, row_no)
    runs/<run_id>/quarantine  every row of each rejected batch, raw, with its failing rules
    runs/<run_id>/ledger      batch_id and verdict of every batch the run decided
    runs/<run_id>/state       (incremental refresh, roll-back) mergeable partial sums per report group
    runs/<run_id>/removed     (roll-back) batches whose rows no longer count as loaded
    commits/                  one record per committed run: run_id, seq, whether it refreshed the snapshots
    stream/rows               raw rows that a stream appended, each once (see ``dealflow.streaming.inserts``)

A run writes everything below its own folder and commits by appending its
record to ``commits`` last. Readers only trust committed runs, so a run
that stops at any point leaves nothing behind that counts; running again
decides the same batches again. A batch in a committed ledger is never
loaded again, however often it is delivered. The base deals table is never
modified: current deals are the base rows plus the committed runs' rows.

A stream can't know whether a batch is complete, so it only appends rows, and
the verdict on its batches is found when they are read. Batches that a run has
decided are left out there, and runs leave out batches that a stream has begun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dealflow.functions import measures as M
from dealflow.operators.inserts import DEAL_COLUMNS, RAW_VALUES, accepted_rows, latest_by_sale_id, rejected_rows, rerun_batches, ruled_rows
from dealflow.operators.reports import last_month_sales
from dealflow.functions.rules import coerced_columns
from dealflow.schemas import MONEY_SUM
from dealflow.sources.snapshots import publish_snapshots

COMMITS = "commits"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def commits(spark: SparkSession, store: str) -> DataFrame | None:
    """The commit log as a DataFrame of (run_id, seq, refreshed)."""
    log = _read_or_none(spark, f"{store}/{COMMITS}")
    return None if log is None else log.select("run_id", "seq", "refreshed").distinct()


def latest_run(spark: SparkSession, store: str, refreshed: bool = False) -> tuple[str, int] | None:
    """(run_id, seq) of the newest committed run, or of the newest that refreshed the snapshots, or None."""
    log = commits(spark, store)
    row = None if log is None else log.where(F.col("refreshed") | F.lit(not refreshed)).orderBy(F.desc("seq")).first()
    return None if row is None else (row["run_id"], row["seq"])


def committed_runs(spark: SparkSession, store: str) -> list[tuple[str, int]]:
    """(run_id, seq) of every committed run, oldest first; for inspection and tests."""
    log = commits(spark, store)
    return [] if log is None else [(r["run_id"], r["seq"]) for r in log.orderBy("seq").collect()]


def runs_part(spark: SparkSession, store: str, part: str, after_seq: int = 0) -> DataFrame | None:
    """One part (rows, ledger, quarantine) of every run committed after ``after_seq``, read as one dataset.

    All runs' folders are read through one glob and kept by a semi-join with
    the commit log, so neither the list of runs nor their paths ever pass
    through the Spark driver, and folders of unfinished runs are ignored.
    """
    log = commits(spark, store)
    data = _read_or_none(spark, f"{store}/runs/*/{part}")
    if log is None or data is None:
        return None
    run = F.regexp_extract(F.col("_metadata.file_path"), f"/runs/([^/]+)/{part}/", 1)
    committed = log.where(F.col("seq") > after_seq).select(F.col("run_id").alias("_run"))
    return data.withColumn("_run", run).join(committed, on="_run", how="left_semi").drop("_run")


def streamed_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """Raw rows that a stream has appended, without batches that a committed run decided."""
    rows, ledger = _read_or_none(spark, f"{store}/stream/rows"), runs_part(spark, store, "ledger")
    return rows if rows is None or ledger is None else rows.join(ledger.select("batch_id"), on="batch_id", how="left_anti")


def _with_streamed(part: DataFrame | None, streamed: DataFrame | None) -> DataFrame | None:
    return streamed if part is None else part if streamed is None else part.unionByName(streamed)


def _ever_loaded(spark: SparkSession, store: str) -> DataFrame | None:
    streamed = streamed_rows(spark, store)
    return _with_streamed(runs_part(spark, store, "rows"), None if streamed is None else accepted_rows(streamed, with_load_time=True))


def loaded_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """Accepted rows of every committed run and of the stream, without batches that were taken out again."""
    rows, removed = _ever_loaded(spark, store), runs_part(spark, store, "removed")
    return rows if rows is None or removed is None else rows.join(removed, on="batch_id", how="left_anti")


def quarantined_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """Raw rows of every rejected batch, from runs and the stream, with the rules they break."""
    streamed = streamed_rows(spark, store)
    return _with_streamed(runs_part(spark, store, "quarantine"), None if streamed is None else rejected_rows(streamed))


def current_deals(spark: SparkSession, deals: DataFrame, store: str) -> DataFrame:
    """Base deals plus every committed load."""
    rows = loaded_rows(spark, store)
    return deals if rows is None else deals.select(*DEAL_COLUMNS).unionByName(rows.select(*DEAL_COLUMNS))


def pending_batches(spark: SparkSession, inserts: DataFrame, store: str, max_batches: int | None) -> DataFrame:
    """Insert rows of batches that no committed run has decided and no stream has begun."""
    new = inserts
    for known in (runs_part(spark, store, "ledger"), _read_or_none(spark, f"{store}/stream/rows")):
        new = new if known is None else new.join(known.select("batch_id"), on="batch_id", how="left_anti")
    if max_batches is not None:
        first = (new.groupBy("batch_id").agg(F.min("loaded_at").alias("t"))
                 .orderBy("t", "batch_id").limit(max_batches).select("batch_id"))
        new = new.join(first, on="batch_id", how="left_semi")
    return new


def decide_batches(spark: SparkSession, pending: DataFrame, run_dir: str) -> DataFrame:
    """Check the pending batches once, durably, and write ledger, rows and quarantine.

    The rules run once, into a staged table; the batch verdicts are a cheap
    aggregate over it, written once as the run's ledger, and the rows are
    routed by joining the staged table with that ledger.
    """
    ruled_rows(pending).write.mode("overwrite").parquet(f"{run_dir}/checked")
    checked = spark.read.parquet(f"{run_dir}/checked")
    (checked.groupBy("batch_id").agg(F.min(F.size("failing_rules") == 0).alias("accepted"))
     .write.mode("overwrite").parquet(f"{run_dir}/ledger"))
    routed = checked.join(spark.read.parquet(f"{run_dir}/ledger"), on="batch_id")
    (routed.where(F.col("accepted")).select("batch_id", "row_no", *coerced_columns(), "loaded_at")
     .write.mode("overwrite").parquet(f"{run_dir}/rows"))
    (routed.where(~F.col("accepted"))
     .select("batch_id", "row_no", "loaded_at", *RAW_VALUES, "failing_rules")
     .write.mode("overwrite").parquet(f"{run_dir}/quarantine"))
    return spark.read.parquet(f"{run_dir}/rows")


def next_seq(latest: tuple[str, int] | None) -> int:
    return latest[1] + 1 if latest else 1


def commit_run(spark: SparkSession, store: str, run_id: str, seq: int, refreshed: bool = False) -> None:
    """Record the run as committed."""
    spark.createDataFrame([(run_id, seq, refreshed)], "run_id string, seq bigint, refreshed boolean").write.mode("append").parquet(
        f"{store}/{COMMITS}")


def load_insert_batches(spark: SparkSession, inserts: DataFrame, store: str,
                        max_batches: int | None = None) -> DataFrame:
    """Decide every batch not yet loaded, append accepted rows, quarantine rejected ones, commit.

    Returns the accepted rows of this run. ``max_batches`` bounds how many
    batches (oldest first) one run decides; later runs take the rest.
    """
    latest = latest_run(spark, store)
    run_id = uuid.uuid4().hex
    run_dir = f"{store}/runs/{run_id}"
    rows = decide_batches(spark, pending_batches(spark, inserts, store, max_batches), run_dir)
    commit_run(spark, store, run_id, next_seq(latest))
    return rows.select("batch_id", "row_no", *DEAL_COLUMNS)


def live_report_after_load(spark: SparkSession, deals: DataFrame, inserts: DataFrame, store: str, as_of=None) -> DataFrame:
    """Load new batches, then answer the live trailing-month query from base deals and everything loaded.

    Cached snapshots stay as they were last refreshed.
    """
    load_insert_batches(spark, inserts, store)
    return last_month_sales(current_deals(spark, deals, store), as_of)


def merge_deals(spark: SparkSession, inserts: DataFrame, store: str) -> DataFrame:
    """Load new batches and store the keyed deals table that results.

    Batches load once, so merging the same inserts again leaves the table as it is.
    """
    load_insert_batches(spark, inserts, store)
    return store_keyed_deals(spark, store)


def store_keyed_deals(spark: SparkSession, store: str) -> DataFrame:
    """Write the keyed deals table anew from all loaded rows: per sale_id the latest load, with its versions."""
    path = f"{store}/keyed/{uuid.uuid4().hex}"
    latest_by_sale_id(loaded_rows(spark, store)).drop("row_no").write.parquet(path)
    return spark.read.parquet(path)


# ---- incremental snapshot refresh -------------------------------------------------

def _partials(rows: DataFrame) -> DataFrame:
    """Mergeable partial sums per (dim, key) for the region and product reports."""
    dims = F.explode(F.array(F.struct(F.lit("region").alias("dim"), F.col("region").alias("key")),
                             F.struct(F.lit("product").alias("dim"), F.col("product").alias("key"))))
    return (rows.select(dims.alias("d"), "amount", "status").select("d.*", "amount", "status")
            .groupBy("dim", "key").agg(
                F.sum("amount").cast(MONEY_SUM).alias("s"), F.count("amount").alias("n"),
                F.count(F.lit(1)).alias("deal_count"),
                F.sum(M.amount_when(M.is_closed())).cast(MONEY_SUM).alias("closed_amount"),
                F.sum(M.amount_when(M.is_open())).cast(MONEY_SUM).alias("open_amount")))


def _merge(state: DataFrame) -> DataFrame:
    return state.groupBy("dim", "key").agg(
        F.sum("s").cast(MONEY_SUM).alias("s"), F.sum("n").alias("n"), F.sum("deal_count").alias("deal_count"),
        F.sum("closed_amount").cast(MONEY_SUM).alias("closed_amount"),
        F.sum("open_amount").cast(MONEY_SUM).alias("open_amount"))


def report_from_state(state: DataFrame, dim: str) -> DataFrame:
    """A region or product report finalized from partial sums (averages from sums and counts)."""
    rows = state.where(F.col("dim") == dim).select(
        F.col("key").alias(dim), F.col("s").alias("total_amount"), "deal_count",
        M.average_of(F.col("s"), F.col("n")).alias("avg_deal_size"), "closed_amount", "open_amount")
    if dim == "product":
        rows = rows.select("product", "total_amount", "deal_count", "avg_deal_size")
    return rows.orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_first(dim))


def incremental_refresh(spark: SparkSession, deals: DataFrame, inserts: DataFrame, store: str,
                        max_batches: int | None = None) -> DataFrame:
    """Fold only unprocessed batches into deals and both snapshots; return the region report.

    The reports are kept as partial sums (sum, non-null count, rows, closed,
    open) per group, so a run reads only its new rows plus the previous
    state, never all deals again, and averages are recomputed from sums and
    counts rather than averaged.
    """
    latest = latest_run(spark, store)
    run_id = uuid.uuid4().hex
    run_dir = f"{store}/runs/{run_id}"
    rows = decide_batches(spark, pending_batches(spark, inserts, store, max_batches), run_dir)
    refreshed = latest_run(spark, store, refreshed=True)
    sums = spark.read.parquet(f"{store}/runs/{refreshed[0]}/state") if refreshed else _partials(deals)
    if latest != refreshed:  # plain loads came between
        sums = sums.unionByName(_partials(runs_part(spark, store, "rows", refreshed[1] if refreshed else 0)))
    _merge(sums.unionByName(_partials(rows))).write.mode("overwrite").parquet(f"{run_dir}/state")
    state = spark.read.parquet(f"{run_dir}/state")
    _publish_reports(state, store)
    commit_run(spark, store, run_id, next_seq(latest), refreshed=True)
    return report_from_state(state, "region")


def _publish_reports(state: DataFrame, store: str) -> None:
    """Replace both stored reports with those that the partial sums give."""
    groups = {r["dim"]: r["n"] for r in state.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()}
    publish_snapshots({
        "by_region": (report_from_state(state, "region"), ["region"], groups.get("region", 0)),
        "by_product": (report_from_state(state, "product"), ["product"], groups.get("product", 0)),
    }, store)


# ---- taking re-runs out again ---------------------------------------------------------

def roll_back_reruns(spark: SparkSession, deals: DataFrame, inserts: DataFrame, store: str) -> DataFrame:
    """Take batches that repeat an earlier one out of the loaded deals, and correct both stored reports.

    Loads what is new in ``inserts`` first. Loaded rows know their batch, so equal
    rows of the base deals or of other batches stay. The list of removed batches
    and the new reports' sums commit together; the batches stay in the ledger, so
    they never load again, and another roll-back changes nothing.

    Returns the region report with the rows and amount taken out of each region so far.
    """
    load_insert_batches(spark, inserts, store)
    latest, run_id = latest_run(spark, store), uuid.uuid4().hex
    run_dir = f"{store}/runs/{run_id}"
    loaded, before = _ever_loaded(spark, store), runs_part(spark, store, "removed")
    reruns = rerun_batches(inserts).select("batch_id")
    reruns = reruns if before is None else reruns.unionByName(before)
    loaded.select("batch_id").distinct().join(reruns, on="batch_id", how="left_semi").write.parquet(f"{run_dir}/removed")
    removed = spark.read.parquet(f"{run_dir}/removed")
    kept = loaded.join(removed, on="batch_id", how="left_anti")
    _partials(deals.select(*DEAL_COLUMNS).unionByName(kept.select(*DEAL_COLUMNS))).write.parquet(f"{run_dir}/state")
    state = spark.read.parquet(f"{run_dir}/state")
    _publish_reports(state, store)
    commit_run(spark, store, run_id, next_seq(latest), refreshed=True)
    gone = loaded.join(removed, on="batch_id", how="left_semi").groupBy(F.col("region").alias("_region")).agg(
        F.count(F.lit(1)).alias("removed_deals"), F.sum("amount").cast(MONEY_SUM).alias("removed_amount"))
    report = report_from_state(state, "region")
    zero = F.lit(0)
    return report.join(gone, report["region"].eqNullSafe(gone["_region"]), "left").select(
        *report.columns, F.coalesce("removed_deals", zero).alias("removed_deals"), F.coalesce("removed_amount", zero).cast(MONEY_SUM).alias("removed_amount"))
