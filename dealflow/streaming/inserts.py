"""Streaming forms of the insert loads, independent of how arrivals are split into micro-batches.

A batch loads whole or not at all, but its rows may arrive in any order, over
several files and with stops between. So a stream never decides a batch. Its
checkpointed state passes each (batch_id, row_no) once, and either

* the rows themselves are appended to a table (``dedup_stream``), or
* running sums are kept per batch, deal date and region, together with the
  number of rows that break a rule (``run_batch_sums``); a micro-batch appends
  only the sums that it changed.

Readers apply the verdict to what has arrived: a batch with a bad row adds
nothing, also when that row comes last. A micro-batch's work depends on its
new rows, not on how many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.functions import measures as M
from dealflow.functions.dates import utc_date
from dealflow.functions.rules import coerced_columns, failing_rules
from dealflow.schemas import DEAL_INSERTS, MONEY_SUM

ROW_KEY = ["batch_id", "row_no"]
SUM_KEY = ["batch_id", "sale_date", "region", "on_time"]
SUMS = ["amounts", "amount_count", "deal_count", "closed_amount", "open_amount", "bad_rows"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def insert_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw insert batches as a stream of files below ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(DEAL_INSERTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large key sets spill to disk instead of the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def dedup_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each (batch_id, row_no) through once, across micro-batches and restarts."""
    use_rocksdb_state(stream.sparkSession)
    writer = (stream.dropDuplicates(ROW_KEY).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def stream_into_store(stream: DataFrame, store: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to the deals store, whose readers (``dealflow.plans.loads``) see complete and sound batches at once."""
    return dedup_stream(stream, f"{store}/stream/rows", f"{store}/stream/_checkpoint", available_now)


def run_batch_sums(stream: DataFrame, store: str, lateness_days: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Keep sums per batch, deal date and region current below ``store``.

    With ``lateness_days``, rows dated more than that many days before the day
    they were loaded are marked as not ``on_time``.
    """
    use_rocksdb_state(stream.sparkSession)
    on_time = F.lit(True) if lateness_days is None else F.coalesce(
        F.col("sale_date") >= F.date_sub(utc_date("loaded_at"), lateness_days), F.lit(True))
    rows = stream.dropDuplicates(ROW_KEY).select(
        "batch_id", "loaded_at", (F.size(failing_rules()) > 0).alias("bad"), *coerced_columns())
    sums = rows.withColumn("on_time", on_time).groupBy(*SUM_KEY).agg(
        F.sum("amount").cast(MONEY_SUM).alias("amounts"), F.count("amount").alias("amount_count"),
        F.count(F.lit(1)).alias("deal_count"),
        F.sum(M.amount_when(M.is_closed())).cast(MONEY_SUM).alias("closed_amount"),
        F.sum(M.amount_when(M.is_open())).cast(MONEY_SUM).alias("open_amount"),
        F.count_if("bad").alias("bad_rows"))

    def append(changed: DataFrame, epoch: int) -> None:
        # A replayed micro-batch appends the same sums under the same epoch; readers take one of them.
        changed.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(f"{store}/sums")

    writer = (sums.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", f"{store}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accepted_sums(spark: SparkSession, store: str) -> DataFrame:
    """The newest sums of every batch that has no bad row among those that arrived."""
    newest = (spark.read.parquet(f"{store}/sums").groupBy(*SUM_KEY)
              .agg(F.max_by(F.struct(*SUMS), "epoch").alias("v")).select(*SUM_KEY, "v.*"))
    accepted = newest.groupBy("batch_id").agg(F.sum("bad_rows").alias("bad")).where("bad = 0").select("batch_id")
    return newest.join(accepted, on="batch_id")


def region_report(sums: DataFrame) -> DataFrame:
    """The region report from the sums of accepted batches."""
    total = {c: F.sum(c) for c in SUMS}
    return sums.groupBy("region").agg(
        total["amounts"].cast(MONEY_SUM).alias("total_amount"), total["deal_count"].alias("deal_count"),
        M.average_of(total["amounts"].cast(MONEY_SUM), total["amount_count"]).alias("avg_deal_size"),
        total["closed_amount"].cast(MONEY_SUM).alias("closed_amount"),
        total["open_amount"].cast(MONEY_SUM).alias("open_amount"),
    ).orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_first("region"))


def daily_report(sums: DataFrame) -> DataFrame:
    """Totals per deal date and region of the rows that were on time; rows without a date are left out."""
    return sums.where(F.col("sale_date").isNotNull() & F.col("on_time")).groupBy("sale_date", "region").agg(
        F.sum("deal_count").alias("deal_count"), F.sum("amounts").cast(MONEY_SUM).alias("total_amount"),
        F.sum("closed_amount").cast(MONEY_SUM).alias("closed_amount"))
