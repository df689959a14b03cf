"""Hourly request counts from the request log read as a stream.

Repeated log lines are dropped by request_id in the state store, and the
hourly counts are a streaming aggregate in complete mode: no watermark, so
lines arriving late or out of order still update their hour. The result
table (hours x routes) is rewritten each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.functions.dates import utc_hour_start
from dealflow.schemas import API_REQUESTS
from dealflow.streaming.inserts import use_rocksdb_state

SLOW_MS = 3000


def request_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(API_REQUESTS).parquet(path)


def hourly_counts(stream: DataFrame) -> DataFrame:
    return (stream.dropDuplicates(["request_id"])
            .withColumn("window_start", utc_hour_start("requested_at"))
            .groupBy("window_start", "route").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count(F.when(F.col("status_code") >= 500, 1)).alias("errors"),
                F.count(F.when(F.col("duration_ms") >= SLOW_MS, 1)).alias("slow")))


def run_hourly_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    use_rocksdb_state(stream.sparkSession)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (hourly_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
