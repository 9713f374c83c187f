"""Reports kept current by Structured Streaming aggregations.

Aggregation state lives in the stream's checkpoint (the state store), so a
restart neither loses nor double-counts rows.  No watermark is set: the
reports must count every row however late it arrives, so state is kept per
group for good.  The groups are calendar days, or (hour, merchant) pairs,
which grow with time, not with row volume.  Each micro-batch publishes the
complete aggregate as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, count_rate, day_of, status_is
from payledger.schema import FACT_PAYMENT, MONEY_TOTAL, STG_PAYMENT
from payledger.session import new_run_dir
from payledger.sources.store import Warehouse
from payledger.sources.tables import stream_files


def _publish_complete(agg: DataFrame, wh: Warehouse, table: str, checkpoint: str) -> None:
    def publish(batch: DataFrame, epoch_id: int) -> None:
        wh.write(batch, table, spec=None)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_approval_rate_by_day(wh: Warehouse, folder: str, checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Daily approval rate maintained from a stream of appended payment rows."""
    payments = stream_files(wh.spark, folder, FACT_PAYMENT, file_glob)
    per_day = payments.groupBy("date_id").agg(
        F.count_if(status_is(APPROVED)).alias("approved_cnt"), F.count(F.lit(1)).alias("total_cnt")
    )
    _publish_complete(per_day, wh, "approval_by_day_state", checkpoint)
    state = wh.read("approval_by_day_state")
    return (
        state.select(day_of("date_id").alias("full_date"), "approved_cnt", "total_cnt")
        .where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.sum("approved_cnt").cast("bigint").alias("approved_cnt"), F.sum("total_cnt").cast("bigint").alias("total_cnt"))
        .withColumn("approval_rate", count_rate("approved_cnt", "total_cnt"))
        .orderBy("full_date")
    )


def stream_change_counts_hourly(wh: Warehouse, folder: str, checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Live changes, tombstones, live amount and distinct merchants per clock hour of change time.

    ``amount`` is null for an hour with tombstones only.

    Distinct counts are not supported on streams, so the stream keeps one
    state row per (hour, merchant); the hour's distinct merchants are the
    number of its state rows.
    """
    changes = stream_files(wh.spark, folder, STG_PAYMENT, file_glob)
    per_merchant = changes.groupBy(F.window("last_updated", "1 hour").alias("w"), "merchant_id").agg(
        F.count_if(~F.col("is_deleted")).alias("live"),
        F.count_if(F.col("is_deleted")).alias("tombstones"),
        F.sum(F.when(~F.col("is_deleted"), F.col("amount"))).alias("amount"),
    )
    flat = per_merchant.select(F.col("w.start").alias("window_start"), "merchant_id", "live", "tombstones", "amount")
    _publish_complete(flat, wh, "change_counts_state", checkpoint)
    return (
        wh.read("change_counts_state")
        .groupBy("window_start")
        .agg(
            F.sum("live").cast("bigint").alias("live"),
            F.sum("tombstones").cast("bigint").alias("tombstones"),
            F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
    )


def run_stream_approval_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "stream_approval_rate_by_day"))
    return stream_approval_rate_by_day(wh, base, f"{wh.root}/_stream", "fact_payment.parquet")


def run_stream_change_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "stream_change_counts_hourly"))
    return stream_change_counts_hourly(wh, base, f"{wh.root}/_stream", "stg_payment.parquet")


STREAM_CHANGE_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', last_updated) AS window_start,
       COUNT(*) FILTER (WHERE NOT is_deleted)::BIGINT AS live, COUNT(*) FILTER (WHERE is_deleted)::BIGINT AS tombstones,
       CAST(SUM(amount) FILTER (WHERE NOT is_deleted) AS DECIMAL(38,2)) AS amount,
       COUNT(DISTINCT merchant_id)::BIGINT AS merchants
FROM stg_payment GROUP BY 1
"""
