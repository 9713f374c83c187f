"""The version history of payments, kept from a change feed read as a stream.

The stream only lands the changes: Spark's file sink records which files each
batch wrote, so a restart neither loses nor repeats any.  Versions are then
derived from all landed changes by their own times, which makes the history
independent of the order and grouping in which deliveries arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import REVERSED
from payledger.schema import PAYMENT_PAYLOAD, STG_PAYMENT_LOG
from payledger.session import new_run_dir
from payledger.sources.tables import stream_files

STATE = [*PAYMENT_PAYLOAD, "is_deleted"]


def payment_versions(changes: DataFrame) -> DataFrame:
    """One row per version of each payment, with the time it was valid.

    Of changes at one time the largest ``change_id`` counts.  A tombstone
    makes a 'reversed' version, unless no live change came before it.  A
    change that leaves the state equal starts no version.
    """
    payment = Window.partitionBy("payment_reference")
    by_change = payment.orderBy("last_updated", "change_id")
    by_time = payment.orderBy("last_updated")
    status = F.when(F.col("is_deleted"), REVERSED).otherwise(F.col("status"))
    state = F.struct(*STATE)
    return (
        changes.withColumn("_next", F.lead("last_updated").over(by_change))
        .where(~F.col("_next").eqNullSafe(F.col("last_updated")))
        .withColumn("_lived", F.max(~F.col("is_deleted")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_lived")
        .withColumn("status", status)
        .withColumn("_before", F.lag(state).over(by_time))
        .where(~state.eqNullSafe(F.col("_before")))
        .select(
            "payment_reference",
            F.row_number().over(by_time).alias("version"),
            F.col("last_updated").alias("valid_from"),
            F.lead("last_updated").over(by_time).alias("valid_to"),
            *STATE,
        )
    )


def stream_payment_history(spark: SparkSession, folder: str, landed: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    """Land the change files of ``folder`` not yet seen in ``landed`` and return the whole history."""
    stream = stream_files(spark, folder, STG_PAYMENT_LOG, file_glob)
    query = (
        stream.writeStream.format("parquet")
        .option("path", landed)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return payment_versions(spark.read.schema(STG_PAYMENT_LOG.schema).parquet(landed))


def run_stream_payment_history(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "stream_payment_history")
    return stream_payment_history(spark, base, f"{root}/changes", f"{root}/_stream", "stg_payment_log.parquet")
