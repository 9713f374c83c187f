"""Each merchant's net after fees, kept current while payments and fees arrive on two streams.

Both streams are grouped by payment reference.  The state of a reference holds the newest version of its payment
and of each of its fees, so rows may come in any order.  When a version changes what the payment is worth, the old
worth is taken back, also at another merchant, and the new one added.  These steps are summed for each merchant
and batch and appended to a table; its sums are the result.  No watermark is set, since no row may be dropped for being late.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from payledger.functions.exprs import APPROVED, status_is
from payledger.schema import MONEY_TOTAL, STG_FEES_LOG, STG_PAYMENT_LOG
from payledger.session import ensure_checkpoint_dir, new_run_dir
from payledger.sources.store import Warehouse
from payledger.streaming.loads import change_stream

STEPS = "merchant_net_steps"
STEP_COLUMNS = ["merchant_id", "currency_id", "payments", "gross", "fees"]
PAYMENT = "payment"


def versions(payment_log: DataFrame, fee_log: DataFrame) -> DataFrame:
    """Rows of both logs in one form; ``part`` is the payment itself or one of its fees, money is in cents."""

    def form(log: DataFrame, part, merchant, currency, cents) -> DataFrame:
        return log.select(
            "payment_reference",
            part.alias("part"),
            F.date_format("last_updated", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("changed"),
            "change_id",
            "is_deleted",
            merchant.cast("bigint").alias("merchant_id"),
            currency.cast("bigint").alias("currency_id"),
            (cents * 100).cast("bigint").alias("cents"),
        ).where("payment_reference is not null")

    approved = F.when(status_is(APPROVED), F.col("amount")).otherwise(0)
    none = F.lit(0)
    fees = form(fee_log, F.concat(F.lit("fee "), "fee_type"), none, none, F.col("fee_amount"))
    return form(payment_log, F.lit(PAYMENT), F.col("merchant_id"), F.col("currency_id"), approved).unionByName(fees)


def worth(parts: dict) -> tuple | None:
    """Merchant, currency, gross and fees of a payment that counts; ``parts`` maps each part to its newest version."""
    payment = parts.get(PAYMENT)
    if payment is None or payment[2]:
        return None
    fees = sum(v[5] for part, v in parts.items() if part != PAYMENT and not v[2])
    return payment[3], payment[4], payment[5], fees


def take_versions(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one reference up to date and yield what that adds to, and takes from, its merchants."""
    parts = json.loads(state.get[0]) if state.exists else {}
    old = worth(parts)
    for pdf in rows:
        columns = (pdf[c].tolist() for c in ("part", "changed", "change_id", "is_deleted", "merchant_id", "currency_id", "cents"))
        for part, *version in zip(*columns):
            if part not in parts or version[:2] > parts[part][:2]:
                parts[part] = version
    state.update((json.dumps(parts),))
    new = worth(parts)
    if new != old:
        steps = [(w[0], w[1], sign, sign * w[2], sign * w[3]) for w, sign in ((old, -1), (new, 1)) if w is not None]
        yield pd.DataFrame(steps, columns=STEP_COLUMNS)


def stream_merchant_net(wh: Warehouse, payment_log: DataFrame, fee_log: DataFrame, checkpoint: str) -> DataFrame:
    """Take in all that has arrived on both streams and return the net of each merchant and currency.

    A batch repeated after a stop finds its steps already in the table and adds nothing.
    """
    ensure_checkpoint_dir(wh.spark)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package
    steps = (
        versions(payment_log, fee_log)
        .groupBy("payment_reference")
        .applyInPandasWithState(
            take_versions, ", ".join(f"{c} long" for c in STEP_COLUMNS), "parts string", "update", GroupStateTimeout.NoTimeout
        )
    )

    def add(batch: DataFrame, epoch: int) -> None:
        sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in STEP_COLUMNS[2:]]
        # Evaluated even if the steps are there already: the state of this batch is saved by it.
        totals = batch.groupBy("merchant_id", "currency_id").agg(*sums).withColumn("batch", F.lit(epoch)).checkpoint(eager=True)
        if not wh.exists(STEPS) or wh.read(STEPS).where(F.col("batch") == epoch).isEmpty():
            wh.append(totals, STEPS)

    query = steps.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

    def money(cents: Column) -> Column:
        return (cents.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY_TOTAL)

    totals = wh.read(STEPS).groupBy("merchant_id", "currency_id").agg(*[F.sum(c).alias(c) for c in STEP_COLUMNS[2:]]).where("payments > 0")
    return totals.select(
        "merchant_id",
        F.col("currency_id").cast("smallint").alias("currency_id"),
        money(F.col("gross")).alias("gross_approved"),
        money(F.col("fees")).alias("total_fees"),
        money(F.col("gross") - F.col("fees")).alias("net_after_fees"),
    )


def run_stream_merchant_net(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "stream_merchant_net"))
    payments = change_stream(wh, base, STG_PAYMENT_LOG, "stg_payment_log.parquet")
    fees = change_stream(wh, base, STG_FEES_LOG, "stg_fees_log.parquet")
    return stream_merchant_net(wh, payments, fees, f"{wh.root}/_stream")


STREAM_MERCHANT_NET_SQL = """
WITH p AS (SELECT * FROM stg_payment_log
           QUALIFY ROW_NUMBER() OVER (PARTITION BY payment_reference ORDER BY last_updated DESC, change_id DESC) = 1),
f AS (SELECT * FROM stg_fees_log
      QUALIFY ROW_NUMBER() OVER (PARTITION BY payment_reference, fee_type ORDER BY last_updated DESC, change_id DESC) = 1),
s AS (SELECT payment_reference, SUM(fee_amount) AS fees FROM f WHERE NOT is_deleted GROUP BY 1),
t AS (SELECT merchant_id, currency_id, SUM(CASE WHEN status = 'approved' THEN amount ELSE 0 END) AS gross, COALESCE(SUM(fees), 0) AS fees
      FROM p LEFT JOIN s USING (payment_reference) WHERE NOT p.is_deleted GROUP BY ALL)
SELECT merchant_id, currency_id, CAST(gross AS DECIMAL(38,2)) AS gross_approved, CAST(fees AS DECIMAL(38,2)) AS total_fees,
       CAST(gross - fees AS DECIMAL(38,2)) AS net_after_fees
FROM t
"""
