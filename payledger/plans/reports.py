"""The four standard reports: approval rate, merchant net, decline reasons, dispute rate.

Plans aggregate on integer keys first and attach dimension text afterwards, so
the wide fact is scanned once with pruned columns, partially aggregated on the
map side, and the dimension join runs on the small aggregate (no broadcast of
a growing dimension is ever forced; AQE picks the join at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, count_rate, day_of, status_is
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def approval_rate_by_day(payments: DataFrame) -> DataFrame:
    """Approved payments, all payments and their ratio per real calendar day.

    Every row counts in the denominator (declined, reversed, refunds and
    soft-deleted rows alike); only the exact status ``approved`` counts as
    approved.  Day keys that are not real dates are dropped.
    """
    per_key = payments.groupBy("date_id").agg(
        F.count_if(status_is(APPROVED)).alias("approved_cnt"),
        F.count(F.lit(1)).alias("total_cnt"),
    )
    return (
        per_key.select(day_of("date_id").alias("full_date"), "approved_cnt", "total_cnt")
        .where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.sum("approved_cnt").alias("approved_cnt"), F.sum("total_cnt").alias("total_cnt"))
        .select(
            "full_date",
            F.col("approved_cnt").cast("bigint").alias("approved_cnt"),
            F.col("total_cnt").cast("bigint").alias("total_cnt"),
            count_rate("approved_cnt", "total_cnt").alias("approval_rate"),
        )
        .orderBy("full_date")
    )


def fees_per_payment(fees: DataFrame) -> DataFrame:
    """Fee rows and fee total per payment (partially aggregated before any join)."""
    return fees.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("fee_rows"), F.sum("fee_amount").alias("fee_sum")
    )


def _by_merchant_name(per_merchant: DataFrame, merchants: DataFrame, sums: list[str]) -> DataFrame:
    # Attach names to the per-merchant aggregate and combine namesakes.
    return (
        per_merchant.join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .groupBy("merchant_name")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def merchant_net(payments: DataFrame, merchants: DataFrame, fees: DataFrame, per_payment: bool = False) -> DataFrame:
    """Approved gross, fees and net per merchant name, highest net first.

    By default this keeps the standard report's arithmetic, which joins fee rows
    before summing, so a payment with k fees adds its amount k times to
    ``gross_approved``.  ``per_payment=True`` counts every payment once.

    Either way fees are first reduced to one row per payment, so the join with
    payments is one-to-one and the fan-out is applied arithmetically.
    """
    joined = payments.select("payment_id", "merchant_id", "amount", "status").join(
        fees_per_payment(fees), "payment_id", "left"
    )
    weight = F.lit(1) if per_payment else F.greatest(F.coalesce(F.col("fee_rows"), F.lit(0)), F.lit(1))
    per_merchant = joined.groupBy("merchant_id").agg(
        F.sum(F.when(status_is(APPROVED), F.col("amount") * weight)).alias("gross"),
        F.sum("fee_sum").alias("fees"),
    )
    named = _by_merchant_name(per_merchant, merchants, ["gross", "fees"])
    gross = F.coalesce(F.col("gross"), F.lit(0)).cast(MONEY_TOTAL)
    total_fees = F.coalesce(F.col("fees"), F.lit(0)).cast(MONEY_TOTAL)
    return named.select(
        "merchant_name",
        gross.alias("gross_approved"),
        total_fees.alias("total_fees"),
        (gross - total_fees).cast(MONEY_TOTAL).alias("net_after_fees"),
    ).orderBy(F.desc("net_after_fees"), "merchant_name")


def decline_reasons(payments: DataFrame) -> DataFrame:
    """Declined payments per exact decline reason (null is its own group), most common first."""
    return (
        payments.where(status_is("declined"))
        .groupBy("decline_reason")
        .agg(F.count(F.lit(1)).alias("declined_count"))
        .orderBy(F.desc("declined_count"), F.asc_nulls_first("decline_reason"))
    )


def disputes_per_payment(disputes: DataFrame) -> DataFrame:
    """Distinct disputes per payment; repeated deliveries of one dispute count once."""
    return (
        disputes.select("payment_id", "dispute_id")
        .distinct()
        .groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("disputes"))
    )


def dispute_rate_by_merchant(payments: DataFrame, merchants: DataFrame, disputes: DataFrame) -> DataFrame:
    """Distinct disputes over distinct payments per merchant name, highest rate first.

    Counts disputes, not disputed payments, so the rate can exceed 1.  A
    dispute belongs to one payment, so distinct disputes per name is the sum of
    distinct disputes per payment; this avoids two distinct aggregates (and the
    row expansion they need) over the joined fact.
    """
    per_merchant = (
        payments.select("payment_id", "merchant_id")
        .join(disputes_per_payment(disputes), "payment_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count_distinct("payment_id").alias("payments"),
            F.coalesce(F.sum("disputes"), F.lit(0)).alias("disputes"),
        )
    )
    named = _by_merchant_name(per_merchant, merchants, ["disputes", "payments"])
    return named.select(
        "merchant_name",
        F.col("disputes").cast("bigint").alias("disputes"),
        F.col("payments").cast("bigint").alias("payments"),
        count_rate("disputes", "payments").alias("dispute_rate"),
    ).orderBy(F.desc("dispute_rate"), "merchant_name")


def run_approval_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    return approval_rate_by_day(Tables(spark, base).fact_payment)


def run_merchant_net(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merchant_net(t.fact_payment, t.dim_merchant, t.fact_fees)


def run_merchant_net_per_payment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merchant_net(t.fact_payment, t.dim_merchant, t.fact_fees, per_payment=True)


def run_decline_reasons(spark: SparkSession, base: str) -> DataFrame:
    return decline_reasons(Tables(spark, base).fact_payment)


def run_dispute_rate_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dispute_rate_by_merchant(t.fact_payment, t.dim_merchant, t.fact_dispute)
