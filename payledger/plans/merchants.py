"""Merchant-level reports: statements, rates, revenue, fees, rankings and name hygiene.

All of them aggregate the payment fact on integer keys with map-side partial
aggregation.  Fees and disputes are reduced to one row per payment before they
meet payments, so every payment-to-child join is one-to-one and no fan-out is
ever shuffled.  Merchant 1 holds about a tenth of all payments; because every
grouping here is an algebraic aggregate (count, sum), the hot key is combined
on the map side and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import (
    APPROVED,
    cleaned,
    cleaned_reason,
    cleaned_status_is,
    count_rate,
    money_sum,
    month_of,
    rate,
    status_is,
)
from payledger.plans.reports import disputes_per_payment, fees_per_payment
from payledger.functions.sqltext import half_up
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def approval_rate_by_merchant_method(payments: DataFrame) -> DataFrame:
    """Approval rate of attempts per (merchant, payment method) pair present in the fact."""
    return payments.groupBy("merchant_id", "payment_method_id").agg(
        F.count_if(status_is(APPROVED)).alias("approved_cnt"),
        F.count(F.lit(1)).alias("total_cnt"),
    ).select(
        "merchant_id",
        "payment_method_id",
        "approved_cnt",
        "total_cnt",
        count_rate("approved_cnt", "total_cnt").alias("approval_rate"),
    )


def merchant_monthly_statement(payments: DataFrame, fees: DataFrame, disputes: DataFrame) -> DataFrame:
    """One line per merchant, payment month and currency with payments, fees and disputes."""
    dispute_money = (
        disputes.select("dispute_id", "payment_id", "dispute_amount")
        .dropDuplicates(["dispute_id"])
        .groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("disputes"), F.sum("dispute_amount").alias("disputed_amount"))
    )
    p = (
        payments.select("payment_id", "merchant_id", "date_id", "currency_id", "amount", "status")
        .join(fees_per_payment(fees), "payment_id", "left")
        .join(dispute_money, "payment_id", "left")
    )
    out = p.groupBy("merchant_id", month_of("date_id").alias("month"), "currency_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status_is(APPROVED)).alias("approved"),
        money_sum(F.when(status_is(APPROVED), F.col("amount"))).alias("gross_approved"),
        money_sum("fee_sum").alias("fees"),
        F.coalesce(F.sum("disputes"), F.lit(0)).cast("bigint").alias("disputes"),
        money_sum("disputed_amount").alias("disputed_amount"),
    )
    return out.withColumn("net", (F.col("gross_approved") - F.col("fees")).cast(MONEY_TOTAL))


def normalised_risk_tier(c="risk_tier"):
    t = cleaned(c)
    return F.when(t == "med", F.lit("medium")).otherwise(t)


def merchant_risk_scorecard(
    merchants: DataFrame, payments: DataFrame, disputes: DataFrame, limit: float = 0.02
) -> DataFrame:
    """Approval, refund and dispute rates per merchant beside its declared tier; flags rates above ``limit``.

    Payment ids are unique, and disputes are first reduced to one row per
    payment, so plain counts over the one-to-one join are distinct counts.
    """
    per_merchant = (
        payments.select("payment_id", "merchant_id", "status", "is_refund")
        .join(disputes_per_payment(disputes), "payment_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(status_is(APPROVED)).alias("approved"),
            F.count_if(F.col("is_refund")).alias("refunds"),
            F.coalesce(F.sum("disputes"), F.lit(0)).alias("disputes"),
        )
    )
    return (
        merchants.select("merchant_id", "merchant_name", normalised_risk_tier().alias("risk_tier"))
        .join(per_merchant, "merchant_id")
        .select(
            "merchant_id",
            "merchant_name",
            "risk_tier",
            "payments",
            count_rate("approved", "payments").alias("approval_rate"),
            count_rate("refunds", "payments").alias("refund_rate"),
            count_rate("disputes", "payments").alias("dispute_rate"),
        )
        .withColumn("flagged", F.col("dispute_rate") > F.lit(limit).cast("decimal(10,4)"))
    )


def decline_reasons_by_merchant(payments: DataFrame) -> DataFrame:
    """Declines per merchant and cleaned reason, with the reason's share of the merchant's declines."""
    counts = (
        payments.where(cleaned_status_is("declined"))
        .groupBy("merchant_id", cleaned_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("declined_count"))
    )
    per_merchant = Window.partitionBy("merchant_id")
    return counts.withColumn(
        "share", count_rate("declined_count", F.sum("declined_count").over(per_merchant))
    )


def merchant_revenue_by_month_currency(payments: DataFrame, fees: DataFrame, currencies: DataFrame) -> DataFrame:
    """Approved sales and refunds, fees and net per merchant, month and currency code; currencies never mix."""
    approved = status_is(APPROVED)
    per_key = (
        payments.where(~F.col("is_deleted"))
        .select("payment_id", "merchant_id", "date_id", "currency_id", "amount", "status", "is_refund")
        .join(fees_per_payment(fees), "payment_id", "left")
        .groupBy("merchant_id", month_of("date_id").alias("month"), "currency_id")
        .agg(
            F.sum(F.when(approved & ~F.col("is_refund"), F.col("amount"))).alias("sales"),
            F.sum(F.when(approved & F.col("is_refund"), F.col("amount"))).alias("refunds"),
            F.sum("fee_sum").alias("fees"),
        )
    )
    coded = per_key.join(currencies.select("currency_id", "currency_code"), "currency_id", "left")
    out = coded.groupBy("merchant_id", "month", "currency_code").agg(
        money_sum("sales").alias("sales"), money_sum("refunds").alias("refunds"), money_sum("fees").alias("fees")
    )
    return out.withColumn("net", (F.col("sales") - F.col("refunds") - F.col("fees")).cast(MONEY_TOTAL))


def fee_breakdown_by_type_month(fees: DataFrame) -> DataFrame:
    """Fee rows, distinct payments and totals per exact fee type and the fee's own month."""
    out = fees.groupBy("fee_type", month_of("date_id").alias("month")).agg(
        F.count(F.lit(1)).alias("fee_rows"),
        F.count_distinct("payment_id").alias("payments"),
        F.sum("fee_amount").cast(MONEY_TOTAL).alias("total"),
    )
    return out.withColumn(
        "avg_fee", (F.col("total").cast("decimal(20,2)") / F.col("fee_rows").cast("decimal(20,0)")).cast("decimal(18,4)")
    )


def effective_fee_rate_by_merchant(payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Fees on approved payments as a share of approved gross, per merchant."""
    out = (
        payments.where(status_is(APPROVED))
        .select("payment_id", "merchant_id", "amount")
        .join(fees_per_payment(fees), "payment_id", "left")
        .groupBy("merchant_id")
        .agg(money_sum("amount").alias("approved_gross"), money_sum("fee_sum").alias("approved_fees"))
    )
    return out.withColumn("fee_rate", rate("approved_fees", "approved_gross"))


def refund_rate_by_merchant(payments: DataFrame) -> DataFrame:
    """Share of a merchant's payment rows that are refunds, with refund amounts."""
    out = payments.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("is_refund")).alias("refunds"),
        money_sum(F.when(F.col("is_refund"), F.col("amount"))).alias("refund_amount"),
    )
    return out.withColumn("refund_rate", count_rate("refunds", "payments"))


def top_merchants_by_month(payments: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` merchants by approved gross per month and currency, with their share of it.

    The ranking window runs over one row per (month, currency, merchant) after
    aggregation, so its partitions are bounded by the merchant count.
    """
    gross = (
        payments.where(status_is(APPROVED))
        .groupBy(month_of("date_id").alias("month"), "currency_id", "merchant_id")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("approved_gross"))
    )
    group = Window.partitionBy("month", "currency_id")
    ranked = gross.withColumn(
        "rank_no", F.row_number().over(group.orderBy(F.desc("approved_gross"), "merchant_id"))
    ).withColumn("group_total", F.sum("approved_gross").over(group))
    return ranked.where(F.col("rank_no") <= top).select(
        "month",
        "currency_id",
        F.col("rank_no").cast("int"),
        "merchant_id",
        "approved_gross",
        rate("approved_gross", "group_total").alias("share"),
    )


def namesake_merchants(merchants: DataFrame) -> DataFrame:
    """Names shared by several merchants once case and surrounding spaces are ignored."""
    return (
        merchants.groupBy(cleaned("merchant_name").alias("name_key"))
        .agg(
            F.count_distinct("merchant_id").alias("merchants"),
            F.count_distinct("merchant_name").alias("spellings"),
            F.min("merchant_id").alias("first_merchant_id"),
            F.max("merchant_id").alias("last_merchant_id"),
        )
        .where(F.col("merchants") >= 2)
    )


def status_mix_by_method(payments: DataFrame) -> DataFrame:
    """Payment counts by cleaned status in columns, per payment method and month."""
    key = cleaned("status")
    known = F.lit(False)
    cols = []
    for word in ("approved", "declined", "reversed"):
        cols.append(F.count_if(F.coalesce(key == word, F.lit(False))).alias(word))
        known = known | F.coalesce(key == word, F.lit(False))
    return payments.groupBy("payment_method_id", month_of("date_id").alias("month")).agg(
        *cols, F.count_if(~known).alias("other"), F.count(F.lit(1)).alias("total")
    )


def derive_settlements(payments: DataFrame, fees: DataFrame, beside: DataFrame | None = None, *sums: Column) -> DataFrame:
    """Merchant payouts per merchant, payment day and currency from settled payments.

    Settled means exactly 'approved' and not soft-deleted; refunds count as
    ordinary amounts.  Fees count once per fee row of a settled payment,
    whatever the fee's own day.  ``settlement_id`` is assigned afterwards.

    ``sums`` are taken over the rows of ``beside`` that have the same key, in
    the same grouping.  Keys found only there have a ``payment_count`` of 0.
    """
    settled = (
        payments.where(status_is(APPROVED) & ~F.col("is_deleted"))
        .select("payment_id", "merchant_id", "date_id", "currency_id", "amount")
        .join(fees_per_payment(fees), "payment_id", "left")
        .select("merchant_id", "date_id", "currency_id", "amount", "fee_sum", F.lit(1).alias("_settled"))
    )
    rows = settled if beside is None else settled.unionByName(beside, allowMissingColumns=True)
    out = rows.groupBy("merchant_id", "date_id", "currency_id").agg(
        F.count("_settled").alias("payment_count"),
        money_sum("amount").alias("gross_amount"),
        money_sum("fee_sum").alias("total_fees"),
        *sums,
    )
    return out.withColumn("net_amount", (F.col("gross_amount") - F.col("total_fees")).cast(MONEY_TOTAL))


def run_approval_rate_by_merchant_method(spark: SparkSession, base: str) -> DataFrame:
    return approval_rate_by_merchant_method(Tables(spark, base).fact_payment)


def run_merchant_monthly_statement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merchant_monthly_statement(t.fact_payment, t.fact_fees, t.fact_dispute)


def run_merchant_risk_scorecard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merchant_risk_scorecard(t.dim_merchant, t.fact_payment, t.fact_dispute)


def run_decline_reasons_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return decline_reasons_by_merchant(Tables(spark, base).fact_payment)


def run_merchant_revenue_by_month_currency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merchant_revenue_by_month_currency(t.fact_payment, t.fact_fees, t.dim_currency)


def run_fee_breakdown_by_type_month(spark: SparkSession, base: str) -> DataFrame:
    return fee_breakdown_by_type_month(Tables(spark, base).fact_fees)


def run_effective_fee_rate_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return effective_fee_rate_by_merchant(t.fact_payment, t.fact_fees)


def run_refund_rate_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return refund_rate_by_merchant(Tables(spark, base).fact_payment)


def run_top_merchants_by_month(spark: SparkSession, base: str) -> DataFrame:
    return top_merchants_by_month(Tables(spark, base).fact_payment)


def run_namesake_merchants(spark: SparkSession, base: str) -> DataFrame:
    return namesake_merchants(Tables(spark, base).dim_merchant)


def run_status_mix_by_method(spark: SparkSession, base: str) -> DataFrame:
    return status_mix_by_method(Tables(spark, base).fact_payment)


# Reference SQL (DuckDB) for each report.  R(n, d) below is written out as
# CAST(((20000*n + d) // (2*d)) * 0.0001 AS DECIMAL(10,4)): exact half-up rounding.

APPROVAL_RATE_BY_MERCHANT_METHOD_SQL = """
SELECT merchant_id, payment_method_id,
       COUNT(*) FILTER (WHERE status = 'approved')::BIGINT AS approved_cnt,
       COUNT(*)::BIGINT AS total_cnt,
       CAST(((20000 * COUNT(*) FILTER (WHERE status = 'approved') + COUNT(*)) // (2 * COUNT(*))) * 0.0001
            AS DECIMAL(10,4)) AS approval_rate
FROM fact_payment GROUP BY merchant_id, payment_method_id
"""

MERCHANT_MONTHLY_STATEMENT_SQL = """
WITH f AS (SELECT payment_id, SUM(fee_amount) AS fees FROM fact_fees GROUP BY payment_id),
     d AS (SELECT payment_id, COUNT(*) AS disputes, SUM(dispute_amount) AS amt
           FROM (SELECT DISTINCT dispute_id, payment_id, dispute_amount FROM fact_dispute) GROUP BY payment_id)
SELECT p.merchant_id, (p.date_id // 100)::INT AS month, p.currency_id,
       COUNT(*)::BIGINT AS attempts,
       COUNT(*) FILTER (WHERE p.status = 'approved')::BIGINT AS approved,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved'), 0) AS DECIMAL(38,2)) AS gross_approved,
       CAST(COALESCE(SUM(f.fees), 0) AS DECIMAL(38,2)) AS fees,
       COALESCE(SUM(d.disputes), 0)::BIGINT AS disputes,
       CAST(COALESCE(SUM(d.amt), 0) AS DECIMAL(38,2)) AS disputed_amount,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved'), 0) - COALESCE(SUM(f.fees), 0)
            AS DECIMAL(38,2)) AS net
FROM fact_payment p LEFT JOIN f USING (payment_id) LEFT JOIN d USING (payment_id)
GROUP BY 1, 2, 3
"""

MERCHANT_RISK_SCORECARD_SQL = """
WITH pm AS (
  SELECT p.merchant_id, COUNT(DISTINCT p.payment_id) AS payments,
         COUNT(DISTINCT p.payment_id) FILTER (WHERE p.status = 'approved') AS approved,
         COUNT(DISTINCT p.payment_id) FILTER (WHERE p.is_refund) AS refunds,
         COUNT(DISTINCT d.dispute_id) AS disputes
  FROM fact_payment p LEFT JOIN fact_dispute d ON d.payment_id = p.payment_id
  GROUP BY p.merchant_id)
SELECT m.merchant_id, m.merchant_name,
       CASE WHEN lower(trim(m.risk_tier)) = 'med' THEN 'medium' ELSE lower(trim(m.risk_tier)) END AS risk_tier,
       pm.payments::BIGINT AS payments,
       CAST(((20000 * approved + payments) // (2 * payments)) * 0.0001 AS DECIMAL(10,4)) AS approval_rate,
       CAST(((20000 * refunds + payments) // (2 * payments)) * 0.0001 AS DECIMAL(10,4)) AS refund_rate,
       CAST(((20000 * disputes + payments) // (2 * payments)) * 0.0001 AS DECIMAL(10,4)) AS dispute_rate,
       CAST(((20000 * disputes + payments) // (2 * payments)) * 0.0001 AS DECIMAL(10,4)) > 0.0200 AS flagged
FROM dim_merchant m JOIN pm ON pm.merchant_id = m.merchant_id
"""

DECLINE_REASONS_BY_MERCHANT_SQL = """
WITH d AS (
  SELECT merchant_id,
         CASE WHEN decline_reason IS NULL OR lower(trim(decline_reason)) = '' THEN 'unknown'
              ELSE lower(trim(decline_reason)) END AS reason
  FROM fact_payment WHERE lower(trim(status)) = 'declined'),
c AS (SELECT merchant_id, reason, COUNT(*) AS n FROM d GROUP BY 1, 2)
SELECT merchant_id, reason, n::BIGINT AS declined_count,
       CAST(((20000 * n + SUM(n) OVER (PARTITION BY merchant_id)) // (2 * SUM(n) OVER (PARTITION BY merchant_id)))
            * 0.0001 AS DECIMAL(10,4)) AS share
FROM c
"""

MERCHANT_REVENUE_BY_MONTH_CURRENCY_SQL = """
WITH f AS (SELECT payment_id, SUM(fee_amount) AS fees FROM fact_fees GROUP BY payment_id)
SELECT p.merchant_id, (p.date_id // 100)::INT AS month, c.currency_code,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved' AND NOT p.is_refund), 0) AS DECIMAL(38,2)) AS sales,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved' AND p.is_refund), 0) AS DECIMAL(38,2)) AS refunds,
       CAST(COALESCE(SUM(f.fees), 0) AS DECIMAL(38,2)) AS fees,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved' AND NOT p.is_refund), 0)
            - COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved' AND p.is_refund), 0) - COALESCE(SUM(f.fees), 0) AS DECIMAL(38,2)) AS net
FROM fact_payment p LEFT JOIN f USING (payment_id) LEFT JOIN dim_currency c ON c.currency_id = p.currency_id
WHERE NOT p.is_deleted
GROUP BY 1, 2, 3
"""

FEE_BREAKDOWN_BY_TYPE_MONTH_SQL = f"""
SELECT fee_type, (date_id // 100)::INT AS month, COUNT(*)::BIGINT AS fee_rows,
       COUNT(DISTINCT payment_id)::BIGINT AS payments, CAST(SUM(fee_amount) AS DECIMAL(38,2)) AS total,
       CAST({half_up("SUM(fee_amount)", "COUNT(*)::DECIMAL(38,2)", scale=2)} AS DECIMAL(18,4)) AS avg_fee
FROM fact_fees GROUP BY 1, 2
"""

EFFECTIVE_FEE_RATE_BY_MERCHANT_SQL = f"""
WITH f AS (SELECT payment_id, SUM(fee_amount) AS fees FROM fact_fees GROUP BY payment_id),
g AS (
  SELECT p.merchant_id, CAST(SUM(p.amount) AS DECIMAL(38,2)) AS approved_gross,
         CAST(COALESCE(SUM(f.fees), 0) AS DECIMAL(38,2)) AS approved_fees
  FROM fact_payment p LEFT JOIN f USING (payment_id) WHERE p.status = 'approved' GROUP BY 1)
SELECT merchant_id, approved_gross, approved_fees,
       CAST({half_up("approved_fees", "approved_gross", scale=2)} AS DECIMAL(10,4)) AS fee_rate
FROM g
"""

REFUND_RATE_BY_MERCHANT_SQL = """
SELECT merchant_id, COUNT(*)::BIGINT AS payments, COUNT(*) FILTER (WHERE is_refund)::BIGINT AS refunds,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_refund), 0) AS DECIMAL(38,2)) AS refund_amount,
       CAST(((20000 * COUNT(*) FILTER (WHERE is_refund) + COUNT(*)) // (2 * COUNT(*))) * 0.0001 AS DECIMAL(10,4)) AS refund_rate
FROM fact_payment GROUP BY merchant_id
"""

TOP_MERCHANTS_BY_MONTH_SQL = f"""
WITH g AS (
  SELECT (date_id // 100)::INT AS month, currency_id, merchant_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS approved_gross
  FROM fact_payment WHERE status = 'approved' GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month, currency_id ORDER BY approved_gross DESC, merchant_id) AS rank_no,
         SUM(approved_gross) OVER (PARTITION BY month, currency_id) AS total
  FROM g)
SELECT month, currency_id, rank_no::INT AS rank_no, merchant_id, approved_gross,
       CAST({half_up("approved_gross", "total", scale=2)} AS DECIMAL(10,4)) AS share
FROM r WHERE rank_no <= 10
"""

NAMESAKE_MERCHANTS_SQL = """
SELECT lower(trim(merchant_name)) AS name_key, COUNT(DISTINCT merchant_id)::BIGINT AS merchants,
       COUNT(DISTINCT merchant_name)::BIGINT AS spellings, MIN(merchant_id) AS first_merchant_id,
       MAX(merchant_id) AS last_merchant_id
FROM dim_merchant GROUP BY 1 HAVING COUNT(DISTINCT merchant_id) >= 2
"""

STATUS_MIX_BY_METHOD_SQL = """
SELECT payment_method_id, (date_id // 100)::INT AS month,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'approved')::BIGINT AS approved,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'declined')::BIGINT AS declined,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'reversed')::BIGINT AS reversed,
       COUNT(*) FILTER (WHERE lower(trim(status)) NOT IN ('approved', 'declined', 'reversed'))::BIGINT AS other,
       COUNT(*)::BIGINT AS total
FROM fact_payment GROUP BY 1, 2
"""

DERIVE_SETTLEMENTS_SQL = """
WITH f AS (SELECT payment_id, SUM(fee_amount) AS fees FROM fact_fees GROUP BY payment_id)
SELECT row_number() OVER (ORDER BY p.date_id, p.merchant_id, p.currency_id)::BIGINT AS settlement_id, p.merchant_id, p.date_id, p.currency_id, COUNT(*)::BIGINT AS payment_count,
       CAST(SUM(p.amount) AS DECIMAL(38,2)) AS gross_amount, CAST(COALESCE(SUM(f.fees), 0) AS DECIMAL(38,2)) AS total_fees,
       CAST(SUM(p.amount) - COALESCE(SUM(f.fees), 0) AS DECIMAL(38,2)) AS net_amount
FROM fact_payment p LEFT JOIN f USING (payment_id)
WHERE p.status = 'approved' AND NOT p.is_deleted
GROUP BY p.merchant_id, p.date_id, p.currency_id
"""
