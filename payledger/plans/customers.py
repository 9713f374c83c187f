"""Customer and wallet reports: KYC spend, onboarding risk, wallet consistency, retention, KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, money_sum, month_of, status_is
from payledger.sources.tables import Tables


def customer_spend_by_kyc(payments: DataFrame, customers: DataFrame, currencies: DataFrame) -> DataFrame:
    """Paying customers, payments and approved non-refund spend per KYC level, status and currency code.

    Payments are first reduced to one row per (customer, currency); only that
    aggregate meets the customer dimension.
    """
    per_customer = payments.groupBy("customer_id", "currency_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(status_is(APPROVED) & ~F.col("is_refund"), F.col("amount"))).alias("spend"),
    )
    joined = per_customer.join(
        customers.select("customer_id", "kyc_level", "kyc_status"), "customer_id"
    ).join(currencies.select("currency_id", "currency_code"), "currency_id", "left")
    return joined.groupBy("kyc_level", "kyc_status", "currency_code").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("payments").cast("bigint").alias("payments"),
        money_sum("spend").alias("approved_spend"),
    )


def unverified_kyc_payments(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Approved payments by customers whose KYC is not approved, or whose KYC level is 'none'."""
    risky = customers.where(
        F.coalesce(F.col("kyc_status") != "approved", F.lit(True)) | (F.col("kyc_level") == "none")
    ).select("customer_id", "kyc_level", "kyc_status")
    return (
        payments.where(status_is(APPROVED))
        .select("payment_id", "customer_id", "merchant_id", "date_id", "amount")
        .join(risky, "customer_id")
        .select("payment_id", "customer_id", "merchant_id", "date_id", "amount", "kyc_level", "kyc_status")
    )


def inactive_wallet_payments(payments: DataFrame, wallets: DataFrame, customers: DataFrame) -> DataFrame:
    """Approved payments on wallets that are not active, not yet opened, or owned by an inactive customer."""
    w = wallets.select(
        "wallet_id", "wallet_status", "opened_date_id", F.col("customer_id").alias("owner_id")
    ).join(
        customers.select(F.col("customer_id").alias("owner_id"), F.col("is_active").alias("owner_active")),
        "owner_id",
        "left",
    )
    p = payments.where(status_is(APPROVED)).select("payment_id", "wallet_id", "date_id").join(w, "wallet_id")
    issues = F.array(
        F.when(F.col("wallet_status") != "active", F.lit("wallet_not_active")),
        F.when(F.col("date_id") < F.col("opened_date_id"), F.lit("before_opening")),
        F.when(F.col("owner_active") == F.lit(False), F.lit("customer_inactive")),
    )
    return (
        p.select("payment_id", "wallet_id", "wallet_status", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .select("payment_id", "wallet_id", "issue", "wallet_status")
    )


def wallet_owner_mismatch(payments: DataFrame, wallets: DataFrame) -> DataFrame:
    """Payments whose wallet is unknown, owned by someone else, or held in another currency."""
    w = wallets.select(
        "wallet_id",
        F.col("customer_id").alias("w_customer"),
        F.col("currency_id").alias("w_currency"),
        F.lit(True).alias("known"),
    )
    p = payments.select("payment_id", "wallet_id", "customer_id", "currency_id").join(w, "wallet_id", "left")
    rows = F.array(
        F.when(
            F.col("known").isNull(),
            F.struct(F.lit("unknown_wallet").alias("issue"), F.lit(None).cast("bigint").alias("expected"),
                     F.col("wallet_id").cast("bigint").alias("actual")),
        ),
        F.when(
            F.col("known") & (F.col("w_customer") != F.col("customer_id")),
            F.struct(F.lit("owner").alias("issue"), F.col("w_customer").cast("bigint").alias("expected"),
                     F.col("customer_id").cast("bigint").alias("actual")),
        ),
        F.when(
            F.col("known") & (F.col("w_currency") != F.col("currency_id")),
            F.struct(F.lit("currency").alias("issue"), F.col("w_currency").cast("bigint").alias("expected"),
                     F.col("currency_id").cast("bigint").alias("actual")),
        ),
    )
    return (
        p.select("payment_id", F.explode(rows).alias("r"))
        .where(F.col("r").isNotNull())
        .select("payment_id", "r.issue", "r.expected", "r.actual")
    )


def cohort_retention_by_signup_month(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers of each sign-up month active (an approved payment) in each later month."""
    cust = customers.select("customer_id", month_of("created_date_id").alias("cohort"))
    sizes = cust.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        payments.where(status_is(APPROVED))
        .select("customer_id", month_of("date_id").alias("month"))
        .distinct()
        .join(cust, "customer_id")
        .withColumn(
            "months_after",
            (F.floor(F.col("month") / 100) * 12 + F.col("month") % 100
             - F.floor(F.col("cohort") / 100) * 12 - F.col("cohort") % 100).cast("int"),
        )
        .where(F.col("months_after") >= 0)
        .groupBy("cohort", "months_after")
        .agg(F.count_distinct("customer_id").alias("active"))
    )
    return active.join(sizes, "cohort").select(
        "cohort",
        "months_after",
        "cohort_size",
        "active",
        (F.col("active").cast("decimal(20,0)") / F.col("cohort_size")).cast("decimal(10,4)").alias("retention"),
    )


def customer_lifetime_summary(payments: DataFrame) -> DataFrame:
    """First and last payment day, attempts, approvals, net approved spend and merchants per customer and currency."""
    approved = status_is(APPROVED)
    signed = F.when(approved & ~F.col("is_refund"), F.col("amount")).when(approved & F.col("is_refund"), -F.col("amount"))
    return payments.groupBy("customer_id", "currency_id").agg(
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(approved).alias("approved"),
        money_sum(signed).alias("approved_spend"),
        F.count_distinct("merchant_id").alias("merchants"),
    )


def daily_kpi_summary(payments: DataFrame, disputes: DataFrame, transfers: DataFrame) -> DataFrame:
    """Daily operating counts over payment days, dispute opening days and transfer days."""
    pay = payments.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(status_is("approved")).alias("approved"),
        F.count_if(status_is("declined")).alias("declined"),
        F.count_if(status_is("reversed")).alias("reversed"),
        F.count_distinct("customer_id").alias("payers"),
        F.count_distinct("merchant_id").alias("merchants"),
    )
    dis = (
        disputes.select(F.col("opened_date_id").alias("date_id"), "dispute_id")
        .groupBy("date_id")
        .agg(F.count_distinct("dispute_id").alias("disputes_opened"))
    )
    tra = transfers.groupBy("date_id").agg(F.count_if(status_is("completed")).alias("transfers_completed"))
    out = pay.join(dis, "date_id", "full_outer").join(tra, "date_id", "full_outer")
    counts = ["payments", "approved", "declined", "reversed", "payers", "merchants", "disputes_opened", "transfers_completed"]
    return out.select("date_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def run_customer_spend_by_kyc(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_spend_by_kyc(t.fact_payment, t.dim_customer, t.dim_currency)


def run_unverified_kyc_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unverified_kyc_payments(t.fact_payment, t.dim_customer)


def run_inactive_wallet_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inactive_wallet_payments(t.fact_payment, t.dim_wallet, t.dim_customer)


def run_wallet_owner_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return wallet_owner_mismatch(t.fact_payment, t.dim_wallet)


def run_cohort_retention_by_signup_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cohort_retention_by_signup_month(t.dim_customer, t.fact_payment)


def run_customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    return customer_lifetime_summary(Tables(spark, base).fact_payment)


def run_daily_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_kpi_summary(t.fact_payment, t.fact_dispute, t.fact_transfer)


CUSTOMER_SPEND_BY_KYC_SQL = """
SELECT c.kyc_level, c.kyc_status, cur.currency_code,
       COUNT(DISTINCT p.customer_id)::BIGINT AS customers, COUNT(*)::BIGINT AS payments,
       CAST(COALESCE(SUM(p.amount) FILTER (WHERE p.status = 'approved' AND NOT p.is_refund), 0) AS DECIMAL(38,2)) AS approved_spend
FROM fact_payment p JOIN dim_customer c ON c.customer_id = p.customer_id
LEFT JOIN dim_currency cur ON cur.currency_id = p.currency_id
GROUP BY 1, 2, 3
"""

UNVERIFIED_KYC_PAYMENTS_SQL = """
SELECT p.payment_id, p.customer_id, p.merchant_id, p.date_id, p.amount, c.kyc_level, c.kyc_status
FROM fact_payment p JOIN dim_customer c ON c.customer_id = p.customer_id
WHERE p.status = 'approved' AND (c.kyc_status IS DISTINCT FROM 'approved' OR c.kyc_level = 'none')
"""

INACTIVE_WALLET_PAYMENTS_SQL = """
WITH p AS (
  SELECT p.payment_id, p.wallet_id, p.date_id, w.wallet_status, w.opened_date_id, c.is_active
  FROM fact_payment p JOIN dim_wallet w ON w.wallet_id = p.wallet_id
  LEFT JOIN dim_customer c ON c.customer_id = w.customer_id
  WHERE p.status = 'approved')
SELECT payment_id, wallet_id, 'wallet_not_active' AS issue, wallet_status FROM p WHERE wallet_status <> 'active'
UNION ALL
SELECT payment_id, wallet_id, 'before_opening', wallet_status FROM p WHERE date_id < opened_date_id
UNION ALL
SELECT payment_id, wallet_id, 'customer_inactive', wallet_status FROM p WHERE is_active = false
"""

WALLET_OWNER_MISMATCH_SQL = """
WITH p AS (
  SELECT p.payment_id, p.wallet_id, p.customer_id, p.currency_id, w.customer_id AS wc, w.currency_id AS wcur,
         w.wallet_id IS NOT NULL AS known
  FROM fact_payment p LEFT JOIN dim_wallet w ON w.wallet_id = p.wallet_id)
SELECT payment_id, 'unknown_wallet' AS issue, NULL::BIGINT AS expected, wallet_id::BIGINT AS actual FROM p WHERE NOT known
UNION ALL
SELECT payment_id, 'owner', wc::BIGINT, customer_id::BIGINT FROM p WHERE known AND wc <> customer_id
UNION ALL
SELECT payment_id, 'currency', wcur::BIGINT, currency_id::BIGINT FROM p WHERE known AND wcur <> currency_id
"""

COHORT_RETENTION_BY_SIGNUP_MONTH_SQL = """
WITH c AS (SELECT customer_id, (created_date_id // 100)::INT AS cohort FROM dim_customer),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
a AS (
  SELECT c.cohort,
         ((p.date_id // 10000) * 12 + (p.date_id // 100) % 100 - (c.cohort // 100) * 12 - c.cohort % 100)::INT AS months_after,
         COUNT(DISTINCT p.customer_id) AS active
  FROM fact_payment p JOIN c ON c.customer_id = p.customer_id
  WHERE p.status = 'approved'
  GROUP BY 1, 2)
SELECT a.cohort, a.months_after, s.cohort_size::BIGINT AS cohort_size, a.active::BIGINT AS active,
       CAST(((20000 * a.active + s.cohort_size) // (2 * s.cohort_size)) * 0.0001 AS DECIMAL(10,4)) AS retention
FROM a JOIN s USING (cohort) WHERE a.months_after >= 0
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_id, currency_id, MIN(date_id) AS first_day, MAX(date_id) AS last_day,
       COUNT(*)::BIGINT AS attempts, COUNT(*) FILTER (WHERE status = 'approved')::BIGINT AS approved,
       CAST(COALESCE(SUM(CASE WHEN status = 'approved' AND NOT is_refund THEN amount
                              WHEN status = 'approved' AND is_refund THEN -amount END), 0) AS DECIMAL(38,2)) AS approved_spend,
       COUNT(DISTINCT merchant_id)::BIGINT AS merchants
FROM fact_payment GROUP BY 1, 2
"""

DAILY_KPI_SUMMARY_SQL = """
WITH days AS (
  SELECT date_id FROM fact_payment UNION SELECT opened_date_id FROM fact_dispute UNION SELECT date_id FROM fact_transfer),
p AS (
  SELECT date_id, COUNT(*) AS payments, COUNT(*) FILTER (WHERE status = 'approved') AS approved,
         COUNT(*) FILTER (WHERE status = 'declined') AS declined, COUNT(*) FILTER (WHERE status = 'reversed') AS reversed,
         COUNT(DISTINCT customer_id) AS payers, COUNT(DISTINCT merchant_id) AS merchants
  FROM fact_payment GROUP BY 1),
d AS (SELECT opened_date_id AS date_id, COUNT(DISTINCT dispute_id) AS disputes_opened FROM fact_dispute GROUP BY 1),
t AS (SELECT date_id, COUNT(*) FILTER (WHERE status = 'completed') AS transfers_completed FROM fact_transfer GROUP BY 1)
SELECT days.date_id, COALESCE(payments, 0)::BIGINT AS payments, COALESCE(approved, 0)::BIGINT AS approved,
       COALESCE(declined, 0)::BIGINT AS declined, COALESCE(reversed, 0)::BIGINT AS reversed,
       COALESCE(payers, 0)::BIGINT AS payers, COALESCE(merchants, 0)::BIGINT AS merchants,
       COALESCE(disputes_opened, 0)::BIGINT AS disputes_opened, COALESCE(transfers_completed, 0)::BIGINT AS transfers_completed
FROM days LEFT JOIN p USING (date_id) LEFT JOIN d USING (date_id) LEFT JOIN t USING (date_id)
"""
