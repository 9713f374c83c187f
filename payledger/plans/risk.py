"""Fraud-monitoring and risk reports: velocity, streaks, card testing, duplicates, anomalies.

Time-window reports first reduce payments to one row per (merchant, day) or
(customer, day) with map-side partial aggregation; the window functions then
run over those daily rows, whose number per partition is bounded by the
calendar (a hot merchant has one row per day, not millions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import (
    APPROVED,
    cleaned_reason,
    cleaned_status_is,
    count_rate,
    day_of,
    month_of,
    status_is,
)
from payledger.operators.runs import flagged_runs
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def day_number(date_key) -> F.Column:
    """Days since 1970-01-01 of a ``yyyymmdd`` key (null when not a real day)."""
    return F.datediff(day_of(date_key), F.lit("1970-01-01").cast("date"))


def merchant_rolling_7day_volume(payments: DataFrame) -> DataFrame:
    """Approved count and amount per merchant and currency over the 7 calendar days ending each day."""
    daily = (
        payments.where(status_is(APPROVED))
        .groupBy("merchant_id", "currency_id", "date_id")
        .agg(F.count(F.lit(1)).alias("approved_day"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_day"))
        .withColumn("_day", day_number("date_id"))
    )
    week = Window.partitionBy("merchant_id", "currency_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "merchant_id",
        "currency_id",
        "date_id",
        "approved_day",
        "amount_day",
        F.sum("approved_day").over(week).cast("bigint").alias("approved_7d"),
        F.sum("amount_day").over(week).cast(MONEY_TOTAL).alias("amount_7d"),
    )


def merchant_volume_anomalies(payments: DataFrame, lookback: int = 28, min_count: int = 10, sigmas: int = 3) -> DataFrame:
    """Merchant days whose approved count exceeds mean + 3 std of the previous 28 calendar days.

    Days without payments count as zeros in the baseline.  The baseline sums
    are integer range-window sums over the daily counts, and the variance is
    computed exactly from them before the square root.
    """
    daily = (
        payments.where(status_is(APPROVED))
        .groupBy("merchant_id", "date_id")
        .agg(F.count(F.lit(1)).alias("approved_cnt"))
        .withColumn("_day", day_number("date_id"))
        .where(F.col("_day").isNotNull())
    )
    by_merchant = Window.partitionBy("merchant_id")
    before = by_merchant.orderBy("_day").rangeBetween(-lookback, -1)
    s1 = F.coalesce(F.sum("approved_cnt").over(before), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("approved_cnt") * F.col("approved_cnt")).over(before), F.lit(0))
    stats = daily.select(
        "merchant_id",
        "date_id",
        "approved_cnt",
        "_day",
        F.min("_day").over(by_merchant).alias("_first"),
        s1.alias("_s1"),
        s2.alias("_s2"),
    )
    mean = F.col("_s1") / F.lit(float(lookback))
    var_num = F.col("_s2") * lookback - F.col("_s1") * F.col("_s1")
    std = F.sqrt(var_num.cast("double")) / F.lit(float(lookback))
    return (
        stats.where(F.col("_day") >= F.col("_first") + lookback)
        .select("merchant_id", "date_id", "approved_cnt", mean.alias("baseline_mean"), std.alias("baseline_std"))
        .where((F.col("approved_cnt") >= min_count) & (F.col("approved_cnt") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
    )


def customer_daily_velocity(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Customer days with more than ``limit`` payment attempts of any status."""
    return (
        payments.groupBy("customer_id", "date_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(cleaned_status_is("declined")).alias("declined"),
            F.count_distinct("merchant_id").alias("merchants"),
            F.count_distinct("wallet_id").alias("wallets"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .where(F.col("attempts") > limit)
    )


def decline_streaks(payments: DataFrame, min_length: int = 3, partitions: int | None = None) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive declines per customer (by day, then id).

    Runs are found without a per-customer window (``operators.runs``): a
    customer with a third of all payments is spread over many partitions.
    ``ended_approved`` tells whether the customer's next payment exists and
    has status exactly 'approved'.
    """
    runs = flagged_runs(
        payments,
        key="customer_id",
        day="date_id",
        row_id="payment_id",
        flag=cleaned_status_is("declined"),
        ok=F.col("status") == APPROVED,
        min_length=min_length,
        partitions=partitions,
    )
    return runs.select(
        F.col("key").alias("customer_id"),
        F.col("first_id").alias("first_payment_id"),
        F.col("last_id").alias("last_payment_id"),
        F.col("length").alias("streak_length"),
        "first_day",
        "last_day",
        F.coalesce(F.col("next_ok"), F.lit(False)).alias("ended_approved"),
    )


def card_testing_suspects(payments: DataFrame, small: str = "5.00", min_attempts: int = 5, min_declines: int = 3) -> DataFrame:
    """Wallet days with at least 5 small card attempts of which at least 3 were declined."""
    return (
        payments.where((F.col("payment_method_id") == 1) & (F.col("amount") < F.lit(small).cast("decimal(14,2)")))
        .groupBy("wallet_id", "date_id")
        .agg(
            F.count(F.lit(1)).alias("small_attempts"),
            F.count_if(cleaned_status_is("declined")).alias("small_declines"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
        .where((F.col("small_attempts") >= min_attempts) & (F.col("small_declines") >= min_declines))
    )


def duplicate_payment_suspects(payments: DataFrame) -> DataFrame:
    """Approved non-refund payments sharing customer, merchant, day and amount."""
    return (
        payments.where(status_is(APPROVED) & ~F.col("is_refund"))
        .groupBy("customer_id", "merchant_id", "date_id", "amount")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("payment_id")).alias("payment_ids"),
            F.count("reference").alias("with_reference"),
        )
        .where(F.col("copies") >= 2)
    )


def _country_of_customer(customers: DataFrame, countries: DataFrame) -> DataFrame:
    return customers.select("customer_id", "country_id").join(
        countries.select("country_id", "country_code"), "country_id"
    )


def top_decline_reasons_by_country(payments: DataFrame, customers: DataFrame, countries: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent cleaned decline reasons per customer country."""
    per_customer = (
        payments.where(cleaned_status_is("declined"))
        .groupBy("customer_id", cleaned_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_customer.join(_country_of_customer(customers, countries), "customer_id")
        .groupBy("country_code", "reason")
        .agg(F.sum("n").cast("bigint").alias("declined_count"))
    )
    rank = F.row_number().over(Window.partitionBy("country_code").orderBy(F.desc("declined_count"), "reason"))
    return (
        counts.withColumn("rank_no", rank.cast("int"))
        .where(F.col("rank_no") <= top)
        .select("country_code", "rank_no", "reason", "declined_count")
    )


def approval_rate_by_country_month(payments: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Approval rate per customer country code and payment month."""
    per_customer = payments.groupBy("customer_id", month_of("date_id").alias("month")).agg(
        F.count_if(status_is(APPROVED)).alias("a"), F.count(F.lit(1)).alias("n")
    )
    out = (
        per_customer.join(_country_of_customer(customers, countries), "customer_id")
        .groupBy("country_code", "month")
        .agg(F.sum("a").cast("bigint").alias("approved_cnt"), F.sum("n").cast("bigint").alias("total_cnt"))
    )
    return out.withColumn("approval_rate", count_rate("approved_cnt", "total_cnt"))


def run_merchant_rolling_7day_volume(spark: SparkSession, base: str) -> DataFrame:
    return merchant_rolling_7day_volume(Tables(spark, base).fact_payment)


def run_merchant_volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return merchant_volume_anomalies(Tables(spark, base).fact_payment)


def run_customer_daily_velocity(spark: SparkSession, base: str) -> DataFrame:
    return customer_daily_velocity(Tables(spark, base).fact_payment)


def run_decline_streaks(spark: SparkSession, base: str) -> DataFrame:
    return decline_streaks(Tables(spark, base).fact_payment)


def run_card_testing_suspects(spark: SparkSession, base: str) -> DataFrame:
    return card_testing_suspects(Tables(spark, base).fact_payment)


def run_duplicate_payment_suspects(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_payment_suspects(Tables(spark, base).fact_payment)


def run_top_decline_reasons_by_country(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_decline_reasons_by_country(t.fact_payment, t.dim_customer, t.dim_country)


def run_approval_rate_by_country_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approval_rate_by_country_month(t.fact_payment, t.dim_customer, t.dim_country)


_DAY = "CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE)"

MERCHANT_ROLLING_7DAY_VOLUME_SQL = f"""
WITH d AS (
  SELECT merchant_id, currency_id, date_id, {_DAY} AS d, COUNT(*) AS approved_day, SUM(amount) AS amount_day
  FROM fact_payment WHERE status = 'approved' GROUP BY 1, 2, 3)
SELECT a.merchant_id, a.currency_id, a.date_id, a.approved_day::BIGINT AS approved_day,
       CAST(a.amount_day AS DECIMAL(38,2)) AS amount_day, SUM(b.approved_day)::BIGINT AS approved_7d,
       CAST(SUM(b.amount_day) AS DECIMAL(38,2)) AS amount_7d
FROM d a JOIN d b ON a.merchant_id = b.merchant_id AND a.currency_id = b.currency_id
 AND b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d
GROUP BY 1, 2, 3, 4, 5
"""

MERCHANT_VOLUME_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT merchant_id, date_id, {_DAY} AS d, COUNT(*) AS c FROM fact_payment WHERE status = 'approved' GROUP BY 1, 2),
f AS (SELECT merchant_id, MIN(d) AS first_d FROM d WHERE d IS NOT NULL GROUP BY 1),
b AS (
  SELECT a.merchant_id, a.date_id, a.c, COALESCE(SUM(p.c), 0) AS s1, COALESCE(SUM(p.c * p.c), 0) AS s2
  FROM d a JOIN f USING (merchant_id)
  LEFT JOIN d p ON p.merchant_id = a.merchant_id AND p.d BETWEEN a.d - INTERVAL 28 DAY AND a.d - INTERVAL 1 DAY
  WHERE a.d >= f.first_d + INTERVAL 28 DAY
  GROUP BY 1, 2, 3)
SELECT merchant_id, date_id, c::BIGINT AS approved_cnt, s1 / 28.0 AS baseline_mean,
       sqrt((s2 * 28 - s1 * s1)::DOUBLE) / 28.0 AS baseline_std
FROM b WHERE c >= 10 AND c > s1 / 28.0 + 3 * sqrt((s2 * 28 - s1 * s1)::DOUBLE) / 28.0
"""

CUSTOMER_DAILY_VELOCITY_SQL = """
SELECT customer_id, date_id, COUNT(*)::BIGINT AS attempts,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'declined')::BIGINT AS declined,
       COUNT(DISTINCT merchant_id)::BIGINT AS merchants, COUNT(DISTINCT wallet_id)::BIGINT AS wallets,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount
FROM fact_payment GROUP BY 1, 2 HAVING COUNT(*) > 10
"""

DECLINE_STREAKS_SQL = """
WITH p AS (
  SELECT customer_id, payment_id, date_id, COALESCE(lower(trim(status)) = 'declined', false) AS dec,
         lead(status) OVER (PARTITION BY customer_id ORDER BY date_id, payment_id) AS next_status,
         row_number() OVER (PARTITION BY customer_id ORDER BY date_id, payment_id) AS rn
  FROM fact_payment),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY customer_id, dec ORDER BY date_id, payment_id) AS grp FROM p)
SELECT customer_id, arg_min(payment_id, rn) AS first_payment_id, arg_max(payment_id, rn) AS last_payment_id,
       COUNT(*)::BIGINT AS streak_length, arg_min(date_id, rn) AS first_day, arg_max(date_id, rn) AS last_day,
       COALESCE(arg_max(next_status, rn) = 'approved', false) AS ended_approved
FROM g WHERE dec GROUP BY customer_id, grp HAVING COUNT(*) >= 3
"""

CARD_TESTING_SUSPECTS_SQL = """
SELECT wallet_id, date_id, COUNT(*)::BIGINT AS small_attempts,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'declined')::BIGINT AS small_declines,
       COUNT(DISTINCT merchant_id)::BIGINT AS merchants
FROM fact_payment WHERE payment_method_id = 1 AND amount < 5.00
GROUP BY 1, 2 HAVING COUNT(*) >= 5 AND COUNT(*) FILTER (WHERE lower(trim(status)) = 'declined') >= 3
"""

DUPLICATE_PAYMENT_SUSPECTS_SQL = """
SELECT customer_id, merchant_id, date_id, amount, COUNT(*)::BIGINT AS copies,
       list_sort(list(payment_id)) AS payment_ids, COUNT(reference)::BIGINT AS with_reference
FROM fact_payment WHERE status = 'approved' AND NOT is_refund
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
"""

TOP_DECLINE_REASONS_BY_COUNTRY_SQL = """
WITH d AS (
  SELECT co.country_code,
         CASE WHEN p.decline_reason IS NULL OR lower(trim(p.decline_reason)) = '' THEN 'unknown'
              ELSE lower(trim(p.decline_reason)) END AS reason
  FROM fact_payment p JOIN dim_customer c ON c.customer_id = p.customer_id
  JOIN dim_country co ON co.country_id = c.country_id
  WHERE lower(trim(p.status)) = 'declined'),
n AS (SELECT country_code, reason, COUNT(*) AS declined_count FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY declined_count DESC, reason) AS rank_no FROM n)
SELECT country_code, rank_no::INT AS rank_no, reason, declined_count::BIGINT AS declined_count FROM r WHERE rank_no <= 3
"""

APPROVAL_RATE_BY_COUNTRY_MONTH_SQL = """
SELECT co.country_code, (p.date_id // 100)::INT AS month,
       COUNT(*) FILTER (WHERE p.status = 'approved')::BIGINT AS approved_cnt, COUNT(*)::BIGINT AS total_cnt,
       CAST(((20000 * COUNT(*) FILTER (WHERE p.status = 'approved') + COUNT(*)) // (2 * COUNT(*))) * 0.0001
            AS DECIMAL(10,4)) AS approval_rate
FROM fact_payment p JOIN dim_customer c ON c.customer_id = p.customer_id
JOIN dim_country co ON co.country_id = c.country_id
GROUP BY 1, 2
"""
