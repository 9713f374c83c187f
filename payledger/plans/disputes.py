"""Dispute reports: outcomes, open exposure on a day, and time to resolution.

Disputes can be delivered twice (identical rows), so every job first keeps one
row per ``dispute_id``.  That de-duplication is a hash aggregate on the id with
map-side combine; the dispute table is much smaller than payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import cleaned, day_of, money_sum
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def distinct_disputes(disputes: DataFrame) -> DataFrame:
    """One row per dispute id (repeated deliveries are identical copies)."""
    return disputes.dropDuplicates(["dispute_id"])


def _with_merchant(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    # Disputes without a payment drop out of merchant-level reports.
    return distinct_disputes(disputes).join(payments.select("payment_id", "merchant_id"), "payment_id")


def dispute_outcomes_by_merchant(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Disputes, disputed amount and disputes of unknown amount per merchant and cleaned status."""
    return (
        _with_merchant(disputes, payments)
        .groupBy("merchant_id", cleaned("dispute_status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("disputes"),
            money_sum("dispute_amount").alias("amount"),
            F.count_if(F.col("dispute_amount").isNull()).alias("unknown_amounts"),
        )
    )


def open_dispute_exposure(disputes: DataFrame, payments: DataFrame, as_of: int = 20251231) -> DataFrame:
    """Disputes open on day ``as_of`` (opened on or before, not closed by then) and the money at risk."""
    open_on_day = (F.col("opened_date_id") <= as_of) & (
        F.col("closed_date_id").isNull() | (F.col("closed_date_id") > as_of)
    )
    return (
        _with_merchant(disputes.where(open_on_day), payments)
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("open_disputes"),
            F.sum("dispute_amount").cast(MONEY_TOTAL).alias("exposure"),
            F.min("opened_date_id").alias("oldest_opened"),
        )
    )


def dispute_resolution_days(disputes: DataFrame) -> DataFrame:
    """Days from opening to closing per dispute type; disputes closed before opening are counted apart.

    The lower median is exact but never gathers a type's disputes in one task:
    disputes are first counted per (type, days), a table bounded by the number
    of distinct durations, and the median is read off its running count.
    """
    days = F.datediff(day_of("closed_date_id"), day_of("opened_date_id"))
    d = (
        distinct_disputes(disputes)
        .where(F.col("closed_date_id").isNotNull())
        .select("dispute_type", days.alias("days"))
    )
    good = F.col("days") >= 0
    agg = d.groupBy("dispute_type").agg(
        F.count_if(good).alias("closed"),
        F.count_if(~good).alias("bad_dates"),
        F.min(F.when(good, F.col("days"))).cast("int").alias("min_days"),
        F.max(F.when(good, F.col("days"))).cast("int").alias("max_days"),
        F.avg(F.when(good, F.col("days"))).cast("double").alias("mean_days"),
    )
    hist = d.where(good).groupBy("dispute_type", "days").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("dispute_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    median = (
        hist.withColumn("upto", F.sum("n").over(running))
        .withColumn("total", F.sum("n").over(Window.partitionBy("dispute_type")))
        .where(F.col("upto") >= F.floor((F.col("total") + 1) / 2))
        .groupBy("dispute_type")
        .agg(F.min("days").cast("int").alias("median_days"))
    )
    return agg.join(median, "dispute_type", "left").select(
        "dispute_type", "closed", "bad_dates", "min_days", "median_days", "max_days", "mean_days"
    )


def run_dispute_outcomes_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dispute_outcomes_by_merchant(t.fact_dispute, t.fact_payment)


def run_open_dispute_exposure(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return open_dispute_exposure(t.fact_dispute, t.fact_payment)


def run_dispute_resolution_days(spark: SparkSession, base: str) -> DataFrame:
    return dispute_resolution_days(Tables(spark, base).fact_dispute)


DISPUTE_OUTCOMES_BY_MERCHANT_SQL = """
WITH d AS (SELECT DISTINCT ON (dispute_id) * FROM fact_dispute)
SELECT p.merchant_id, lower(trim(d.dispute_status)) AS status, COUNT(*)::BIGINT AS disputes,
       CAST(COALESCE(SUM(d.dispute_amount), 0) AS DECIMAL(38,2)) AS amount,
       COUNT(*) FILTER (WHERE d.dispute_amount IS NULL)::BIGINT AS unknown_amounts
FROM d JOIN fact_payment p ON p.payment_id = d.payment_id
GROUP BY 1, 2
"""

OPEN_DISPUTE_EXPOSURE_SQL = """
WITH d AS (SELECT DISTINCT ON (dispute_id) * FROM fact_dispute)
SELECT p.merchant_id, COUNT(*)::BIGINT AS open_disputes, CAST(SUM(d.dispute_amount) AS DECIMAL(38,2)) AS exposure,
       MIN(d.opened_date_id) AS oldest_opened
FROM d JOIN fact_payment p ON p.payment_id = d.payment_id
WHERE d.opened_date_id <= 20251231 AND (d.closed_date_id IS NULL OR d.closed_date_id > 20251231)
GROUP BY 1
"""

DISPUTE_RESOLUTION_DAYS_SQL = """
WITH d AS (
  SELECT dispute_type,
         date_diff('day', CAST(try_strptime(CAST(opened_date_id AS VARCHAR), '%Y%m%d') AS DATE),
                          CAST(try_strptime(CAST(closed_date_id AS VARCHAR), '%Y%m%d') AS DATE)) AS days
  FROM (SELECT DISTINCT ON (dispute_id) * FROM fact_dispute) WHERE closed_date_id IS NOT NULL)
SELECT dispute_type, COUNT(*) FILTER (WHERE days >= 0)::BIGINT AS closed,
       COUNT(*) FILTER (WHERE days < 0)::BIGINT AS bad_dates,
       MIN(days) FILTER (WHERE days >= 0)::INT AS min_days,
       quantile_disc(days, 0.5) FILTER (WHERE days >= 0)::INT AS median_days,
       MAX(days) FILTER (WHERE days >= 0)::INT AS max_days,
       AVG(days) FILTER (WHERE days >= 0)::DOUBLE AS mean_days
FROM d GROUP BY 1
"""
