"""What the platform owes each merchant after all payouts, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import day_of
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables

KEY = ["merchant_id", "currency_id"]
LAST_DAY = 20251231


def merchant_payables(payments: DataFrame, fees: DataFrame, settlements: DataFrame, last_day: int = LAST_DAY) -> DataFrame:
    """Per merchant and currency: earned less fees, paid out, still owed, and the oldest day not fully paid.

    Payouts cover the oldest days first.  Payments are added up by day before anything is ordered, so the
    running total of a merchant has one row for each day, however large the merchant is.
    """
    sold = payments.where((F.col("status") == "approved") & ~F.col("is_deleted") & (F.col("date_id") <= last_day))
    charged = fees.groupBy("payment_id").agg(F.sum("fee_amount").alias("fees"))
    net = (F.col("amount") - F.coalesce("fees", F.lit(0))).cast(MONEY_TOTAL)
    by_day = sold.join(charged, "payment_id", "left").groupBy(*KEY, "date_id").agg(F.sum(net).alias("earned"))
    payouts = settlements.where((F.col("settlement_status") == "paid") & (F.col("date_id") <= last_day))
    paid = payouts.groupBy(*KEY).agg(F.sum(F.col("net_amount").cast(MONEY_TOTAL)).alias("paid"))

    merchant = Window.partitionBy(*KEY)
    rows = by_day.unionByName(paid, allowMissingColumns=True).withColumns(
        {"covered": F.coalesce(F.sum("paid").over(merchant), F.lit(0)), "so_far": F.sum("earned").over(merchant.orderBy("date_id"))}
    )
    totals = rows.groupBy(*KEY).agg(
        F.coalesce(F.sum("earned"), F.lit(0)).cast(MONEY_TOTAL).alias("earned"),
        F.max("covered").cast(MONEY_TOTAL).alias("paid"),
        F.min(F.when(F.col("so_far") > F.col("covered"), F.col("date_id"))).alias("since"),
    )
    owed = (F.col("earned") - F.col("paid")).cast(MONEY_TOTAL)
    since = F.when(owed > 0, F.col("since"))
    days = F.datediff(day_of(F.lit(last_day)), day_of(since))
    return totals.select(*KEY, "earned", "paid", owed.alias("owed"), since.alias("unpaid_since"), days.alias("days_unpaid"))


def run_merchant_payables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merchant_payables(t.fact_payment, t.fact_fees, t.fact_settlement)


MERCHANT_PAYABLES_SQL = """
WITH f AS (SELECT payment_id, SUM(fee_amount) AS fees FROM fact_fees GROUP BY 1),
e AS (SELECT merchant_id, currency_id, date_id, SUM(amount - COALESCE(fees, 0)) AS earned
      FROM fact_payment LEFT JOIN f USING (payment_id)
      WHERE status = 'approved' AND NOT is_deleted AND date_id <= 20251231 GROUP BY ALL),
s AS (SELECT merchant_id, currency_id, SUM(net_amount) AS paid FROM fact_settlement
      WHERE settlement_status = 'paid' AND date_id <= 20251231 GROUP BY ALL),
t AS (SELECT merchant_id, currency_id, COALESCE(SUM(earned), 0) AS earned FROM e GROUP BY ALL),
k AS (SELECT merchant_id, currency_id, COALESCE(t.earned, 0) AS earned, COALESCE(s.paid, 0) AS paid
      FROM t FULL JOIN s USING (merchant_id, currency_id)),
u AS (SELECT k.*, CASE WHEN earned > paid THEN (
        SELECT MIN(a.date_id) FROM e a WHERE a.merchant_id = k.merchant_id AND a.currency_id = k.currency_id AND k.paid < (
          SELECT SUM(b.earned) FROM e b
          WHERE b.merchant_id = a.merchant_id AND b.currency_id = a.currency_id AND b.date_id <= a.date_id)) END AS since FROM k)
SELECT merchant_id, currency_id, earned::DECIMAL(38,2) AS earned, paid::DECIMAL(38,2) AS paid, (earned - paid)::DECIMAL(38,2) AS owed,
       since AS unpaid_since, date_diff('day', strptime(since::VARCHAR, '%Y%m%d'), DATE '2025-12-31')::INT AS days_unpaid FROM u
"""
