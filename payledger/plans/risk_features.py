"""What was known about a payment's wallet and merchant before its day, as input for fraud rules and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, DECLINED, day_number, status_is
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def before(value: str, keys: list[str], days: int | None = None) -> Column:
    """Sum of ``value`` over the ``days`` days (null: all days) before each row's day."""
    start = Window.unboundedPreceding if days is None else -days
    total = F.sum(value).over(Window.partitionBy(*keys).orderBy("day").rangeBetween(start, -1))
    return F.coalesce(total, F.lit(0))


def merchant_dispute_steps(disputes: DataFrame, days: int) -> DataFrame:
    """Days after which a merchant's number of recent disputes goes up or down by one.

    A dispute counts from the day after it is known, for ``days`` days after it was opened.  Rows that repeat
    a dispute with other days can make its times overlap; the overlap counts once.
    """
    spells = disputes.select("merchant_id", "dispute_id", "known", (F.col("opened") + days).alias("until")).distinct()
    earlier = Window.partitionBy("merchant_id", "dispute_id").orderBy("known", "until").rowsBetween(Window.unboundedPreceding, -1)
    spells = spells.withColumn("known", F.greatest("known", F.max("until").over(earlier))).where("known < until")
    up = spells.select("merchant_id", F.col("known").alias("day"), F.lit(1).alias("disputes"))
    return up.unionByName(spells.select("merchant_id", F.col("until").alias("day"), F.lit(-1).alias("disputes")))


def payment_risk_features(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row for each payment with counts and sums over earlier days only.

    Payments are added up by day before anything is ordered, so a window holds one row for each day of a wallet or
    merchant, however many payments it has.  A payment without a real day has no earlier days: its counts are 0.
    """
    paid = payments.select(
        "payment_id", "wallet_id", "merchant_id", "currency_id", "status", "is_refund", "amount", day_number("date_id").alias("day")
    )
    dated = paid.where("day is not null")
    opened = disputes.select("dispute_id", "payment_id", day_number("opened_date_id").alias("opened")).where("opened is not null")
    disputed = opened.join(dated.select("payment_id", "wallet_id", "merchant_id", "day"), "payment_id").withColumn("known", F.greatest("opened", "day"))

    spent = F.sum(F.when(status_is(APPROVED) & ~F.col("is_refund"), F.col("amount"))).alias("spent")
    attempts, declines = F.count(F.lit(1)).alias("attempts"), F.count_if(status_is(DECLINED)).alias("declines")
    by_currency = dated.groupBy("wallet_id", "currency_id", "day").agg(attempts, declines, spent)
    first_known = disputed.groupBy("wallet_id", "dispute_id").agg(F.min("known").alias("day"))
    by_wallet = (
        by_currency.select("wallet_id", "day", "attempts", "declines")
        .unionByName(first_known.select("wallet_id", "day", F.lit(1).alias("disputes")), allowMissingColumns=True)
        .groupBy("wallet_id", "day")
        .agg(F.sum("attempts").alias("attempts"), F.sum("declines").alias("declines"), F.sum("disputes").alias("disputes"))
    )
    earlier = Window.partitionBy("wallet_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    wallet_days = by_wallet.select(
        "wallet_id",
        "day",
        before("attempts", ["wallet_id"], 7).alias("wallet_attempts_7d"),
        before("declines", ["wallet_id"], 7).alias("wallet_declines_7d"),
        (F.col("day") - F.max(F.when(F.col("attempts") > 0, F.col("day"))).over(earlier)).alias("days_since_last"),
        before("disputes", ["wallet_id"]).alias("wallet_disputes"),
    )
    spending = by_currency.select("wallet_id", "currency_id", "day", before("spent", ["wallet_id", "currency_id"], 30).alias("wallet_spend_30d"))
    # Both are small next to the payments, which then need one join for all that is known of their wallet.
    wallet_days = spending.join(wallet_days, ["wallet_id", "day"])

    merchant_days = (
        dated.groupBy("merchant_id", "day")
        .agg(attempts)
        .unionByName(merchant_dispute_steps(disputed, 90), allowMissingColumns=True)
        .groupBy("merchant_id", "day")
        .agg(F.sum("attempts").alias("attempts"), F.sum("disputes").alias("disputes"))
        .select(
            "merchant_id",
            "day",
            before("attempts", ["merchant_id"], 90).alias("merchant_attempts_90d"),
            before("disputes", ["merchant_id"]).alias("merchant_disputes_90d"),
        )
    )
    first_paid = dated.groupBy("wallet_id", "merchant_id").agg(F.min("day").alias("first_day"))

    def whole(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return (
        paid.select("payment_id", "wallet_id", "merchant_id", "currency_id", "day")
        .join(wallet_days, ["wallet_id", "currency_id", "day"], "left")
        .join(first_paid, ["wallet_id", "merchant_id"], "left")
        .join(merchant_days, ["merchant_id", "day"], "left")
        .select(
            "payment_id",
            whole("wallet_attempts_7d"),
            whole("wallet_declines_7d"),
            F.coalesce("wallet_spend_30d", F.lit(0)).cast(MONEY_TOTAL).alias("wallet_spend_30d"),
            F.col("days_since_last").cast("int").alias("days_since_last"),
            F.coalesce(F.col("first_day") >= F.col("day"), F.lit(True)).alias("new_merchant"),
            whole("wallet_disputes"),
            whole("merchant_attempts_90d"),
            whole("merchant_disputes_90d"),
        )
    )


def run_payment_risk_features(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return payment_risk_features(t.fact_payment, t.fact_dispute)


PAYMENT_RISK_FEATURES_SQL = """
WITH p AS (SELECT *, strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM fact_payment),
o AS (SELECT dispute_id, wallet_id, merchant_id, d, strptime(opened_date_id::VARCHAR, '%Y%m%d')::DATE AS o
      FROM fact_dispute JOIN p USING (payment_id)),
w AS (SELECT a.payment_id,
             COUNT(*) FILTER (WHERE b.d >= a.d - 7) AS attempts,
             COUNT(*) FILTER (WHERE b.d >= a.d - 7 AND b.status = 'declined') AS declines,
             SUM(b.amount) FILTER (WHERE b.d >= a.d - 30 AND b.currency_id = a.currency_id
                                   AND b.status = 'approved' AND NOT b.is_refund) AS spent,
             a.d - MAX(b.d) AS since, COALESCE(BOOL_OR(b.merchant_id = a.merchant_id), FALSE) AS known
      FROM p a JOIN p b ON b.wallet_id = a.wallet_id AND b.d < a.d GROUP BY a.payment_id, a.d),
wd AS (SELECT a.payment_id, COUNT(DISTINCT dispute_id) AS n
       FROM p a JOIN o ON o.wallet_id = a.wallet_id AND o.d < a.d AND o.o < a.d GROUP BY 1),
m AS (SELECT a.payment_id, COUNT(*) AS n FROM p a JOIN p b ON b.merchant_id = a.merchant_id AND b.d < a.d AND b.d >= a.d - 90 GROUP BY 1),
md AS (SELECT a.payment_id, COUNT(DISTINCT dispute_id) AS n
       FROM p a JOIN o ON o.merchant_id = a.merchant_id AND o.d < a.d AND o.o < a.d AND o.o >= a.d - 90 GROUP BY 1)
SELECT p.payment_id, COALESCE(w.attempts, 0) AS wallet_attempts_7d, COALESCE(w.declines, 0) AS wallet_declines_7d,
       CAST(COALESCE(w.spent, 0) AS DECIMAL(38,2)) AS wallet_spend_30d, CAST(w.since AS INT) AS days_since_last,
       NOT COALESCE(w.known, FALSE) AS new_merchant, COALESCE(wd.n, 0) AS wallet_disputes,
       COALESCE(m.n, 0) AS merchant_attempts_90d, COALESCE(md.n, 0) AS merchant_disputes_90d
FROM p LEFT JOIN w USING (payment_id) LEFT JOIN wd USING (payment_id) LEFT JOIN m USING (payment_id) LEFT JOIN md USING (payment_id)
"""
