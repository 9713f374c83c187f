"""Wallet balance snapshots: conflicts, anomalies, month-end balances, as-of lookups, movements.

Snapshots are taken on some days only, and a wallet day may be delivered
twice or restated.  Where one value per wallet day is needed, the snapshot
with the largest ending balance, then the largest available balance, stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, day_number, status_is
from payledger.operators.asof import asof_join
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def resolved_snapshots(balances: DataFrame) -> DataFrame:
    """One snapshot per wallet day: the largest ending balance, then the largest available balance."""
    return (
        balances.groupBy("wallet_id", "date_id")
        .agg(F.max(F.struct("ending_balance", "available_balance")).alias("_s"))
        .select("wallet_id", "date_id", "_s.ending_balance", "_s.available_balance")
    )


def balance_snapshot_conflicts(balances: DataFrame) -> DataFrame:
    """Wallet days with two or more snapshot rows, telling plain repeats from restatements."""
    return (
        balances.groupBy("wallet_id", "date_id")
        .agg(
            F.count(F.lit(1)).alias("snapshot_rows"),
            F.count_distinct("ending_balance", "available_balance").alias("versions"),
            F.min("ending_balance").alias("min_ending"),
            F.max("ending_balance").alias("max_ending"),
        )
        .where(F.col("snapshot_rows") >= 2)
        .select(
            "wallet_id", "date_id", "snapshot_rows", "versions", (F.col("versions") > 1).alias("restated"),
            "min_ending", "max_ending",
        )
    )


def balance_anomalies(balances: DataFrame) -> DataFrame:
    """Distinct snapshot rows that are negative or show more available than ending balance, one row per issue."""
    issues = F.array(
        F.when(F.col("ending_balance") < 0, F.lit("negative_ending")),
        F.when(F.col("available_balance") < 0, F.lit("negative_available")),
        F.when(F.col("available_balance") > F.col("ending_balance"), F.lit("available_above_ending")),
    )
    return (
        balances.distinct()
        .select("*", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def month_end_balances(balances: DataFrame, first_month: int = 202401, last_month: int = 202512) -> DataFrame:
    """Each wallet's balance at every month end, carried forward from its latest snapshot on or before it."""
    snaps = resolved_snapshots(balances).withColumn("_day", day_number("date_id")).where(F.col("_day").isNotNull())
    first = snaps.groupBy("wallet_id").agg(F.min("date_id").alias("_first"))
    start = F.make_date(
        F.floor(F.greatest(F.floor(F.col("_first") / 100), F.lit(first_month)) / 100).cast("int"),
        (F.greatest(F.floor(F.col("_first") / 100), F.lit(first_month)) % 100).cast("int"),
        F.lit(1),
    )
    end = F.lit(f"{last_month // 100:04d}-{last_month % 100:02d}-01").cast("date")
    grid = first.where(F.floor(F.col("_first") / 100) <= last_month).select(
        "wallet_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select("wallet_id", F.last_day("_m").alias("_month_end"))
    grid = grid.withColumn("_eday", F.datediff("_month_end", F.lit("1970-01-01").cast("date")))
    joined = asof_join(grid, snaps.select("wallet_id", "_day", "date_id", "ending_balance", "available_balance"), "wallet_id", "_eday", "_day")
    return joined.select(
        "wallet_id",
        (F.year("_month_end") * 100 + F.month("_month_end")).cast("int").alias("month"),
        F.col("date_id").alias("snapshot_date_id"),
        "ending_balance",
        "available_balance",
        (F.col("_eday") - F.col("_sday")).cast("int").alias("days_stale"),
    )


def payment_balance_as_of(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Each payment with the paying wallet's latest snapshot on or before the payment day."""
    snaps = resolved_snapshots(balances).withColumn("_day", day_number("date_id")).where(F.col("_day").isNotNull())
    ev = payments.select("payment_id", "wallet_id", "date_id", "amount", "status").withColumn("_pday", day_number("date_id"))
    joined = asof_join(
        ev,
        snaps.select("wallet_id", "_day", F.col("date_id").alias("snapshot_date_id"), "available_balance"),
        "wallet_id",
        "_pday",
        "_day",
    )
    over = F.coalesce(status_is(APPROVED) & (F.col("amount") > F.col("available_balance")), F.lit(False))
    return joined.select(
        "payment_id", "wallet_id", "date_id", "amount", "snapshot_date_id", "available_balance", over.alias("over_available")
    )


def balance_movement_vs_transfers(balances: DataFrame, transfers: DataFrame) -> DataFrame:
    """Change in ending balance between consecutive snapshots against net completed transfers over the same days.

    Net transfers over (previous snapshot day, snapshot day] are differences
    of a running sum per wallet, taken over one row per wallet and day on
    which it either transferred or has a snapshot; the running window is
    bounded by the number of such days, whatever the transfer volume.
    """
    snaps = resolved_snapshots(balances)
    legs = transfers.where(status_is("completed")).select(
        F.explode(
            F.array(
                F.struct(F.col("to_wallet_id").alias("wallet_id"), F.col("amount").alias("delta")),
                F.struct(F.col("from_wallet_id").alias("wallet_id"), (-F.col("amount")).alias("delta")),
            )
        ).alias("leg"),
        "date_id",
    ).select("leg.wallet_id", "date_id", "leg.delta")
    daily = legs.groupBy("wallet_id", "date_id").agg(F.sum("delta").alias("net"))
    days = daily.unionByName(snaps.select("wallet_id", "date_id", F.lit(0).cast("decimal(24,2)").alias("net")), allowMissingColumns=False)
    days = days.groupBy("wallet_id", "date_id").agg(F.sum("net").alias("net"))
    running = days.withColumn(
        "cum", F.sum("net").over(Window.partitionBy("wallet_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0))
    )
    at_snap = snaps.join(running.select("wallet_id", "date_id", "cum"), ["wallet_id", "date_id"])
    prev = Window.partitionBy("wallet_id").orderBy("date_id")
    moved = at_snap.select(
        "wallet_id",
        "date_id",
        F.lag("date_id").over(prev).alias("prev_date_id"),
        (F.col("ending_balance") - F.lag("ending_balance").over(prev)).alias("balance_change"),
        (F.col("cum") - F.lag("cum").over(prev)).alias("net_transfers"),
    ).where(F.col("prev_date_id").isNotNull())
    return moved.select(
        "wallet_id",
        "date_id",
        "prev_date_id",
        F.col("balance_change").cast(MONEY_TOTAL).alias("balance_change"),
        F.col("net_transfers").cast(MONEY_TOTAL).alias("net_transfers"),
        (F.col("balance_change") - F.col("net_transfers")).cast(MONEY_TOTAL).alias("difference"),
    )


def run_balance_snapshot_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return balance_snapshot_conflicts(Tables(spark, base).fact_wallet_balance_daily)


def run_balance_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return balance_anomalies(Tables(spark, base).fact_wallet_balance_daily)


def run_month_end_balances(spark: SparkSession, base: str) -> DataFrame:
    return month_end_balances(Tables(spark, base).fact_wallet_balance_daily)


def run_payment_balance_as_of(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return payment_balance_as_of(t.fact_payment, t.fact_wallet_balance_daily)


def run_balance_movement_vs_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return balance_movement_vs_transfers(t.fact_wallet_balance_daily, t.fact_transfer)


_RESOLVED = """
SELECT wallet_id, date_id, arg_max(available_balance, (ending_balance, available_balance)) AS available_balance,
       MAX(ending_balance) AS ending_balance
FROM fact_wallet_balance_daily GROUP BY 1, 2
"""

BALANCE_SNAPSHOT_CONFLICTS_SQL = """
SELECT wallet_id, date_id, COUNT(*)::BIGINT AS snapshot_rows,
       COUNT(DISTINCT (ending_balance, available_balance))::BIGINT AS versions,
       COUNT(DISTINCT (ending_balance, available_balance)) > 1 AS restated,
       MIN(ending_balance) AS min_ending, MAX(ending_balance) AS max_ending
FROM fact_wallet_balance_daily GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

BALANCE_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_wallet_balance_daily)
SELECT *, 'negative_ending' AS issue FROM d WHERE ending_balance < 0
UNION ALL SELECT *, 'negative_available' FROM d WHERE available_balance < 0
UNION ALL SELECT *, 'available_above_ending' FROM d WHERE available_balance > ending_balance
"""

MONTH_END_BALANCES_SQL = f"""
WITH s AS ({_RESOLVED}),
f AS (SELECT wallet_id, greatest(MIN(date_id) // 100, 202401) AS m0 FROM s GROUP BY 1),
g AS (
  SELECT f.wallet_id, last_day(CAST(m AS DATE)) AS me
  FROM f, range(make_date(m0 // 100, m0 % 100, 1), DATE '2025-12-02', INTERVAL 1 MONTH) t(m)
  WHERE m0 <= 202512),
j AS (
  SELECT g.wallet_id, g.me, s.date_id, s.ending_balance, s.available_balance,
         row_number() OVER (PARTITION BY g.wallet_id, g.me ORDER BY s.date_id DESC) AS rn
  FROM g JOIN s ON s.wallet_id = g.wallet_id
   AND CAST(strptime(CAST(s.date_id AS VARCHAR), '%Y%m%d') AS DATE) <= g.me)
SELECT wallet_id, (year(me) * 100 + month(me))::INT AS month, date_id AS snapshot_date_id, ending_balance,
       available_balance, date_diff('day', CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE), me)::INT AS days_stale
FROM j WHERE rn = 1
"""

PAYMENT_BALANCE_AS_OF_SQL = f"""
WITH s AS ({_RESOLVED}),
j AS (
  SELECT p.payment_id, p.wallet_id, p.date_id, p.amount, p.status, s.date_id AS sd, s.available_balance,
         row_number() OVER (PARTITION BY p.payment_id ORDER BY s.date_id DESC NULLS LAST) AS rn
  FROM fact_payment p LEFT JOIN s ON s.wallet_id = p.wallet_id AND s.date_id <= p.date_id)
SELECT payment_id, wallet_id, date_id, amount, sd AS snapshot_date_id, available_balance,
       COALESCE(status = 'approved' AND amount > available_balance, false) AS over_available
FROM j WHERE rn = 1
"""

BALANCE_MOVEMENT_VS_TRANSFERS_SQL = f"""
WITH s AS ({_RESOLVED}),
p AS (SELECT wallet_id, date_id, ending_balance,
             lag(date_id) OVER (PARTITION BY wallet_id ORDER BY date_id) AS prev_date_id,
             lag(ending_balance) OVER (PARTITION BY wallet_id ORDER BY date_id) AS prev_end FROM s),
legs AS (
  SELECT to_wallet_id AS wallet_id, date_id, amount AS delta FROM fact_transfer WHERE status = 'completed'
  UNION ALL SELECT from_wallet_id, date_id, -amount FROM fact_transfer WHERE status = 'completed')
SELECT p.wallet_id, p.date_id, p.prev_date_id, CAST(p.ending_balance - p.prev_end AS DECIMAL(38,2)) AS balance_change,
       CAST(COALESCE(SUM(l.delta), 0) AS DECIMAL(38,2)) AS net_transfers,
       CAST(p.ending_balance - p.prev_end - COALESCE(SUM(l.delta), 0) AS DECIMAL(38,2)) AS difference
FROM p LEFT JOIN legs l ON l.wallet_id = p.wallet_id AND l.date_id > p.prev_date_id AND l.date_id <= p.date_id
WHERE p.prev_date_id IS NOT NULL
GROUP BY p.wallet_id, p.date_id, p.prev_date_id, p.ending_balance, p.prev_end
"""
