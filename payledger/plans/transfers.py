"""Wallet-to-wallet transfer reports: flows per day, net flow per wallet, failures, round trips.

Wallet 1 (the platform treasury) is on every deposit and withdrawal, so it is a
hot key.  Sums and counts per wallet are algebraic and combine on the map side;
the round-trip self-join is keyed on the unordered wallet pair *and* a day
bucket, so the treasury's transfers are spread over many join keys instead of
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import day_of, money_sum, rate, status_is
from payledger.functions.sqltext import half_up
from payledger.schema import MONEY_TOTAL
from payledger.sources.tables import Tables


def transfer_flows_by_day_type(transfers: DataFrame) -> DataFrame:
    """Transfers, amount and distinct wallets per day, type, status and currency (null currency is a group)."""
    keys = ["date_id", "transfer_type", "status", "currency_id"]
    totals = transfers.groupBy(*keys).agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(MONEY_TOTAL).alias("amount"))
    ends = transfers.select(*keys, F.explode(F.array("from_wallet_id", "to_wallet_id")).alias("wallet_id"))
    wallets = ends.groupBy(*keys).agg(F.count_distinct("wallet_id").alias("wallets"))
    return totals.join(wallets, [totals[k].eqNullSafe(wallets[k]) for k in keys]).select(
        *[totals[k] for k in keys], "transfers", "amount", "wallets"
    )


def wallet_net_transfer_flow(transfers: DataFrame) -> DataFrame:
    """Money in and out of each wallet by completed transfers, per currency; self-transfers net to zero."""
    done = transfers.where(status_is("completed"))
    legs = done.select(
        F.explode(
            F.array(
                F.struct(F.col("to_wallet_id").alias("wallet_id"), F.lit(1).alias("dir")),
                F.struct(F.col("from_wallet_id").alias("wallet_id"), F.lit(-1).alias("dir")),
            )
        ).alias("leg"),
        "currency_id",
        "amount",
    ).select("leg.wallet_id", "leg.dir", "currency_id", "amount")
    inbound = F.col("dir") == 1
    out = legs.groupBy("wallet_id", "currency_id").agg(
        F.count_if(inbound).alias("transfers_in"),
        F.count_if(~inbound).alias("transfers_out"),
        money_sum(F.when(inbound, F.col("amount"))).alias("inflow"),
        money_sum(F.when(~inbound, F.col("amount"))).alias("outflow"),
    )
    return out.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(MONEY_TOTAL))


def failed_transfer_rate_by_wallet(transfers: DataFrame) -> DataFrame:
    """Share of each sending wallet's transfers that failed, with pending ones counted apart."""
    out = transfers.groupBy("from_wallet_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(status_is("failed")).alias("failed"),
        F.count_if(status_is("pending")).alias("pending"),
    )
    return out.withColumn(
        "failure_rate", (F.col("failed").cast("decimal(20,0)") / F.col("transfers")).cast("decimal(10,4)")
    )


def round_trip_transfers(transfers: DataFrame, within_days: int = 3) -> DataFrame:
    """Ordered pairs (out, back) where money returns from b to a within ``within_days`` days.

    Instead of joining on the wallet pair alone (where the treasury pair would
    be one giant key), each transfer is keyed by its unordered wallet pair and
    its day number; the outgoing leg is replicated to the ``within_days + 1``
    day keys it can be answered on.  The join is then an equi-join on
    (pair, day) whose keys are bounded by one day of traffic per pair.
    """
    t = transfers.where(
        ~status_is("failed") & (F.col("from_wallet_id") != F.col("to_wallet_id"))
    ).select(
        "transfer_id",
        "from_wallet_id",
        "to_wallet_id",
        "amount",
        F.datediff(day_of("date_id"), F.lit("1970-01-01")).alias("day_no"),
    ).where(F.col("day_no").isNotNull())
    out = t.select(
        F.col("transfer_id").alias("out_transfer_id"),
        F.col("from_wallet_id").alias("wallet_a"),
        F.col("to_wallet_id").alias("wallet_b"),
        F.col("amount").alias("out_amount"),
        F.col("day_no").alias("out_day"),
        F.explode(F.sequence(F.col("day_no"), F.col("day_no") + within_days)).alias("match_day"),
    )
    back = t.select(
        F.col("transfer_id").alias("back_transfer_id"),
        F.col("to_wallet_id").alias("wallet_a"),
        F.col("from_wallet_id").alias("wallet_b"),
        F.col("amount").alias("back_amount"),
        F.col("day_no").alias("match_day"),
    )
    pairs = out.join(back, ["wallet_a", "wallet_b", "match_day"]).where(
        F.col("out_transfer_id") != F.col("back_transfer_id")
    )
    return pairs.select(
        "out_transfer_id",
        "back_transfer_id",
        "wallet_a",
        "wallet_b",
        (F.col("match_day") - F.col("out_day")).cast("int").alias("days_between"),
        "out_amount",
        "back_amount",
        rate("back_amount", "out_amount").alias("amount_returned_share"),
    )


def transfer_velocity_by_wallet(transfers: DataFrame, limit: int = 10, excluded=(1,)) -> DataFrame:
    """Sending wallets with more than ``limit`` transfers in one day, any status, for mule and bust-out checks.

    The treasury (``excluded``, wallet 1 by default) sends every deposit and is
    left out.  Per wallet and day: transfers sent, how many failed, distinct
    receivers and the total amount sent.
    """
    sent = transfers.where(~F.col("from_wallet_id").isin(*excluded)) if excluded else transfers
    return (
        sent.groupBy("from_wallet_id", "date_id")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.count_if(status_is("failed")).alias("failed"),
            F.count_distinct("to_wallet_id").alias("receivers"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .where(F.col("transfers") > limit)
    )


def run_transfer_velocity_by_wallet(spark: SparkSession, base: str) -> DataFrame:
    return transfer_velocity_by_wallet(Tables(spark, base).fact_transfer)


def run_transfer_flows_by_day_type(spark: SparkSession, base: str) -> DataFrame:
    return transfer_flows_by_day_type(Tables(spark, base).fact_transfer)


def run_wallet_net_transfer_flow(spark: SparkSession, base: str) -> DataFrame:
    return wallet_net_transfer_flow(Tables(spark, base).fact_transfer)


def run_failed_transfer_rate_by_wallet(spark: SparkSession, base: str) -> DataFrame:
    return failed_transfer_rate_by_wallet(Tables(spark, base).fact_transfer)


def run_round_trip_transfers(spark: SparkSession, base: str) -> DataFrame:
    return round_trip_transfers(Tables(spark, base).fact_transfer)


TRANSFER_FLOWS_BY_DAY_TYPE_SQL = """
WITH t AS (SELECT * FROM fact_transfer),
w AS (
  SELECT date_id, transfer_type, status, currency_id, COUNT(DISTINCT w) AS wallets
  FROM (SELECT date_id, transfer_type, status, currency_id, from_wallet_id AS w FROM t
        UNION ALL SELECT date_id, transfer_type, status, currency_id, to_wallet_id FROM t)
  GROUP BY ALL)
SELECT t.date_id, t.transfer_type, t.status, t.currency_id, COUNT(*)::BIGINT AS transfers,
       CAST(SUM(t.amount) AS DECIMAL(38,2)) AS amount, ANY_VALUE(w.wallets)::BIGINT AS wallets
FROM t JOIN w ON t.date_id = w.date_id AND t.transfer_type = w.transfer_type AND t.status = w.status
             AND t.currency_id IS NOT DISTINCT FROM w.currency_id
GROUP BY 1, 2, 3, 4
"""

WALLET_NET_TRANSFER_FLOW_SQL = """
WITH legs AS (
  SELECT to_wallet_id AS wallet_id, currency_id, amount, 1 AS dir FROM fact_transfer WHERE status = 'completed'
  UNION ALL
  SELECT from_wallet_id, currency_id, amount, -1 FROM fact_transfer WHERE status = 'completed')
SELECT wallet_id, currency_id, COUNT(*) FILTER (WHERE dir = 1)::BIGINT AS transfers_in,
       COUNT(*) FILTER (WHERE dir = -1)::BIGINT AS transfers_out,
       CAST(COALESCE(SUM(amount) FILTER (WHERE dir = 1), 0) AS DECIMAL(38,2)) AS inflow,
       CAST(COALESCE(SUM(amount) FILTER (WHERE dir = -1), 0) AS DECIMAL(38,2)) AS outflow,
       CAST(COALESCE(SUM(amount) FILTER (WHERE dir = 1), 0) - COALESCE(SUM(amount) FILTER (WHERE dir = -1), 0)
            AS DECIMAL(38,2)) AS net
FROM legs GROUP BY 1, 2
"""

FAILED_TRANSFER_RATE_BY_WALLET_SQL = """
SELECT from_wallet_id, COUNT(*)::BIGINT AS transfers, COUNT(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       COUNT(*) FILTER (WHERE status = 'pending')::BIGINT AS pending,
       CAST(((20000 * COUNT(*) FILTER (WHERE status = 'failed') + COUNT(*)) // (2 * COUNT(*))) * 0.0001
            AS DECIMAL(10,4)) AS failure_rate
FROM fact_transfer GROUP BY 1
"""

ROUND_TRIP_TRANSFERS_SQL = f"""
WITH t AS (
  SELECT *, CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM fact_transfer WHERE status <> 'failed' AND from_wallet_id <> to_wallet_id)
SELECT o.transfer_id AS out_transfer_id, b.transfer_id AS back_transfer_id, o.from_wallet_id AS wallet_a,
       o.to_wallet_id AS wallet_b, date_diff('day', o.d, b.d)::INT AS days_between, o.amount AS out_amount,
       b.amount AS back_amount, CAST({half_up("b.amount", "o.amount", scale=2)} AS DECIMAL(10,4)) AS amount_returned_share
FROM t o JOIN t b ON b.from_wallet_id = o.to_wallet_id AND b.to_wallet_id = o.from_wallet_id
WHERE o.transfer_id <> b.transfer_id AND date_diff('day', o.d, b.d) BETWEEN 0 AND 3
"""

TRANSFER_VELOCITY_BY_WALLET_SQL = """
SELECT from_wallet_id, date_id, COUNT(*)::BIGINT AS transfers, COUNT(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       COUNT(DISTINCT to_wallet_id)::BIGINT AS receivers, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount
FROM fact_transfer WHERE from_wallet_id <> 1
GROUP BY 1, 2 HAVING COUNT(*) > 10
"""
