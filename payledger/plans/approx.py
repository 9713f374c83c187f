"""Approximate aggregates with stated error bounds, cheap at any scale.

Distinct payers use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both are mergeable
partial aggregates, so hot merchants combine on the map side.  Heavy hitters
need no sketch: a count per wallet is itself an algebraic aggregate, so the
counts are exact and the one-percent threshold is applied to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, month_of, status_is
from payledger.schema import MONEY
from payledger.sources.tables import Tables


def approx_distinct_payers_by_merchant(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying customers per merchant and month, with exact row counts."""
    return payments.groupBy("merchant_id", month_of("date_id").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("payers"), F.count(F.lit(1)).alias("exact_rows")
    )


def approx_amount_quantiles_by_merchant(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of approved amounts per merchant and currency.

    ``accuracy`` 10,000 bounds the rank error by n/10,000, well inside one
    percent of the group; every estimate is one of the group's amounts.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        payments.where(status_is(APPROVED))
        .groupBy("merchant_id", "currency_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "merchant_id",
            "currency_id",
            "n",
            F.col("_q")[0].cast(MONEY).alias("p50"),
            F.col("_q")[1].cast(MONEY).alias("p90"),
            F.col("_q")[2].cast(MONEY).alias("p99"),
        )
    )


def approx_heavy_hitter_wallets(transfers: DataFrame, share: float = 0.01) -> DataFrame:
    """Wallets on at least ``share`` of all transfer rows, as sender or receiver (a self-transfer once)."""
    ends = transfers.select(
        "transfer_id", F.explode(F.array_distinct(F.array("from_wallet_id", "to_wallet_id"))).alias("wallet_id")
    )
    counts = ends.groupBy("wallet_id").agg(F.count(F.lit(1)).alias("est_transfers"))
    total = transfers.count()  # one number reaches the driver and becomes the threshold
    return counts.where(F.col("est_transfers") >= F.lit(share * total)).select("wallet_id", "est_transfers")


def run_approx_distinct_payers_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_payers_by_merchant(Tables(spark, base).fact_payment)


def run_approx_amount_quantiles_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return approx_amount_quantiles_by_merchant(Tables(spark, base).fact_payment)


def run_approx_heavy_hitter_wallets(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_hitter_wallets(Tables(spark, base).fact_transfer)


APPROX_HEAVY_HITTER_WALLETS_SQL = """
WITH e AS (
  SELECT transfer_id, from_wallet_id AS wallet_id FROM fact_transfer
  UNION SELECT transfer_id, to_wallet_id FROM fact_transfer),
c AS (SELECT wallet_id, COUNT(*) AS n FROM e GROUP BY 1)
SELECT wallet_id, n::BIGINT AS est_transfers FROM c WHERE n >= 0.01 * (SELECT COUNT(*) FROM fact_transfer)
"""
