"""Account statements of wallets, and merchant statements that a load has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, money_sum, month_of, status_is
from payledger.operators.merge import fresh, restrict
from payledger.plans.incremental import DEFAULT_MARK, incremental_load, warehouse_over
from payledger.plans.reports import fees_per_payment
from payledger.schema import MONEY, MONEY_TOTAL
from payledger.sources.tables import Tables

LINE = ["merchant_id", "month", "currency_id"]


def wallet_entries(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every movement of a wallet's money: one per settled payment, two per completed transfer."""
    paid = payments.where(status_is(APPROVED) & ~F.col("is_deleted")).select(
        "wallet_id",
        "currency_id",
        "date_id",
        F.when(F.col("is_refund"), "refund").otherwise("payment").alias("entry_type"),
        F.col("payment_id").alias("source_id"),
        F.when(F.col("is_refund"), F.col("amount")).otherwise(-F.col("amount")).cast(MONEY).alias("amount"),
    )
    sides = F.array(
        F.struct(F.col("from_wallet_id").alias("wallet_id"), F.lit("transfer_out").alias("entry_type"), (-F.col("amount")).cast(MONEY).alias("amount")),
        F.struct(F.col("to_wallet_id").alias("wallet_id"), F.lit("transfer_in").alias("entry_type"), F.col("amount").cast(MONEY).alias("amount")),
    )
    moved = transfers.where(status_is("completed")).select("currency_id", "date_id", F.col("transfer_id").alias("source_id"), F.explode(sides).alias("s"))
    return paid.unionByName(moved.select("s.wallet_id", "currency_id", "date_id", "s.entry_type", "source_id", "s.amount"))


def wallet_statement(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Each wallet's entries with a running total per currency, by day, entry type and source id.

    A treasury wallet can hold a large share of all transfers, so no window
    spans a whole wallet: entries are totalled within one day and type, and
    the total of everything before that day and type comes from summed rows.
    """
    # A null currency is one of its own; the stand-in lies outside the range of real ids.
    entries = wallet_entries(payments, transfers).withColumn("_currency", F.coalesce(F.col("currency_id").cast("int"), F.lit(-(2**31))))
    account, slot = ["wallet_id", "_currency"], ["date_id", "entry_type"]
    earlier = Window.partitionBy(*account).orderBy(*slot).rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        entries.groupBy(*account, *slot)
        .agg(F.sum("amount").alias("_sum"))
        .select(*account, *slot, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_opening"))
    )
    within = Window.partitionBy(*account, *slot).orderBy("source_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        entries.withColumn("_within", F.sum("amount").over(within))
        .join(opening, [*account, *slot])
        .select(
            "wallet_id", "currency_id", "date_id", "entry_type", "source_id", "amount",
            (F.col("_opening") + F.col("_within")).cast(MONEY_TOTAL).alias("running_total"),
        )
    )


def _with_line(payments: DataFrame) -> DataFrame:
    return payments.withColumn("month", month_of("date_id"))


def statement_lines(payments: DataFrame, fees: DataFrame, lines: DataFrame, side: str) -> DataFrame:
    """Approved gross and all fees of the wanted merchant, month and currency lines."""
    return (
        restrict(_with_line(payments), lines, LINE)
        .select("payment_id", *LINE, "amount", "status")
        .join(fees_per_payment(fees), "payment_id", "left")
        .groupBy(*LINE)
        .agg(
            money_sum(F.when(status_is(APPROVED), F.col("amount"))).alias(f"gross_{side}"),
            money_sum("fee_sum").alias(f"fees_{side}"),
        )
    )


def restated_statements(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame], references: DataFrame) -> DataFrame:
    """Monthly merchant lines whose gross or fees differ between two states of (payments, fees).

    ``references`` holds the payment references that changed in between; only
    lines with such a payment on either side are summed.
    """
    changed = [
        restrict(_with_line(p).where(F.col("reference").isNotNull()), references, "reference").select(*LINE) for p, _ in (before, after)
    ]
    lines = changed[0].unionByName(changed[1]).distinct().checkpoint(eager=True)
    amounts = ["gross_before", "gross_after", "fees_before", "fees_after"]
    both = (
        statement_lines(*before, lines, "before")
        .unionByName(statement_lines(*after, lines, "after"), allowMissingColumns=True)
        .groupBy(*LINE)
        .agg(*[money_sum(c).alias(c) for c in amounts])
    )
    return both.where("gross_before <> gross_after OR fees_before <> fees_after").select(
        *LINE,
        *amounts,
        *[(F.col(f"gross_{s}") - F.col(f"fees_{s}")).cast(MONEY_TOTAL).alias(f"net_{s}") for s in ("before", "after")],
    )


def run_wallet_statement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return wallet_statement(t.fact_payment, t.fact_transfer)


def run_restated_merchant_statements(spark: SparkSession, base: str) -> DataFrame:
    """Run the incremental load and list the statement lines it changed."""
    t = Tables(spark, base)
    wh = warehouse_over(spark, base, "restated_merchant_statements")
    incremental_load(wh, t.stg_payment, t.stg_fees)
    references = (
        fresh(t.stg_payment, DEFAULT_MARK).select(F.col("payment_reference").alias("reference"))
        .unionByName(fresh(t.stg_fees, DEFAULT_MARK).select(F.col("payment_reference").alias("reference")))
    )
    return restated_statements((t.fact_payment, t.fact_fees), (wh.read("fact_payment"), wh.read("fact_fees")), references)


# Reference SQL (DuckDB).

WALLET_STATEMENT_SQL = """
WITH e AS (
  SELECT wallet_id, currency_id, date_id, CASE WHEN is_refund THEN 'refund' ELSE 'payment' END AS entry_type, payment_id AS source_id,
         CASE WHEN is_refund THEN amount ELSE -amount END AS amount
  FROM fact_payment WHERE status = 'approved' AND NOT is_deleted
  UNION ALL SELECT from_wallet_id, currency_id, date_id, 'transfer_out', transfer_id, -amount FROM fact_transfer WHERE status = 'completed'
  UNION ALL SELECT to_wallet_id, currency_id, date_id, 'transfer_in', transfer_id, amount FROM fact_transfer WHERE status = 'completed')
SELECT *, sum(amount) OVER (PARTITION BY wallet_id, currency_id ORDER BY date_id, entry_type, source_id ROWS UNBOUNDED PRECEDING) FROM e
"""
