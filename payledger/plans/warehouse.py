"""Physical layout, lookups served from it, staging intake and derived settlements.

Facts are written partitioned by month and sorted by their lookup keys
(``payledger.sources.store``).  A lookup that names a day range and a key then
reads only the month folders of the range (partition pruning) and, inside
them, only row groups whose min/max statistics or bloom filter admit the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import month_of
from payledger.operators.ids import assign_sequential_ids
from payledger.plans.merchants import derive_settlements
from payledger.schema import FACTS, MONEY_TOTAL, STG_FEES, STG_PAYMENT, TableSpec
from payledger.session import kept_dir, new_run_dir
from payledger.sources.intake import read_delivered
from payledger.sources.store import Warehouse
from payledger.sources.tables import Tables


def layout_facts(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each fact laid out by month and report rows and money per table and month, from the written data."""
    out = []
    for spec in FACTS:
        written = wh.write(tables[spec.name], spec.name)
        out.append(
            written.groupBy(month_of(spec.month_from).alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(spec.money_column).cast(MONEY_TOTAL).alias("amount_total"))
            .select(F.lit(spec.name).alias("table_name"), "month", "row_count", "amount_total")
        )
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def files_of(table: DataFrame) -> str:
    """Identifies the files behind a table as they are now: it changes whenever one is added, removed or replaced."""
    one = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    mixed = F.xxhash64(*one.columns).cast("decimal(38,0)")
    count, total = one.agg(F.count(F.lit(1)), F.sum(mixed)).first()
    return f"{count}:{total}"


def keep_laid_out(wh: Warehouse, name: str, table: DataFrame) -> None:
    """Lay ``table`` out by month, unless that was done before from the same files."""
    state = files_of(table)
    if not wh.exists(name) or wh.current(name)["made_from"] != state:
        wh.write(table, name, made_from=state)


def busiest_customer(payments: DataFrame) -> int:
    """The customer with the most payment rows (smallest id on ties); one value reaches the driver."""
    row = (
        payments.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "customer_id")
        .limit(1)
        .first()
    )
    return int(row["customer_id"])


def months_between(first_day: int, last_day: int) -> list[int]:
    """The ``yyyymm`` months from the month of ``first_day`` to that of ``last_day``."""
    months = []
    y, m = divmod(first_day // 100, 100)
    while y * 100 + m <= last_day // 100:
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def customer_payments(laid_out: DataFrame, customer_id: int, first_day: int, last_day: int) -> DataFrame:
    """One customer's payments within an inclusive day range, from a month-partitioned payment table.

    The month bounds are derived from the day bounds so the scan prunes month
    folders; the customer and day predicates are pushed into the Parquet reader.
    """
    return (
        laid_out.where(
            (F.col("month") >= first_day // 100)
            & (F.col("month") <= last_day // 100)
            & (F.col("date_id") >= first_day)
            & (F.col("date_id") <= last_day)
            & (F.col("customer_id") == customer_id)
        )
        .drop("month")
        .orderBy("date_id", "payment_id")
    )


REJECT_SCHEMA_RULE = "rules"


def stage_changes(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split a delivered change file into accepted rows and rejected rows with the rules they break.

    Rules: required columns not null, texts within their limits, and the
    staging key on one row only (every copy of a repeated key is rejected).
    Text is kept exactly as delivered.
    """
    key = list(spec.primary_key)
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    flagged = df.join(repeated, key, "left")
    checks = []
    for c in spec.columns:
        if not c.nullable:
            checks.append(F.when(F.col(c.name).isNull(), F.lit(f"required:{c.name}")))
        if c.max_len is not None:
            checks.append(F.when(F.length(c.name) > c.max_len, F.lit(f"too_long:{c.name}")))
    checks.append(F.when(F.col("_copies").isNotNull(), F.lit("repeated_key")))
    ruled = flagged.withColumn(REJECT_SCHEMA_RULE, F.filter(F.array(*checks), lambda x: x.isNotNull()))
    accepted = ruled.where(F.size(REJECT_SCHEMA_RULE) == 0).select(*spec.column_names)
    rejected = ruled.where(F.size(REJECT_SCHEMA_RULE) > 0).select(
        *spec.column_names, F.array_join(REJECT_SCHEMA_RULE, ",").alias(REJECT_SCHEMA_RULE)
    )
    return accepted, rejected


def stage_file(wh: Warehouse, path: str, spec: TableSpec) -> DataFrame:
    """Read a delivered file with the declared schema, quarantine bad rows, replace staging in one switch.

    Columns the file omits take their declared default; explicit nulls stay
    and are quarantined as breaking the required-value rule.
    """
    delivered = read_delivered(wh.spark, path, spec)
    accepted, rejected = stage_changes(delivered, spec)
    wh.write(rejected, f"quarantine_{spec.name}", spec=None)
    return wh.write(accepted, spec.name)


def settle(wh: Warehouse, payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Derive settlements, number them by (day, merchant, currency) and write them laid out by month."""
    s = derive_settlements(payments, fees)
    numbered = assign_sequential_ids(s, ["date_id", "merchant_id", "currency_id"], "settlement_id", 0)
    return wh.write(numbered, "derived_settlement")


def run_layout_fact_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wh = Warehouse(spark, new_run_dir(spark, "layout_fact_tables"))
    return layout_facts(wh, {s.name: t[s.name] for s in FACTS})


def run_customer_payment_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wh = Warehouse(spark, kept_dir(spark, "layouts", base))
    keep_laid_out(wh, "fact_payment", t.fact_payment)
    customer = busiest_customer(wh.read("fact_payment"))
    first, last = 20250101, 20250331
    # Only the month folders of the day range are opened at all.
    laid_out = wh.read("fact_payment", with_month=True, months=months_between(first, last))
    return customer_payments(laid_out, customer, first, last)


def run_stage_payment_changes(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "stage_payment_changes"))
    return stage_file(wh, f"{base.rstrip('/')}/stg_payment.parquet", STG_PAYMENT)


def run_stage_fee_changes(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "stage_fee_changes"))
    return stage_file(wh, f"{base.rstrip('/')}/stg_fees.parquet", STG_FEES)


def run_derive_settlements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wh = Warehouse(spark, new_run_dir(spark, "derive_settlements"))
    return settle(wh, t.fact_payment, t.fact_fees)


LAYOUT_FACT_TABLES_SQL = """
SELECT 'fact_payment' AS table_name, (date_id // 100)::INT AS month, COUNT(*)::BIGINT AS row_count,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount_total FROM fact_payment GROUP BY 2
UNION ALL SELECT 'fact_fees', (date_id // 100)::INT, COUNT(*), CAST(SUM(fee_amount) AS DECIMAL(38,2)) FROM fact_fees GROUP BY 2
UNION ALL SELECT 'fact_dispute', (opened_date_id // 100)::INT, COUNT(*), CAST(SUM(dispute_amount) AS DECIMAL(38,2))
          FROM fact_dispute GROUP BY 2
UNION ALL SELECT 'fact_transfer', (date_id // 100)::INT, COUNT(*), CAST(SUM(amount) AS DECIMAL(38,2)) FROM fact_transfer GROUP BY 2
UNION ALL SELECT 'fact_wallet_balance_daily', (date_id // 100)::INT, COUNT(*), CAST(SUM(ending_balance) AS DECIMAL(38,2))
          FROM fact_wallet_balance_daily GROUP BY 2
"""

CUSTOMER_PAYMENT_LOOKUP_SQL = """
WITH c AS (SELECT customer_id FROM fact_payment GROUP BY customer_id ORDER BY COUNT(*) DESC, customer_id LIMIT 1)
SELECT p.* FROM fact_payment p JOIN c USING (customer_id)
WHERE p.date_id BETWEEN 20250101 AND 20250331 ORDER BY p.date_id, p.payment_id
"""

STAGE_PAYMENT_CHANGES_SQL = """
SELECT * FROM stg_payment s
WHERE payment_reference IS NOT NULL AND date_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
  AND wallet_id IS NOT NULL AND payment_method_id IS NOT NULL AND currency_id IS NOT NULL AND amount IS NOT NULL
  AND status IS NOT NULL AND is_refund IS NOT NULL AND last_updated IS NOT NULL AND is_deleted IS NOT NULL
  AND length(payment_reference) <= 80 AND length(status) <= 20 AND COALESCE(length(decline_reason), 0) <= 80
  AND (SELECT COUNT(*) FROM stg_payment o WHERE o.payment_reference = s.payment_reference) = 1
"""

STAGE_FEE_CHANGES_SQL = """
SELECT * FROM stg_fees s
WHERE payment_reference IS NOT NULL AND date_id IS NOT NULL AND fee_type IS NOT NULL AND fee_amount IS NOT NULL
  AND last_updated IS NOT NULL AND is_deleted IS NOT NULL
  AND length(payment_reference) <= 80 AND length(fee_type) <= 30
  AND (SELECT COUNT(*) FROM stg_fees o WHERE o.payment_reference = s.payment_reference AND o.fee_type = s.fee_type) = 1
"""
