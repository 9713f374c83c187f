"""Deliveries that add to the warehouse: new fact rows, and the payment-method dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.functions.exprs import month_of
from payledger.operators.merge import restrict
from payledger.plans.incremental import warehouse_over
from payledger.plans.integrity import broken_rules
from payledger.schema import DIM_PAYMENT_METHOD, FACT_DISPUTE, FACT_TRANSFER, FACT_WALLET_BALANCE_DAILY, TableSpec
from payledger.session import new_run_dir
from payledger.sources.store import Warehouse
from payledger.sources.tables import Tables

APPENDED_FACTS = (FACT_TRANSFER, FACT_DISPUTE, FACT_WALLET_BALANCE_DAILY)
PAYMENT_METHODS = [(1, "card"), (2, "wallet"), (3, "bank_transfer"), (4, "ach")]

APPEND_REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("delivered", "appended", "known", "conflicting", "rejected", "months_touched")]
)


def classify_delivery(rows: DataFrame, fact: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct delivered rows with their ``copies``, broken ``rules`` and ``outcome``.

    'known' when the fact holds an equal row, 'conflicting' when it holds the
    key with other values only, 'rejected' when a rule is broken, else
    'appended'.  Only fact and parent rows with delivered keys are compared.
    """
    cols, key = spec.column_names, list(spec.primary_key)
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)
    near = {}
    for fk in spec.foreign_keys:
        wanted = distinct.select(F.col(fk.column).alias(fk.parent_column))
        found = restrict(parents[fk.parent].select(fk.parent_column), wanted, fk.parent_column)
        near[fk.parent] = found if fk.parent not in near else near[fk.parent].unionByName(found)
    checked = broken_rules(distinct, spec, near)
    held = restrict(fact.select(*cols), distinct, key).distinct().checkpoint(eager=True)
    # Grouping treats nulls as equal, so equal rows of both sides meet whatever is null in them.
    matched = (
        checked.withColumn("known", F.lit(False))
        .unionByName(held.withColumn("known", F.lit(True)), allowMissingColumns=True)
        .groupBy(*cols)
        .agg(F.max("copies").alias("copies"), F.max("rules").alias("rules"), F.max("known").alias("known"))
        .where(F.col("copies").isNotNull())
    )
    outcome = (
        F.when(F.col("known"), "known")
        .when(F.col("_held").isNotNull(), "conflicting")
        .when(F.size("rules") > 0, "rejected")
        .otherwise("appended")
    )
    keys_held = held.select(*key).distinct().withColumn("_held", F.lit(True))
    return matched.join(keys_held, key, "left").select(*cols, "copies", "rules", outcome.alias("outcome"))


def append_facts(wh: Warehouse, delivered: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Append the new, valid rows of a delivery to their facts and report per fact what happened.

    New rows are written as files of their own, so months without new rows and
    all existing files stay as they are.  Conflicting and rejected rows are
    kept in ``review_<fact>``.  Delivering the same rows again appends nothing.
    """
    report = []
    for spec in APPENDED_FACTS:
        mine = delivered.where(F.col("table_name") == spec.name).select(*spec.column_names)
        rows = classify_delivery(mine, wh.read(spec.name), spec, parents).checkpoint(eager=True)
        new = F.col("outcome") == "appended"
        counts = rows.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("delivered"),
            *[F.count_if(F.col("outcome") == o).alias(o) for o in ("appended", "known", "conflicting", "rejected")],
            F.countDistinct(F.when(new, month_of(spec.month_from))).alias("months_touched"),
        ).first()
        review = rows.where(F.col("outcome").isin("conflicting", "rejected")).drop("copies")
        if wh.exists(f"review_{spec.name}"):
            review = review.subtract(wh.read(f"review_{spec.name}"))
        if counts["conflicting"] + counts["rejected"]:
            wh.append(review, f"review_{spec.name}")
        if counts["appended"]:
            wh.append(rows.where(new), spec.name)
        report.append((spec.name, *counts))
    return wh.spark.createDataFrame(report, APPEND_REPORT_SCHEMA)


def load_payment_methods(wh: Warehouse, payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Write the payment-method dimension and count payments and staged changes per method.

    Rows with a method that the dimension lacks are kept in
    ``unknown_method_payments`` and ``unknown_method_changes``.
    """
    methods = wh.write(wh.spark.createDataFrame(PAYMENT_METHODS, DIM_PAYMENT_METHOD.schema), "dim_payment_method")
    known = F.coalesce(F.col("payment_method_id").isin([i for i, _ in PAYMENT_METHODS]), F.lit(False))
    wh.write(payments.where(~known), "unknown_method_payments")
    wh.write(staged.where(~known), "unknown_method_changes")
    sides = [
        methods.select("payment_method_id", "payment_method"),
        payments.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("payments")),
        staged.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("staged_changes")),
    ]
    return (
        sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
        .groupBy("payment_method_id")
        .agg(
            F.max("payment_method").alias("payment_method"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
            F.coalesce(F.sum("staged_changes"), F.lit(0)).alias("staged_changes"),
        )
    )


def run_append_facts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wh = warehouse_over(spark, base, "append_facts", tables=[s.name for s in APPENDED_FACTS])
    return append_facts(wh, t.stg_fact_rows, {n: t[n] for n in ("dim_wallet", "dim_currency", "fact_payment")})


def run_load_payment_methods(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return load_payment_methods(Warehouse(spark, new_run_dir(spark, "load_payment_methods")), t.fact_payment, t.stg_payment)
