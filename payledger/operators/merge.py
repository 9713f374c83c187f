"""Keyed merges for Parquet facts, which have no MERGE, UPDATE or DELETE.

A merge is expressed as joins: the target is left-joined to the changes on the
business key (updates and deletes are ``when`` expressions over a match
marker), and inserts are the changes that match nothing.  Two rules keep the
plan cheap when the change batch is small relative to the fact:

* The target is left-joined to the *changes*, so the changes are the build
  side; AQE broadcasts them when their measured size allows and falls back to
  a sort-merge join otherwise.
* Questions about which changes matched are answered against the target
  *restricted* to the changed keys (a semi join whose build side is again the
  small change set), so anti joins never shuffle the whole fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators.ids import assign_sequential_ids
from payledger.schema import FACT_FEES, FACT_PAYMENT, PAYMENT_PAYLOAD

EPOCH = dt.datetime(1900, 1, 1)


class DuplicateKeyError(ValueError):
    """Raised when a change feed carries one key more than once."""


def mark_literal(mark: dt.datetime | None) -> Column:
    """A bookmark as a zone-less timestamp literal; a missing bookmark means 1900-01-01."""
    value = EPOCH if mark is None else mark
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())


def fresh(staging: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Staged rows changed strictly after the bookmark (the filter reaches the Parquet scan)."""
    return staging.where(F.col("last_updated") > mark_literal(mark))


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The latest change of each key; two at the same latest time both stay."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("last_updated")))
    return changes.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key occurs twice; looks at one offending key at most."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {tuple(dup[0][k] for k in keys)} is staged {dup[0]['n']} times")


def restrict(big: DataFrame, small: DataFrame, on) -> DataFrame:
    """Rows of ``big`` whose key appears in ``small`` (semi join; ``small`` is the build side)."""
    keys = [on] if isinstance(on, str) else list(on)
    return big.join(small.select(*keys).distinct(), keys, "left_semi")


def largest(df: DataFrame, column: str) -> int:
    """The largest value of an id column, 0 for an empty table (one value reaches the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------- payments


def classify_payment_changes(target: DataFrame, changes: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """What the payment merge does with each staged row.

    Outcome is 'skipped' at or before the bookmark; otherwise 'restored',
    'updated' or 'soft_deleted' when a fact row has the reference, 'inserted'
    or 'ignored' when none has.  ``was_deleted`` is the matched row's flag.
    """
    hit = restrict(
        target.where(F.col("reference").isNotNull()).select("reference", "payment_id", "is_deleted"),
        changes.select(F.col("payment_reference").alias("reference")),
        "reference",
    ).select(
        F.col("reference").alias("payment_reference"),
        "payment_id",
        F.col("is_deleted").alias("was_deleted"),
        F.lit(True).alias("matched"),
    )
    c = changes.join(hit, "payment_reference", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    live = ~F.col("is_deleted")
    outcome = (
        F.when(F.col("last_updated") <= mark_literal(mark), "skipped")
        .when(F.col("matched") & live & F.col("was_deleted"), "restored")
        .when(F.col("matched") & live, "updated")
        .when(F.col("matched"), "soft_deleted")
        .when(live, "inserted")
        .otherwise("ignored")
    )
    return c.withColumn("outcome", outcome)


def overwrite_payments(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Payments with the values of the change of their reference, if there is one.

    Live changes overwrite the ten payload columns (a null reason replaces a
    stored one) and clear ``is_deleted``; tombstones overwrite the payload too,
    then force status 'reversed' and set ``is_deleted``.  A null target reference
    never matches.  Untouched rows keep every value.
    """
    ch = changes.select(
        F.col("payment_reference").alias("reference"),
        *[F.col(c).alias(f"_new_{c}") for c in PAYMENT_PAYLOAD],
        F.col("is_deleted").alias("_new_deleted"),
        F.lit(True).alias("_hit"),
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = target.join(ch, "reference", "left")
    cols = []
    for c in FACT_PAYMENT.column_names:
        if c == "status":
            cols.append(
                F.when(hit & F.col("_new_deleted"), F.lit("reversed")).when(hit, F.col("_new_status")).otherwise(F.col("status")).alias(c)
            )
        elif c == "is_deleted":
            cols.append(F.when(hit, F.col("_new_deleted")).otherwise(F.col("is_deleted")).alias(c))
        elif c in PAYMENT_PAYLOAD:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return updated.select(*cols)


def new_payments(changes: DataFrame) -> DataFrame:
    """Fact rows for changes that already have a ``payment_id``."""
    return changes.select(
        "payment_id", *PAYMENT_PAYLOAD, F.col("payment_reference").alias("reference"), F.lit(False).alias("is_deleted")
    ).select(*FACT_PAYMENT.column_names)


def merge_payments(target: DataFrame, changes: DataFrame, last_id: int, hits: DataFrame | None = None) -> DataFrame:
    """Upsert fresh payment changes into the fact by business reference.

    Matched changes overwrite their payment (``overwrite_payments``).  Unmatched
    live changes are inserted with ids ``last_id + rank by reference``; unmatched
    tombstones are ignored.  ``hits`` are the target's rows with a changed
    reference, if already looked up.
    """
    references = (target if hits is None else hits).select(F.col("reference").alias("payment_reference"))
    matched = restrict(references, changes, "payment_reference")
    new_rows = changes.where(~F.col("is_deleted")).join(matched, "payment_reference", "left_anti")
    inserted = assign_sequential_ids(new_rows, ["payment_reference"], "payment_id", last_id)
    return overwrite_payments(target, changes).unionByName(new_payments(inserted))


def new_payment_ids(target: DataFrame, changes: DataFrame, last_id: int) -> DataFrame:
    """Ids the merge gives to fresh live changes whose reference is not in the fact."""
    refs = restrict(
        target.where(F.col("reference").isNotNull()).select(F.col("reference").alias("payment_reference")),
        changes,
        "payment_reference",
    )
    new_rows = changes.where(~F.col("is_deleted")).select("payment_reference").join(refs, "payment_reference", "left_anti")
    return assign_sequential_ids(new_rows, ["payment_reference"], "payment_id", last_id)


# -------------------------------------------------------------------- fees


def resolve_fee_changes(changes: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Swap each fee change's payment reference for the id of a live payment.

    Returns ``(resolved, rejected)``.  A change whose reference belongs to no
    payment is rejected as 'orphan'; one whose payments are all soft-deleted
    as 'dead_parent'.  Rejects keep their staged columns.
    """
    refs = restrict(
        payments.where(F.col("reference").isNotNull()).select(
            F.col("reference").alias("payment_reference"), "payment_id", "is_deleted"
        ),
        changes,
        "payment_reference",
    )
    live = refs.where(~F.col("is_deleted")).select("payment_reference", "payment_id")
    resolved = changes.join(live, "payment_reference")
    parents = refs.groupBy("payment_reference").agg(F.count_if(~F.col("is_deleted")).alias("_live"))
    rejected = (
        changes.join(parents, "payment_reference", "left")
        .where(F.coalesce(F.col("_live"), F.lit(0)) == 0)
        .withColumn("reject_reason", F.when(F.col("_live").isNull(), "orphan").otherwise("dead_parent"))
        .drop("_live")
    )
    return resolved, rejected


def classify_fee_changes(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per resolved fee change: how many target rows share its (payment_id, fee_type)."""
    counts = (
        restrict(target.select("payment_id", "fee_type"), resolved, ["payment_id", "fee_type"])
        .groupBy("payment_id", "fee_type")
        .agg(F.count(F.lit(1)).alias("target_rows"))
    )
    return resolved.join(counts, ["payment_id", "fee_type"], "left").withColumn(
        "target_rows", F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    )


def overwrite_fees(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fees with day and amount of the change of their payment and fee type; tombstones remove every match."""
    rc = resolved.select(
        "payment_id",
        "fee_type",
        F.col("date_id").alias("_new_date_id"),
        F.col("fee_amount").alias("_new_fee_amount"),
        F.col("is_deleted").alias("_new_deleted"),
        F.lit(True).alias("_hit"),
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (
        target.join(rc, ["payment_id", "fee_type"], "left")
        .where(~(hit & F.col("_new_deleted")))
        .select(
            "fee_id",
            "payment_id",
            F.when(hit, F.col("_new_date_id")).otherwise(F.col("date_id")).alias("date_id"),
            "fee_type",
            F.when(hit, F.col("_new_fee_amount")).otherwise(F.col("fee_amount")).alias("fee_amount"),
        )
    )


def merge_fees(target: DataFrame, resolved: DataFrame, last_id: int, hits: DataFrame | None = None) -> DataFrame:
    """Upsert resolved fee changes on (payment_id, fee_type); tombstones remove every match.

    Matched live changes set ``date_id`` and ``fee_amount`` on every matching
    row (the key is not unique in the fact); unmatched live changes are
    inserted with ids ``last_id + rank by (payment_id, fee_type)``; unmatched
    tombstones are ignored.  ``hits`` are the target's rows with a changed key,
    if already looked up.
    """
    keys = ["payment_id", "fee_type"]
    matched = restrict((target if hits is None else hits).select(*keys), resolved, keys)
    new_rows = resolved.where(~F.col("is_deleted")).join(matched, keys, "left_anti")
    inserted = assign_sequential_ids(new_rows.select(*keys, "date_id", "fee_amount"), keys, "fee_id", last_id)
    return overwrite_fees(target, resolved).unionByName(inserted.select(*FACT_FEES.column_names))
