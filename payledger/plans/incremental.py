"""Incremental loading of payments and fees from staged change feeds.

Each process keeps a bookmark (``etl_watermark``): the newest change time it
has loaded.  A run takes the staged rows strictly newer than the bookmark,
merges payments by business reference (upsert, soft delete), then fees by
(payment, fee type) against the merged payments (upsert, hard delete), and
moves each bookmark to the newest change it saw.

The whole load is restartable: the fresh changes are materialised once (one
staging snapshot per run), each fact is written as a new table version, and
the bookmarks are written last.  A run stopped anywhere before the bookmark
write re-applies the same changes to tables that already hold them, which
changes nothing, so a restart converges on the same tables.

Fee changes whose payment is unknown or soft-deleted cannot be loaded and the
bookmark would otherwise skip them forever; they are returned and kept as
rejects with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators.merge import (
    classify_fee_changes,
    classify_payment_changes,
    fresh,
    largest,
    mark_literal,
    merge_fees,
    merge_payments,
    new_payment_ids,
    newest,
    require_unique,
    resolve_fee_changes,
    restrict,
)
from payledger.functions.exprs import month_of
from payledger.schema import FEES_BOOKMARK, PAYMENT_BOOKMARK, PAYMENT_PAYLOAD
from payledger.session import ensure_checkpoint_dir, new_run_dir
from payledger.sources.store import NO_MONTH, Warehouse
from payledger.sources.tables import Tables, table_path

DEFAULT_MARK = dt.datetime(2026, 1, 1)
# Columns of a rejected fee change: its staged key and values, then the reason.
REJECT_COLUMNS = ["payment_reference", "fee_type", "date_id", "fee_amount", "last_updated", "is_deleted", "reject_reason"]


def fresh_payment_changes(staging: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Staged payment changes strictly newer than the bookmark, unchanged."""
    return fresh(staging, mark)


def payment_merge_outcomes(staging: DataFrame, payments: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """One row per staged payment change with what the merge does with it."""
    return classify_payment_changes(payments, staging, mark).select(
        "payment_reference", "last_updated", "matched", "payment_id", "outcome"
    )


def soft_deleted_payments(staging: DataFrame, payments: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Payments that fresh tombstones soft-delete, with their state before and the staged amount."""
    tombstones = fresh(staging, mark).where(F.col("is_deleted")).select(
        F.col("payment_reference").alias("reference"), F.col("amount").alias("new_amount")
    )
    return payments.join(tombstones, "reference").select(
        "payment_id",
        "reference",
        F.col("status").alias("old_status"),
        F.col("amount").alias("old_amount"),
        "new_amount",
        F.col("is_deleted").alias("was_deleted"),
    )


def late_staged_changes(staging: DataFrame, payments: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Staged rows at or before the bookmark that differ from the warehouse, so are never loaded."""
    late = staging.where(F.col("last_updated") <= mark_literal(mark))
    target = restrict(
        payments.where(F.col("reference").isNotNull()).withColumnRenamed("reference", "payment_reference"),
        late,
        "payment_reference",
    ).select("payment_reference", *[F.col(c).alias(f"_t_{c}") for c in (*PAYMENT_PAYLOAD, "is_deleted")], F.lit(True).alias("_hit"))
    joined = late.join(target, "payment_reference", "left")
    differs = F.lit(False)
    for c in (*PAYMENT_PAYLOAD, "is_deleted"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    kind = F.when(F.col("_hit").isNull(), "never_loaded").when(differs, "stale_difference")
    return (
        joined.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("payment_reference", "last_updated")
        .agg(F.max("kind").alias("kind"))
        .select(
            "payment_reference",
            "last_updated",
            F.expr("timestampdiff(SECOND, last_updated, {})".format(_mark_sql(mark))).cast("bigint").alias("seconds_late"),
            "kind",
        )
    )


def _mark_sql(mark: dt.datetime | None) -> str:
    value = mark or dt.datetime(1900, 1, 1)
    return f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'"


def assign_payment_ids(staging: DataFrame, payments: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Ids for fresh live changes not yet in the fact: largest id plus rank by reference."""
    return new_payment_ids(payments, fresh(staging, mark), largest(payments, "payment_id"))


def incremental_payment_load(payments: DataFrame, staging: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """The payment fact after merging the fresh changes (no write)."""
    changes = fresh(staging, mark)
    require_unique(changes, ["payment_reference"], "stg_payment")
    return merge_payments(payments, changes, largest(payments, "payment_id"))


def rejected_fee_changes(fee_staging: DataFrame, payments: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Fresh fee changes with no live payment: 'orphan' (unknown reference) or 'dead_parent'."""
    _, rejected = resolve_fee_changes(fresh(fee_staging, mark), payments)
    return rejected.select(*REJECT_COLUMNS)


def resolved_fee_outcomes(fees: DataFrame, resolved: DataFrame) -> DataFrame:
    """What the fee merge does with each change that has a live payment."""
    return classify_fee_changes(fees, resolved).select(
        "payment_reference",
        "fee_type",
        "payment_id",
        "target_rows",
        F.when(F.col("target_rows") > 0, F.when(F.col("is_deleted"), "deleted").otherwise("updated"))
        .otherwise(F.when(F.col("is_deleted"), "ignored").otherwise("inserted"))
        .alias("outcome"),
    )


def fee_merge_outcomes(fee_staging: DataFrame, payments: DataFrame, fees: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """One row per staged fee change with what the fee merge does with it."""
    is_fresh = F.col("last_updated") > mark_literal(mark)
    resolved, rejected = resolve_fee_changes(fee_staging.where(is_fresh), payments)
    classified = resolved_fee_outcomes(fees, resolved)
    rejects = rejected.select(
        "payment_reference",
        "fee_type",
        F.lit(None).cast("bigint").alias("payment_id"),
        F.lit(0).cast("bigint").alias("target_rows"),
        F.col("reject_reason").alias("outcome"),
    )
    skipped = fee_staging.where(~is_fresh).select(
        "payment_reference",
        "fee_type",
        F.lit(None).cast("bigint").alias("payment_id"),
        F.lit(0).cast("bigint").alias("target_rows"),
        F.lit("skipped").alias("outcome"),
    )
    return classified.unionByName(rejects).unionByName(skipped)


def incremental_fee_load(fees: DataFrame, payments: DataFrame, fee_staging: DataFrame, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """The fee fact after merging the fresh fee changes that resolve to a live payment (no write)."""
    changes = fresh(fee_staging, mark)
    require_unique(changes, ["payment_reference", "fee_type"], "stg_fees")
    resolved, _ = resolve_fee_changes(changes, payments)
    return merge_fees(fees, resolved, largest(fees, "fee_id"))


BOOKMARK_SCHEMA = T.StructType(
    [T.StructField("process_name", T.StringType()), T.StructField("last_run_at", T.TimestampNTZType())]
)


def advance_bookmarks(
    payment_staging: DataFrame,
    fee_staging: DataFrame,
    marks: dict | None = None,
) -> DataFrame:
    """New bookmark per process: newest fresh change time, else the stored value (never backwards).

    ``marks`` maps process name to its stored bookmark (None for a null
    one).  Without ``marks`` both start at 2026-01-01 00:00:00; a process
    missing from ``marks`` has no stored row, which reads as 1900-01-01, and
    gets its row.
    """
    marks = marks if marks is not None else {PAYMENT_BOOKMARK: DEFAULT_MARK, FEES_BOOKMARK: DEFAULT_MARK}
    spark = payment_staging.sparkSession
    rows = []
    for process, staging in ((PAYMENT_BOOKMARK, payment_staging), (FEES_BOOKMARK, fee_staging)):
        stored = marks.get(process)
        latest = fresh(staging, stored).agg(F.max("last_updated").alias("m")).first()["m"]
        rows.append((process, latest if latest is not None else stored))
    return spark.createDataFrame(rows, BOOKMARK_SCHEMA)


# ----------------------------------------------------------------- the load


def payment_hits(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact's rows with a staged reference, looked up once for every step of a merge."""
    ensure_checkpoint_dir(payments.sparkSession)
    known = payments.where(F.col("reference").isNotNull()).select("reference", "payment_id", "is_deleted", "date_id")
    return restrict(known, changes.select(F.col("payment_reference").alias("reference")), "reference").checkpoint(eager=True)


def fee_hits(fees: DataFrame, resolved: DataFrame) -> DataFrame:
    """The fact's rows with a changed payment and fee type, looked up once for every step of a merge."""
    ensure_checkpoint_dir(fees.sparkSession)
    return restrict(fees.select("payment_id", "fee_type", "date_id"), resolved, ["payment_id", "fee_type"]).checkpoint(eager=True)


def touched_months(hits: DataFrame, changes: DataFrame) -> list[int]:
    """Months a merge can change: those of target rows matching a change, and those the changes carry.

    One value per month reaches the driver, a list bounded by the calendar.
    """
    months = hits.select(month_of("date_id").alias("m")).unionByName(changes.select(month_of("date_id").alias("m")))
    return sorted(NO_MONTH if r["m"] is None else int(r["m"]) for r in months.distinct().collect())


def write_merged_payments(wh: Warehouse, changes: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Merge payment changes into the warehouse's fact, rewriting only the months they touch."""
    payments = wh.read("fact_payment")
    last_id = wh.highest_id("fact_payment")
    hits = payment_hits(payments, changes) if hits is None else hits
    if wh.current("fact_payment").get("parts") is None:
        return wh.write(merge_payments(payments, changes, last_id, hits), "fact_payment", last_id=last_id)
    months = touched_months(hits, changes)
    target = wh.read("fact_payment", months=months)
    return wh.write(merge_payments(target, changes, last_id, hits), "fact_payment", months=months, last_id=last_id)


def write_merged_fees(wh: Warehouse, resolved: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Merge resolved fee changes into the warehouse's fee fact, rewriting only the months they touch.

    New ids follow the highest one ever given, so the id of a deleted fee never comes back.
    """
    fees = wh.read("fact_fees")
    last_id = wh.highest_id("fact_fees")
    hits = fee_hits(fees, resolved) if hits is None else hits
    if wh.current("fact_fees").get("parts") is None:
        return wh.write(merge_fees(fees, resolved, last_id, hits), "fact_fees", last_id=last_id)
    months = touched_months(hits, resolved)
    target = wh.read("fact_fees", months=months)
    return wh.write(merge_fees(target, resolved, last_id, hits), "fact_fees", months=months, last_id=last_id)


def init_bookmarks(wh: Warehouse, default: dt.datetime | None = DEFAULT_MARK) -> None:
    """Create the bookmark table with one row per process when it does not exist yet."""
    if not wh.exists("etl_watermark"):
        wh.write(
            wh.spark.createDataFrame([(PAYMENT_BOOKMARK, default), (FEES_BOOKMARK, default)], BOOKMARK_SCHEMA),
            "etl_watermark",
        )


def read_bookmarks(wh: Warehouse) -> dict:
    """Stored bookmarks; a missing process is absent from the dict, a null one maps to None."""
    return {r["process_name"]: r["last_run_at"] for r in wh.read("etl_watermark").collect()}


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("process_name", T.StringType()),
        T.StructField("previous_mark", T.TimestampNTZType()),
        T.StructField("new_mark", T.TimestampNTZType()),
        T.StructField("changes", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("ignored", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def payment_change_counts(hits: DataFrame, changes: DataFrame) -> dict:
    c = classify_payment_changes(hits, changes, None)
    r = c.agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome").isin("updated", "restored")).alias("updated"),
        F.count_if((F.col("outcome") == "soft_deleted") & ~F.col("was_deleted")).alias("deleted"),
        F.count_if(F.col("outcome") == "ignored").alias("ignored"),
        F.max("last_updated").alias("newest"),
    ).first()
    return r.asDict()


def fee_change_counts(hits: DataFrame, resolved: DataFrame, rejected: DataFrame, changes: DataFrame) -> dict:
    c = classify_fee_changes(hits, resolved)
    live = ~F.col("is_deleted")
    r = c.agg(
        F.count_if(live & (F.col("target_rows") == 0)).alias("inserted"),
        F.coalesce(F.sum(F.when(live, F.col("target_rows"))), F.lit(0)).alias("updated"),
        F.coalesce(F.sum(F.when(~live, F.col("target_rows"))), F.lit(0)).alias("deleted"),
        F.count_if(~live & (F.col("target_rows") == 0)).alias("ignored"),
    ).first().asDict()
    totals = changes.agg(F.count(F.lit(1)).alias("changes"), F.max("last_updated").alias("newest")).first()
    r.update(changes=totals["changes"], newest=totals["newest"], rejected=rejected.count())
    return r


def keep_rejects(wh: Warehouse, rejected: DataFrame) -> None:
    """Append rejects to the kept reject table; adding the same rejects twice changes nothing."""
    rejected = rejected.select(*REJECT_COLUMNS).distinct()
    if wh.exists("rejected_fee_changes"):
        kept = restrict(wh.read("rejected_fee_changes"), rejected, ["payment_reference", "fee_type"])
        rejected = rejected.subtract(kept.select(*REJECT_COLUMNS)).checkpoint(eager=True)
        if rejected.isEmpty():
            return
    wh.append(rejected, "rejected_fee_changes")


def drop_overtaken_rejects(wh: Warehouse, changes: DataFrame) -> None:
    """Forget kept rejects older than a change of the same fee that is being loaded, or a retry would undo it."""
    if not wh.exists("rejected_fee_changes"):
        return
    keys = ["payment_reference", "fee_type"]
    kept = wh.read("rejected_fee_changes")
    newer = changes.groupBy(*keys).agg(F.max("last_updated").alias("_newer"))
    left = kept.join(newer, keys, "left").withColumn("_overtaken", F.coalesce(F.col("_newer") > F.col("last_updated"), F.lit(False)))
    left = left.select(*REJECT_COLUMNS, "_overtaken").checkpoint(eager=True)
    if not left.where("_overtaken").isEmpty():
        wh.write(left.where("not _overtaken").drop("_overtaken"), "rejected_fee_changes")


def retry_rejects(wh: Warehouse) -> DataFrame:
    """Resolve the kept fee rejects against the current payments, load those that now can be, keep the rest.

    Returns one row per kept reject key (its newest change) with what happened
    to it.  Fees are written before the reject table, so a retry stopped in
    between applies the same changes again, which changes nothing.
    """
    ensure_checkpoint_dir(wh.spark)
    kept = newest(wh.read("rejected_fee_changes").drop("reject_reason"), ["payment_reference", "fee_type"])
    resolved, rejected = resolve_fee_changes(kept.distinct().checkpoint(eager=True), wh.read("fact_payment"))
    resolved, rejected = resolved.checkpoint(eager=True), rejected.checkpoint(eager=True)
    outcomes = resolved_fee_outcomes(wh.read("fact_fees"), resolved).drop("target_rows").unionByName(
        rejected.select("payment_reference", "fee_type", F.lit(None).cast("bigint").alias("payment_id"), F.col("reject_reason").alias("outcome"))
    ).checkpoint(eager=True)
    if not resolved.isEmpty():
        write_merged_fees(wh, resolved)
        wh.write(rejected.select(*REJECT_COLUMNS), "rejected_fee_changes")
    return outcomes


def incremental_load(
    wh: Warehouse, payment_staging: DataFrame, fee_staging: DataFrame, first_mark: dt.datetime | None = DEFAULT_MARK
) -> DataFrame:
    """Run the whole load against warehouse ``wh`` and report what happened per process.

    Order: check staged keys are unique; snapshot the fresh changes; merge and
    write payments; resolve fees against the written payments, merge and
    write fees and keep the rejects; only then write both bookmarks.  With no
    fresh changes nothing is written.  ``first_mark`` is the bookmark a
    warehouse without a bookmark table starts from (None loads everything
    staged); later runs use the stored bookmarks.
    """
    spark = wh.spark
    ensure_checkpoint_dir(spark)
    require_unique(payment_staging, ["payment_reference"], "stg_payment")
    require_unique(fee_staging, ["payment_reference", "fee_type"], "stg_fees")
    init_bookmarks(wh, first_mark)
    marks = read_bookmarks(wh)
    wp, wf = marks.get(PAYMENT_BOOKMARK), marks.get(FEES_BOOKMARK)

    # One snapshot of the feeds for the whole run, cut from their lineage.
    p_changes = fresh(payment_staging, wp).checkpoint(eager=True)
    f_changes = fresh(fee_staging, wf).checkpoint(eager=True)

    payments = wh.read("fact_payment")
    p_hits = payment_hits(payments, p_changes)
    p_stats = payment_change_counts(p_hits, p_changes)
    if p_stats["changes"]:
        payments = write_merged_payments(wh, p_changes, p_hits)

    resolved, rejected = resolve_fee_changes(f_changes, payments)
    resolved = resolved.checkpoint(eager=True)
    rejected = rejected.checkpoint(eager=True)
    f_hits = fee_hits(wh.read("fact_fees"), resolved)
    f_stats = fee_change_counts(f_hits, resolved, rejected, f_changes)
    if f_stats["changes"]:
        write_merged_fees(wh, resolved, f_hits)
        drop_overtaken_rejects(wh, f_changes)
        if f_stats["rejected"]:
            keep_rejects(wh, rejected)

    new_wp = p_stats["newest"] if p_stats["newest"] is not None else wp
    new_wf = f_stats["newest"] if f_stats["newest"] is not None else wf
    if (new_wp, new_wf) != (wp, wf):
        wh.write(
            spark.createDataFrame([(PAYMENT_BOOKMARK, new_wp), (FEES_BOOKMARK, new_wf)], BOOKMARK_SCHEMA),
            "etl_watermark",
        )
    rows = [
        (PAYMENT_BOOKMARK, wp, new_wp, p_stats["changes"], p_stats["inserted"], p_stats["updated"],
         p_stats["deleted"], p_stats["ignored"], 0),
        (FEES_BOOKMARK, wf, new_wf, f_stats["changes"], f_stats["inserted"], f_stats["updated"],
         f_stats["deleted"], f_stats["ignored"], f_stats["rejected"]),
    ]
    return spark.createDataFrame([tuple(int(v) if isinstance(v, int) else v for v in r) for r in rows], REPORT_SCHEMA)


def warehouse_over(spark: SparkSession, base: str, label: str, tables=("fact_payment", "fact_fees")) -> Warehouse:
    """A fresh warehouse below the shared folder whose starting facts are the tables in ``base``.

    The starting facts are registered in place as version 0 (never copied or
    written); every later version is written below the new warehouse root.
    """
    wh = Warehouse(spark, new_run_dir(spark, label))
    for name in tables:
        wh.adopt(name, table_path(base, name))
    return wh


def run_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wh = warehouse_over(spark, base, "incremental_load")
    return incremental_load(wh, t.stg_payment, t.stg_fees)


def run_incremental_payment_load(spark: SparkSession, base: str) -> DataFrame:
    """Merge fresh payment changes, write the fact as a new version, then advance the payment bookmark."""
    t = Tables(spark, base)
    wh = warehouse_over(spark, base, "incremental_payment_load", tables=("fact_payment",))
    ensure_checkpoint_dir(spark)
    require_unique(t.stg_payment, ["payment_reference"], "stg_payment")
    changes = fresh(t.stg_payment, DEFAULT_MARK).checkpoint(eager=True)
    merged = write_merged_payments(wh, changes)
    latest = changes.agg(F.max("last_updated")).first()[0] or DEFAULT_MARK
    wh.write(spark.createDataFrame([(PAYMENT_BOOKMARK, latest)], BOOKMARK_SCHEMA), "etl_watermark")
    return merged


def run_incremental_fee_load(spark: SparkSession, base: str) -> DataFrame:
    """Merge fresh fee changes against the payments as given, write the fact, then the fee bookmark."""
    t = Tables(spark, base)
    wh = warehouse_over(spark, base, "incremental_fee_load", tables=("fact_fees",))
    ensure_checkpoint_dir(spark)
    require_unique(t.stg_fees, ["payment_reference", "fee_type"], "stg_fees")
    changes = fresh(t.stg_fees, DEFAULT_MARK).checkpoint(eager=True)
    resolved, rejected = resolve_fee_changes(changes, t.fact_payment)
    merged = write_merged_fees(wh, resolved.checkpoint(eager=True))
    drop_overtaken_rejects(wh, changes)
    keep_rejects(wh, rejected)
    latest = changes.agg(F.max("last_updated")).first()[0] or DEFAULT_MARK
    wh.write(spark.createDataFrame([(FEES_BOOKMARK, latest)], BOOKMARK_SCHEMA), "etl_watermark")
    return merged


def _merged_payments(t: Tables, label: str) -> DataFrame:
    """The payment fact after the payment load, written once so later steps read it instead of recomputing it."""
    wh = warehouse_over(t.spark, t.base, label, tables=("fact_payment",))
    ensure_checkpoint_dir(t.spark)
    require_unique(t.stg_payment, ["payment_reference"], "stg_payment")
    changes = fresh(t.stg_payment, DEFAULT_MARK).checkpoint(eager=True)
    return write_merged_payments(wh, changes)


def run_fresh_payment_changes(spark: SparkSession, base: str) -> DataFrame:
    return fresh_payment_changes(Tables(spark, base).stg_payment)


def run_payment_merge_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return payment_merge_outcomes(t.stg_payment, t.fact_payment)


def run_soft_deleted_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return soft_deleted_payments(t.stg_payment, t.fact_payment)


def run_late_staged_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return late_staged_changes(t.stg_payment, t.fact_payment)


def run_assign_payment_ids(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return assign_payment_ids(t.stg_payment, t.fact_payment)


def run_fee_merge_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fee_merge_outcomes(t.stg_fees, _merged_payments(t, "fee_merge_outcomes"), t.fact_fees)


def run_rejected_fee_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rejects of the fee load against the merged payments, kept in a reject table for a later retry."""
    t = Tables(spark, base)
    rejected = rejected_fee_changes(t.stg_fees, _merged_payments(t, "rejected_fee_changes"))
    wh = Warehouse(spark, new_run_dir(spark, "rejected_fee_changes"))
    keep_rejects(wh, rejected)
    return wh.read("rejected_fee_changes")


def run_fee_rejects_retry(spark: SparkSession, base: str) -> DataFrame:
    """Load fees before the staged payments arrive, then the payments, then retry the fees rejected at first."""
    t = Tables(spark, base)
    wh = warehouse_over(spark, base, "fee_rejects_retry")
    ensure_checkpoint_dir(spark)
    changes = fresh(t.stg_fees, DEFAULT_MARK).checkpoint(eager=True)
    resolved, rejected = resolve_fee_changes(changes, wh.read("fact_payment"))
    write_merged_fees(wh, resolved.checkpoint(eager=True))
    keep_rejects(wh, rejected)
    require_unique(t.stg_payment, ["payment_reference"], "stg_payment")
    write_merged_payments(wh, fresh(t.stg_payment, DEFAULT_MARK).checkpoint(eager=True))
    return retry_rejects(wh)


def run_advance_bookmarks(spark: SparkSession, base: str) -> DataFrame:
    """New bookmarks from the staged feeds, written as the warehouse's bookmark table.

    This run writes no fact, so nothing has to precede the bookmark write; in
    the whole load the same write comes last.
    """
    t = Tables(spark, base)
    wh = Warehouse(spark, new_run_dir(spark, "advance_bookmarks"))
    return wh.write(advance_bookmarks(t.stg_payment, t.stg_fees), "etl_watermark")


# Reference SQL (DuckDB) for the loads at the default bookmark 2026-01-01 00:00:00.

_W = "TIMESTAMP '2026-01-01 00:00:00'"
_PAYLOAD = ", ".join(PAYMENT_PAYLOAD)
_MERGED_PAYMENTS = f"""
WITH s AS (SELECT * FROM stg_payment WHERE last_updated > {_W}),
u AS (
  SELECT p.payment_id,
         {", ".join(f"CASE WHEN s.payment_reference IS NULL THEN p.{c} ELSE s.{c} END AS {c}" for c in PAYMENT_PAYLOAD if c != "status")},
         CASE WHEN s.payment_reference IS NULL THEN p.status WHEN s.is_deleted THEN 'reversed' ELSE s.status END AS status,
         p.reference,
         CASE WHEN s.payment_reference IS NULL THEN p.is_deleted ELSE s.is_deleted END AS is_deleted
  FROM fact_payment p LEFT JOIN s ON s.payment_reference = p.reference),
i AS (
  SELECT (SELECT COALESCE(MAX(payment_id), 0) FROM fact_payment) + row_number() OVER (ORDER BY s.payment_reference) AS payment_id,
         {", ".join(f"s.{c}" for c in PAYMENT_PAYLOAD if c != "status")}, s.status, s.payment_reference AS reference,
         false AS is_deleted
  FROM s WHERE NOT s.is_deleted AND NOT EXISTS (SELECT 1 FROM fact_payment p WHERE p.reference = s.payment_reference))
SELECT payment_id, {_PAYLOAD}, reference, is_deleted FROM u
UNION ALL
SELECT payment_id, {_PAYLOAD}, reference, is_deleted FROM i
"""

FRESH_PAYMENT_CHANGES_SQL = f"SELECT * FROM stg_payment WHERE last_updated > {_W}"

PAYMENT_MERGE_OUTCOMES_SQL = f"""
SELECT s.payment_reference, s.last_updated, p.payment_id IS NOT NULL AS matched, p.payment_id,
       CASE WHEN s.last_updated <= {_W} THEN 'skipped'
            WHEN p.payment_id IS NOT NULL AND NOT s.is_deleted AND p.is_deleted THEN 'restored'
            WHEN p.payment_id IS NOT NULL AND NOT s.is_deleted THEN 'updated'
            WHEN p.payment_id IS NOT NULL THEN 'soft_deleted'
            WHEN NOT s.is_deleted THEN 'inserted' ELSE 'ignored' END AS outcome
FROM stg_payment s LEFT JOIN fact_payment p ON p.reference = s.payment_reference
"""

SOFT_DELETED_PAYMENTS_SQL = f"""
SELECT p.payment_id, p.reference, p.status AS old_status, p.amount AS old_amount, s.amount AS new_amount,
       p.is_deleted AS was_deleted
FROM fact_payment p JOIN stg_payment s ON s.payment_reference = p.reference
WHERE s.is_deleted AND s.last_updated > {_W}
"""

LATE_STAGED_CHANGES_SQL = f"""
SELECT s.payment_reference, s.last_updated, date_diff('second', s.last_updated, {_W})::BIGINT AS seconds_late,
       CASE WHEN p.payment_id IS NULL THEN 'never_loaded' ELSE 'stale_difference' END AS kind
FROM stg_payment s LEFT JOIN fact_payment p ON p.reference = s.payment_reference
WHERE s.last_updated <= {_W}
  AND (p.payment_id IS NULL OR {" OR ".join(f"p.{c} IS DISTINCT FROM s.{c}" for c in (*PAYMENT_PAYLOAD, "is_deleted"))})
"""

ASSIGN_PAYMENT_IDS_SQL = f"""
SELECT payment_reference,
       (SELECT COALESCE(MAX(payment_id), 0) FROM fact_payment) + row_number() OVER (ORDER BY payment_reference) AS payment_id
FROM stg_payment s
WHERE last_updated > {_W} AND NOT is_deleted
  AND NOT EXISTS (SELECT 1 FROM fact_payment p WHERE p.reference = s.payment_reference)
"""

INCREMENTAL_PAYMENT_LOAD_SQL = _MERGED_PAYMENTS


def _fee_load_sql(payments: str) -> str:
    return f"""
WITH pay AS ({payments}),
s AS (SELECT * FROM stg_fees WHERE last_updated > {_W}),
r AS (SELECT p.payment_id, s.fee_type, s.date_id, s.fee_amount, s.is_deleted
      FROM s JOIN pay p ON p.reference = s.payment_reference AND NOT p.is_deleted),
u AS (
  SELECT f.fee_id, f.payment_id,
         CASE WHEN r.payment_id IS NULL THEN f.date_id ELSE r.date_id END AS date_id, f.fee_type,
         CASE WHEN r.payment_id IS NULL THEN f.fee_amount ELSE r.fee_amount END AS fee_amount
  FROM fact_fees f LEFT JOIN r ON r.payment_id = f.payment_id AND r.fee_type = f.fee_type
  WHERE r.payment_id IS NULL OR NOT r.is_deleted),
i AS (
  SELECT (SELECT COALESCE(MAX(fee_id), 0) FROM fact_fees) + row_number() OVER (ORDER BY r.payment_id, r.fee_type) AS fee_id,
         r.payment_id, r.date_id, r.fee_type, r.fee_amount
  FROM r WHERE NOT r.is_deleted
    AND NOT EXISTS (SELECT 1 FROM fact_fees f WHERE f.payment_id = r.payment_id AND f.fee_type = r.fee_type))
SELECT * FROM u UNION ALL SELECT * FROM i
"""


INCREMENTAL_FEE_LOAD_SQL = _fee_load_sql("SELECT * FROM fact_payment")

FEE_LOAD_AFTER_PAYMENT_LOAD_SQL = _fee_load_sql(_MERGED_PAYMENTS)

REJECTED_FEE_CHANGES_SQL = f"""
WITH mp AS ({_MERGED_PAYMENTS}),
s AS (SELECT * FROM stg_fees WHERE last_updated > {_W})
SELECT s.payment_reference, s.fee_type, s.date_id, s.fee_amount, s.last_updated, s.is_deleted,
       CASE WHEN NOT EXISTS (SELECT 1 FROM mp WHERE mp.reference = s.payment_reference) THEN 'orphan'
            ELSE 'dead_parent' END AS reject_reason
FROM s WHERE NOT EXISTS (SELECT 1 FROM mp WHERE mp.reference = s.payment_reference AND NOT mp.is_deleted)
"""

FEE_MERGE_OUTCOMES_SQL = f"""
WITH mp AS ({_MERGED_PAYMENTS}),
lp AS (SELECT reference, payment_id FROM mp WHERE NOT is_deleted),
c AS (
  SELECT s.payment_reference, s.fee_type, s.last_updated, s.is_deleted, lp.payment_id,
         EXISTS (SELECT 1 FROM mp WHERE mp.reference = s.payment_reference) AS known
  FROM stg_fees s LEFT JOIN lp ON lp.reference = s.payment_reference),
t AS (SELECT payment_id, fee_type, COUNT(*) AS n FROM fact_fees GROUP BY 1, 2)
SELECT c.payment_reference, c.fee_type,
       CASE WHEN c.last_updated > {_W} THEN c.payment_id END AS payment_id,
       (CASE WHEN c.last_updated > {_W} AND c.payment_id IS NOT NULL THEN COALESCE(t.n, 0) ELSE 0 END)::BIGINT AS target_rows,
       CASE WHEN c.last_updated <= {_W} THEN 'skipped'
            WHEN NOT c.known THEN 'orphan'
            WHEN c.payment_id IS NULL THEN 'dead_parent'
            WHEN COALESCE(t.n, 0) > 0 THEN CASE WHEN c.is_deleted THEN 'deleted' ELSE 'updated' END
            ELSE CASE WHEN c.is_deleted THEN 'ignored' ELSE 'inserted' END END AS outcome
FROM c LEFT JOIN t ON t.payment_id = c.payment_id AND t.fee_type = c.fee_type
"""

ADVANCE_BOOKMARKS_SQL = f"""
SELECT 'payment_etl' AS process_name,
       COALESCE((SELECT MAX(last_updated) FROM stg_payment WHERE last_updated > {_W}), {_W}) AS last_run_at
UNION ALL
SELECT 'fees_etl', COALESCE((SELECT MAX(last_updated) FROM stg_fees WHERE last_updated > {_W}), {_W})
"""

INCREMENTAL_LOAD_SQL = f"""
WITH s AS (SELECT * FROM stg_payment WHERE last_updated > {_W}),
sp AS (SELECT s.*, p.payment_id, p.is_deleted AS was_deleted FROM s LEFT JOIN fact_payment p ON p.reference = s.payment_reference),
mp AS ({_MERGED_PAYMENTS}),
f AS (SELECT * FROM stg_fees WHERE last_updated > {_W}),
r AS (SELECT p.payment_id, f.fee_type, f.is_deleted FROM f JOIN mp p ON p.reference = f.payment_reference AND NOT p.is_deleted),
t AS (SELECT payment_id, fee_type, COUNT(*) AS n FROM fact_fees GROUP BY 1, 2),
rt AS (SELECT r.is_deleted, COALESCE(t.n, 0) AS n FROM r LEFT JOIN t USING (payment_id, fee_type))
SELECT 'payment_etl' AS process_name, {_W} AS previous_mark,
       COALESCE((SELECT MAX(last_updated) FROM s), {_W}) AS new_mark,
       (SELECT COUNT(*) FROM s)::BIGINT AS changes,
       (SELECT COUNT(*) FROM sp WHERE payment_id IS NULL AND NOT is_deleted)::BIGINT AS inserted,
       (SELECT COUNT(*) FROM sp WHERE payment_id IS NOT NULL AND NOT is_deleted)::BIGINT AS updated,
       (SELECT COUNT(*) FROM sp WHERE payment_id IS NOT NULL AND is_deleted AND NOT was_deleted)::BIGINT AS deleted,
       (SELECT COUNT(*) FROM sp WHERE payment_id IS NULL AND is_deleted)::BIGINT AS ignored,
       0::BIGINT AS rejected
UNION ALL
SELECT 'fees_etl', {_W}, COALESCE((SELECT MAX(last_updated) FROM f), {_W}),
       (SELECT COUNT(*) FROM f)::BIGINT,
       (SELECT COUNT(*) FROM rt WHERE n = 0 AND NOT is_deleted)::BIGINT,
       (SELECT COALESCE(SUM(n), 0) FROM rt WHERE NOT is_deleted)::BIGINT,
       (SELECT COALESCE(SUM(n), 0) FROM rt WHERE is_deleted)::BIGINT,
       (SELECT COUNT(*) FROM rt WHERE n = 0 AND is_deleted)::BIGINT,
       (SELECT COUNT(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM mp WHERE mp.reference = f.payment_reference AND NOT mp.is_deleted))::BIGINT
"""

FEE_REJECTS_RETRY_SQL = f"""
WITH now AS ({INCREMENTAL_PAYMENT_LOAD_SQL}),
kept AS (SELECT * FROM stg_fees s WHERE last_updated > {_W} AND NOT EXISTS
         (SELECT 1 FROM fact_payment p WHERE p.reference = s.payment_reference AND NOT p.is_deleted)),
found AS (SELECT k.*, (SELECT max(n.payment_id) FROM now n WHERE n.reference = k.payment_reference AND NOT n.is_deleted) AS payment_id,
                 EXISTS (SELECT 1 FROM now n WHERE n.reference = k.payment_reference) AS seen FROM kept k)
SELECT payment_reference, fee_type, payment_id,
       CASE WHEN NOT seen THEN 'orphan' WHEN payment_id IS NULL THEN 'dead_parent'
            WHEN EXISTS (SELECT 1 FROM fact_fees f WHERE f.payment_id = found.payment_id AND f.fee_type = found.fee_type)
            THEN CASE WHEN is_deleted THEN 'deleted' ELSE 'updated' END
            ELSE CASE WHEN is_deleted THEN 'ignored' ELSE 'inserted' END END AS outcome
FROM found
"""
