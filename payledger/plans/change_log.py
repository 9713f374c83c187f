"""Load many deliveries of payment and fee changes, in order, in one merge.

Deliveries may bring changes late, after newer ones, and fees before their payment.  So the
warehouse keeps two things besides the facts:

* the time of the newest change of every payment and fee delivered so far, by which older
  changes are told apart, and
* fee changes that still wait for a live payment, tried again with each delivery.

What a delivery does to a payment or fee depends only on the changes of that payment, so all
waiting deliveries are worked out together: windows over a key's changes give its state after each
delivery, and each fact is merged once, however many deliveries there are.

The outcome (final values and new ids of every changed key) is written before any fact.  A load that stops
later is finished from that record, so it ends in the same tables.  ``loaded_deliveries`` is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators.ids import assign_sequential_ids
from payledger.operators.merge import largest, new_payments, overwrite_fees, overwrite_payments, restrict
from payledger.plans.incremental import fee_hits, payment_hits, touched_months, warehouse_over
from payledger.schema import FACT_FEES, STG_FEES, STG_PAYMENT
from payledger.session import ensure_checkpoint_dir
from payledger.sources.store import Warehouse
from payledger.sources.tables import Tables

PAYMENT_KEY = ["payment_reference"]
FEE_KEY = ["payment_reference", "fee_type"]
FEE_ROW = ["payment_id", "fee_type"]
COUNTS = ("changes", "inserted", "updated", "deleted", "ignored")
REPORT_COLUMNS = ["delivery_no", *(f"{what}_{c}" for what in ("payments", "fees") for c in COUNTS), "fees_waiting"]
NEVER = 2**31 - 1  # after every delivery


def counting_changes(log: DataFrame, key: list[str], seen: DataFrame | None) -> DataFrame:
    """The changes that count: one for each key and delivery, none older than what came before.

    ``until`` is the delivery that brings the key's next change (a number above all others if none does).
    """
    version = F.struct("last_updated", "change_id")
    rest = [c for c in log.columns if c not in (*key, "delivery_no")]
    latest = log.groupBy("delivery_no", *key).agg(F.max_by(F.struct(*rest), version).alias("_latest")).select("delivery_no", *key, "_latest.*")
    in_order = Window.partitionBy(*key).orderBy("delivery_no")
    before = F.max(version).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = latest.withColumn("_before", before).where(F.col("_before").isNull() | (version >= F.col("_before")))
    if seen is not None:
        newest = restrict(seen, latest, key).groupBy(*key).agg(F.max(version).alias("_seen"))
        changes = changes.join(newest, key, "left").where(F.col("_seen").isNull() | (version >= F.col("_seen"))).drop("_seen")
    return changes.drop("_before").withColumn("until", F.coalesce(F.lead("delivery_no").over(in_order), F.lit(NEVER)))


def counts(outcomes: DataFrame, what: str, rows=None) -> DataFrame:
    """Rows of each outcome for each delivery."""
    rows = F.lit(1) if rows is None else rows
    sums = [F.sum(F.when(F.col("outcome") == c, rows).otherwise(0)).alias(f"{what}_{c}") for c in COUNTS[1:]]
    return outcomes.groupBy("delivery_no").agg(*sums)


def payment_outcomes(changes: DataFrame, known: DataFrame) -> DataFrame:
    """What each payment change does, given the payments present before the first delivery."""
    at_first = known.groupBy("payment_reference").agg(F.min("is_deleted").alias("_known_deleted"))
    earlier = Window.partitionBy("payment_reference").orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, -1)
    inserted_before = F.coalesce(F.max(~F.col("is_deleted")).over(earlier), F.lit(False))
    was_deleted = F.coalesce(F.last("is_deleted").over(earlier), F.col("_known_deleted"))
    joined = changes.join(at_first, "payment_reference", "left")
    joined = joined.withColumn("_present", F.col("_known_deleted").isNotNull() | inserted_before).withColumn("_was_deleted", was_deleted)
    outcome = (
        F.when(~F.col("is_deleted"), F.when(F.col("_present"), "updated").otherwise("inserted"))
        .when(~F.col("_present"), "ignored")
        .when(~F.col("_was_deleted"), "deleted")
    )
    return joined.withColumn("outcome", outcome).drop("_known_deleted", "_present", "_was_deleted")


def live_spells(changes: DataFrame, known: DataFrame, new_ids: DataFrame, first: int) -> DataFrame:
    """From which delivery, and until which, each payment is live."""
    changed = changes.groupBy("payment_reference").agg(F.min("delivery_no").alias("live_until"))
    at_first = known.join(changed, "payment_reference", "left").select(
        "payment_reference", "payment_id", "is_deleted", F.lit(first).alias("live_from"), F.coalesce("live_until", F.lit(NEVER)).alias("live_until")
    )
    ids = known.select("payment_reference", "payment_id").unionByName(new_ids.select("payment_reference", "payment_id"))
    later = changes.join(ids, "payment_reference").select(
        "payment_reference", "payment_id", "is_deleted", F.col("delivery_no").alias("live_from"), F.col("until").alias("live_until")
    )
    return at_first.unionByName(later).where(~F.col("is_deleted")).drop("is_deleted")


def fee_loads(changes: DataFrame, live: DataFrame, first: int) -> DataFrame:
    """Each fee change with its payment and the first delivery at which it can load, if that comes before the next change."""
    loads_at = F.greatest("delivery_no", F.lit(first), "live_from")
    met = changes.join(live, "payment_reference").withColumn("loaded_at", loads_at)
    met = met.where(F.col("loaded_at") < F.least("until", "live_until"))
    return met.groupBy("payment_id", *changes.columns).agg(F.min("loaded_at").alias("loaded_at"))


def fee_outcomes(loads: DataFrame, fees: DataFrame) -> DataFrame:
    """What each loaded fee change does, and to how many rows."""
    at_first = restrict(fees.select(*FEE_ROW), loads, FEE_ROW).groupBy(*FEE_ROW).agg(F.count(F.lit(1)).alias("_known"))
    in_order = Window.partitionBy(*FEE_ROW).orderBy("loaded_at")
    removed = F.coalesce(F.max("is_deleted").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    left_one = F.coalesce(~F.lag("is_deleted").over(in_order), F.lit(False))
    present = F.when(F.col("_known").isNotNull() & ~removed, F.col("_known")).when(left_one, 1).otherwise(0)
    joined = loads.join(at_first, FEE_ROW, "left").withColumn("_present", present).withColumn("_last", F.lead("loaded_at").over(in_order).isNull())
    outcome = F.when(F.col("_present") > 0, F.when(F.col("is_deleted"), "deleted").otherwise("updated")).otherwise(
        F.when(F.col("is_deleted"), "ignored").otherwise("inserted")
    )
    return joined.withColumn("outcome", outcome).withColumn("outcome_rows", F.greatest("_present", F.lit(1))).drop("_known", "_present")


def waiting_after(changes: DataFrame, loads: DataFrame, numbers: DataFrame) -> DataFrame:
    """Fee changes that wait for a payment after each delivery: those that came, less those loaded or replaced since."""
    loaded = loads.groupBy(*FEE_KEY, "delivery_no").agg(F.min("loaded_at").alias("loaded_at"))
    spells = changes.join(loaded, [*FEE_KEY, "delivery_no"], "left")
    steps = spells.select("delivery_no", F.lit(1).alias("step")).unionByName(
        spells.select(F.coalesce("loaded_at", "until").alias("delivery_no"), F.lit(-1).alias("step"))
    )
    steps = steps.unionByName(numbers.select("delivery_no", F.lit(0).alias("step"))).groupBy("delivery_no").agg(F.sum("step").alias("step"))
    # One row for each delivery.
    return steps.select("delivery_no", F.sum("step").over(Window.orderBy("delivery_no")).alias("fees_waiting"))


def decide(wh: Warehouse, payment_log: DataFrame, fee_log: DataFrame, numbers: list[int]) -> None:
    """Work out what the deliveries ``numbers`` lead to and write it down; the facts stay as they are."""
    first = numbers[0]
    seen = {name: wh.read(name) if wh.exists(name) else None for name in ("seen_payment_changes", "seen_fee_changes")}
    log = payment_log.where(F.col("delivery_no").isin(numbers) & F.col("payment_reference").isNotNull())
    changes = counting_changes(log.select("delivery_no", *STG_PAYMENT.column_names, "change_id"), PAYMENT_KEY, seen["seen_payment_changes"])
    changes = changes.checkpoint(eager=True)

    columns = ["delivery_no", *STG_FEES.column_names, "change_id"]
    log = fee_log.where(F.col("delivery_no").isin(numbers) & F.col("payment_reference").isNotNull()).select(*columns)
    if wh.exists("waiting_fee_changes"):
        log = log.unionByName(wh.read("waiting_fee_changes").withColumn("delivery_no", F.lit(first - 1)).select(*columns))
    fee_changes = counting_changes(log, FEE_KEY, seen["seen_fee_changes"]).checkpoint(eager=True)

    known = payment_hits(wh.read("fact_payment"), changes.select(*PAYMENT_KEY).unionByName(fee_changes.select(*PAYMENT_KEY)))
    known = known.withColumnRenamed("reference", "payment_reference")
    outcomes = payment_outcomes(changes, known).checkpoint(eager=True)
    inserted = outcomes.where("outcome = 'inserted'").select("delivery_no", "payment_reference")
    new_ids = assign_sequential_ids(inserted, ["delivery_no", "payment_reference"], "payment_id", wh.highest_id("fact_payment"))
    new_ids = new_ids.drop("delivery_no").checkpoint(eager=True)
    wh.write(changes.where(F.col("until") == NEVER).join(new_ids, "payment_reference", "left"), "decided_payments")

    loads = fee_loads(fee_changes, live_spells(changes, known, new_ids, first), first)
    fee_steps = fee_outcomes(loads, wh.read("fact_fees")).checkpoint(eager=True)
    inserted = fee_steps.where("outcome = 'inserted'").select("loaded_at", *FEE_ROW)
    fee_ids = assign_sequential_ids(inserted, ["loaded_at", *FEE_ROW], "fee_id", wh.highest_id("fact_fees"))
    wh.write(fee_steps.where("_last").join(fee_ids.groupBy(*FEE_ROW).agg(F.max("fee_id").alias("fee_id")), FEE_ROW, "left"), "decided_fees")
    loaded = fee_steps.select(*FEE_KEY, "delivery_no").distinct().withColumn("loaded", F.lit(True))
    newest = fee_changes.where(F.col("until") == NEVER).join(loaded, [*FEE_KEY, "delivery_no"], "left")
    wh.write(newest.withColumn("loaded", F.coalesce("loaded", F.lit(False))), "decided_fee_changes")

    report = wh.spark.createDataFrame([(n,) for n in numbers], "delivery_no int")
    fee_steps_at = fee_steps.select(F.col("loaded_at").alias("delivery_no"), "outcome", "outcome_rows")
    for part in (
        changes.groupBy("delivery_no").agg(F.count(F.lit(1)).alias("payments_changes")),
        counts(outcomes, "payments"),
        fee_changes.groupBy("delivery_no").agg(F.count(F.lit(1)).alias("fees_changes")),
        counts(fee_steps_at, "fees", F.col("outcome_rows")),
        waiting_after(fee_changes, fee_steps, report),
    ):
        report = report.join(part, "delivery_no", "left")
    whole = [F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c) for c in REPORT_COLUMNS[1:]]
    wh.write(report.select("delivery_no", *whole).coalesce(1), "decided_deliveries")


def apply_decided(wh: Warehouse) -> None:
    """Bring the facts to the state written down by ``decide``; doing so twice changes nothing."""
    payments, fees, fee_changes = (wh.read(t) for t in ("decided_payments", "decided_fees", "decided_fee_changes"))

    def months(name: str, hits: DataFrame, changes: DataFrame) -> list[int] | None:
        return None if wh.current(name).get("parts") is None else touched_months(hits, changes)

    if not payments.isEmpty():
        hits = payment_hits(wh.read("fact_payment"), payments)
        missing = payments.where("payment_id is not null").join(hits.select(F.col("reference").alias("payment_reference")), PAYMENT_KEY, "left_anti")
        touched = months("fact_payment", hits, payments)
        rows = wh.read("fact_payment", months=touched).unionByName(new_payments(missing))
        last_id = max(wh.highest_id("fact_payment"), largest(payments, "payment_id"))
        wh.write(overwrite_payments(rows, payments), "fact_payment", months=touched, last_id=last_id)
        wh.append(payments.select(*PAYMENT_KEY, "last_updated", "change_id"), "seen_payment_changes")
    if not fees.isEmpty():
        touched = months("fact_fees", fee_hits(wh.read("fact_fees"), fees), fees)
        is_new = F.col("fee_id").isNotNull()
        # A fee with a new id takes the place of whatever rows it had.
        kept = overwrite_fees(wh.read("fact_fees", months=touched), fees.withColumn("is_deleted", F.col("is_deleted") | is_new))
        new = fees.where(is_new & ~F.col("is_deleted")).select(*FACT_FEES.column_names)
        last_id = max(wh.highest_id("fact_fees"), largest(fees, "fee_id"))
        wh.write(kept.unionByName(new), "fact_fees", months=touched, last_id=last_id)
    if not fee_changes.isEmpty():
        wh.write(fee_changes.where("not loaded").select(*STG_FEES.column_names, "change_id"), "waiting_fee_changes")
        wh.append(fee_changes.select(*FEE_KEY, "last_updated", "change_id"), "seen_fee_changes")
    wh.append(wh.read("decided_deliveries"), "loaded_deliveries")


def delivery_numbers(wh: Warehouse, table: str) -> set[int]:
    return {r[0] for r in wh.read(table).select("delivery_no").collect()} if wh.exists(table) else set()


def load_deliveries(wh: Warehouse, payment_log: DataFrame, fee_log: DataFrame) -> DataFrame:
    """Load every delivery not loaded yet, in order, and return the fee fact.

    Both logs have a ``delivery_no`` and may repeat rows; changes without a payment reference are
    left out.  ``loaded_deliveries`` reports, for each delivery, what was inserted, updated,
    deleted and ignored, and how many fee changes wait after it.
    """
    ensure_checkpoint_dir(wh.spark)
    loaded = delivery_numbers(wh, "loaded_deliveries")
    stopped = delivery_numbers(wh, "decided_deliveries") - loaded
    if stopped:
        apply_decided(wh)
    logs = payment_log.select("delivery_no").unionByName(fee_log.select("delivery_no"))
    numbers = {r[0] for r in logs.where("delivery_no is not null").distinct().collect()}  # one number for each delivery
    numbers -= loaded | stopped
    if numbers:
        decide(wh, payment_log, fee_log, sorted(numbers))
        apply_decided(wh)
    return wh.read("fact_fees")


def run_load_change_deliveries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return load_deliveries(warehouse_over(spark, base, "change_deliveries"), t.stg_payment_log, t.stg_fees_log)
