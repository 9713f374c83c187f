"""Ids and newest changes across several loads, and deliveries loaded one after another."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.plans import change_log, incremental
from payledger.schema import FACT_FEES, FACT_PAYMENT, STG_FEES, STG_FEES_LOG, STG_PAYMENT, STG_PAYMENT_LOG
from payledger.sources.store import Warehouse

PAID = (20250101, 1, 1, 1, 1, 1, Decimal("10.00"), "approved", None, False)


def at(hour):
    return dt.datetime(2026, 1, 1, hour)


def fee(reference, amount, hour, deleted=False, kind="platform"):
    return (reference, 20250101, kind, Decimal(amount), at(hour), deleted)


@pytest.fixture
def wh(spark, scratch_dir):
    """One payment "A" with fee 1 (made up for the test)."""
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.write(spark.createDataFrame([(1, *PAID, "A", False)], FACT_PAYMENT.schema), "fact_payment")
    wh.write(spark.createDataFrame([(1, 1, 20250101, "platform", Decimal("1.00"))], FACT_FEES.schema), "fact_fees")
    return wh


def load(wh, payments, fees):
    spark = wh.spark
    return incremental.incremental_load(wh, spark.createDataFrame(payments, STG_PAYMENT.schema), spark.createDataFrame(fees, STG_FEES.schema), None)


def fees_of(wh):
    return {(r["fee_id"], str(r["fee_amount"])) for r in wh.read("fact_fees").collect()}


def test_id_of_a_deleted_fee_never_comes_back(wh):
    load(wh, [], [fee("A", "2.00", 1, kind="network")])
    assert fees_of(wh) == {(1, "1.00"), (2, "2.00")}
    load(wh, [], [fee("A", "2.00", 2, deleted=True, kind="network")])
    load(Warehouse(wh.spark, wh.root), [], [fee("A", "3.00", 3, kind="other")])
    assert fees_of(Warehouse(wh.spark, wh.root)) == {(1, "1.00"), (3, "3.00")}


def test_an_older_reject_never_undoes_a_newer_fee(wh):
    load(wh, [], [fee("B", "5.00", 1)])  # payment B has not arrived
    assert wh.read("rejected_fee_changes").count() == 1
    load(wh, [("B", *PAID, at(2), False)], [fee("B", "6.00", 2)])
    assert fees_of(wh) == {(1, "1.00"), (2, "6.00")}
    incremental.retry_rejects(wh)
    assert fees_of(wh) == {(1, "1.00"), (2, "6.00")}


def test_deliveries_late_waiting_and_repeated(wh, spark):
    def payment(change, delivery, reference, hour, deleted=False):
        return (change, delivery, reference, *PAID, at(hour), deleted)

    payments = [payment(1, 2, "B", 5), payment(1, 2, "B", 5), payment(2, 3, "B", 4, deleted=True)]
    fees = [
        (1, 1, *fee("B", "5.00", 3)),  # waits for B until delivery 2
        (2, 2, *fee("A", "9.00", 6)),
        (3, 3, *fee("A", "8.00", 5)),  # older than what delivery 2 brought
        (4, 3, *fee("B", "5.00", 7, deleted=True)),
        (5, 4, *fee("B", "7.00", 8, kind="network")),
        (6, 4, *fee("C", "7.00", 8)),
    ]
    logs = spark.createDataFrame(payments, STG_PAYMENT_LOG.schema), spark.createDataFrame(fees, STG_FEES_LOG.schema)
    change_log.load_deliveries(wh, *logs)
    assert fees_of(wh) == {(1, "9.00"), (3, "7.00")}
    report = {r["delivery_no"]: r for r in wh.read("loaded_deliveries").collect()}
    assert [report[n]["fees_waiting"] for n in (1, 2, 3, 4)] == [1, 0, 0, 1]
    assert report[3]["payments_changes"] == 0 and report[3]["fees_deleted"] == 1
    # The same rows delivered once more change nothing.
    again = [df.where("delivery_no = 4").withColumn("delivery_no", F.lit(5)) for df in logs]
    change_log.load_deliveries(Warehouse(spark, wh.root), *again)
    assert fees_of(Warehouse(spark, wh.root)) == {(1, "9.00"), (3, "7.00")}


def random_logs(seed, references="ABCDEF", deliveries=6, size=60):
    """Made-up changes in random order: late ones, tombstones, repeated rows, fees before their payment."""
    rnd = random.Random(seed)
    payments, fees = [], []
    for change in range(size):
        amount = Decimal(rnd.randrange(100, 999)) / 100
        paid = (20250100 + rnd.randrange(1, 29), *PAID[1:6], amount, *PAID[7:])
        deleted, when = rnd.random() < 0.35, at(rnd.randrange(24))
        payments.append((change, rnd.randint(1, deliveries), rnd.choice(references), *paid, when, deleted))
        fees.append((change, rnd.randint(1, deliveries), *fee(rnd.choice(references), amount, when.hour, rnd.random() < 0.35, rnd.choice("xy"))))
    return payments + payments[:5], fees + fees[:5]


def one_by_one(payment_log, fee_log):
    """The same load in plain Python, a delivery at a time, from payment "A" (1) with one fee (1)."""
    payments, fees = {"A": (1, False)}, {("A", "platform"): (1, Decimal("1.00"))}
    last_payment = last_fee = 1
    seen_payments, seen_fees, waiting, report = {}, {}, {}, {}

    def newest(rows, key, seen):
        found = {}
        for r in rows:
            if key(r) not in found or (r[-2], r[0]) > (found[key(r)][-2], found[key(r)][0]):
                found[key(r)] = r
        found = {k: r for k, r in found.items() if k not in seen or (r[-2], r[0]) >= seen[k]}
        seen.update({k: (r[-2], r[0]) for k, r in found.items()})
        return found

    for number in sorted({r[1] for r in payment_log + fee_log}):
        changes = newest([r for r in payment_log if r[1] == number], lambda r: r[2], seen_payments)
        for reference, r in sorted(changes.items()):
            if reference in payments:
                payments[reference] = (payments[reference][0], r[-1])
            elif not r[-1]:
                last_payment += 1
                payments[reference] = (last_payment, False)
        waiting.update(newest([r for r in fee_log if r[1] == number], lambda r: (r[2], r[4]), seen_fees))
        ready = {k: r for k, r in waiting.items() if k[0] in payments and not payments[k[0]][1]}
        inserted = 0
        for key, r in sorted(ready.items(), key=lambda x: (payments[x[0][0]][0], x[0][1])):
            del waiting[key]
            if r[-1]:
                fees.pop(key, None)
            elif key in fees:
                fees[key] = (fees[key][0], r[5])
            else:
                last_fee, inserted = last_fee + 1, inserted + 1
                fees[key] = (last_fee, r[5])
        report[number] = (len(changes), inserted, len(waiting))
    rows = {(i, payments[reference][0], kind, amount) for (reference, kind), (i, amount) in fees.items()}
    return rows, {(i, reference, deleted) for reference, (i, deleted) in payments.items()}, report


def outcome(wh):
    wh = Warehouse(wh.spark, wh.root)
    fees = {(r["fee_id"], r["payment_id"], r["fee_type"], r["fee_amount"]) for r in wh.read("fact_fees").collect()}
    payments = {(r["payment_id"], r["reference"], r["is_deleted"]) for r in wh.read("fact_payment").collect()}
    report = {r["delivery_no"]: (r["payments_changes"], r["fees_inserted"], r["fees_waiting"]) for r in wh.read("loaded_deliveries").collect()}
    return fees, payments, report


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_merge_equals_one_delivery_at_a_time(wh, spark, seed):
    payments, fees = random_logs(seed)
    logs = spark.createDataFrame(payments, STG_PAYMENT_LOG.schema), spark.createDataFrame(fees, STG_FEES_LOG.schema)
    if seed == 3:  # in two loads
        change_log.load_deliveries(wh, *(df.where("delivery_no <= 3") for df in logs))
    change_log.load_deliveries(wh, *logs)
    assert outcome(wh) == one_by_one(payments, fees)


@pytest.mark.parametrize("table", ["decided_deliveries", "fact_fees", "loaded_deliveries"])
def test_load_stopped_before_a_write_ends_in_the_same_tables(wh, spark, monkeypatch, table):
    payments, fees = random_logs(4)
    logs = spark.createDataFrame(payments, STG_PAYMENT_LOG.schema), spark.createDataFrame(fees, STG_FEES_LOG.schema)
    commit = Warehouse._commit

    def stop(self, name, *args, **kwargs):
        if name == table:
            raise RuntimeError("stopped")
        commit(self, name, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            change_log.load_deliveries(wh, *logs)
    change_log.load_deliveries(Warehouse(spark, wh.root), *logs)
    assert outcome(wh) == one_by_one(payments, fees)
