"""Settlements, appended fact rows, statements and payment history."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.plans import deliveries as D
from payledger.plans import incremental as I
from payledger.plans import statements as ST
from payledger.schema import STG_PAYMENT_LOG
from payledger.sources.tables import Tables
from payledger.streaming import history as H
from tests.oracle import duck, rows_of_spark


def test_second_retry_changes_nothing(spark, small):
    t = Tables(spark, small)
    wh = I.warehouse_over(spark, small, "retry-case")
    I.keep_rejects(wh, I.rejected_fee_changes(t.stg_fees, t.fact_payment))
    before = wh.read("rejected_fee_changes").count()
    I.keep_rejects(wh, I.rejected_fee_changes(t.stg_fees, t.fact_payment))
    assert wh.read("rejected_fee_changes").count() == before
    I.write_merged_payments(wh, I.fresh_payment_changes(t.stg_payment))
    first = I.retry_rejects(wh)
    left = first.where("outcome IN ('orphan', 'dead_parent')").count()
    assert 0 < left < first.count() == before
    assert wh.read("rejected_fee_changes").count() == left
    fees = sorted(rows_of_spark(wh.read("fact_fees")))
    assert I.retry_rejects(wh).count() == left
    assert sorted(rows_of_spark(wh.read("fact_fees"))) == fees


def test_new_transfers_are_appended_once_and_bad_rows_kept(spark, small):
    """The delivered rows are made up for the test, one or more for each outcome."""
    t = Tables(spark, small)
    wh = I.warehouse_over(spark, small, "append-case", tables=[s.name for s in D.APPENDED_FACTS])
    old = t.fact_transfer.where("currency_id IS NOT NULL").orderBy("transfer_id").first()
    new = dict(old.asDict(), transfer_id=10**12, date_id=20260101, from_wallet_id=1, to_wallet_id=1)
    rows = [
        new, new,
        old.asDict(),
        dict(old.asDict(), amount=old["amount"] + 1),
        dict(new, transfer_id=10**12 + 1, date_id=20260230),
        dict(new, transfer_id=10**12 + 2, to_wallet_id=-5),
        dict(new, transfer_id=10**12 + 3, currency_id=None),
        dict(new, transfer_id=10**12 + 4), dict(new, transfer_id=10**12 + 4, amount=Decimal("0.01")),
        dict(new, transfer_id=None),
    ]
    delivered = spark.createDataFrame([tuple(r[c] for c in t.fact_transfer.columns) for r in rows], t.fact_transfer.schema)
    delivered = delivered.withColumn("table_name", F.lit("fact_transfer"))
    for c in Tables(spark, small).stg_fact_rows.schema:
        if c.name not in delivered.columns:
            delivered = delivered.withColumn(c.name, F.lit(None).cast(c.dataType))
    parents = {n: t[n] for n in ("dim_wallet", "dim_currency", "fact_payment")}
    first = {r[0]: tuple(r)[1:] for r in D.append_facts(wh, delivered, parents).collect()}
    assert first["fact_transfer"] == (10, 1, 1, 1, 6, 1)
    assert first["fact_dispute"] == (0,) * 6
    assert wh.read("fact_transfer").count() == t.fact_transfer.count() + 1
    assert wh.read("review_fact_transfer").count() == 7
    again = {r[0]: tuple(r)[1:] for r in D.append_facts(wh, delivered, parents).collect()}
    assert again["fact_transfer"] == (10, 0, 2, 1, 6, 0)
    assert wh.read("review_fact_transfer").count() == 7
    # Rewriting a month takes in the appended files.
    whole = sorted(rows_of_spark(wh.read("fact_transfer")), key=str)
    wh.write(wh.read("fact_transfer"), "fact_transfer")
    wh.append(wh.read("fact_transfer", months=[202601]).withColumn("transfer_id", F.lit(7 * 10**12)), "fact_transfer")
    wh.write(wh.read("fact_transfer", months=[202601]).where("transfer_id < 7000000000000"), "fact_transfer", months=[202601])
    assert sorted(rows_of_spark(wh.read("fact_transfer")), key=str) == whole


@pytest.mark.parametrize("which", ["small", "odd"])
def test_delivery_report_adds_up(spark, request, which):
    base = request.getfixturevalue(which)
    report = D.run_append_facts(spark, base).collect()
    con = duck(base)
    for r in report:
        cols = ", ".join(Tables(spark, base)[r["table_name"]].columns)
        rows = f"(SELECT {cols} FROM stg_fact_rows WHERE table_name = '{r['table_name']}')"
        assert r["delivered"] == con.execute(f"SELECT count(*) FROM {rows}").fetchone()[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {rows})").fetchone()[0]
        known = con.execute(f"SELECT count(*) FROM ({rows} INTERSECT SELECT {cols} FROM {r['table_name']})").fetchone()[0]
        assert (r["appended"] + r["known"] + r["conflicting"] + r["rejected"], r["known"]) == (distinct, known)
        assert r["appended"] > 0 and r["months_touched"] > 0


def test_payment_methods(spark, small):
    found = {r[0]: tuple(r)[1:] for r in D.run_load_payment_methods(spark, small).collect()}
    con = duck(small)
    for table, at in (("fact_payment", 1), ("stg_payment", 2)):
        counts = dict(con.execute(f"SELECT payment_method_id, count(*) FROM {table} GROUP BY ALL").fetchall())
        assert {k: v[at] for k, v in found.items() if v[at]} == counts
    assert {k: v[0] for k, v in found.items() if v[0]} == dict(D.PAYMENT_METHODS)


def test_restated_statements_equal_full_statements_before_and_after(spark, odd):
    t = Tables(spark, odd)
    wh = I.warehouse_over(spark, odd, "restated-case")
    I.incremental_load(wh, t.stg_payment, t.stg_fees)

    def lines(payments, fees):
        paid = payments.join(fees.groupBy("payment_id").agg(F.sum("fee_amount").alias("fee")), "payment_id", "left").toPandas()
        out = {}
        for r in paid.itertuples():
            line = out.setdefault((r.merchant_id, r.date_id // 100, r.currency_id), [Decimal(0), Decimal(0)])
            line[0] += r.amount if r.status == "approved" else 0
            line[1] += r.fee if isinstance(r.fee, Decimal) else 0
        return out

    before, after = lines(t.fact_payment, t.fact_fees), lines(wh.read("fact_payment"), wh.read("fact_fees"))
    want = set()
    for k in before.keys() | after.keys():
        b, a = before.get(k, [0, 0]), after.get(k, [0, 0])
        if b != a:
            want.add((*k, b[0], a[0], b[1], a[1], b[0] - b[1], a[0] - a[1]))
    got = [tuple(r) for r in ST.run_restated_merchant_statements(spark, odd).collect()]
    assert want and len(got) == len(want) and set(got) == want


def _history_by_hand(changes):
    """Versions built row by row, as a plain reading of the rules."""
    out, payments = [], {}
    for r in {r["change_id"]: r for r in changes}.values():
        payments.setdefault(r["payment_reference"], []).append(r)
    for ref, rows in payments.items():
        by_time = {}
        for r in sorted(rows, key=lambda r: r["change_id"]):
            by_time[r["last_updated"]] = r
        versions = []
        for when in sorted(by_time):
            r = by_time[when]
            state = tuple("reversed" if c == "status" and r["is_deleted"] else r[c] for c in H.STATE)
            if (versions or not r["is_deleted"]) and (not versions or versions[-1][1] != state):
                versions.append((when, state))
        ends = [v[0] for v in versions[1:]] + [None]
        out += [(ref, i, v[0], end, *v[1]) for i, (v, end) in enumerate(zip(versions, ends), 1)]
    return out


def test_payment_history_whatever_the_deliveries(spark, odd, scratch_dir):
    log = Tables(spark, odd).stg_payment_log
    want = sorted(_history_by_hand(log.collect()), key=str)
    assert sorted((tuple(r) for r in H.run_stream_payment_history(spark, odd).collect()), key=str) == want
    feed, args = f"{scratch_dir}/feed", (f"{scratch_dir}/landed", f"{scratch_dir}/ck")
    log.where("delivery_no % 2 = 0").write.mode("append").parquet(feed)
    H.stream_payment_history(spark, feed, *args)
    log.where("delivery_no % 2 = 1").write.mode("append").parquet(feed)
    restarted = H.stream_payment_history(spark, feed, *args)
    assert sorted((tuple(r) for r in restarted.collect()), key=str) == want
