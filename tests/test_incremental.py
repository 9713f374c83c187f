"""The incremental loaders equal their reference SQL, and the load is idempotent and restartable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payledger.operators.merge import fresh, largest, merge_payments
from payledger.plans import incremental as I
from payledger.schema import STG_PAYMENT
from payledger.sources.store import Warehouse
from payledger.sources.tables import Tables
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (I.run_fresh_payment_changes, I.FRESH_PAYMENT_CHANGES_SQL),
    (I.run_payment_merge_outcomes, I.PAYMENT_MERGE_OUTCOMES_SQL),
    (I.run_soft_deleted_payments, I.SOFT_DELETED_PAYMENTS_SQL),
    (I.run_late_staged_changes, I.LATE_STAGED_CHANGES_SQL),
    (I.run_assign_payment_ids, I.ASSIGN_PAYMENT_IDS_SQL),
    (I.run_incremental_payment_load, I.INCREMENTAL_PAYMENT_LOAD_SQL),
    (I.run_incremental_fee_load, I.INCREMENTAL_FEE_LOAD_SQL),
    (I.run_rejected_fee_changes, I.REJECTED_FEE_CHANGES_SQL),
    (I.run_fee_merge_outcomes, I.FEE_MERGE_OUTCOMES_SQL),
    (I.run_advance_bookmarks, I.ADVANCE_BOOKMARKS_SQL),
    (I.run_incremental_load, I.INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)



def _second_batch(spark, wh, folder):
    """Made-up changes after the first load: updates, a month move, a new payment, a tombstone."""
    facts = wh.read("fact_payment").where(F.col("reference").isNotNull()).orderBy("payment_id").limit(3).collect()
    when = dt.datetime(2026, 2, 1, 12, 0, 0)
    rows = []
    for i, r in enumerate(facts):
        rows.append(
            (r["reference"], 20240115 if i == 0 else r["date_id"], r["customer_id"], r["merchant_id"], r["wallet_id"],
             r["payment_method_id"], r["currency_id"], r["amount"] + 1, r["status"], None, r["is_refund"], when, i == 2)
        )
    rows.append(("NEW-REF-1", 20250601, 1, 1, 1, 1, 1, facts[0]["amount"], "approved", None, False, when, False))
    schema = STG_PAYMENT.schema
    path = f"{folder}/stg_payment.parquet"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def test_second_load_rewrites_only_touched_months(spark, small, scratch_dir):
    t = Tables(spark, small)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.adopt("fact_payment", f"{small}/fact_payment.parquet")
    wh.adopt("fact_fees", f"{small}/fact_fees.parquet")
    I.incremental_load(wh, t.stg_payment, t.stg_fees)
    before = wh.current("fact_payment")
    full_before = wh.read("fact_payment")
    stg2 = _second_batch(spark, wh, f"{scratch_dir}/stage2")
    mark = I.read_bookmarks(wh)["payment_etl"]
    expected = rows_of_spark(merge_payments(full_before, fresh(stg2, mark), largest(full_before, "payment_id")))
    report = {r["process_name"]: r for r in I.incremental_load(wh, stg2, t.stg_fees.limit(0)).collect()}
    assert report["payment_etl"]["changes"] == 4 and report["payment_etl"]["inserted"] == 1
    after = wh.current("fact_payment")
    shared = [m for m in after["parts"] if after["parts"][m] == before["parts"].get(m)]
    assert shared and len(shared) < len(after["parts"]), "untouched months must be shared, touched ones rewritten"
    assert sorted(rows_of_spark(wh.read("fact_payment"))) == sorted(expected)


def test_rerun_changes_nothing_and_restart_converges(spark, small, scratch_dir):
    t = Tables(spark, small)

    def fresh_wh(name):
        wh = Warehouse(spark, f"{scratch_dir}/{name}")
        wh.adopt("fact_payment", f"{small}/fact_payment.parquet")
        wh.adopt("fact_fees", f"{small}/fact_fees.parquet")
        return wh

    clean = fresh_wh("clean")
    first = {r["process_name"]: r for r in I.incremental_load(clean, t.stg_payment, t.stg_fees).collect()}
    versions = {n: clean.current(n)["version"] for n in ("fact_payment", "fact_fees", "etl_watermark")}
    again = {r["process_name"]: r for r in I.incremental_load(clean, t.stg_payment, t.stg_fees).collect()}
    assert {n: clean.current(n)["version"] for n in versions} == versions
    for p in ("payment_etl", "fees_etl"):
        assert again[p]["changes"] == 0 and again[p]["new_mark"] == first[p]["new_mark"]

    # A run stopped after writing the payment fact, before anything else, then restarted.
    stopped = fresh_wh("stopped")
    I.init_bookmarks(stopped)
    I.write_merged_payments(stopped, fresh(t.stg_payment, I.DEFAULT_MARK))
    I.incremental_load(stopped, t.stg_payment, t.stg_fees)
    for name in ("fact_payment", "fact_fees", "etl_watermark"):
        assert sorted(rows_of_spark(stopped.read(name))) == sorted(rows_of_spark(clean.read(name))), name
