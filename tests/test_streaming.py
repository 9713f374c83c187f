"""Streaming jobs drain to the same tables as the batch jobs, and survive a restart."""

from collections import Counter

import pytest

from payledger.plans import incremental as I
from payledger.plans import reports as R
from payledger.streaming import loads as SL
from payledger.streaming import reports as SR
from payledger.streaming.history import run_stream_payment_history
from payledger.streaming.net import STREAM_MERCHANT_NET_SQL, run_stream_merchant_net
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_payments_equal_batch_load(spark, request, which):
    base = request.getfixturevalue(which)
    streamed = SL.run_stream_payment_changes(spark, base)
    batch = I.run_incremental_payment_load(spark, base)
    assert sorted(rows_of_spark(streamed)) == sorted(rows_of_spark(batch))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_fees_equal_batch_load(spark, request, which):
    base = request.getfixturevalue(which)
    streamed = SL.run_stream_fee_changes(spark, base)
    con = duck(base)
    want = con.execute(I.FEE_LOAD_AFTER_PAYMENT_LOAD_SQL).fetchall()
    got = rows_of_spark(streamed)
    assert sorted(r[1:] for r in got) == sorted(tuple(r[1:]) for r in want)
    assert len({r[0] for r in got}) == len(got)


def test_stream_restart_applies_nothing_twice(spark, small, scratch_dir):
    wh = I.warehouse_over(spark, small, "restart-case", tables=("fact_payment",))
    ck = f"{wh.root}/_ck"
    first = SL.stream_payment_changes(wh, small, ck, "stg_payment.parquet")
    again = SL.stream_payment_changes(wh, small, ck, "stg_payment.parquet")
    assert sorted(rows_of_spark(first)) == sorted(rows_of_spark(again))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_approval_rate_equals_batch(spark, request, which):
    base = request.getfixturevalue(which)
    assert SR.run_stream_approval_rate_by_day(spark, base).collect() == R.run_approval_rate_by_day(spark, base).collect()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_change_counts_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(SR.run_stream_change_counts_hourly(spark, base), duck(base), SR.STREAM_CHANGE_COUNTS_HOURLY_SQL)


def test_stream_in_several_batches_with_a_restart(spark, small, scratch_dir):
    from pyspark.sql import functions as F

    from payledger.plans.incremental import warehouse_over
    from payledger.schema import STG_PAYMENT
    from payledger.sources.tables import Tables

    staged = Tables(spark, small).stg_payment
    feed = f"{scratch_dir}/feed"
    parts = [staged.where(F.abs(F.hash("payment_reference")) % 3 == i) for i in range(3)]
    parts[0].coalesce(1).write.parquet(f"{feed}/a")
    wh = warehouse_over(spark, small, "multi-batch", tables=("fact_payment",))
    start_max = wh.read("fact_payment").agg(F.max("payment_id")).first()[0]
    ck = f"{wh.root}/_ck"
    # First the stream sees one delivered file, stops, then two more files arrive.
    SL.stream_payment_changes(wh, f"{feed}/*", ck)
    first_ids = {r["reference"]: r["payment_id"] for r in wh.read("fact_payment").where("reference IS NOT NULL").collect()}
    parts[1].coalesce(1).write.parquet(f"{feed}/b")
    parts[2].coalesce(1).write.parquet(f"{feed}/c")
    final = SL.stream_payment_changes(wh, f"{feed}/*", ck)

    batch = I.run_incremental_payment_load(spark, small)
    cols = [c for c in STG_PAYMENT.column_names if c not in ("payment_reference", "last_updated")]
    def content(df):
        return Counter(rows_of_spark(df.select("reference", *[c for c in cols if c in df.columns])))

    assert content(final) == content(batch)
    all_ids = [r["payment_id"] for r in final.collect()]
    assert len(set(all_ids)) == len(all_ids)
    ids = {r["reference"]: r["payment_id"] for r in final.where("reference IS NOT NULL").collect()}
    new = [i for ref, i in ids.items() if ref not in first_ids or first_ids[ref] > start_max]
    assert all(i > start_max for i in new)
    assert all(ids[ref] == i for ref, i in first_ids.items() if ref is not None)
    assert len(first_ids) < len(ids), "the restart must have applied the later files"


def test_stream_keeps_the_same_rejects_as_the_batch_job(spark, small):
    from payledger.plans.incremental import warehouse_over

    wh = warehouse_over(spark, small, "stream-rejects")
    SL.stream_payment_changes(wh, small, f"{wh.root}/_p", "stg_payment.parquet")
    SL.stream_fee_changes(wh, small, f"{wh.root}/_f", "stg_fees.parquet")
    assert_same(wh.read("rejected_fee_changes"), duck(small), I.REJECTED_FEE_CHANGES_SQL)


def in_folders(spark, base, to, *names):
    """Copies of tables written as folders of several files."""
    for name in names:
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{to}/{name}.parquet")
    return to


def test_stream_approval_rate_reads_a_table_of_many_files(spark, small, scratch_dir):
    base = in_folders(spark, small, scratch_dir, "fact_payment")
    assert SR.run_stream_approval_rate_by_day(spark, base).collect() == R.run_approval_rate_by_day(spark, small).collect()


def test_stream_change_counts_read_a_table_of_many_files(spark, small, scratch_dir):
    base = in_folders(spark, small, scratch_dir, "stg_payment")
    assert_same(SR.run_stream_change_counts_hourly(spark, base), duck(small), SR.STREAM_CHANGE_COUNTS_HOURLY_SQL)


def test_change_streams_read_tables_of_many_files(spark, small, scratch_dir):
    base = in_folders(spark, small, scratch_dir, "stg_payment", "stg_payment_log", "stg_fees_log", "fact_payment")
    assert_same(run_stream_merchant_net(spark, base), duck(small), STREAM_MERCHANT_NET_SQL)
    for run in (run_stream_payment_history, SL.run_stream_payment_changes):
        assert sorted(rows_of_spark(run(spark, base)), key=repr) == sorted(rows_of_spark(run(spark, small)), key=repr)
