"""Laws the jobs must keep, checked on generated and real inputs."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payledger.operators.ids import assign_sequential_ids
from payledger.plans import reports as R
from payledger.schema import FACT_FEES
from payledger.sources.tables import Tables


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.text(alphabet="ab Z9-", min_size=0, max_size=6), min_size=0, max_size=40, unique=True),
    start=st.integers(min_value=0, max_value=10**12),
    parts=st.integers(min_value=1, max_value=9),
)
def test_ids_are_rank_after_start_whatever_the_partitioning(spark, keys, start, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["id"] for r in assign_sequential_ids(df, ["k"], "id", start, partitions=parts).collect()}
    # Spark orders strings by UTF-8 bytes; so does sorting the encoded keys.
    want = {k: start + i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}
    assert got == want


def test_adding_a_fee_never_changes_corrected_gross(spark, odd):
    t = Tables(spark, odd)
    before = {r["merchant_name"]: r["gross_approved"] for r in R.merchant_net(t.fact_payment, t.dim_merchant, t.fact_fees, per_payment=True).collect()}
    some_payment = t.fact_payment.where("status = 'approved'").select("payment_id").first()[0]
    # A made-up extra fee row on an existing approved payment.
    extra = spark.createDataFrame([(10**15, some_payment, 20250101, "platform", D("9.99"))], FACT_FEES.schema)
    after = {
        r["merchant_name"]: r["gross_approved"]
        for r in R.merchant_net(t.fact_payment, t.dim_merchant, t.fact_fees.unionByName(extra), per_payment=True).collect()
    }
    assert before == after


def test_reports_do_not_depend_on_shuffle_partitions(spark, odd):
    t = Tables(spark, odd)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in R.dispute_rate_by_merchant(t.fact_payment, t.dim_merchant, t.fact_dispute).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_bookmarks_never_move_backwards(spark, odd):
    import datetime as dt

    from payledger.plans import incremental as I

    t = Tables(spark, odd)
    far = dt.datetime(2030, 1, 1)
    marks = {r["process_name"]: r["last_run_at"] for r in I.advance_bookmarks(t.stg_payment, t.stg_fees, {"payment_etl": far, "fees_etl": None}).collect()}
    assert marks["payment_etl"] == far
    newest = t.stg_fees.agg(F.max("last_updated")).first()[0]
    assert marks["fees_etl"] == newest
