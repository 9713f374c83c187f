"""Risk features and the streamed merchant net equal their SQL and hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from payledger.plans import risk_features
from payledger.schema import STG_FEES_LOG, STG_PAYMENT_LOG
from payledger.sources.store import Warehouse
from payledger.streaming import net
from payledger.streaming.loads import change_stream
from tests.oracle import assert_same, duck

CASES = [
    (risk_features.run_payment_risk_features, risk_features.PAYMENT_RISK_FEATURES_SQL),
    (net.run_stream_merchant_net, net.STREAM_MERCHANT_NET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_only_earlier_days_count(spark):
    ten = Decimal("10.00")
    paid = [
        (1, 1, 1, 1, 20250101, ten, "approved", False),
        (2, 1, 1, 1, 20250108, ten, "declined", False),
        (3, 1, 2, 1, 20250108, ten, "approved", False),
        (4, 1, 1, 1, 20250109, ten, "approved", True),
        (5, 2, 1, 1, 20250402, ten, "approved", False),
    ]
    schema = "payment_id long, wallet_id long, merchant_id long, currency_id short, date_id int, amount decimal(14,2), status string, is_refund boolean"
    # Dispute 9 is delivered twice, with different days.
    disputes = [(9, 1, 20250102), (9, 1, 20250104), (8, 2, 20250109)]
    got = risk_features.payment_risk_features(
        spark.createDataFrame(paid, schema), spark.createDataFrame(disputes, "dispute_id long, payment_id long, opened_date_id int")
    )
    zero = Decimal("0.00")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 0, 0, zero, None, True, 0, 0, 0),
        (2, 1, 0, ten, 7, False, 1, 1, 1),
        (3, 1, 0, ten, 7, True, 1, 0, 0),
        (4, 2, 1, Decimal("20.00"), 1, False, 1, 2, 1),
        (5, 0, 0, zero, None, True, 0, 2, 2),
    ]


def test_net_follows_corrections_across_restarts(spark, scratch_dir):
    """Made-up changes: a fee before its payment, a move to another merchant, a withdrawal."""

    def payment(change, merchant, hour, amount="10.00", deleted=False):
        paid = (20250101, 1, merchant, 1, 1, 1, Decimal(amount), "approved", None, False)
        return (change, 1, "A", *paid, dt.datetime(2026, 1, 1, hour), deleted)

    def fee(change, hour, amount):
        return (change, 1, "A", 20250101, "network", Decimal(amount), dt.datetime(2026, 1, 1, hour), False)

    def arrive(kind, rows, spec):
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{kind}")

    def now():
        wh = Warehouse(spark, f"{scratch_dir}/wh")
        logs = change_stream(wh, f"{scratch_dir}/payments", STG_PAYMENT_LOG), change_stream(wh, f"{scratch_dir}/fees", STG_FEES_LOG)
        return [(r[0], str(r[4])) for r in net.stream_merchant_net(wh, *logs, f"{scratch_dir}/stream").collect()]

    arrive("fees", [fee(1, 1, "1.00"), fee(1, 1, "1.00")], STG_FEES_LOG)
    arrive("payments", [], STG_PAYMENT_LOG)
    assert now() == []
    arrive("payments", [payment(2, 7, 5)], STG_PAYMENT_LOG)
    assert now() == [(7, "9.00")]
    arrive("payments", [payment(3, 8, 6, "20.00"), payment(1, 7, 4, deleted=True)], STG_PAYMENT_LOG)
    arrive("fees", [fee(2, 2, "3.00")], STG_FEES_LOG)
    assert now() == [(8, "17.00")]
    arrive("payments", [payment(4, 8, 7, deleted=True)], STG_PAYMENT_LOG)
    assert now() == []
