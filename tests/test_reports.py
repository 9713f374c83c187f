"""Standard reports and payment reconciliation on small tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from payledger.plans import reports
from payledger.sources.store import Warehouse

PAYMENT = "payment_id long, date_id int, merchant_id long, amount decimal(14,2), status string, decline_reason string"


@pytest.fixture(scope="module")
def tables(spark):
    """Merchants 1 and 3 are namesakes; statuses in other spelling count as neither approved nor declined."""
    payments = [
        (1, 20250101, 1, D("100.00"), "approved", None),
        (2, 20250101, 3, D("50.00"), "approved", None),
        (3, 20250101, 2, D("70.00"), "declined", "fraud"),
        (4, 20250102, 2, D("30.00"), "Approved ", None),
        (5, 20250102, 2, D("10.00"), "declined", None),
        (6, 20250102, 1, D("20.00"), "declined", "fraud"),
        (7, 20251399, 9, D("99.00"), "approved", None),
    ]
    fees = [(1, 1, D("2.00")), (2, 1, D("1.00")), (3, 3, D("0.50"))]
    disputes = [(1, 1), (2, 1), (2, 1), (3, 5)]
    return (
        spark.createDataFrame(payments, PAYMENT),
        spark.createDataFrame([(1, "Same"), (2, "Other"), (3, "Same")], "merchant_id long, merchant_name string"),
        spark.createDataFrame(fees, "fee_id long, payment_id long, fee_amount decimal(14,2)"),
        spark.createDataFrame(disputes, "dispute_id long, payment_id long"),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_approval_rate_by_day(tables):
    assert rows(reports.approval_rate_by_day(tables[0])) == [
        (dt.date(2025, 1, 1), 2, 3, D("0.6667")),
        (dt.date(2025, 1, 2), 0, 3, D("0.0000")),
    ]


def test_merchant_net_counts_once_per_fee_or_once_per_payment(tables):
    payments, merchants, fees, _ = tables
    other = ("Other", D("0.00"), D("0.50"), D("-0.50"))
    assert rows(reports.merchant_net(payments, merchants, fees)) == [("Same", D("250.00"), D("3.00"), D("247.00")), other]
    assert rows(reports.merchant_net(payments, merchants, fees, per_payment=True)) == [("Same", D("150.00"), D("3.00"), D("147.00")), other]


def test_decline_reasons_keep_the_missing_one(tables):
    assert rows(reports.decline_reasons(tables[0])) == [("fraud", 2), (None, 1)]


def test_dispute_rate_counts_each_dispute_once(tables):
    payments, merchants, _, disputes = tables
    assert rows(reports.dispute_rate_by_merchant(payments, merchants, disputes)) == [("Same", 2, 3, D("0.6667")), ("Other", 1, 3, D("0.3333"))]


def test_rows_without_a_day_survive_the_month_layout(spark, scratch_dir):
    from payledger.schema import FACT_PAYMENT

    made = [{"payment_id": i, "date_id": d, "amount": D(i)} for i, d in enumerate([20250101, None, 20250201, None])]
    store = Warehouse(spark, scratch_dir)
    store.write(spark.createDataFrame(made, FACT_PAYMENT.schema), "fact_payment")
    assert sorted(r.payment_id for r in store.read("fact_payment").collect()) == [0, 1, 2, 3]
    assert sorted(r.payment_id for r in store.read("fact_payment", months=[None, 202501]).collect()) == [0, 1, 3]
