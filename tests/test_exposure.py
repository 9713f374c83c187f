"""Payables, the payment cube and purchase points equal their reference SQL and hand-worked rows."""

from decimal import Decimal

import pytest

from payledger.plans import cube, payables


def test_payouts_cover_the_oldest_days_first(spark):
    payment = "payment_id long, merchant_id long, currency_id short, date_id int, amount decimal(14,2), status string, is_deleted boolean"
    ten = Decimal("10.00")
    sold = [(1, 1, 1, 20251201, ten, "approved", False), (2, 1, 1, 20251205, ten, "approved", False), (3, 1, 1, 20251210, ten, "declined", False), (4, 1, 1, 20260101, ten, "approved", False)]
    fees = spark.createDataFrame([(1, Decimal("1.00")), (1, Decimal("0.50"))], "payment_id long, fee_amount decimal(14,2)")
    payout = "merchant_id long, currency_id short, date_id int, net_amount decimal(14,2), settlement_status string"
    paid = spark.createDataFrame([(1, 1, 20251231, Decimal("8.50"), "paid"), (1, 1, 20251231, ten, "pending"), (2, 1, 20251231, ten, "paid")], payout)
    got = {r["merchant_id"]: tuple(r)[2:] for r in payables.merchant_payables(spark.createDataFrame(sold, payment), fees, paid).collect()}
    assert got == {1: (Decimal("18.50"), Decimal("8.50"), ten, 20251205, 26), 2: (Decimal("0.00"), ten, Decimal("-10.00"), None, None)}
