"""Column expressions and the intake of delivered files, on rows the tests build."""

import datetime as dt
from decimal import Decimal as D

from payledger.functions.exprs import cleaned_reason, count_rate, day_of, fingerprint, month_of, rate
from payledger.plans.warehouse import stage_file
from payledger.schema import STG_PAYMENT
from payledger.sources.store import Warehouse


def test_rates_round_half_up_and_may_exceed_one(spark):
    df = spark.createDataFrame([(57, 800), (1, 32), (3, 2), (0, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(count_rate("n", "d")).collect()]
    assert got == [D("0.0713"), D("0.0313"), D("1.5000"), D("0.0000"), None]
    money = spark.createDataFrame([(D("1.00"), D("3.00")), (D("-1.00"), D("8.00"))], "n decimal(14,2), d decimal(14,2)")
    assert [r[0] for r in money.select(rate("n", "d")).collect()] == [D("0.3333"), D("-0.1250")]


def test_day_keys(spark):
    df = spark.createDataFrame([(20240229,), (20230229,), (20251301,), (2025011,)], "d int")
    assert [r[0] for r in df.select(day_of("d")).collect()] == [dt.date(2024, 2, 29), None, None, None]
    assert [r[0] for r in df.select(month_of("d")).collect()] == [202402, 202302, 202513, 20250]


def test_reasons_are_cleaned(spark):
    df = spark.createDataFrame([(" Insufficient_Funds ",), ("",), (None,), ("   ",)], "decline_reason string")
    assert [r[0] for r in df.select(cleaned_reason()).collect()] == ["insufficient_funds", "unknown", "unknown", "unknown"]


def test_fingerprint_tells_null_empty_and_swapped_values_apart(spark):
    base = dict(date_id=20250101, customer_id=1, merchant_id=2, wallet_id=3, payment_method_id=1, currency_id=1,
                amount=D("10.00"), status="approved", decline_reason=None, is_refund=False)
    rows = [
        dict(base, reference="A"),
        dict(base, reference="A", decline_reason=""),  # null reason counts as empty: same print
        dict(base, reference=None),
        dict(base, reference=""),
        dict(base, reference="A", customer_id=2, merchant_id=1),  # swapped values
        dict(base, reference="A", amount=D("10.0")),  # same amount by value
    ]
    schema = ("reference string, date_id int, customer_id long, merchant_id long, wallet_id long, payment_method_id int, "
              "currency_id short, amount decimal(14,2), status string, decline_reason string, is_refund boolean")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    fp = [r[0] for r in df.select(fingerprint("reference")).collect()]
    assert fp[0] == fp[1] == fp[5]
    assert len({fp[0], fp[2], fp[3], fp[4]}) == 4


def test_omitted_columns_take_defaults_and_explicit_nulls_are_quarantined(spark, scratch_dir):
    # A made-up delivered file without is_refund and is_deleted columns, one row with an explicit null status.
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = [("R-1", 20250101, 1, 1, 1, 1, 1, D("5.00"), "approved", None, when),
            ("R-2", 20250101, 1, 1, 1, 1, 1, D("6.00"), None, None, when)]
    schema = ("payment_reference string, date_id int, customer_id long, merchant_id long, wallet_id long, "
              "payment_method_id int, currency_id short, amount decimal(14,2), status string, decline_reason string, "
              "last_updated timestamp_ntz")
    path = f"{scratch_dir}/delivered.parquet"
    spark.createDataFrame(rows, schema).write.parquet(path)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    staged = stage_file(wh, path, STG_PAYMENT).collect()
    assert [(r["payment_reference"], r["is_refund"], r["is_deleted"]) for r in staged] == [("R-1", False, False)]
    quarantined = wh.read("quarantine_stg_payment").collect()
    assert [(r["payment_reference"], r["rules"]) for r in quarantined] == [("R-2", "required:status")]
