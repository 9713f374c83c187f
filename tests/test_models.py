"""Learned jobs evaluated on held-out data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from payledger.plans import models as ML
from payledger.sources.tables import Tables


def _auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_dispute_scores_rank_held_out_disputes_above_chance(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = ML.run_dispute_risk_model(spark, base)
    held = [(r["score"], r["disputed"]) for r in scored.where("split = 'holdout'").select("score", "disputed").collect()]
    assert held and all(0.0 <= s <= 1.0 for s, _ in held)
    auc = _auc(held)
    assert auc is not None and auc > 0.55, auc


def test_disputes_opened_after_the_training_period_do_not_change_scores(spark, small):
    t = Tables(spark, small)
    cut = 20250701
    early = t.fact_dispute.where(F.col("opened_date_id") < cut)
    late = t.fact_payment.where(F.col("payment_id") % 3 == 0).join(early, "payment_id", "left_anti")
    late = late.select("payment_id", F.lit(cut).alias("opened_date_id"))
    rows = early.select("payment_id", "opened_date_id")
    before, after = (
        {r["payment_id"]: r for r in ML.dispute_risk_model(t.fact_payment, d, t.dim_merchant, t.dim_customer, cut).collect()}
        for d in (rows, rows.unionByName(late))
    )
    assert before.keys() == after.keys()
    assert all(abs(before[i]["score"] - after[i]["score"]) < 1e-6 for i in before)
    assert sum(r["disputed"] for r in after.values()) > sum(r["disputed"] for r in before.values())


def _approved(spark, rows):
    return spark.createDataFrame(
        [(m, c, d, a, s) for m, c, d, a, s in rows], "merchant_id bigint, currency_id smallint, date_id int, amount double, status string"
    )


def test_forecast_keeps_currencies_apart_and_knows_new_merchants(spark):
    rows = [(1, 1, 20250106 + 7 * w, 10.0, "approved") for w in range(3)]  # three Mondays
    rows += [(1, 2, 20250120, 600.0, "approved"), (1, 2, 20250120, 999.0, "declined")]
    rows += [(2, 1, 20250119, 8.0, "approved"), (2, 1, 20250120, 4.0, "approved"), (3, 1, None, 1.0, "approved")]
    out = ML.merchant_volume_forecast(_approved(spark, rows), horizon_days=7, history_weeks=2)
    got = {(r["merchant_id"], r["currency_id"], r["date_id"]): (r["forecast_count"], r["forecast_amount"]) for r in out.collect()}
    assert len(got) == 3 * 7
    assert got[1, 1, 20250127] == (1.0, 10.0)  # a Monday in each of the last two weeks
    assert got[1, 2, 20250127] == (0.5, 300.0)  # one Monday of two
    assert got[1, 1, 20250126] == (0.0, 0.0)
    assert got[2, 1, 20250127] == (1.0, 4.0) and got[2, 1, 20250126] == (1.0, 8.0)  # began on the last Sunday
    assert got[2, 1, 20250122] == (1.0, 6.0)  # has had no Wednesday yet
    assert ML.merchant_volume_forecast(_approved(spark, [])).count() == 0


def test_forecast_beats_the_last_week_repeated(spark):
    # The few mistyped, huge amounts would decide the squared error alone.
    payments = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).fact_payment.where("status = 'approved' AND amount < 100000")
    last = payments.agg(F.max("date_id")).first()[0]
    cut = dt.date(last // 10000, last // 100 % 100, last % 100) - dt.timedelta(days=28)
    as_of = int(f"{cut:%Y%m%d}")
    keys = ["merchant_id", "currency_id", "date_id"]
    actual = payments.where(f"date_id > {as_of}").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("double").alias("amt"))
    by_mean, by_week = (ML.merchant_volume_forecast(payments, history_weeks=w, as_of=as_of) for w in (8, 1))
    assert by_mean.select(*keys[:2]).distinct().count() * 28 == by_mean.count()

    def errors(forecast):
        gap = forecast.join(actual, keys, "left").fillna({"n": 0, "amt": 0.0})
        return gap.agg(F.avg(F.pow(F.col("forecast_count") - F.col("n"), 2)), F.avg(F.pow(F.col("forecast_amount") - F.col("amt"), 2))).first()

    assert all(mean < week for mean, week in zip(errors(by_mean), errors(by_week)))
