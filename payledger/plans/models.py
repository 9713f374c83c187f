"""Learned jobs for fraud monitoring and liquidity planning.

* ``dispute_risk_model`` learns from past approved payments which ones draw
  disputes and scores later ones.  It learns only from what was known when the
  training period ended.  The model is Spark ML's logistic regression, trained
  with distributed tree aggregation over the feature rows.
* ``merchant_volume_forecast`` forecasts each merchant's daily approved count
  and amount per currency for the next four weeks by weekday means over the
  trailing eight weeks, from one aggregate over the payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.functions.exprs import APPROVED, cleaned, day_key, day_of, status_is
from payledger.plans.merchants import normalised_risk_tier
from payledger.session import ensure_checkpoint_dir
from payledger.sources.tables import Tables


def _dispute_features(payments: DataFrame, disputes: DataFrame, merchants: DataFrame, customers: DataFrame) -> DataFrame:
    p = payments.where(status_is(APPROVED)).select(
        "payment_id", "merchant_id", "customer_id", "date_id", "amount", "payment_method_id", "is_refund"
    )
    opened = disputes.groupBy("payment_id").agg(F.min("opened_date_id").alias("first_opened"), F.lit(True).alias("disputed"))
    m = merchants.select("merchant_id", normalised_risk_tier().alias("risk_tier"), F.coalesce(cleaned("industry"), F.lit("none")).alias("industry"))
    c = customers.select("customer_id", cleaned("kyc_level").alias("kyc_level"), cleaned("kyc_status").alias("kyc_status"), "is_active")
    return (
        p.join(opened, "payment_id", "left")
        .join(m, "merchant_id", "left")
        .join(c, "customer_id", "left")
        .fillna({"disputed": False, "risk_tier": "unknown", "industry": "unknown", "kyc_level": "unknown", "kyc_status": "unknown"})
        .withColumn("log_amount", F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))))
        .withColumn("refund", F.coalesce(F.col("is_refund"), F.lit(False)).cast("double"))
        .withColumn("inactive", F.coalesce(~F.col("is_active"), F.lit(False)).cast("double"))
        .withColumn("method", F.coalesce(F.col("payment_method_id").cast("string"), F.lit("unknown")))
    )


def dispute_risk_model(
    payments: DataFrame,
    disputes: DataFrame,
    merchants: DataFrame,
    customers: DataFrame,
    holdout_from: int | None = None,
) -> DataFrame:
    """Score approved payments by their learned probability of being disputed.

    Payments dated before ``holdout_from`` (default: the first day of the last
    quarter of the covered months) train the model; all approved payments are
    scored, with ``split`` telling training rows from held-out ones.  Training
    knows only the disputes opened before ``holdout_from``; ``disputed`` in the
    result counts later ones too.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    if holdout_from is None:
        month = F.floor(F.col("date_id") / 100).alias("m")
        months = payments.where(status_is(APPROVED) & F.col("date_id").isNotNull()).select(month).distinct().orderBy("m").collect()
        cut = months[int(len(months) * 0.75)]["m"] if months else 0
        holdout_from = int(cut) * 100 + 1
    trains = F.coalesce(F.col("date_id") < holdout_from, F.lit(False))
    known = F.coalesce(F.col("first_opened") < holdout_from, F.lit(False)).cast("double")
    feats = (
        _dispute_features(payments, disputes, merchants, customers)
        .withColumn("split", F.when(trains, "train").otherwise("holdout"))
        .withColumn("label", known)
        .checkpoint(eager=True)
    )
    train = feats.where(F.col("split") == "train")
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    # A merchant's dispute rate over the training period, smoothed toward the overall one; a training row's own label is left out of it.
    per_merchant = train.groupBy("merchant_id").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("rows"))
    own = (F.col("split") == "train").cast("double")
    rate = (F.col("bad") - own * F.col("label") + 20 * overall) / (F.col("rows") - own + 20)
    feats = feats.join(per_merchant, "merchant_id", "left").withColumn("merchant_rate", F.coalesce(rate, F.lit(overall))).checkpoint(eager=True)
    cats = ["risk_tier", "industry", "kyc_level", "kyc_status", "method"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=["log_amount", "refund", "inactive", "merchant_rate", *[f"{c}_oh" for c in cats]], outputCol="features"
        )
    )
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01))
    scored = Pipeline(stages=stages).fit(feats.where(F.col("split") == "train")).transform(feats)
    return scored.select(
        "payment_id",
        "merchant_id",
        "date_id",
        "split",
        "disputed",
        vector_to_array("probability")[1].alias("score"),
    )


def merchant_volume_forecast(payments: DataFrame, horizon_days: int = 28, history_weeks: int = 8, as_of: int | None = None) -> DataFrame:
    """Daily approved count and amount per merchant and currency for the ``horizon_days`` after ``as_of``.

    The forecast for a day is the mean of the same weekday over the trailing
    ``history_weeks`` weeks up to ``as_of`` (default: the last day with
    payments), days without payments counting as zero.  Days before a
    merchant's first payment don't count; a weekday that a new merchant hasn't
    had yet gets the mean of all its days.
    """
    day = day_of("date_id")
    approved = payments.where(status_is(APPROVED) & day.isNotNull())
    if as_of is None:
        last = approved.agg(F.max(day)).first()[0]
        if last is None:
            return payments.sparkSession.createDataFrame(
                [], "merchant_id bigint, currency_id smallint, date_id int, forecast_count double, forecast_amount double"
            )
    else:
        last = dt.date(as_of // 10000, as_of // 100 % 100, as_of % 100)
        approved = approved.where(F.col("date_id") <= as_of)
    window_days = 7 * history_weeks
    ago = F.date_diff(F.lit(last), day)

    def by_weekday(value: Column) -> Column:
        """Sums of the trailing weeks by weekday, beginning with that of the last day and going back."""
        return F.array(*(F.sum(F.when((ago < window_days) & (ago % 7 == back), value).otherwise(F.lit(0))).cast("double") for back in range(7)))

    totals = approved.groupBy("merchant_id", "currency_id").agg(
        F.max(ago).alias("age"), by_weekday(F.lit(1)).alias("counts"), by_weekday(F.coalesce("amount", F.lit(0))).alias("amounts")
    )
    age = F.least(F.max("age").over(Window.partitionBy("merchant_id")), F.lit(window_days - 1))
    future = totals.withColumn("age", age).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    back = F.pmod(-F.col("ahead"), F.lit(7))
    weeks = F.floor((F.col("age") - back) / 7) + 1

    def mean(sums: str) -> Column:
        whole = F.aggregate(sums, F.lit(0.0), lambda total, x: total + x)
        return F.when(weeks > 0, F.get(sums, back) / weeks).otherwise(whole / (F.col("age") + 1))

    return future.select(
        "merchant_id",
        "currency_id",
        day_key(F.date_add(F.lit(last), F.col("ahead"))).alias("date_id"),
        mean("counts").alias("forecast_count"),
        mean("amounts").alias("forecast_amount"),
    )


def run_dispute_risk_model(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dispute_risk_model(t.fact_payment, t.fact_dispute, t.dim_merchant, t.dim_customer)


def run_merchant_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    return merchant_volume_forecast(Tables(spark, base).fact_payment)
