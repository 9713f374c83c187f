"""The reporting cube behind the dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import count_rate
from payledger.schema import MONEY_TOTAL
from payledger.session import new_run_dir
from payledger.sources.store import Warehouse
from payledger.sources.tables import Tables

#: From the highest bit of ``totalled`` to the lowest.
DIMENSIONS = ["payment_method_id", "industry", "country_code", "month"]


def payment_cube(payments: DataFrame, fees: DataFrame, customers: DataFrame, countries: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments, payers, gross and fees per currency for each of the 16 ways to keep or total the dimensions.

    Payments are added up by customer, merchant, method and month first.  Only that smaller table meets the
    dimensions and is copied for the 16 ways.
    """
    charged = fees.groupBy("payment_id").agg(F.sum("fee_amount").alias("fees"))
    approved = F.col("status") == "approved"
    grain = ["currency_id", "customer_id", "merchant_id", "payment_method_id", F.floor(F.col("date_id") / 100).cast("int").alias("month")]
    small = payments.join(charged, "payment_id", "left").groupBy(*grain).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(approved).alias("approved"),
        F.sum(F.when(approved, F.col("amount"))).alias("gross"),
        F.sum("fees").alias("fees"),
    )
    lands = customers.select("customer_id", "country_id").join(countries.select("country_id", "country_code"), "country_id").drop("country_id")
    wide = small.join(lands, "customer_id", "left").join(merchants.select("merchant_id", "industry"), "merchant_id", "left")
    ways = [["currency_id", *kept] for n in range(5) for kept in combinations(DIMENSIONS, n)]
    cube = wide.groupingSets([[F.col(c) for c in way] for way in ways], "currency_id", *DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("attempts").alias("attempts"),
        F.sum("approved").alias("approved"),
        F.count_distinct("customer_id").alias("payers"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(MONEY_TOTAL).alias("gross_approved"),
        F.coalesce(F.sum("fees"), F.lit(0)).cast(MONEY_TOTAL).alias("total_fees"),
    )
    rate = count_rate("approved", "attempts").alias("approval_rate")
    return cube.select(
        "totalled", "currency_id", "month", "country_code", "industry", "payment_method_id", "attempts", "approved", rate, "payers", "gross_approved", "total_fees"
    )


def run_payment_cube(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    cube = payment_cube(t.fact_payment, t.fact_fees, t.dim_customer, t.dim_country, t.dim_merchant)
    return Warehouse(spark, new_run_dir(spark, "payment_cube")).write(cube, "payment_cube")


PAYMENT_CUBE_SQL = """
WITH f AS (SELECT payment_id, SUM(fee_amount) AS fees FROM fact_fees GROUP BY 1),
p AS (SELECT p.currency_id, p.date_id // 100 AS month, country_code, industry, payment_method_id, customer_id, status = 'approved' AS ok, amount, fees
      FROM fact_payment p LEFT JOIN f USING (payment_id) LEFT JOIN dim_customer c USING (customer_id)
      LEFT JOIN dim_country l ON l.country_id = c.country_id LEFT JOIN dim_merchant m USING (merchant_id))
SELECT GROUPING(payment_method_id, industry, country_code, month)::INT AS totalled, currency_id, month::INT AS month, country_code, industry,
       payment_method_id, COUNT(*)::BIGINT AS attempts, COUNT(*) FILTER (WHERE ok)::BIGINT AS approved,
       CAST(((20000 * COUNT(*) FILTER (WHERE ok) + COUNT(*)) // (2 * COUNT(*))) * 0.0001 AS DECIMAL(10,4)) AS approval_rate,
       COUNT(DISTINCT customer_id)::BIGINT AS payers,
       COALESCE(SUM(amount) FILTER (WHERE ok), 0)::DECIMAL(38,2) AS gross_approved, COALESCE(SUM(fees), 0)::DECIMAL(38,2) AS total_fees
FROM p GROUP BY currency_id, CUBE (payment_method_id, industry, country_code, month)
"""
