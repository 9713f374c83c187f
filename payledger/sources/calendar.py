"""The calendar dimension, generated rather than typed in."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.exprs import day_key, day_of
from payledger.sources.store import Warehouse
from payledger.sources.tables import Tables
from payledger.session import new_run_dir


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: key, date, day, month, quarter, year."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(max(days, 0)).select(
        day_key(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        F.month(d).cast("tinyint").alias("month"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
    )


def key_to_date(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def day_key_uses(tables: dict[str, DataFrame]) -> DataFrame:
    """Every different day key with its ``table_name``, ``column_name`` and whether it is ``valid``; one scan for each table."""
    found = []
    for name, df in tables.items():
        columns = [c for c in df.columns if c == "date_id" or c.endswith("_date_id")]
        if columns:
            keys = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("date_id")) for c in columns))
            used = df.select(F.explode(keys).alias("key")).select(F.lit(name).alias("table_name"), "key.*")
            found.append(used.where("date_id is not null").distinct())
    return reduce(DataFrame.unionByName, found).withColumn("valid", day_of("date_id").isNotNull())


def load_calendar(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the calendar for all whole years that the tables' day keys refer to.

    Keys that are no calendar day are kept in ``review_day_keys``.  Without any valid key the calendar is empty.
    """
    uses = wh.write(day_key_uses(tables), "day_keys")
    wh.write(uses.where("not valid").drop("valid"), "review_day_keys")
    first, last = uses.where("valid").agg(F.min("date_id"), F.max("date_id")).first()
    if first is None:
        return wh.write(build_calendar(wh.spark, dt.date(2000, 1, 1), dt.date(1999, 12, 31)), "dim_date")
    return wh.write(build_calendar(wh.spark, dt.date(first // 10000, 1, 1), dt.date(last // 10000, 12, 31)), "dim_date")


#: Tables whose day keys the calendar must know.
DATED = (
    "dim_customer dim_wallet fact_payment fact_fees fact_settlement fact_dispute fact_transfer "
    "fact_wallet_balance_daily stg_payment stg_fees stg_fact_rows stg_payment_log stg_fees_log"
).split()


def run_load_calendar(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return load_calendar(Warehouse(spark, new_run_dir(spark, "load_calendar")), {name: t[name] for name in DATED})
