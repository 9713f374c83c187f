"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.schema import MONEY_TOTAL, RATE

APPROVED = "approved"
DECLINED = "declined"
REVERSED = "reversed"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(date_key) -> Column:
    """A ``yyyymmdd`` integer day key as a date; null when it is not a real day."""
    return F.try_to_date(col(date_key).cast("string"), "yyyyMMdd")


def day_number(date_key) -> Column:
    """Days from 1970-01-01 to a day key; null when it is not a real day."""
    return F.datediff(day_of(date_key), F.lit("1970-01-01").cast("date"))


def month_of(date_key) -> Column:
    """The ``yyyymm`` month of a ``yyyymmdd`` day key."""
    return F.floor(col(date_key) / F.lit(100)).cast("int")


def day_key(date) -> Column:
    """A date as its ``yyyymmdd`` integer key."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_end(month_key) -> Column:
    """The last calendar day of a ``yyyymm`` month key, as a date."""
    m = col(month_key)
    return F.last_day(F.make_date(F.floor(m / 100).cast("int"), (m % 100).cast("int"), F.lit(1)))


def rate(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half-up to four places; null on a zero divisor.

    The numerator is widened to an exact decimal before dividing, so the
    result never passes through floating point.
    """
    d = col(denominator)
    return F.when(d == 0, F.lit(None).cast(RATE)).otherwise(
        (col(numerator).cast("decimal(20,2)") / d.cast("decimal(20,2)")).cast(RATE)
    )


def count_rate(numerator, denominator) -> Column:
    """Ratio of two counts rounded half-up to four places; null on a zero divisor."""
    d = col(denominator)
    return F.when(d == 0, F.lit(None).cast(RATE)).otherwise(
        (col(numerator).cast("decimal(20,0)") / d).cast(RATE)
    )


def money_sum(c) -> Column:
    """Exact decimal sum, 0.00 over nothing."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_TOTAL)


def money_total(c) -> Column:
    """Exact decimal sum, null over nothing (or only nulls)."""
    return F.sum(col(c)).cast(MONEY_TOTAL)


def status_is(word: str, c="status") -> Column:
    """Exact status comparison (case and spaces count); false for null."""
    return F.coalesce(col(c) == F.lit(word), F.lit(False))


def cleaned(c) -> Column:
    """Text trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(col(c)))


def cleaned_status_is(word: str, c="status") -> Column:
    return F.coalesce(cleaned(c) == F.lit(word), F.lit(False))


def cleaned_reason(c="decline_reason") -> Column:
    """Decline reason trimmed and lower-cased; 'unknown' when null or empty."""
    r = cleaned(c)
    return F.when(r.isNull() | (r == ""), F.lit("unknown")).otherwise(r)


def _field(value: Column) -> Column:
    # Length-prefixed rendering: no two different value lists render alike,
    # and a null is distinct from every text, including the empty one.
    s = value.cast("string")
    return F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))


def row_fingerprint(*values) -> Column:
    """SHA-256 of the values' length-prefixed text; equal exactly when every value is equal.

    Nulls are marked, so a null differs from every text, and the length
    prefix keeps values from running into each other when columns swap.
    """
    return F.sha2(F.concat_ws("|", *[_field(col(v)) for v in values]), 256)


def fingerprint(reference) -> Column:
    """Row fingerprint over a payment's reference and its ten payload columns.

    A null decline reason counts as empty text and flags render as 0/1, as in
    the reconciliation rule.
    """
    return row_fingerprint(
        col(reference),
        F.col("date_id"),
        F.col("customer_id"),
        F.col("merchant_id"),
        F.col("wallet_id"),
        F.col("payment_method_id"),
        F.col("currency_id"),
        F.col("amount").cast("decimal(14,2)"),
        F.col("status"),
        F.coalesce(F.col("decline_reason"), F.lit("")),
        F.when(F.col("is_refund"), F.lit(1)).when(~F.col("is_refund"), F.lit(0)),
    )
