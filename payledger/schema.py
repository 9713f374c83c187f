"""Declared table specs of the warehouse.

Each table has a fixed, declared schema: nothing is inferred from files.  The
spec also carries the rules a relational host would enforce on write (required
columns, text limits, primary and natural keys, references) so that the
integrity jobs can check them as set-based Spark jobs, and the physical layout
used when a fact table is written (month partitions and sort keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(10, 4)
MONEY_TOTAL = T.DecimalType(38, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique_keys: tuple[str, ...] = ()
    day_keys: tuple[str, ...] = ()
    month_from: str | None = None
    sort_by: tuple[str, ...] = ()
    money_column: str | None = None
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _s(name, limit=20, nullable=False):
    return Column(name, T.StringType(), nullable, limit)


def _i(name, nullable=False):
    return Column(name, T.IntegerType(), nullable)


def _l(name, nullable=False):
    return Column(name, T.LongType(), nullable)


def _h(name, nullable=False):
    return Column(name, T.ShortType(), nullable)


def _m(name, nullable=False):
    return Column(name, MONEY, nullable)


def _b(name, nullable=False):
    return Column(name, T.BooleanType(), nullable)


def _ts(name, nullable=False):
    return Column(name, T.TimestampNTZType(), nullable)


DIM_DATE = TableSpec(
    "dim_date",
    (
        _i("date_id"),
        Column("full_date", T.DateType()),
        Column("day", T.ByteType()),
        Column("month", T.ByteType()),
        Column("quarter", T.ByteType()),
        Column("year", T.ShortType()),
    ),
    ("date_id",),
)

DIM_COUNTRY = TableSpec(
    "dim_country",
    (_h("country_id"), _s("country_code", 2), _s("country_name", 80)),
    ("country_id",),
    unique_keys=("country_code",),
)

DIM_CURRENCY = TableSpec(
    "dim_currency",
    (_h("currency_id"), _s("currency_code", 3)),
    ("currency_id",),
    unique_keys=("currency_code",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        _l("customer_id"),
        _s("customer_type"),
        _i("created_date_id"),
        _s("kyc_level"),
        _s("kyc_status"),
        _b("is_active"),
        _h("country_id"),
    ),
    ("customer_id",),
    foreign_keys=(ForeignKey("country_id", "dim_country", "country_id"),),
    day_keys=("created_date_id",),
    month_from="created_date_id",
    defaults={"is_active": True},
)

DIM_MERCHANT = TableSpec(
    "dim_merchant",
    (
        _l("merchant_id"),
        _s("merchant_name", 120),
        _s("industry", 60, nullable=True),
        _s("onboarding_status"),
        _s("risk_tier"),
        _h("country_id"),
    ),
    ("merchant_id",),
    foreign_keys=(ForeignKey("country_id", "dim_country", "country_id"),),
)

DIM_WALLET = TableSpec(
    "dim_wallet",
    (
        _l("wallet_id"),
        _l("customer_id"),
        _h("currency_id"),
        _i("opened_date_id"),
        _s("wallet_status"),
    ),
    ("wallet_id",),
    foreign_keys=(
        ForeignKey("customer_id", "dim_customer", "customer_id"),
        ForeignKey("currency_id", "dim_currency", "currency_id"),
    ),
    day_keys=("opened_date_id",),
    month_from="opened_date_id",
)

FACT_PAYMENT = TableSpec(
    "fact_payment",
    (
        _l("payment_id"),
        _i("date_id"),
        _l("customer_id"),
        _l("merchant_id"),
        _l("wallet_id"),
        _i("payment_method_id"),
        _h("currency_id"),
        _m("amount"),
        _s("status"),
        _s("decline_reason", 80, nullable=True),
        _b("is_refund"),
        _s("reference", 80, nullable=True),
        _b("is_deleted"),
    ),
    ("payment_id",),
    foreign_keys=(
        ForeignKey("customer_id", "dim_customer", "customer_id"),
        ForeignKey("merchant_id", "dim_merchant", "merchant_id"),
        ForeignKey("wallet_id", "dim_wallet", "wallet_id"),
        ForeignKey("currency_id", "dim_currency", "currency_id"),
    ),
    day_keys=("date_id",),
    month_from="date_id",
    sort_by=("merchant_id", "date_id"),
    money_column="amount",
    defaults={"is_refund": False, "is_deleted": False},
)

FACT_FEES = TableSpec(
    "fact_fees",
    (_l("fee_id"), _l("payment_id"), _i("date_id"), _s("fee_type", 30), _m("fee_amount")),
    ("fee_id",),
    foreign_keys=(ForeignKey("payment_id", "fact_payment", "payment_id"),),
    day_keys=("date_id",),
    month_from="date_id",
    sort_by=("payment_id",),
    money_column="fee_amount",
)

FACT_DISPUTE = TableSpec(
    "fact_dispute",
    (
        _l("dispute_id"),
        _l("payment_id"),
        _i("opened_date_id"),
        _i("closed_date_id", nullable=True),
        _s("dispute_type", 30),
        _s("dispute_status"),
        _m("dispute_amount"),
    ),
    ("dispute_id",),
    foreign_keys=(ForeignKey("payment_id", "fact_payment", "payment_id"),),
    day_keys=("opened_date_id", "closed_date_id"),
    month_from="opened_date_id",
    sort_by=("payment_id",),
    money_column="dispute_amount",
)

FACT_TRANSFER = TableSpec(
    "fact_transfer",
    (
        _l("transfer_id"),
        _i("date_id"),
        _l("from_wallet_id"),
        _l("to_wallet_id"),
        _h("currency_id"),
        _m("amount"),
        _s("transfer_type", 30),
        _s("status"),
        _s("reference", 80, nullable=True),
    ),
    ("transfer_id",),
    foreign_keys=(
        ForeignKey("from_wallet_id", "dim_wallet", "wallet_id"),
        ForeignKey("to_wallet_id", "dim_wallet", "wallet_id"),
        ForeignKey("currency_id", "dim_currency", "currency_id"),
    ),
    day_keys=("date_id",),
    month_from="date_id",
    sort_by=("from_wallet_id",),
    money_column="amount",
)

FACT_WALLET_BALANCE_DAILY = TableSpec(
    "fact_wallet_balance_daily",
    (_l("wallet_id"), _i("date_id"), _m("ending_balance"), _m("available_balance")),
    ("wallet_id", "date_id"),
    foreign_keys=(ForeignKey("wallet_id", "dim_wallet", "wallet_id"),),
    day_keys=("date_id",),
    month_from="date_id",
    sort_by=("wallet_id", "date_id"),
    money_column="ending_balance",
)

DERIVED_SETTLEMENT = TableSpec(
    "derived_settlement",
    (
        _l("settlement_id"),
        _l("merchant_id"),
        _i("date_id"),
        _h("currency_id"),
        Column("payment_count", T.LongType()),
        Column("gross_amount", MONEY_TOTAL),
        Column("total_fees", MONEY_TOTAL),
        Column("net_amount", MONEY_TOTAL),
    ),
    ("settlement_id",),
    foreign_keys=(
        ForeignKey("merchant_id", "dim_merchant", "merchant_id"),
        ForeignKey("currency_id", "dim_currency", "currency_id"),
    ),
    day_keys=("date_id",),
    month_from="date_id",
    sort_by=("merchant_id", "date_id"),
    money_column="net_amount",
)

FACT_SETTLEMENT = TableSpec(
    "fact_settlement",
    (
        _l("settlement_id"),
        _i("date_id"),
        _l("merchant_id"),
        _h("currency_id"),
        _m("gross_amount"),
        _m("total_fees"),
        _m("net_amount"),
        _s("settlement_status"),
        _s("settlement_reference", 80, nullable=True),
    ),
    ("settlement_id",),
    foreign_keys=(
        ForeignKey("merchant_id", "dim_merchant", "merchant_id"),
        ForeignKey("currency_id", "dim_currency", "currency_id"),
    ),
    day_keys=("date_id",),
    month_from="date_id",
    sort_by=("merchant_id", "date_id"),
    money_column="net_amount",
)

DIM_PAYMENT_METHOD = TableSpec(
    "dim_payment_method", (_i("payment_method_id"), _s("payment_method", 30)), ("payment_method_id",), unique_keys=("payment_method",)
)

STG_PAYMENT = TableSpec(
    "stg_payment",
    (
        _s("payment_reference", 80),
        _i("date_id"),
        _l("customer_id"),
        _l("merchant_id"),
        _l("wallet_id"),
        _i("payment_method_id"),
        _h("currency_id"),
        _m("amount"),
        _s("status"),
        _s("decline_reason", 80, nullable=True),
        _b("is_refund"),
        _ts("last_updated"),
        _b("is_deleted"),
    ),
    ("payment_reference",),
    defaults={"is_refund": False, "is_deleted": False},
)

STG_FEES = TableSpec(
    "stg_fees",
    (
        _s("payment_reference", 80),
        _i("date_id"),
        _s("fee_type", 30),
        _m("fee_amount"),
        _ts("last_updated"),
        _b("is_deleted"),
    ),
    ("payment_reference", "fee_type"),
    defaults={"is_deleted": False},
)

# Delivered rows of several facts in one table: each row fills the columns of the fact it names.
STG_FACT_ROWS = TableSpec(
    "stg_fact_rows",
    tuple(
        {
            c.name: Column(c.name, c.dtype, True, c.max_len)
            for c in (_s("table_name", 30), *FACT_TRANSFER.columns, *FACT_DISPUTE.columns, *FACT_WALLET_BALANCE_DAILY.columns)
        }.values()
    ),
    (),
)

# Every change of every payment and of every fee, with the delivery that brought it.
STG_PAYMENT_LOG = TableSpec("stg_payment_log", (_l("change_id"), _i("delivery_no"), *STG_PAYMENT.columns), ("change_id",))
STG_FEES_LOG = TableSpec("stg_fees_log", (_l("change_id"), _i("delivery_no"), *STG_FEES.columns), ("change_id",))

ETL_WATERMARK = TableSpec(
    "etl_watermark",
    (_s("process_name", 50), _ts("last_run_at", nullable=True)),
    ("process_name",),
)

DIMENSIONS = (DIM_COUNTRY, DIM_CURRENCY, DIM_CUSTOMER, DIM_MERCHANT, DIM_WALLET)
FACTS = (FACT_PAYMENT, FACT_FEES, FACT_DISPUTE, FACT_TRANSFER, FACT_WALLET_BALANCE_DAILY)
STAGING = (STG_PAYMENT, STG_FEES)
LOADED = DIMENSIONS + FACTS
CHECKED = LOADED + STAGING

TABLES = {t.name: t for t in (DIM_DATE, DIM_PAYMENT_METHOD) + CHECKED + (DERIVED_SETTLEMENT, FACT_SETTLEMENT, STG_FACT_ROWS, STG_PAYMENT_LOG, STG_FEES_LOG, ETL_WATERMARK)}

# Payload columns a payment change overwrites, in the order of the fact.
PAYMENT_PAYLOAD = (
    "date_id",
    "customer_id",
    "merchant_id",
    "wallet_id",
    "payment_method_id",
    "currency_id",
    "amount",
    "status",
    "decline_reason",
    "is_refund",
)

PAYMENT_BOOKMARK = "payment_etl"
FEES_BOOKMARK = "fees_etl"
