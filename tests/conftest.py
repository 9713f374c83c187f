"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from payledger.session import local_session

TABLE_NAMES = (
    "dim_country dim_currency dim_customer dim_merchant dim_wallet fact_payment fact_fees "
    "fact_dispute fact_transfer fact_wallet_balance_daily stg_payment stg_fees "
    "fact_settlement stg_fact_rows stg_payment_log stg_fees_log"
).split()


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="payledger-test-")
    session = local_session(checkpoint_dir=os.path.join(scratch, "checkpoints"), cores=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="payledger-case-")
