"""Balance reports and as-of lookups equal their reference SQL."""

import pytest

from payledger.plans import balances as B
from tests.oracle import assert_same, duck

CASES = [
    (B.run_balance_snapshot_conflicts, B.BALANCE_SNAPSHOT_CONFLICTS_SQL),
    (B.run_balance_anomalies, B.BALANCE_ANOMALIES_SQL),
    (B.run_month_end_balances, B.MONTH_END_BALANCES_SQL),
    (B.run_payment_balance_as_of, B.PAYMENT_BALANCE_AS_OF_SQL),
    (B.run_balance_movement_vs_transfers, B.BALANCE_MOVEMENT_VS_TRANSFERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_balances_match_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)
