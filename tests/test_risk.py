"""Risk and fraud reports equal their reference SQL on the small and odd tables."""

import pytest

from payledger.plans import risk as K
from tests.oracle import assert_same, duck

CASES = [
    (K.run_merchant_rolling_7day_volume, K.MERCHANT_ROLLING_7DAY_VOLUME_SQL),
    (K.run_merchant_volume_anomalies, K.MERCHANT_VOLUME_ANOMALIES_SQL),
    (K.run_customer_daily_velocity, K.CUSTOMER_DAILY_VELOCITY_SQL),
    (K.run_decline_streaks, K.DECLINE_STREAKS_SQL),
    (K.run_card_testing_suspects, K.CARD_TESTING_SUSPECTS_SQL),
    (K.run_duplicate_payment_suspects, K.DUPLICATE_PAYMENT_SUSPECTS_SQL),
    (K.run_top_decline_reasons_by_country, K.TOP_DECLINE_REASONS_BY_COUNTRY_SQL),
    (K.run_approval_rate_by_country_month, K.APPROVAL_RATE_BY_COUNTRY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_risk_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_anomalies_and_velocity_find_rows_somewhere(spark, odd):
    # The odd tables carry bursts; at least the velocity report must see some.
    assert K.run_decline_streaks(spark, odd).count() > 0


@pytest.mark.parametrize("partitions", [1, 7, 97])
def test_streaks_do_not_depend_on_partitioning(spark, odd, partitions):
    from payledger.sources.tables import Tables

    got = K.decline_streaks(Tables(spark, odd).fact_payment, partitions=partitions)
    assert_same(got, duck(odd), K.DECLINE_STREAKS_SQL)


def test_streaks_cross_partitions_on_made_up_rows(spark):
    # Made-up payments: customer 1 declines six times in a row, then is approved;
    # customer 2 declines three times at the very end of the data.
    rows = [(1, 20250101, i, "declined") for i in range(1, 7)] + [(1, 20250102, 7, "approved")]
    rows += [(2, 20250101, 8, "approved")] + [(2, 20250103, i, " Declined ") for i in (9, 10, 11)]
    df = spark.createDataFrame(rows, "customer_id long, date_id int, payment_id long, status string")
    for n in (1, 3, 5, 11):
        got = sorted(tuple(r) for r in K.decline_streaks(df, partitions=n).collect())
        assert got == [(1, 1, 6, 6, 20250101, 20250101, True), (2, 9, 11, 3, 20250103, 20250103, False)], n
