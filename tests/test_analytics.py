"""Each analytic report equals its reference SQL on the small and the odd tables."""

import pytest

from payledger.plans import customers as C
from payledger.plans import disputes as D
from payledger.plans import merchants as M
from payledger.plans import transfers as T
from tests.oracle import assert_same, duck

CASES = [
    (M.run_approval_rate_by_merchant_method, M.APPROVAL_RATE_BY_MERCHANT_METHOD_SQL),
    (M.run_merchant_monthly_statement, M.MERCHANT_MONTHLY_STATEMENT_SQL),
    (M.run_merchant_risk_scorecard, M.MERCHANT_RISK_SCORECARD_SQL),
    (M.run_decline_reasons_by_merchant, M.DECLINE_REASONS_BY_MERCHANT_SQL),
    (M.run_merchant_revenue_by_month_currency, M.MERCHANT_REVENUE_BY_MONTH_CURRENCY_SQL),
    (M.run_fee_breakdown_by_type_month, M.FEE_BREAKDOWN_BY_TYPE_MONTH_SQL),
    (M.run_effective_fee_rate_by_merchant, M.EFFECTIVE_FEE_RATE_BY_MERCHANT_SQL),
    (M.run_refund_rate_by_merchant, M.REFUND_RATE_BY_MERCHANT_SQL),
    (M.run_top_merchants_by_month, M.TOP_MERCHANTS_BY_MONTH_SQL),
    (M.run_namesake_merchants, M.NAMESAKE_MERCHANTS_SQL),
    (M.run_status_mix_by_method, M.STATUS_MIX_BY_METHOD_SQL),
    (C.run_customer_spend_by_kyc, C.CUSTOMER_SPEND_BY_KYC_SQL),
    (C.run_unverified_kyc_payments, C.UNVERIFIED_KYC_PAYMENTS_SQL),
    (C.run_inactive_wallet_payments, C.INACTIVE_WALLET_PAYMENTS_SQL),
    (C.run_wallet_owner_mismatch, C.WALLET_OWNER_MISMATCH_SQL),
    (C.run_cohort_retention_by_signup_month, C.COHORT_RETENTION_BY_SIGNUP_MONTH_SQL),
    (C.run_customer_lifetime_summary, C.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (C.run_daily_kpi_summary, C.DAILY_KPI_SUMMARY_SQL),
    (D.run_dispute_outcomes_by_merchant, D.DISPUTE_OUTCOMES_BY_MERCHANT_SQL),
    (D.run_open_dispute_exposure, D.OPEN_DISPUTE_EXPOSURE_SQL),
    (D.run_dispute_resolution_days, D.DISPUTE_RESOLUTION_DAYS_SQL),
    (T.run_transfer_flows_by_day_type, T.TRANSFER_FLOWS_BY_DAY_TYPE_SQL),
    (T.run_wallet_net_transfer_flow, T.WALLET_NET_TRANSFER_FLOW_SQL),
    (T.run_failed_transfer_rate_by_wallet, T.FAILED_TRANSFER_RATE_BY_WALLET_SQL),
    (T.run_round_trip_transfers, T.ROUND_TRIP_TRANSFERS_SQL),
    (T.run_transfer_velocity_by_wallet, T.TRANSFER_VELOCITY_BY_WALLET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)
