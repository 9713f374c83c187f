"""Graph jobs against brute-force Python versions; approximate jobs against their error bounds."""

import math
from collections import defaultdict

import duckdb
import pytest

from payledger.operators.graph import connected_components, pagerank, shortest_hops
from payledger.plans import approx as A
from tests.oracle import assert_same, duck


def _transfers(base):
    return duckdb.connect().execute(
        f"SELECT from_wallet_id, to_wallet_id, status, transfer_type FROM '{base}/fact_transfer.parquet'"
    ).fetchall()


def test_graph_operators_on_made_up_edges(spark):
    # Made-up edges: a chain 5-4-3-2, a pair 10-11, a cycle and a self-loop.
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (10, 11), (11, 10), (7, 7), (2, 5)], "src long, dst long")
    comps = dict(connected_components(edges).collect())
    assert comps == {2: 2, 3: 2, 4: 2, 5: 2, 10: 10, 11: 10}
    hops = dict(shortest_hops(edges, 5).collect())
    assert hops == {5: 0, 4: 1, 3: 2, 2: 3}
    ranks = dict(pagerank(edges.where("src != dst").selectExpr("src", "dst", "1.0 AS w")).collect())
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_payers_within_bound(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {
        (m, mo): (d, n)
        for m, mo, d, n in duck(base).execute(
            "SELECT merchant_id, (date_id // 100)::INT, COUNT(DISTINCT customer_id), COUNT(*) FROM fact_payment GROUP BY 1, 2"
        ).fetchall()
    }
    got = A.run_approx_distinct_payers_by_merchant(spark, base).collect()
    assert len(got) == len(exact)
    for m, mo, payers, rows in got:
        d, n = exact[(m, mo)]
        assert rows == n and abs(payers - d) <= max(2, 0.05 * d)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_within_rank_bound(spark, request, which):
    base = request.getfixturevalue(which)
    amounts = defaultdict(list)
    for m, c, a in duck(base).execute(
        "SELECT merchant_id, currency_id, amount FROM fact_payment WHERE status = 'approved'"
    ).fetchall():
        amounts[(m, c)].append(a)
    got = A.run_approx_amount_quantiles_by_merchant(spark, base).collect()
    assert len(got) == len(amounts)
    for m, c, n, *qs in got:
        vals = amounts[(m, c)]
        assert n == len(vals)
        for q, est in zip((0.5, 0.9, 0.99), qs):
            assert est in vals
            below = sum(v <= est for v in vals)
            assert math.floor((q - 0.01) * n) <= below <= math.ceil((q + 0.01) * n) or below >= math.floor((q - 0.01) * n) and sum(v < est for v in vals) <= math.ceil((q + 0.01) * n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(A.run_approx_heavy_hitter_wallets(spark, base), duck(base), A.APPROX_HEAVY_HITTER_WALLETS_SQL)
