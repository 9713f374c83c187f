"""Layout, lookups, staging intake and settlements equal their reference SQL."""

import pytest

from payledger.plans import merchants as M
from payledger.plans import warehouse as W
from tests.oracle import assert_same, duck

CASES = [
    (W.run_layout_fact_tables, W.LAYOUT_FACT_TABLES_SQL),
    (W.run_customer_payment_lookup, W.CUSTOMER_PAYMENT_LOOKUP_SQL),
    (W.run_stage_payment_changes, W.STAGE_PAYMENT_CHANGES_SQL),
    (W.run_stage_fee_changes, W.STAGE_FEE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_settlements_match_sql_and_ids_are_unique(spark, request, which):
    base = request.getfixturevalue(which)
    got = W.run_derive_settlements(spark, base)
    assert got.select("settlement_id").distinct().count() == got.count()
    assert_same(got, duck(base), M.DERIVE_SETTLEMENTS_SQL)


def test_layout_reads_back_equal_to_its_input(spark, odd, scratch_dir):
    from collections import Counter

    from payledger.schema import FACTS
    from payledger.sources.store import Warehouse
    from payledger.sources.tables import Tables
    from tests.oracle import rows_of_spark

    t = Tables(spark, odd)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    report = {(r["table_name"], r["month"]): r["row_count"] for r in W.layout_facts(wh, {s.name: t[s.name] for s in FACTS}).collect()}
    for spec in FACTS:
        original = t[spec.name]
        assert Counter(rows_of_spark(wh.read(spec.name))) == Counter(rows_of_spark(original)), spec.name
        assert sum(n for (name, _), n in report.items() if name == spec.name) == original.count()
        # Every month folder holds only its own month.
        for month, path in wh.current(spec.name)["parts"].items():
            days = spark.read.parquet(path).select(spec.month_from).distinct().collect()
            assert all(d[0] // 100 == month for d in days)


def test_lookup_reuses_the_layout_until_the_files_change(spark, small, scratch_dir):
    from payledger.sources.store import Warehouse
    from payledger.sources.tables import Tables

    path = f"{scratch_dir}/payments.parquet"
    Tables(spark, small).fact_payment.limit(50).write.parquet(path)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    versions = []
    for rows in (0, 0, 7):
        if rows:
            Tables(spark, small).fact_payment.limit(rows).write.mode("append").parquet(path)
        W.keep_laid_out(Warehouse(spark, wh.root), "fact_payment", spark.read.parquet(path))
        versions.append(Warehouse(spark, wh.root).current("fact_payment")["version"])
    assert versions == [1, 1, 2]
    assert Warehouse(spark, wh.root).read("fact_payment").count() == 57
