"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, no per-key windows."""

import contextlib
import io
import re

from payledger.plans import incremental as I
from payledger.plans import reports as R
from payledger.plans import risk as K
from payledger.plans import warehouse as W
from payledger.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bookmark_filter_reaches_the_parquet_scan(spark, small):
    plan = _plan(I.fresh_payment_changes(Tables(spark, small).stg_payment))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(last_updated,", plan), plan


def test_reports_read_only_the_columns_they_use(spark, small):
    plan = _plan(R.run_merchant_net(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    payment_scan = [s for s in schemas if "status" in s]
    def names(schema):
        return {field.split(":")[0] for field in re.split(r",(?![^()]*\))", schema)}

    assert payment_scan and all(names(s) == {"payment_id", "merchant_id", "amount", "status"} for s in payment_scan)


def test_lookup_opens_only_month_folders_of_the_range(spark, small):
    df = W.run_customer_payment_lookup(spark, small)
    files = df.inputFiles()
    assert files
    months = {int(m) for f in files for m in re.findall(r"month=(\d{6})", f)}
    assert months and months <= {202501, 202502, 202503}, months
    assert re.search(r"PushedFilters: \[.*EqualTo\(customer_id,", _plan(df))


def test_streaks_use_no_window_per_customer(spark, small):
    plan = _plan(K.run_decline_streaks(spark, small))
    assert "MapInPandas" not in plan  # materialised before the plan returned
    assert not re.search(r"Window \[.*\], \[customer_id", plan)
    assert not re.search(r"windowspecdefinition\(customer_id", plan)
