"""Whole rows of the calendar, and the days that the tables refer to."""

import datetime as dt

from payledger.sources.calendar import build_calendar, load_calendar, run_load_calendar
from payledger.sources.store import Warehouse


def test_calendar_rows_around_a_leap_day_and_a_new_year(spark):
    rows = [tuple(r) for r in build_calendar(spark, dt.date(2024, 2, 28), dt.date(2025, 1, 1)).orderBy("date_id").collect()]
    assert rows[:3] == [
        (20240228, dt.date(2024, 2, 28), 28, 2, 1, 2024),
        (20240229, dt.date(2024, 2, 29), 29, 2, 1, 2024),
        (20240301, dt.date(2024, 3, 1), 1, 3, 1, 2024),
    ]
    assert rows[-2:] == [(20241231, dt.date(2024, 12, 31), 31, 12, 4, 2024), (20250101, dt.date(2025, 1, 1), 1, 1, 1, 2025)]
    assert len(rows) == 309
    assert build_calendar(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0


def test_calendar_covers_whole_years_and_keeps_keys_that_are_no_day(spark, scratch_dir):
    a = spark.createDataFrame([(20230615, None), (20230230, 20241105)], "date_id int, closed_date_id int")
    b = spark.createDataFrame([(1, 0)], "id int, opened_date_id int")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    days = load_calendar(wh, {"a": a, "b": b, "c": spark.range(3)})
    assert days.count() == 365 + 366
    assert [r[0] for r in days.selectExpr("min(date_id)").collect()] == [20230101]
    review = {tuple(r) for r in wh.read("review_day_keys").select("table_name", "column_name", "date_id").collect()}
    assert review == {("a", "date_id", 20230230), ("b", "opened_date_id", 0)}
    assert load_calendar(wh, {"c": spark.createDataFrame([], "date_id int")}).count() == 0


def test_every_valid_day_key_has_one_row(spark, odd):
    days = run_load_calendar(spark, odd)
    assert days.count() == days.select("date_id").distinct().count()
    used = spark.read.parquet(f"{odd}/fact_dispute.parquet").selectExpr("closed_date_id as date_id").where("try_to_date(date_id, 'yyyyMMdd') is not null")
    assert used.join(days, "date_id", "left_anti").count() == 0
