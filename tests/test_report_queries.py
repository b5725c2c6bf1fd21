"""Stay report queries against their reference SQL, plus report properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.plans import report, report_sql
from tests.compare import assert_same, duck

CASES = [
    (report.hotel_stay_report, report_sql.HOTEL_STAY_REPORT_SQL),
    (report.hotel_stay_report_literal, report_sql.HOTEL_STAY_REPORT_LITERAL_SQL),
    (report.hotel_stay_report_by_year, report_sql.HOTEL_STAY_REPORT_BY_YEAR_SQL),
    (report.hotel_stay_report_weekly, report_sql.HOTEL_STAY_REPORT_WEEKLY_SQL),
    (report.warm_marked_bookings, report_sql.WARM_MARKED_BOOKINGS_SQL),
    (report.warm_booked_hotels, report_sql.WARM_BOOKED_HOTELS_SQL),
    (report.stay_class_join, report_sql.STAY_CLASS_JOIN_SQL),
    (report.report_literal_diff, report_sql.REPORT_LITERAL_DIFF_SQL),
    (report.bookings_without_weather, report_sql.BOOKINGS_WITHOUT_WEATHER_SQL),
    (report.children_share_by_class, report_sql.CHILDREN_SHARE_BY_CLASS_SQL),
    (report.top_hotels_by_warm_bookings, report_sql.TOP_HOTELS_BY_WARM_BOOKINGS_SQL),
    (report.warm_threshold_sweep, report_sql.WARM_THRESHOLD_SWEEP_SQL),
    (report.channel_stay_mix, report_sql.CHANNEL_STAY_MIX_SQL),
    (report.stay_report_restatement, report_sql.STAY_REPORT_RESTATEMENT_SQL),
    (report.destination_warm_share, report_sql.DESTINATION_WARM_SHARE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_preview_is_the_first_twenty(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in report.marked_bookings_preview(spark, data_dir).collect()]
    want = [tuple(r) for r in duck(data_dir).execute(report_sql.MARKED_BOOKINGS_PREVIEW_SQL).fetchall()]
    assert len(got) == len(want) <= 20
    assert sorted(got) == sorted(want)


def test_classes_sum_to_total(spark, sf001):
    r = report.hotel_stay_report(spark, sf001)
    bad = r.where(
        F.col("all_cnt")
        != F.col("cnt_err") + F.col("cnt_shrt") + F.col("cnt_stnd") + F.col("cnt_stnd_ext") + F.col("cnt_long_ext")
    )
    assert bad.count() == 0
    assert r.select("timestamp").distinct().count() == 1


def test_repartitioning_changes_nothing(spark, sf001):
    from staylens.plans import inputs
    from staylens.plans.report import stay_report

    b = inputs.bookings(spark, sf001)
    w = inputs.weather_messages(spark, sf001)
    one = stay_report(b, w)
    many = stay_report(b.repartition(13), w.repartition(7))
    assert sorted(one.collect()) == sorted(many.collect())


def test_report_plan_has_no_python_and_one_bookings_scan(spark, sf001):
    df = report.hotel_stay_report(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("bookings.parquet") == 1
