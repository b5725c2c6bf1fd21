"""Booking queries against their reference SQL, plus order and position checks."""

from __future__ import annotations

import pytest

from staylens.plans import bookings, bookings_sql
from tests.compare import assert_same, duck

CASES = [
    (bookings.booking_profile, bookings_sql.BOOKING_PROFILE_SQL),
    (bookings.stay_classification, bookings_sql.STAY_CLASSIFICATION_SQL),
    (bookings.lenient_booking_dates, bookings_sql.LENIENT_BOOKING_DATES_SQL),
    (bookings.child_bookings, bookings_sql.CHILD_BOOKINGS_SQL),
    (bookings.bookings_of_stay_class, bookings_sql.BOOKINGS_OF_STAY_CLASS_SQL),
    (bookings.typed_bookings, bookings_sql.TYPED_BOOKINGS_SQL),
    (bookings.booking_quarantine, bookings_sql.BOOKING_QUARANTINE_SQL),
    (bookings.duplicate_booking_ids, bookings_sql.DUPLICATE_BOOKING_IDS_SQL),
    (bookings.booking_dedup, bookings_sql.BOOKING_DEDUP_SQL),
    (bookings.partition_year_mismatch, bookings_sql.PARTITION_YEAR_MISMATCH_SQL),
    (bookings.stay_nights_histogram, bookings_sql.STAY_NIGHTS_HISTOGRAM_SQL),
    (bookings.monthly_stay_pivot, bookings_sql.MONTHLY_STAY_PIVOT_SQL),
    (bookings.hotel_nightly_occupancy, bookings_sql.HOTEL_NIGHTLY_OCCUPANCY_SQL),
    (bookings.peak_concurrent_stays, bookings_sql.PEAK_CONCURRENT_STAYS_SQL),
    (bookings.repeat_guest_hotels, bookings_sql.REPEAT_GUEST_HOTELS_SQL),
    (bookings.booking_lead_time_stats, bookings_sql.BOOKING_LEAD_TIME_STATS_SQL),
    (bookings.booking_weather_enrichment, bookings_sql.BOOKING_WEATHER_ENRICHMENT_SQL),
    (bookings.cold_checkin_share, bookings_sql.COLD_CHECKIN_SHARE_SQL),
    (bookings.temperature_band_bookings, bookings_sql.TEMPERATURE_BAND_BOOKINGS_SQL),
    (bookings.asof_checkin_weather, bookings_sql.ASOF_CHECKIN_WEATHER_SQL),
    (bookings.booking_pace_report, bookings_sql.BOOKING_PACE_REPORT_SQL),
    (bookings.guest_trips, bookings_sql.GUEST_TRIPS_SQL),
    (bookings.temperature_booking_correlation, bookings_sql.TEMPERATURE_BOOKING_CORRELATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hotel_order_positions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = bookings.bookings_by_hotel_order(spark, data_dir).orderBy("position").collect()
    n = duck(data_dir).execute("SELECT count(*) FROM bookings WHERE year = 2016").fetchall()[0][0]
    assert [r.position for r in rows] == list(range(1, n + 1))
    keys = [r.hotel_id for r in rows]
    nulls = sum(k is None for k in keys)
    assert all(k is None for k in keys[:nulls])
    rest = [k.encode("utf-8") for k in keys[nulls:]]
    assert rest == sorted(rest)
