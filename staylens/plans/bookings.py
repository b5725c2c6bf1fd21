"""Queries over raw bookings: classification, typing, quality and occupancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import strict_date, strict_timestamp
from staylens.functions.numbers import parse_integer, parse_long
from staylens.functions.stay import child_count, stay_type
from staylens.operators.bookings import (
    classify_stays,
    dedup_rows,
    hotel_key,
    row_digest,
    split_quarantine,
    typed_bookings as type_bookings,
    with_stay,
)
from staylens.operators.marking import join_weather
from staylens.operators.ordering import with_global_index
from staylens.operators.weather import dated_readings, is_warm, weather_table
from staylens.plans import inputs
from staylens.sources.bookings import BOOKING_COLUMNS, bookings_for_year


def booking_profile(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Rows of one year and distinct hotel ids (unreadable ids count as one NULL id)."""
    b = bookings_for_year(inputs.bookings(spark, data_dir), year)
    ids = b.select(hotel_key().alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return ids.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("booking_rows"),
        F.count(F.lit(1)).alias("distinct_hotels"),
    )


def stay_classification(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Every booking row of a year with its nights and stay class."""
    return classify_stays(bookings_for_year(inputs.bookings(spark, data_dir), year))


def lenient_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in and check-out read with the lenient rule, and nights, for all rows."""
    return with_stay(inputs.bookings(spark, data_dir)).select(
        "id", "srch_ci", "srch_co", "check_in", "check_out", "nights"
    )


def child_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings (all years) whose child count reads as above zero."""
    b = inputs.bookings(spark, data_dir).withColumn("children", child_count("srch_children_cnt"))
    return b.where(F.col("children") > 0).select("id", "hotel_id", "srch_children_cnt", "year", "children")


def bookings_of_stay_class(spark: SparkSession, data_dir: str, stay_type: int = 2, year: int = 2016) -> DataFrame:
    """The bookings of one stay class in one year."""
    b = with_stay(bookings_for_year(inputs.bookings(spark, data_dir), year))
    return b.where(F.col("stay_type") == stay_type).select("id", "hotel_id", "srch_ci", "srch_co", "nights")


def typed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with typed columns; unreadable values are NULL."""
    return type_bookings(inputs.bookings(spark, data_dir))


def booking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows breaking at least one quality rule, with every rule broken."""
    _, rejected = split_quarantine(inputs.bookings(spark, data_dir))
    return rejected.select("id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt", "year", "reasons")


def duplicate_booking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking ids used by several rows: exact repeats versus conflicting rows.

    Rows are first reduced to distinct rows with their multiplicity (a
    map-side partial aggregate), so a heavily repeated row costs one entry.
    """
    b = inputs.bookings(spark, data_dir).where(F.col("id").isNotNull())
    cols = [c for c in b.columns]
    distinct_rows = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        "id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def booking_dedup(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The distinct booking rows over all columns, or only ``columns`` of each such row."""
    return dedup_rows(inputs.bookings(spark, data_dir).select(*BOOKING_COLUMNS, "year"), columns)


def partition_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings filed under a year other than their (strict) check-in year."""
    b = inputs.bookings(spark, data_dir).withColumn("check_in_year", F.year(strict_date("srch_ci")))
    return b.where(F.col("check_in_year") != F.col("year")).select("id", "srch_ci", "year", "check_in_year")


def bookings_by_hotel_order(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """A year's bookings ranked by hotel id compared as text (NULLs first).

    Rows of one hotel may take any order among their positions; the sort
    still breaks ties by booking id and check-in text so the range
    partitioner can split a hotel holding a large share of all rows across
    several sorted partitions.
    """
    b = bookings_for_year(inputs.bookings(spark, data_dir), year).select("id", "hotel_id", "srch_ci")
    return with_position(spark, b, F.col("hotel_id").asc_nulls_first(), F.col("id"), F.col("srch_ci"))


def with_position(spark: SparkSession, df: DataFrame, *order) -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` column first."""
    indexed = with_global_index(spark, df, list(order), name="_index")
    return indexed.select((F.col("_index") + 1).alias("position"), *df.columns)


def repeat_guest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: guests who booked it, and those who came back in another year.

    A guest is a readable ``user_id`` (trimmed 64-bit integer); the year is
    the booking's year partition.  Rows are first reduced to one row per
    (hotel, guest) carrying the first and last year, a hash aggregate with
    map-side partial aggregation, so a guest or hotel holding many rows
    costs one entry per task before the shuffle.
    """
    b = inputs.bookings(spark, data_dir).select(
        hotel_key().alias("hotel_key"), parse_long(F.col("user_id"), trim=True).alias("guest"), "year"
    ).where(F.col("hotel_key").isNotNull() & F.col("guest").isNotNull())
    per_guest = b.groupBy("hotel_key", "guest").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    out = per_guest.groupBy("hotel_key").agg(
        F.count(F.lit(1)).alias("guests"),
        F.count_if(F.col("last_year") > F.col("first_year")).alias("repeat_guests"),
        F.sum(F.when(F.col("last_year") > F.col("first_year"), F.col("n")).otherwise(0)).cast("bigint").alias("repeat_bookings"),
    )
    return out.select("hotel_key", "guests", "repeat_guests", "repeat_bookings", (F.col("repeat_guests") / F.col("guests")).alias("repeat_share"))


def stay_nights_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows per night count (NULL as its own row) with the class of each length."""
    b = with_stay(inputs.bookings(spark, data_dir))
    g = b.groupBy("nights").agg(F.count(F.lit(1)).alias("bookings"))
    return g.select("nights", stay_type(F.col("nights")).alias("stay_type"), "bookings")


def monthly_stay_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and check-in month, bookings in each stay class as columns."""
    b = with_stay(inputs.bookings(spark, data_dir)).withColumn("hotel_key", hotel_key())
    b = b.where(F.col("hotel_key").isNotNull() & F.col("check_in").isNotNull())
    g = b.groupBy("hotel_key", F.trunc("check_in", "month").alias("month")).agg(
        *[F.count_if(F.col("stay_type") == k).alias(f"c{k}") for k in range(5)]
    )
    return g.withColumn("total", sum(F.col(f"c{k}") for k in range(5)))


def _clean_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings with a hotel key and a 1-30 night stay."""
    needed = ["hotel_id", "srch_ci", "srch_co", "srch_rm_cnt"]
    b = with_stay(booking_dedup(spark, data_dir, needed)).withColumn("hotel_key", hotel_key())
    return b.where(F.col("hotel_key").isNotNull() & F.col("nights").between(1, 30))


def hotel_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and rooms covering each hotel-night (check-in to check-out - 1).

    A stay adds to its hotel's bookings and rooms on the check-in day and takes them
    off on the check-out day.  These changes are summed per day before they are added
    up in order, so a hotel's window holds one row per day, and nights are listed only
    in the result.  Between two changes lie at most 30 nights, the longest stay.
    """
    s = _clean_stays(spark, data_dir).withColumn("rooms", F.coalesce(parse_integer("srch_rm_cnt"), F.lit(1)).cast("bigint"))
    arrival, departure = ("check_in", F.lit(1), "rooms"), ("check_out", F.lit(-1), -F.col("rooms"))
    changes = (
        s.select("hotel_key", F.stack(F.lit(2), *arrival, *departure).alias("day", "n", "r"))
        .groupBy("hotel_key", "day")
        .agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    )
    by_day = Window.partitionBy("hotel_key").orderBy("day")
    levels = changes.select(
        "hotel_key",
        "day",
        F.datediff(F.lead("day").over(by_day), "day").alias("nights"),
        F.sum("n").over(by_day).alias("bookings"),
        F.sum("r").over(by_day).alias("rooms"),
    ).where("bookings > 0")
    return levels.select(
        "hotel_key", "day", F.explode(F.sequence(F.lit(0), F.col("nights") - 1)).alias("k"), "bookings", "rooms"
    ).select("hotel_key", F.date_add("day", F.col("k")).alias("night"), "bookings", "rooms")


def peak_concurrent_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's busiest night (earliest on ties) and nights with any booking."""
    occ = hotel_nightly_occupancy(spark, data_dir)
    best = F.max(F.struct(F.col("bookings"), (-F.unix_date("night")).alias("neg"), F.col("night")))
    return occ.groupBy("hotel_key").agg(best.alias("b"), F.count(F.lit(1)).alias("nights")).select(
        "hotel_key", F.col("b.bookings").alias("peak"), F.col("b.night").alias("peak_night"), "nights"
    )


def booking_lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, days between booking and check-in: mean, min, max, same-day count."""
    b = booking_dedup(spark, data_dir).select(
        hotel_key().alias("hotel_key"),
        strict_timestamp("date_time").alias("booked_at"),
        strict_date("srch_ci").alias("check_in"),
    )
    booked_day = F.date_from_unix_date(F.floor(F.unix_seconds("booked_at") / 86400).cast("int"))
    b = b.where(F.col("hotel_key").isNotNull() & F.col("booked_at").isNotNull() & F.col("check_in").isNotNull())
    lead = F.datediff(F.col("check_in"), booked_day)
    return b.withColumn("lead", lead).groupBy("hotel_key").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead").alias("avg_lead"),
        F.min("lead").alias("min_lead"),
        F.max("lead").alias("max_lead"),
        F.count_if(F.col("lead") == 0).alias("same_day"),
    )


# ---------------------------------------------------------------- with weather


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    b = inputs.bookings(spark, data_dir).withColumn("hotel_key", hotel_key())
    w = weather_table(inputs.weather_messages(spark, data_dir))
    return join_weather(b, w, "left")


def booking_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with its check-in day's reading (NULL when none) and warm flag."""
    e = _enriched(spark, data_dir)
    return e.select("id", "hotel_key", "srch_ci", "year", "avg_temp", is_warm(F.col("avg_temp")).alias("warm"))


def cold_checkin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, the share of 2016 bookings with a known reading that were not warm."""
    b = bookings_for_year(inputs.bookings(spark, data_dir), 2016).withColumn("hotel_key", hotel_key())
    per_day = b.where(F.col("hotel_key").isNotNull()).groupBy("hotel_key", "srch_ci").agg(
        F.count(F.lit(1)).alias("n")
    )
    e = join_weather(per_day, weather_table(inputs.weather_messages(spark, data_dir)))
    g = e.groupBy("hotel_key").agg(
        F.sum("n").cast("bigint").alias("with_weather"),
        F.sum(F.when(~is_warm(F.col("avg_temp")), F.col("n")).otherwise(0)).cast("bigint").alias("cold"),
    )
    return g.withColumn("cold_share", F.col("cold") / F.col("with_weather"))


def temperature_band_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 bookings by check-in temperature band (5 degrees) and stay class."""
    b = with_stay(bookings_for_year(inputs.bookings(spark, data_dir), 2016)).withColumn("hotel_key", hotel_key())
    per_day = b.groupBy("hotel_key", "srch_ci", "stay_type").agg(F.count(F.lit(1)).alias("n"))
    e = join_weather(per_day, weather_table(inputs.weather_messages(spark, data_dir)), "left")
    t = F.col("avg_temp")
    band = (
        F.when(t.isNull(), F.lit("none"))
        .when(F.isnan(t), F.lit("nan"))
        .when(F.abs(t) < 1e15, (F.floor(t / 5) * 5).cast("string"))
        .when(F.abs(t) == float("inf"), t.cast("string"))
        .otherwise(F.format_string("%.0f", t - F.pmod(t, F.lit(5.0))))  # beyond what BIGINT holds exactly
    )
    return e.groupBy(band.alias("band"), "stay_type").agg(F.sum("n").cast("bigint").alias("bookings"))


def asof_checkin_weather(spark: SparkSession, data_dir: str, max_gap_days: int = 7) -> DataFrame:
    """Each booking with the latest reading at most ``max_gap_days`` before check-in.

    An as-of join without a range join: each reading serves its own day and those
    up to the hotel's next reading, ``max_gap_days`` later at most.  So one reading
    at most serves a hotel-day, and one equi-join attaches it.
    """
    b = inputs.bookings(spark, data_dir).select(
        "id", hotel_key().alias("hotel_key"), strict_date("srch_ci").alias("check_in")
    )
    r = dated_readings(weather_table(inputs.weather_messages(spark, data_dir)), drop_nan=False)
    until_next = F.datediff(F.lead("day").over(Window.partitionBy("hotel_id").orderBy("day")), "day") - 1
    served = r.withColumn("last_gap", F.least(F.lit(max_gap_days), until_next)).select(
        "hotel_id",
        F.col("day").alias("reading_date"),
        "avg_temp",
        F.explode(F.sequence(F.lit(0), F.col("last_gap"))).alias("gap_days"),
    ).withColumn("serve_day", F.date_add("reading_date", F.col("gap_days")))
    out = b.join(
        served, (F.col("hotel_key") == F.col("hotel_id")) & (F.col("check_in") == F.col("serve_day")), "left"
    )
    return out.select("id", "hotel_key", "check_in", "reading_date", "avg_temp", "gap_days")


def guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips: each guest's stays that overlap or follow on the same day, joined.

    Stays are distinct booking rows of 1 to 30 nights with a readable guest id.
    They are counted per guest, check-in and check-out before they are put in
    order, so what a guest's window sorts is bounded by the calendar, not by the
    number of bookings.  ``double_nights`` are nights that two or more stays cover.
    """
    b = inputs.bookings(spark, data_dir)
    stays = (
        with_stay(b)
        .where("nights BETWEEN 1 AND 30")
        .select(
            parse_long("user_id", trim=True).alias("user_id"),
            "check_in",
            "check_out",
            hotel_key().alias("hotel"),
            row_digest(b.columns).alias("row"),
        )
        .where("user_id IS NOT NULL")
        .distinct()
    )
    span = ["user_id", "check_in", "check_out"]
    order = Window.partitionBy("user_id").orderBy("check_in", "check_out")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("check_out").over(before)
    spans = (
        stays.groupBy(*span)
        .agg(F.count(F.lit(1)).alias("stays"))
        .withColumn("latest", latest)
        # Up to here the nights from this check-in on are covered twice.
        .withColumn("twice", F.when(F.col("stays") > 1, F.col("check_out")).otherwise(F.expr("if(latest IS NULL, NULL, least(check_out, latest))")))
        .withColumn("twice_before", F.max("twice").over(before))
        .withColumn("starts", F.when(F.col("latest").isNull() | (F.col("check_in") > F.col("latest")), F.col("check_in")))
        .withColumn("trip_start", F.max("starts").over(order))
        .withColumn("double", F.greatest(F.lit(0), F.datediff("twice", F.greatest("check_in", "twice_before"))))
        # A running sum: a trip's double nights are its last value less its first, however many stays share a span.
        .withColumn("double_to", F.sum("double").over(order))
        .withColumn("double_from", F.col("double_to") - F.col("double"))
    )
    trips = (
        stays.join(spans.select(*span, "trip_start", "double_from", "double_to"), span)
        .groupBy("user_id", "trip_start")
        .agg(
            F.max("check_out").alias("trip_end"),
            F.count(F.lit(1)).alias("stays"),
            F.count_distinct("hotel").alias("hotels"),
            (F.max("double_to") - F.min("double_from")).alias("double_nights"),
        )
    )
    nights = F.datediff("trip_end", "trip_start")
    return trips.select(
        "user_id",
        "trip_start",
        "trip_end",
        "stays",
        "hotels",
        nights.alias("nights"),
        stay_type(nights).alias("stay_type"),
        "double_nights",
    )


def temperature_booking_correlation(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Per hotel, Pearson correlation of daily temperature and check-ins that day."""
    r = dated_readings(weather_table(inputs.weather_messages(spark, data_dir)))
    checkins = (
        inputs.bookings(spark, data_dir)
        .select(hotel_key().alias("c_hotel"), F.col("srch_ci").alias("c_date"))
        .where(F.col("c_hotel").isNotNull() & F.col("c_date").isNotNull())
        .groupBy("c_hotel", "c_date")
        .agg(F.count(F.lit(1)).alias("checkins"))
    )
    days = r.join(
        checkins,
        (F.col("hotel_id") == F.col("c_hotel")) & (F.col("wthr_date") == F.col("c_date")),
        "left",
    ).withColumn("checkins", F.coalesce(F.col("checkins"), F.lit(0)).cast("double"))
    g = days.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("checkins").cast("bigint").alias("checkins"),
        F.corr("avg_temp", "checkins").alias("corr"),
        F.var_pop("avg_temp").alias("vt"),
        F.var_pop("checkins").alias("vc"),
    )
    corr = F.when((F.col("vt") > 0) & (F.col("vc") > 0) & ~F.isnan("corr"), F.col("corr"))
    return g.where(F.col("days") >= min_days).select("hotel_id", "days", "checkins", corr.alias("corr"))


def booking_pace_report(spark: SparkSession, data_dir: str, as_of: date = date(2017, 1, 1)) -> DataFrame:
    """Per hotel and coming check-in month: stays booked by ``as_of``, against a year earlier.

    Coming stays check in within a year from ``as_of``.  Last year's checked in within the year
    before; their months are moved forward by one year.  ``last_booked`` counts those booked by
    the same day a year earlier, ``last_final`` all of them.
    """
    today = F.lit(as_of)
    year_ago, year_on = F.add_months(today, -12), F.add_months(today, 12)
    stays = (
        with_stay(inputs.bookings(spark, data_dir).distinct())
        .withColumn("booked_at", strict_timestamp("date_time"))
        .select(hotel_key().alias("hotel_id"), "check_in", "nights", F.to_date("booked_at").alias("booked_on"))
        .where("nights BETWEEN 1 AND 30 AND hotel_id IS NOT NULL AND booked_on IS NOT NULL")
        .where((F.col("check_in") >= year_ago) & (F.col("check_in") < year_on))
    )
    coming = F.col("check_in") >= today
    now, then = coming & (F.col("booked_on") < today), ~coming & (F.col("booked_on") < year_ago)
    first = F.trunc("check_in", "month")
    month = F.when(coming, first).otherwise(F.add_months(first, 12))
    nights = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("nights"))), F.lit(0)).cast("bigint")
    return (
        stays.groupBy("hotel_id", month.alias("month"))
        .agg(
            F.count_if(now).alias("booked"),
            nights(now).alias("booked_nights"),
            F.count_if(then).alias("last_booked"),
            nights(then).alias("last_booked_nights"),
            F.count_if(~coming).alias("last_final"),
        )
        .where("booked + last_final > 0")
    )
