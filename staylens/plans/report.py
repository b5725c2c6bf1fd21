"""The flagship stay report and the queries built on the warm filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date
from staylens.functions.stay import has_children
from staylens.functions.text import utc_text
from staylens.operators.bookings import classify_stays, hotel_key
from staylens.operators.latest import position_key
from staylens.operators.marking import join_weather, keyed_bookings, warm_marked, warm_partials
from staylens.operators.report import COUNT_COLUMNS, aggregate_report
from staylens.operators.weather import is_warm, valid_weather, weather_table
from staylens.plans import inputs
from staylens.sources.bookings import bookings_for_year


# Column names of the five stay classes, in class order 0-4.
STAY_CLASS_NAMES = ["erroneous", "short", "standard", "extended", "long"]


def newest_message_time(messages: DataFrame):
    """Scalar column: the newest message timestamp as UTC text.

    Evaluated once as a scalar subquery and inlined, so attaching it to every
    report row needs no join.
    """
    return utc_text(messages.agg(F.max("timestamp")).scalar())


def stay_report(bookings: DataFrame, weather_messages: DataFrame, *args, **kwargs) -> DataFrame:
    """Like :func:`report_on_weather`, from the messages of the weather topic."""
    return report_on_weather(bookings, weather_table(weather_messages), *args, **kwargs)


def report_on_weather(
    bookings: DataFrame,
    weather: DataFrame,
    literal: bool = False,
    year: int | None = 2016,
    above: float = 0.0,
    group: Sequence[str] = ("hotel_id",),
) -> DataFrame:
    """Per-hotel counts of warm-filtered bookings (see :mod:`operators.report`)."""
    if year is not None:
        bookings = bookings_for_year(bookings, year)
    extra = tuple(g for g in group if g != "hotel_id")
    partials = warm_partials(bookings, weather, above, extra)
    partials = partials.withColumnRenamed("hotel_key", "hotel_id")
    return aggregate_report(partials, list(group), literal)


def hotel_stay_report(spark: SparkSession, data_dir: str, year: int = 2016, above: float = 0.0) -> DataFrame:
    """Per hotel: 2016 bookings with a warm check-in day, by class and children.

    One row per hotel with at least one kept booking; zero counts are kept.
    ``timestamp`` is the newest weather message time in UTC.
    """
    weather_messages = inputs.weather_messages(spark, data_dir)
    report = stay_report(inputs.bookings(spark, data_dir), weather_messages, False, year, above)
    return report.select("hotel_id", *COUNT_COLUMNS, newest_message_time(weather_messages).alias("timestamp"))


def hotel_stay_report_literal(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """The report with its original counts.

    The extended and long columns repeat the standard-stay count, and a hotel
    is listed only when its total, children, erroneous, short and standard
    counts are all above zero.
    """
    weather_messages = inputs.weather_messages(spark, data_dir)
    report = stay_report(inputs.bookings(spark, data_dir), weather_messages, True, year)
    return report.select("hotel_id", *COUNT_COLUMNS, newest_message_time(weather_messages).alias("timestamp"))


def hotel_stay_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for every year partition at once, keyed by (year, hotel_id)."""
    report = stay_report(
        inputs.bookings(spark, data_dir),
        inputs.weather_messages(spark, data_dir),
        year=None,
        group=("year", "hotel_id"),
    )
    return report.select("year", "hotel_id", *COUNT_COLUMNS)


def hotel_stay_report_weekly(spark: SparkSession, data_dir: str, year: int = 2016, above: float = 0.0) -> DataFrame:
    """The stay report per hotel and ISO week of check-in (weeks start on Monday).

    The week comes from the lenient check-in date; the warm filter still
    matches the check-in text exactly.  Partial counts are kept per (hotel,
    check-in text, week), which is no coarser than the flagship's, so the
    plan is the flagship's with one more grouping column.
    """
    b = inputs.bookings(spark, data_dir).withColumn(
        "week_start", F.date_trunc("week", lenient_date("srch_ci")).cast("date")
    )
    report = stay_report(b, inputs.weather_messages(spark, data_dir), False, year, above, group=("hotel_id", "week_start"))
    return report.select("hotel_id", "week_start", *COUNT_COLUMNS)


def report_literal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel by hotel, how the as-written report differs from the corrected one."""
    b = inputs.bookings(spark, data_dir)
    w = inputs.weather_messages(spark, data_dir)
    fixed = stay_report(b, w, literal=False)
    # The as-written counts derive from the same partial sums, so compute
    # them from the corrected row instead of running the pipeline twice.
    keep = (
        (F.col("all_cnt") > 0)
        & (F.col("cnt_chld_ext") > 0)
        & (F.col("cnt_err") > 0)
        & (F.col("cnt_shrt") > 0)
        & (F.col("cnt_stnd") > 0)
    )
    return fixed.select(
        "hotel_id",
        keep.alias("in_literal"),
        F.when(keep, F.col("cnt_stnd") - F.col("cnt_stnd_ext")).alias("ext_diff"),
        F.when(keep, F.col("cnt_stnd") - F.col("cnt_long_ext")).alias("long_diff"),
    )


# ---------------------------------------------------------------- row level


def warm_marked_bookings(spark: SparkSession, data_dir: str, year: int = 2016, above: float = 0.0) -> DataFrame:
    """The 2016 bookings kept by the warm filter, each with its stay class."""
    b = bookings_for_year(inputs.bookings(spark, data_dir), year)
    w = weather_table(inputs.weather_messages(spark, data_dir))
    return warm_marked(b, w, above).select(
        "id", "hotel_id", "srch_ci", "srch_co", "nights", "stay_type", "has_children", "avg_temp"
    )


def marked_bookings_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Twenty kept bookings in a repeatable order, as text (a top-n report)."""
    marked = warm_marked_bookings(spark, data_dir)
    top = marked.orderBy(
        F.col("hotel_id").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("srch_ci").asc_nulls_last(),
        F.col("srch_co").asc_nulls_last(),
    ).limit(n)
    return top.select("id", "srch_ci", "srch_co", F.col("stay_type").cast("string").alias("stay_type"))


def warm_booked_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hotels left after the warm filter (the report's keys)."""
    b = bookings_for_year(inputs.bookings(spark, data_dir), 2016)
    w = inputs.weather_messages(spark, data_dir)
    partials = warm_partials(b, weather_table(w))
    return partials.select(F.col("hotel_key").alias("hotel_id")).distinct()


def stay_class_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept bookings joined to the stay classes by booking id, as originally done.

    A plain inner equi-join on the id text: an id carried by k rows on each
    side yields k*k rows.  Kept for comparison with the report, which counts
    each row once.
    """
    b = bookings_for_year(inputs.bookings(spark, data_dir), 2016)
    w = weather_table(inputs.weather_messages(spark, data_dir))
    left = warm_marked(b, w).select("id", "hotel_id", "srch_ci", "srch_co")
    right = classify_stays(b).select("row_id", "stay_type").where(F.col("row_id").isNotNull())
    return left.join(right, left["id"] == right["row_id"], "inner").select(
        "id", "hotel_id", "srch_ci", "srch_co", "stay_type"
    )


def bookings_without_weather(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Bookings the warm filter can never keep: no reading for their hotel-day.

    The reason is decided once for each distinct hotel and check-in text.  Booking
    rows then meet it on both keys, which spreads a hot hotel over its days, and
    rows without a readable hotel id take no part in any join.
    """
    b = bookings_for_year(inputs.bookings(spark, data_dir), year).select(
        "id", "hotel_id", "srch_ci", hotel_key().alias("hotel_key")
    )
    readable = b.where("hotel_key IS NOT NULL")
    w = weather_table(inputs.weather_messages(spark, data_dir))
    missing = join_weather(
        readable.select("hotel_key", "srch_ci").distinct(), w.withColumn("avg_temp", F.lit(True)), "left"
    ).where("avg_temp IS NULL")
    hotels = w.select(F.col("hotel_id").alias("hotel_key"), F.lit("day_without_weather").alias("reason")).distinct()
    reasons = missing.join(hotels, "hotel_key", "left").select(
        F.col("hotel_key").alias("m_hotel"),
        F.col("srch_ci").alias("m_day"),
        F.coalesce("reason", F.lit("hotel_without_weather")).alias("reason"),
    )
    found = readable.join(reasons, (F.col("hotel_key") == F.col("m_hotel")) & F.col("srch_ci").eqNullSafe(F.col("m_day")))
    unreadable = b.where("hotel_key IS NULL").withColumn("reason", F.lit("bad_hotel_id"))
    columns = ["id", "hotel_id", "srch_ci", "reason"]
    return found.select(*columns).unionByName(unreadable.select(*columns))


def stay_report_restatement(spark: SparkSession, data_dir: str, published_at: str = "2017-01-01 00:00:00") -> DataFrame:
    """Hotels whose 2016 report has changed since it was published at ``published_at`` (UTC).

    Readings that arrived or were corrected later can make a check-in day warm or
    cold.  One aggregate finds the winning reading of each hotel-day both among
    the messages before publication and among all.  ``gained`` and ``lost`` count
    the booking rows kept in only one of the two cases.
    """
    then = F.col("timestamp") < F.lit(f"{published_at}+00:00").cast("timestamp")
    days = valid_weather(inputs.weather_messages(spark, data_dir)).groupBy("hotel_id", "wthr_date").agg(
        is_warm(F.max_by("avg_temp", F.when(then, position_key()))).alias("warm_then"),
        is_warm(F.max_by("avg_temp", position_key())).alias("warm_now"),
    )
    days = days.where("warm_then OR warm_now")
    b = bookings_for_year(inputs.bookings(spark, data_dir), 2016)
    stays = keyed_bookings(b).groupBy("hotel_key", "srch_ci").agg(F.count(F.lit(1)).alias("n"))
    kept = stays.join(days, (F.col("hotel_key") == F.col("hotel_id")) & (F.col("srch_ci") == F.col("wthr_date")))

    def rows(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).cast("bigint")

    return kept.groupBy("hotel_id").agg(
        rows("warm_then").alias("all_cnt_then"),
        rows("warm_now").alias("all_cnt_now"),
        rows("warm_now AND NOT warm_then").alias("gained"),
        rows("warm_then AND NOT warm_now").alias("lost"),
    ).where("gained > 0 OR lost > 0")


def top_hotels_by_warm_bookings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hotels with the most kept bookings (ties: smaller id first)."""
    report = stay_report(inputs.bookings(spark, data_dir), inputs.weather_messages(spark, data_dir))
    top = report.orderBy(F.col("all_cnt").desc(), F.col("hotel_id").asc()).limit(k)
    w = Window.orderBy(F.col("all_cnt").desc(), F.col("hotel_id").asc())
    # ``top`` holds at most k rows, so the un-partitioned window is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hotel_id", "all_cnt")


def children_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of kept bookings with children within each stay class."""
    b = bookings_for_year(inputs.bookings(spark, data_dir), 2016)
    partials = warm_partials(b, weather_table(inputs.weather_messages(spark, data_dir)), extra_keys=("stay_type",))
    out = partials.groupBy("stay_type").agg(
        F.sum("n_all").cast("bigint").alias("bookings"),
        F.sum("n_children").cast("bigint").alias("with_children"),
    )
    return out.select("stay_type", "bookings", "with_children", (F.col("with_children") / F.col("bookings")).alias("share"))


def channel_stay_mix(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Stay-class mix of warm-filtered bookings per selling channel, device and package flag.

    The channel, ``is_mobile`` and ``is_package`` codes are trimmed and kept
    as text (NULL stays NULL).  Bookings are reduced to partial counts per
    (hotel, check-in, channel, device, package) before they meet the warm
    days, so the join and the final aggregate move counts, not booking rows.
    """
    b = bookings_for_year(inputs.bookings(spark, data_dir), year)
    keys = ("channel", "is_mobile", "is_package")
    b = b.withColumns({k: F.trim(F.col(k)) for k in keys})
    partials = warm_partials(b, weather_table(inputs.weather_messages(spark, data_dir)), extra_keys=keys)
    out = partials.groupBy(*keys).agg(
        F.sum("n_all").cast("bigint").alias("bookings"),
        F.sum("n_children").cast("bigint").alias("with_children"),
        *[F.sum(f"n{k}").cast("bigint").alias(name) for k, name in enumerate(STAY_CLASS_NAMES)],
    )
    return out.select(
        *keys,
        "bookings",
        "with_children",
        *STAY_CLASS_NAMES,
        (F.col("long") / F.col("bookings")).alias("long_share"),
    )


def destination_warm_share(spark: SparkSession, data_dir: str, year: int = 2016, above: float = 0.0) -> DataFrame:
    """Per search destination, how many bookings had a warm check-in day at the booked hotel.

    Every booking of the year counts; one without a readable hotel id or
    without a reading for its check-in text is not warm.  The destination
    code is trimmed text.  Bookings are first reduced to counts per (hotel,
    check-in, destination), which then meet the weather table in one left
    equi-join (the table is unique per hotel-day, so nothing multiplies).
    """
    b = bookings_for_year(inputs.bookings(spark, data_dir), year).select(
        hotel_key().alias("hotel_key"), "srch_ci", F.trim(F.col("srch_destination_id")).alias("destination")
    )
    partials = b.groupBy("hotel_key", "srch_ci", "destination").agg(F.count(F.lit(1)).alias("n"))
    joined = join_weather(partials, weather_table(inputs.weather_messages(spark, data_dir)), "left")
    out = joined.groupBy("destination").agg(
        F.sum("n").cast("bigint").alias("bookings"),
        F.coalesce(F.sum(F.when(is_warm(F.col("avg_temp"), above), F.col("n"))), F.lit(0)).cast("bigint").alias("warm_bookings"),
    )
    return out.select("destination", "bookings", "warm_bookings", (F.col("warm_bookings") / F.col("bookings")).alias("warm_share"))


def warm_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (-10.0, -5.0, 0.0, 5.0, 10.0, 15.0, 20.0),
) -> DataFrame:
    """Kept bookings, hotels and child bookings at each warm threshold.

    One pass over the data: bookings are reduced to counts per hotel-day,
    joined once to the readings, and every threshold becomes a conditional
    sum -- first per hotel, then one global row that is unpivoted.
    """
    b = bookings_for_year(inputs.bookings(spark, data_dir), 2016)
    partials = keyed_bookings(b).groupBy("hotel_key", "srch_ci").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(has_children("srch_children_cnt")).alias("n_children"),
    )
    joined = join_weather(partials, weather_table(inputs.weather_messages(spark, data_dir)))
    ts = [float(t) for t in thresholds]
    per_hotel = joined.groupBy("hotel_key").agg(
        *[F.sum(F.when(is_warm(F.col("avg_temp"), t), F.col("n"))).alias(f"k{i}") for i, t in enumerate(ts)],
        *[F.sum(F.when(is_warm(F.col("avg_temp"), t), F.col("n_children"))).alias(f"c{i}") for i, t in enumerate(ts)],
    )
    totals = per_hotel.agg(
        *[F.sum(f"k{i}").alias(f"k{i}") for i in range(len(ts))],
        *[F.count_if(F.col(f"k{i}") > 0).alias(f"h{i}") for i in range(len(ts))],
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(ts))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.coalesce(F.col(f"k{i}"), F.lit(0)).cast("bigint").alias("kept"),
                F.col(f"h{i}").cast("bigint").alias("hotels"),
                F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("with_children"),
            )
            for i, t in enumerate(ts)
        ]
    )
    return totals.select(F.inline(rows))
