"""Learned models: children in a booking, and the next day's temperature.

Both train and score with Spark (MLlib, or plain aggregates), so the work is
distributed like every other query; nothing is collected to the driver but
the fitted coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.numbers import parse_integer, parse_long, strip_ws
from staylens.functions.stay import child_count
from staylens.operators.bookings import with_stay
from staylens.operators.weather import dated_readings, weather_table
from staylens.plans import inputs

FEATURES = ["adults", "rooms", "package", "stay"]


def _category(c, top: int):
    """An integer as a category: its value up to ``top``, ``top+`` above, ``na`` if unreadable."""
    return (
        F.when(c.isNull(), F.lit("na"))
        .when(c > top, F.lit(f"{top}+"))
        .otherwise(c.cast("string"))
    )


def child_model_rows(bookings: DataFrame) -> DataFrame:
    """Distinct bookings with a readable child count, their label and features."""
    b = with_stay(bookings.distinct())
    b = b.withColumn("children", child_count("srch_children_cnt")).where(F.col("children").isNotNull())
    nights = F.col("nights")
    stay = (
        F.when(nights.isNull(), F.lit("na"))
        .when(nights < 0, F.lit("neg"))
        .when(nights > 30, F.lit("30+"))
        .otherwise(nights.cast("string"))
    )
    pkg = strip_ws("is_package")
    return b.select(
        "id",
        (F.col("children") > 0).alias("label"),
        _category(parse_integer("srch_adults_cnt"), 6).alias("adults"),
        _category(parse_integer("srch_rm_cnt"), 5).alias("rooms"),
        F.when(pkg.isin("0", "1"), pkg).otherwise(F.lit("na")).alias("package"),
        stay.alias("stay"),
    )


def fit_child_model(train: DataFrame):
    """Logistic regression on one-hot features (unseen categories kept).

    Rows equal in features and label are counted first, so the model is fitted on
    a few thousand weighted rows, however many bookings there are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=f, outputCol=f"{f}_i", handleInvalid="keep") for f in FEATURES]
    enc = OneHotEncoder(inputCols=[f"{f}_i" for f in FEATURES], outputCols=[f"{f}_v" for f in FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{f}_v" for f in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="rows", regParam=0.0, maxIter=50)
    counted = train.groupBy(*FEATURES, F.col("label").cast("double").alias("y")).agg(
        F.count(F.lit(1)).cast("double").alias("rows")
    ).cache()
    model = Pipeline(stages=[*idx, enc, vec, lr]).fit(counted)
    counted.unpersist()
    return model


def children_booking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a booking includes children, for held-out bookings.

    Trains on bookings whose integer id is not divisible by 5 and scores all
    others, so the output can be judged on rows the model never saw.
    """
    from pyspark.ml.functions import vector_to_array

    rows = child_model_rows(inputs.bookings(spark, data_dir))
    id_num = parse_long(F.col("id"), trim=True)
    in_train = F.coalesce(id_num % 5 != 0, F.lit(False))
    model = fit_child_model(rows.where(in_train))
    scored = model.transform(rows.where(~in_train))
    return scored.select("id", vector_to_array("probability")[1].alias("probability"), "label")


# ---------------------------------------------------------------- forecast


def next_day_forecasts(readings: DataFrame) -> DataFrame:
    """Forecast the day after each hotel's last reading.

    ``readings`` has (hotel_id, day, avg_temp).  The model is climatology
    plus a damped anomaly: forecast = m(next) + phi * (last - m(last)),
    where m is the hotel's mean for the calendar month and phi the lag-one
    regression coefficient of day-to-day anomalies, fitted over all hotels.
    """
    r = readings.withColumn("moy", F.month("day"))
    clim = r.groupBy("hotel_id", "moy").agg(F.avg("avg_temp").alias("m"))
    overall = r.groupBy("hotel_id").agg(F.avg("avg_temp").alias("m_all"))
    a = r.join(clim, ["hotel_id", "moy"]).withColumn("anom", F.col("avg_temp") - F.col("m"))
    w = Window.partitionBy("hotel_id").orderBy("day")
    pairs = a.select(
        "anom",
        F.lag("anom").over(w).alias("prev"),
        (F.datediff(F.col("day"), F.lag("day").over(w)) == 1).alias("consecutive"),
    ).where("consecutive")
    phi = pairs.agg(F.try_divide(F.sum(F.col("anom") * F.col("prev")), F.sum(F.col("prev") * F.col("prev")))).scalar()
    last = a.groupBy("hotel_id").agg(F.max(F.struct("day", "avg_temp", "anom")).alias("l")).select(
        "hotel_id",
        F.col("l.day").alias("last_day"),
        F.col("l.avg_temp").alias("last_temp"),
        F.col("l.anom").alias("last_anom"),
        F.date_add(F.col("l.day"), 1).alias("forecast_day"),
    ).withColumn("moy", F.month("forecast_day"))
    nxt = last.join(clim, ["hotel_id", "moy"], "left").join(overall, "hotel_id")
    base = F.coalesce(F.col("m"), F.col("m_all"))
    return nxt.select(
        "hotel_id",
        "last_day",
        "last_temp",
        "forecast_day",
        (base + F.coalesce(phi, F.lit(0.0)) * F.col("last_anom")).alias("forecast"),
    )


def weather_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's forecast average temperature for the day after its last reading."""
    r = dated_readings(weather_table(inputs.weather_messages(spark, data_dir))).select("hotel_id", "day", "avg_temp")
    return next_day_forecasts(r)
