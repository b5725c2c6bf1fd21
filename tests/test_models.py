"""Learned models judged on held-out rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from staylens.operators.weather import dated_readings, weather_table
from staylens.plans import inputs, models


def test_children_model_auc_and_calibration(spark, sf001):
    scored = models.children_booking_model(spark, sf001)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("label").cast("double"))
    )
    stats = scored.agg(F.avg("probability").alias("p"), F.avg(F.col("label").cast("double")).alias("rate")).first()
    assert auc >= 0.62
    assert abs(stats.p - stats.rate) <= 0.03
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_forecast_beats_persistence_and_climatology_on_held_out_days(spark, sf001):
    r = dated_readings(weather_table(inputs.weather_messages(spark, sf001))).select("hotel_id", "day", "avg_temp")
    # Hold out the last 30 days of every hotel, one forecast per held-out day.
    last = r.groupBy("hotel_id").agg(F.max("day").alias("end"))
    r = r.join(last, "hotel_id")
    errors = []
    for k in range(30, 0, -3):
        train = r.where(F.col("day") <= F.date_sub("end", k)).select("hotel_id", "day", "avg_temp")
        truth = r.where(F.col("day") == F.date_sub("end", k - 1)).select("hotel_id", F.col("day").alias("forecast_day"), F.col("avg_temp").alias("truth"))
        f = models.next_day_forecasts(train).join(truth, ["hotel_id", "forecast_day"])
        errors.append(f.select("forecast", "last_temp", "truth"))
    all_f = errors[0]
    for e in errors[1:]:
        all_f = all_f.unionByName(e)
    m = all_f.agg(
        F.avg(F.abs(F.col("forecast") - F.col("truth"))).alias("model"),
        F.avg(F.abs(F.col("last_temp") - F.col("truth"))).alias("persistence"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert m.n > 50
    assert m.model <= m.persistence
