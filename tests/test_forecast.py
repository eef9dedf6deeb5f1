"""Forecasts of daily values, compared with the median of all values and of each category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import forecast, validation
from tidemark.plans.forecast import partition_value_forecast
from tidemark.sources.readers import Inputs


def held_out_errors(current):
    """Mean errors on days left out of the history: the profile's, the category median's, the global median's."""
    held = current.where(F.dayofmonth("window_date").isin(3, 11, 19, 27))
    train = current.join(held, ["window_date", "category"], "left_anti")
    median = F.percentile(F.col("value").cast("double"), 0.5)
    predicted = forecast.predict(held, forecast.fit_profile(train)).join(
        train.groupBy("category").agg(median.alias("median")), "category", "left")
    everywhere = train.select(median).first()[0]
    row = predicted.select(*[F.avg(F.abs(F.col("value") - guess)) for guess in (
        F.col("predicted_value"), F.col("median"), F.lit(everywhere))], F.count_if(F.col("predicted_value").isNull())).first()
    assert row[3] == 0
    return row[:3]


def test_feed_without_weekly_pattern_is_predicted_like_its_categories(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    profile, category, everywhere = held_out_errors(validation.current_raw(
        inputs.daily_raw, inputs.categories, validation.DAILY_DAYS).where(F.col("value").isNotNull()))
    assert profile < everywhere and profile <= 1.01 * category


def test_weekly_pattern_is_learned(spark):
    # Made up for this test: weekends bring a fifth of the other days' values.
    days = [dt.date(2025, 5, 1) + dt.timedelta(days=i) for i in range(120)]
    rows = [(d, c, size * (20 if d.weekday() > 4 else 100) + 7 * i % 11)
            for c, size in (("A", 1), ("B", 50)) for i, d in enumerate(days)]
    profile, category, _ = held_out_errors(spark.createDataFrame(rows, "window_date date, category string, value long"))
    assert profile < category / 2


def test_forecast_covers_every_missing_key(spark):
    folder = data_dir("sf0.001")
    out = partition_value_forecast(spark, folder)
    missing = out.where(F.col("reason") == "missing")
    from tidemark.plans.feeds import missing_partitions
    expected = missing_partitions(spark, folder).where(F.col("grain") == "day").count()
    assert missing.count() == expected
    assert out.where(F.col("predicted_value").isNull() & (F.col("n_history") > 0)).count() == 0
