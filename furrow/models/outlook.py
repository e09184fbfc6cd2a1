"""Models that predict a farm's next-day soil moisture and its alert risk for the coming week.

Both models use the same backward-looking farm-day features. A mean outside the valid range is
caused by a sensor error code. Such rows are still scored and their means reported unchanged, but
features and training labels use the clamped value so that one error code cannot dominate the fit.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    col,
    count,
    count_if,
    date_add,
    get,
    greatest,
    lag,
    lit,
    log1p,
    sort_array,
    sqrt,
    when,
)

from furrow.functions.numbers import clamp, is_finite
from furrow.models import learning
from furrow.operators.alerts import is_low, assign_run_ids
from furrow.operators.daily import (
    farm_day_window,
    filter_sensor_types,
    filter_finite_means,
)
from furrow.rules import SOIL_MOISTURE, DEFAULT_ALERT_RULES, AlertRules
from furrow.session import checkpoint
from furrow.sources.exports import OutputFolder

FORECAST_MODEL = "moisture_forecast"
RISK_MODEL = "alert_risk"

PERCENT_RANGE = (0.0, 100.0)

FEATURES = (
    "level",
    "log_margin",
    "fortnight_mean",
    "season_mean",
    "low_share",
    "surprise",
    "moderate_surprise",
    "slight_surprise",
    "moderate_change",
    "slight_change",
)


def get_valid_moisture_range(limits: DataFrame) -> tuple[float, float]:
    """Return the soil moisture range from the sensor limits, falling back to `PERCENT_RANGE`."""
    lower, upper = (
        when(is_finite(col(name)), col(name)) for name in ("min_value", "max_value")
    )
    bounds = (
        filter_sensor_types(limits, SOIL_MOISTURE)
        .agg(F.min(lower), F.max(upper))
        .first()
    )
    lower, upper = (
        default if bound is None else bound
        for bound, default in zip(bounds, PERCENT_RANGE)
    )
    return (lower, upper) if lower < upper else PERCENT_RANGE


def with_features(
    daily_soil: DataFrame,
    rules: AlertRules = DEFAULT_ALERT_RULES,
    valid_range: tuple[float, float] = PERCENT_RANGE,
) -> DataFrame:
    """Filter daily soil rows to those with a finite mean and add the `FEATURES` columns.

    Small changes tend to persist, while large ones are mostly sensor faults that revert. Clamping
    each change at several magnitudes lets a linear model treat the two differently.
    """
    level = col("level")
    fortnight_window = farm_day_window(-13, 0)
    season_window = farm_day_window(Window.unboundedPreceding, 0)
    deviation = col("surprise")
    daily_change = col("change")
    date_window = Window.partitionBy("farm_id").orderBy("date")
    recent_levels = array(
        level, *(lag(level, n).over(date_window) for n in range(1, 5))
    )
    rolling_median = get(sort_array("recent"), (array_size("recent") / 2).cast("int"))
    return (
        filter_finite_means(daily_soil)
        .withColumn("level", clamp(col("reading_value_mean"), *valid_range))
        .withColumn("recent", array_compact(recent_levels))
        .withColumn("surprise", level - rolling_median)
        .withColumn("change", level - F.max(level).over(farm_day_window(-1, -1)))
        .drop("recent")
        .withColumns(
            {
                "log_margin": log1p(greatest(level - rules.low_threshold, lit(0))),
                "fortnight_mean": avg(level).over(fortnight_window),
                "season_mean": avg(level).over(season_window),
                "low_share": avg(is_low(rules.low_threshold).cast("int")).over(
                    fortnight_window
                ),
                "moderate_surprise": clamp(deviation, -10.0, 10.0),
                "slight_surprise": clamp(deviation, -3.0, 3.0),
                "moderate_change": clamp(daily_change, -10.0, 10.0),
                "slight_change": clamp(daily_change, -2.0, 2.0),
            }
        )
    )


def forecast(features: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Add the saved model's `forecast` of the next day's mean to the output of `with_features`."""
    model = LinearRegressionModel.load(
        learning.get_current_model_path(outputs, FORECAST_MODEL)
    )
    predictions = model.transform(learning.with_feature_vector(features, FEATURES))
    return predictions.select(
        *features.columns, (col("level") + col("prediction")).alias("forecast")
    )


def forecast_later_days(
    daily_soil: DataFrame,
    score_from: date,
    outputs: OutputFolder,
    rules: AlertRules = DEFAULT_ALERT_RULES,
    valid_range: tuple[float, float] = PERCENT_RANGE,
) -> DataFrame:
    """Train on days before `score_from` and return next-day forecasts from that date onwards.

    Reports the model's RMSE alongside that of a persistence baseline, which repeats the day's mean.
    """
    moisture = col("reading_value_mean")
    actual = col("actual")
    next_day_mean = F.max(moisture).over(farm_day_window(1, 1)).alias("actual")
    features = with_features(daily_soil, rules, valid_range)
    features = checkpoint(
        features.select("farm_id", "date", moisture, next_day_mean, *FEATURES)
    )
    training_days = features.where(
        actual.isNotNull() & (date_add("date", 1) < score_from)
    )
    training_set = learning.build_training_set(
        training_days, FEATURES, clamp(actual, *valid_range) - col("level")
    )
    regressor = LinearRegression(regParam=0.01, solver="normal", weightCol="weight")
    example_count = learning.fit_and_publish(
        regressor, training_set, outputs, FORECAST_MODEL
    )

    forecasts = forecast(features.where(col("date") >= score_from), outputs).select(
        "farm_id", "date", moisture.alias("moisture"), "forecast", actual
    )
    metrics = forecasts.agg(
        count(actual).alias("days"),
        _root_mean_square(col("forecast") - actual).alias("forecast_rmse"),
        _root_mean_square(col("moisture") - actual).alias("repeat_rmse"),
    )
    learning.write_quality_report(metrics, example_count, outputs, FORECAST_MODEL)
    return forecasts


def build_risk_cases(
    daily_soil: DataFrame,
    horizon_days: int,
    rules: AlertRules,
    valid_range: tuple[float, float],
) -> DataFrame:
    """Build features and labels for farm-days that are not below the low-moisture threshold.

    The `alert_follows` label is true if an alert starts within the next `horizon_days`.
    """
    run_window = Window.partitionBy("farm_id", "run_id")
    starts_alert = (count("run_id").over(run_window) >= max(rules.min_days, 1)) & (
        col("date") == F.min("date").over(run_window)
    )
    alert_follows = count_if("starts_alert").over(farm_day_window(1, horizon_days)) > 0
    labelled_days = (
        assign_run_ids(daily_soil, rules.low_threshold)
        .withColumn("starts_alert", starts_alert)
        .withColumn("alert_follows", alert_follows)
    )
    return (
        with_features(labelled_days, rules, valid_range)
        .where(~is_low(rules.low_threshold))
        .select("farm_id", "date", "alert_follows", *FEATURES)
    )


def assess_risk(features: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Add `risk`, the saved model's alert probability, to the output of `with_features`."""
    model = LogisticRegressionModel.load(
        learning.get_current_model_path(outputs, RISK_MODEL)
    )
    predictions = model.transform(learning.with_feature_vector(features, FEATURES))
    return predictions.select(
        *features.columns, learning.positive_probability().alias("risk")
    )


def assess_later_days(
    daily_soil: DataFrame,
    score_from: date,
    outputs: OutputFolder,
    horizon_days: int = 7,
    rules: AlertRules = DEFAULT_ALERT_RULES,
    valid_range: tuple[float, float] = PERCENT_RANGE,
) -> DataFrame:
    """Train on labels known before `score_from` and score alert risk from that date onwards.

    An alert that starts on the horizon's last day takes `min_days` to be confirmed, so the
    training cutoff moves back by that many days to avoid label leakage.
    """
    cases = checkpoint(build_risk_cases(daily_soil, horizon_days, rules, valid_range))
    training_cutoff = score_from - timedelta(days=horizon_days + rules.min_days)
    training_days = cases.where(col("date") <= training_cutoff)
    training_set = learning.build_training_set(
        training_days, FEATURES, col("alert_follows")
    )
    classifier = LogisticRegression(regParam=0.01, tol=1e-4, weightCol="weight")
    example_count = learning.fit_and_publish(
        classifier, training_set, outputs, RISK_MODEL
    )

    predictions = assess_risk(cases.where(col("date") >= score_from), outputs)
    metrics = learning.evaluate_ranking(predictions, "alert_follows", "risk")
    learning.write_quality_report(metrics, example_count, outputs, RISK_MODEL)
    return predictions.select("farm_id", "date", "alert_follows", "risk")


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
