"""Unsupervised anomaly detection for farm-days.

The features are soil moisture, its day-over-day change, and temperature. Each region is modelled
by their mean and covariance. A day's score is its squared Mahalanobis distance, which also detects
unusual combinations of individually normal values.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_samp, least, sqrt, try_divide

from furrow.functions.numbers import nan_to_null
from furrow.operators.daily import (
    farm_day_window,
    soil_days_with_temperature,
    filter_finite_means,
)
from furrow.operators.relational import lookup

FEATURES = ("moisture", "change", "temperature")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_LIMIT = 16.27
MIN_DAYS = 30
_EPSILON = 1e-9


def build_farm_day_features(daily: DataFrame) -> DataFrame:
    """Compute the three features for each farm-day, dropping rows with nulls."""
    moisture = col("reading_value_mean")
    change = moisture - F.max(moisture).over(farm_day_window(-1, -1))
    return (
        filter_finite_means(soil_days_with_temperature(daily))
        .withColumns({"moisture": moisture, "change": change})
        .select("farm_id", "date", "region", *FEATURES)
        .dropna()
    )


def fit(farm_days: DataFrame) -> DataFrame:
    """Fit one model per region: its farm-day count, feature means and sample covariances."""
    pairs = combinations_with_replacement(FEATURES, 2)
    return farm_days.groupBy("region").agg(
        count("*").alias("days"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(covar_samp(a, b).alias(f"covariance_{a}_{b}") for a, b in pairs),
    )


def score(farm_days: DataFrame, models: DataFrame) -> DataFrame:
    """Return each farm-day's `score` and `anomalous` flag.

    Both are null if the region's model is missing, has too few days or is near-singular.
    """
    x, y, z = (
        try_divide(col(f) - col(f"mean_{f}"), sqrt(_variance(f))) for f in FEATURES
    )
    xy, xz, yz = col("xy"), col("xz"), col("yz")
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    # The quadratic form of the correlation matrix's adjugate.
    quadratic_form = (
        (1 - yz * yz) * x * x
        + (1 - xz * xz) * y * y
        + (1 - xy * xy) * z * z
        + 2 * (xz * yz - xy) * x * y
        + 2 * (xy * yz - xz) * x * z
        + 2 * (xy * xz - yz) * y * z
    )
    x_feature, y_feature, z_feature = FEATURES
    valid_models = models.withColumns(
        {
            "xy": _correlation(x_feature, y_feature),
            "xz": _correlation(x_feature, z_feature),
            "yz": _correlation(y_feature, z_feature),
        }
    ).where(
        (col("days") >= MIN_DAYS)
        & (least(*map(_variance, FEATURES)) >= _EPSILON)
        & (determinant >= _EPSILON)
    )
    return (
        lookup(farm_days, valid_models, ["region"])
        .select(
            "farm_id",
            "date",
            "region",
            nan_to_null(quadratic_form / determinant).alias("score"),
        )
        .withColumn("anomalous", col("score") > ANOMALY_LIMIT)
    )


def _variance(feature: str) -> Column:
    return col(f"covariance_{feature}_{feature}")


def _correlation(a: str, b: str) -> Column:
    return try_divide(
        col(f"covariance_{a}_{b}"), sqrt(_variance(a)) * sqrt(_variance(b))
    )
