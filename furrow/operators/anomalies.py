"""Detect anomalies relative to a sensor's recent history or a farm's regional peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, try_divide, unix_date

from furrow.functions import moments
from furrow.functions.times import day_of
from furrow.operators.cleaning import filter_identified_sensors, filter_finite_values
from furrow.operators.daily import summarise_days, filter_finite_means
from furrow.operators.quantiles import medians
from furrow.operators.relational import lookup
from furrow.schemas import SENSOR, SENSOR_DAY
from furrow.session import checkpoint, materialise

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
_MIN_SPREAD = 0.001


def rolling_zscore_anomalies(
    readings: DataFrame,
    baseline_days: int = 7,
    min_baseline_count: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return readings over `z_threshold` standard deviations from their sensor's rolling baseline.

    The baseline is merged from the preceding days' summaries once per sensor and day, so its cost
    does not grow with the number of readings in the window.
    """
    valid_readings = filter_finite_values(filter_identified_sensors(readings))
    baseline_window = (
        Window.partitionBy(*SENSOR)
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = col("baseline")
    baselines = (
        summarise_days(valid_readings)
        .withColumn("summaries", collect_list("moments").over(baseline_window))
        .select(*SENSOR_DAY, moments.merge_moments(col("summaries")).alias("baseline"))
    )
    dated_readings = valid_readings.withColumn("date", day_of("reading_ts"))
    return (
        lookup(dated_readings, baselines, SENSOR_DAY, "inner")
        .select(
            "src_row",
            *SENSOR,
            "reading_ts",
            "reading_value",
            baseline["n"].alias("baseline_count"),
            moments.z_score(col("reading_value"), baseline).alias("z_score"),
        )
        .where(
            (col("baseline_count") >= min_baseline_count)
            & (F.abs("z_score") > z_threshold)
        )
    )


def peer_outlier_days(
    daily: DataFrame, min_peers: int = 3, z_threshold: float = 3.5
) -> DataFrame:
    """Return farm-days that are outliers against the regional median for that date and sensor type.

    The score is the modified z-score of Iglewicz and Hoaglin. It uses the median absolute
    deviation (MAD), so the outliers themselves do not inflate the scale.
    """
    peer_keys = ["region", "date", "sensor_type"]
    mean = col("reading_value_mean")
    deviation = mean - col("peer_median")
    daily_means = checkpoint(
        filter_finite_means(daily).select(*SENSOR_DAY, "region", mean)
    )
    peer_medians = materialise(medians(daily_means, peer_keys, mean, "peer_median"))
    days_with_medians = lookup(
        daily_means, peer_medians.withColumnRenamed("group_size", "peers"), peer_keys
    )
    peer_mads = medians(days_with_medians, peer_keys, F.abs(deviation), "spread").where(
        (col("group_size") >= min_peers) & (col("spread") >= _MIN_SPREAD)
    )
    z_score = try_divide(_NORMAL_MAD * deviation, col("spread"))
    return (
        lookup(days_with_medians, peer_mads, peer_keys, "inner")
        .select(
            *SENSOR_DAY, "region", mean, "peers", "peer_median", z_score.alias("score")
        )
        .where(F.abs("score") > z_threshold)
    )
