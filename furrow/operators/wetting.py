"""Detection of sustained soil moisture rises and their attribution to rain or irrigation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from furrow.operators.alerts import low_moisture_alerts
from furrow.operators.daily import filter_sensor_types, filter_finite_means
from furrow.operators.quantiles import medians
from furrow.operators.relational import lookup
from furrow.rules import RAINFALL, SOIL_MOISTURE, DEFAULT_ALERT_RULES, AlertRules
from furrow.schemas import FARM_DAY, SENSOR_DAY
from furrow.session import materialise

_REGION_DAY = ("region", "date")
# Floating-point error can put the difference of two rounded means just below its decimal value.
_TOLERANCE = 1e-9


def detect_wetting_events(
    daily: DataFrame,
    rules: AlertRules = DEFAULT_ALERT_RULES,
    min_rise: float = 5.0,
    min_rain: float = 1.0,
) -> DataFrame:
    """Return sustained soil moisture rises with their likely `cause` and an `ends_alert` flag.

    The cause is 'rain' if the region had at least `min_rain` on that day or the previous day.
    Otherwise it is 'likely_irrigation' if gauges reported on both days, and 'unknown' if not.
    """
    daily_means = materialise(
        daily.select(*SENSOR_DAY, "region", "crop_type", "reading_value_mean")
    )
    soil_days = filter_sensor_types(daily_means, SOIL_MOISTURE)
    post_alert_days = low_moisture_alerts(soil_days, rules).select(
        "farm_id", date_add("end_date", 1).alias("date"), lit(True).alias("ends_alert")
    )
    rises = find_sustained_rises(soil_days, min_rise).join(
        post_alert_days, list(FARM_DAY), "left"
    )
    cause = (
        when(_meets_threshold(col("rain"), min_rain), "rain")
        .when(col("gauged_days") == 2, "likely_irrigation")
        .otherwise("unknown")
    )
    return (
        lookup(rises, recent_rain(daily_means), _REGION_DAY)
        .select(*FARM_DAY, "region", "rise", "rain", cause.alias("cause"), "ends_alert")
        .fillna({"ends_alert": False})
    )


def find_sustained_rises(soil_days: DataFrame, min_rise: float) -> DataFrame:
    """Find farm-days where that day and the next exceed both prior days by at least `min_rise`.

    All four days must have a finite mean, which excludes spikes and recoveries from a dropout.
    """
    window = Window.partitionBy("farm_id").orderBy("date")
    mean = col("reading_value_mean")
    max_before = greatest(lag(mean, 1).over(window), lag(mean, 2).over(window))
    min_after = least(mean, lead(mean).over(window))
    is_consecutive = (
        datediff(lead("date").over(window), lag("date", 2).over(window)) == 3
    )
    return (
        filter_finite_means(soil_days)
        .select(
            *FARM_DAY,
            "region",
            when(is_consecutive, min_after - max_before).alias("rise"),
        )
        .where(_meets_threshold(col("rise"), min_rise))
    )


def recent_rain(daily: DataFrame) -> DataFrame:
    """Compute each region's maximum `rain` and `gauged_days` count over a trailing two-day window.

    Daily rainfall is the median across the region's farms, for robustness to a faulty gauge.
    """
    rainfall_days = filter_finite_means(filter_sensor_types(daily, RAINFALL))
    window_end_date = explode(array("date", date_add("date", 1))).alias("date")
    return (
        medians(rainfall_days, _REGION_DAY, col("reading_value_mean"), "rain")
        .select("region", window_end_date, "rain")
        .groupBy(*_REGION_DAY)
        .agg(F.max("rain").alias("rain"), count("*").alias("gauged_days"))
    )


def _meets_threshold(value: Column, threshold: float) -> Column:
    return value >= threshold - _TOLERANCE
