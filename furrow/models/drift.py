"""Detection of gradual soil probe drift and its onset date.

Each farm's readings are first centred on the farm's median. The regional median of the centred
values is the weather signal, which a healthy probe tracks with a sensitivity that depends on its
soil. For each candidate onset, the probe's deviation from the weather is regressed on the weather
and on a ramp starting that day, and the best-fitting onset is kept. A sudden level shift, such as
after moving a probe or starting irrigation, fits a step better than a ramp and is not reported as
drift. A farm with too few peers is compared only with its own history, so a long seasonal trend can
be mistaken for drift.

All fits use cumulative sums over the farm's days, so the cost is linear in the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    percentile,
    regr_slope,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from furrow.functions.numbers import nan_to_null
from furrow.operators.daily import farm_day_window, filter_finite_means
from furrow.operators.quantiles import medians
from furrow.operators.relational import lookup
from furrow.session import checkpoint


def detect_probe_drift(
    soil: DataFrame,
    min_drift: float = 10.0,
    min_r2: float = 0.7,
    min_days: int = 14,
    min_peers: int = 3,
) -> DataFrame:
    """Return one row per farm with soil data, giving its drift `status` and `reason`.

    The status is 'drifting', 'sound' or 'not_judged', and `baseline` is 'region' or 'own_past'. A
    drifting probe also has `drift_start`, `drift_per_day`, `total_drift` and `fit`.

    Args:
        min_drift: minimum absolute drift by the probe's last day, in percentage points.
        min_r2: minimum fraction of variance explained by drift, after controlling for weather.
        min_days: minimum observed days both before and after the onset.
        min_peers: minimum farms reporting in a region for its daily median to be used.
    """
    soil = checkpoint(soil.select("farm_id", "region", "date", "reading_value_mean"))
    deviations = _compute_weather_deviations(soil, min_peers, days_needed=2 * min_days)
    candidate = struct("fit", "drift_start", "drift_per_day", "total_drift")
    has_enough_days = (col("days_before") >= min_days) & (col("days_after") >= min_days)
    best_fits = (
        _fit_ramps_by_onset(_compute_residuals(deviations))
        .groupBy("farm_id", "baseline")
        .agg(
            count("*").alias("observed_days"),
            F.max(when(has_enough_days, candidate)).alias("best"),
            F.max("step_fit").alias("step_fit"),
        )
    )
    ramp_r2 = zeroifnull("best.fit")
    reason = (
        when(col("best").isNull(), "too_few_days")
        .when(col("step_fit") > greatest(ramp_r2, lit(min_r2)), "sudden_jump")
        .when(ramp_r2 < min_r2, "no_steady_trend")
        .when(F.abs("best.total_drift") < min_drift, "small_trend")
        .otherwise("steady_trend")
    )
    is_drifting = col("reason") == "steady_trend"
    status = (
        when(is_drifting, "drifting")
        .when(col("best").isNull(), "not_judged")
        .otherwise("sound")
    )
    drift_columns = ("drift_start", "drift_per_day", "total_drift", "fit")
    return (
        soil.select("farm_id", "region")
        .distinct()
        .join(best_fits, "farm_id", "left")
        .withColumn("reason", reason)
        .select(
            "farm_id",
            "region",
            status.alias("status"),
            "reason",
            "baseline",
            zeroifnull("observed_days").alias("observed_days"),
            *(
                when(is_drifting, col("best")[name]).alias(name)
                for name in drift_columns
            ),
        )
    )


def _compute_weather_deviations(
    soil: DataFrame, min_peers: int, days_needed: int
) -> DataFrame:
    """Compute each farm-day's regional `weather` signal and its deviation from it (`distance`).

    Both are smoothed with a rolling median to remove spikes. The weather is treated as constant
    for farms that have peers on fewer than `days_needed` days.
    """
    mean = col("reading_value_mean")
    region_day = ["region", "date"]
    farm_window = Window.partitionBy("farm_id")
    rolling_window = farm_day_window(-2, 2)
    centred_mean = (mean - percentile(mean, 0.5).over(farm_window)).alias("own")
    farm_days = checkpoint(
        filter_finite_means(soil).select("farm_id", *region_day, centred_mean)
    )
    weather = medians(farm_days, region_day, col("own"), "weather")
    has_peers = col("weather").isNotNull()
    by_region = col("by_region")
    return (
        lookup(farm_days, weather.where(col("group_size") >= min_peers), region_day)
        .withColumn(
            "is_comparable", has_peers & (count("weather").over(rolling_window) > 1)
        )
        .withColumn(
            "by_region", count_if("is_comparable").over(farm_window) >= days_needed
        )
        .where(has_peers | ~by_region)
        .withColumn("weather", when(by_region, col("weather")).otherwise(0.0))
        .select(
            "farm_id",
            "date",
            when(by_region, "region").otherwise("own_past").alias("baseline"),
            percentile("weather", 0.5).over(rolling_window).alias("weather"),
            percentile(col("own") - col("weather"), 0.5)
            .over(rolling_window)
            .alias("distance"),
            count("*").over(rolling_window).alias("nearby_days"),
        )
        # Drop isolated days (e.g. from a clock reset), which would have high leverage on the ramp.
        .where(col("nearby_days") > 1)
    )


def _compute_residuals(deviations: DataFrame) -> DataFrame:
    """Regress each farm's deviation on the weather. Returns, per farm-day, the offset `t` in days
    from the farm's last day, the centred weather `w` and the residual `y`."""
    farm_window = Window.partitionBy("farm_id")
    w = col("weather") - avg("weather").over(farm_window)
    sensitivity = zeroifnull(regr_slope("distance", "weather").over(farm_window))
    return deviations.select(
        "farm_id",
        "baseline",
        "date",
        datediff("date", F.max("date").over(farm_window)).cast("double").alias("t"),
        w.alias("w"),
        (col("distance") - avg("distance").over(farm_window) - sensitivity * w).alias(
            "y"
        ),
    )


def _fit_ramps_by_onset(residuals: DataFrame) -> DataFrame:
    """Fit a ramp at each candidate onset day, along with a step function for comparison."""
    farm_window = Window.partitionBy("farm_id")
    after_window = farm_window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    t = col("t")
    w = col("w")
    y = col("y")
    n = col("all_1")
    farm_terms = {"1": lit(1), "ww": w * w, "yy": y * y}
    after_terms = {
        "1": lit(1),
        "t": t,
        "w": w,
        "y": y,
        "tt": t * t,
        "tw": t * w,
        "ty": t * y,
    }
    sums = residuals.select(
        "*",
        *(
            F.sum(term).over(farm_window).alias(f"all_{name}")
            for name, term in farm_terms.items()
        ),
        *(
            F.sum(term).over(after_window).alias(f"later_{name}")
            for name, term in after_terms.items()
        ),
    )
    after = {name: col(f"later_{name}") for name in after_terms}

    def regress(x: Column, xx: Column, xw: Column, xy: Column) -> tuple[Column, Column]:
        """Return a regressor's slope and partial R^2 from its sums, controlling for weather."""
        sum_squares = xx - x * x / n - zeroifnull(try_divide(xw * xw, col("all_ww")))
        slope = try_divide(xy, sum_squares)
        return slope, nan_to_null(try_divide(slope * xy, col("all_yy")))

    # Both regressors are 0 up to the onset. After it, the step is 1 and the ramp is days elapsed.
    _, step_r2 = regress(after["1"], after["1"], after["w"], after["y"])
    slope, ramp_r2 = regress(
        after["t"] - t * after["1"],
        after["tt"] - 2 * t * after["t"] + t * t * after["1"],
        after["tw"] - t * after["w"],
        after["ty"] - t * after["y"],
    )
    return sums.select(
        "farm_id",
        "baseline",
        col("date").alias("drift_start"),
        (n - after["1"]).alias("days_before"),
        after["1"].alias("days_after"),
        slope.alias("drift_per_day"),
        (-t * slope).alias("total_drift"),
        ramp_r2.alias("fit"),
        step_r2.alias("step_fit"),
    )
