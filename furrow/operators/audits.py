"""Row-level and farm-level audits: rejected rows, rejection reasons and data quality metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from furrow.functions import cells
from furrow.functions.numbers import is_finite, nan_to_null, sum_or_zero
from furrow.functions.times import arrival_delay, day_of, minutes_between, week_of
from furrow.operators.cleaning import is_usable, parse_readings, with_registered_flag
from furrow.operators.quantiles import quantile, ranked_values
from furrow.operators.relational import lookup, select_with_pushdown_barrier
from furrow.operators.sieve import BloomFilter
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import READING_COLUMNS
from furrow.session import materialise

MAX_ON_TIME_DELAY = timedelta(minutes=60)
STALE_AFTER = timedelta(hours=72)


def flag_duplicate_readings(parsed: DataFrame) -> DataFrame:
    """Add `is_later_copy`, which is true if an earlier row has the same reading id.

    Only candidate duplicates are shuffled, even if there are too many duplicate ids to broadcast.
    """
    is_later_copy = coalesce(col("src_row") > col("_first_row"), lit(False))
    duplicate_filter = BloomFilter.of_repeats(parsed, ["reading_id"])
    candidates = duplicate_filter.caught(parsed)
    matched = lookup(candidates, _find_duplicate_ids(candidates), ["reading_id"])
    unique_rows = duplicate_filter.passed(parsed).withColumn(
        "is_later_copy", lit(False)
    )
    return unique_rows.union(
        matched.withColumn("is_later_copy", is_later_copy).drop("_first_row")
    )


def rejected_readings(
    raw: DataFrame, farms: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the original rows excluded from the daily metrics, with the first matching `reason`."""
    parsed = parse_readings(raw.withColumn("cells", struct(*READING_COLUMNS)), rules)
    is_labelled = col("region").isNotNull() & col("crop_type").isNotNull()
    register = farms.select("farm_id", is_labelled.alias("is_labelled"))
    reason = (
        when(col("is_later_copy"), "duplicate")
        .when(col("reading_value").isNull(), "bad_value")
        .when(col("reading_ts").isNull(), "bad_time")
        .when(col("farm_id").isNull(), "no_farm_id")
        .when(col("is_labelled").isNull(), "unknown_farm")
        .when(col("sensor_type").isNull(), "no_sensor_type")
        .when(~col("is_labelled"), "incomplete_farm")
    )
    # Filter out valid rows of labelled farms before the register join to avoid shuffling them.
    feed_farm_ids = parsed.select("farm_id").distinct()
    unlabelled = feed_farm_ids.join(
        register.where("is_labelled"), "farm_id", "left_anti"
    )
    flagged = BloomFilter.of(unlabelled, ["farm_id"]).marked(
        flag_duplicate_readings(parsed), "is_doubtful"
    )
    is_invalid = col("is_later_copy") | ~is_usable() | col("sensor_type").isNull()
    candidates = select_with_pushdown_barrier(flagged, "*").where(
        is_invalid | col("is_doubtful")
    )
    return (
        lookup(candidates, register, ["farm_id"])
        .select("src_row", "cells.*", reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def duplicate_conflicts(parsed: DataFrame) -> DataFrame:
    """Count copies and distinct versions per duplicate id, and flag if a usable copy was lost."""
    versions = (
        lookup(
            parsed, _find_duplicate_ids(parsed).dropna(), ["reading_id"], "left_semi"
        )
        .groupBy(*READING_COLUMNS)
        .agg(count("*").alias("copies"), F.min("src_row").alias("src_row"))
    )
    first_usable_row = F.min(when(is_usable(), col("src_row")))
    return versions.groupBy("reading_id").agg(
        F.sum("copies").alias("copies"),
        F.min("src_row").alias("first_src_row"),
        count("*").alias("versions"),
        coalesce(first_usable_row > F.min("src_row"), lit(False)).alias(
            "good_copy_lost"
        ),
    )


def register_coverage(
    readings: DataFrame,
    farms: DataFrame,
    now: Column,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Classify farms in the register or feed as 'unregistered', 'silent', 'stale' or 'reporting'."""
    activity = readings.groupBy("farm_id").agg(
        count("*").alias("readings"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )
    register = farms.select("farm_id", lit(True).alias("registered"))
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("readings").isNull(), "silent")
        .when(now - col("last_ts") > lit(stale_after), "stale")
        .otherwise("reporting")
    )
    return (
        activity.join(register, "farm_id", "full")
        .where(col("farm_id").isNotNull())
        .select("farm_id", status.alias("status"), "readings", "first_ts", "last_ts")
        .fillna({"readings": 0})
    )


def with_limit_violation(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the `side` and `limit_value` of the physical limit that a reading violates, if any."""
    bounds = limits.select(
        "sensor_type",
        nan_to_null(col("min_value")).alias("_lowest"),
        nan_to_null(col("max_value")).alias("_highest"),
    )
    is_below_min = col("reading_value") < col("_lowest")
    is_above_max = col("reading_value") > col("_highest")
    violation_columns = {
        "side": when(is_below_min, "below").when(is_above_max, "above"),
        "limit_value": when(is_below_min, col("_lowest")).when(
            is_above_max, col("_highest")
        ),
    }
    return (
        lookup(readings, bounds, ["sensor_type"])
        .withColumns(violation_columns)
        .drop("_lowest", "_highest")
    )


def range_violations(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the readings whose value is outside the physical limits of their sensor type."""
    return with_limit_violation(readings, limits).where(col("side").isNotNull())


def quality_scorecard(
    raw: DataFrame,
    farms: DataFrame,
    limits: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    max_delay: timedelta = MAX_ON_TIME_DELAY,
) -> DataFrame:
    """Compute the fraction of raw rows that pass each of five quality checks, per farm id.

    A row is complete if it has no missing cells, unique if it is the first occurrence of its id,
    consistent if its farm and sensor type are known, valid if it has a timestamp and an in-range
    value, and timely if it arrived within `max_delay` after its event time.
    """
    any_missing = greatest(
        *(cells.is_missing(col(name), rules) for name in READING_COLUMNS)
    )
    parsed = parse_readings(raw.withColumn("any_missing", any_missing), rules)
    known_types = limits.select("sensor_type", lit(True).alias("is_known_type"))
    flagged = lookup(
        with_limit_violation(flag_duplicate_readings(parsed), limits),
        known_types,
        ["sensor_type"],
    )
    checks = {
        "completeness": ~col("any_missing"),
        "uniqueness": ~col("is_later_copy"),
        "consistency": col("is_known_type"),
        "validity": is_usable()
        & is_finite(col("reading_value"))
        & col("side").isNull(),
        "timeliness": arrival_delay().between(lit(timedelta(0)), lit(max_delay)),
    }
    scores = flagged.groupBy("farm_id").agg(
        count("*").alias("row_count"),
        *(
            (count_if(passed) / count("*")).alias(name)
            for name, passed in checks.items()
        ),
    )
    consistency = when(col("registered"), col("consistency")).otherwise(0.0)
    return (
        with_registered_flag(scores, farms)
        .withColumn("consistency", consistency)
        .drop("registered")
    )


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles of clean readings' arrival delay in minutes, per arrival week.

    These show how long daily metrics keep changing, and how much lateness a live view must allow.
    """
    delay = minutes_between(col("reading_ts"), col("received_at")).cast("double")
    weekly = readings.withColumn("week_start", week_of(day_of("received_at")))
    return (
        ranked_values(weekly, ["week_start"], delay)
        .groupBy("week_start")
        .agg(
            F.sum("frequency").alias("readings"),
            sum_or_zero(when(col("value") < 0, col("frequency"))).alias("future_dated"),
            *(
                quantile(percent / 100).alias(f"p{percent}_minutes")
                for percent in (50, 90, 99)
            ),
        )
    )


def _find_duplicate_ids(parsed: DataFrame) -> DataFrame:
    """Return the (typically few) duplicate ids with their first row. Only two columns are read."""
    id_counts = parsed.groupBy("reading_id").agg(
        F.min("src_row").alias("_first_row"), count("*").alias("copies")
    )
    return materialise(id_counts.where(col("copies") > 1).drop("copies"))
