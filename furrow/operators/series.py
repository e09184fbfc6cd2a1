"""Time series operators for farm readings: gap detection, stuck sensors and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    struct,
    when,
)

from furrow.functions.times import day_of, minutes_between
from furrow.operators.cleaning import filter_identified_sensors
from furrow.operators.daily import filter_sensor_types
from furrow.operators.ordered import BLOCK, OrderedGroups
from furrow.rules import SOIL_MOISTURE, TEMPERATURE
from furrow.schemas import SENSOR

GAP_THRESHOLD = timedelta(hours=48)


def find_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Find gaps longer than `threshold` per key, as `gap_start` and `gap_end`.

    Each key's last timestamp is also returned, with a null `gap_end`. No such gap fits in a
    tumbling window of length `threshold`, so windows are pre-aggregated to their min and max times.
    """
    time_window = F.window(time_col, f"{int(threshold.total_seconds())} seconds")
    next_event = lead("earliest").over(Window.partitionBy(*keys).orderBy("earliest"))
    start, end = col("gap_start"), col("gap_end")
    return (
        events.groupBy(*keys, time_window)
        .agg(F.min(time_col).alias("earliest"), F.max(time_col).alias("gap_start"))
        .select(*keys, start, next_event.alias("gap_end"))
        .where(end.isNull() | (end - start > lit(threshold)))
    )


def find_reporting_gaps(
    readings: DataFrame, threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive readings of each sensor."""
    return (
        find_gaps(filter_identified_sensors(readings), SENSOR, "reading_ts", threshold)
        .where(col("gap_end").isNotNull())
        .withColumn("gap_minutes", minutes_between(col("gap_start"), col("gap_end")))
        .withColumn("empty_days", datediff(day_of("gap_end"), day_of("gap_start")) - 1)
    )


def stuck_sensors(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find maximal runs of consecutive equal values from soil moisture and temperature sensors.

    Runs are first detected within blocks of sorted readings. Only segments at a block boundary
    can be part of a longer run, so only those are grouped per sensor and merged across blocks.
    """
    order_by = ["reading_ts", "src_row"]
    sensor_readings = filter_identified_sensors(
        filter_sensor_types(readings, SOIL_MOISTURE, TEMPERATURE)
    )
    groups = OrderedGroups.of(
        sensor_readings.select(*SENSOR, *order_by, "reading_value"), SENSOR, order_by
    )
    value = col("reading_value")
    block_window = groups.block_window

    flagged = groups.blocks.withColumns(
        {
            "opens_block": lag(value).over(block_window).isNull(),
            "closes_block": lead(value).over(block_window).isNull(),
            "continues": lag(value).over(block_window).eqNullSafe(value),
            "first_src_row": col("src_row"),
            "first_ts": col("reading_ts"),
            "last_ts": col("reading_ts"),
            "readings": lit(1),
        }
    )
    segments = _merge_run_segments(
        flagged,
        [*SENSOR, BLOCK],
        block_window,
        bool_or("opens_block").alias("opens_block"),
        bool_or(col("opens_block") | col("closes_block")).alias("at_edge"),
    ).where(col("at_edge") | (col("readings") >= min_readings))

    cross_block_window = Window.partitionBy(*SENSOR, "inside_block").orderBy(
        "first_ts", "first_src_row"
    )
    continues_run = col("opens_block") & lag(value).over(cross_block_window).eqNullSafe(
        value
    )
    segments = segments.withColumn("inside_block", when(~col("at_edge"), col(BLOCK)))
    runs = _merge_run_segments(
        segments.withColumn("continues", continues_run),
        [*SENSOR, "inside_block"],
        cross_block_window,
    )
    return runs.where(col("readings") >= min_readings).select(
        "first_src_row", *SENSOR, "first_ts", "last_ts", "readings", value
    )


def moisture_with_latest_temperature(
    readings: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """As-of join each soil reading to its farm's latest temperature at most `max_age` earlier."""
    is_soil = col("is_soil")
    reading_ts = col("reading_ts")
    sensor_readings = filter_identified_sensors(
        filter_sensor_types(readings, SOIL_MOISTURE, TEMPERATURE)
    ).select(
        "src_row",
        "farm_id",
        reading_ts,
        "reading_value",
        (col("sensor_type") == SOIL_MOISTURE).alias("is_soil"),
    )
    timeline = OrderedGroups.of(
        sensor_readings, ["farm_id"], ["reading_ts", "is_soil", "src_row"]
    )
    paired = timeline.with_previous(
        "latest", when(~is_soil, struct("reading_value", reading_ts))
    )
    latest_temperature = when(
        reading_ts - col("latest.reading_ts") <= lit(max_age), col("latest")
    )
    return paired.rows.where(is_soil).select(
        "src_row",
        "farm_id",
        reading_ts,
        col("reading_value").alias("moisture"),
        latest_temperature["reading_value"].alias("temperature"),
        latest_temperature["reading_ts"].alias("temperature_ts"),
    )


def _merge_run_segments(
    segments: DataFrame, keys: Sequence[str], window: WindowSpec, *aggregates: Column
) -> DataFrame:
    """Merge each segment flagged `continues` into the preceding segment (gaps and islands)."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = ~col("continues")
    return (
        segments.withColumn("run", count_if(is_run_start).over(cumulative_window))
        .groupBy(*keys, "run")
        .agg(
            F.min(when(is_run_start, col("first_src_row"))).alias("first_src_row"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.min("reading_value").alias("reading_value"),
            *aggregates,
        )
    )
