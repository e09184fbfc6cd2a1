"""Track alert changes between end-of-day snapshots as new and late readings arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    datediff,
    dense_rank,
    get,
    inline,
    lag,
    lead,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from furrow.functions.numbers import sum_exact_sums
from furrow.operators.alerts import grade_runs, is_low, find_low_runs
from furrow.operators.daily import daily_mean, get_labelled_farms
from furrow.rules import DEFAULT_ALERT_RULES, AlertRules
from furrow.schemas import ALERT_KEY, FARM_LABELS


def alert_notices(
    arrivals: DataFrame, farms: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return one notice per alert 'raised', 'regraded' or 'withdrawn' on each arrival date.

    Args:
        arrivals: the exact sum (`total`) and count (`readings`) of soil readings per `farm_id`,
            measurement `date` and `arrival_date`.
    """
    snapshot_window = Window.partitionBy(*ALERT_KEY).orderBy("snapshot")
    snapshot = col("snapshot")
    next_snapshot = col("next_snapshot")
    in_previous_snapshot = lag(next_snapshot).over(snapshot_window).eqNullSafe(snapshot)
    severity_changed = lag("severity").over(snapshot_window) != col("severity")
    in_next_snapshot = lead(snapshot).over(snapshot_window).eqNullSafe(next_snapshot)
    notices = array(
        _build_notice(
            snapshot,
            when(~in_previous_snapshot, "raised").when(severity_changed, "regraded"),
        ),
        _build_notice(next_snapshot, when(~in_next_snapshot, "withdrawn")),
    )
    return (
        _build_alert_snapshots(_build_low_day_versions(arrivals, farms, rules), rules)
        .withColumn("notices", notices)
        .select(*ALERT_KEY, inline("notices"), "end_date", "severity")
        .where(col("notice").isNotNull())
    )


def _build_low_day_versions(
    arrivals: DataFrame, farms: DataFrame, rules: AlertRules
) -> DataFrame:
    """Return each low version of a farm-day's mean, valid from `arrival_date` to `revised_on`."""
    arrival_window = Window.partitionBy("farm_id", "date").orderBy("arrival_date")
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_mean = daily_mean(
        sum_exact_sums(col("total"), cumulative_window),
        F.sum("readings").over(cumulative_window),
    )
    return (
        arrivals.repartition("farm_id")
        .groupBy("farm_id", "date", "arrival_date")
        .agg(
            sum_exact_sums(col("total")).alias("total"),
            F.sum("readings").alias("readings"),
        )
        .withColumns(
            {
                "reading_value_mean": running_mean,
                "revised_on": lead("arrival_date").over(arrival_window),
            }
        )
        .where(is_low(rules.low_threshold))
        .join(get_labelled_farms(farms), "farm_id")
        .select(
            "farm_id",
            *FARM_LABELS,
            "date",
            "arrival_date",
            "revised_on",
            "reading_value_mean",
        )
    )


def _build_alert_snapshots(versions: DataFrame, rules: AlertRules) -> DataFrame:
    """Compute the alerts as of each `snapshot` date on which they could have changed.

    Uses gaps-and-islands grouping: an alert always lies within an island (`stretch`) of consecutive
    days that were each low in some version. Each island is replayed only for the dates on which
    one of its own means changed, which avoids replaying the farm's full history.
    """
    date_rank = dense_rank().over(Window.partitionBy("farm_id").orderBy("date"))
    island_window = Window.partitionBy("farm_id", "stretch")
    change_dates = array_union(
        collect_set("arrival_date").over(island_window),
        collect_set("revised_on").over(island_window),
    )
    island_length = (
        datediff(F.max("date").over(island_window), F.min("date").over(island_window))
        + 1
    )
    snapshot = col("snapshot")
    revised_on = col("revised_on")
    snapshot_days = (
        versions.withColumn("stretch", unix_date("date") - date_rank)
        .withColumns({"change_days": sort_array(change_dates), "length": island_length})
        .where(col("length") >= rules.min_days)
        .select("*", posexplode("change_days").alias("step", "snapshot"))
        .where(snapshot >= col("arrival_date"))
        .where(revised_on.isNull() | (snapshot < revised_on))
        .withColumn("next_snapshot", get("change_days", col("step") + 1))
    )
    runs = find_low_runs(
        snapshot_days, rules.low_threshold, ["stretch", "snapshot", "next_snapshot"]
    )
    return grade_runs(runs, rules.min_days, rules.critical_threshold)


def _build_notice(notice_date: Column, notice_type: Column) -> Column:
    return struct(notice_date.alias("notice_date"), notice_type.alias("notice"))
