"""Build the standard set of live tables using as few streaming queries as possible."""

from __future__ import annotations

from collections.abc import Collection

from furrow.plans.daily_table import DailyTable
from furrow.plans.dataset import FarmData
from furrow.streaming.ingest import ARRIVAL_ORDER, CleanReadingStream
from furrow.streaming.job import StreamJob
from furrow.streaming.live_alerts import AlertNotices, LiveAlerts
from furrow.streaming.live_tables import AnomalyFlags, LatestReadings, RegionWindows
from furrow.streaming.monitors import QualityMonitor, SilenceMonitor

LIVE_TABLES = (
    "daily",
    "alerts",
    "notices",
    "latest",
    "windows",
    "flags",
    "quality",
    "silences",
)


def build_live_jobs(
    data: FarmData, folder: str, tables: Collection[str] = LIVE_TABLES
) -> list[StreamJob]:
    """Build the jobs that maintain the given tables from raw readings in arrival order.

    `data` supplies the farm registry and the rules. If the rules have changed, alerts are
    recomputed, whereas notices and windows fail at startup.
    """
    spark = data.spark
    farms_df = data.farms
    alert_rules = data.alert_rules
    cleaning_rules = data.cleaning
    sinks = {
        "daily": DailyTable(spark, folder, farms_df),
        "notices": AlertNotices(spark, folder, farms_df, alert_rules),
        "latest": LatestReadings(spark, folder),
        "windows": RegionWindows(spark, folder, farms_df, alert_rules),
        "flags": AnomalyFlags(spark, folder),
        # Keep last so that alerts are not recomputed under rules that another sink rejects.
        "alerts": LiveAlerts(spark, folder, farms_df, alert_rules),
    }
    monitors = {
        "quality": QualityMonitor(spark, folder, farms_df, cleaning=cleaning_rules),
        "silences": SilenceMonitor(spark, folder, cleaning=cleaning_rules),
    }
    jobs: list[StreamJob] = [monitors[name] for name in monitors if name in tables]
    if selected_sinks := [sinks[name] for name in sinks if name in tables]:
        jobs.append(
            CleanReadingStream(
                spark, folder, selected_sinks, ARRIVAL_ORDER, cleaning_rules
            )
        )
    return jobs
