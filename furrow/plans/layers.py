"""Raw, cleansed and curated tables, each partitioned by date and built from the previous layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from furrow.functions.times import day_of
from furrow.operators.cleaning import deduplicate_readings, is_usable, parse_readings
from furrow.operators.daily import daily_metrics
from furrow.operators.relational import lookup, select_with_pushdown_barrier, union_all
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import DAILY_METRICS_SCHEMA, RAW_READINGS_SCHEMA, READINGS_SCHEMA
from furrow.session import ZSTD_OPTIONS, materialise, small_splits
from furrow.sources.folders import list_entries

LAYER_SCHEMAS = {
    "raw": f"{RAW_READINGS_SCHEMA}, date date",
    "cleansed": f"src_row bigint, {READINGS_SCHEMA}, date date",
    "curated": DAILY_METRICS_SCHEMA,
}


class LayeredTables:
    """Three Parquet tables in one folder. Writes overwrite only the targeted date partitions.

    The raw layer is partitioned by arrival date, and the cleansed and curated layers by
    measurement date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._cleaning = cleaning

    def load(self, raw_readings: DataFrame, farms: DataFrame) -> None:
        """Write complete arrival-date partitions and fully rebuild the downstream layers."""
        self.load_raw(raw_readings)
        self.build_cleansed()
        self.build_curated(farms)

    def load_raw(self, raw_readings: DataFrame) -> None:
        """Write the rows unchanged, overwriting the partitions for their arrival dates."""
        with small_splits(self._spark):
            with_date = raw_readings.withColumn("date", day_of("received_at"))
            self._overwrite_days_in("raw", rebalance_by_day_if_needed(with_date))

    def build_cleansed(self, days: Sequence[date] | None = None) -> None:
        """Rebuild the cleansed layer for the given days (default: all).

        A reading's first occurrence may have arrived on any day, so the whole raw layer is scanned.
        Only rows whose id was measured on the requested days are shuffled. Readings that arrived on
        their measurement date are already co-located; the others are rebalanced by date.
        """
        raw = (
            self.read("raw")
            .drop("received_at")
            .withColumnRenamed("date", "arrival_date")
        )
        parsed = parse_readings(raw, self._cleaning)
        if days is not None:
            candidates = _filter_days(
                parsed.withColumn("date", day_of("reading_ts")), days
            )
            ids = materialise(candidates.select("reading_id").distinct())
            parsed = lookup(parsed, ids, ["reading_id"], "left_semi")
        with small_splits(self._spark):
            readings = select_with_pushdown_barrier(
                deduplicate_readings(parsed), "*"
            ).where(is_usable())
            with_date = readings.withColumn("date", day_of("reading_ts"))
            is_colocated = col("date").eqNullSafe(col("arrival_date")) & lit(
                days is None
            )
            cleansed = with_date.where(is_colocated).union(
                _rebalance_by_day(with_date.where(~is_colocated))
            )
            self.replace_days(
                "cleansed", cleansed.drop("arrival_date"), days, gathered=True
            )

    def build_curated(
        self, farms: DataFrame, days: Sequence[date] | None = None
    ) -> None:
        """Rebuild daily metrics for `days` (default: all), reading only those partitions."""
        with small_splits(self._spark):
            readings = _filter_days(self.read("cleansed"), days)
            self.replace_days("curated", daily_metrics(readings, farms), days)

    def read(self, layer: str) -> DataFrame:
        """Read a layer. Filtering on `date` enables partition pruning."""
        return self._spark.read.schema(LAYER_SCHEMAS[layer]).parquet(self._path(layer))

    def inventory(self) -> DataFrame:
        """Count the stored rows and distinct farm ids per layer and day."""
        layers = [
            self.read(layer).select(lit(layer).alias("layer"), "date", "farm_id")
            for layer in LAYER_SCHEMAS
        ]
        return (
            union_all(layers)
            .groupBy("layer", "date")
            .agg(
                count("*").alias("row_count"), count_distinct("farm_id").alias("farms")
            )
        )

    def replace_days(
        self,
        layer: str,
        df: DataFrame,
        days: Sequence[date] | None,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite date partitions, including newly empty ones that dynamic overwrite skips.

        Args:
            gathered: whether each day's rows are already co-located in a few tasks and can be
                written without a shuffle.
        """
        df = _filter_days(df, days)
        previous_files = self._files_by_day(layer, days)
        self._overwrite_days_in(layer, df if gathered else _rebalance_by_day(df))
        for partition_path, files in previous_files.items():
            if list_entries(self._spark, partition_path) == files:
                df.drop("date").limit(0).write.mode("overwrite").parquet(partition_path)

    def _overwrite_days_in(self, layer: str, df: DataFrame) -> None:
        (
            df.write.partitionBy("date")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self._path(layer), **ZSTD_OPTIONS)
        )

    def _files_by_day(
        self, layer: str, days: Sequence[date] | None
    ) -> dict[str, list[str]]:
        prefixes = "date=" if days is None else tuple(f"date={day}" for day in days)
        names = list_entries(self._spark, self._path(layer))
        folders = [
            f"{self._path(layer)}/{name}" for name in names if name.startswith(prefixes)
        ]
        return {folder: list_entries(self._spark, folder) for folder in folders}

    def _path(self, layer: str) -> str:
        return f"{self._folder}/{layer}"


def rebalance_by_day_if_needed(df: DataFrame) -> DataFrame:
    """Rebalance by `date` only if the current partitioning would write too many small files."""
    output_files = df.select(spark_partition_id().alias("task"), "date").distinct()
    baseline_file_count = count_distinct("task") + count_distinct("date")
    needs_rebalance = output_files.agg(count("*") > 2 * baseline_file_count).first()[0]
    return _rebalance_by_day(df) if needs_rebalance else df


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by `date` so small partitions get one file and skewed ones span many tasks."""
    return df.hint("rebalance", "date")


def _filter_days(df: DataFrame, days: Sequence[date] | None) -> DataFrame:
    return (
        df if days is None else df.where(col("date").isin([str(day) for day in days]))
    )
