"""Daily metrics for external use, with pseudonymised farm ids and k-anonymous labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, lit, sha2, struct, when

from furrow.operators.relational import lookup
from furrow.schemas import FARM_LABELS, SENSOR_DAY
from furrow.session import ZSTD_OPTIONS, materialise

MIN_FARMS = 5

_KEY_COLUMNS = ("farm_key", "date", "sensor_type")
_METRIC_COLUMNS = (
    "reading_value_mean",
    "reading_value_min",
    "reading_value_max",
    "reading_value_count",
)


def pseudonymise_farm_id(farm_id: Column, secret: str) -> Column:
    """Hash a farm id into a deterministic key that cannot be recomputed without the secret."""
    if not secret:
        raise ValueError(
            "pseudonyms need a secret, or anyone could recompute them from farm ids"
        )
    return sha2(concat(lit(f"{secret}:"), farm_id), 256)


def generalise_labels(daily: DataFrame, min_farms: int = MIN_FARMS) -> DataFrame:
    """Map each (region, crop) pair to a `published` pair that covers at least `min_farms` farms.

    Smaller groups have their crop nulled, then their region if still too small. Pairs that remain
    below the threshold are suppressed. The windows process one row per label pair, not per farm.
    """
    pairs = daily.groupBy(*FARM_LABELS).agg(count_distinct("farm_id").alias("farms"))
    pairs = pairs.withColumn("given", struct(*FARM_LABELS))
    has_min_farms = F.sum("farms").over(Window.partitionBy(*FARM_LABELS)) >= min_farms
    for label in ("crop_type", "region"):
        pairs = pairs.withColumn(label, when(has_min_farms, col(label)))
    return (
        pairs.withColumn("is_shared", has_min_farms)
        .where("is_shared")
        .select("given.*", struct(*FARM_LABELS).alias("published"))
    )


def pseudonymise(
    daily: DataFrame, secret: str, min_farms: int = MIN_FARMS
) -> DataFrame:
    """Replace the farm id in the daily metrics with `farm_key` and apply `generalise_labels`.

    Rows are partitioned and sorted by the hashed key, so their order leaks nothing about the ids.
    """
    farm_key = pseudonymise_farm_id(col("farm_id"), secret)
    # Replace the ids with the long hashes only after the shuffle; sorted runs compress well on disk.
    sorted_daily = (
        daily.select(*SENSOR_DAY, *FARM_LABELS, *_METRIC_COLUMNS)
        .repartition(farm_key)
        .withColumn("farm_id", farm_key)
        .sortWithinPartitions(*SENSOR_DAY)
    )
    metrics = materialise(sorted_daily, **ZSTD_OPTIONS)
    return (
        lookup(
            metrics,
            materialise(generalise_labels(metrics, min_farms)),
            FARM_LABELS,
            "inner",
        )
        .withColumnRenamed("farm_id", "farm_key")
        .select(*_KEY_COLUMNS, "published.*", *_METRIC_COLUMNS)
    )
