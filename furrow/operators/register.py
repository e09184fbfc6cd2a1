"""Farm register change processing and SCD Type 2 history of farm attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from furrow.functions.cells import is_missing, normalise_text
from furrow.operators.cleaning import parse_farms
from furrow.operators.ordered import OrderedGroups
from furrow.operators.relational import DELETE, UPSERT, last_per_key, lookup, union_all
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import FARM_ATTRIBUTES
from furrow.session import materialise

MAX_VERSIONS_TO_COMPARE = 256

_VERSION_COLUMNS = ("version_no", "region", "crop_type", "area_hectares")


def is_valid_change(rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Check that a raw update has a farm ID and is exactly an upsert or a delete. Never null."""
    is_known_type = coalesce(col("change_type").isin(UPSERT, DELETE), lit(False))
    return is_known_type & ~is_missing(col("farm_id"), rules)


def parse_valid_changes(
    updates: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Filter to valid updates and parse their attributes into typed columns."""
    return parse_farms(updates.where(is_valid_change(rules)), rules)


def find_deleted_farm_ids(
    df: DataFrame,
    raw_farms: DataFrame,
    updates: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Return the distinct `farm_id` values in `df` whose latest valid change is a delete.

    Matching ignores case and surrounding whitespace, but an ID that exactly matches an active
    farm is not treated as deleted. Missing IDs are excluded.
    """
    farm_id = col("farm_id")
    is_deleted = max_by(col("change_type") == DELETE, struct("changed_at", "change_id"))
    farm_status = (
        union_all([raw_farms.select("farm_id"), updates.where(is_valid_change(rules))])
        .groupBy("farm_id")
        .agg(coalesce(is_deleted, lit(False)).alias("has_left"))
    )
    deleted_ids = (
        farm_status.where("has_left")
        .select(normalise_text(farm_id).alias("departed"))
        .distinct()
    )
    return (
        df.select("farm_id")
        .where(~is_missing(farm_id, rules))
        .distinct()
        # Avoid a semi join: Spark would push it below `distinct` and join every row of a hot key.
        .join(deleted_ids, normalise_text(farm_id) == col("departed"))
        .join(farm_status, "farm_id", "left")
        .where(coalesce("has_left", lit(True)))
        .select("farm_id")
    )


def build_register_history(farms: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 farm history, with each version valid over [`valid_from`, `valid_to`).

    A null `valid_from` means no lower bound, and a null `valid_to` marks the current version.
    Timestamp ties go to the highest `change_id`. No-op changes do not create a version.
    """
    state = col("state")
    attributes = struct(*FARM_ATTRIBUTES)
    initial_states = farms.dropna(subset="farm_id").select(
        "farm_id", attributes.alias("state")
    )
    changed_states = last_per_key(
        changes, ["farm_id", "changed_at"], ["change_id"]
    ).select(
        "farm_id",
        when(col("change_type") == UPSERT, attributes).alias("state"),
        col("changed_at").alias("valid_from"),
    )
    versions = (
        OrderedGroups.of(
            union_all([initial_states, changed_states]), ["farm_id"], ["valid_from"]
        )
        # A deleted farm's state is null; wrap it in a struct so `with_previous` does not skip it.
        .with_previous("before", struct(state))
        .where(~state.eqNullSafe(col("before.state")))
        .checkpointed()
        .with_totals(before={"earlier_versions": state.isNotNull().cast("int")})
        .with_next("valid_to", col("valid_from"))
    )
    version_no = (col("earlier_versions") + 1).cast("int").alias("version_no")
    return versions.rows.where(state.isNotNull()).select(
        "farm_id", version_no, "valid_from", "valid_to", "state.*"
    )


def readings_with_farm_history(
    readings: DataFrame,
    history: DataFrame,
    max_versions_to_compare: int = MAX_VERSIONS_TO_COMPARE,
) -> DataFrame:
    """Left join each reading to the farm version valid at its timestamp (point-in-time join).

    A range join compares each reading with every version of its farm, which is cheapest when there
    are few. Farms with more than `max_versions_to_compare` use a window over a sorted timeline.
    """
    history = materialise(
        history.select("farm_id", "valid_from", "valid_to", *_VERSION_COLUMNS)
    )
    high_churn_farms = history.where(
        col("version_no") == max_versions_to_compare + 1
    ).select("farm_id")
    if high_churn_farms.isEmpty():
        return _attach_by_join(readings, history)

    def filter_by_churn(df: DataFrame, how: str) -> DataFrame:
        return lookup(df, high_churn_farms, ["farm_id"], how)

    return _attach_by_join(filter_by_churn(readings, "left_anti"), history).unionByName(
        _attach_by_window(
            filter_by_churn(readings, "left_semi"),
            filter_by_churn(history, "left_semi"),
        )
    )


def _attach_by_join(readings: DataFrame, history: DataFrame) -> DataFrame:
    reading_ts = col("reading_ts")
    start = col("valid_from")
    end = col("valid_to")
    in_valid_range = (start.isNull() | (start <= reading_ts)) & (
        end.isNull() | (reading_ts < end)
    )
    versions = history.withColumnRenamed("farm_id", "version_farm")
    same_farm = col("farm_id") == col("version_farm")
    joined = readings.join(versions, same_farm & in_valid_range, "left")
    return joined.select(*readings.columns, *_VERSION_COLUMNS)


def _attach_by_window(readings: DataFrame, history: DataFrame) -> DataFrame:
    # Version rows have a null `src_row`, so they sort before readings with the same timestamp.
    versions = history.select(
        "farm_id",
        col("valid_from").alias("reading_ts"),
        struct("valid_to", *_VERSION_COLUMNS).alias("version"),
    )
    timeline = OrderedGroups.of(
        union_all([readings, versions]), ["farm_id"], ["reading_ts", "src_row"]
    ).with_previous("latest", col("version"))
    end = col("latest.valid_to")
    valid_version = when(end.isNull() | (col("reading_ts") < end), col("latest"))
    return timeline.rows.where(col("version").isNull()).select(
        *readings.columns,
        *(valid_version[name].alias(name) for name in _VERSION_COLUMNS),
    )
