"""Parse raw text rows into typed, deduplicated readings and farms.

Raw rows include `src_row`, their position in file order, which determines the first occurrence of
a key. Extra columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from furrow.functions import cells
from furrow.functions.numbers import is_finite
from furrow.functions.times import day_of
from furrow.operators.relational import (
    first_per_key,
    lookup,
    select_with_pushdown_barrier,
)
from furrow.operators.sieve import BloomFilter
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import FARM_COLUMNS, READING_COLUMNS, SENSOR, InvalidInput

READING_CONVERSIONS = {
    "reading_id": cells.as_text,
    "farm_id": cells.as_text,
    "sensor_type": cells.as_sensor_type,
    "reading_value": cells.as_number,
    "reading_ts": cells.as_time,
}
FARM_CONVERSIONS = {
    "farm_id": cells.as_text,
    "region": cells.as_text,
    "crop_type": cells.as_text,
    "area_hectares": cells.as_whole_number,
    "owner_name": cells.as_text,
    "start_date": cells.as_date,
}


def parse_readings(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Convert the five reading columns in place, keeping every row."""
    return raw.withColumns(
        {
            name: convert(col(name), rules)
            for name, convert in READING_CONVERSIONS.items()
        }
    )


def parse_farms(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Convert the six farm columns in place, keeping every row."""
    return raw.withColumns(
        {name: convert(col(name), rules) for name, convert in FARM_CONVERSIONS.items()}
    )


def build_duplicate_id_filter(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> BloomFilter:
    """Build a Bloom filter of duplicate reading ids that can be reused across steps."""
    return BloomFilter.of_repeats(_with_parsed_ids(raw, rules), ["reading_id"])


def deduplicate_readings(
    parsed: DataFrame,
    duplicate_filter: BloomFilter | None = None,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per reading id, even if unusable. All null ids are treated as one id.

    The ids are scanned eagerly to find duplicates. Only candidate duplicates are shuffled; other
    rows stay in file order, in which they compress and aggregate far better.

    Args:
        duplicate_filter: an optional prebuilt Bloom filter containing all duplicate ids.
        count_as: the name of an optional extra column holding the number of rows per id.
    """
    duplicate_filter = duplicate_filter or BloomFilter.of_repeats(
        parsed, ["reading_id"]
    )
    unique_rows = duplicate_filter.passed(parsed)
    aggregates = []
    if count_as is not None:
        unique_rows = unique_rows.withColumn(count_as, lit(1))
        aggregates = [count("*").alias(count_as)]
    return unique_rows.union(
        first_per_key(
            duplicate_filter.caught(parsed), ["reading_id"], ["src_row"], *aggregates
        )
    )


def parse_and_deduplicate(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    duplicate_filter: BloomFilter | None = None,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Apply `deduplicate_readings` and parse each row once, regardless of downstream filters."""
    deduplicated = deduplicate_readings(
        _with_parsed_ids(raw, rules), duplicate_filter, count_as=count_as
    )
    # The inner barrier stops Spark from recompiling the conversions for each side of the union.
    return select_with_pushdown_barrier(
        parse_readings(select_with_pushdown_barrier(deduplicated, "*"), rules), "*"
    )


def is_usable() -> Column:
    """Return whether a parsed reading has both a value and a timestamp."""
    return col("reading_value").isNotNull() & col("reading_ts").isNotNull()


def clean_readings(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    duplicate_filter: BloomFilter | None = None,
) -> DataFrame:
    """Parse and deduplicate readings, then drop those without a value or a timestamp.

    Deduplication runs before validation, so a valid resend never replaces an invalid first row.
    """
    return parse_and_deduplicate(raw, rules, duplicate_filter).where(is_usable())


def clean_readings_for_types(
    raw: DataFrame,
    sensor_types: Sequence[str],
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Return `clean_readings` for the given sensor types, more cheaply than filtering afterwards.

    Rows of other types cannot be filtered out early, since one may be the first occurrence of an
    id. Their fields are nulled instead, so they are neither converted nor shuffled in full.
    """
    is_selected = cells.as_sensor_type(col("sensor_type"), rules).isin(
        list(sensor_types)
    )
    non_key_columns = (name for name in READING_CONVERSIONS if name != "reading_id")
    masked_columns = {
        name: when(col("_is_wanted"), col(name)) for name in non_key_columns
    }
    masked = (
        raw.withColumn("_is_wanted", is_selected)
        .withColumns(masked_columns)
        .drop("_is_wanted")
    )
    return clean_readings(masked, rules)


def clean_farms(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse and deduplicate farms, keeping the first row per farm id.

    An unparseable start date becomes null. In strict mode it eagerly raises `InvalidInput`, but
    only for rows that remain after deduplication.
    """
    with_ids = raw.withColumn("farm_id", cells.as_text(col("farm_id"), rules))
    deduplicated = first_per_key(with_ids, ["farm_id"], ["src_row"])
    if strict:
        _validate_start_dates(deduplicated, rules)
    return parse_farms(deduplicated, rules)


def enrich_readings(readings: DataFrame, farms: DataFrame) -> DataFrame:
    """Add farm attributes (null for unknown farms) and the calendar `date` to clean readings.

    All extra columns are kept. An extra column that exists on both sides of the join, or is named
    `date`, gets the suffix `_x` on the readings side and `_y` on the farms side. The standard
    columns always keep their names.
    """
    farms = farms.drop("src_row")
    renamed_readings = _rename_conflicting_columns(
        readings, ("src_row", *READING_COLUMNS), farms.columns, "_x"
    )
    used_names = [*readings.columns, *renamed_readings.columns]
    enriched = lookup(
        renamed_readings,
        _rename_conflicting_columns(farms, FARM_COLUMNS, used_names, "_y"),
        ["farm_id"],
    )
    return enriched.withColumn("date", day_of("reading_ts"))


def with_registered_flag(df: DataFrame, farms: DataFrame) -> DataFrame:
    """Add `registered`, which is true if the row has a farm id found in the clean register."""
    register = farms.select("farm_id", col("farm_id").isNotNull().alias("registered"))
    return lookup(df, register, ["farm_id"]).fillna({"registered": False})


def filter_identified_sensors(readings: DataFrame) -> DataFrame:
    """Keep the readings that have both a farm id (registered or not) and a sensor type."""
    return readings.dropna(subset=list(SENSOR))


def filter_finite_values(readings: DataFrame) -> DataFrame:
    """Keep the readings whose value is a finite number."""
    return readings.where(is_finite(col("reading_value")))


def _with_parsed_ids(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    return raw.withColumn("reading_id", cells.as_text(col("reading_id"), rules))


def _rename_conflicting_columns(
    df: DataFrame,
    standard_columns: Sequence[str],
    other_columns: Sequence[str],
    suffix: str,
) -> DataFrame:
    """Append `suffix` to conflicting extra columns until their names are unique, ignoring case."""
    reserved_names = {name.lower() for name in (*other_columns, "date")}
    used_names = reserved_names | {name.lower() for name in df.columns}
    new_names = []
    for name in df.columns:
        if name not in standard_columns and name.lower() in reserved_names:
            while name.lower() in used_names:
                name += suffix
            used_names.add(name.lower())
        new_names.append(name)
    return df.toDF(*new_names)


def _validate_start_dates(farms: DataFrame, rules: CleaningRules) -> None:
    raw_date = col("start_date")
    is_malformed = (
        ~cells.is_missing(raw_date, rules) & cells.as_date(raw_date, rules).isNull()
    )
    example = farms.where(is_malformed).select("farm_id", "start_date").first()
    if example is not None:
        raise InvalidInput(
            f"farm {example.farm_id!r} has the unreadable start_date {example.start_date!r}"
        )
