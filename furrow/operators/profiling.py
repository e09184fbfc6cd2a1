"""Column-level checks of the raw inputs, before any row is removed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from furrow.functions import cells
from furrow.functions.numbers import sum_or_zero
from furrow.functions.times import day_of
from furrow.operators.cleaning import FARM_CONVERSIONS, READING_CONVERSIONS
from furrow.operators.relational import lookup, union_all
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import FARM_LABELS, SENSOR, require_columns


@dataclass(frozen=True)
class TableSpec:
    """A raw table's column conversions and its key, required and label columns."""

    name: str
    conversions: Mapping[str, Callable[[Column, CleaningRules], Column]]
    key: str
    required: tuple[str, ...]
    labels: tuple[str, ...]


FARMS_SPEC = TableSpec(
    "farms", FARM_CONVERSIONS, key="farm_id", required=("farm_id",), labels=FARM_LABELS
)
READINGS_SPEC = TableSpec(
    "sensor_readings",
    READING_CONVERSIONS,
    key="reading_id",
    required=("reading_id", "reading_value", "reading_ts"),
    labels=SENSOR,
)


def profile_columns(
    raw: DataFrame, table: TableSpec, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Profile each text column: missing count, exact distinct count, lengths and mode."""
    columns = list(table.conversions)
    cell = col("cell")
    frequency = col("frequency")
    frequencies = (
        raw.unpivot([], columns, "column_name", "cell")
        .groupBy("column_name", cells.as_text(cell, rules).alias("cell"))
        .agg(count("*").alias("frequency"))
    )
    # Ensure each column gets an output row even if the table is empty.
    all_columns = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name")
    )
    is_present = cell.isNotNull()
    return (
        union_all([frequencies, all_columns])
        .groupBy(lit(table.name).alias("table_name"), "column_name")
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(when(~is_present, frequency)).alias("missing_count"),
            count(cell).alias("distinct_count"),
            F.min(length(cell)).alias("min_length"),
            F.max(length(cell)).alias("max_length"),
            min_by(cell, when(is_present, struct(-frequency, cell))).alias("top_value"),
            coalesce(F.max(when(is_present, frequency)), lit(0)).alias("top_count"),
        )
    )


def validate_schema(
    raw: DataFrame, table: TableSpec, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Report each declared column's missing, malformed and duplicate counts, and if it `passed`.

    Raises an error naming the column if a declared column is absent.
    """
    require_columns(table.name, raw.columns, table.conversions)
    key = cells.as_text(col(table.key), rules)
    # Count duplicates separately, so only the keys are shuffled rather than all the other counters.
    duplicate_key_count = raw.agg(count(key) - count_distinct(key)).scalar()
    findings = []
    for name, convert in table.conversions.items():
        text = cells.as_text(col(name), rules)
        duplicate_count = duplicate_key_count if name == table.key else lit(0)
        findings.append(
            struct(
                lit(table.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(name in table.required).alias("required"),
                (count("*") - count(text)).alias("missing_count"),
                (count(text) - count(convert(col(name), rules))).alias(
                    "malformed_count"
                ),
                duplicate_count.cast("bigint").alias("repeated_count"),
            )
        )
    violations = (
        col("malformed_count")
        + col("repeated_count")
        + when(col("required"), col("missing_count")).otherwise(0)
    )
    return (
        raw.agg(array(*findings).alias("findings"))
        .select(inline("findings"))
        .withColumn("passed", violations == 0)
    )


def conversion_metrics(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Count converted, repaired, missing and failed cells per load date, column and outcome."""

    def classify_failure(name: str) -> Column:
        converted = READING_CONVERSIONS[name](col(name), rules)
        is_missing = cells.is_missing(col(name), rules)
        return when(is_missing, "missing").when(converted.isNull(), "failed")

    raw_ts = col("reading_ts")
    outcomes = {
        "sensor_type": classify_failure("sensor_type").when(
            col("sensor_type").isin(list(rules.sensor_aliases)), "alias_fixed"
        ),
        "reading_value": classify_failure("reading_value"),
        "reading_ts": classify_failure("reading_ts")
        .when(cells.repair_time_text(raw_ts, rules) != raw_ts, "year_repaired")
        .when(cells.has_surrounding_whitespace(raw_ts), "stripped"),
    }
    return (
        raw.select(
            day_of("received_at").alias("load_date"),
            *(
                outcome.otherwise("ok").alias(name)
                for name, outcome in outcomes.items()
            ),
        )
        .unpivot("load_date", list(outcomes), "column_name", "outcome")
        .groupBy("load_date", "column_name", "outcome")
        .agg(count("*").alias("cells"))
    )


def find_spelling_variants(
    raw: DataFrame, table: TableSpec, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or surrounding whitespace.

    All other steps compare text exactly, so a variant becomes a separate region, farm or type
    and its rows drop out of the results. The output shows which values to correct or alias.
    """
    spelling = col("spelling")
    label_keys = ["column_name", "loose_spelling"]
    spellings = (
        raw.unpivot([], list(table.labels), "column_name", "spelling")
        .groupBy("column_name", spelling)
        .agg(count("*").alias("row_count"))
        .where(~cells.is_missing(spelling, rules))
        .withColumn("loose_spelling", cells.normalise_text(spelling))
    )
    most_frequent = spellings.groupBy(*label_keys).agg(
        min_by(spelling, struct(-col("row_count"), spelling)).alias("usual_spelling")
    )
    return (
        lookup(spellings, most_frequent, label_keys, "inner")
        .where(spelling != col("usual_spelling"))
        .withColumn("table_name", lit(table.name))
        .select("table_name", "column_name", spelling, "usual_spelling", "row_count")
    )
