"""Parse JSON sensor messages from a message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from furrow.functions.json_text import parse_json_object
from furrow.operators.cleaning import is_usable, parse_readings
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import READING_COLUMNS

OK = "ok"


def parse_messages(
    messages: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Parse each `payload` into the five typed reading columns and add a `status`.

    The status is 'malformed' unless the payload is exactly one JSON object, 'incomplete' if the
    reading has no value or no timestamp, and otherwise 'ok'. Also supports streaming DataFrames.
    """
    fields = col("_members")
    parsed = messages.withColumn(
        "_members", parse_json_object(col("payload"), READING_COLUMNS)
    )
    status = (
        when(fields.isNull(), "malformed").when(is_usable(), OK).otherwise("incomplete")
    )
    return parse_readings(parsed.select("*", "_members.*"), rules).select(
        *messages.columns, status.alias("status"), *READING_COLUMNS
    )
