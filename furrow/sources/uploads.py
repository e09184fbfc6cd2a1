"""Parse CSV uploads from farm loggers, with each file's full contents in the `csv_text` column.

Every file has its own header, so fields are resolved by name for each row. Validation needs no
shuffle, and an invalid file cannot affect the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    array_size,
    col,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from furrow.functions.csv_text import split_fields, split_records, unquote
from furrow.operators.cleaning import parse_readings
from furrow.operators.relational import select_with_pushdown_barrier
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import READING_COLUMNS

OK = "ok"


def parse_uploads(files_df: DataFrame) -> DataFrame:
    """Replace `csv_text` with `status`, `header`, `body` records and `widths` (field counts).

    The status is 'empty' if there is no header, 'bad_header' if the header lacks a reading column,
    'malformed' if a record has more fields than the header, and otherwise 'ok'.
    """
    records = col("_records")
    header = col("header")
    missing_columns = array_except(lit(list(READING_COLUMNS)), header)
    status = (
        when(header.isNull(), "empty")
        .when(array_size(missing_columns) > 0, "bad_header")
        .when(array_max("widths") > array_size(header), "malformed")
        .otherwise(OK)
    )
    parsed_df = (
        files_df.withColumn("_records", split_records(col("csv_text")))
        .withColumn("header", transform(split_fields(get(records, 0)), unquote))
        .withColumn("body", F.slice(records, 2, array_size(records)))
        .withColumn(
            "widths", transform("body", lambda record: array_size(split_fields(record)))
        )
    )
    passthrough_columns = files_df.drop("csv_text").columns
    return select_with_pushdown_barrier(
        parsed_df,
        *passthrough_columns,
        status.alias("status"),
        "header",
        "body",
        "widths",
    )


def validate_uploads(files_df: DataFrame) -> DataFrame:
    """Return each file's status and, if 'ok', its record, short record and extra column counts."""
    column_count = array_size("header")
    metrics = {
        "records": array_size("widths").cast("bigint"),
        "short_records": array_size(
            F.filter("widths", lambda n: n < column_count)
        ).cast("bigint"),
        "extra_columns": column_count - len(READING_COLUMNS),
    }
    is_ok = col("status") == OK
    return parse_uploads(files_df).select(
        "file_id",
        "status",
        *(when(is_ok, value).alias(name) for name, value in metrics.items()),
    )


def extract_uploaded_readings(
    uploads_df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Extract typed records from the 'ok' files of `parse_uploads`, numbered from 1 per file."""
    column_indices = [
        (array_position("header", name) - 1).cast("int") for name in READING_COLUMNS
    ]
    records_df = (
        uploads_df.where(col("status") == OK)
        .select("file_id", array(*column_indices).alias("places"), "body")
        .select("file_id", "places", posexplode("body").alias("index", "record"))
        # Rebalance to avoid skew: a single task would otherwise parse every record of a large file.
        .hint("rebalance")
        .withColumn("fields", split_fields(col("record")))
    )
    field_columns = [
        unquote(get("fields", col("places")[i])).alias(name)
        for i, name in enumerate(READING_COLUMNS)
    ]
    record_no = (col("index") + 1).cast("bigint").alias("record_no")
    return parse_readings(
        select_with_pushdown_barrier(records_df, "file_id", record_no, *field_columns),
        rules,
    )
