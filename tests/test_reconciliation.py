"""Test reconciliation of the three reading sources against hand-computed and plain Python results."""

from datetime import datetime

from furrow.operators.reconciliation import reconcile
from furrow.queries.quality import reconcile_reading_sources
from furrow.schemas import READING_COLUMNS, READINGS_SCHEMA
from tests import odd_data, plain_python
from tests.support import assert_rows, make_df

NOON = datetime(2023, 4, 1, 12)


def copy(reading_id, value=1.0, farm="F1", taken=NOON):
    return (reading_id, farm, "Rainfall", value, taken)


def test_reconcile_deduplicates_and_compares_sources(spark):
    feed = [
        (1, *copy("ZERO", 0.0, farm=None)),
        (2, *copy("BAD_FIRST", None)),
        (3, *copy("BAD_FIRST")),
        (4, *copy("THREE_WAYS")),
        (5, *copy(None)),
        (6, *copy("UNUSABLE", None)),
    ]
    messages = [
        (1, *copy("ZERO", -0.0, farm=None)),
        (2, *copy("BAD_FIRST", taken=None)),
        (3, *copy("BAD_FIRST", 7.0)),
        (4, *copy("THREE_WAYS", 2.0)),
    ]
    uploads = [(8, 2, *copy("THREE_WAYS", farm=None)), (9, 1, *copy("THREE_WAYS"))]
    reconciled_df = reconcile(
        make_df(spark, f"src_row bigint, {READINGS_SCHEMA}", feed),
        make_df(spark, f"message_id bigint, {READINGS_SCHEMA}", messages * 2),
        make_df(spark, f"file_id bigint, record_no bigint, {READINGS_SCHEMA}", uploads),
    )
    lineage_columns = ("feed.src_row", "broker.message_id", "upload.file_id")
    assert_rows(
        reconciled_df.select("reading_id", *lineage_columns, "status", "differing"),
        [
            ("ZERO", 1, 1, None, "agreed", None),
            ("BAD_FIRST", None, 3, None, "single", None),
            ("THREE_WAYS", 4, 4, 8, "conflict", "farm_id,reading_value"),
        ],
    )


def first_per_id(rows):
    """Map each reading ID to its first row, if valid, given ordered (lineage ID, *reading) rows."""
    first_rows = {row[1]: row for row in reversed(rows)}
    return {
        key: row
        for key, row in first_rows.items()
        if key is not None and None not in row[-2:]
    }


def test_reconciliation_matches_plain_python_on_edge_cases(spark, odd_tables, tmp_path):
    tables = odd_data.tables()
    feed = [
        (row[0], *plain_python.parse_reading(row[1:6]))
        for row in sorted(tables["sensor_readings"])
    ]
    broker = [
        (n, *plain_python.parse_message(x)[1:])
        for n, _, x in sorted(tables["sensor_messages"])
    ]
    uploads = [
        (row[0], *row[2:])
        for row in plain_python.uploaded_readings(tables["reading_files"])
    ]
    filtered_sources = (
        [row for row in rows if None not in row[-2:]] for rows in (broker, uploads)
    )
    sources = [first_per_id(rows) for rows in (feed, *filtered_sources)]

    expected, expected_exceptions = [], []
    for key in set().union(*sources):
        matched_rows = [source[key] for source in sources if key in source]
        column_values = zip(READING_COLUMNS, list(zip(*matched_rows))[1:], strict=True)
        differing = (
            ",".join(name for name, values in column_values if len(set(values)) > 1)
            or None
        )
        status = (
            "single"
            if len(matched_rows) == 1
            else "conflict" if differing else "agreed"
        )
        padded_rows = [source.get(key, [None] * 6) for source in sources]
        expected.append((key, *(row[0] for row in padded_rows), status, differing))
        if differing or key not in sources[0]:
            expected_exceptions.append((key, *(row[4] for row in padded_rows)))

    assert {row[4] for row in expected} == {"single", "agreed", "conflict"}
    assert_rows(reconcile_reading_sources(spark, odd_tables, str(tmp_path)), expected)
    value_columns = (
        f"{source}.reading_value" for source in ("feed", "broker", "upload")
    )
    exceptions_df = spark.read.parquet(f"{tmp_path}/source_exceptions")
    assert_rows(exceptions_df.select("reading_id", *value_columns), expected_exceptions)
