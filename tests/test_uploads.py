"""Test CSV upload and JSON message ingestion against Python's standard library parsers."""

import random

from furrow.plans.backfill import BackfilledReadings
from furrow.plans.dataset import FarmData
from furrow.queries import uploads
from furrow.schemas import READING_COLUMNS
from furrow.sources.messages import parse_messages
from furrow.sources.uploads import parse_uploads, extract_uploaded_readings
from tests import odd_data, plain_python
from tests.support import assert_rows, make_df, collect_sorted


def test_file_validation_matches_plain_python(spark, odd_tables):
    expected = []
    for file_id, *_, text in odd_data.tables()["reading_files"]:
        status, header, records = plain_python.upload(text)
        short_record_count = sum(len(record) < len(header) for record in records)
        counts = (
            (len(records), short_record_count, len(header) - 5)
            if status == "ok"
            else (None,) * 3
        )
        expected.append((file_id, status, *counts))
    assert {row[1] for row in expected} == {"ok", "empty", "bad_header", "malformed"}
    assert_rows(uploads.validate_reading_files(spark, odd_tables), expected)


def test_load_quarantines_rejected_files(spark, odd_tables, tmp_path):
    files = odd_data.tables()["reading_files"]
    loaded_df = uploads.load_reading_files(spark, odd_tables, str(tmp_path))
    assert_rows(loaded_df, plain_python.uploaded_readings(files))
    statuses = [(file_id, plain_python.upload(text)[0]) for file_id, *_, text in files]
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_files")
    assert collect_sorted(rejected_df, "file_id", "status") == [
        row for row in statuses if row[1] != "ok"
    ]


def test_parses_random_and_very_long_fields(spark):
    rng = random.Random(2)

    def make_random_field():
        content = "".join(rng.choices('a,"\n\r \\', k=rng.randrange(4)))
        needs_quotes = any(character in content for character in ',"\n\r')
        return '"' + content.replace('"', '""') + '"' if needs_quotes else content

    records = [
        ",".join(make_random_field() for _ in range(rng.randint(1, 5)))
        for _ in range(500)
    ]
    records.append('"' + 'x"",\n' * 50_000 + '",F1')
    lines = [
        line + rng.choice(["\n", "\r\n"])
        for line in [",".join(READING_COLUMNS), *records]
    ]
    files = [(1, "".join(lines))]
    actual_df = extract_uploaded_readings(
        parse_uploads(make_df(spark, "file_id bigint, csv_text string", files))
    )
    assert_rows(actual_df, plain_python.uploaded_readings(files))


def test_backfill_inserts_only_missing_readings_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    feed_rows = FarmData(spark, odd_tables).readings.drop("src_row").collect()
    expected = {row.reading_id: (*row, "feed", None) for row in feed_rows}
    for file_id, _, *reading in plain_python.uploaded_readings(
        odd_data.tables()["reading_files"]
    ):
        if None not in (reading[0], *reading[3:]):
            expected.setdefault(reading[0], (*reading, "file", file_id))
    assert len(expected) > len(feed_rows)
    for _ in range(2):
        merged_df = uploads.backfill_from_files(spark, odd_tables, str(tmp_path))
        assert_rows(merged_df, expected.values())
    assert BackfilledReadings(spark, str(tmp_path)).read_batches([2]).count() == 0


def test_messages_must_be_exactly_one_json_object(spark, odd_tables):
    parsed_df = parse_messages(FarmData(spark, odd_tables).table("sensor_messages"))
    messages = odd_data.tables()["sensor_messages"]
    assert_rows(
        parsed_df, [(*row, *plain_python.parse_message(row[-1])) for row in messages]
    )
