"""Tests for CSV reading and output writing, using synthetic edge-case values."""

import csv
import gzip
import random
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameReader

from furrow.schemas import InvalidInput
from furrow.sources import csv_files
from furrow.sources.csv_files import read_csv, with_positions
from furrow.sources.exports import OutputFolder
from tests.support import make_df, collect_sorted, settings


def read_in_order(spark, path, required=("a", "b")):
    numbered_df = with_positions(read_csv(spark, str(path), required))
    extra_columns = numbered_df.drop("position", *required).columns
    rows = collect_sorted(numbered_df, "position", *required, *extra_columns)
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def make_edge_case_rows(count=400):
    rng = random.Random(1)

    def make_random_field():
        return (
            "".join(rng.choices(" ,\"\\\n\r\t#'è\ufeff\0x", k=rng.randrange(5))) or None
        )

    return [(make_random_field(), make_random_field()) for _ in range(count)]


def test_reads_files_in_name_order_using_per_file_headers(spark, tmp_path):
    (tmp_path / "day 10.csv").write_bytes(
        "\ufeffb,note,a\r\n2,n,1\r\n\r\nNA,,\r\n".encode()
    )
    (tmp_path / "day 11.csv").write_text("\na,b,a\n3,4,ignored\nshort\n")
    (tmp_path / "day 12.csv").write_text("")
    (tmp_path / "day 2.csv.gz").write_bytes(gzip.compress(b'"a","b"\n5, 6 \n'))
    assert read_in_order(spark, tmp_path) == [
        ("1", "2", "n", None),
        (None, None, None, None),
        ("3", "4", None, "ignored"),
        ("short", None, None, None),
        ("5", " 6 ", None, None),
    ]


def test_preserves_row_order_across_file_splits(spark, tmp_path):
    for name, numbers in {"1.csv": range(100), "2.csv": range(100, 900)}.items():
        (tmp_path / name).write_text("a,b\n" + "".join(f"{n},x\n" for n in numbers))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = read_in_order(spark, tmp_path)
    assert actual == [(str(n), "x") for n in range(900)]


def test_quote_tracking_starts_at_first_multiline_record_in_file(spark, tmp_path):
    unquoted_csv = "a,b\n" + "1,x\n" * 500
    (tmp_path / "1.csv").write_text(f'{unquoted_csv}2,"x\ny"\n3,z\n')
    (tmp_path / "2.csv").write_text(unquoted_csv)
    patcher = patch.object(
        csv_files, "_parts_of_records", wraps=csv_files._parts_of_records
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}), patcher as spy:
        actual = read_in_order(spark, tmp_path)
    assert (
        actual == [("1", "x")] * 500 + [("2", "x\ny"), ("3", "z")] + [("1", "x")] * 500
    )
    assert spy.call_args.args[0].count() < 100


@pytest.mark.parametrize("split_bytes", ["5", "128m"])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    files = {
        b"a,b\n1,x\r\n2,NA\r\n": [("1", "x"), ("2", None)],
        b"a,b\r\n1,x\n2,y\n3,z\n": [("1", "x"), ("2", "y"), ("3", "z")],
        b"a,b\n1,x\n   \n2,y\n": [("1", "x"), ("2", "y")],
        b"a,b\n1,x\ry\n2,z\n": [("1", "x\ry"), ("2", "z")],
        b"  \na,b\n1,x\n": [("1", "x")],
        b'a,b\r\n1,"x\r\ny"\r\n': [("1", "x\r\ny")],
        b'a,b\n5" pipe,"\n\n \na,b\n\n"\n"\n","\n"': [
            ('5" pipe', "\n\n \na,b\n\n"),
            ("\n", "\n"),
        ],
    }
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = (
            spark.read.text(str(tmp_path), lineSep="\n")
            .select("*", "_metadata")
            .checkpoint()
        )
    with patch.object(DataFrameReader, "text", return_value=lines_df):
        assert read_in_order(spark, tmp_path) == [
            row for rows in files.values() for row in rows
        ]


def test_reads_multiline_csv_in_parallel(spark, tmp_path):
    with open(tmp_path / "cells.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("a", "b"), *make_edge_case_rows(2000)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert (
            csv_files._read_lines(spark, str(tmp_path), ["a"]).rdd.getNumPartitions()
            > 8
        )
        assert read_in_order(spark, tmp_path) == make_edge_case_rows(2000)


def test_raises_on_unclosed_quote(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(PySparkException, match="never closed"):
        read_csv(spark, str(tmp_path), ["a", "b"])


def test_reads_stdlib_csv_output_unchanged(spark, tmp_path):
    with open(tmp_path / "cells.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("a", "b"), *make_edge_case_rows()]
        )
    assert read_in_order(spark, tmp_path / "cells.csv") == make_edge_case_rows()


def test_export_round_trips_through_furrow_and_stdlib_readers(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    rows = make_edge_case_rows()
    df = make_df(spark, "a string, b string", rows).coalesce(1)
    outputs.write_csv("cells", df)
    assert collect_sorted(outputs.read_csv("cells", df.schema)) == collect_sorted(df)
    assert read_in_order(spark, outputs.path("cells")) == rows
    with open(
        next(tmp_path.glob("cells/part-*")), newline="", encoding="utf-8"
    ) as file:
        assert [(a or None, b or None) for a, b in csv.reader(file)] == [
            ("a", "b"),
            *rows,
        ]


def test_fails_fast_on_missing_file_header_or_column(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, f"{tmp_path}/absent.csv", ["a"])
    with pytest.raises(InvalidInput, match="no CSV file"):
        read_csv(spark, str(tmp_path), ["a"])
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("a,B\n1,2\n")
    with pytest.raises(InvalidInput, match=r"2\.csv lacks .* b"):
        read_csv(spark, str(tmp_path), ["a", "b"])


def test_raises_when_record_has_more_fields_than_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n1,21,5\n")
    with pytest.raises(PySparkException, match="more fields than the header"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_empty_dataframe_overwrites_output_with_header_only(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    df = make_df(spark, "a int, b int", [(1, 2)])
    outputs.write_csv("table", df)
    outputs.write_csv("table", df.where("a > 1"))
    assert [part.read_text() for part in tmp_path.glob("table/part-*")] == ["a,b\n"]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        OutputFolder(spark, str(tmp_path)).write_csv("table", spark.range(1))
    assert (tmp_path / "table" / "notes.txt").read_text() == "keep me"
