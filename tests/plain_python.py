"""Unoptimised pure-Python reference parsers used to verify the Spark expressions."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Sequence
from datetime import datetime

from furrow.rules import MISSING_TOKENS
from furrow.schemas import READING_COLUMNS

csv.field_size_limit(10**8)


def text(cell: str | None) -> str | None:
    return None if cell in MISSING_TOKENS else cell


def number(cell: str | None) -> float | None:
    if cell is None or not cell.isascii() or "_" in cell:
        return None
    try:
        value = float(cell)
    except ValueError:
        return None
    return None if math.isnan(value) else value


def parse_timestamp(cell: str | None) -> datetime | None:
    normalised = " ".join((cell or "").replace("20023", "2023").split())
    try:
        parsed = datetime.strptime(normalised, "%d/%m/%Y %H:%M")
    except ValueError:
        return None
    return parsed if normalised.isascii() and 1677 <= parsed.year <= 2262 else None


def parse_reading(cells: Sequence[str | None]) -> tuple:
    reading_id, farm_id, sensor_type, value, reading_ts = cells
    sensor_type = "SoilMoisture" if sensor_type == "SoilM" else text(sensor_type)
    return (
        text(reading_id),
        text(farm_id),
        sensor_type,
        number(value),
        parse_timestamp(reading_ts),
    )


def upload(csv_text: str | None) -> tuple[str, list[str], list[list[str]]]:
    """Parse an uploaded CSV file and return its status, header and records."""
    # The csv module treats a bare carriage return as a record terminator, but in uploads it is data.
    body = (
        (csv_text or "")
        .removeprefix("\ufeff")
        .replace("\r", "\x01")
        .replace("\x01\n", "\r\n")
    )
    lines = [line for line in csv.reader(io.StringIO(body, newline="")) if line]
    if not lines:
        return "empty", [], []
    header, *records = [
        [field.replace("\x01", "\r") for field in line] for line in lines
    ]
    if not set(READING_COLUMNS) <= set(header):
        return "bad_header", header, []
    if any(len(record) > len(header) for record in records):
        return "malformed", header, []
    return "ok", header, records


def uploaded_readings(files: Sequence[tuple]) -> list[tuple]:
    rows = []
    for file_id, *_, csv_text in files:
        _, header, records = upload(csv_text)
        for record_no, record in enumerate(records, start=1):
            padded = record + [None] * len(header)
            cells = [padded[header.index(name)] for name in READING_COLUMNS]
            rows.append((file_id, record_no, *parse_reading(cells)))
    return rows


def parse_message(payload: str | None) -> tuple:
    """Parse a JSON payload and return its status and the five reading columns."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(
            payload or "",
            parse_float=str,
            parse_int=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ("malformed", *[None] * 5)
    parsed = parse_reading([fields.get(name) for name in READING_COLUMNS])
    return ("incomplete" if None in parsed[3:] else "ok", *parsed)
