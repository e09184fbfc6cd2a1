"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic.

The data is skewed: one farm sends a third of the readings and one ID has many duplicates. File
order differs from arrival order, and the date range spans the start of daylight saving time in
the test session's time zone.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from furrow.schemas import MESSAGES_SCHEMA, RAW_READINGS_SCHEMA, READING_COLUMNS
from tests.support import arrow_table

_RAW_FARM_SCHEMA = (
    "farm_id string, region string, crop_type string, area_hectares string, owner_name string, "
    "start_date string"
)
SCHEMAS = {
    "sensor_readings": RAW_READINGS_SCHEMA,
    "farms": f"src_row bigint, {_RAW_FARM_SCHEMA}",
    "farm_updates": f"change_id bigint, changed_at timestamp_ntz, change_type string, {_RAW_FARM_SCHEMA}",
    "reading_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "sensor_messages": MESSAGES_SCHEMA,
    "fault_labels": "label_id bigint, reading_id string, faulty boolean",
    "alert_rules": (
        "rule_id bigint, rule_set string, crop_type string, low_threshold double, min_days int, "
        "critical_threshold double"
    ),
    "sensor_limits": "sensor_type string, unit_name string, min_value double, max_value double",
}

START = datetime(2023, 3, 22)
DAYS = [*range(10), *range(36, 44), *range(50, 58), *range(67, 76)]

_REGIONS = ['Hill, "Upper"', " Vale\r\nSouth ", "Èsk\\", "#1"]
_FARMS = [
    ("HOT", _REGIONS[0], "Rye", "120", "A & B", "2020-02-29"),
    ("F1", _REGIONS[0], "Rye", "+7", "line\nbreak", "0001-01-01"),
    ("F2", _REGIONS[0], "Oats", "-3", " padded ", "9999-12-31"),
    ("F3", _REGIONS[0], "Oats", "86 ha", None, "2021-02-30"),
    ("F4", _REGIONS[0], "Flax", "0", "NA", "2021-1-5"),
    ("F5", _REGIONS[1], "Rye", "1234567890", '"', "soon"),
    ("F6 ", _REGIONS[2], "\U0001f33e", " 5", "lone\rreturn", "0000-01-01"),
    ("#7", _REGIONS[3], "Rye", "999999999", "", None),
    ("NO_REGION", "NA", "Rye", "5", "x", "2020-01-01"),
    ("NO_CROP", _REGIONS[1], None, "5", "x", "2020-01-01"),
    ("SILENT", _REGIONS[1], "Rye", "5", "x", "2020-01-01"),
    ("null", _REGIONS[2], "Rye", "5", "x", "2020-01-01"),
    (None, None, None, None, None, None),
    ("F1", _REGIONS[3], "Flax", "1", "later copy", "never"),
    ("NO_REGION", _REGIONS[0], "Rye", "5", "fuller copy", "2020-01-01"),
]
_READING_FARM_IDS = [*(farm[0] for farm in _FARMS[:10]), "UNKNOWN", "f1", None, "NA"]
_COMMON_TYPES = ["SoilMoisture", "SoilMoisture", "SoilM", "Temperature", "Temperature"]
_EDGE_CASE_TYPES = ["soilm", "SoilMoisture ", "Humidity", "Rainfall", "NULL", None]
_EDGE_CASE_VALUES = [
    *("ERR", "21,5", "12F", "1_000", "0x1p3", "NAN", "NaN", "", " ", "１２", None),
    *(
        "inf",
        "-Infinity",
        "+INF",
        "1e1",
        ".5",
        "5.",
        " 7\t",
        "-0",
        "-99.9",
        "250",
        "29.996",
    ),
]
_EDGE_CASE_TIMES = [
    *(
        "2023-04-01 10:00",
        "31/02/2023 10:00",
        "01/04/2023 24:00",
        "01/04/2023 10:00:30",
        "?",
        None,
    ),
    *(
        "01/01/2000 00:00",
        "1/1/1677 0:0",
        "31/12/2262 23:59",
        "31/12/1676 23:59",
        "N/A",
    ),
    *("26/03/2023 01:30", "26/03/20023 01:30", "\xa026/3/2023\t 1:5 "),
]
_EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "42",
        "[]",
        '[{"reading_id":"A"}]',
        "+LINK READY",
        "{}",
        " {}\n",
    ),
    *(
        '{"reading_id":"A"} junk',
        '{"reading_id":"A"}{"reading_id":"B"}',
        '{"a":1},{"a":2}',
    ),
    *(
        "{'reading_id':'A'}",
        '{reading_id:"A"}',
        '{"reading_id":"A",}',
        '{"reading_id":"A"}]',
    ),
    *(
        '{"reading_value":NaN}',
        '{"reading_value":01}',
        '{"farm_id":"tab\there"}',
        '{"a":{"b":}}',
    ),
    '{"device":{"reading_id":"inner"},"device":1,"Reading_ID":"other case"}',
    '{"reading_value":1e400,"reading_ts":"1/4/2023 1:1","farm_id":"\\u00e8\\"","sensor_type":null}',
    '{"reading_value":-1.50E+1,"reading_ts":"1/4/2023 1:1","_end_of_text":[1]}',
]
_HEADER = ",".join(READING_COLUMNS)
_EDGE_CASE_FILES = [
    *(None, "", "\ufeff", "\n\r\n", " \n", _HEADER, f"\ufeff\r\n{_HEADER}\r\n"),
    _HEADER.replace(",", ";") + "\nA;F1;SoilM;1;1/4/2023 1:1",
    _HEADER.replace("farm_id", "farm_id ") + "\nA,F1,SoilM,1,1/4/2023 1:1",
    f"{_HEADER}\nA,F1,SoilM,1,1/4/2023 1:1,\n",
    f'{_HEADER}\n""\n \n,,,,\nB,F1\n{_HEADER}\nC\\,"F\r\n\n1",lone\rreturn,"1",1/4/2023 1:1',
    f'farm_id,"a,""b""",{_HEADER}\nfirst,"x\ny",D,second,SoilM,2,1/4/2023 1:1\n',
]


@cache
def tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _readings(rng)
    return {
        "sensor_readings": readings,
        "farms": [(10 * n - 20, *farm) for n, farm in enumerate(_FARMS)][::-1],
        "farm_updates": _generate_updates(rng),
        "reading_files": _generate_files(rng, readings),
        "sensor_messages": _generate_messages(rng, readings),
        "fault_labels": [
            (n, rng.choice(readings)[1], rng.choice([True, False, False, None]))
            for n in range(600)
        ],
        "alert_rules": [
            (1, "standard", None, 30.0, 3, 20.0),
            (2, "by_crop", None, 25.0, 0, 15.0),
            (3, "by_crop", "Oats", 99.0, 1, 99.0),
            (4, "by_crop", "Oats", 33.5, 2, math.nan),
            (5, "by_crop", None, 28.0, -1, 22.0),
            (6, "no_default", "Rye", 35.0, 4, 25.0),
            (7, "no_default", "Saffron", 35.0, 1, 25.0),
            (8, "undefined", None, math.nan, 1, 20.0),
        ],
        "sensor_limits": [
            ("SoilMoisture", "%", 0.0, 100.0),
            ("Temperature", "C", math.nan, 18.0),
            ("Humidity", "%", 20.0, 10.0),
            ("Rainfall", "mm", 0.0, None),
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")


def _readings(rng: random.Random) -> list[tuple]:
    def maybe_replace(
        default: object, edge_cases: list, probability: float = 0.04
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def sample_value(mean: float) -> str:
        return f"{rng.gauss(mean, 3):.{rng.randrange(4)}f}"

    rows = []
    for phase, farm_id in enumerate(_READING_FARM_IDS):
        for day in DAYS[: -5 if farm_id == "F2" else None]:
            for _ in range(26 if farm_id == "HOT" else rng.choice([0, 2, 4, 5, 5, 6])):
                reading_ts = START + timedelta(days=day, minutes=30 * rng.randrange(48))
                sensor_type = rng.choice(_COMMON_TYPES)
                mean = (
                    12
                    if sensor_type == "Temperature"
                    else 28 + 14 * math.sin(day / 2 + phase)
                )
                is_stuck = (day + phase) % 13 < 2
                value = "19.99" if is_stuck else sample_value(mean)
                delay = maybe_replace(
                    5, [-90, 0, 60, 61, 2880, 2881, 9000, 40000], 0.25
                )
                duplicate_ids = ["RESENT", "RESENT", None, "n/a", f"R{len(rows) // 2}"]
                cells = (
                    maybe_replace(f"R{len(rows)}", duplicate_ids, 0.1),
                    farm_id,
                    maybe_replace(sensor_type, _EDGE_CASE_TYPES),
                    maybe_replace(value, _EDGE_CASE_VALUES, 0.06),
                    maybe_replace(f"{reading_ts:%d/%m/%Y %H:%M}", _EDGE_CASE_TIMES),
                )
                rows.append((*cells, reading_ts + timedelta(minutes=delay)))
    for n, value in enumerate(["inf", "-inf"]):
        rows.append(
            (f"BOTH{n}", "F1", "SoilMoisture", value, "24/03/2023 10:00", START)
        )
    row_numbers = rng.sample(range(-50, 10**12), len(rows))
    return [(src_row, *row) for src_row, row in zip(row_numbers, rows, strict=True)]


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = [
        (
            change_id,
            START + timedelta(days=rng.choice(DAYS), hours=rng.choice([0, 12])),
            rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT", None]),
            rng.choice(["HOT"] * 8 + _READING_FARM_IDS[2:]),
            *rng.choice([_FARMS[0], _FARMS[0], _FARMS[3], _FARMS[5], _FARMS[12]])[1:],
        )
        for change_id in range(90)
    ]
    return rows + rng.sample(rows, 15)


def _generate_files(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    texts = list(_EDGE_CASE_FILES)
    for _ in range(15):
        header = rng.sample([*READING_COLUMNS, "note"], 6)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for row in rng.sample(readings, 30):
            cells = dict(zip(READING_COLUMNS, row[1:6], strict=True))
            id_override = (
                {"reading_id": f"LOST{rng.randrange(40)}"} if rng.random() < 0.3 else {}
            )
            writer.writerow(
                {**cells, **id_override, "note": rng.choice(["", 'a "b",\nc', "\\"])}
            )
        texts.append(buffer.getvalue())
    return [
        (3 * n, "log file.csv", START, text)
        for n, text in enumerate([*texts, texts[-1]])
    ]


def _generate_messages(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    payloads = list(_EDGE_CASE_PAYLOADS)
    for row in rng.sample(readings, 200):
        fields = [
            *zip(READING_COLUMNS, row[1:6], strict=True),
            ("device", {"trace": [1, "}"]}),
        ]
        text = json.dumps(dict(rng.sample(fields, rng.choice([4, 6, 6, 6]))))
        offset = rng.randrange(len(text))
        payloads.append(
            rng.choice([text, text, text[:offset], text[:offset] + text[offset + 1 :]])
        )
    rows = [
        (n, START + timedelta(hours=n), payload) for n, payload in enumerate(payloads)
    ]
    return rng.sample(rows * 2, 2 * len(rows))
