"""End-to-end tests for the batch job and its CLI, from CSV inputs to outputs."""

import json
import logging
from datetime import date

import pytest

from furrow.cli import main
from tests.support import collect_sorted

# Both files are synthetic, and the typos are intentional.
FARMS_CSV = """\
region,farm_id,crop_type,area_hectares,owner_name,start_date,soil
"North, Upper",F1,Spelt,57,Hill Farms,2016-11-04,loam
South,F2,Oats,10,Vale Farms,{start_date},clay
South,F1,Oats,10,Second Copy,never,clay
"""
READINGS_CSV = """\
reading_id,farm_id,sensor_type,reading_value,reading_ts
R1,F1,SoilMoisture,27.4,30/04/2023 08:00
R2,F1,SoilM,25,01/05/20023 08:00
R3,F1,SoilMoisture,26.59, 2/5/2023 8:00
R3,F1,SoilMoisture,99,02/05/2023 09:00
R4,F2,Temperature,18,01/05/2023 08:00
R5,F2,Temperature,ERR,01/05/2023 09:00
R6,F2,SoilMoisture,50,01/05/2023 09:00
"""


def write_inputs(input_dir, start_date="2020-01-01"):
    input_dir.mkdir()
    (input_dir / "farms.csv").write_text(FARMS_CSV.format(start_date=start_date))
    (input_dir / "sensor_readings.csv").write_text(READINGS_CSV)
    return str(input_dir)


def read_output_text(output_dir):
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def read_outputs(spark, output_dir):
    texts = {
        path.name: read_output_text(path)
        for path in output_dir.iterdir()
        if path.name != "dashboard"
    }
    return {
        **texts,
        "dashboard": collect_sorted(spark.read.parquet(f"{output_dir}/dashboard")),
    }


def test_cli_imports_csv_and_runs_table_job(spark, tmp_path, capsys):
    main(["list"])
    assert "dry_spells: Every run of low days" in capsys.readouterr().out
    main(["import", write_inputs(tmp_path / "in"), f"{tmp_path}/tables"])
    main(["run", "dry_spells", f"{tmp_path}/tables", f"{tmp_path}/out"])
    dry_spells_df = spark.read.parquet(f"{tmp_path}/out/dry_spells_result")
    assert collect_sorted(dry_spells_df, "farm_id", "consecutive_days", "ending") == [
        ("F1", 3, "open")
    ]
