"""Tests of models against NumPy reference solutions, injected patterns and held-out days."""

import json
import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from furrow.models import clusters, faults, outlook
from furrow.models.drift import detect_probe_drift
from furrow.models.offsets import farm_moisture_offsets
from furrow.operators.cleaning import clean_readings
from furrow.plans.dataset import FarmData
from furrow.queries import models
from furrow.queries.sql import load_statement
from furrow.sources.exports import OutputFolder
from tests.builders import day, raw_readings, raw_row
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    load_duckdb_tables,
    collect_sorted,
    sample_tables_path,
)

SOIL_SCHEMA = "farm_id string, region string, date date, reading_value_mean double"
FARM_FEATURES_SCHEMA = (
    "farm_id int, avg_moisture double, std_moisture double, low_share double"
)
SOIL_DAYS_SQL = (
    f"(FROM ({load_statement('finite_days')}) WHERE sensor_type = 'SoilMoisture')"
)


def area_under_roc(pairs):
    positives = np.array([score for label, score in pairs if label is True])
    negatives = np.sort([score for label, score in pairs if label is False])
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.mean() / len(negatives)


def read_quality_report(folder):
    return json.loads(
        "".join(part.read_text() for part in folder.glob("*_quality/part-*"))
    )


def test_fault_classifier_meets_auc_threshold_on_holdout(spark, tmp_path):
    data_dir = sample_tables_path("sf0.01")
    scored_df = models.sensor_fault_classifier(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT reading_id, arg_max(faulty, label_id) AS verdict
        FROM ({load_statement("clean_readings")}) LEFT JOIN fault_labels USING (reading_id)
        WHERE reading_id IS NOT NULL AND isfinite(reading_value) AND reading_ts >= '2023-06-01'
        GROUP BY reading_id"""
    assert_matches_sql(
        scored_df.drop("fault_score"), load_duckdb_tables(data_dir), expected_sql
    )
    pairs = collect_sorted(scored_df, "verdict", "fault_score")
    assert all(0 <= score <= 1 for _, score in pairs)
    assert area_under_roc(pairs) >= 0.85
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
        area_under_roc(pairs), abs=0.01
    )


def test_risk_model_meets_auc_threshold_on_holdout(spark, tmp_path):
    data_dir = sample_tables_path("sf0.01")
    scored_df = models.alert_risk_model(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT d.farm_id, date, count(a.farm_id) > 0 AS alert_follows
        FROM {SOIL_DAYS_SQL} d LEFT JOIN ({load_statement("low_moisture_alerts")}) a
            ON a.farm_id = d.farm_id AND start_date - date BETWEEN 1 AND 7
        WHERE mean >= 30 AND date >= '2023-06-01'
        GROUP BY ALL"""
    assert_matches_sql(
        scored_df.drop("risk"), load_duckdb_tables(data_dir), expected_sql
    )
    pairs = collect_sorted(scored_df, "alert_follows", "risk")
    assert all(0 <= risk <= 1 for _, risk in pairs)
    assert area_under_roc(pairs) >= 0.75
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
        area_under_roc(pairs), abs=0.01
    )


def test_untrained_model_does_not_overwrite_trained_model(
    spark, odd_tables, tmp_path, caplog
):
    initial_scores = collect_sorted(
        models.alert_risk_model(spark, odd_tables, str(tmp_path))
    )
    assert initial_scores and read_quality_report(tmp_path)["training_examples"] > 0
    rescored_df = models.alert_risk_model(
        spark, odd_tables, str(tmp_path), date(1600, 1, 1)
    )
    assert set(initial_scores) < set(collect_sorted(rescored_df))
    assert (
        read_quality_report(tmp_path)["training_examples"] == 0
        and "current version stays" in caplog.text
    )


def test_distinct_extreme_values_are_not_flagged_as_equal_or_stuck(spark):
    values = [2e6 + 0.5, 3e6 + 0.5, 1e308, -1e308]
    readings_df = clean_readings(
        raw_readings(spark, [raw_row(*row) for row in enumerate(values)])
    )
    features_df = faults.build_reading_features(readings_df)
    actual = collect_sorted(
        features_df, "src_row", "is_whole", "equal_neighbours", "frozen_today"
    )
    assert actual == [(n, n > 1, 0, None) for n in range(4)]
    assert all(
        math.isfinite(value or 0)
        for row in collect_sorted(features_df, *faults.FEATURES)
        for value in row
    )


def test_valid_moisture_range_uses_sensor_limits(spark):
    schema = "sensor_type string, min_value double, max_value double"
    limits_df = make_df(
        spark, schema, [("SoilMoisture", math.nan, 60.0), ("Humidity", -5.0, 900.0)]
    )
    assert outlook.get_valid_moisture_range(limits_df) == (0.0, 60.0)


def test_forecast_outperforms_persistence_baseline(spark, tmp_path):
    data_dir = sample_tables_path("sf0.01")
    forecasts_df = models.moisture_forecast(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT d.farm_id, d.date, d.mean AS moisture, n.mean AS actual
        FROM {SOIL_DAYS_SQL} d LEFT JOIN {SOIL_DAYS_SQL} n ON n.farm_id = d.farm_id AND n.date = d.date + 1
        WHERE d.date >= '2023-06-01'"""
    assert_matches_sql(
        forecasts_df.drop("forecast"), load_duckdb_tables(data_dir), expected_sql
    )
    rows = collect_sorted(forecasts_df, "moisture", "forecast", "actual")
    moisture, forecast, actual = np.array(rows, dtype=float).T
    rmses = [
        math.sqrt(np.nanmean((predicted - actual) ** 2))
        for predicted in (forecast, moisture)
    ]
    assert np.isfinite(forecast).all()
    assert rmses[0] < rmses[1]
    assert [
        read_quality_report(tmp_path)[f"{name}_rmse"] for name in ("forecast", "repeat")
    ] == pytest.approx(rmses)


def test_daily_features_do_not_leak_future_data(spark, odd_tables):
    soil_df = FarmData(spark, odd_tables).soil
    within_cutoff = col("date") <= date(2023, 5, 14)
    features_df = outlook.with_features(soil_df).where(within_cutoff)
    assert_rows(
        features_df, outlook.with_features(soil_df.where(within_cutoff)).collect()
    )


def test_farm_day_anomaly_scores_match_numpy(spark, odd_tables, odd_database):
    daily_rows = odd_database.sql(load_statement("finite_days")).fetchall()
    means = {row[:3]: row[-1] for row in daily_rows}
    features_by_region = defaultdict(dict)
    for farm_id, reading_date, sensor_type, region, _, mean in daily_rows:
        previous_mean = means.get(
            (farm_id, reading_date - timedelta(days=1), "SoilMoisture")
        )
        temperature = means.get((farm_id, reading_date, "Temperature"))
        if sensor_type == "SoilMoisture" and None not in (previous_mean, temperature):
            features_by_region[region][farm_id, reading_date] = (
                mean,
                mean - previous_mean,
                temperature,
            )
    expected = []
    for region, features in features_by_region.items():
        if len(features) < 30:
            expected += [(*key, region, None, None) for key in features]
            continue
        points = np.array(list(features.values()))
        centred = points - points.mean(axis=0)
        scores = (
            (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1).tolist()
        )
        expected += [
            (*key, region, s, s > 16.27)
            for key, s in zip(features, scores, strict=True)
        ]
    assert {row[-1] for row in expected} == {None, False, True}
    assert_rows(models.farm_day_anomaly_model(spark, odd_tables), expected)


def test_offsets_match_least_squares_solution(spark):
    rng = random.Random(4)
    # In the "chain" region, consecutive farms overlap by only one day, which slows convergence.
    days_by_farm = {
        **{(f"link {n}", "chain"): range(20 * n, 20 * n + 21) for n in range(14)},
        **{(f"mixed {n}", "mixed"): rng.sample(range(30), 12) for n in range(6)},
        ("alone", "lonely"): range(5),
        ("apart", "mixed"): [500],
    }
    rows = [
        (*farm, day(day_idx), 7.0 * n + 10 * math.sin(day_idx) + rng.gauss(0, 2))
        for n, (farm, days) in enumerate(days_by_farm.items())
        for day_idx in days
    ]
    effects = [*days_by_farm, *{row[1:3] for row in rows}]
    design_matrix = [
        [effect in (row[:2], row[1:3]) for effect in effects] for row in rows
    ]
    penalty = np.eye(len(days_by_farm), len(effects))
    targets = [row[-1] for row in rows] + [0] * len(days_by_farm)
    coefficients = np.linalg.lstsq(np.vstack([design_matrix, penalty]), targets)[0]
    solution = dict(zip(effects, coefficients, strict=True))

    invalid_rows = [
        ("link 0", "chain", day(900), math.inf),
        ("no data", "chain", day(0), None),
    ]
    assert collect_sorted(
        farm_moisture_offsets(make_df(spark, SOIL_SCHEMA, rows + invalid_rows))
    ) == [
        (*farm, len(days_by_farm[farm]), pytest.approx(solution[farm], abs=0.01))
        for farm in sorted(days_by_farm)
    ]


def test_offsets_converge_when_extreme_value_dwarfs_tolerance(spark):
    rows = [
        (f"F{n}", "North", day(day_idx), 30.0 + n)
        for n in range(4)
        for day_idx in range(n, 9)
    ]
    soil_df = make_df(spark, SOIL_SCHEMA, [*rows, ("F3", "North", day(1), 1e18)])
    offsets = [
        row.moisture_offset
        for row in farm_moisture_offsets(soil_df, max_steps=15).collect()
    ]
    assert abs(sum(offsets)) < 1e-9 * max(offsets)


def test_clusters_are_near_optimal_after_save_and_load(spark, tmp_path):
    points = np.random.default_rng(6).normal(size=(8, 3)) * [10, 2, 0] + [40, 9, 0.5]
    farms_df = make_df(
        spark,
        FARM_FEATURES_SCHEMA,
        [(n, *point) for n, point in enumerate(points.tolist())],
    )
    outputs = OutputFolder(spark, str(tmp_path))
    clusters.fit(farms_df).save(outputs)
    assignments = collect_sorted(
        clusters.ClusterModel.load(outputs).assign(farms_df), "farm_id", "cluster_id"
    )
    scaled = points[:, :2] / points[:, :2].std(axis=0)

    def compute_inertia(labels):
        groups = [scaled[np.array(labels) == label] for label in set(labels)]
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    labels = [cluster_id for _, cluster_id in assignments]
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(labels) <= 1.25 * min(
        compute_inertia((0, *rest)) for rest in product(range(4), repeat=7)
    )


@pytest.mark.parametrize(
    ("levels", "groups"),
    [([0.1] * 7, 1), ([0.1, 0.1, 0.1, 0.7], 2), ([0, 1e-4, 2e-4, 3e-4, 50], 4)],
)
def test_fits_four_clusters_unless_fewer_distinct_points(spark, levels, groups):
    farms_df = make_df(
        spark,
        FARM_FEATURES_SCHEMA,
        [(n, level, 1.0, 0.0) for n, level in enumerate(levels)],
    )
    assignments = clusters.fit(farms_df).assign(farms_df).collect()
    assert {farm.cluster_id for farm in assignments} == set(range(groups))


def test_clustering_raises_when_centroids_do_not_converge(spark):
    rows = [(n, level, 1.0, 0.0) for n, level in enumerate([0, 1e-4, 2e-4, 3e-4, 50])]
    with pytest.raises(ArithmeticError, match="not settled"):
        clusters.fit(make_df(spark, FARM_FEATURES_SCHEMA, rows), max_steps=1)


def test_sample_farms_are_assigned_to_nearest_centroid(spark):
    data_dir = sample_tables_path("sf0.01")
    actual_df = models.farm_clusters(spark, data_dir)
    expected_sql = f"""
        SELECT farm_id, avg(mean) AS avg_moisture, stddev_samp(mean) AS std_moisture,
            avg((mean < 30)::INT) AS low_share
        FROM {SOIL_DAYS_SQL} GROUP BY farm_id HAVING count(*) >= 14"""
    assert_matches_sql(
        actual_df.drop("cluster_id"), load_duckdb_tables(data_dir), expected_sql
    )
    matrix = np.array(collect_sorted(actual_df.drop("farm_id")))
    points = matrix[:, :3] / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95


def test_every_sample_farm_with_soil_data_has_drift_status(spark):
    data_dir = sample_tables_path("sf0.01")
    actual = collect_sorted(
        models.sensor_drift_detection(spark, data_dir),
        "farm_id",
        "status",
        "total_drift",
    )
    farm_ids_sql = (
        f"SELECT DISTINCT farm_id FROM ({load_statement('daily_soil_moisture')})"
    )
    assert [row[:1] for row in actual] == sorted(
        load_duckdb_tables(data_dir).sql(farm_ids_sql).fetchall()
    )
    assert {status for _, status, _ in actual} == {"drifting", "sound", "not_judged"}
    assert all(
        (abs(drift or 0) >= 10) == (status == "drifting") for _, status, drift in actual
    )


def test_distinguishes_drift_from_weather_bias_spikes_and_step_changes(spark):
    rng = random.Random(8)
    error_functions = {
        **{f"sound {n}": lambda day_idx, bias=n: 2 * bias for n in range(12)},
        "rises": lambda day_idx: 0.4 * max(day_idx - 40, 0),
        "sinks": lambda day_idx: 5 - 0.3 * max(day_idx - 25, 0),
        "jumps": lambda day_idx: 25 * (day_idx > 50),
        "spikes": lambda day_idx: 200 * (day_idx in (70, 80, 88)),
    }
    weather = {
        day_idx: 50 - day_idx / 4 + 8 * math.sin(day_idx / 5)
        for day_idx in [-8000, *range(90)]
    }
    rows = [
        (
            farm_id,
            "North",
            day(day_idx),
            weather[day_idx] + error_fn(day_idx) + rng.gauss(0, 1),
        )
        for farm_id, error_fn in error_functions.items()
        for day_idx in weather
        if rng.random() < 0.9
    ]
    rows += [
        ("alone", "Isle", day(day_idx), 40 + 0.5 * max(day_idx - 30, 0))
        for day_idx in range(90)
    ]
    rows += [("brief", "North", day(day_idx), 40.0) for day_idx in range(27)]
    rows += [("broken", "North", day(0), math.inf)]
    probes = {
        probe.farm_id: probe
        for probe in detect_probe_drift(make_df(spark, SOIL_SCHEMA, rows)).collect()
    }
    assert {
        name: tuple(row)[2:5] for name, row in probes.items() if row.status != "sound"
    } == {
        "rises": ("drifting", "steady_trend", "region"),
        "sinks": ("drifting", "steady_trend", "region"),
        "alone": ("drifting", "steady_trend", "own_past"),
        "brief": ("not_judged", "too_few_days", "own_past"),
        "broken": ("not_judged", "too_few_days", None),
    }
    assert len(probes) == 19 and probes["jumps"].reason == "sudden_jump"
    for name, onset, slope in [
        ("rises", 40, 0.4),
        ("sinks", 25, -0.3),
        ("alone", 30, 0.5),
    ]:
        probe = probes[name]
        assert abs(probe.drift_start - day(onset)) <= timedelta(days=7)
        assert probe.drift_per_day == pytest.approx(slope, abs=0.07)
