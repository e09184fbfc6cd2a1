"""K-means clustering of farms by soil moisture behaviour.

A single k-means run often converges to a poor local optimum, and restarts over all farms are
expensive. Spark therefore first aggregates the farms into a coarse grid of bounded size. Multiple
restarts on that grid select the initial centroids, which Lloyd's algorithm refines over all farms.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    atan,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    zeroifnull,
)

from furrow.functions import moments
from furrow.functions.numbers import exact_mean
from furrow.operators.alerts import is_low
from furrow.operators.daily import filter_finite_means
from furrow.rules import DEFAULT_ALERT_RULES, AlertRules
from furrow.sources.exports import OutputFolder

MODEL = "farm_clusters"
FEATURES = ("avg_moisture", "std_moisture", "low_share")

_GRID_BINS = 20
_RESTARTS = 40
_MAX_ITERATIONS_PER_RESTART = 100
_CONVERGENCE_TOLERANCE = 1e-3
_STDDEV_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ClusterModel:
    """Feature means and standard deviations, and the centroids in standardised units."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    def standardised(self) -> list[Column]:
        """Scale the features to zero mean and unit variance; constant features become 0."""
        return [
            zeroifnull((col(name) - mean) / stddev) if stddev else lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.spreads, strict=True
            )
        ]

    def nearest_centre(self) -> Column:
        """Return the index of the centroid nearest to a farm's features."""
        point = self.standardised()
        distances = array(
            *(
                sum((x - c) * (x - c) for x, c in zip(point, centroid, strict=True))
                for centroid in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def assign(self, farms: DataFrame) -> DataFrame:
        """Add `cluster_id` to `build_farm_features` rows, including farms unseen in training."""
        return farms.withColumn("cluster_id", self.nearest_centre())

    def save(self, outputs: OutputFolder) -> None:
        """Write the model as one JSON record."""
        outputs.write_text(MODEL, json.dumps(asdict(self)))

    @classmethod
    def load(cls, outputs: OutputFolder) -> ClusterModel:
        """Read a saved model."""
        return cls(**json.loads(outputs.read_lines(MODEL).first().value))


def build_farm_features(
    soil: DataFrame, min_days: int = 14, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Compute each farm's moisture mean, standard deviation and fraction of low-moisture days.

    Farms with fewer than `min_days` finite daily means are dropped.
    """
    mean = col("reading_value_mean")
    return (
        filter_finite_means(soil)
        .groupBy("farm_id")
        .agg(
            count("*").alias("days"),
            exact_mean(mean).alias("avg_moisture"),
            moments.sample_std(moments.aggregate_moments(mean)).alias("std_moisture"),
            (count_if(is_low(rules.low_threshold)) / count("*")).alias("low_share"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def fit(
    farms: DataFrame, k: int = 4, seed: int = 7, max_steps: int = 300
) -> ClusterModel:
    """Fit k-means to the output of `build_farm_features`.

    The input is scanned once per iteration and should be checkpointed. No cluster is empty, and
    there are fewer than `k` only if there are fewer distinct feature vectors. Raises
    `ArithmeticError` if the centroids have not converged after `max_steps` iterations.
    """
    feature_stats = farms.agg(
        *(moments.aggregate_moments(col(name)) for name in FEATURES)
    ).first()
    model = ClusterModel(
        means=[stats.mean or 0.0 for stats in feature_stats],
        spreads=[_safe_stddev(stats) for stats in feature_stats],
        centres=[[0.0] * len(FEATURES)],
    )
    cells = _aggregate_grid_cells(farms, model)
    if not cells:
        return model
    points = np.array([cell.point for cell in cells])
    weights = np.array([cell.n for cell in cells])
    model = replace(
        model, centres=_fit_weighted_kmeans(points, weights, k, seed).tolist()
    )
    for _ in range(max_steps):
        centroids = _update_centroids(farms, model, k)
        same_count = len(centroids) == len(model.centres)
        if same_count and np.allclose(
            centroids, model.centres, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            return model
        model = replace(model, centres=centroids)
    raise ArithmeticError(
        f"the cluster centres have not settled after {max_steps} steps"
    )


def _safe_stddev(stats: Row) -> float:
    """Return a feature's standard deviation, or 0 if it is rounding noise or has overflowed."""
    stddev = (stats.m2 / stats.n) ** 0.5 if stats.n else 0.0
    return stddev if _STDDEV_TOLERANCE < stddev < np.inf else 0.0


def _aggregate_grid_cells(farms: DataFrame, model: ClusterModel) -> list[Row]:
    """Collect the mean `point` and farm count `n` for each of at most `_GRID_BINS`**3 cells."""
    point = model.standardised()
    # The arctangent gives finer bins near the mean while keeping outliers in separate cells.
    cell = array(*(floor(atan(x / 2) / np.pi * _GRID_BINS) for x in point))
    cells = farms.groupBy(cell).agg(
        array(*map(avg, point)).alias("point"), count("*").alias("n")
    )
    return sorted(cells.collect())


def _update_centroids(
    farms: DataFrame, model: ClusterModel, k: int
) -> list[list[float]]:
    """Run one Lloyd iteration over all farms, splitting clusters if there are fewer than `k`."""
    point = model.standardised()
    clusters = sorted(
        farms.groupBy(model.nearest_centre())
        .agg(
            array(*map(avg, point)).alias("centre"),
            F.min(array(*point)).alias("least"),
            F.max(array(*point)).alias("greatest"),
        )
        .collect()
    )
    n_missing, centroids = k - len(clusters), []
    for cluster in clusters:
        if n_missing > 0 and cluster.least != cluster.greatest:
            centroids += [cluster.least, cluster.greatest]
            n_missing -= 1
        else:
            centroids.append(cluster.centre)
    return centroids


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids over weighted k-means restarts initialised by k-means++."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[:0]
        init_weights = weights.astype(float)
        while len(centroids) < k and init_weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(points, p=init_weights / init_weights.sum())]
            )
            init_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS_PER_RESTART):
            assignments = squared_distances(centroids).argmin(axis=1)
            members = (assignments == np.unique(assignments)[:, None]) * weights
            previous = centroids
            centroids = members @ points / members.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
