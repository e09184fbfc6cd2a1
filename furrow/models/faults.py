"""Classification of faulty readings, trained on technicians' labels.

Probe faults include spikes, drops to zero, stuck values and error codes. A random forest separates
these from real changes by comparing each reading with the previous and next readings and with its
sensor's seven-day rolling median.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    max_by,
    percentile,
    rint,
    sqrt,
    unix_date,
    when,
)

from furrow.functions.numbers import signed_log
from furrow.functions.times import day_of
from furrow.models import learning
from furrow.operators.cleaning import filter_finite_values
from furrow.operators.daily import summarise_days
from furrow.operators.ordered import OrderedGroups
from furrow.operators.relational import lookup
from furrow.operators.sieve import BloomFilter
from furrow.rules import HUMIDITY, RAINFALL, SOIL_MOISTURE, TEMPERATURE
from furrow.schemas import SENSOR, SENSOR_DAY
from furrow.session import materialise
from furrow.sources.exports import OutputFolder

MODEL = "fault_classifier"

_TYPE_FLAGS = {
    f"is_{name}": name for name in (SOIL_MOISTURE, TEMPERATURE, HUMIDITY, RAINFALL)
}
FEATURES = (
    *_TYPE_FLAGS,
    "value",
    "is_zero",
    "is_whole",
    "off_level",
    "smaller_step",
    "larger_step",
    "spike",
    "equal_neighbours",
    "frozen_today",
)


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null `verdict` for each labelled reading."""
    return (
        labels.dropna(subset=["reading_id", "faulty"])
        .groupBy("reading_id")
        .agg(max_by("faulty", "label_id").alias("verdict"))
    )


def build_reading_features(readings: DataFrame) -> DataFrame:
    """Add feature columns to cleaned readings, keeping only those with a finite value."""
    value = col("reading_value")
    sensors = OrderedGroups.of(
        filter_finite_values(readings), SENSOR, ["reading_ts", "src_row"]
    )
    week_window = (
        Window.partitionBy(*SENSOR).orderBy(unix_date("date")).rangeBetween(-3, 3)
    )
    median = percentile("moments.mean", 0.5).over(week_window).alias("level")
    daily = summarise_days(sensors.rows).select(
        *SENSOR_DAY, col("moments").alias("day"), median
    )
    with_neighbours = sensors.with_previous("before", value).with_next("after", value)
    joined = lookup(
        with_neighbours.rows.withColumn("date", day_of("reading_ts")), daily, SENSOR_DAY
    )
    return joined.withColumns(_build_feature_columns()).select(
        *readings.columns, *FEATURES
    )


def train(features: DataFrame, outputs: OutputFolder) -> int:
    """Fit and save the classifier on `build_reading_features` rows that have a `verdict`.

    Returns the number of labelled rows.
    """
    labelled = features.where(col("verdict").isNotNull())
    classifier = RandomForestClassifier(
        numTrees=30,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=3,
        weightCol="weight",
        seed=7,
    )
    examples = learning.build_training_set(labelled, FEATURES, col("verdict"))
    return learning.fit_and_publish(classifier, examples, outputs, MODEL)


def score(features: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Add the saved classifier's `fault_score`, from 0 to 1, to `build_reading_features` rows."""
    model = RandomForestClassificationModel.load(
        learning.get_current_model_path(outputs, MODEL)
    )
    scored = model.transform(learning.with_feature_vector(features, FEATURES))
    return scored.select(
        *features.columns, learning.positive_probability().alias("fault_score")
    )


def classify_later_readings(
    readings: DataFrame, labels: DataFrame, score_from: date, outputs: OutputFolder
) -> DataFrame:
    """Train on readings before `score_from`, then score the rest and write their quality report."""
    is_holdout = day_of("reading_ts") >= score_from
    verdicts = materialise(get_latest_verdicts(labels))
    # Earlier unlabelled readings only provide context for features, so null out their join key.
    flagged = BloomFilter.of(verdicts, ["reading_id"]).marked(readings, "may_be_judged")
    join_key = when(is_holdout | col("may_be_judged"), col("reading_id"))
    features = materialise(
        build_reading_features(
            flagged.withColumn("reading_id", join_key).drop("may_be_judged")
        )
        .join(verdicts, "reading_id", "left")
        .where(
            col("reading_id").isNotNull() & (is_holdout | col("verdict").isNotNull())
        )
        .select("reading_id", "reading_ts", "verdict", *FEATURES)
    )
    n_train = train(features.where(~is_holdout), outputs)
    scored = score(features.where(is_holdout), outputs)
    metrics = learning.evaluate_ranking(scored, "verdict", "fault_score")
    learning.write_quality_report(metrics, n_train, outputs, MODEL)
    return scored.select("reading_id", "verdict", "fault_score")


def _build_feature_columns() -> dict[str, Column]:
    value = col("reading_value")
    day_stats = col("day")
    prev_diff = signed_log(value - col("before"))
    next_diff = signed_log(value - col("after"))
    deviation = F.abs(signed_log(value - col("level")))
    return {
        **{flag: col("sensor_type") == name for flag, name in _TYPE_FLAGS.items()},
        "value": signed_log(value),
        "is_zero": value == 0,
        "is_whole": value == rint(value),
        "off_level": deviation,
        "smaller_step": coalesce(least(F.abs(prev_diff), F.abs(next_diff)), deviation),
        "larger_step": coalesce(
            greatest(F.abs(prev_diff), F.abs(next_diff)), deviation
        ),
        "spike": when(prev_diff * next_diff > 0, sqrt(prev_diff * next_diff)),
        "equal_neighbours": prev_diff.eqNullSafe(0).cast("int")
        + next_diff.eqNullSafe(0).cast("int"),
        "frozen_today": when(day_stats["low"] == day_stats["high"], day_stats["n"]),
    }
