"""Load alert rules from a settings file so that they can be updated without a code change."""

from __future__ import annotations

import json
import math
from dataclasses import asdict

from pyspark.sql import SparkSession

from furrow.rules import DEFAULT_ALERT_RULES, AlertRules
from furrow.schemas import InvalidInput


def read_alert_rules(spark: SparkSession, path: str) -> AlertRules:
    """Read alert rules from a JSON object such as `{"low_threshold": 35, "min_days": 2}`.

    `path` can be any location that Spark can read. Omitted rules keep their defaults. Unknown keys
    and invalid values raise `InvalidInput`, as they would otherwise silently restate every alert.
    """
    row = spark.read.text(path, wholetext=True).first()
    try:
        settings = json.loads(row.value if row else "")
    except ValueError as error:
        raise InvalidInput(f"{path} is not JSON: {error}") from error
    if not isinstance(settings, dict):
        raise InvalidInput(f"{path} must hold one JSON object")
    defaults = asdict(DEFAULT_ALERT_RULES)
    for name, value in settings.items():
        if name not in defaults:
            raise InvalidInput(f"{path} names the unknown rule {name!r}")
        if type(value) not in (int, type(defaults[name])) or not math.isfinite(value):
            raise InvalidInput(f"{path} gives {name} the unfit value {value!r}")
    return AlertRules(**settings)
