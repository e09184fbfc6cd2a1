"""Business rules for missing values, typo corrections and alert thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

SOIL_MOISTURE = "SoilMoisture"
TEMPERATURE = "Temperature"
HUMIDITY = "Humidity"
RAINFALL = "Rainfall"

CRITICAL = "CRITICAL"
WARNING = "WARNING"

# Null markers that spreadsheets and data tools write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for standardising raw values.

    Attributes:
        missing_tokens: strings treated as null when they match an entire field.
        sensor_aliases: sensor type aliases, matched in full, and their canonical names.
        time_repairs: known typos within timestamp strings and their replacements.
        date_format: a Spark datetime pattern for farm start dates; by default, strict yyyy-MM-dd.
    """

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    sensor_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"SoilM": SOIL_MOISTURE}
    )
    time_repairs: Mapping[str, str] = field(default_factory=lambda: {"20023": "2023"})
    date_format: str | None = None


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for low soil moisture alerts.

    Attributes:
        low_threshold: a day is low if its mean moisture, in percent, is below this.
        min_days: minimum number of consecutive low days needed to trigger an alert.
        critical_threshold: an alert is critical if its mean moisture is below this.
    """

    low_threshold: float = 30.0
    min_days: int = 3
    critical_threshold: float = 20.0


DEFAULT_CLEANING_RULES = CleaningRules()
DEFAULT_ALERT_RULES = AlertRules()
