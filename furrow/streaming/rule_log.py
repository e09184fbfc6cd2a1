"""Version history of the alert rules used to populate a streaming table."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, now

from furrow.rules import AlertRules
from furrow.sources.stored import AppendTable

_VERSIONS_SCHEMA = (
    "rule_version int, low_threshold double, min_days int, critical_threshold double, "
    "first_batch bigint, adopted_at timestamp"
)


@dataclass(frozen=True)
class RuleVersion:
    """A rule set, its 1-based version number, and the first micro-batch it applies to."""

    number: int
    rules: AlertRules
    first_batch: int


class RuleLog:
    """Append-only log with one row per version. Reverting rules also creates a new version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(spark, path, _VERSIONS_SCHEMA)

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order."""
        return self._table.batches()

    def current(self) -> RuleVersion | None:
        """Return the latest version, or None if the log is empty."""
        if not (versions := self.numbers()):
            return None
        row = self._table.read_batches(versions[-1:]).first()
        rules = AlertRules(row.low_threshold, row.min_days, row.critical_threshold)
        return RuleVersion(row.rule_version, rules, row.first_batch)

    def add(self, rules: AlertRules, first_batch: int = 0) -> RuleVersion:
        """Record the rules as the next version."""
        version = len(self.numbers()) + 1
        fields = {"rule_version": version, **asdict(rules), "first_batch": first_batch}
        version_df = self._table.spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in fields.items()),
            now().alias("adopted_at"),
        )
        self._table.append(version, version_df)
        return RuleVersion(version, rules, first_batch)

    def hold_to(self, rules: AlertRules) -> None:
        """For a table that cannot be restated: record its first rules, and refuse any others."""
        recorded_rules = (self.current() or self.add(rules)).rules
        if recorded_rules != rules:
            raise ValueError(
                f"{self._table.path} records {recorded_rules}, and its table cannot be restated; "
                f"leave that table out, or feed it under {rules} in a new folder"
            )

    def read(self) -> DataFrame:
        """Return each version's number, rules, `first_batch` and `adopted_at`."""
        return self._table.read()
