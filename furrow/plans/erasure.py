"""Erase farms deleted from the register from every stored layer, with an audit record."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    now,
    raise_error,
    when,
)

from furrow.operators.cleaning import clean_farms
from furrow.operators.register import find_deleted_farm_ids
from furrow.operators.relational import lookup, filter_matching_days, union_all
from furrow.operators.sieve import BloomFilter
from furrow.plans.layers import LAYER_SCHEMAS, LayeredTables
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.session import materialise, small_splits
from furrow.sources.exports import OutputFolder
from furrow.sources.folders import list_entries
from furrow.sources.stored import AppendTable

logger = logging.getLogger(__name__)

TABLES = (*LAYER_SCHEMAS, "farms", "farm_updates")

_TABLE_DAY = ("table_name", "date")
_COUNTS_SCHEMA = "table_name string, date date, rows_erased bigint, rows_kept bigint"
_DELETED_IDS = "departed_ids"


class ErasableTables:
    """Layered readings, the raw register and its updates in one folder, with support for erasure.

    An erasure rewrites only the date partitions that contain a deleted farm. Nothing is recomputed,
    so a later duplicate cannot replace an erased reading. The retained rows are staged and the plan
    is recorded before any stored file is replaced. The next call resumes an interrupted erasure
    from the staged rows, and the staging area is cleared on completion.

    `audit` holds one batch of row counts per erasure, without ids, owners or readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    ) -> None:
        self._cleaning = cleaning
        self._layers = LayeredTables(spark, folder, cleaning)
        self._stored = OutputFolder(spark, folder)
        self._staged = OutputFolder(spark, f"{folder}/erasure_staging")
        self._plans = AppendTable(spark, f"{folder}/erasure_plans", _COUNTS_SCHEMA)
        self.audit = AppendTable(
            spark, f"{folder}/erasure_audit", f"{_COUNTS_SCHEMA}, erased_at timestamp"
        )

    def load(
        self, raw_readings: DataFrame, raw_farms: DataFrame, updates: DataFrame
    ) -> None:
        """Write the register and its updates unchanged, and load the readings into the layers."""
        if (pending_batch_id := self.audit.next_batch()) in self._plans.batches():
            self._carry_out(pending_batch_id)
        self._stored.write_parquet("farms", raw_farms)
        self._stored.write_parquet("farm_updates", updates)
        self._layers.load(raw_readings, clean_farms(raw_farms, self._cleaning))

    def read(self, table: str) -> DataFrame:
        """Read one of the `TABLES`."""
        if table in LAYER_SCHEMAS:
            return self._layers.read(table)
        return self._stored.read_parquet(table)

    def erase_departed(self) -> DataFrame:
        """Erase the deleted farms, and return `rows_erased` and `rows_kept` per table and day."""
        batch_id = self.audit.next_batch()
        if batch_id not in self._plans.batches():
            self._plans.append(batch_id, self._prepare())
        self._carry_out(batch_id)
        return self.audit.read_batches([batch_id]).drop("erased_at")

    def _prepare(self) -> DataFrame:
        """Stage the retained rows of affected partitions and return the expected row counts."""
        farms = self.read("farms")
        updates = self.read("farm_updates")
        ids = self._stored_ids()
        self._staged.write_parquet(
            _DELETED_IDS, find_deleted_farm_ids(ids, farms, updates, self._cleaning)
        )
        # Read the ids back so that Spark can broadcast them if their actual size allows it.
        deleted_ids = self._staged.read_parquet(_DELETED_IDS)
        bloom = BloomFilter.of(deleted_ids, ["farm_id"])
        flagged = lookup(
            bloom.caught(ids), deleted_ids.withColumn("goes", lit(True)), ["farm_id"]
        )
        plan = materialise(
            union_all([bloom.passed(ids), flagged])
            .groupBy(*_TABLE_DAY)
            .agg(
                count("goes").alias("rows_erased"),
                count_if(col("goes").isNull()).alias("rows_kept"),
            )
        )

        # A second Bloom filter, on the false positives, keeps erased rows out of the shuffle too.
        candidate_ids = bloom.caught(ids).select("farm_id").distinct()
        false_positive_bloom = BloomFilter.of(
            lookup(candidate_ids, deleted_ids, ["farm_id"], "left_anti"), ["farm_id"]
        )

        def stage_retained_rows(table: str) -> None:
            df = self.read(table)
            if table in LAYER_SCHEMAS:
                df = filter_matching_days(_filter_affected_partitions(plan, table), df)
            false_positives = lookup(
                false_positive_bloom.caught(bloom.caught(df)),
                deleted_ids,
                ["farm_id"],
                "left_anti",
            )
            self._staged.write_parquet(table, bloom.passed(df).union(false_positives))

        _run_in_parallel(stage_retained_rows, TABLES)
        return plan

    def _carry_out(self, batch_id: int) -> None:
        plan = self._plans.read_batches([batch_id])

        def overwrite_from_staging(table: str) -> None:
            days = [
                row.date for row in _filter_affected_partitions(plan, table).collect()
            ]
            if days and table in LAYER_SCHEMAS:
                # The rows were staged from single-day files, so writing them back needs no shuffle.
                staged = self._staged.read_parquet(table)
                self._layers.replace_days(table, staged, days, gathered=True)
            elif days:
                self._stored.write_parquet(table, self._staged.read_parquet(table))
            self._warn_of_leftovers(table)

        with small_splits(self._stored.spark):
            _run_in_parallel(overwrite_from_staging, TABLES)
        self.audit.append(batch_id, self._verified(plan).withColumn("erased_at", now()))
        empty_df = self._staged.spark.range(0)
        _run_in_parallel(
            lambda name: self._staged.write_parquet(name, empty_df),
            [_DELETED_IDS, *TABLES],
        )

    def _verified(self, plan: DataFrame) -> DataFrame:
        """Return the plan with `rows_kept` recounted from storage, failing on any mismatch."""
        stored_counts = self._stored_ids().groupBy(*_TABLE_DAY).count()
        actual_count = coalesce("count", lit(0))
        error_message = concat_ws(
            " ", lit("erasure left an unplanned row count in"), *_TABLE_DAY
        )
        verified_count = when(actual_count == col("rows_kept"), actual_count).otherwise(
            raise_error(error_message)
        )
        return lookup(plan, stored_counts, _TABLE_DAY).withColumn(
            "rows_kept", verified_count
        )

    def _stored_ids(self) -> DataFrame:
        """Return each stored row's table, date and farm id. Register rows have a null date."""
        return union_all(
            self.read(table).select(
                lit(table).alias("table_name"),
                (
                    "date"
                    if table in LAYER_SCHEMAS
                    else lit(None).cast("date").alias("date")
                ),
                "farm_id",
            )
            for table in TABLES
        )

    def _warn_of_leftovers(self, table: str) -> None:
        path = self._stored.path(table)
        for name in list_entries(self._stored.spark, path):
            if name.startswith((".spark-staging", "_temporary")):
                logger.warning(
                    "%s/%s, left by a broken write, may hold erased rows", path, name
                )


def _filter_affected_partitions(plan: DataFrame, table: str) -> DataFrame:
    return plan.where((col("table_name") == table) & (col("rows_erased") > 0))


def _run_in_parallel(func: Callable[[str], None], table_names: Iterable[str]) -> None:
    """Run `func` on all tables concurrently, since most are too small to saturate a cluster."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(func, table_names))
