"""Parquet tables with incremental, exactly-once batch writes.

Every write goes to a new folder and is committed only once Spark writes its `_SUCCESS` marker.
Writes are idempotent by batch ID, so a job that derives batch N from the state before N can be
interrupted at any point and retried. Data is never overwritten or deleted, so writes do not affect
concurrent readers and earlier versions stay readable.

Consecutive small batches are also compacted into larger folders, so the number of folders in a
read scales with data size rather than batch count.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from furrow.operators.relational import (
    DELETE,
    UPSERT,
    last_per_key,
    lookup,
    filter_matching_days,
    union_all,
)
from furrow.operators.sieve import BloomFilter
from furrow.session import ZSTD_OPTIONS, materialise
from furrow.sources.folders import list_entries, exists, get_size_bytes

_BATCH_FOLDER_PATTERN = re.compile(r"(batch|merged)-([\d_]+)-[0-9a-f]+")
_BATCH_GROUP_PATTERN = re.compile(r"from-\d+")
_BATCHES_PER_GROUP = 1000
_MAX_COMPACTION_BYTES = 4 << 30
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class AppendTable:
    """An append-only table written in numbered batches.

    Args:
        merge_every: compaction factor. This many batches are compacted into one folder, then this
            many compacted folders into one, and so on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_every: int | None = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge_every = merge_every
        self._complete: dict[int, str] = {}
        self._merged: dict[str, str] = {}
        self._last_shelf = ""

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        self._discover(self.path)
        return sorted(
            batch_id
            for batch_id in self._complete
            if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch. Return False without writing if it is already committed."""
        if batch_id in self.batches():
            return False
        typed_columns = [
            col(field.name).cast(field.dataType.simpleString()) for field in self.schema
        ]
        self._complete[batch_id] = self._write(
            batch_id, f"batch-{batch_id:08d}", df.select(*typed_columns)
        )
        self._merge_if_due()
        return True

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`.

        If `matching` is given, the result is semi-joined to it on all of its columns. A Bloom
        filter prunes non-matching rows during the scan, before any shuffle.
        """
        folders = self._folders(self.batches(before))
        if matching is None or not folders:
            return self._read(folders)
        keys_df = materialise(matching.distinct())
        bloom_filter = BloomFilter.of(
            self.typed(keys_df, keys_df.columns), keys_df.columns
        )
        return lookup(
            bloom_filter.caught(self._read(folders)),
            keys_df,
            keys_df.columns,
            "left_semi",
        )

    def split_off_contested(
        self, batch_id: int, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into rows with definitely unique keys so far and possible duplicates."""
        df = self.typed(df, keys)
        duplicate_filter = BloomFilter.of_repeats(
            df, keys, self.read(batch_id) if self.batches(batch_id) else None
        )
        return duplicate_filter.passed(df), materialise(duplicate_filter.caught(df))

    def typed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Cast `columns` to the table's types so that equal values have equal hashes."""
        return df.withColumns(
            {name: col(name).cast(self.schema[name].dataType) for name in columns}
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given committed batches."""
        return self._read([self._folder_of(batch_id) for batch_id in batch_ids])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def _write(self, batch_id: int, name: str, df: DataFrame) -> str:
        group_start = batch_id - batch_id % _BATCHES_PER_GROUP
        folder = f"{self.path}/from-{group_start:012d}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.options(**_SUCCESS_MARKER_OPTIONS, **ZSTD_OPTIONS).parquet(folder)
        return folder

    def _merge_if_due(self) -> None:
        batch_count = len(self._complete)
        range_size = next(
            size for size in self._run_sizes(batch_count) if batch_count % size == 0
        )
        batch_range = sorted(self._complete)[-range_size:]
        folders = self._folders(batch_range)
        name = _batch_range_name(batch_range)
        cumulative_bytes = accumulate(
            get_size_bytes(self.spark, folder) for folder in folders
        )
        if range_size > 1 and all(
            total <= _MAX_COMPACTION_BYTES for total in cumulative_bytes
        ):
            self._merged[name] = self._write(
                batch_range[-1], f"merged-{name}", self._read(folders)
            )

    def _discover(self, parent: str) -> None:
        """Register newly committed folders, skipping batch groups before the last one seen."""
        for name in list_entries(self.spark, parent):
            folder = f"{parent}/{name}"
            if _BATCH_GROUP_PATTERN.fullmatch(name) and name >= self._last_shelf:
                self._last_shelf = name
                self._discover(folder)
            elif match := _BATCH_FOLDER_PATTERN.fullmatch(name):
                is_batch = match[1] == "batch"
                known_folders, key = (
                    (self._complete, int(match[2]))
                    if is_batch
                    else (self._merged, match[2])
                )
                if key not in known_folders and exists(
                    self.spark, f"{folder}/_SUCCESS"
                ):
                    known_folders[key] = folder

    def _run_sizes(self, max_size: int) -> list[int]:
        sizes = [1]
        while self._merge_every and sizes[0] * self._merge_every <= max_size:
            sizes.insert(0, sizes[0] * self._merge_every)
        return sizes

    def _folders(self, batch_ids: list[int]) -> list[str]:
        """Return the fewest folders that cover the given consecutive batches."""
        folders = []
        while batch_ids:
            candidate_ranges = (
                batch_ids[:size] for size in self._run_sizes(len(batch_ids))
            )
            batch_range = next(
                ids
                for ids in candidate_ranges
                if len(ids) == 1 or _batch_range_name(ids) in self._merged
            )
            folders.append(
                self._merged.get(
                    _batch_range_name(batch_range), self._complete[batch_range[0]]
                )
            )
            batch_ids = batch_ids[len(batch_range) :]
        return folders

    def _folder_of(self, batch_id: int) -> str:
        if batch_id not in self._complete and batch_id not in self.batches():
            raise LookupError(f"{self.path} has no batch {batch_id}")
        return self._complete[batch_id]


def _batch_range_name(batch_ids: Sequence[int]) -> str:
    return f"{batch_ids[0]}_{batch_ids[-1]}_{len(batch_ids)}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Only changes are written, and they also serve as a change feed for downstream consumers. Reads
    resolve the latest change per key; a snapshot every `snapshot_every` batches bounds that cost.

    Args:
        day: a date column among the keys, used to skip data for other dates during lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        day: str | None = None,
        snapshot_every: int = 50,
    ) -> None:
        self.keys = list(keys)
        self._day = day
        self._snapshot_every = snapshot_every
        changelog_schema = f"change_type string, {schema}, _batch bigint"
        self._changes = AppendTable(
            spark, f"{path}/changes", changelog_schema, merge_every=None
        )
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", changelog_schema, merge_every=None
        )
        self.columns = self._changes.schema.names[1:-1]

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._changes.batches()

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return self._changes.next_batch()

    def require_in_order(self, batch_id: int, started: Iterable[int]) -> None:
        """Raise ValueError if a new batch precedes a `started` batch or skips an unfinished one."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        for started_id in started:
            if started_id > batch_id:
                raise ValueError(
                    f"batch {batch_id} comes too late: batch {started_id} has been started"
                )
            if started_id < batch_id and started_id not in committed_ids:
                raise ValueError(
                    f"batch {started_id} was stopped midway; repeat it before {batch_id}"
                )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's change records: `change_type` followed by the table's columns."""
        return self._changes.read_batches([batch_id]).drop("_batch")

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current table state, or the state prior to batch `before`.

        `matching` contains key columns and filters the result with a semi-join. Without it, only
        keys with multiple versions are shuffled. Spark cannot apply column pruning to this
        shuffle, so pass `columns` if only a subset is needed.
        """
        columns = columns or self.columns
        versions_df, batch_count = self._versions(before)
        versions_df = versions_df.select(
            "change_type", *dict.fromkeys([*self.keys, *columns]), "_batch"
        )
        if matching is not None and batch_count:
            versions_df = self._on_days_of(matching, versions_df)
            versions_df = lookup(versions_df, matching, matching.columns, "left_semi")
        if batch_count > 1 and matching is None:
            duplicate_filter = BloomFilter.of_repeats(versions_df, self.keys)
            latest_df = last_per_key(
                duplicate_filter.caught(versions_df), self.keys, ["_batch"]
            )
            versions_df = duplicate_filter.passed(versions_df).union(latest_df)
        elif batch_count > 1:
            versions_df = last_per_key(versions_df, self.keys, ["_batch"])
        return versions_df.where(col("change_type") != DELETE).select(*columns)

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply rows with a `change_type`, at most one per key, unless already committed."""
        if self._day is not None:
            changes_df = changes_df.sortWithinPartitions(self._day)
        self._changes.append(batch_id, changes_df.withColumn("_batch", lit(batch_id)))
        self._snapshot_if_due()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert the rows, replacing any stored rows with the same keys."""
        self.merge(batch_id, df.withColumn("change_type", lit(UPSERT)))

    def accumulate(
        self,
        batch_id: int,
        df: DataFrame,
        combine: Mapping[str, Callable[[Column, Column], Column]],
        derive: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert rows, one per key, combining their values with the stored values.

        Args:
            combine: maps each column to a function that merges its stored and incoming values.
            derive: additional columns computed from the combined values.
        """
        derived_columns = dict(derive or {})
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if not committed_ids:
            self.upsert(batch_id, df.withColumns(derived_columns))
            return
        # count() populates the cache, giving Spark the statistics to decide on a broadcast join.
        df.persist().count()
        try:
            stored = col("_stored")
            combined_columns = {
                name: when(stored.isNull(), col(name)).otherwise(
                    combine_fn(stored[name], col(name))
                )
                for name, combine_fn in combine.items()
            }
            joined_df = self._with_stored(batch_id, df, list(combine))
            self.upsert(
                batch_id,
                joined_df.withColumns(combined_columns).withColumns(derived_columns),
            )
        finally:
            df.unpersist()

    def _versions(self, before: int | None) -> tuple[DataFrame, int]:
        """Return the latest snapshot unioned with later changes, and the number of batches read."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        later_batch_ids = [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > last_snapshot_id
        ]
        versions_df = self._snapshots.read_batches(snapshot_ids).union(
            self._changes.read_batches(later_batch_ids)
        )
        return versions_df, len(snapshot_ids) + len(later_batch_ids)

    def _on_days_of(self, df: DataFrame, versions_df: DataFrame) -> DataFrame:
        return (
            filter_matching_days(df, versions_df, self._day)
            if self._day in df.columns
            else versions_df
        )

    def _with_stored(
        self, before: int, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Add `_stored`, a struct of `columns` from the stored row with the same key, if any."""
        versions_df = self._on_days_of(df, self._versions(before)[0])
        df = self._changes.typed(df, self.keys)
        existing_key_filter = BloomFilter.of_repeats(df, self.keys, earlier=versions_df)
        candidates_df = existing_key_filter.caught(df)
        # A struct join key is null-safe and lets both joins and the groupBy share a partitioning.
        join_key = struct(*self.keys).alias("_key")
        stored_values = when(col("change_type") != DELETE, struct(*columns)).alias(
            "_stored"
        )
        stored_df = (
            existing_key_filter.caught(versions_df)
            .select(join_key, stored_values, "_batch")
            .join(candidates_df.select(join_key), "_key", "left_semi")
            .groupBy("_key")
            .agg(max_by("_stored", "_batch").alias("_stored"))
        )
        joined_df = (
            candidates_df.select(join_key, "*")
            .join(stored_df, "_key", "left")
            .drop("_key")
        )
        return union_all([existing_key_filter.passed(df), joined_df])

    def _snapshot_if_due(self) -> None:
        last_snapshot_id = max(self._snapshots.batches(), default=-1)
        later_batch_ids = [
            batch_id for batch_id in self.batches() if batch_id > last_snapshot_id
        ]
        if len(later_batch_ids) >= self._snapshot_every:
            metadata_columns = {
                "change_type": lit(UPSERT),
                "_batch": lit(later_batch_ids[-1]),
            }
            self._snapshots.append(
                later_batch_ids[-1], self.read().withColumns(metadata_columns)
            )
