"""Split a growing feed into numbered loads so that reruns ingest new data incrementally."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from furrow.functions.times import day_of
from furrow.operators.relational import lookup
from furrow.sources.stored import AppendTable


def iter_pending_loads(
    raw_readings: DataFrame, folder: str, start_dates: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield pending loads in order. Apply each before requesting the next; some may be replays.

    The first run splits the feed by arrival date, starting a new load at each of `start_dates`.
    Before loading, each run writes a manifest to `folder` with a checksum per arrival date. On
    later runs, the changed dates form one additional load; loaders skip any readings in it that
    they have already processed.
    """
    schema = "arrival_date date, rows bigint, checksum bigint"
    manifest = AppendTable(raw_readings.sparkSession, folder, schema)
    feed = raw_readings.withColumn("arrival_date", day_of("received_at"))
    daily_checksums = feed.groupBy("arrival_date").agg(
        count("*").alias("rows"), bit_xor(xxhash64("src_row")).alias("checksum")
    )

    def get_recorded_load(batch_id: int) -> tuple[int, DataFrame]:
        return batch_id, lookup(
            feed, manifest.read_batches([batch_id]), ["arrival_date"], "left_semi"
        )

    initial_load_count = len(start_dates) + 1
    previous_batches = manifest.batches()
    if previous_batches and previous_batches[0] != initial_load_count:
        raise ValueError(
            f"{folder} was begun with {previous_batches[0]} loads, not {initial_load_count}"
        )
    if len(previous_batches) > 1:
        yield get_recorded_load(previous_batches[-1])
    else:
        manifest.append(initial_load_count, daily_checksums)
        remaining = feed
        for batch_id, start in enumerate(sorted(start_dates), start=1):
            yield batch_id, remaining.where(col("arrival_date") < start)
            remaining = feed.where(
                col("arrival_date").isNull() | (col("arrival_date") >= start)
            )
        yield initial_load_count, remaining
    changed_days = daily_checksums.exceptAll(manifest.read())
    if previous_batches and not changed_days.isEmpty():
        manifest.append(previous_batches[-1] + 1, changed_days)
        yield get_recorded_load(previous_batches[-1] + 1)
