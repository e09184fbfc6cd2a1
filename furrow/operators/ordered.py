"""Running totals and lag/lead values over skewed groups that are too large for one task.

A window partitioned by farm sends all of a farm's readings to one task, and one farm can account
for a third of the feed. Here any group larger than the average partition is range-partitioned into
evenly sized blocks. Windows are evaluated per block and combined with one value carried over from
the group's other blocks, so the results equal those of a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from furrow.operators.relational import lookup
from furrow.session import checkpoint, materialise

BLOCK = "_block"
_UNSPLIT_BLOCK = -1
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group.

    Attributes:
        blocks: the rows with their block number, which is non-decreasing in a group's sort order.
    """

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialise the rows and split skewed groups into blocks; other groups get one block."""
        df = materialise(df)
        skewed_keys = _find_skewed_keys(df, keys)
        blocks = df.withColumn(BLOCK, lit(_UNSPLIT_BLOCK))
        if not skewed_keys.isEmpty():
            skewed_rows = lookup(df, skewed_keys, keys, "left_semi").repartitionByRange(
                *keys, *order
            )
            # Spark samples the range boundaries randomly, so materialise to keep them stable.
            skewed_rows = materialise(
                skewed_rows.withColumn(BLOCK, spark_partition_id())
            )
            blocks = lookup(blocks, skewed_keys, keys, "left_anti").union(skewed_rows)
        return cls(blocks, tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self.blocks.drop(BLOCK)

    @property
    def block_window(self) -> WindowSpec:
        """The ordered window partitioned by group and block."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def where(self, condition: Column) -> OrderedGroups:
        """Keep only the rows that meet the condition."""
        return replace(self, blocks=self.blocks.where(condition))

    def checkpointed(self) -> OrderedGroups:
        """Checkpoint the rows to avoid recomputation, as each `with_` step reads its input twice."""
        return replace(self, blocks=checkpoint(self.blocks))

    def with_totals(
        self, before: Mapping[str, Column], overall: Mapping[str, Column] | None = None
    ) -> OrderedGroups:
        """Add sums over a group's preceding rows (`before`) or all rows (`overall`); 0 if empty."""
        overall = overall or {}
        amounts = {**before, **overall}
        block_totals = self._per_cut_block(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        by_group = Window.partitionBy(*self.keys)
        by_block = Window.partitionBy(*self.keys, BLOCK)
        block_offsets = struct(
            *(
                F.sum(name).over(_preceding_rows(by_group.orderBy(BLOCK))).alias(name)
                for name in before
            ),
            *(
                (F.sum(name).over(by_group) - zeroifnull(name)).alias(name)
                for name in overall
            ),
        )
        totals = {}
        for name, amount in amounts.items():
            local_sum = F.sum(amount).over(
                by_block if name in overall else _preceding_rows(self.block_window)
            )
            totals[name] = zeroifnull(local_sum) + zeroifnull(col(_CARRIED)[name])
        return self._with_columns(totals, block_totals, block_offsets)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null `value` of the group's earlier rows."""
        return self._with_nearest(name, value, look_back=True)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null `value` of the group's later rows."""
        return self._with_nearest(name, value, look_back=False)

    def _with_nearest(self, name: str, value: Column, look_back: bool) -> OrderedGroups:
        offset_function, boundary_agg = (
            ("lag", max_by) if look_back else ("lead", min_by)
        )
        neighbour = expr(f"{offset_function}(`{name}`) IGNORE NULLS")
        groups = replace(self, blocks=self.blocks.withColumn(name, value))
        sort_key = when(col(name).isNotNull(), struct(*self.order))
        boundary_values = groups._per_cut_block(
            boundary_agg(name, sort_key).alias(name)
        )
        carry = neighbour.over(Window.partitionBy(*self.keys).orderBy(BLOCK))
        nearest = coalesce(neighbour.over(self.block_window), _CARRIED)
        return groups._with_columns({name: nearest}, boundary_values, carry)

    def _per_cut_block(self, *aggregates: Column) -> DataFrame:
        """Aggregate per skewed group and block, giving at most two rows per shuffle partition."""
        skewed_rows = self.blocks.where(col(BLOCK) != _UNSPLIT_BLOCK)
        return skewed_rows.groupBy(*self.keys, BLOCK).agg(*aggregates)

    def _with_columns(
        self, columns: dict[str, Column], block_summaries: DataFrame, carry: Column
    ) -> OrderedGroups:
        """Add columns that use `_CARRIED`, the value carried over from a group's other blocks."""
        carry_values = block_summaries.select(*self.keys, BLOCK, carry.alias(_CARRIED))
        joined = lookup(self.blocks, broadcast(carry_values), [*self.keys, BLOCK])
        return replace(self, blocks=joined.withColumns(columns).drop(_CARRIED))


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than the average partition; there are fewer than `num_partitions`."""
    conf = df.sparkSession.conf
    num_partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    group_sizes = df.groupBy(*keys).count()
    avg_partition_size = group_sizes.agg(F.sum("count")).scalar() / num_partitions
    return broadcast(
        checkpoint(group_sizes.where(col("count") > avg_partition_size).drop("count"))
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
