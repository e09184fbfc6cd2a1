"""Generic skew-tolerant operators for deduplication, lookup joins and snapshot diffs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline_outer,
    max_by,
    min_by,
    struct,
    when,
)

INSERT = "insert"
UPDATE = "update"
UPSERT = "upsert"
DELETE = "delete"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `aggregates` over the key's rows.

    Null keys are treated as equal. Partial aggregation reduces each key to one row per task
    before the shuffle, regardless of the number of duplicates.
    """
    return _one_per_key(
        df,
        keys,
        min_by(_non_key_struct(df, keys), _column_or_struct(order_by)),
        aggregates,
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`. See `first_per_key` for details."""
    return _one_per_key(
        df,
        keys,
        max_by(_non_key_struct(df, keys), _column_or_struct(order_by)),
        aggregates,
    )


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension with one row per key, using null-safe equality.

    Spark broadcasts the dimension only if its measured size is small. Otherwise the null-safe
    condition forces a new shuffle of both sides, even if the dimension was just grouped by the
    same keys. Adaptive query execution (AQE) needs that plan shape to split skewed partitions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_matching_days(
    dates_df: DataFrame, df: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Filter `df` to the dates in `dates_df`, using a literal IN list so scans prune other dates."""
    dates = dates_df.agg(collect_set(col(date_col).cast("string"))).first()[0]
    date_literals = ", ".join(f"DATE'{date}'" for date in dates) or "NULL"
    return df.where(f"{date_col} IN ({date_literals})")


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from `old` to `new` as `change_type` followed by the columns of `new`.

    Inserts and updates contain the new values; deletes contain the old ones. Keys must not be null.
    """
    before, after = col("_before"), col("_after")
    values = _non_key_struct(new, keys)
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        old.select(*keys, values.alias("_before"))
        .join(new.select(*keys, values.alias("_after")), list(keys), "full")
        .where(~before.eqNullSafe(after))
        .select(
            change_type.alias("change_type"),
            *keys,
            coalesce(after, before).alias("_row"),
        )
        .select("change_type", *keys, "_row.*")
        .select("change_type", *new.columns)
    )


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns and block predicate pushdown to avoid re-evaluating expensive expressions.

    When Spark pushes a filter down, it inlines the column expressions and evaluates them once
    per reference. Filters are not pushed through a generator, so one is used as a barrier.
    """
    return df.select(*columns).select(inline_outer(array(struct("*"))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_selector.alias("_row"), *aggregates)
    select_exprs = [
        _quote_identifier(name) if name in keys else f"_row.{_quote_identifier(name)}"
        for name in df.columns
    ]
    return aggregated.selectExpr(
        *select_exprs, *map(_quote_identifier, aggregated.columns[len(keys) + 1 :])
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a struct of the non-key columns."""
    column_list = ", ".join(
        _quote_identifier(name) for name in df.columns if name not in keys
    )
    return expr(f"struct({column_list})")


def _quote_identifier(name: str) -> str:
    """Quote a column name for SQL, since CSV headers may contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def _column_or_struct(columns: Sequence[str]) -> Column:
    return col(columns[0]) if len(columns) == 1 else struct(*columns)
