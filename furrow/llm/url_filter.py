"""Point-in-time filtering of crawl captures against a URL blocklist, as of each fetch time.

A blocklist entry is a host with an optional path, such as `example.org/forum`. It also matches
subdomains and everything under that path. Only DataFrame functions are used.

Joining on the pattern alone would pair every capture of a hot host with every version of its
entries. Instead, time is bucketed at several scales, and each interval is assigned a scale at which
it overlaps at most two buckets. A pattern's intervals do not overlap, so each bucket holds only a
few. The as-of join becomes an equi-join with bounded fan-out, and Spark can split its skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lead,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_diff,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from furrow.session import materialise

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_NEVER_EXPIRES = 1 << 62
_DAY_MICROS = 86_400_000_000
_SCALE_STEP = 4
# Matches an optional scheme and user info, the host, an optional port, and the path.
_URL = (
    r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-fA-F:.]++\]|[^\s/?#:\[]++)(?::[0-9]*+)?+(?:(/[^?#]*+)|(?=[?#]|\s*+$))"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the validity interval of each blocklist entry.

    An entry has a `pattern`, an `action` from `ACTIONS`, a `category`, `listed_at` and
    `expires_at`. It is valid from `listed_at` (inclusive) until it expires or is superseded by the
    pattern's next entry (exclusive). Returns `host`, `path`, `action`, `category`, and `valid_from`
    and `valid_to` in epoch microseconds.

    Entries without a parseable pattern, a known action or `listed_at` are dropped, as are
    duplicates. Ties are broken by action precedence, then latest expiry, then greatest category.
    """
    host, path = _parse_host_and_path(col("pattern"))
    ranked_entry = struct(
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        coalesce(_to_epoch_micros(entries, "expires_at"), lit(_NEVER_EXPIRES)).alias(
            "expiry"
        ),
        "category",
        "action",
    )
    valid_from = _to_epoch_micros(entries, "listed_at").alias("valid_from")
    events = (
        entries.select(host, path, valid_from, ranked_entry.alias("claim"))
        .where("host != '' AND valid_from IS NOT NULL AND claim.strength > 0")
        .groupBy("host", "path", "valid_from")
        .agg(F.max("claim").alias("claim"))
        .withColumn("day", expr(f"valid_from div {_DAY_MICROS}"))
    )
    # Keep window partitions small: each holds one day of a pattern's entries, or one row per day.
    days = events.groupBy("host", "path", "day").agg(
        F.min("valid_from").alias("opening")
    )
    next_day_start = lead("opening").over(
        Window.partitionBy("host", "path").orderBy("day")
    )
    next_in_day = lead("valid_from").over(
        Window.partitionBy("host", "path", "day").orderBy("valid_from")
    )
    return (
        events.join(
            days.withColumn("next_opening", next_day_start), ["host", "path", "day"]
        )
        .withColumn(
            "valid_to", least(next_in_day, col("next_opening"), col("claim.expiry"))
        )
        .select(
            "host", "path", "claim.action", "claim.category", "valid_from", "valid_to"
        )
        .where("action != 'remove' AND valid_from < valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's `url` against the blocklist as of its `fetched_at`.

    Among matching entries valid at that time, the longest host wins, then the longest path. Adds
    `verdict` (block, allow or unlisted), `blocked`, and the winning `pattern` and `category`,
    replacing any columns with those names. Hosts are case-insensitive; paths match whole segments.

    A URL without a host is `unreadable` and a capture without a timestamp is `undated`; neither is
    blocked. Duplicate rows are preserved. With an empty blocklist, all other captures are unlisted.
    Timestamps without a time zone are treated as UTC.
    """
    intervals = materialise(
        build_validity_intervals(entries).withColumn("scale", _interval_scale())
    )
    max_host_labels, max_path_segments = intervals.agg(
        F.max(size(split("host", r"\."))), F.max(size(split("path", "/")))
    ).first()
    # Truncate URLs to the maximum entry depth, since deeper components cannot affect a match.
    host, path = _parse_host_and_path(col("url"))
    parsed = captures.drop("verdict", "blocked", "pattern", "category").select(
        struct("*").alias("row"),
        substring_index(host, ".", -(max_host_labels or 1)).alias("site"),
        substring_index(path, "/", max_path_segments or 1).alias("place"),
        _to_epoch_micros(captures, "fetched_at").alias("time"),
    )
    join_keys = ["site", "place", "time"]
    specificity = struct(
        length("host"), length("path"), "host", "path", "action", "category"
    )
    best_matches = (
        _join_intervals_as_of(
            _explode_url_patterns(parsed.select(*join_keys).dropna().distinct()),
            intervals,
        )
        .groupBy(*join_keys)
        .agg(F.max(specificity).alias("entry"))
    )
    verdict = (
        when(coalesce("site", lit("")) == "", "unreadable")
        .when(col("time").isNull(), "undated")
        .otherwise(coalesce("entry.action", lit("unlisted")))
    )
    return parsed.join(materialise(best_matches), join_keys, "left").select(
        "row.*",
        verdict.alias("verdict"),
        (verdict == "block").alias("blocked"),
        concat("entry.host", "entry.path").alias("pattern"),
        "entry.category",
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercase host, trimmed of `.` and `*`, and the path without empty segments."""
    host = btrim(lower(regexp_extract(url, _URL, 1)), lit(".*"))
    path = regexp_replace(rtrim(regexp_extract(url, _URL, 2)), r"/(?=/|\z)", "")
    return host.alias("host"), path.alias("path")


def _to_epoch_micros(df: DataFrame, column: str) -> Column:
    """Convert a date or timestamp to epoch microseconds, independent of the session time zone."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return unix_micros(column)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_diff("MICROSECOND", epoch, col(column).try_cast("timestamp_ntz"))


def _interval_scale() -> Column:
    """Return the bit shift that gives time buckets at least as long as the interval."""
    bits = length(F.bin(col("valid_to") - col("valid_from")))
    return least(ceil(bits / _SCALE_STEP) * _SCALE_STEP, lit(63)).cast("int")


def _time_bucket(epoch_micros: Column) -> Column:
    return call_function("shiftright", epoch_micros, col("scale"))


def _explode_url_patterns(captures: DataFrame) -> DataFrame:
    """Explode each capture into every combination of `host` suffix and `path` prefix."""

    def explode_ancestors(column: str, separator: str, direction: int) -> Column:
        depths = sequence(lit(1), size(split(column, f"[{separator}]")))
        return explode(
            transform(
                depths,
                lambda depth: call_function(
                    "substring_index", col(column), lit(separator), direction * depth
                ),
            )
        )

    with_hosts = captures.withColumn("host", explode_ancestors("site", ".", -1))
    return with_hosts.withColumn("path", explode_ancestors("place", "/", 1))


def _join_intervals_as_of(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner join each capture to the interval of its pattern that contains its timestamp."""
    scales = materialise(intervals.select("host", "path", "scale").distinct())
    buckets = sequence(
        _time_bucket(col("valid_from")), _time_bucket(col("valid_to") - 1)
    )
    return (
        captures.join(scales, ["host", "path"])
        .withColumn("cell", _time_bucket(col("time")))
        .join(
            intervals.withColumn("cell", explode(buckets)),
            ["host", "path", "scale", "cell"],
        )
        .where("valid_from <= time AND time < valid_to")
    )
