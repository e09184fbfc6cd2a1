"""CSV reader that returns string columns, resolves them by header name and preserves file order.

Spark's built-in reader can either split a file or handle quoted line breaks, and the two modes
disagree on record boundaries. This module instead reads the files once as lines, with parallelism
based on their size, and then reassembles the few multiline records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from furrow.functions.cells import as_text
from furrow.functions.csv_text import ends_inside_quotes, split_fields, unquote
from furrow.rules import DEFAULT_CLEANING_RULES, CleaningRules
from furrow.schemas import InvalidInput, require_columns
from furrow.session import ZSTD_OPTIONS, checkpoint, materialise

# RFC 4180: quotes are escaped by doubling, and whitespace is part of a field.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# This option defaults to NUL, which makes the reader drop NUL characters from quoted fields.
CSV_READ_OPTIONS = {**CSV_DIALECT, "charToEscapeQuoteEscaping": '"'}

MAX_HEADERS = 1000

_SPLIT_KEY = ["file", "split"]
_QUOTE_STATES = ("if_outside", "if_inside")
_BLOCK_BITS = 16


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Read a CSV file, or a folder of files in name order, converting missing values to null.

    The result has `src_row`, the record's starting line number counted across all files, followed
    by the CSV columns. Column order and count may vary between files.

    Outside quotes, LF and CRLF end a record and blank lines are skipped. Everything else, including
    a lone CR, is field content. A missing file, missing `required` column or unclosed quote fails
    eagerly. Records with too few fields are padded; those with too many fail on evaluation.
    """
    lines = materialise(_read_lines(spark, path, required), **ZSTD_OPTIONS)
    # One row per split, so no larger than the split list Spark builds to plan the scan.
    splits = checkpoint(_summarise_splits(lines))
    headers, has_line_breaks = _parse_headers(lines, splits, path, required)
    records = _merge_multiline_records(lines, splits) if has_line_breaks else lines
    body = records.join(broadcast(splits), _SPLIT_KEY).where(
        "NOT blank AND row != header_row"
    )

    columns = list(
        {name.lower(): name for names in headers.values() for name in names}.values()
    )
    layout = _header_layout(headers, columns)
    fields = col("fields")
    width_error = raise_error(concat(lit("more fields than the header in "), "file"))
    # Using explode stops Spark from re-parsing each record for every column and filter.
    parsed = body.select(
        "*", explode(array(_parse_fields(col("line")))).alias("fields")
    )
    return parsed.where(
        when(size(fields) > layout["width"], width_error).otherwise(True)
    ).select(
        (col("row") + col("shift")).alias("src_row"),
        *(
            as_text(get(fields, layout["places"][index]), rules).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def with_positions(rows: DataFrame) -> DataFrame:
    """Replace the `src_row` column from `read_csv` with a contiguous, 1-based `position`.

    Only blocks with gaps in their line numbers, e.g. from a header, are shuffled and ranked.
    """
    rows = rows.select(
        shiftright("src_row", _BLOCK_BITS).alias("block"),
        "src_row",
        struct("*").alias("row"),
    )
    # This unpartitioned window processes only one row per block of lines.
    block_offset = F.sum("count").over(Window.orderBy("block")) - col("count")
    bounds = F.min("src_row").alias("first"), F.max("src_row").alias("last")
    blocks = rows.groupBy("block").agg(count("*").alias("count"), *bounds)
    blocks = materialise(blocks.withColumn("earlier", block_offset))
    is_contiguous = col("last") - col("first") + 1 == col("count")

    def assign_positions(block_filter: Column, position_in_block: Column) -> DataFrame:
        block_rows = rows.join(broadcast(blocks.where(block_filter)), "block")
        return block_rows.select(
            (position_in_block + col("earlier")).alias("position"), "row"
        )

    rank = row_number().over(Window.partitionBy("block").orderBy("src_row"))
    contiguous_rows = assign_positions(is_contiguous, col("src_row") - col("first") + 1)
    return (
        contiguous_rows.union(assign_positions(~is_contiguous, rank))
        .select("position", "row.*")
        .drop("src_row")
    )


def _read_lines(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both initial quote states."""
    line = col("value")
    has_required_columns = reduce(and_, map(line.contains, required), lit(True))
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        line.alias("line"),
        line.rlike(r"\A\s*+\z").alias("blank"),
        ends_inside_quotes(line).alias("if_outside"),
        (~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))).alias(
            "if_inside"
        ),
        # Store candidate headers separately to avoid rescanning the text of every line.
        when(has_required_columns, line).alias("header"),
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return each split's file header and the offset (`shift`) from row IDs to line numbers.

    `has_line_breaks` is true from a file's first multiline field to the end of that file.
    """
    partial_stats = lines.groupBy(*_SPLIT_KEY, "header").agg(
        count("*").alias("lines"),
        F.max("row").alias("last_row"),
        F.min(when(~col("blank"), col("row"))).alias("row"),
        bool_or("if_outside").alias("has_line_breaks"),
    )
    header_candidate = when(col("row").isNotNull(), struct("split", "row", "header"))
    splits = (
        partial_stats.repartition(1)
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.sum("lines").alias("lines"),
            F.max("last_row").alias("last_row"),
            F.min(header_candidate).alias("first"),
            bool_or("has_line_breaks").alias("has_line_breaks"),
        )
    )
    path = url_decode(replace("file", lit("+"), lit("%2B")))
    file_window = Window.partitionBy("file")
    file_header = F.min("first").over(file_window)
    return splits.select(
        *_SPLIT_KEY,
        (F.sum("lines").over(Window.orderBy(path, "split")) - col("last_row")).alias(
            "shift"
        ),
        file_header["row"].alias("header_row"),
        file_header["header"].alias("file_header"),
        F.max("has_line_breaks")
        .over(file_window.orderBy("split"))
        .alias("has_line_breaks"),
    )


def _parse_headers(
    lines: DataFrame, splits: DataFrame, path: str, required: Sequence[str]
) -> tuple[dict[str, list[str]], bool]:
    """Return validated column names per distinct header, and whether any field is multiline."""
    distinct_headers = (
        splits.where(col("header_row").isNotNull())
        .coalesce(1)
        .groupBy("file_header")
        .agg(
            F.min(struct("file", "header_row")).alias("example"),
            bool_or("has_line_breaks"),
        )
        .withColumn("names", _parse_fields(col("file_header")))
        .orderBy("example")
        .take(MAX_HEADERS + 1)
    )
    if not distinct_headers:
        raise InvalidInput(f"{path} holds no CSV file with a header")
    if len(distinct_headers) > MAX_HEADERS:
        raise InvalidInput(
            f"the files in {path} have over {MAX_HEADERS} different headers"
        )
    headers = {}
    for header, (file, row), _, names in distinct_headers:
        if header is None:
            names = (
                lines.where(col("row") == row)
                .select(_parse_fields(col("line")))
                .first()[0]
            )
        require_columns(file, names, required)
        headers[header] = _deduplicate_column_names(names)
    return headers, any(
        has_line_breaks for _, _, has_line_breaks, _ in distinct_headers
    )


def _merge_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Merge each multiline record into a single row, shuffling only those records' text.

    Quote state is tracked only in splits that may contain an open quote, so one file with
    multiline records does not slow down the others.
    """
    candidates = lines.join(
        broadcast(splits.where("has_line_breaks")), _SPLIT_KEY, "left_semi"
    )
    fragments = materialise(
        _parts_of_records(candidates.select(*_SPLIT_KEY, "row", *_QUOTE_STATES))
    )
    sorted_lines = sort_array(collect_list(struct("split", "row", "line")))
    merged = (
        lines.join(fragments, "row")
        .groupBy("file", "record")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
        .select("file", "record.*", "line", lit(False).alias("blank"))
    )
    return (
        lines.join(fragments, "row", "left_anti").select(*merged.columns).union(merged)
    )


def _parts_of_records(lines: DataFrame) -> DataFrame:
    """Map each `row` that starts or ends inside quotes to the start position of its `record`.

    Each split is evaluated for both possible initial quote states. A pass over one summary row
    per split then resolves the actual state.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("row")
    file_window = Window.partitionBy("file").orderBy("split")

    def build_parse_state(state: str) -> Column:
        start = F.max(when(~col(f"before_{state}"), struct("split", "row"))).over(
            split_window
        )
        return struct(col(state).alias("ends_inside"), start.alias("start"))

    line_states = (
        _accumulate_quote_states(lines, split_window)
        .withColumn(
            "before_if_outside", lag("if_outside", default=False).over(split_window)
        )
        .withColumn(
            "before_if_inside", lag("if_inside", default=True).over(split_window)
        )
        .withColumn("courses", array(*map(build_parse_state, _QUOTE_STATES)))
    )
    resolved_state = col("courses")[col("entry")]
    split_end_states = line_states.groupBy(*_SPLIT_KEY).agg(
        *(max_by(name, "row").alias(name) for name in (*_QUOTE_STATES, "courses"))
    )
    unclosed_quote_error = raise_error(
        concat(lit("a quote is never closed in "), "file")
    )
    is_last_split = lead("split").over(file_window).isNull()
    initial_state = lag("if_outside", default=False).over(file_window).cast("int")
    prev_record_start = F.max(resolved_state["start"]).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_start_states = (
        _accumulate_quote_states(split_end_states, file_window)
        .withColumn(
            "entry",
            when(is_last_split & col("if_outside"), unclosed_quote_error).otherwise(
                initial_state
            ),
        )
        .select(*_SPLIT_KEY, "entry", prev_record_start.alias("carried"))
    )
    return (
        line_states.join(broadcast(split_start_states), _SPLIT_KEY)
        .withColumn("record", coalesce(resolved_state["start"], "carried"))
        .where(resolved_state["ends_inside"] | (col("record.row") != col("row")))
        .select("row", "record")
    )


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert `if_outside` and `if_inside` from per-row transitions to cumulative quote states.

    A transition either resets the state to a fixed value, preserves it or flips it. The cumulative
    state is therefore the value of the last reset, inverted once for each subsequent flip.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    flip_count = count_if(if_outside & ~if_inside).over(running_window)
    is_flipped = col("is_flipped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != is_flipped), ignorenulls=True
    )
    return (
        transitions.withColumn("is_flipped", flip_count % 2 == 1)
        .withColumn("settled", last_reset.over(running_window))
        .withColumn("if_outside", coalesce("settled", lit(False)) != is_flipped)
        .withColumn("if_inside", coalesce("settled", lit(True)) != is_flipped)
    )


def _parse_fields(record: Column) -> Column:
    """Split a record into unquoted fields, stripping any trailing CR left by a CRLF line ending."""
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    unquoted = transform(split_fields(record), unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _header_layout(headers: dict[str, list[str]], columns: Sequence[str]) -> Column:
    """Return the `width` and column indices (`places`, -1 if missing) of each record's header."""
    layouts = []
    for names in headers.values():
        index_by_name = {name.lower(): index for index, name in enumerate(names)}
        indices = [index_by_name.get(name.lower(), -1) for name in columns]
        layouts.append(
            struct(lit(len(names)).alias("width"), lit(indices).alias("places"))
        )
    if len(layouts) == 1:
        return layouts[0]
    return map_from_arrays(lit(list(headers)), array(*layouts))[col("file_header")]


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column index to duplicate, empty or reserved names to avoid ambiguity in Spark."""
    seen, names = {"", "src_row"}, []
    for index, name in enumerate(header):
        names.append(f"{name}_{index}" if name.lower() in seen else name)
        seen.add(name.lower())
    return names
