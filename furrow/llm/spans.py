"""Helpers for arrays of text spans: `kind`, `start` and exclusive `end`, in code point offsets."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


def sort_spans(spans: Column, kinds: Sequence[str], kind_first: bool) -> Column:
    """Sort spans by start offset, then by position in `kinds`. `kind_first` swaps the sort keys."""

    def with_sort_keys(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)).cast("array<string>"), span["kind"])
        sort_keys = (
            (kind_rank, span["start"]) if kind_first else (span["start"], kind_rank)
        )
        return struct(*sort_keys, span.alias("span"))

    return sort_array(transform(spans, with_sort_keys))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans in `text` with `mask`, merging those that overlap or are adjacent.

    Texts without spans are not sent to the Python worker.
    """

    def mask_text(original: str | None, text_spans: list[dict] | None) -> str | None:
        if original is None:
            return None
        parts, cursor = [], None
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if cursor is None or start > cursor:
                parts += [original[cursor:start], mask]
            cursor = max(cursor or 0, end)
        return "".join(parts) + original[cursor:]

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return coalesce(mask_batch(when(size(spans) > 0, text), spans), text)
