"""Strict parsing of JSON string columns, and flattening of nested records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_text"


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse top-level fields into a struct of strings; null unless `text` is one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with an end marker as the second element, and accepted only if that marker directly
    follows the object. The marker is a hash of the text, so the input cannot spoof it.
    """
    marker = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(f',{{"{_END_MARKER}":"'), marker, lit('"}]'))
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, _END_MARKER)]
    )
    parsed = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def extract_single_object(items: Column) -> Column:
        is_single_value = (array_size(items) == 2) & (
            get(items, 1)[_END_MARKER] == marker
        )
        record = get(items, 0)
        fields = [
            _fix_numeric_overflow(record[name], text).alias(name)
            for name in field_names
        ]
        return when(is_single_value & record.isNotNull(), struct(*fields))

    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return get(transform(array(parsed), extract_single_object), 0)


def flatten_nested_value(value: Column, data_type: DataType, *path: Column) -> Column:
    """Flatten a nested value into an array of (`path`, `value`) string structs, one per leaf.

    Paths are dot-separated field names and 0-based array indices.
    """
    if isinstance(data_type, StructType):
        fields = [(field.name, field.dataType) for field in data_type]
        return concat(
            *(
                flatten_nested_value(value[name], field_type, *path, lit(name))
                for name, field_type in fields
            )
        )
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        return flatten(
            transform(
                value,
                lambda item, i: flatten_nested_value(
                    item, item_type, *path, i.cast("string")
                ),
            )
        )
    leaf = struct(
        concat_ws(".", *path).alias("path"), value.cast("string").alias("value")
    )
    return array(leaf)


def _fix_numeric_overflow(value: Column, text: Column) -> Column:
    """Strip the quotes Spark adds when it renders a double overflow as `"Infinity"`."""
    overflowed = value.isin('"Infinity"', '"-Infinity"') & ~text.contains('Infinity\\"')
    return when(overflowed, btrim(value, lit('"'))).otherwise(value)
