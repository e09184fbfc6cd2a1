"""Parsers for raw string cells. Malformed values become null instead of failing the job.

Spark's casts are more permissive than the feed's formats (`12F` casts to 12, `2023` to a date), so
each cast is guarded by a regex.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    try_to_date,
    when,
)

from furrow.rules import MISSING_TOKENS, DEFAULT_CLEANING_RULES, CleaningRules

_SPACE = r"\p{IsWhite_Space}"

_NUMBER = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf|infinity))\s*+\z"
_INTEGER = r"\A[+-]?\d{1,9}\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Years 1677 to 2262, the range of the nanosecond timestamps that downstream tools use.
_YEAR = r"2[01]\d\d|167[7-9]|16[89]\d|1[7-9]\d\d|22[0-5]\d|226[0-2]"
_DAY_FIRST_TIME = (
    rf"\A{_SPACE}*+(\d\d?)/(\d\d?)/({_YEAR}){_SPACE}++(\d\d?):(\d\d?){_SPACE}*+\z"
)
_STRICT_DAY_FIRST_TIME = rf"\A\d\d/\d\d/(?:{_YEAR}) \d\d:\d\d\z"


def is_missing(cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Return whether the cell is null or a missing-value token."""
    return cell.isNull() | _is_missing_token(cell, rules)


def as_text(cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~_is_missing_token(cell, rules), cell)


def as_sensor_type(
    cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> Column:
    """Map sensor type aliases to canonical names. An alias must match the whole cell exactly."""
    sensor_type = as_text(cell, rules)
    for alias, canonical_name in rules.sensor_aliases.items():
        sensor_type = when(cell == alias, canonical_name).otherwise(sensor_type)
    return sensor_type


def as_number(cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Parse a decimal (with optional sign and exponent) or an infinity as a double."""
    return when(cell.rlike(_NUMBER), _null_if_sentinel(cell, rules)).try_cast("double")


def as_whole_number(
    cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> Column:
    """Parse an optionally signed integer of up to nine digits as a long."""
    return when(cell.rlike(_INTEGER), _null_if_sentinel(cell, rules)).try_cast("bigint")


def as_date(cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Parse a valid calendar date using `rules.date_format`, or strict yyyy-MM-dd if unset."""
    if rules.date_format is not None:
        return try_to_date(_null_if_sentinel(cell, rules), rules.date_format)
    return when(cell.rlike(_ISO_DATE), _null_if_sentinel(cell, rules)).try_cast("date")


def repair_time_text(
    cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> Column:
    """Correct known typos in a timestamp string, such as the year 20023."""
    for typo, correction in rules.time_repairs.items():
        cell = replace(cell, lit(typo), lit(correction))
    return cell


def has_surrounding_whitespace(cell: Column) -> Column:
    """Check for leading or trailing Unicode whitespace, including non-breaking spaces."""
    return cell.rlike(rf"\A{_SPACE}|{_SPACE}\z")


def normalise_text(cell: Column) -> Column:
    """Lowercase and trim the text so that spelling variants can be matched."""
    return lower(regexp_replace(cell, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", ""))


def as_time(cell: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Parse `day/month/year hour:minute` as `timestamp_ntz`, after fixing typos and trimming.

    The string is rearranged into ISO order and cast. Parsing with a format would convert through
    the session time zone and shift timestamps that fall in a daylight saving gap.
    """
    cell = _null_if_sentinel(cell, rules)
    dash = lit("-")
    # Fast path: nearly all values are well formed, and substr is twice as fast as capture groups.
    year = cell.substr(7, 4)
    month = cell.substr(4, 2)
    day = cell.substr(1, 2)
    substr_iso = concat(year, dash, month, dash, day, cell.substr(11, 6))
    repaired = repair_time_text(cell, rules)
    regex_iso = regexp_replace(repaired, _DAY_FIRST_TIME, "$3-$2-$1 $4:$5")
    iso_text = when(
        cell.rlike(_STRICT_DAY_FIRST_TIME) & (repaired == cell), substr_iso
    ).when(repaired.rlike(_DAY_FIRST_TIME), regex_iso)
    return iso_text.try_cast("timestamp_ntz")


def _null_if_sentinel(cell: Column, rules: CleaningRules) -> Column:
    """Null out custom missing-value tokens, such as -999. Default tokens already fail to parse."""
    sentinels = sorted(set(rules.missing_tokens) - set(MISSING_TOKENS))
    return when(~cell.isin(sentinels), cell) if sentinels else cell


def _is_missing_token(cell: Column, rules: CleaningRules) -> Column:
    return cell.isin(
        _get_cached_literals(SparkContext.getOrCreate(), tuple(rules.missing_tokens))
    )


@lru_cache(maxsize=8)
def _get_cached_literals(
    _context: SparkContext, texts: tuple[str, ...]
) -> list[Column]:
    """Return literal columns, cached per SparkContext because each costs several JVM calls."""
    return [lit(text) for text in texts]
