"""Encode strings as numbers and conditions as binary flags."""

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    from_json,
    isnan,
    lit,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

_PLAIN_DECIMAL = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"


def collection_literal(value: object, data_type: str) -> Column:
    """Build an array or map literal from JSON, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup(column: Column, mapping: Mapping[str, str] | Mapping[str, float]) -> Column:
    """Look up the column's string value in ``mapping``, returning null if there is no exact match."""
    value_type = (
        "string"
        if all(isinstance(value, str) for value in mapping.values())
        else "double"
    )
    return try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"),
        column.cast("string"),
    )


def encode_ordinal(column: Column, levels: Mapping[str, float]) -> Column:
    """Map ordinal categories to their numeric levels. Unknown categories become null."""
    return lookup(
        column, {category: float(level) for category, level in levels.items()}
    )


def regex_replace(column: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) rules in sequence, replacing every match in the previous rule's output."""
    for pattern, replacement in rules:
        is_literal = re.fullmatch(r"[\w -]+", pattern) and re.fullmatch(
            r"[\w .-]*", replacement
        )
        column = (replace if is_literal else regexp_replace)(
            column, lit(pattern), lit(replacement)
        )
    return column


def cast_double(text: Column) -> Column:
    """Parse a plain decimal string, ignoring surrounding spaces. Other input becomes null, even in ANSI mode."""
    return when(text.rlike(_PLAIN_DECIMAL), text.cast("double"))


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(column), column)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def equality_flag(left: Column, right: Column) -> Column:
    """Return 1 where both values are non-null and equal, else 0."""
    return flag(left == right)


def threshold_flag(column: Column, threshold: float) -> Column:
    """Return 1 where the value exceeds the threshold, else 0."""
    return flag(column > threshold)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in mapping order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
