"""Multi-column expressions.

Whole-row expressions are built as SQL strings, which take one JVM call instead of hundreds.
"""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def is_present(*fields: StructField) -> Column:
    """Return true where none of the columns is null or NaN."""
    return expr(" AND ".join(map(_is_present_sql, fields)))


def is_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null."""
    return coalesce(
        all_of(F.abs(col(name).cast("double")) < math.inf for name in columns),
        lit(False),
    )


def count_missing(*fields: StructField) -> Column:
    """Count the columns that are null or NaN in each row."""
    return expr(" + ".join(f"int(NOT {_is_present_sql(field)})" for field in fields))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit hashes of the columns' values and null positions.

    Across a trillion distinct rows, the probability that any two collide on both hashes is about 1 in 10^15.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in columns
    )
    return [
        expr(f"xxhash64({salt}, {hash_inputs}) AS _fingerprint_{salt}")
        for salt in (1, 2)
    ]


def _is_present_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"(isnotnull({name}) AND NOT isnan({name}))"
    return f"isnotnull({name})"
