"""Incrementally update per-entity aggregates on inserts and deletes, without rescanning the entity's other rows.

Alongside its aggregates, each entity stores ``tallies``: the row count for each value of each counted
column. Those columns are low-cardinality codes, so the state stays small even for a heavily skewed key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardcast.functions.recoding import nan_to_null
from wardcast.functions.rows import alias_columns, sum_columns
from wardcast.operators.entities import AggregationSpec

# Sum in-range amounts as decimals so that retracting one leaves no rounding error. Very small, very large
# and infinite amounts don't fit the decimal type, so they are counted by value instead.
_AMOUNT_TYPE = "decimal(38, 15)"
_DECIMAL_SAFE_RANGE = (1e-4, 1e11)


def apply_changes(
    changes_df: DataFrame, state_df: DataFrame | None, key: str, spec: AggregationSpec
) -> DataFrame:
    """Return each entity's aggregates and ``tallies`` after applying ``changes_df`` (``sign`` is 1 or -1).

    ``state_df`` holds the previous results for those entities. An entity with no remaining rows has a count of 0.
    """
    kinds = {
        name: kind
        for kind, name in enumerate([spec.count, *spec.sums, *spec.distinct_counts])
    }
    entries = [
        _build_tally_entry(kinds[spec.count], lit("")),
        *[
            _build_amount_entry(kinds[name], nan_to_null(amount))
            for name, amount in spec.sums.items()
        ],
        *[
            _build_tally_entry(kinds[name], value)
            for name, value in spec.distinct_counts.items()
        ],
    ]
    entries_df = changes_df.select(key, inline(array(*entries))).filter(
        col("value").isNotNull()
    )
    if state_df is not None:
        entries_df = entries_df.union(state_df.select(key, inline("tallies")))

    def when_active(name: str, expr: Column) -> Column:
        return when((col("kind") == kinds[name]) & (col("n") > 0), expr)

    amount = when(col("value") == "", col("amount").cast("double")).otherwise(
        col("value").cast("double") * col("n")
    )
    agg_exprs = {
        spec.count: zeroifnull(F.sum(when_active(spec.count, col("n")))),
        **{name: F.sum(when_active(name, amount)) for name in spec.sums},
        **{name: count(when_active(name, col("n"))) for name in spec.distinct_counts},
        "tallies": collect_list(
            when(col("n") > 0, struct("kind", "value", "n", "amount"))
        ),
    }
    return (
        entries_df.groupBy(key, "kind", "value")
        .agg(*sum_columns(["n", "amount"]))
        .groupBy(key)
        .agg(*alias_columns(agg_exprs))
    )


def _build_tally_entry(
    kind: int, value: Column, amount: Column | None = None
) -> Column:
    sign = col("sign").cast("long")
    fields = {
        "kind": lit(kind),
        "value": value.cast("string"),
        "n": sign,
        "amount": (sign * amount).cast(_AMOUNT_TYPE),
    }
    return struct(*alias_columns(fields))


def _build_amount_entry(kind: int, amount: Column) -> Column:
    fits_decimal = (amount == 0) | F.abs(amount).between(*_DECIMAL_SAFE_RANGE)
    return _build_tally_entry(
        kind,
        when(fits_decimal, "").otherwise(amount.cast("string")),
        when(fits_decimal, amount),
    )
