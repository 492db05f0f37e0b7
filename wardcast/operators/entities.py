"""Aggregates per entity, such as a patient: row counts, sums and exact distinct counts.

Everything here uses partial aggregation or a skew-aware join. An entity's rows or values are never
collected in one task, so a hot key costs no more than the same number of other rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from wardcast.functions.recoding import nan_to_null
from wardcast.functions.rows import alias_columns, sum_columns
from wardcast.operators.joins import skew_aware_left_join


@dataclass(frozen=True)
class AggregationSpec:
    """The aggregates to compute, by output column name. Sums ignore null and NaN; distinct counts ignore null."""

    count: str
    sums: Mapping[str, Column]
    distinct_counts: Mapping[str, Column]


def aggregate_by_entity(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> DataFrame:
    """Return one row per key with all the aggregates in ``spec``.

    Rows are aggregated by key and distinct value first, and then by key. Spark plans multiple distinct
    counts similarly, but its plan differs at each use, so the result would be recomputed every time.
    """
    distinct_inputs = [
        value.cast("string") for value in spec.distinct_counts.values()
    ] or [lit("")]
    sum_inputs = {
        spec.count: lit(1),
        **{name: nan_to_null(value) for name, value in spec.sums.items()},
    }
    kind, value = col("kind"), col("value")
    # Each row is exploded once per distinct-count column, so only its first copy is counted and summed.
    partial_sums = {name: F.sum(when(kind == 0, col(name))) for name in sum_inputs}
    distinct_counts = {
        name: F.count(when(kind == i, value))
        for i, name in enumerate(spec.distinct_counts)
    }
    return (
        df.select(
            *keys,
            *alias_columns(sum_inputs),
            posexplode(array(*distinct_inputs)).alias("kind", "value")
        )
        .groupBy(*keys, kind, value)
        .agg(*alias_columns(partial_sums))
        .groupBy(*keys)
        .agg(*sum_columns(sum_inputs), *alias_columns(distinct_counts))
    )


def with_entity_aggregates(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> DataFrame:
    """Join the per-key aggregates back onto each row. Rows with a null key get null aggregates."""
    return skew_aware_left_join(
        df, aggregate_by_entity(df, keys, spec), keys, row_count=spec.count
    )
