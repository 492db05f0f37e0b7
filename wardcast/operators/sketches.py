"""Approximate aggregations using mergeable sketches, whose size depends on the error bound, not the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from wardcast.operators.profiling import explode_vector

# Merging many sketches can lose precision, so scale up the requested accuracy by this factor.
_MERGE_ACCURACY_FACTOR = 4


def approx_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build a quantile aggregate that returns, per probability, an observed value within ``rank_error`` in rank."""
    return percentile_approx(
        column, list(probabilities), math.ceil(_MERGE_ACCURACY_FACTOR / rank_error)
    )


def compute_slot_quantiles(
    df: DataFrame,
    vector_col: str,
    missing: float,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute ``n_missing``, ``n_values`` and ``quantiles`` per slot. Quantiles are null if all values are missing."""
    return (
        explode_vector(df, vector_col, missing)
        .groupBy("slot")
        .agg(
            count_if(col("value").isNull()).alias("n_missing"),
            count("value").alias("n_values"),
            approx_quantiles("value", probabilities, rank_error).alias("quantiles"),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values that make up at least ``min_share`` of the non-null rows, with ``n_rows`` and ``n_total``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    A second scan counts them exactly and groups all other values together, so raw values are never shuffled.
    """
    non_null_df = df.select(column).filter(col(column).isNotNull())
    candidates = non_null_df.stat.freqItems([column], min_share / 2).first()[0]
    candidate_or_null = when(col(column).isin(candidates), col(column))
    return (
        non_null_df.groupBy(candidate_or_null.alias(column))
        .agg(count("*").alias("n_rows"))
        .withColumn("n_total", F.sum("n_rows").over(Window.partitionBy()))
        .filter(col(column).isNotNull() & (col("n_rows") / col("n_total") >= min_share))
    )
