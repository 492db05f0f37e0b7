"""Pearson correlations between all features, with pairwise deletion of missing values."""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wardcast.ml.blocks import feature_matrix
from wardcast.session import distribute_package

_EPSILON = 1e-9


class _Moments(NamedTuple):
    """Pairwise counts, means and centred sums. Entry (i, j) describes feature i over rows where i and j are present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, is_present: np.ndarray) -> Self:
        """Compute moments with one matrix product, then recompute them pairwise for features with missing values."""
        n, mean, deviations = _centre(values, is_present)
        slot_stats = (
            np.repeat(stat[:, None], len(n), axis=1)
            for stat in (n, mean, np.square(deviations).sum(axis=0))
        )
        moments = cls(*slot_stats, deviations.T @ deviations)
        for slot in np.flatnonzero(n < len(values)):
            pair_mask = is_present & is_present[:, slot, None]
            moments.n[slot], moments.mean[slot], slot_devs = _centre(
                np.broadcast_to(values[:, slot, None], pair_mask.shape), pair_mask
            )
            moments.n[:, slot], moments.mean[:, slot], other_devs = _centre(
                values, pair_mask
            )
            moments.squares[slot] = np.square(slot_devs).sum(axis=0)
            moments.squares[:, slot] = np.square(other_devs).sum(axis=0)
            moments.products[slot] = moments.products[:, slot] = (
                slot_devs * other_devs
            ).sum(axis=0)
        return moments

    def merged(self, other: Self) -> Self:
        delta = other.mean - self.mean
        weight = other.n / np.maximum(self.n + other.n, 1)
        return type(self)(
            self.n + other.n,
            self.mean + weight * delta,
            self.squares + other.squares + self.n * weight * delta * delta,
            self.products + other.products + self.n * weight * delta * delta.T,
        )


def pairwise_correlations(
    df: DataFrame, vector_col: str, width: int, missing: float
) -> DataFrame:
    """Compute ``n_rows`` and ``correlation`` for every pair ``slot_a < slot_b`` in one pass. Vectors must be finite.

    The correlation is null if either feature is constant over the pair's rows. Values within 1e-9 of 0 are set to 0.
    """
    distribute_package(df.sparkSession)
    moments_schema = "mean_a double, mean_b double, squares_a double, squares_b double, products double"
    moments_df = df.select(vector_col).mapInArrow(
        partial(_compute_moments, width=width, missing=missing),
        f"slot_a int, slot_b int, n long, {moments_schema}",
    )
    slot_b_df = df.sparkSession.range(1, width, numPartitions=1).select(
        col("id").cast("int").alias("slot_b")
    )
    all_pairs_df = slot_b_df.select(
        "*", explode(sequence(lit(0), col("slot_b") - 1)).alias("slot_a")
    )

    n = col("n")
    pair_window = Window.partitionBy("slot_a", "slot_b")
    # Subtract the smallest partition mean so that the means of a constant feature are exactly zero.
    shifted_means = {
        f"mean_{side}": col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    mean_deltas = {
        side: col(f"mean_{side}")
        - F.sum(n * col(f"mean_{side}")).over(pair_window) / F.sum(n).over(pair_window)
        for side in "ab"
    }
    norm_a, norm_b = (
        sqrt(F.sum(col(f"squares_{side}") + n * col(side) ** 2)) for side in "ab"
    )
    raw_corr = try_divide(
        F.sum(col("products") + n * col("a") * col("b")), norm_a * norm_b
    )
    correlation = (
        when(F.abs(raw_corr) <= _EPSILON, 0.0)
        .when(F.abs(raw_corr) > 1, signum(raw_corr))
        .otherwise(raw_corr)
    )
    return (
        moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .withColumns(shifted_means)
        .withColumns(mean_deltas)
        .groupBy("slot_a", "slot_b")
        .agg(zeroifnull(F.sum(n)).alias("n_rows"), correlation.alias("correlation"))
    )


def _centre(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's count, mean and deviations where ``mask`` is true. Constant columns have exactly 0 deviation."""
    n = mask.sum(axis=0)
    first_values = values[mask.argmax(axis=0), np.arange(len(n))] * (n > 0)
    shifted = (values - first_values) * mask
    shifted_mean = shifted.sum(axis=0) / np.maximum(n, 1)
    return n, first_values + shifted_mean, (shifted - shifted_mean) * mask


def _compute_moments(
    batches: Iterator[pa.RecordBatch], width: int, missing: float
) -> Iterator[pa.RecordBatch]:
    matrices = (feature_matrix(batch[0], width) for batch in batches if len(batch))
    zero_moments = _Moments(
        np.zeros((width, width), np.int64), *np.zeros((3, width, width))
    )
    n, mean, squares, products = reduce(
        _Moments.merged,
        (_Moments.of(values, values != missing) for values in matrices),
        zero_moments,
    )
    a, b = np.array(np.nonzero(np.triu(n, 1)), np.int32)
    yield pa.record_batch(
        [
            a,
            b,
            n[a, b],
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ],
        [
            "slot_a",
            "slot_b",
            "n",
            "mean_a",
            "mean_b",
            "squares_a",
            "squares_b",
            "products",
        ],
    )
