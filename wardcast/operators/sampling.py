"""Sampling, class balancing, splitting and fold assignment, each as a shuffle-free filter or projection.

The result for a row is determined by the seed and its ``key`` columns, which default to all columns.
It does not depend on partitioning, task retries or other rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when

from wardcast.functions.draws import hash_uniform
from wardcast.functions.recoding import lookup


def is_sampled(
    draw: Column, class_column: Column, fractions: Mapping[str, float]
) -> Column:
    """Return true where the draw is below the class's sampling fraction, and false for unlisted classes."""
    _validate_fractions(*fractions.values())
    return draw < coalesce(lookup(class_column, fractions), lit(0.0))


def split_from_draw(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw to a split name. Weights need not sum to 1."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("split weights must not be negative, and one must be positive")
    *leading_splits, last_split = weights
    bounds = accumulate(weights[name] / total for name in leading_splits)
    return coalesce(
        *[when(draw < bound, name) for name, bound in zip(leading_splits, bounds)],
        lit(last_split)
    )


def fold_from_draw(draw: Column, num_folds: int) -> Column:
    """Map a uniform draw to a zero-based fold index."""
    return floor(draw * num_folds).cast("int")


def sample_rows(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Sample rows without replacement, keeping each with probability ``fraction``."""
    _validate_fractions(fraction)
    return df.filter(_uniform_draw(df, key, "sample", seed) < fraction)


def balance_classes(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    seed: int,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Return a stratified sample using per-class fractions. Unlisted classes are dropped."""
    return df.filter(is_in_balanced_sample(df, column, fractions, seed, key))


def is_in_balanced_sample(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    seed: int,
    key: Sequence[str] | None = None,
) -> Column:
    """Return true for the rows that ``balance_classes`` keeps."""
    return is_sampled(_uniform_draw(df, key, "sample", seed), col(column), fractions)


def split_rows(
    df: DataFrame,
    weights: Mapping[str, float],
    seed: int,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``split`` column that assigns each row to exactly one of the named splits."""
    return df.withColumn(
        "split", split_from_draw(_uniform_draw(df, key, "split", seed), weights)
    )


def assign_folds(
    df: DataFrame, num_folds: int, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``fold`` column with a uniformly distributed fold index."""
    return df.withColumn(
        "fold", fold_from_draw(_uniform_draw(df, key, "fold", seed), num_folds)
    )


def _uniform_draw(
    df: DataFrame, key: Sequence[str] | None, salt: str, seed: int
) -> Column:
    return hash_uniform(sorted(key or df.columns), salt, seed)


def _validate_fractions(*fractions: float) -> None:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("a keep fraction must lie between 0 and 1")
