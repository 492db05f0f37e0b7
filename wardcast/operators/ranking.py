"""Exact areas under the ROC and precision-recall curves, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    zeroifnull,
)

# Probabilities are ranked within narrow log-odds buckets, then offset by the cumulative totals of higher buckets.
_BUCKETS_PER_LOG_ODDS = 1024

_MIN_PROBABILITY = 1e-15


def compute_ranking_metrics(
    df: DataFrame, by: Sequence[str], probability: Column, is_positive: Column
) -> DataFrame:
    """Compute class counts, ``log_loss``, ``roc_area`` and ``average_precision`` for each group with positives.

    Log loss is averaged over the positives only. Ties count as half in the ROC AUC, which is null
    if there are no negatives. Results are not approximated by rounding or binning.
    """
    p = col("p")
    positives = col("positives")
    negatives = col("negatives")
    log_odds = coalesce(log(p), lit(-1e3)) - coalesce(log1p(-p), lit(-1e3))
    counts_df = (
        df.groupBy(*by, probability.alias("p"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
        .withColumn("band", zeroifnull(floor(log_odds * _BUCKETS_PER_LOG_ODDS)))
        .withColumn("place", struct(*by, "band"))
    )
    higher_buckets_window = (
        Window.partitionBy(*by)
        .orderBy(desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        counts_df.groupBy(*by, "band", "place")
        .agg(F.sum(positives).alias("positives"), F.sum(negatives).alias("negatives"))
        .select(
            "place",
            *[
                zeroifnull(F.sum(count_col).over(higher_buckets_window)).alias(
                    f"{count_col}_above"
                )
                for count_col in ("positives", "negatives")
            ],
        )
    )
    bucket_window = Window.partitionBy("place").orderBy(desc("p"))
    tp, fp = col("hits"), col("misses")
    cumulative_df = counts_df.join(offsets_df, "place").withColumns(
        {
            "hits": col("positives_above") + F.sum(positives).over(bucket_window),
            "misses": col("negatives_above") + F.sum(negatives).over(bucket_window),
        }
    )

    def mean_over_positives(value: Column) -> Column:
        return try_divide(F.sum(positives * value), F.sum(positives))

    return (
        cumulative_df.groupBy(*by)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            mean_over_positives(-log(greatest(p, lit(_MIN_PROBABILITY)))).alias(
                "log_loss"
            ),
            (
                1
                - try_divide(mean_over_positives(fp - negatives / 2), F.sum(negatives))
            ).alias("roc_area"),
            mean_over_positives(tp / (tp + fp)).alias("average_precision"),
        )
        .filter(col("n_positive") > 0)
    )
