"""Multiclass classification metrics as DataFrames, for any number of groups at once.

The input has ``label`` and ``prediction`` columns; ``by`` names grouping columns such as model and split.
Rows are counted once by (group, label, prediction), and all metrics are derived from that small aggregate.
A group's classes are its true labels. Any other prediction counts as incorrect but has no confusion matrix cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wardcast.operators.cleaning import drop_incomplete
from wardcast.operators.relational import union_all

CLASS_METRICS = ("precision", "recall", "fpr", "f1")
SUMMARY_METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "weighted_fpr",
)


def is_correct() -> Column:
    """Return a predicate that is true where the prediction equals the label."""
    return col("prediction") == col("label")


def select_prediction_pairs(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select ``by``, label and prediction, dropping rows whose label or prediction is null or NaN."""
    pairs_df = scored_df.select(
        *by, col("label").cast("double"), col("prediction").cast("double")
    )
    return drop_incomplete(pairs_df, ["label", "prediction"])


def get_class_labels(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct true labels in ascending order."""
    return (
        select_prediction_pairs(scored_df, by)
        .select(*by, "label")
        .distinct()
        .orderBy(*by, "label")
    )


def accuracy(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``n_rows`` and the fraction of them predicted correctly."""
    return (
        select_prediction_pairs(scored_df, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"), avg(is_correct().cast("int")).alias("accuracy")
        )
    )


def compute_confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for every pair of true and predicted class in each group, including zero counts."""
    return _build_confusion_matrix(_cells(scored_df, by), by)


def compute_class_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, false-positive rate and F1, with the underlying counts.

    A class that is never predicted has precision 0. With a single class, the false-positive rate is NaN.
    """
    return _aggregate_class_metrics(_cells(scored_df, by), by)


def compute_summary_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), copies: str | None = None
) -> DataFrame:
    """Compute each group's accuracy and the support-weighted averages of its class metrics.

    For pre-aggregated input, ``copies`` names the column with the number of rows that each record represents.
    """
    return _aggregate_summary_metrics(
        _aggregate_class_metrics(_cells(scored_df, by, copies), by), by
    )


def build_metrics_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all metrics in long format. ``label`` and ``prediction`` are null where they don't apply."""
    cells = _cells(scored_df, by)
    class_metrics_df = _aggregate_class_metrics(cells, by)
    confusion_df = _build_confusion_matrix(cells, by).select(
        *by,
        lit("confusion").alias("metric"),
        "label",
        "prediction",
        col("n_rows").cast("double").alias("value"),
    )
    return union_all(
        confusion_df,
        class_metrics_df.unpivot(
            [*by, "label"], list(CLASS_METRICS), "metric", "value"
        ),
        _aggregate_summary_metrics(class_metrics_df, by).unpivot(
            list(by), list(SUMMARY_METRICS), "metric", "value"
        ),
        fill_missing=True,
    )


def compute_rater_agreement(
    predictions_df: DataFrame, rater_col: str, subject_col: str
) -> DataFrame:
    """Compute pairwise rater agreement on the subjects that both have rated, assuming one rating per rater and subject.

    Subjects with the same pattern of predictions across raters are aggregated first. Only these
    patterns, whose number does not grow with the number of subjects, are exploded into rater pairs.
    """
    rating = struct(
        col(rater_col).alias("rater"), "prediction", is_correct().alias("right")
    )
    patterns_df = (
        predictions_df.groupBy(subject_col)
        .agg(sort_array(collect_list(rating)).alias("pattern"))
        .groupBy("pattern")
        .agg(count("*").alias("n"))
    )
    subsequent_ratings = F.slice("pattern", col("position") + 2, size("pattern"))
    pairs_df = patterns_df.select(
        "*", posexplode("pattern").alias("position", "a")
    ).select("n", "a", explode(subsequent_ratings).alias("b"))

    def count_subjects_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    a, b = col("a"), col("b")
    return pairs_df.groupBy(
        a["rater"].alias(f"{rater_col}_a"), b["rater"].alias(f"{rater_col}_b")
    ).agg(
        F.sum("n").alias("n_cases"),
        count_subjects_if(a["prediction"] == b["prediction"]).alias("n_agree"),
        count_subjects_if(a["right"] & b["right"]).alias("n_both_right"),
        count_subjects_if(a["right"] & ~b["right"]).alias("n_only_a"),
        count_subjects_if(~a["right"] & b["right"]).alias("n_only_b"),
    )


def _cells(
    scored_df: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Return the non-empty confusion matrix cells, partitioned by group so that later steps need no shuffle."""
    pairs_df = select_prediction_pairs(scored_df, [*by, copies] if copies else by)
    cells = pairs_df.groupBy(*by, "label", "prediction").agg(
        F.sum(copies or lit(1)).alias("n_rows")
    )
    return cells.repartition(*by) if by else cells


def _build_confusion_matrix(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    counts_by_prediction = map_from_entries(
        collect_list(struct("prediction", "n_rows"))
    )
    return (
        cells.groupBy(*by, "label")
        .agg(counts_by_prediction.alias("counts"))
        .withColumn("classes", collect_list("label").over(Window.partitionBy(*by)))
        .withColumn("prediction", explode("classes"))
        .withColumn("n_rows", coalesce(try_element_at("counts", "prediction"), lit(0)))
        .drop("counts", "classes")
    )


def _aggregate_class_metrics(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    # Each cell contributes to both its true class and its predicted class.
    counts_df = (
        cells.withColumn(
            "subject", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy(*by, "subject")
        .agg(
            count_rows_if(col("label") == col("subject")).alias("support"),
            count_rows_if(col("prediction") == col("subject")).alias("n_predicted"),
            count_rows_if(is_correct()).alias("n_right"),
        )
        .filter(col("support") > 0)
        .withColumnRenamed("subject", "label")
    )
    support = col("support")
    n_predicted = col("n_predicted")
    true_positives = col("n_right")
    negatives = F.sum(support).over(Window.partitionBy(*by)) - support
    return counts_df.withColumns(
        {
            "precision": coalesce(try_divide(true_positives, n_predicted), lit(0.0)),
            "recall": true_positives / support,
            "fpr": coalesce(
                try_divide(n_predicted - true_positives, negatives), lit(float("nan"))
            ),
            "f1": 2 * true_positives / (support + n_predicted),
        }
    )


def _aggregate_summary_metrics(
    class_metrics_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    n_rows = F.sum("support")
    overall_accuracy = F.sum("n_right") / n_rows

    def weighted_average(metric: str) -> Column:
        return (F.sum(col(metric) * col("support")) / n_rows).alias(
            f"weighted_{metric}"
        )

    return class_metrics_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        overall_accuracy.alias("accuracy"),
        weighted_average("precision"),
        overall_accuracy.alias("weighted_recall"),
        weighted_average("f1"),
        weighted_average("fpr"),
    )
