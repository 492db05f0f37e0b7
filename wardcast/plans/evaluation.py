"""Evaluate logged predictions. Rows missing a label or prediction are excluded; duplicates are counted."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last, rank, when

from wardcast.admissions import STAY_CLASSES
from wardcast.operators.cleaning import drop_incomplete
from wardcast.operators.metrics import (
    compute_class_metrics,
    compute_confusion_matrix,
    is_correct,
    build_metrics_report,
    select_prediction_pairs,
    compute_rater_agreement,
    compute_summary_metrics,
)
from wardcast.operators.relational import filter_class, get_latest_per_key
from wardcast.plans.cleaning import read_clean_admissions, stay_label
from wardcast.sources.tables import read_table

MODEL_AND_SPLIT = ("model", "split")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix, per-class metrics and summary metrics for each model and split."""
    return build_metrics_report(
        read_table(spark, data_dir, "scored_cases"), MODEL_AND_SPLIT
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by true and predicted class for each model and split."""
    return compute_confusion_matrix(
        read_table(spark, data_dir, "scored_cases"), MODEL_AND_SPLIT
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, false-positive rate and F1 for each model and split."""
    return compute_class_metrics(
        read_table(spark, data_dir, "scored_cases"), MODEL_AND_SPLIT
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted class metrics, with one row per model and split."""
    return compute_summary_metrics(
        read_table(spark, data_dir, "scored_cases"), MODEL_AND_SPLIT
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by test accuracy and report the gap between train and test accuracy."""
    pairs_df = select_prediction_pairs(
        read_table(spark, data_dir, "scored_cases"), MODEL_AND_SPLIT
    )
    split_conditions = {name: col("split") == name for name in ("train", "test")}
    accuracy_df = (
        filter_class(pairs_df, "split", *split_conditions)
        .groupBy("model")
        .agg(
            *[
                count_if(in_split).alias(f"n_{name}")
                for name, in_split in split_conditions.items()
            ],
            *[
                avg(when(in_split, is_correct().cast("int"))).alias(f"{name}_accuracy")
                for name, in_split in split_conditions.items()
            ],
        )
    )
    rank_window = Window.orderBy(desc_nulls_last("test_accuracy"))
    return accuracy_df.withColumns(
        {
            "overfit_gap": col("train_accuracy") - col("test_accuracy"),
            "test_rank": when(col("n_test") > 0, rank().over(rank_window)),
        }
    )


def metrics_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy and weighted F1 for each model and hospital.

    A case recorded at multiple hospitals is assigned the lowest code. Unmatched cases are grouped under null.
    """
    case_hospitals_df = _get_min_per_case(
        read_table(spark, data_dir, "admissions"), "hospital_code"
    )
    prediction_counts_df = (
        _read_test_predictions(spark, data_dir)
        .groupBy("case_id", "model", "label", "prediction")
        .count()
    )
    group_cols = ("model", "hospital_code")
    summary_df = compute_summary_metrics(
        prediction_counts_df.join(case_hospitals_df, "case_id", "left"),
        group_cols,
        copies="count",
    )
    return summary_df.select(*group_cols, "n_rows", "accuracy", "weighted_f1")


def accuracy_by_visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test accuracy on one-time and returning patients.

    Predictions are pre-aggregated by case and then by patient before each join to avoid skewed join keys.
    """
    case_patients_df = _get_min_per_case(
        read_table(spark, data_dir, "admissions"), "patientid"
    )
    visit_counts_df = case_patients_df.groupBy("patientid").agg(
        count("*").alias("visits")
    )
    per_patient_df = (
        _read_test_predictions(spark, data_dir)
        .groupBy("case_id", "model")
        .agg(count("*").alias("n_rows"), count_if(is_correct()).alias("n_right"))
        .join(case_patients_df, "case_id", "left")
        .groupBy("patientid", "model")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_right").alias("n_right"))
    )
    return (
        per_patient_df.join(visit_counts_df, "patientid", "left")
        .groupBy("model", _bucket_visit_count(col("visits")).alias("visit_band"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("patientid").alias("n_patients"),
            (F.sum("n_right") / F.sum("n_rows")).alias("accuracy"),
        )
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on shared test cases, using each model's latest prediction."""
    order_cols = ["scored_at", "prediction", "label"]
    latest_df = get_latest_per_key(
        _read_test_predictions(spark, data_dir).drop("split"),
        ["model", "case_id"],
        order_cols,
    )
    return compute_rater_agreement(latest_df, "model", "case_id")


def natural_mix_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight test accuracy, which is measured on balanced classes, to the historical class distribution."""
    class_weights_df = (
        read_clean_admissions(spark, data_dir, ["stay"])
        .groupBy(stay_label().alias("label"))
        .agg(count("*").alias("weight"))
    )
    return (
        _read_test_predictions(spark, data_dir)
        .groupBy("model", "label")
        .agg(count("*").alias("support"), count_if(is_correct()).alias("n_right"))
        .join(class_weights_df, "label", "left")
        .groupBy("model")
        .agg(
            (F.sum("n_right") / F.sum("support")).alias("test_accuracy"),
            (
                F.sum(col("n_right") / col("support") * col("weight")) / F.sum("weight")
            ).alias("natural_accuracy"),
        )
    )


def stay_error_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's error as a class distance, and count under- and overpredictions.

    The classes are ordinal, so small errors cost a ward less than large ones, which accuracy doesn't capture.
    Rows whose prediction or label is not a valid stay class count only toward ``n_rows`` and ``n_no_class``.
    """
    label = col("label")
    prediction = col("prediction")
    classes = list(range(len(STAY_CLASSES)))
    error = when(label.isin(classes) & prediction.isin(classes), prediction - label)
    return (
        select_prediction_pairs(
            read_table(spark, data_dir, "scored_cases"), MODEL_AND_SPLIT
        )
        .groupBy(*MODEL_AND_SPLIT)
        .agg(
            count("*").alias("n_rows"),
            count_if(error.isNull()).alias("n_no_class"),
            count_if(error < 0).alias("n_too_short"),
            count_if(error > 0).alias("n_too_long"),
            avg((F.abs(error) <= 1).cast("int")).alias("within_one_class"),
            avg(F.abs(error)).alias("mean_distance"),
        )
    )


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    test_df = filter_class(read_table(spark, data_dir, "scored_cases"), "split", "test")
    return drop_incomplete(test_df, ["label", "prediction"])


def _get_min_per_case(admissions_df: DataFrame, column: str) -> DataFrame:
    return (
        drop_incomplete(admissions_df, ["case_id", column])
        .groupBy("case_id")
        .agg(F.min(column).alias(column))
    )


def _bucket_visit_count(visit_count: Column) -> Column:
    return (
        when(visit_count >= 20, "20+")
        .when(visit_count >= 5, "5-19")
        .when(visit_count >= 2, "2-4")
        .when(visit_count == 1, "1")
        .otherwise("unknown")
    )
