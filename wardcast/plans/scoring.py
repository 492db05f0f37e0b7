"""Batch scoring with stored models. A malformed model fails the job; an invalid feature vector yields nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    inline,
    inline_outer,
    lit,
    posexplode_outer,
    struct,
)

from wardcast.admissions import MISSING_VALUE
from wardcast.ml.base import Classifier
from wardcast.ml.model_store import (
    read_boosted_model,
    read_forest_model,
    read_linear_models,
)
from wardcast.operators.ranking import compute_ranking_metrics
from wardcast.operators.relational import filter_class, repartition_small_scan
from wardcast.plans.examples import EXAMPLE_SHAPE, read_labelled_examples
from wardcast.sources.scratch import materialise_in_small_tasks
from wardcast.sources.tables import read_table


def score_with_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and its score for every example and stored linear model, in a single scan."""
    models = read_linear_models(
        read_table(spark, data_dir, "linear_models"), **EXAMPLE_SHAPE
    )
    if not models:
        return spark.createDataFrame(
            [], "example_id bigint, model string, prediction double, top_score double"
        )
    model_outputs = [
        struct(
            lit(name).alias("model"), model.classify(col("features")).alias("scored")
        )
        for name, model in models.items()
    ]
    return (
        read_table(spark, data_dir, "case_vectors")
        .select("example_id", inline(array(*model_outputs)))
        .select(
            "example_id",
            "model",
            "scored.prediction",
            array_max("scored.output").alias("top_score"),
        )
    )


def score_with_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for every example with the stored boosted trees."""
    return _score_examples(spark, data_dir, _load_boosted_model(spark, data_dir))


def score_with_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for every example with the stored random forest."""
    return _score_examples(spark, data_dir, _load_forest_model(spark, data_dir))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored tree models by log loss, ROC AUC and average precision, per class and split."""
    models = {
        "boosted": _load_boosted_model(spark, data_dir),
        "forest": _load_forest_model(spark, data_dir),
    }
    model_outputs = [
        struct(
            lit(name).alias("model"),
            model.classify(col("features"))["output"].alias("probabilities"),
        )
        for name, model in models.items()
    ]
    class_probabilities = (
        repartition_small_scan(read_labelled_examples(spark, data_dir))
        .select(
            "split", col("label").alias("truth"), inline_outer(array(*model_outputs))
        )
        .select(
            "model",
            "split",
            "truth",
            posexplode_outer("probabilities").alias("label", "chance"),
        )
        .withColumn("label", col("label").cast("double"))
    )
    metrics = compute_ranking_metrics(
        class_probabilities,
        ["model", "split", "label"],
        col("chance"),
        col("label") == col("truth"),
    )
    n_probabilities = read_table(spark, data_dir, "case_vectors").count() * sum(
        model.classes for model in models.values()
    )
    return materialise_in_small_tasks(metrics, n_probabilities, "probability-metrics")


def _load_boosted_model(spark: SparkSession, data_dir: str) -> Classifier:
    trees = filter_class(read_table(spark, data_dir, "model_trees"), "model", "boosted")
    return read_boosted_model(trees, **EXAMPLE_SHAPE, missing=MISSING_VALUE)


def _load_forest_model(spark: SparkSession, data_dir: str) -> Classifier:
    trees = filter_class(read_table(spark, data_dir, "model_trees"), "model", "forest")
    return read_forest_model(trees, **EXAMPLE_SHAPE)


def _score_examples(spark: SparkSession, data_dir: str, model: Classifier) -> DataFrame:
    scored = model.transform(
        repartition_small_scan(read_table(spark, data_dir, "case_vectors"))
    )
    return scored.select("example_id", "probabilities", "prediction")
