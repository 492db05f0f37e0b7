"""Fit and inspect individual models on the pre-encoded examples. Models are fitted on the train split only."""

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, first, lit

from wardcast.admissions import MISSING_VALUE, STAY_CLASSES
from wardcast.ml.base import Learner
from wardcast.ml.boosting import BoostedTrees
from wardcast.ml.first_trees import FirstTrees
from wardcast.ml.forest import RandomForest
from wardcast.ml.logistic import OneVsRestLogistic, fit_logistic_regression
from wardcast.plans.examples import EXAMPLE_SHAPE, read_examples, train_rows

_WEIGHT_SCHEMA = pa.schema(
    {"label": "float64", "slot": "int32", "weight": "float64", "objective": "float64"}
)


def logistic_binary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary logistic regression for the longest stay class versus the rest, and score every example."""
    is_longest = col("label") == len(STAY_CLASSES) - 1
    examples = read_examples(spark, data_dir).withColumns(
        {
            "features": array_to_vector("features"),
            "is_longest": is_longest.cast("double"),
        }
    )
    scored = fit_logistic_regression(
        train_rows(examples), labelCol="is_longest"
    ).transform(examples)
    probability = vector_to_array("probability")[1]
    return scored.select(
        "example_id", "split", "label", probability.alias("probability")
    ).withColumn("prediction", (col("probability") > 0.5).cast("double"))


def one_vs_rest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest logistic regression and return each example's log-odds for the six stay classes."""
    return _fit_and_score(
        read_examples(spark, data_dir), OneVsRestLogistic(**EXAMPLE_SHAPE)
    )


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees (depth 7, learning rate 0.02) and return each example's class probabilities."""
    learner = BoostedTrees(
        **EXAMPLE_SHAPE,
        rounds=100,
        learning_rate=0.02,
        max_depth=7,
        missing=MISSING_VALUE
    )
    return _fit_and_score(read_examples(spark, data_dir), learner)


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (20 trees, depth 5) and return each example's class probabilities."""
    return _fit_and_score(read_examples(spark, data_dir), RandomForest(**EXAMPLE_SHAPE))


def forest_slot_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return the split count and impurity-based importance of each feature slot."""
    forest = RandomForest(**EXAMPLE_SHAPE).fit(
        train_rows(read_examples(spark, data_dir))
    )
    return spark.createDataFrame(forest.slot_importance())


def logistic_converged_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-vs-rest elastic net to convergence and return per-class weights on the original feature scale.

    Slot -1 is the intercept. Classes with no positive or no negative training examples are omitted.
    """
    train_df = train_rows(read_examples(spark, data_dir))
    model = OneVsRestLogistic(
        **EXAMPLE_SHAPE, penalty=0.01, elastic_net=0.5, max_iter=1000, tolerance=1e-7
    ).fit(train_df)
    rows = [
        {"label": float(label), "slot": slot, "weight": weight, "objective": objective}
        for label, objective in model.objectives.items()
        for slot, weight in enumerate(
            [model.intercepts[label], *model.weights[label]], start=-1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _WEIGHT_SCHEMA))


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, rounds: int = 100
) -> DataFrame:
    """Return the train and test loss per boosting round for trees of depth 4, to help tune the number of rounds."""
    examples = read_examples(spark, data_dir)
    learner = BoostedTrees(
        **EXAMPLE_SHAPE,
        rounds=rounds,
        learning_rate=0.1,
        max_depth=4,
        missing=MISSING_VALUE
    )
    losses = learner.fit(train_rows(examples)).loss_by_round(examples, "split")
    curves = (
        losses.groupBy("round_no")
        .pivot("split", ["train", "test"])
        .agg(first("n_rows").alias("rows"), first("loss").alias("loss"))
    )
    return (
        spark.range(rounds + 1)
        .select(col("id").cast("int").alias("round_no"))
        .join(curves, "round_no", "left")
        .select(
            "round_no",
            coalesce("train_rows", lit(0)).alias("n_train"),
            coalesce("test_rows", lit(0)).alias("n_test"),
            "train_loss",
            "test_loss",
        )
    )


def boosting_first_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first boosting tree for each stay class with exact split finding, and return its nodes as rules."""
    return FirstTrees(**EXAMPLE_SHAPE, missing=MISSING_VALUE).grow(
        train_rows(read_examples(spark, data_dir))
    )


def _fit_and_score(examples: DataFrame, learner: Learner) -> DataFrame:
    model = learner.fit(train_rows(examples))
    return model.transform(examples).select(
        "example_id", "split", "label", model.output_column, "prediction"
    )
