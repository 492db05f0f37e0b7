"""Filter and validate the pre-encoded examples in the ``case_vectors`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, col

from wardcast.admissions import EXAMPLE_WIDTH, MISSING_VALUE, STAY_CLASSES
from wardcast.functions.vectors import is_valid_vector, vector_error_reason
from wardcast.ml.correlation import pairwise_correlations
from wardcast.operators.profiling import summarise_slots
from wardcast.operators.relational import filter_class
from wardcast.sources.folders import resolve_output_dir
from wardcast.sources.stored_table import StoredTable
from wardcast.sources.tables import read_table

EXAMPLE_SHAPE = {"classes": len(STAY_CLASSES), "width": EXAMPLE_WIDTH}


def has_usable_features() -> Column:
    return is_valid_vector(col("features"), EXAMPLE_WIDTH)


def read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the examples from all splits that have a valid feature vector and stay class label."""
    examples_df = read_table(spark, data_dir, "case_vectors")
    return filter_class(
        examples_df, "label", *map(float, range(len(STAY_CLASSES)))
    ).filter(has_usable_features())


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, labelled examples from the train and test splits."""
    return filter_class(
        read_labelled_examples(spark, data_dir), "split", "train", "test"
    )


def train_rows(examples_df: DataFrame) -> DataFrame:
    return filter_class(examples_df, "split", "train")


def vector_slot_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the examples before training: missing count, range, mean and standard deviation per slot and split.

    Examples with an invalid vector are written to the ``unusable`` table with the error reason.
    """
    examples_df = read_table(spark, data_dir, "case_vectors")
    invalid_df = examples_df.filter(~has_usable_features()).select(
        "example_id",
        "split",
        vector_error_reason(col("features"), EXAMPLE_WIDTH).alias("fault"),
    )
    output_path = resolve_output_dir(spark, "vector_slot_summary", output_dir)
    StoredTable(spark, f"{output_path}/unusable").replace(invalid_df)
    return summarise_slots(
        examples_df.filter(has_usable_features()),
        "features",
        MISSING_VALUE,
        by=["split"],
    )


def slot_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise slot correlations on the training set to identify redundant and predictive features.

    The label is appended as the last slot. Each pair uses only the rows where both values are present.
    """
    train_df = train_rows(read_labelled_examples(spark, data_dir)).select(
        array_append("features", col("label")).alias("slots")
    )
    return pairwise_correlations(train_df, "slots", EXAMPLE_WIDTH + 1, MISSING_VALUE)
