import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from tests.support import assert_same_rows, physical_plan
from wardcast.operators import encoding
from wardcast.operators.encoding import FeatureEncoder, VectorLayout, Vocabulary

SCHEMA = "visits int, ward int, paid double, stay string"
LAYOUT = VectorLayout(("visits",), ("ward",), ("paid",), target="stay")


@pytest.fixture
def train(spark):
    rows = [
        (1, 7, 0.5, "long"),
        (2, 7, 0.0, "short"),
        (3, 2, 1.5, "short"),
        (4, 10, 2.5, "short"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_categories_are_ordered_by_frequency_then_lexicographically(train):
    assert Vocabulary.fit(train, ["ward"]).values("ward") == ["7", "10", "2"]


def test_vectors_and_labels_match_mllib_pipeline(train):
    stages = [
        StringIndexer(inputCols=["ward", "stay"], outputCols=["ward_index", "label"]),
        OneHotEncoder(inputCol="ward_index", outputCol="block", dropLast=False),
        VectorAssembler(inputCols=["visits", "block", "paid"], outputCol="vector"),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(train)
        .transform(train)
        .withColumn("features", vector_to_array("vector"))
    )
    reordered_df = train.select(*reversed(train.columns))
    actual_df = FeatureEncoder.fit(reordered_df, LAYOUT).transform(reordered_df)
    assert_same_rows(
        actual_df.select("label", "features"), expected_df.select("label", "features")
    )


def test_unseen_and_null_categories_are_kept_nulled_or_rejected_by_mode(spark, train):
    encoder = FeatureEncoder.fit(train, LAYOUT)
    unseen_df = spark.createDataFrame(
        [(1, 99, 2.0, "endless"), (1, None, 2.0, None)], SCHEMA
    )
    assert (
        encoder.transform(unseen_df, "keep").select("label", "features").collect()
        == [(None, [1, 0, 0, 0, 1, 2])] * 2
    )
    assert (
        encoder.transform(unseen_df, "null").select("features").collect()
        == [(None,)] * 2
    )
    with pytest.raises(SparkRuntimeException, match="unseen category in ward"):
        encoder.transform(unseen_df).collect()


def test_accepts_arbitrary_strings_as_categories(spark):
    categories = [
        "",
        "\0",
        'a"\\',
        "x" * 100_000,
        "x" * 100_000 + "y",
        "\uff21",
        "\U0001f3e5",
    ]
    df = spark.createDataFrame([(category,) for category in categories], "ward string")
    assert [
        row[0]
        for row in df.select(Vocabulary.fit(df, ["ward"]).index("ward")).collect()
    ] == list(range(7))


def test_vocabulary_is_constant_folded_instead_of_parsed_per_row(train):
    plan = physical_plan(FeatureEncoder.fit(train, LAYOUT).transform(train))
    assert "from_json" not in plan and "map_from_arrays" not in plan


def test_labels_decode_to_class_names(train):
    encoder = FeatureEncoder.fit(train, LAYOUT)
    assert encoder.classes == ["short", "long"]
    assert (
        encoder.shape() == {"classes": 2, "width": 5}
        and encoder.shape("keep")["width"] == 6
    )
    assert (
        encoder.transform(train)
        .filter(encoder.class_name(col("label")) == col("stay"))
        .count()
        == 4
    )


def test_layout_allows_no_numeric_features_but_rejects_target_as_feature(train):
    categorical_layout = VectorLayout((), ("ward",), (), target="stay")
    assert FeatureEncoder.fit(train, categorical_layout).transform(
        train
    ).first().features == [1, 0, 0]
    assert encoding.describe_slots(train, categorical_layout).count() == 3
    with pytest.raises(ValueError, match="target"):
        VectorLayout(("stay",), (), (), target="stay")


def test_rejects_high_cardinality_column(train):
    with pytest.raises(ValueError, match="too many"):
        Vocabulary.fit(train, ["visits"], max_categories=3)
