import math

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import physical_plan
from wardcast.operators.cleaning import (
    select_from_distinct_rows,
    drop_duplicates,
    drop_incomplete,
    merge_classes,
)
from wardcast.operators.relational import (
    filter_class,
    get_latest_per_key,
    project_columns,
    require_columns,
    select_features,
    union_all,
)
from wardcast.plans.cleaning import read_clean_admissions


@pytest.fixture
def visits(spark):
    rows = [
        (1, "41-50", 1.0),
        (1, "51-60", 1.0),
        (2, "41-50", 1.0),
        (3, "141-50", math.nan),
        (4, None, 0.0),
    ]
    return spark.createDataFrame(rows, "id int, `Stay Band` string, paid double")


def test_merge_then_deduplicate_collapses_bands_but_keeps_distinct_ids(visits):
    cleaned = drop_incomplete(
        drop_duplicates(
            merge_classes(visits, "Stay Band", {"41-50": "41-60", "51-60": "41-60"})
        )
    )
    assert sorted(cleaned.collect()) == [(1, "41-60", 1.0), (2, "41-60", 1.0)]


def test_cleaning_accepts_column_subset(visits):
    assert drop_duplicates(visits, ["id"]).count() == 4
    assert drop_incomplete(visits, ["paid"]).count() == 4


def test_row_hash_distinguishes_shifted_values_and_normalises_floats(spark):
    rows = [
        ("ab", "c", 0.0),
        ("ab", "c", -0.0),
        ("a", "bc", 0.0),
        ("a", None, math.nan),
        (None, "a", math.nan),
    ] * 2
    df = spark.createDataFrame(rows, "a string, b string, x double").withColumn(
        "kept", lit(1)
    )
    assert select_from_distinct_rows(df, ["kept"]).count() == df.distinct().count() == 4


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_dir):
    plan = physical_plan(read_clean_admissions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(" in plan
    assert plan.count("Exchange") == 1


def test_require_columns_reports_all_missing_and_mistyped_columns(visits):
    assert require_columns(
        visits, StructType.fromDDL("paid double, id int")
    ).columns == ["paid", "id"]
    with pytest.raises(
        ValueError,
        match="id must be bigint but is int; ward must be string but is absent",
    ):
        require_columns(visits, StructType.fromDDL("id bigint, ward string"))


def test_project_columns(visits):
    assert project_columns(
        visits, rename={"Stay Band": "stay"}, drop=["id"]
    ).columns == ["stay", "paid"]
    assert project_columns(visits, keep=["paid", "id"]).columns == ["paid", "id"]


def test_select_features_excludes_target_and_ids(visits):
    assert select_features(visits, "Stay Band", exclude=["id"]).columns == ["paid"]
    with pytest.raises(ValueError, match="Stay"):
        select_features(visits, "Stay")


def test_union_all_matches_by_name_and_keeps_duplicates(visits):
    df = filter_class(visits, "Stay Band", "41-50")
    assert sorted(union_all(df, df.select(*reversed(df.columns))).collect()) == sorted(
        df.collect() * 2
    )


def test_latest_per_key_ranks_nulls_lowest_and_preserves_null_values(spark):
    versions = [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None)]
    df = spark.createDataFrame(versions, "k int, at int, id int, note string")
    assert get_latest_per_key(df, ["k"], ["at", "id"]).collect() == [(1, 5, 2, None)]
