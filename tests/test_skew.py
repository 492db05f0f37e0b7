"""Check that hot keys are distributed across tasks and results match the plain join or aggregation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    add_rows,
    admission,
    assert_same_rows,
    make_message,
    physical_plan,
    run_sql,
)
from wardcast import plans
from wardcast.operators import joins
from wardcast.operators.entities import (
    AggregationSpec,
    aggregate_by_entity,
    with_entity_aggregates,
)
from wardcast.operators.joins import (
    skew_aware_left_join,
    semi_join_keys,
    anti_join_keys,
)
from wardcast.plans import features_sql
from wardcast.plans.features import build_history_for_messages
from wardcast.sources.tables import read_table

N_ROWS = 30_000


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame where a third of the rows are duplicates of one hot key and another third have a null key."""
    ids_df = cluster.range(0, N_ROWS, numPartitions=64)
    return ids_df.selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "1 AS paid"
    )


def largest_task_share(df) -> float:
    return max(df.rdd.glom().map(len).collect()) / N_ROWS


def test_skew_aware_join_matches_left_join_without_partition_skew(skewed):
    lookup_df = (
        skewed.filter("key IS NULL OR key < 20000")
        .select("key", F.hash("key").alias("name"))
        .distinct()
    )
    plain_df = skewed.join(lookup_df, "key", "left")
    salted_df = skew_aware_left_join(skewed, lookup_df, ["key"])
    assert_same_rows(salted_df, plain_df)
    assert largest_task_share(plain_df) > 1 / 3
    assert largest_task_share(salted_df) < 1 / 8


def test_hot_key_in_single_input_partition_is_redistributed(cluster):
    df = cluster.range(0, N_ROWS, numPartitions=3).selectExpr(
        "id", f"greatest(id, {N_ROWS // 3}) AS key"
    )
    assert (
        largest_task_share(
            skew_aware_left_join(df, df.groupBy("key").count(), ["key"], "count")
        )
        < 1 / 8
    )


def test_new_case_history_aggregates_only_matching_patients_and_cases(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        "admissions",
        [admission(case_id=case_id, patientid=case_id % 4) for case_id in range(200)],
    )
    add_rows(
        data_dir, "admission_feed", [make_message(1, case_id=5, patientid=1, stay=None)]
    )
    history_df = build_history_for_messages(
        read_table(spark, data_dir, "admission_feed"),
        read_table(spark, data_dir, "admissions"),
    )
    assert sorted(row.value for row in history_df.collect()) == [
        "",
        "5",
        "7",
        "RN",
        "Urgent",
        "cardiology",
    ]


def test_hot_keys_beyond_broadcast_limit_are_still_joined(cluster, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BUSY_KEYS", 2)
    df = cluster.range(0, 200, 1, 4).selectExpr("id", "id % 5 AS key")
    lookup_df = cluster.range(4).selectExpr("id AS key", "id * 10 AS name")
    assert_same_rows(
        skew_aware_left_join(df, lookup_df, ["key"]),
        df.join(lookup_df, "key", "left").select("id", "key", "name"),
    )


def test_semi_and_anti_joins_are_complementary(cluster, skewed):
    keys_df = cluster.createDataFrame([(-1,), (1,), (2,), (None,)], "key bigint")
    assert semi_join_keys(skewed, keys_df).count() == N_ROWS // 3 + 1
    assert anti_join_keys(skewed, keys_df).count() == 2 * N_ROWS // 3 - 1


def test_entity_aggregates_are_computed_once_and_joined_without_skew(skewed):
    spec = AggregationSpec(
        "visits", {"total": col("paid")}, {"amounts": col("paid"), "keys": col("key")}
    )
    enriched_df = with_entity_aggregates(skewed, ["key"], spec)
    assert set(enriched_df.drop("key").collect()) == {
        (1, 10_000, 10_000, 1, 1),
        (1, 1, 1, 1, 1),
        (1, *[None] * 4),
    }
    assert largest_task_share(enriched_df) < 1 / 8
    assert physical_plan(enriched_df).split("Initial Plan")[0].count("posexplode") == 1


def test_aggregate_by_entity_works_without_distinct_counts(skewed):
    assert aggregate_by_entity(
        skewed, ["paid"], AggregationSpec("visits", {}, {})
    ).collect() == [(1, N_ROWS)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            plans.patient_features_by_split,
            features_sql.PATIENT_FEATURES_BY_SPLIT,
            id="by_split",
        ),
        pytest.param(
            plans.new_case_features, features_sql.NEW_CASE_FEATURES, id="new_cases"
        ),
    ],
)
def test_jobs_match_reference_sql_with_salted_shuffle_joins(
    cluster, awkward_dir, job, sql
):
    assert_same_rows(job(cluster, awkward_dir), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    "job",
    [plans.new_case_features, plans.classification_report, plans.model_agreement],
)
def test_plans_contain_no_cross_joins_or_python_udfs(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python", "InArrow")
        if node in plan
    ]


def test_top_patients_applies_partial_limit_before_shuffle_by_hospital(
    spark, small_dir
):
    assert "10, Partial" in physical_plan(
        plans.top_patients_by_hospital(spark, small_dir)
    )
