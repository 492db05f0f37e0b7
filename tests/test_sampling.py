from collections import Counter

import pytest

from tests.support import assert_binomial, assert_same_rows
from wardcast.admissions import SPLIT_WEIGHTS
from wardcast.operators.sampling import (
    assign_folds,
    balance_classes,
    sample_rows,
    split_rows,
)
from wardcast.sources.tables import read_table


def sizes(df, *columns) -> Counter:
    return Counter(
        {row[:-1]: row[-1] for row in df.groupBy(*columns).count().collect()}
    )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sampling_steps_are_independent_of_each_other_and_of_partitioning(spark):
    def sample_and_assign(df, seed):
        sampled_df = sample_rows(df, 0.3, seed, ["id"])
        return assign_folds(
            split_rows(sampled_df, SPLIT_WEIGHTS, seed, ["id"]), 5, seed, ["id"]
        )

    assigned_df = sample_and_assign(spark.range(20_000), 1)
    for (split, _), n_rows in sizes(assigned_df, "split", "fold").items():
        assert_binomial(n_rows, 20_000, 0.3 * SPLIT_WEIGHTS[split] / 5)
    assert_same_rows(
        assigned_df,
        sample_and_assign(spark.range(30_000).repartition(3), 1).filter("id < 20000"),
    )
    assert not assigned_df.exceptAll(
        sample_and_assign(spark.range(20_000), 2)
    ).isEmpty()


def test_split_weights_are_relative(spark):
    counts = sizes(
        split_rows(spark.range(8_000), {"a": 1, "none": 0, "b": 3}, 1), "split"
    )
    assert set(counts) == {("a",), ("b",)}
    assert_binomial(counts["a",], 8_000, 0.25)


def test_rejects_invalid_fractions_and_weights(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        balance_classes(spark.range(1), "id", {"0": 1.5}, 1)
    with pytest.raises(ValueError, match="weights"):
        split_rows(spark.range(1), {"a": -1, "b": 2}, 1)
