"""Check that results are unchanged when shuffle output and cached blocks are lost and recomputed."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.support import assert_same_rows
from tests.toy_examples import to_examples_df, make_toy_dataset
from wardcast import plans
from wardcast.ml.blocks import CachedBlocks
from wardcast.ml.boosting import BoostedTrees
from wardcast.ml.logistic import OneVsRestLogistic


def simulate_executor_loss(spark, num_recent_shuffles: int = 40) -> None:
    """Drop all cached blocks and every second map output of the most recent shuffles."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    next_shuffle_id = sc.newShuffleId()
    for shuffle_id in filter(
        tracker.containsShuffle,
        range(next_shuffle_id - num_recent_shuffles, next_shuffle_id),
    ):
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, block_manager.blockManagerId()
            )
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", [plans.patient_features_by_split, plans.new_case_features]
)
def test_recomputed_tasks_do_not_drop_or_duplicate_rows(cluster, awkward_dir, job):
    result_df = job(cluster, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(cluster)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "learner", [BoostedTrees(rounds=23, max_depth=1), OneVsRestLogistic()]
)
def test_executor_loss_before_and_after_checkpoint_does_not_change_model(
    spark, learner, monkeypatch
):
    examples_df = to_examples_df(spark, *make_toy_dataset())
    expected_model = learner.fit(examples_df)
    original_total, calls = CachedBlocks.total, []

    def total_with_executor_loss(self, block_fn, *args):
        calls.append(block_fn)
        if len(calls) in (3, 11, 12, 20, 22, 30):
            simulate_executor_loss(spark)
        return original_total(self, block_fn, *args)

    monkeypatch.setattr(CachedBlocks, "total", total_with_executor_loss)
    assert learner.fit(examples_df).to_table() == expected_model.to_table()


def test_fit_cleans_up_cache_and_checkpoints(spark):
    def list_checkpoints() -> set[Path]:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        return (
            set(Path(urlsplit(checkpoint_dir).path).glob("rdd-*"))
            if checkpoint_dir
            else set()
        )

    initial_checkpoints = list_checkpoints()
    BoostedTrees(rounds=12, max_depth=1).fit(to_examples_df(spark, *make_toy_dataset()))
    assert list_checkpoints() == initial_checkpoints
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
