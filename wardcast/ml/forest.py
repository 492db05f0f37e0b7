"""Random forests, trained with MLlib on small datasets and in shared passes over large ones.

Trees are built level by level, so truncating a deeper tree to depth ten gives the same tree as training
to depth ten. Trials that differ only in depth therefore share one fit, which is then pruned to each depth.
"""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from wardcast.ml import trees as stored
from wardcast.ml.base import (
    Classifier,
    Learner,
    Scorer,
    DatasetShape,
    Trial,
    declare_param,
)
from wardcast.ml.blocks import feature_matrix, choose_partition_count
from wardcast.ml.forest_levels import check_size, grow_forests
from wardcast.ml.trees import (
    LEAF,
    TreeEnsemble,
    TreeTraverser,
    sort_nodes,
    select_nodes,
)
from wardcast.operators.relational import cached
from wardcast.sources import folders

# MLlib converts and caches the input again for each forest. Above this row count, all forests share one compact copy.
MAX_MLLIB_ROWS = 100_000


class ForestModel(Classifier):
    """Random forest with class counts in its leaves. ``probabilities`` is the mean of the leaf class distributions.

    Values equal to a threshold go to the left child, and no value is treated as missing.
    """

    kind = "forest"

    def __init__(self, trees: TreeEnsemble, width: int):
        super().__init__(trees.scores.shape[1], width)
        self.trees = trees

    @classmethod
    def from_mllib(
        cls,
        spark: SparkSession,
        forest: RandomForestClassificationModel,
        classes: int = 0,
    ) -> Self:
        """Convert an MLlib forest, keeping only the first ``classes`` classes (all of them by default)."""
        return cls(
            _read_nodes(spark, forest, classes or forest.numClasses), forest.numFeatures
        )

    def to_table(self) -> pa.Table:
        return stored.to_table(self.trees)

    def scorer(self) -> Scorer:
        counts = self.trees.scores
        n_trees = np.count_nonzero(self.trees.node == 1)
        probabilities = counts / counts.sum(axis=1, keepdims=True)
        traverser = TreeTraverser(
            self.trees._replace(
                threshold=np.nextafter(self.trees.threshold, np.inf),
                scores=probabilities,
            )
        )
        return lambda features: traverser.total_scores(features) / n_trees

    def raw_factor(self) -> float:
        """Return the number of trees, since raw scores are leaf probabilities summed over all trees."""
        return float(np.count_nonzero(self.trees.node == 1))

    def cut(self, depth: int) -> Self:
        """Return the forest pruned to ``depth``. As in MLlib, sibling leaves that predict the same class are merged."""
        truncated = select_nodes(self.trees, self.trees.node < 2 ** (depth + 1))
        is_leaf = (truncated.slot == LEAF) | (truncated.node >= 2**depth)
        keep_mask = np.ones(len(truncated.node), bool)
        predicted_class = truncated.scores.argmax(axis=1)
        left_child = stored.get_left_child_indices(truncated)
        for level in reversed(range(depth)):
            parents = np.flatnonzero(~is_leaf & (truncated.node >> level == 1))
            left = left_child[parents]
            right = left_child[parents] + 1
            should_merge = (
                is_leaf[left]
                & is_leaf[right]
                & (predicted_class[left] == predicted_class[right])
            )
            is_leaf[parents], keep_mask[left], keep_mask[right] = (
                should_merge,
                ~should_merge,
                ~should_merge,
            )
        return type(self)(
            select_nodes(
                truncated._replace(slot=np.where(is_leaf, LEAF, truncated.slot)),
                keep_mask,
            ),
            self.width,
        )

    def slot_importance(self) -> pa.Table:
        """Return each slot's split count and feature importance (mean Gini impurity decrease, normalised per tree)."""
        trees = self.trees
        n_rows = trees.scores.sum(axis=1)
        impurity = n_rows - np.square(trees.scores).sum(axis=1) / n_rows
        splits = np.flatnonzero(trees.slot != LEAF)
        left = stored.get_left_child_indices(trees)[splits]
        tree = trees.tree[splits]
        slot = trees.slot[splits]
        decrease = np.maximum(
            impurity[splits] - impurity[left] - impurity[left + 1], np.finfo(float).tiny
        )
        split_importances = (
            decrease / np.bincount(tree, decrease)[tree] / max(1, len(np.unique(tree)))
        )
        return pa.table(
            {
                "slot": np.arange(self.width, dtype=np.int32),
                "n_splits": np.bincount(slot, minlength=self.width),
                "importance": np.bincount(
                    slot, split_importances, minlength=self.width
                ).astype(float),
            }
        )


class RandomForest(Learner):
    """Random forest learner using bootstrap sampling, Gini impurity and square-root feature subsampling."""

    n_trees = declare_param("n_trees", "number of trees", TypeConverters.toInt)
    max_depth = declare_param(
        "max_depth", "most splits from the root to a leaf", TypeConverters.toInt
    )
    max_bins = declare_param(
        "max_bins", "most value ranges per slot", TypeConverters.toInt
    )
    seed = declare_param(
        "seed", "seed of the bootstrap and of the slots tried", TypeConverters.toInt
    )
    parallelism = declare_param(
        "parallelism",
        "number of forests that grow at the same time",
        TypeConverters.toInt,
    )
    max_nodes = declare_param(
        "max_nodes",
        "most nodes of a forest, which every scoring task gets",
        TypeConverters.toInt,
    )

    defaults = {
        "n_trees": 20,
        "max_depth": 5,
        "max_bins": 32,
        "seed": 42,
        "parallelism": 8,
        "max_nodes": 5_000_000,
    }
    shares_passes = False

    def _fit_trials(
        self, examples: DataFrame, shape: DatasetShape, trials: Sequence[Trial]
    ) -> list[ForestModel]:
        def get_group_key(trial: Trial) -> tuple:
            return trial.held_out, *(
                trial.settings[name] for name in ("n_trees", "max_bins", "seed")
            )

        deepest_trials = {
            get_group_key(trial): trial
            for trial in sorted(trials, key=lambda trial: trial.settings["max_depth"])
        }
        fit_fn = _fit_forests if shape.rows > MAX_MLLIB_ROWS else self._grow_with_mllib
        forests = dict(
            zip(deepest_trials, fit_fn(examples, shape, list(deepest_trials.values())))
        )
        return [
            forests[get_group_key(trial)].cut(trial.settings["max_depth"])
            for trial in trials
        ]

    def _grow_with_mllib(
        self, examples: DataFrame, shape: DatasetShape, trials: Sequence[Trial]
    ) -> list[ForestModel]:
        spark = examples.sparkSession
        n_workers = min(len(trials), self.getOrDefault(self.parallelism))
        # Each partition holds statistics for every node, so use fewer partitions per forest when fits run concurrently.
        n_partitions = choose_partition_count(
            shape.rows, 2 * spark.sparkContext.defaultParallelism // n_workers
        )
        # Declaring the class count saves MLlib a pass over the data and preserves classes absent from a fold.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, shape.classes)}
        }
        label_col = col("label").cast("double").alias("label", metadata=label_metadata)

        with cached(
            examples.select(
                array_to_vector("features").alias("features"), label_col, "fold"
            )
        ) as vectors_df:

            def fit_trial(trial: Trial) -> ForestModel:
                if shape.rows == shape.fold_rows.get(trial.held_out, 0):
                    return ForestModel(_build_uniform_tree(shape.classes), shape.width)
                train_df = vectors_df.filter(col("fold") != trial.held_out).coalesce(
                    n_partitions
                )
                forest = _build_estimator(trial.settings).fit(train_df)
                check_size(forest.totalNumNodes, trial.settings)
                return ForestModel.from_mllib(spark, forest, shape.classes)

            with ThreadPoolExecutor(n_workers) as pool:
                # Wrap once per trial: each wrapper copies Spark's local properties, which threads must not share.
                futures = [
                    pool.submit(inheritable_thread_target(spark)(fit_trial), trial)
                    for trial in trials
                ]
        return [future.result() for future in futures]


def _fit_forests(
    examples: DataFrame, shape: DatasetShape, trials: Sequence[Trial]
) -> list[ForestModel]:
    return [
        ForestModel(_drop_empty_trees(trees), shape.width)
        for trees in grow_forests(examples, shape, trials)
    ]


def _build_estimator(settings: Mapping) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=settings["n_trees"],
        maxDepth=settings["max_depth"],
        maxBins=settings["max_bins"],
        seed=settings["seed"],
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="sqrt",
    )


def _build_uniform_tree(classes: int) -> TreeEnsemble:
    """Build a single-leaf tree with a uniform class distribution, used when there are no training rows."""
    return TreeEnsemble(
        *map(np.array, ([0], [1], [LEAF], [np.nan], [False], [[1.0] * classes]))
    )


def _read_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel, classes: int
) -> TreeEnsemble:
    """Read the forest's nodes from a temporary saved copy, since MLlib exposes class counts only in saved models."""
    temp_dir = f"{folders.get_shared_dir(spark)}/wardcast/forest-{uuid.uuid4().hex}"
    forest.save(temp_dir)
    try:
        nodes = (
            spark.read.parquet(f"{temp_dir}/data")
            .select("treeID", "nodeData.*")
            .withColumns(
                {
                    "slot": col("split.featureIndex"),
                    "cut": get("split.leftCategoriesOrThreshold", 0),
                }
            )
            .select(
                "treeID",
                "id",
                "leftChild",
                "rightChild",
                "slot",
                "cut",
                "impurityStats",
            )
            .toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
        )
    finally:
        fs, temp_path = folders.resolve_hadoop_path(spark, temp_dir)
        fs.delete(temp_path, True)

    tree, mllib_ids, left, right, slot, threshold = (
        column.to_numpy() for column in nodes.columns[:6]
    )
    # MLlib links nodes by zero-based IDs within each tree. Renumber them in level order (root 1, children 2n and 2n + 1).
    node_ids = np.ones(len(mllib_ids), np.int64)
    level_indices = np.flatnonzero(mllib_ids == 0)
    while len(parents := level_indices[left[level_indices] >= 0]):
        level_indices = np.concatenate(
            [parents - mllib_ids[parents] + child[parents] for child in (left, right)]
        )
        node_ids[level_indices] = np.concatenate(
            [2 * node_ids[parents], 2 * node_ids[parents] + 1]
        )
    counts = feature_matrix(nodes["impurityStats"].combine_chunks(), forest.numClasses)[
        :, :classes
    ]
    return _drop_empty_trees(
        TreeEnsemble(
            tree,
            node_ids,
            np.where(left >= 0, slot, LEAF),
            threshold,
            np.zeros(len(mllib_ids), bool),
            counts,
        )
    )


def _drop_empty_trees(trees: TreeEnsemble) -> TreeEnsemble:
    """Drop trees whose bootstrap sample was empty, which can happen on very small datasets."""
    has_rows = trees.scores.any(axis=1)
    return (
        sort_nodes(select_nodes(trees, has_rows))
        if has_rows.any()
        else _build_uniform_tree(trees.scores.shape[1])
    )
