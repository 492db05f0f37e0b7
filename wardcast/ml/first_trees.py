"""Fit the first boosting tree for each class using exact split finding, so it can be interpreted as rules.

All rows start with uniform class probabilities, so a node's gradient and Hessian depend on only two
counts: total rows and positive rows (those in the tree's class). Each level takes one aggregation by
node, feature slot and value, followed by cumulative sums that give the gain of every candidate
threshold. A feature may have as many distinct values as there are rows, so the cumulative sums are
computed within value ranges and then offset by the totals of the preceding ranges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardcast.functions.rows import sum_columns
from wardcast.ml.base import feature_array
from wardcast.ml.blocks import feature_matrix
from wardcast.ml.boosting import MIN_GAIN
from wardcast.operators.relational import repartition_small_scan
from wardcast.operators.sketches import compute_slot_quantiles
from wardcast.session import distribute_package

# All range boundaries are sent to every task, so cap their number. Past the cap, ranges get larger instead.
_MAX_BOUNDS = 2_000_000

_TIE_TOLERANCE = 1e-9
_MISSING_BIN = -1
_NODE_KEY = ("tree", "node")
_BIN_KEY = (*_NODE_KEY, "slot", "range")
# Non-nullable fields avoid null filters, so both uses of the counts share a plan that Spark computes once.
_COUNT_SCHEMA = pa.schema(
    pa.field(name, pa.float64() if name == "threshold" else pa.int64(), nullable=False)
    for name in (*_BIN_KEY, "threshold", "n", "hits")
)
_NODE_SCHEMA = pa.schema(
    {
        "label": pa.float64(),
        "node": pa.int32(),
        "n_rows": pa.int64(),
        "n_label": pa.int64(),
        "node_value": pa.float64(),
        "slot": pa.int32(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "gain": pa.float64(),
    }
)

# Maps (tree, node) to the split's (slot, threshold, missing_left).
Splits = dict[tuple[int, int], tuple[int, float, bool]]


@dataclass(frozen=True)
class FirstTrees:
    """Trainer for each class's first tree. Gain ties are broken by lowest slot, lowest threshold, then missing left."""

    classes: int
    width: int
    missing: float
    max_depth: int = 4
    learning_rate: float = 0.1
    rows_per_range: int = 1_000_000

    def grow(self, examples: DataFrame) -> DataFrame:
        """Fit the trees and return one row per node. Leaves have null slot, threshold, missing_left and gain."""
        train_df = repartition_small_scan(
            examples.select(
                col("label").cast("int"), feature_array(examples).alias("features")
            )
        )
        class_counts = dict(examples.groupBy("label").count().collect())
        n_rows = sum(class_counts.values())
        bounds = self._range_bounds(train_df, n_rows)
        nodes = {
            (tree, 1): self._node(n_rows, class_counts.get(tree, 0))
            for tree in range(self.classes)
        }
        splits: Splits = {}
        for depth in range(self.max_depth):
            candidates_df = self._candidates(
                self._count_values(train_df, splits, depth, bounds)
            )
            for split in self._best_splits(candidates_df).collect():
                parent = nodes[split.tree, split.node]
                parent |= {
                    name: split[name]
                    for name in ("slot", "threshold", "missing_left", "gain")
                }
                splits[split.tree, split.node] = (
                    split.slot,
                    split.threshold,
                    split.missing_left,
                )
                nodes[split.tree, 2 * split.node] = self._node(
                    split.left_n, split.left_hits
                )
                nodes[split.tree, 2 * split.node + 1] = self._node(
                    split.node_n - split.left_n, split.node_hits - split.left_hits
                )
        records = [
            {"label": float(tree), "node": node, **values}
            for (tree, node), values in sorted(nodes.items())
        ]
        return examples.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, _NODE_SCHEMA)
        )

    def _gradient(
        self, n_rows: Column | int, n_positive: Column | int
    ) -> Column | float:
        return n_rows / self.classes - n_positive

    def _curvature(self, n_rows: Column | int) -> Column | float:
        return n_rows * (self.classes - 1) / self.classes**2

    def _node(self, n_rows: int, n_positive: int) -> dict:
        value = (
            -self.learning_rate
            * self._gradient(n_rows, n_positive)
            / (self._curvature(n_rows) + 1)
        )
        return {"n_rows": n_rows, "n_label": n_positive, "node_value": value}

    def _range_bounds(self, train_df: DataFrame, n_rows: int) -> dict[int, np.ndarray]:
        """Return per-slot quantile boundaries for ranges of about ``rows_per_range`` rows, or more if capped."""
        n_ranges = min(
            math.ceil(n_rows / self.rows_per_range), _MAX_BOUNDS // self.width
        )
        if n_ranges <= 1:
            return {}
        probabilities = [i / n_ranges for i in range(1, n_ranges)]
        quantiles_df = compute_slot_quantiles(
            train_df, "features", self.missing, probabilities, rank_error=1 / n_ranges
        )
        bounds_df = quantiles_df.where(col("n_values") > 0).select(
            "slot", array_distinct("quantiles")
        )
        return {slot: np.array(values) for slot, values in bounds_df.collect()}

    def _count_values(
        self,
        train_df: DataFrame,
        splits: Splits,
        depth: int,
        bounds: dict[int, np.ndarray],
    ) -> DataFrame:
        distribute_package(train_df.sparkSession)
        compute_histograms = partial(
            _compute_batch_histograms,
            splits=splits,
            depth=depth,
            classes=self.classes,
            missing=self.missing,
            bounds=bounds,
        )
        return (
            train_df.mapInArrow(compute_histograms, from_arrow_schema(_COUNT_SCHEMA))
            .repartition(*_BIN_KEY)
            .groupBy(*_BIN_KEY, "threshold")
            .agg(*sum_columns(["n", "hits"]))
        )

    def _candidates(self, counts_df: DataFrame) -> DataFrame:
        """Return one candidate split per threshold and missing-value direction, with its left-child counts."""
        slot_window = Window.partitionBy(*_NODE_KEY, "slot")
        cumulative_range_window = slot_window.orderBy("range")
        cumulative_value_window = Window.partitionBy(*_BIN_KEY).orderBy("threshold")
        is_missing = col("range") == _MISSING_BIN

        range_cols = []
        cumulative_cols = {}
        left_cols = {}
        for name in ("n", "hits"):
            missing_count = F.sum(when(is_missing, col(name)).otherwise(0)).over(
                slot_window
            )
            range_cols += [
                F.sum(name).over(slot_window).alias(f"node_{name}"),
                missing_count.alias(f"missing_{name}"),
                (
                    F.sum(name).over(cumulative_range_window)
                    - col(name)
                    - missing_count
                ).alias(f"earlier_{name}"),
            ]
            cumulative_cols[f"below_{name}"] = F.sum(name).over(
                cumulative_value_window
            ) - col(name)
            missing_left_count = when(
                col("missing_left"), col(f"missing_{name}")
            ).otherwise(0)
            left_cols[f"left_{name}"] = (
                col(f"earlier_{name}") + col(f"below_{name}") + missing_left_count
            )

        range_totals_df = counts_df.groupBy(*_BIN_KEY).agg(*sum_columns(["n", "hits"]))
        return (
            counts_df.withColumns(cumulative_cols)
            .join(range_totals_df.select(*_BIN_KEY, *range_cols), list(_BIN_KEY))
            .withColumn("missing_left", explode(when(~is_missing, lit([True, False]))))
            .withColumns(left_cols)
        )

    def _best_splits(self, candidates_df: DataFrame) -> DataFrame:
        def score(n_rows: Column, n_positive: Column) -> Column:
            return self._gradient(n_rows, n_positive) ** 2 / (
                self._curvature(n_rows) + 1
            )

        def filter_near_max_gain(
            df: DataFrame, partition_cols: tuple[str, ...]
        ) -> DataFrame:
            max_gain = F.max("gain").over(Window.partitionBy(*partition_cols))
            return df.withColumn("top", max_gain).where(
                col("gain") >= col("top") * (1 - _TIE_TOLERANCE)
            )

        node_n, node_hits, left_n, left_hits = map(
            col, ("node_n", "node_hits", "left_n", "left_hits")
        )
        gains_df = candidates_df.where(
            self._curvature(least(left_n, node_n - left_n)) >= 1
        ).withColumn(
            "gain",
            score(left_n, left_hits)
            + score(node_n - left_n, node_hits - left_hits)
            - score(node_n, node_hits),
        )
        # Pre-filtering by range is safe: a split tied for its node's best gain is also tied for its range's best.
        tied_df = filter_near_max_gain(
            filter_near_max_gain(gains_df.where(col("gain") > 0), _BIN_KEY), _NODE_KEY
        ).where(col("top") > MIN_GAIN)
        tiebreak_window = Window.partitionBy(*_NODE_KEY).orderBy(
            "slot", "threshold", desc("missing_left")
        )
        return tied_df.withColumn("place", row_number().over(tiebreak_window)).where(
            col("place") == 1
        )


def _compute_batch_histograms(
    batches: Iterator[pa.RecordBatch],
    splits: Splits,
    depth: int,
    classes: int,
    missing: float,
    bounds: dict[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's total and positive row counts by tree, node at ``depth``, slot and value."""
    level_width = 2**depth
    for batch in batches:
        features = feature_matrix(batch["features"], -1) + 0.0
        node_ids = np.ones((classes, batch.num_rows), np.int64)
        for (tree, node), (slot, threshold, missing_left) in sorted(splits.items()):
            goes_right = np.where(
                features[:, slot] == missing,
                not missing_left,
                features[:, slot] >= threshold,
            )
            node_ids[tree] = np.where(
                node_ids[tree] == node, 2 * node + goes_right, node_ids[tree]
            )
        tree_indices, row_indices = np.nonzero(node_ids >= level_width)
        group_ids = (
            tree_indices * level_width
            + node_ids[tree_indices, row_indices]
            - level_width
        )
        is_positive = batch["label"].to_numpy()[row_indices] == tree_indices

        histograms = []
        for slot, column in enumerate(features.T):
            values, codes = np.unique(column, return_inverse=True)
            keys = (group_ids * len(values) + codes[row_indices]) * 2 + is_positive
            counts = np.bincount(
                keys, minlength=classes * level_width * len(values) * 2
            ).reshape(classes, level_width, -1, 2)
            tree, position, code = np.nonzero(counts[..., 0] + counts[..., 1])
            n_negative, n_positive = counts[tree, position, code].T
            range_ids = np.where(
                values == missing,
                _MISSING_BIN,
                np.searchsorted(bounds.get(slot, []), values),
            )
            bin_key = (
                tree,
                level_width + position,
                np.full(len(tree), slot),
                range_ids[code],
            )
            histograms.append(
                (*bin_key, values[code], n_negative + n_positive, n_positive)
            )
        yield pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*histograms)],
            schema=_COUNT_SCHEMA,
        )
