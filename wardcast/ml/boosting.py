"""Multiclass gradient-boosted trees with a softmax objective, which MLlib does not provide.

Implements Friedman (2001) with the second-order gains and learned default directions for missing
values from Chen and Guestrin (2016). Trees are grown level-wise. For each level, a single Spark job
aggregates gradients into histograms for all classes and trials. A full grid search therefore needs only
as many passes as a single fit of its deepest model, and rows never leave their executors. Large
histograms also stay on the executors, which choose the splits so that only those are collected.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.ml import trees as stored
from wardcast.ml.base import (
    Classifier,
    Learner,
    Scorer,
    DatasetShape,
    Trial,
    feature_array,
    declare_param,
    softmax,
)
from wardcast.ml.binning import Binning, find_binnings
from wardcast.ml.blocks import (
    CachedBlocks,
    cached_blocks,
    feature_matrix,
    sort_deterministically,
)
from wardcast.ml.decisions import Decider, Decisions
from wardcast.ml.histograms import (
    GRADIENT_SCALE,
    MAX_BINNED_ROWS,
    Request,
    add_trees,
    binned_blocks,
    class_chances,
    fits_one_block,
    sum_gradients,
    zero_margins,
)
from wardcast.ml.trees import LEAF, TreeEnsemble, TreeTraverser
from wardcast.session import distribute_package

MIN_GAIN = 1e-6


class BoostedModel(Classifier):
    """A tree ensemble whose leaf values sum to one margin per class. ``probabilities`` is the softmax of the margins."""

    kind = "boosted"
    link = staticmethod(softmax)

    def __init__(self, trees: TreeEnsemble, width: int, missing: float):
        super().__init__(trees.scores.shape[1], width)
        self.trees = trees
        self.missing = missing

    def to_table(self) -> pa.Table:
        table = stored.to_table(self.trees)
        return table.append_column("missing", pa.repeat(self.missing, table.num_rows))

    def scorer(self) -> Scorer:
        return TreeTraverser(self.trees, self.missing).total_scores

    def loss_by_round(self, examples: DataFrame, by: str) -> DataFrame:
        """Compute the mean log loss, grouped by the string column ``by``, before boosting and after each round.

        The whole loss curve takes one pass. Trees must be in training order, one per class per round.
        """
        distribute_package(examples.sparkSession)
        compute_losses = partial(
            _losses_by_round,
            walker=TreeTraverser(self.trees, self.missing),
            width=self.width,
        )
        return (
            examples.select(
                col(by).alias("group"),
                col("label").cast("int"),
                feature_array(examples).alias("x"),
            )
            .mapInArrow(
                compute_losses, "group string, round_no int, n_rows long, loss double"
            )
            .groupBy(col("group").alias(by), "round_no")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                (F.sum("loss") / F.sum("n_rows")).alias("loss"),
            )
        )


class BoostedTrees(Learner):
    """Gradient boosting estimator that starts from uniform probabilities and adds one regression tree per class per round.

    Each trial's bins are computed from its training rows only, to prevent leakage from the held-out fold.
    """

    rounds = declare_param("rounds", "number of trees per class", TypeConverters.toInt)
    learning_rate = declare_param(
        "learning_rate", "factor on every leaf's value", TypeConverters.toFloat
    )
    max_depth = declare_param(
        "max_depth", "most splits from the root to a leaf", TypeConverters.toInt
    )
    leaf_penalty = declare_param(
        "leaf_penalty", "L2 penalty on the leaves' values", TypeConverters.toFloat
    )
    min_curvature = declare_param(
        "min_curvature",
        "least sum of p(1 - p) over a leaf's rows",
        TypeConverters.toFloat,
    )
    max_bins = declare_param(
        "max_bins",
        "number of equally filled value ranges per slot",
        TypeConverters.toInt,
    )
    missing = declare_param(
        "missing", "the number that marks a missing value", TypeConverters.toFloat
    )
    depth_limit = declare_param(
        "depth_limit",
        "highest max_depth; each level doubles the histograms",
        TypeConverters.toInt,
    )

    defaults = {
        "rounds": 100,
        "learning_rate": 0.02,
        "max_depth": 7,
        "leaf_penalty": 1.0,
        "min_curvature": 1.0,
        "max_bins": 32,
        "missing": -999.0,
        "depth_limit": 12,
    }
    takes_packed = True

    def _fit_trials(
        self, examples: DataFrame, shape: DatasetShape, trials: Sequence[Trial]
    ) -> list[BoostedModel]:
        trials_by_binning = defaultdict(dict)
        for trial_idx, trial in enumerate(trials):
            _validate_settings(trial.settings)
            trials_by_binning[trial.settings["max_bins"], trial.settings["missing"]][
                trial_idx
            ] = trial
        models = {}
        for (max_bins, missing), group in trials_by_binning.items():
            with cached_blocks(sort_deterministically(examples), shape.width) as blocks:
                binnings = _bin_blocks(
                    blocks,
                    {trial.held_out for trial in group.values()},
                    shape.width,
                    max_bins,
                    missing,
                )
                models.update(
                    zip(
                        group,
                        _fit_boosted_models(
                            blocks, shape, list(group.values()), binnings
                        ),
                    )
                )
        return [models[trial_idx] for trial_idx in range(len(trials))]


def _bin_blocks(
    blocks: CachedBlocks, held_out: set[int], width: int, max_bins: int, missing: float
) -> dict[int, Binning]:
    """Compute a binning for each held-out fold in shared passes, then convert the blocks to binned form."""
    binnings = find_binnings(blocks, held_out, width, max_bins, missing)
    fits = partial(fits_one_block, binnings=binnings, size=MAX_BINNED_ROWS)
    blocks.regroup(
        partial(binned_blocks, binnings=binnings, size=MAX_BINNED_ROWS), fits
    )
    blocks.detach()
    return binnings


def _fit_boosted_models(
    blocks: CachedBlocks,
    shape: DatasetShape,
    trials: Sequence[Trial],
    binnings: dict[int, Binning],
) -> list[BoostedModel]:
    rounds_by_trial: list[list[_BoostingRound]] = [[] for _ in trials]
    update_margins = partial(
        zero_margins,
        held_out=[trial.held_out for trial in trials],
        classes=shape.classes,
    )
    for round_no in range(max(trial.settings["rounds"] for trial in trials)):
        blocks.update(update_margins, class_chances)
        rounds = [
            _BoostingRound(trial_idx, trial, shape.classes, binnings[trial.held_out])
            for trial_idx, trial in enumerate(trials)
            if round_no < trial.settings["rounds"]
        ]
        _grow_trees(rounds, blocks)
        update_margins = partial(
            add_trees, trees=[round_.as_update() for round_ in rounds]
        )
        for round_ in rounds:
            rounds_by_trial[round_.number].append(round_)
    return [
        BoostedModel(_rounds_to_trees(rounds), shape.width, rounds[0].binning.missing)
        for rounds in rounds_by_trial
    ]


class _BoostingRound:
    """The trees one trial adds in one boosting round, stored as arrays indexed by class and node ID.

    Uses histogram subtraction: only the sibling with the smaller Hessian sum is aggregated, and the
    other's histogram is derived from the parent's.
    """

    def __init__(self, trial_idx: int, trial: Trial, classes: int, binning: Binning):
        self.number = trial_idx
        self._trial = trial
        self.binning = binning
        self.splits = np.zeros((classes, 2 ** trial.settings["max_depth"]), np.int32)
        self.values = np.zeros((classes, 2 * self.splits.shape[1]), np.float32)
        self._level_width = 1
        self._classes = np.arange(classes)
        self._nodes = np.ones(classes, int)
        self._parents: np.ndarray | None = None

    @property
    def n_wanted(self) -> int:
        return len(self._nodes)

    def request(self) -> Request:
        node_mask = np.zeros((len(self.splits), self._level_width), bool)
        node_mask[self._classes, self._nodes - self._level_width] = True
        return Request(
            self.number,
            self._trial.held_out,
            self.splits[:, : self._level_width],
            node_mask,
        )

    def decider(self) -> Decider:
        cells = self.binning.first_cell, self.binning.end_cell
        choose_splits = partial(
            _choose_splits,
            parents=self._parents,
            cells=cells,
            settings=self._trial.settings,
        )
        return Decider(self.n_wanted, choose_splits)

    def split(
        self, best_splits: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> None:
        """Apply the chosen splits to the current level and select the nodes that need histograms next."""
        settings = self._trial.settings
        classes = self._classes
        nodes = self._nodes
        if self._parents is not None:
            classes = np.tile(classes, 2)
            nodes = np.concatenate([nodes, nodes ^ 1])

        self.splits[classes, nodes] = best_splits
        for node_ids, (hessian, gradient) in (
            (nodes, left + right),
            (2 * nodes, left),
            (2 * nodes + 1, right),
        ):
            newton_step = -gradient / (hessian + settings["leaf_penalty"])
            self.values[classes, node_ids] = settings["learning_rate"] * newton_step

        self._level_width *= 2
        has_splittable_child = (
            np.maximum(left[0], right[0]) >= 2 * settings["min_curvature"]
        )
        parents = np.flatnonzero(
            (best_splits > 0)
            & has_splittable_child
            & (self._level_width < self.splits.shape[1])
        )
        # Match the order in which tasks return histograms: by class, then node.
        parents = parents[np.lexsort((nodes[parents], classes[parents]))]
        self._classes, self._parents = classes[parents], parents
        self._nodes = (2 * nodes + (right[0] < left[0]))[parents]

    def as_update(self) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Return the finished trees for ``add_trees``. Rows are routed left below a leaf, so its value is propagated down."""
        values = self.values[:, 1:2]
        while (width := values.shape[1]) < self._level_width:
            is_split = np.repeat(self.splits[:, width : 2 * width] > 0, 2, axis=1)
            values = np.where(
                is_split,
                self.values[:, 2 * width : 4 * width],
                np.repeat(values, 2, axis=1),
            )
        return (
            self.number,
            self._trial.held_out,
            self.splits[:, : self._level_width],
            values,
        )


def _grow_trees(rounds: Sequence[_BoostingRound], blocks: CachedBlocks) -> None:
    n_cells = max(int(round_.binning.slot_starts[-1]) for round_ in rounds) + 1
    # Sort by depth so that deep trials are distributed evenly across the split-finding tasks.
    rounds = sorted(rounds, key=lambda round_: round_.splits.size)
    with Decisions(blocks) as decisions:
        while active := {
            idx: round_ for idx, round_ in enumerate(rounds) if round_.n_wanted
        }:
            build_histograms = partial(
                sum_gradients,
                requests=[round_.request() for round_ in active.values()],
                n_cells=n_cells,
            )
            zero_histograms = np.zeros(
                (sum(round_.n_wanted for round_ in active.values()), n_cells, 2),
                np.int32,
            )
            chosen_splits = decisions.take(
                build_histograms,
                zero_histograms,
                {idx: round_.decider() for idx, round_ in active.items()},
            )
            for idx, round_ in active.items():
                round_.split(*chosen_splits[idx])


def _choose_splits(
    histograms: np.ndarray,
    above: np.ndarray | None,
    parents: np.ndarray | None,
    cells: tuple,
    settings: Mapping,
) -> tuple[tuple, np.ndarray]:
    """Return the best splits for the aggregated nodes followed by their siblings, and prefix sums for the next level."""
    # Per-node prefix sums of Hessians and gradients, so that summing any range of cells takes one subtraction.
    prefix_sums = (
        np.cumsum(histograms.transpose(2, 0, 1), axis=2, dtype=float) / GRADIENT_SCALE
    )
    if parents is not None:
        prefix_sums = np.concatenate(
            [prefix_sums, above[:, parents] - prefix_sums], axis=1
        )
    return _best_splits(prefix_sums, *cells, settings), prefix_sums


def _best_splits(
    prefix_sums: np.ndarray,
    first_cell: np.ndarray,
    end_cell: np.ndarray,
    settings: Mapping,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split (0 if none) and the Hessian and gradient sums of its left and right children."""
    total = prefix_sums[:, :, :1]
    right = prefix_sums.take(end_cell - 1, axis=2) - prefix_sums.take(
        first_cell - 1, axis=2
    )
    left = total - right

    def score(sums: np.ndarray) -> np.ndarray:
        return np.square(sums[1]) / (sums[0] + settings["leaf_penalty"])

    gain = (score(left) + score(right) - score(total)) * (
        np.minimum(left[0], right[0]) >= settings["min_curvature"]
    )
    # Split 0 keeps the node as a leaf, and is chosen unless another split's gain exceeds MIN_GAIN.
    gain[:, 0] = MIN_GAIN
    best_splits = gain.argmax(axis=1)
    nodes = np.arange(len(gain))
    return best_splits, left[:, nodes, best_splits], right[:, nodes, best_splits]


def _rounds_to_trees(rounds: Sequence[_BoostingRound]) -> TreeEnsemble:
    classes = len(rounds[0].splits)
    binning = rounds[0].binning
    values = np.concatenate([round_.values for round_ in rounds])
    splits = np.concatenate(
        [np.hstack([round_.splits, np.zeros_like(round_.splits)]) for round_ in rounds]
    )
    node_ids = np.arange(splits.shape[1])
    tree, node = np.nonzero((node_ids == 1) | (splits[:, node_ids // 2] > 0))
    split = splits[tree, node]
    scores = np.zeros((len(node), classes))
    scores[np.arange(len(node)), tree % classes] = values[tree, node]
    slot = np.where(split > 0, binning.slot[split], LEAF)
    return TreeEnsemble(
        tree, node, slot, binning.threshold[split], binning.missing_left[split], scores
    )


def _validate_settings(settings: Mapping) -> None:
    if not 1 <= settings["max_depth"] <= settings["depth_limit"]:
        raise ValueError(
            f"max_depth must lie between 1 and the depth_limit of {settings['depth_limit']}"
        )
    if min(settings["rounds"], settings["max_bins"], settings["leaf_penalty"]) <= 0:
        raise ValueError("rounds, max_bins and leaf_penalty must be positive")


def _losses_by_round(
    batches: Iterator[pa.RecordBatch], walker: TreeTraverser, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["group"].dictionary_encode(null_encoding="encode")
        for group_idx, group in enumerate(groups.dictionary):
            rows = batch.filter(groups.indices.to_numpy() == group_idx)
            label_indices = rows["label"].to_numpy(), np.arange(rows.num_rows)
            cumulative_scores = walker.running_scores(feature_matrix(rows["x"], width))
            losses = [rows.num_rows * np.log(walker.classes)]
            for margins in islice(
                cumulative_scores, walker.classes - 1, None, walker.classes
            ):
                losses.append(-np.log(softmax(margins, axis=0)[label_indices]).sum())
            yield pa.record_batch(
                {
                    "group": pa.repeat(group, len(losses)),
                    "round_no": np.arange(len(losses), dtype=np.int32),
                    "n_rows": np.full(len(losses), rows.num_rows),
                    "loss": losses,
                }
            )
