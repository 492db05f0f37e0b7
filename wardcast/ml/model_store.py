"""Load stored models. Models are sent to every task, so their structure and size are validated before collecting."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, format_string, when

from wardcast.ml.base import Classifier
from wardcast.ml.boosting import BoostedModel
from wardcast.ml.forest import ForestModel
from wardcast.ml.logistic import LinearModel
from wardcast.ml.trees import from_table, with_subtree_totals
from wardcast.sources.stored_table import StoredTable

# Default for ``max_parts``, the maximum number of tree nodes or weights to collect (a few hundred megabytes).
MAX_MODEL_PARTS = 5_000_000

_SPLIT_NODES_SQL = "filter(nodes, n -> n.scores IS NULL)"
_LEAF_NODES_SQL = "filter(nodes, n -> n.scores IS NOT NULL)"
_CHILD_IDS_SQL = (
    f"flatten(transform({_SPLIT_NODES_SQL}, n -> array(2L * n.node, 2L * n.node + 1)))"
)


def read_linear_models(
    rows: DataFrame, classes: int, width: int, max_parts: int = MAX_MODEL_PARTS
) -> dict[str, LinearModel]:
    """Read linear models, keyed by name, from a DataFrame with ``model``, ``intercepts`` and ``weights`` columns."""
    constraints = {
        f"needs {classes} finite intercepts": _finite_array_condition(
            "intercepts", classes
        ),
        f"needs {classes} lists of {width} finite weights": (
            f"size(weights) = {classes} AND forall(weights, list -> {_finite_array_condition('list', width)})"
        ),
    }
    models = _collect_validated(
        rows, "model", constraints, str(classes * (width + 1)), max_parts
    ).to_pylist()
    return {
        row["model"]: LinearModel(row["intercepts"], row["weights"]) for row in models
    }


def read_boosted_model(
    rows: DataFrame,
    classes: int,
    width: int,
    missing: float,
    max_parts: int = MAX_MODEL_PARTS,
) -> BoostedModel:
    """Read a boosted tree model from a DataFrame with ``tree_id`` and ``nodes`` columns."""
    split_constraints = {
        "needs missing_left in each split": f"forall({_SPLIT_NODES_SQL}, n -> isnotnull(n.missing_left))"
    }
    return BoostedModel(
        from_table(
            _collect_validated_trees(
                rows, classes, width, split_constraints, max_parts
            ),
            classes,
        ),
        width,
        missing,
    )


def read_forest_model(
    rows: DataFrame, classes: int, width: int, max_parts: int = MAX_MODEL_PARTS
) -> ForestModel:
    """Read a random forest from a DataFrame with ``tree_id`` and ``nodes`` columns."""
    leaf_constraints = {
        "needs row counts in each leaf": f"forall({_LEAF_NODES_SQL}, n -> array_min(n.scores) >= 0 AND array_max(n.scores) > 0)"
    }
    trees = from_table(
        _collect_validated_trees(rows, classes, width, leaf_constraints, max_parts),
        classes,
    )
    return ForestModel(with_subtree_totals(trees), width)


def load_model(
    spark: SparkSession, path: str, max_parts: int = MAX_MODEL_PARTS
) -> Classifier:
    """Load a model of any kind that was saved with its ``store`` method."""
    model_df = StoredTable(spark, path).read()
    metadata = model_df.drop("nodes", "weights").first()
    if metadata.model == BoostedModel.kind:
        return read_boosted_model(
            model_df, metadata.classes, metadata.width, metadata.missing, max_parts
        )
    if metadata.model == ForestModel.kind:
        return read_forest_model(model_df, metadata.classes, metadata.width, max_parts)
    return read_linear_models(model_df, metadata.classes, metadata.width, max_parts)[
        metadata.model
    ]


def _collect_validated_trees(
    rows: DataFrame,
    classes: int,
    width: int,
    extra_constraints: dict[str, str],
    max_parts: int,
) -> pa.Table:
    constraints = {
        "needs exactly a root and the two children of each split": (
            f"array_min(nodes.node) = 1 AND array_sort(nodes.node) = array_sort(array(1L) || {_CHILD_IDS_SQL})"
        ),
        f"needs a slot below {width} and a threshold in each split": (
            f"forall({_SPLIT_NODES_SQL}, n -> n.slot >= 0 AND n.slot < {width} AND n.threshold <= double('inf'))"
        ),
        f"needs {classes} finite scores in each leaf": f"forall({_LEAF_NODES_SQL}, n -> {_finite_array_condition('n.scores', classes)})",
    }
    trees = _collect_validated(
        rows.select("tree_id", "nodes"),
        "tree_id",
        constraints | extra_constraints,
        "size(nodes)",
        max_parts,
    )
    if trees.num_rows == 0:
        raise ValueError("the model has no trees")
    return trees


def _collect_validated(
    rows: DataFrame,
    id_col: str,
    constraints: dict[str, str],
    size_expr: str,
    max_parts: int,
) -> pa.Table:
    """Collect the rows to Arrow, raising if any violates a SQL constraint or their total size exceeds ``max_parts``."""
    error_cols = [
        when(
            expr(f"({condition}) IS NOT TRUE"),
            format_string(f"{id_col} %s {message}", id_col),
        )
        for message, condition in constraints.items()
    ]
    error, n_parts = rows.agg(
        F.min(coalesce(*error_cols)), F.sum(expr(size_expr))
    ).first()
    if error:
        raise ValueError(f"malformed model: {error}")
    if (n_parts or 0) > max_parts:
        raise ValueError(
            f"{n_parts} nodes or weights are too many to send to every task"
        )
    return rows.toArrow()


def _finite_array_condition(array_expr: str, length: int) -> str:
    return f"size({array_expr}) = {length} AND forall({array_expr}, x -> abs(x) < double('inf'))"
