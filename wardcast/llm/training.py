"""Shared training utilities for the text classifiers: bounded stratified sampling, sparse features and L-BFGS."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from wardcast.functions.draws import hash_uniform
from wardcast.llm.arrays import segment_sums, run_start_mask
from wardcast.llm.texts import to_valid_utf8
from wardcast.ml.quasi_newton import minimise
from wardcast.sources.scratch import ScratchDir

MAX_CLASSES = 100


class Sample(NamedTuple):
    """Labelled texts. ``labels`` index into the sorted ``classes``; ``weights`` restore the true class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    classes: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_examples`` untruncated texts within ``max_bytes``, balanced by ``label`` where possible.

    The inputs are joined on ``doc_id``. Rows with a null id or label are dropped, and texts are deduplicated
    per label. Sampling is hash-based, so it does not depend on partitioning or task retries.
    """
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    valid_labels = labels.select("doc_id", col("label").cast("long")).dropna()
    metadata = texts.select(
        "doc_id", "digest", octet_length("text").alias("n_bytes")
    ).join(valid_labels, "doc_id")
    with ScratchDir(docs.sparkSession, "labelled-sample") as scratch:
        deduped = scratch.store(
            metadata.groupBy("digest", "n_bytes", "label").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        class_sizes = dict(
            deduped.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
        )
        if len(class_sizes) > MAX_CLASSES:
            raise ValueError(f"there are more than {MAX_CLASSES} different labels")
        class_size = coalesce(
            *[when(col("label") == label, n) for label, n in class_sizes.items()],
            lit(0),
        )
        sort_key = hash_uniform(["digest"], "labelled sample", 0) * class_size
        sampled = (
            deduped.filter(col("n_bytes") <= max_bytes)
            .orderBy(sort_key, "digest", "label")
            .limit(max_examples)
            .toArrow()
        )
    sampled = sampled.filter(np.cumsum(sampled["n_bytes"].to_numpy()) <= max_bytes)

    sampled_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sampled)), ["doc_id", "digest"]
    )
    table = (
        sampled_texts.select("digest", "label", "text")
        .dropDuplicates(["digest", "label"])
        .toArrow()
    )
    table = table.sort_by([("digest", "ascending"), ("label", "ascending")])
    classes, class_indices, n_sampled = np.unique(
        table["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = (np.array([class_sizes[label] for label in classes]) / n_sampled)[
        class_indices
    ]
    return Sample(
        table["text"].combine_chunks(),
        class_indices,
        weights / max(1, weights.sum()),
        classes,
    )


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: the number of entries per row, and each entry's column index and value."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        keys = np.sort(rows << 32 | columns)
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        return cls(
            np.bincount(keys[run_starts] >> 32, minlength=n_rows),
            keys[run_starts] & 0xFFFFFFFF,
            counts,
        )

    @classmethod
    def stacked(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        return cls(*map(np.concatenate, zip(*matrices)))

    def divided(self, row_divisors: np.ndarray) -> "SparseRows":
        return self._replace(
            values=self.values
            / np.repeat(row_divisors.astype(np.float32), self.lengths)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return segment_sums(self.values * vector.take(self.columns), self.lengths)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(vector, self.lengths), n_columns
        )


def descend(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS on ``objective``, which returns a value and gradient, and return the final parameters."""
    optimiser = minimise(
        initial_params, np.zeros(len(initial_params)), max_steps, tolerance=1e-7
    )
    params = next(optimiser)
    try:
        while True:
            params = optimiser.send(objective(params))
    except StopIteration as stop:
        return stop.value[0]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
