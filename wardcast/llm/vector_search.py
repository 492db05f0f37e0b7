"""Exact top-k search by integer inner product, using score-at-a-time traversal of an impact-ordered index.

Each dimension has a posting list, split into segments of rows with the same quantised value. A query
processes segments in descending order of impact, the magnitude of their score contribution. It terminates
early once upper bounds have pruned all but a few candidates, which are then rescored exactly.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardcast.llm.arrays import bounded_slices, run_start_mask
from wardcast.llm.tables import read_corpus_table
from wardcast.session import distribute_package

# Approximate number of vector components in the index shard and the query block that each task holds.
SHARD_COMPONENTS = 1 << 20
QUERY_BLOCK_COMPONENTS = 1 << 21

IMPACT_LEVELS = 31

LARGEST_LONG = 2**63 - 1

# An inner product cannot overflow int64 while the product of the two norms is below this.
_SAFE_PRODUCT = 9e18
_STEPS = 8
_RESCORED_SHARE = 1 / 8
_ROUNDING = 1e-9

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


class ImpactIndex:
    """An impact-ordered inverted index over vectors, which must have unique ids and be sorted by ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._lengths = np.linalg.norm(vectors, axis=1)
        # Give outlier rows extra levels, otherwise they would cause all other rows to quantise to zero.
        max_abs = np.abs(vectors.astype(float)).max(axis=1)
        step = max(
            1.0,
            np.ceil(
                min(max_abs.max(), 2 * np.quantile(max_abs, 0.99, method="lower"))
                / IMPACT_LEVELS
            ),
        )
        quantised = np.rint(vectors / step) * step
        self._errors = (
            np.linalg.norm(vectors - quantised, axis=1) + _ROUNDING * self._lengths
        )
        dimensions, rows = np.nonzero(quantised.T)
        values = quantised[rows, dimensions]
        order = np.lexsort((values, -np.abs(values), dimensions))
        dimensions = dimensions[order]
        values = values[order]
        segment_starts = np.flatnonzero(run_start_mask(dimensions, values))
        self._segments = np.split(rows[order], segment_starts[1:])
        self._dimensions = dimensions[segment_starts]
        self._values = values[segment_starts]
        self._sizes = np.diff(segment_starts, append=len(rows))
        # The drop in a posting list's largest remaining absolute value after each segment is processed.
        has_next = np.append(~run_start_mask(self._dimensions), False)[1:]
        self._falls = (
            np.abs(self._values) - np.abs(np.roll(self._values, -1)) * has_next
        )

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows, breaking ties by the smaller id."""
        candidates, _ = self.possible_members(
            query, k, np.flatnonzero(self._ids != excluded_id)
        )
        scores = self._scores(candidates, query)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self._ids[candidates[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the candidate rows that may still be in the top ``k``, and the number of postings scanned.

        A row's score can increase by at most the impact of each list's next segment plus its quantisation
        error. The row is pruned if this upper bound is below the exact scores of ``k`` other rows.
        """
        weights = query[self._dimensions]
        impacts = weights * self._values
        order = np.argsort(-np.abs(impacts), kind="stable")[: np.count_nonzero(impacts)]
        bound_drops = (np.abs(weights) * self._falls)[order]
        accumulators = self._errors * np.linalg.norm(query)
        n_postings = 0
        for batch in bounded_slices(self._sizes[order], self._sizes.sum() // _STEPS):
            if len(candidates) <= max(k, _RESCORED_SHARE * len(self._ids)):
                break
            segments = order[batch]
            postings = np.concatenate(
                [self._segments[segment] for segment in segments.tolist()]
            )
            np.add.at(
                accumulators,
                postings,
                np.repeat(impacts[segments], self._sizes[segments]),
            )
            n_postings += len(postings)
            partial_scores = accumulators[candidates]
            top_rows = candidates[np.argpartition(partial_scores, -k)[-k:]]
            upper_bounds = np.maximum(
                partial_scores + bound_drops[batch.stop :].sum() * (1 + _ROUNDING),
                -LARGEST_LONG,
            )
            candidates = candidates[upper_bounds >= self._scores(top_rows, query).min()]
        return candidates, n_postings

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Any that may overflow use arbitrary precision and are clamped to int64."""
        scores = self._vectors[rows] @ query
        may_overflow = self._lengths[rows] * np.linalg.norm(query) >= _SAFE_PRODUCT
        if may_overflow.any():
            exact_scores = self._vectors[rows[may_overflow]].astype(
                object
            ) @ query.astype(object)
            scores[may_overflow] = np.clip(exact_scores, -LARGEST_LONG, LARGEST_LONG)
        return scores


def quantise(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down, clamping to int64. Non-finite components become null."""

    def to_fixed_point(component: Column) -> Column:
        value = component.cast("double")
        saturated = when(
            F.abs(value) < math.inf,
            when(value > 0, LARGEST_LONG).otherwise(-LARGEST_LONG),
        )
        return when(F.abs(value * scale) < 2.0**63, floor(value * scale)).otherwise(
            saturated
        )

    return transform(vector, to_fixed_point)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_components: int = SHARD_COMPONENTS,
    query_block_components: int = QUERY_BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Ties are broken by the smaller id,
    and ``exclude_own`` skips the row with the query's id. Shorter vectors, including empty ones, are
    zero-padded, and rows are deduplicated by id. Rows with a null id, vector or component are dropped.
    Scores that overflow int64 are clamped to +/- ``LARGEST_LONG``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_package(vectors.sparkSession)
    vectors, n_shards = _hash_partition(vectors, "shard", shard_components)
    queries, n_blocks = _hash_partition(queries, "block", query_block_components)
    shards = vectors.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    blocks = queries.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    top_k_per_shard = (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, exclude_own),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_k_per_shard.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _hash_partition(
    df: DataFrame, partition_col: str, components_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a partition column derived from the id's hash, and the number of partitions."""
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    n_partitions = (
        1
        + (df.agg(F.sum(array_size("vector") + 1)).first()[0] or 0)
        // components_per_partition
    )
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )
    return (
        valid_df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(shard) and len(query_block):
        width = max(1, pc.max(pc.list_value_length(shard["vector"])).as_py())
        index = ImpactIndex(*_to_matrix(shard, width))
        for query_id, query in zip(*_to_matrix(query_block, width)):
            ids, scores = index.search(query, k, query_id if exclude_own else None)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, truncated or zero-padded to ``width``."""
    vectors = pc.list_slice(table["vector"], 0, width)
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, matrix[first_indices]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product (8 fractional bits)."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_k(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, exclude_own=True
    )
