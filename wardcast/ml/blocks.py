"""Training examples cached as blocks of NumPy arrays for iterative estimators.

Each pass sends the current models to the executors and aggregates one array of statistics, whose size
depends only on the models. These passes are the only code that uses RDDs: boosting runs hundreds of them,
and the DataFrame API would repeat query planning for each one.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wardcast.functions.vectors import get_packing
from wardcast.session import distribute_package
from wardcast.sources import folders

MAX_BLOCK_ROWS = 32_000

# Below the minimum, a task's statistics cost more than its input rows; the maximum keeps tasks short.
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 500_000

# Up to this many partial sums are collected directly. Beyond that, large sums are first reduced on executors.
FEW_PARTITIONS = 4
_LARGE_SUM_BYTES = 1 << 20

_MERGE_FAN_IN = 16
_CHECKPOINT_INTERVAL = 10


class Block:
    """A batch of training examples. Binary (0/1) features, which are the majority, are bit-packed."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, folds: np.ndarray):
        self.labels, self.folds = labels, folds
        self._is_number = ((features != 0) & (features != 1)).any(axis=0)
        self._numbers = features[:, self._is_number]
        self._ones = np.packbits(features == 1, axis=1)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self.labels, self.folds, self._numbers, self._ones)
        )

    def features(self) -> np.ndarray:
        matrix = np.unpackbits(self._ones, axis=1, count=len(self._is_number)).astype(
            float
        )
        matrix[:, self._is_number] = self._numbers
        return matrix

    def with_intercept(self, rows: np.ndarray) -> np.ndarray:
        """Return the feature matrix for the given rows, with an intercept column of ones appended."""
        matrix = np.unpackbits(
            self._ones[rows], axis=1, count=len(self._is_number) + 1
        ).astype(float)
        matrix[:, np.flatnonzero(self._is_number)], matrix[:, -1] = (
            self._numbers[rows],
            1,
        )
        return matrix

    def slots(self) -> Iterator[np.ndarray]:
        """Yield one feature column at a time, using far less memory than ``features``."""
        numeric_columns = iter(self._numbers.T)
        for slot, is_numeric in enumerate(self._is_number):
            yield (
                next(numeric_columns)
                if is_numeric
                else (self._ones[:, slot // 8] >> 7 - slot % 8 & 1).astype(float)
            )

    def value_counts(
        self, groups: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature, yield a sorted array covering all its values, and their counts per row group."""
        bits = np.unpackbits(self._ones, axis=1, count=len(self._is_number))
        n_ones = np.array([bits[rows].sum(axis=0, dtype=np.uint32) for rows in groups])
        binary_counts = np.stack(
            [np.array([[len(rows)] for rows in groups]) - n_ones, n_ones], axis=2
        )
        numeric_columns = iter(self._numbers.T)
        for slot, is_numeric in enumerate(self._is_number):
            if is_numeric:
                # Adding zero normalises -0.0 to 0.0.
                values = next(numeric_columns) + 0.0
                distinct = np.unique(values)
                cumulative_counts = [
                    np.sort(values.take(rows)).searchsorted(distinct, side="right")
                    for rows in groups
                ]
                yield distinct, np.diff(cumulative_counts, prepend=0)
            else:
                yield np.array([0.0, 1.0]), binary_counts[:, slot]


def feature_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Null elements become NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )


def unpack_one_hot(vectors: np.ndarray, packing: Sequence[int]) -> np.ndarray:
    """Expand packed category indices into one-hot columns. Unpacked input is returned unchanged."""
    if not packing:
        return vectors
    is_index = np.array(packing) > 0
    offsets = np.cumulative_sum(np.maximum(packing, 1), include_initial=True)
    matrix = np.zeros((len(vectors), offsets[-1]))
    slots = offsets[:-1] + np.where(is_index, vectors, 0).astype(int)
    np.put_along_axis(matrix, slots, np.where(is_index, 1, vectors), axis=1)
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def choose_partition_count(n_rows: int, n_cores: int) -> int:
    """Choose a number of equally sized partitions that avoids idle cores in the last wave of tasks."""
    parallelism = max(2, min(n_cores, n_rows // MIN_PARTITION_ROWS))
    return parallelism * max(1, math.ceil(n_rows / (parallelism * MAX_PARTITION_ROWS)))


def sort_deterministically(examples: DataFrame) -> DataFrame:
    """Sort within partitions so that a lost block is recomputed with the same rows in the same order."""
    return examples.sortWithinPartitions(
        xxhash64("features"), "label", "fold", "features"
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two partial sums, upcasting integers to int64 to avoid overflow across many blocks."""
    return np.add(left, right, dtype=np.result_type(left, np.int64))


class CachedBlocks:
    """An RDD of blocks that is cached once and aggregated repeatedly.

    An estimator can maintain per-block state, plus a summary of that state for passes to read. Updates
    re-cache only the state and summary, and only the state is checkpointed periodically. Lost partitions
    are recomputed.
    """

    def __init__(self, examples: DataFrame, width: int):
        self._spark = examples.sparkSession
        distribute_package(self._spark)
        serialise = partial(
            _serialise_blocks,
            width=width,
            packing=get_packing(examples),
            size=MAX_BLOCK_ROWS,
        )
        serialised_df = examples.mapInArrow(serialise, "block binary")
        self._blocks = _cache(
            serialised_df.rdd.map(lambda row: cloudpickle.loads(row.block))
        )
        self._states: RDD | None = None
        self._read = self._blocks
        self._changing: list[RDD] = []
        self._outdated: list[RDD] = []
        self._detached: list[RDD] = []
        self._checkpoints: list[str] = []
        self.n_partitions = self._blocks.getNumPartitions()
        self._n_updates = 0

    def total(
        self, measure: Callable, empty: object, combine: Callable = add
    ) -> object:
        """Aggregate ``measure`` over all blocks, first within partitions and then with a tree reduce.

        After ``update`` has been called, ``measure`` receives a ``(block, state summary)`` pair.
        """
        merge = partial(_merge, combine)
        sums = self.partial_sums(measure, combine)
        n_sums = self.n_partitions
        is_large = n_sums > FEW_PARTITIONS and _is_large(empty, n_sums)
        while n_sums > (1 if is_large else _MERGE_FAN_IN):
            n_sums = math.ceil(n_sums / _MERGE_FAN_IN)
            keyed_sums = sums.mapPartitionsWithIndex(
                partial(_key_by_group, n_groups=n_sums)
            )
            sums = keyed_sums.reduceByKey(merge, n_sums, int).values()
        result = reduce(merge, sums.collect(), None)
        self.end_pass()
        return empty if result is None else result

    def partial_sums(self, measure: Callable, combine: Callable = add) -> RDD:
        """Aggregate ``measure`` per partition (None if empty). Call ``end_pass`` after evaluating the result."""
        return self._read.mapPartitions(
            partial(_measure_partition, measure, partial(_merge, combine))
        )

    def by_partition(self, func: Callable[[int, Iterator], Iterator]) -> RDD:
        """Apply ``func`` to each partition's index and blocks. Call ``end_pass`` after evaluating the result."""
        return self._read.mapPartitionsWithIndex(func)

    def end_pass(self) -> None:
        """Unpersist the blocks and states superseded by this pass."""
        while self._outdated:
            self._outdated.pop().unpersist()

    def convert(self, transform: Callable[[list[Block]], object]) -> None:
        """Lazily replace each run of blocks, up to ``MAX_BLOCK_ROWS`` rows in total, with ``transform(run)``."""
        self.regroup(
            lambda run: [transform(run)], partial(_fits_block_size, size=MAX_BLOCK_ROWS)
        )

    def regroup(
        self,
        transform: Callable[[list[Block]], Iterable],
        fits: Callable[[list[Block]], bool],
    ) -> None:
        """Like ``convert``, but ``fits`` limits the size of a run, and ``transform`` may return multiple blocks."""
        self._outdated.append(self._blocks)
        self._read = self._blocks = _cache(
            self._blocks.mapPartitions(
                partial(_group_consecutive_blocks, fits=fits)
            ).flatMap(transform)
        )

    def detach(self) -> None:
        """Checkpoint the blocks so tasks don't carry the input's query plan and metrics. Call before a pass reads them."""
        folders.enable_checkpoints(self._spark)
        self._blocks.checkpoint()
        self._detached.append(self._blocks)

    def update(
        self,
        update_state: Callable[[object, object], object],
        summarise: Callable[[object], object],
    ) -> None:
        """Set each block's state to ``update_state(block, state)`` during the next pass. The initial state is None."""
        if self._states is None:
            states = self._blocks.map(lambda block: update_state(block, None))
        else:
            self._note_checkpoint()
            states = self._blocks.zip(self._states).map(
                lambda pair: update_state(*pair)
            )
        self._states = _cache(states)
        self._n_updates += 1
        if self._n_updates % _CHECKPOINT_INTERVAL == 0:
            folders.enable_checkpoints(self._spark)
            self._states.checkpoint()
        summaries = _cache(self._states.map(summarise))
        self._outdated += self._changing
        self._changing, self._read = [self._states, summaries], self._blocks.zip(
            summaries
        )

    def close(self) -> None:
        """Unpersist all cached RDDs and delete their checkpoints."""
        self._note_checkpoint()
        self._checkpoints += [
            rdd.getCheckpointFile() for rdd in self._detached if rdd.isCheckpointed()
        ]
        for rdd in (*self._outdated, *self._changing, self._blocks):
            rdd.unpersist()
        self._remove_checkpoints()

    def _note_checkpoint(self) -> None:
        if self._states is not None and self._states.isCheckpointed():
            self._remove_checkpoints()
            self._checkpoints.append(self._states.getCheckpointFile())

    def _remove_checkpoints(self) -> None:
        """Delete only the checkpoints written by this instance."""
        while self._checkpoints:
            fs, checkpoint_path = folders.resolve_hadoop_path(
                self._spark, self._checkpoints.pop()
            )
            fs.delete(checkpoint_path, True)


@contextmanager
def cached_blocks(examples: DataFrame, width: int) -> Iterator[CachedBlocks]:
    """Cache ``features``, ``label`` and ``fold`` as blocks, releasing them when the context exits."""
    blocks = CachedBlocks(examples, width)
    try:
        yield blocks
    finally:
        blocks.close()


def _is_large(sums: object, n_sums: int) -> bool:
    """Check if partial sums exceed the size threshold. Integer sums are order-independent, so use their total size."""
    return (
        isinstance(sums, np.ndarray)
        and sums.nbytes * (n_sums if sums.dtype.kind == "i" else 1) > _LARGE_SUM_BYTES
    )


def _cache(blocks: RDD) -> RDD:
    """Persist with a serialiser batch size of 1. Otherwise ``zip`` would reserialise both RDDs on every pass."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _serialise_blocks(
    batches: Iterator[pa.RecordBatch], width: int, packing: Sequence[int], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            rows = batch.slice(start, size)
            features = unpack_one_hot(
                feature_matrix(rows["features"], len(packing) or width), packing
            )
            block = Block(features, rows["label"].to_numpy(), rows["fold"].to_numpy())
            yield pa.record_batch({"block": [cloudpickle.dumps(block)]})


def _fits_block_size(run: Sequence[Block], size: int) -> bool:
    return sum(len(block.labels) for block in run) <= size


def _group_consecutive_blocks(
    blocks: Iterator[Block], fits: Callable[[list[Block]], bool]
) -> Iterator[list[Block]]:
    run = []
    for block in blocks:
        if run and not fits([*run, block]):
            yield run
            run = []
        run.append(block)
    if run:
        yield run


def _measure_partition(measure: Callable, merge: Callable, blocks: Iterator) -> list:
    exempt_modules_from_collection()
    return [reduce(merge, map(measure, blocks), None)]


@cache
def exempt_modules_from_collection() -> None:
    """Freeze live objects. Python workers run GC after every task, and scanning modules takes longer than a short pass."""
    gc.collect()
    gc.freeze()


def _key_by_group(task: int, sums: Iterator, n_groups: int) -> list[tuple[int, object]]:
    return [(task % n_groups, partial_sum) for partial_sum in sums]


def _merge(combine: Callable, left: object, right: object) -> object:
    if left is None or right is None:
        return right if left is None else left
    return combine(left, right)
