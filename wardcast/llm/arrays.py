"""Executor-side NumPy helpers for ragged arrays, run boundaries and 64-bit hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of size ``width`` by repeated doubling.

    Each input value already represents a window of size ``covered``.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = mix64(values[:-step] * GOLDEN_RATIO_64 + values[step:])
        covered += step
    return values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of size ``width``."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals and return them sorted. Adjacent intervals are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    return np.append(starts[:1], starts[1:][is_disjoint]), np.append(
        ends[:-1][is_disjoint], ends[-1:]
    )


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An element over the limit gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The values must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(group_ids, minlength=n_groups)).astype(np.int32),
        values,
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, weight: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to a total ``weight`` of about ``limit`` per batch, without splitting groups."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(rows[key].to_numpy()))
        pending = [rows[group_starts[-1] :]]
        for chunk in bounded_slices(
            segment_sums(
                rows[weight].to_numpy()[: group_starts[-1]], np.diff(group_starts)
            ),
            limit,
        ):
            yield rows[group_starts[chunk.start] : group_starts[chunk.stop]]
    yield from pending


class HashIndex:
    """The build side of a join on 64-bit hashes, optimized for probes that rarely match."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(26, len(hashes).bit_length() + 6)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def join(
        self, probes: np.ndarray, max_pairs: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, build indices) for all matching hashes, in chunks of about ``max_pairs`` pairs."""
        candidates = np.flatnonzero(
            self._occupied.take((probes >> self._shift).view(np.int64))
        )
        match_starts = self._sorted.searchsorted(probes[candidates])
        match_counts = (
            self._sorted.searchsorted(probes[candidates], "right") - match_starts
        )
        for chunk in bounded_slices(match_counts, max_pairs):
            yield np.repeat(candidates[chunk], match_counts[chunk]), self._order[
                concat_ranges(match_starts[chunk], match_counts[chunk])
            ]
