"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays.

Induced sorting scans the array while filling slots ahead of the cursor. This implementation processes all
slots up to the next unfilled one as a batch, which matches the sequential order and vectorises in NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardcast.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges

# Suffix 0 has no predecessor, so 0 doubles as the marker for a slot that a scan should skip.
_UNFILLED = -1
_MIN_STEP, _MAX_STEP = 48, 1 << 14
_MAX_SYMBOLS_PER_BATCH = 1 << 22


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be 0, and all others positive."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    sorter = _InducedSorter(symbols.astype(np.int32, copy=False))
    lms_positions = sorter.leftmost_smaller
    initial_order = sorter.induce(
        lms_positions[_stable_argsort(sorter.symbols[lms_positions])]
    )
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    order = lms_index.take(initial_order)
    order = order.take(np.flatnonzero(order >= 0))
    names = sorter.name_substrings(order)
    if names[order[-1]] + 1 < len(names):
        order = suffix_array(names)
    return sorter.induce(lms_positions[order])


class _InducedSorter:
    """SA-IS state for a text, with each suffix classified as S-type (smaller than the next) or L-type (larger)."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        run_ends = np.append(
            np.flatnonzero(symbols[:-1] != symbols[1:]), len(symbols) - 1
        )
        is_s_type = np.repeat(
            np.append(symbols[:-1] < symbols[1:], True)[run_ends],
            np.diff(run_ends, prepend=-1),
        )
        self.leftmost_smaller = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

        # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
        n_symbols = int(symbols.max()) + 1
        sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * n_symbols)
        self._bucket_bounds = lengths_to_offsets(sizes)[::2]
        self._larger_slots = np.repeat(
            np.tile(np.array([_UNFILLED, 0], np.int32), n_symbols), sizes
        )
        # The bucket of each suffix's predecessor if the scan should induce it, otherwise -1. The second
        # scan runs right to left, so it indexes buckets and slots from the end.
        self._larger_before = np.append(
            np.int32(-1), ((symbols + 1) * ~is_s_type - 1)[:-1]
        )
        self._smaller_before = np.append(
            np.int32(-1), ((n_symbols - symbols) * is_s_type - 1)[:-1]
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted leftmost S-type (LMS) suffixes."""
        order = self._larger_slots.copy()
        buckets = self.symbols[sorted_lms]
        cum_lms_counts = np.cumsum(
            np.bincount(buckets, minlength=len(self._bucket_bounds) - 1)
        )
        order[
            (self._bucket_bounds[1:] - cum_lms_counts)[buckets]
            + np.arange(len(sorted_lms))
        ] = sorted_lms
        _scan(order, self._bucket_bounds[:-1].copy(), self._larger_before)

        order = (order | ~self._larger_slots)[::-1].copy()
        order[-1] = len(order) - 1
        _scan(order, len(order) - self._bucket_bounds[:0:-1], self._smaller_before)
        return order[::-1]

    def name_substrings(self, order: np.ndarray) -> np.ndarray:
        """Name each LMS substring by its dense rank in the sorted ``order``, so equal substrings share a name."""
        starts = self.leftmost_smaller[order]
        lengths = (
            np.diff(self.leftmost_smaller, append=len(self.symbols) - 1)[order] + 1
        )
        same_len = np.flatnonzero(lengths[1:] == lengths[:-1])
        idx = concat_ranges(starts[same_len], lengths[same_len])
        shifts = np.repeat(np.diff(starts)[same_len], lengths[same_len])
        is_new = np.ones(len(order) - 1, bool)
        is_new[same_len] = segment_sums(
            self.symbols.take(idx) != self.symbols.take(idx + shifts), lengths[same_len]
        )
        names = np.empty(len(order), np.int32)
        names[order] = lengths_to_offsets(is_new)
        return names


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _scan(
    order: np.ndarray, bucket_heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``order`` in place, inserting each suffix's predecessor into the next free slot of its bucket."""
    indices = np.arange(_MAX_STEP)
    memory_views = list(map(memoryview, (order, bucket_heads, prev_buckets)))
    cursor, lookahead = 0, _MIN_STEP
    while cursor < len(order):
        suffixes = order[cursor : cursor + lookahead]
        gap = suffixes.argmin()
        if suffixes[gap] == _UNFILLED:
            suffixes = suffixes[:gap]
        lookahead = min(_MAX_STEP, _MIN_STEP + lookahead // 2 + 2 * len(suffixes))
        if len(suffixes) < _MIN_STEP:
            _scan_sequentially(*memory_views, cursor)
            cursor += _MIN_STEP
            continue

        cursor += len(suffixes)
        sort_keys = prev_buckets.take(suffixes) * np.int64(_MAX_STEP)
        sort_keys += indices[: len(suffixes)]
        sort_keys = sort_keys.compress(sort_keys >= 0)
        sort_keys.sort()
        buckets = sort_keys // _MAX_STEP
        slots = (
            bucket_heads[buckets]
            - buckets.searchsorted(buckets)
            + indices[: len(sort_keys)]
        )
        # When a bucket index is repeated, NumPy keeps the last assigned value.
        bucket_heads[buckets] = slots + 1
        order[slots] = suffixes[sort_keys & _MAX_STEP - 1] - 1


def _scan_sequentially(
    order: memoryview, bucket_heads: memoryview, prev_buckets: memoryview, start: int
) -> None:
    """Scan a few slots in a scalar loop, which is faster when each slot fills the next, as in periodic text."""
    for suffix in order[start : start + _MIN_STEP]:
        if (bucket := prev_buckets[suffix]) >= 0:
            order[bucket_heads[bucket]] = suffix - 1
            bucket_heads[bucket] += 1


def permuted_common_prefixes(
    symbols: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their longest common prefix (LCP) length, in text order.

    If both are preceded by the same symbol, the LCP is one less than at the previous position (Kärkkäinen,
    Manzini and Puglisi, 2009), so only the remaining, irreducible positions are compared.
    """
    predecessors = np.empty(len(order), np.int32)
    predecessors[order] = np.roll(order, 1)
    prev_symbols = np.roll(symbols, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))
    match_ends = np.zeros(len(order), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum(
        np.maximum.accumulate(match_ends) - np.arange(len(order)), 0
    )


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes, widening the comparison window as fewer pairs remain."""
    padded = np.append(symbols, np.zeros(_MAX_STEP, symbols.dtype))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    width = 4
    while len(active_pairs):
        width = min(
            4 * width, _MAX_STEP, max(16, _MAX_SYMBOLS_PER_BATCH // len(active_pairs))
        )
        windows = sliding_window_view(padded, width)
        offsets = lengths[active_pairs]
        mismatches = (
            windows[left[active_pairs] + offsets]
            != windows[right[active_pairs] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active_pairs] += first_mismatch + width * all_equal
        active_pairs = active_pairs[all_equal]
    return lengths
