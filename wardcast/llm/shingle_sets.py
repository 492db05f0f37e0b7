"""Executor-side steps of the Jaccard similarity join: sketch shingle sets, filter candidates and verify pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardcast.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    run_start_mask,
    struct_array,
    rebatch_by_group,
    window_hashes,
)
from wardcast.llm.count_tree import (
    N_GROUPS,
    CountTree,
    PairPredicate,
    count_vectors,
    is_similar,
)
from wardcast.llm.texts import Words, text_blocks

IDENTITY_TYPE = "digest binary, n_shingles long"
SKETCH_TYPE = "digest binary, point binary, prefix array<long>, n_sure long"
PAIR_SCHEMA = "left_id long, right_id long, similarity double"

# Tiles are processed in batches of roughly this total weight, regardless of how many a task receives.
_MAX_BATCH_WEIGHT = 2 << 20

# Extend each prefix beyond its minimum length by one extra token per this many tokens in the set.
_TOKENS_PER_EXTRA = 10


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their word shingles is at least the threshold.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words``
    forms a single shingle. A text with no words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the set sizes."""
        tokens, sizes = zip(
            *[self._block_sets(texts[block]) for block in text_blocks(texts)]
        )
        return np.concatenate(tokens), np.concatenate(sizes)

    def token_lists(self, texts: pa.Array) -> pa.Array:
        return _to_list_array(*self.sets(texts))

    def identities(self, texts: pa.Array) -> pa.Array:
        """Return the digest and size of each text's shingle set."""
        tokens, sizes = self.sets(texts)
        return struct_array(digest=_compute_digests(tokens, sizes), n_shingles=sizes)

    def _block_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(pc.ascii_lower(texts))
        width = self.shingle_words
        shingles = window_hashes(words.hashes, width)
        multisets = [
            (
                np.sort(shingles[start : stop - width + 1])
                if stop - start >= width
                else window_hashes(words.hashes[start:stop], stop - start)
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]
        tokens = np.concatenate(multisets)
        counts = np.array([len(multiset) for multiset in multisets])
        is_first = run_start_mask(tokens, lengths_to_segment_ids(counts))
        return tokens[is_first], segment_sums(is_first, counts, np.int64)


class Sketcher:
    """Compute the digest, count vector (``point``) and prefix-filter tokens of each text's shingle set.

    The prefix is the set's first tokens in a fixed global order, and is long enough to share at least ``n_sure``
    tokens with the prefix of any similar set. Any order gives exact results; sorting the frequent tokens
    last reduces the number of false-positive candidates.
    """

    def __init__(self, similarity: JaccardSimilarity, frequent_tokens: np.ndarray):
        self._similarity = similarity
        self._common = HashIndex(frequent_tokens)

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens, sizes = self._similarity.sets(texts)
        sort_keys = tokens >> 1
        for indices, ranks in self._common.join(tokens, len(tokens)):
            sort_keys[indices] = ranks.view(np.uint64) | np.uint64(1 << 63)
        threshold = self._similarity.fraction
        slices = list(
            map(slice, lengths_to_offsets(sizes), lengths_to_offsets(sizes)[1:])
        )
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        n_prefix = np.minimum(max_missing + 1 + sizes // _TOKENS_PER_EXTRA, sizes)
        vectors = [
            vector.astype(np.min_scalar_type(vector.max())).tobytes()
            for vector in count_vectors(tokens, sizes)
        ]
        return struct_array(
            digest=_compute_digests(tokens, sizes),
            point=pa.array(vectors, pa.binary()),
            prefix=_to_list_array(
                np.concatenate(
                    [np.sort(sort_keys[span])[:n] for span, n in zip(slices, n_prefix)]
                ),
                n_prefix,
            ),
            # The guaranteed overlap is limited by the smallest similar set, which has the fewest extra tokens.
            n_sure=1 + (sizes - max_missing) // _TOKENS_PER_EXTRA,
        )


def screen_cells(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Assign a ``cluster`` to each connected component of candidate pairs in a ``tile``, dropping singletons."""
    for batch in rebatch_by_group(batches, "tile", "weight", _MAX_BATCH_WEIGHT):
        vectors = np.array(
            [
                np.frombuffer(raw, f"u{len(raw) // N_GROUPS}")
                for raw in batch["point"].to_pylist()
            ]
        )
        ids = batch["id"].to_numpy()
        components = _ComponentLabels(np.arange(len(batch)))
        tree = CountTree(vectors, batch["tile"].to_numpy(), similarity.fraction)
        for member, candidates in _candidates_by_member(tree, components.differ):
            components.join(member, candidates)
        is_clustered = np.bincount(components.values)[components.values] > 1
        min_ids = pd.Series(ids).groupby(components.values).transform("min").to_numpy()
        yield pa.record_batch(
            {"cluster": min_ids[is_clustered], "id": ids[is_clustered]}
        )


def connect_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Map each ``label`` to the minimum label reachable via verified pairs, skipping already connected pairs."""
    for batch in rebatch_by_group(batches, "tile", "weight", _MAX_BATCH_WEIGHT):
        labels, codes = np.unique(batch["label"].to_numpy(), return_inverse=True)
        components = _ComponentLabels(codes)
        for member, matches, _ in _verify_candidates(
            batch, similarity, components.differ
        ):
            components.join(member, matches)
        changed = components.values != codes
        yield pa.record_batch(
            {"id": labels[codes[changed]], "parent": labels[components.values[changed]]}
        )


def list_pairs(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield every verified pair of IDs with its Jaccard similarity."""
    for batch in rebatch_by_group(batches, "tile", "weight", _MAX_BATCH_WEIGHT):
        ids = batch["id"].to_numpy()
        for member, matches, scores in _unique_verified_pairs(batch, similarity):
            left = np.minimum(ids[member], ids[matches])
            right = np.maximum(ids[member], ids[matches])
            yield pa.record_batch(
                {"left_id": left, "right_id": right, "similarity": scores}
            )


def count_partners(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Sum ``n_copies`` over the verified matches of each ``id``, aggregating in the task without emitting pairs."""
    for batch in rebatch_by_group(batches, "tile", "weight", _MAX_BATCH_WEIGHT):
        copies = batch["n_copies"].to_numpy()
        totals = np.zeros(len(batch), np.int64)
        for member, matches, _ in _unique_verified_pairs(batch, similarity):
            totals[member] += copies[matches].sum()
            totals[matches] += copies[member]
        yield pa.record_batch({"id": batch["id"], "n_partners": totals}).filter(
            totals > 0
        )


class _TokenSets:
    """Compute intersection sizes between token sets, given as a flat token array and the set sizes."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        codes, uniques = pd.factorize(tokens)
        self._sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        self._sizes = sizes
        self._marks = np.zeros(len(uniques), np.uint8)

    def overlaps(self, member: int, others: np.ndarray) -> np.ndarray:
        self._marks[self._sets[member]] = 1
        is_shared = self._marks.take(
            np.concatenate([self._sets[other] for other in others.tolist()])
        )
        self._marks[self._sets[member]] = 0
        return segment_sums(is_shared, self._sizes[others], np.int64)


class _ComponentLabels:
    """Quick-find disjoint sets: members known to be connected share the same component label."""

    def __init__(self, values: np.ndarray):
        self.values = values.copy()

    def differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.values[left] != self.values[right]

    def join(self, member: int, others: np.ndarray) -> None:
        merge_mask = np.zeros(len(self.values), bool)
        merge_mask[self.values[others]] = merge_mask[self.values[member]] = True
        self.values[merge_mask.take(self.values)] = merge_mask.argmax()


def _candidates_by_member(
    tree: CountTree, predicate: PairPredicate
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the tree's candidate pairs grouped by member, rechecking ``predicate`` as its result may have changed."""
    for left, right in tree.surviving_pairs(predicate):
        order = np.argsort(left)
        left, right = left[order], right[order]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(left)).tolist(), len(left)]
        ):
            candidates = right[start:stop]
            candidates = candidates[predicate(left[start], candidates)]
            if len(candidates):
                yield left[start], candidates


def _verify_candidates(
    batch: pa.RecordBatch, similarity: JaccardSimilarity, predicate: PairPredicate
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(member, matches, scores)`` for same-tile pairs that differ in ``side`` and meet the threshold."""
    tokens, sizes = similarity.sets(batch["text"])
    sides = batch["side"].to_numpy()
    threshold = similarity.fraction
    token_sets = _TokenSets(tokens, sizes)
    tree = CountTree(count_vectors(tokens, sizes), batch["tile"].to_numpy(), threshold)
    for member, candidates in _candidates_by_member(
        tree, lambda left, right: (sides[left] != sides[right]) & predicate(left, right)
    ):
        overlap = token_sets.overlaps(member, candidates)
        is_match = is_similar(overlap, sizes[member], sizes[candidates], threshold)
        if is_match.any():
            yield member, candidates[is_match], (
                overlap / (sizes[member] + sizes[candidates] - overlap)
            )[is_match]


def _unique_verified_pairs(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield verified pairs that share no ``earlier`` cluster, so each pair is emitted by exactly one tile."""
    earlier_clusters = _TokenSets(
        batch["earlier"].flatten().to_numpy(),
        batch["earlier"].value_lengths().to_numpy(),
    )
    for member, matches, scores in _verify_candidates(batch, similarity, np.not_equal):
        is_first = earlier_clusters.overlaps(member, matches) == 0
        if is_first.any():
            yield member, matches[is_first], scores[is_first]


def _compute_digests(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(tokens[start:stop]) for start, stop in bounds],
        pa.binary(),
    )


def _to_list_array(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), tokens.view(np.int64)
    )
