"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A seed is the hash of the words selected by a fixed mask; the positions that the mask skips may differ.
Benchmark seeds are joined with document seeds, and each hit is verified by comparing the surrounding
words. The masks are chosen so that every qualifying overlap matches at least one of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardcast.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    group_into_lists,
    merge_intervals,
    concat_ranges,
    struct_array,
    window_hashes,
)
from wardcast.llm.sieve import BloomFilter
from wardcast.llm.tables import read_corpus_table, read_documents
from wardcast.llm.texts import Words, map_texts, to_valid_utf8
from wardcast.operators.joins import skew_aware_left_join, semi_join_keys
from wardcast.operators.relational import union_all
from wardcast.sources.scratch import ScratchDir, keep

OVERLAPS_TYPE = "array<struct<item_id bigint, start int, end int, n_words int>>"

# An index is about 20x the size of its text. Larger benchmarks are indexed in chunks of up to this size.
MAX_INDEX_BYTES = 8 << 20

_BYTES_PER_ITEM = 8
_HIT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    A shorter item must match in full, with at most the same mismatch rate: by default one mismatch for 7 to 12
    words, and none below that. Raise ``min_item_words`` to ignore items short enough to be common phrases.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 1

    def __post_init__(self):
        if self.substitutions < 0 or self.run < 1 or self.min_item_words < 1:
            raise ValueError(
                "the window needs substitutions + 2 runs of words, and an item at least one word"
            )

    @property
    def run(self) -> int:
        return self.window // (self.substitutions + 2)

    def gaps(self) -> list[int]:
        """Return each mask's gap: the number of words skipped between its two runs of words.

        A window holds ``substitutions + 2`` runs, so at least two match exactly. One mask has the gap between them.
        """
        return [n_skipped * self.run for n_skipped in range(self.substitutions + 1)]

    def seeds(self, word_hashes: np.ndarray) -> list[np.ndarray]:
        """Return the seed at every position, as one array per mask."""
        runs = window_hashes(word_hashes, self.run)
        return [
            runs[: -self.run - gap] * GOLDEN_RATIO_64 + runs[self.run + gap :]
            for gap in self.gaps()
        ]

    def allowed(self, n_words: np.ndarray) -> np.ndarray:
        """Return the maximum number of mismatches for each item length, or -1 if the item is ignored."""
        prorated = self.substitutions * n_words // self.window
        conditions = [n_words >= self.window, n_words >= self.min_item_words]
        return np.select(conditions, [self.substitutions, prorated], -1)

    def pieces(self, items: Words) -> dict[int, np.ndarray]:
        """Split items shorter than the window into seed segments and return their start positions by width.

        An item has one more segment than it has allowed mismatches, so at least one segment matches exactly.
        """
        short_items = np.flatnonzero(
            (items.counts >= self.min_item_words) & (items.counts < self.window)
        )
        n_segments = self.allowed(items.counts[short_items]) + 1
        widths = np.repeat(items.counts[short_items] // n_segments, n_segments)
        starts = (
            np.repeat(items.bounds[short_items], n_segments)
            + concat_ranges(0, n_segments) * widths
        )
        return {width: starts[widths == width] for width in np.unique(widths).tolist()}

    def seed_lists(self, texts: pa.Array, sieve: BloomFilter | None = None) -> pa.Array:
        """Return each item's seeds and segment hashes or, given their Bloom filter, each document's that pass it."""
        words, seeds, text_indices = Words.normalised(texts), [], []

        def add_seeds(hashes: np.ndarray, starts: np.ndarray) -> None:
            selected = sieve.passes(hashes) if sieve else slice(None)
            seeds.append(hashes[selected].view(np.int64))
            text_indices.append(words.owners[starts[selected]])

        for gap, mask_seeds in zip(self.gaps(), self.seeds(words.hashes)):
            starts = np.flatnonzero(
                words.owners[: len(mask_seeds)]
                == words.owners[2 * self.run + gap - 1 :]
            )
            add_seeds(mask_seeds[starts], starts)
        if sieve:
            item_lengths = np.arange(self.min_item_words, self.window)
            for width in np.unique(
                item_lengths // (self.allowed(item_lengths) + 1)
            ).tolist():
                add_seeds(*words.shingles(width))
        else:
            for width, starts in self.pieces(words).items():
                add_seeds(window_hashes(words.hashes, width)[starts], starts)
        seeds, text_indices = np.concatenate(seeds), np.concatenate(text_indices)
        return group_into_lists(
            pa.array(seeds[np.argsort(text_indices, kind="stable")]),
            text_indices,
            len(texts),
        )


class SeedIndex:
    """An in-memory index of benchmark items: their word hashes, seeds per mask and short-item segments."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: OverlapRule):
        words = Words.normalised(texts)
        self._item_ids, self._rule = item_ids, rule
        self._hashes = words.hashes
        self._owners = words.owners
        self._bounds = words.bounds
        self._seeds = [HashIndex(seeds) for seeds in rule.seeds(words.hashes)]
        self._pieces = [
            (width, starts, HashIndex(window_hashes(words.hashes, width)[starts]))
            for width, starts in rule.pieces(words).items()
        ]

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the maximal spans covered by overlaps with a single item."""
        words = Words.normalised(texts)
        # Offset word positions by a per-item stride so that intervals of different items never merge.
        stride = len(words.hashes) + 1
        starts = ends = np.zeros(0, np.int64)
        for text_pos, item_pos in self._hits(words):
            item, first, stop = self._verify(words, text_pos, item_pos)
            starts, ends = merge_intervals(
                np.append(starts, item * stride + first),
                np.append(ends, item * stride + stop),
            )
        order = np.argsort(starts % stride, kind="stable")
        (item, first), stop = np.divmod(starts[order], stride), ends[order] % stride
        start, end = words.code_point_spans(first, stop)
        n_words = (stop - first).astype(np.int32)
        spans = struct_array(
            item_id=self._item_ids.take(item), start=start, end=end, n_words=n_words
        )
        return group_into_lists(spans, words.owners[first], len(texts))

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item start positions of matching seeds or segments, in bounded batches."""
        for index, seeds in zip(self._seeds, self._rule.seeds(words.hashes)):
            yield from index.join(seeds, _HIT_BATCH_SIZE)
        for width, starts, index in self._pieces:
            for text_pos, segment_idx in index.join(
                window_hashes(words.hashes, width), _HIT_BATCH_SIZE
            ):
                yield text_pos, starts[segment_idx]

    def _verify(
        self, words: Words, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the item index and the start and end word positions of every qualifying window containing a hit."""
        rule = self._rule
        text_idx = words.owners[text_pos]
        item_idx = self._owners[item_pos]
        max_before = np.minimum(
            text_pos - words.bounds[text_idx], item_pos - self._bounds[item_idx]
        )
        max_after = np.minimum(
            words.bounds[text_idx + 1] - text_pos, self._bounds[item_idx + 1] - item_pos
        )
        shifts = np.arange(1 - rule.window, rule.window)
        text_hashes = words.hashes.take(text_pos[:, None] + shifts, mode="clip")
        is_mismatch = text_hashes != self._hashes.take(
            item_pos[:, None] + shifts, mode="clip"
        )
        out_of_bounds = (shifts < -max_before[:, None]) | (shifts >= max_after[:, None])
        cum_cost = np.cumulative_sum(
            np.where(out_of_bounds, rule.window, is_mismatch),
            axis=1,
            include_initial=True,
        )

        item_length = self._bounds[item_idx + 1] - self._bounds[item_idx]
        width = np.minimum(item_length, rule.window)
        max_mismatches = rule.allowed(item_length)
        cost = (
            np.take_along_axis(cum_cost, np.arange(rule.window) + width[:, None], 1)
            - cum_cost[:, : rule.window]
        )
        hit_idx, shift_idx = np.nonzero(cost <= max_mismatches[:, None])
        starts = text_pos[hit_idx] + shifts[shift_idx]
        return item_idx[hit_idx], starts, starts + width[hit_idx]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add or replace the ``overlaps`` and ``contaminated`` columns, based only on each row's ``text``.

    ``overlaps`` lists the benchmark ``item_id`` and the ``start``, ``end`` (code points) and ``n_words``
    of each overlapping span. Matching ignores case, whitespace and punctuation. Null or empty text on
    either side never matches, and duplicate items count once.

    A benchmark of up to ``max_index_bytes`` is broadcast, so the documents are not shuffled. A larger one
    uses a shuffle join on seeds, and only texts with a hit are verified, one benchmark chunk at a time. The
    number of passes over the documents therefore does not grow with the benchmark.
    """
    overlaps = col("overlaps")
    row = (
        col("row")
        .withField("overlaps", overlaps)
        .withField("contaminated", size(overlaps) > 0)
    )
    return (
        _compute_row_overlaps(docs, benchmark, rule, max_index_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_overlaps`` flags as contaminated and return the rest unchanged."""
    return (
        _compute_row_overlaps(docs, benchmark, rule, max_index_bytes)
        .filter(size("overlaps") == 0)
        .select("row.*")
    )


def _compute_row_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, max_index_bytes: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long"), to_valid_utf8("text").alias("text")
    ).distinct()
    row = struct("*").alias("row")
    if _fits_index(*_measure_items(items), max_index_bytes):
        return docs.select(
            row, sort_array(_overlaps_column(items, rule)).alias("overlaps")
        )

    text_key = md5("text").alias("text_key")
    with ScratchDir(docs.sparkSession, "benchmark-parts") as scratch:
        items = scratch.store(items)
        candidates = _find_candidate_texts(
            docs.select(text_key, "text"), items, rule, scratch
        )
        matches = [
            scratch.store(
                candidates.select("text_key", explode(_overlaps_column(chunk, rule)))
            )
            for chunk in _split_to_fit_index(items, max_index_bytes)
        ]
        by_text = keep(
            union_all(*matches)
            .groupBy("text_key")
            .agg(collect_set("col").alias("overlaps")),
            "overlaps",
        )
    overlaps = coalesce(sort_array("overlaps"), array().cast(OVERLAPS_TYPE))
    return skew_aware_left_join(
        docs.select(row, text_key), by_text, ["text_key"]
    ).select("row", overlaps.alias("overlaps"))


def _find_candidate_texts(
    texts: DataFrame, items: DataFrame, rule: OverlapRule, scratch: ScratchDir
) -> DataFrame:
    """Return distinct texts sharing a seed with any item. Joins split hot keys (common seeds, duplicated texts)."""

    def explode_seeds(sieve: BloomFilter | None) -> Column:
        seed_lists = map_texts(
            "text", partial(rule.seed_lists, sieve=sieve), "array<long>"
        )
        return explode(array_distinct(seed_lists)).alias("seed")

    item_seeds = scratch.store(items.select(explode_seeds(None)).distinct())
    text_seeds = scratch.store(
        texts.select("text_key", explode_seeds(BloomFilter(item_seeds)))
    )
    matched_keys = scratch.store(
        semi_join_keys(text_seeds, item_seeds).select("text_key").distinct()
    )
    return scratch.store(semi_join_keys(texts, matched_keys).distinct())


def _measure_items(items: DataFrame) -> tuple[int, int | None]:
    return items.agg(count("*"), F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()


def _fits_index(n_items: int, n_bytes: int | None, max_bytes: int) -> bool:
    return n_items <= 1 or n_bytes <= max_bytes


def _split_to_fit_index(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect the items by hash until each chunk's measured size fits or it holds a single item."""
    n_items, n_bytes = _measure_items(items)
    if _fits_index(n_items, n_bytes, max_bytes):
        if n_items:
            yield items
        return
    in_left_half = xxhash64(lit(depth), "item_id", "text") < 0
    yield from _split_to_fit_index(items.filter(in_left_half), max_bytes, depth + 1)
    yield from _split_to_fit_index(items.filter(~in_left_half), max_bytes, depth + 1)


def _overlaps_column(items: DataFrame, rule: OverlapRule) -> Column:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    return map_texts("text", SeedIndex(item_ids, texts, rule).overlaps, OVERLAPS_TYPE)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, with the matching benchmark items and spans."""
    flagged_df = find_overlaps(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "overlaps")
