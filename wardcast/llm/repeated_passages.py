"""Exact substring deduplication: remove all repeated passages using suffix arrays over bounded shards.

A suffix array of the whole corpus does not fit on one machine, so identical passages must be co-located first.
Each window of ``min_bytes`` is assigned an anchor (a minimizer): the minimum hash of its shorter substrings,
which is the same wherever the window occurs. Consecutive windows with the same anchor form a segment, and
segments are partitioned into shards by anchor. Within each shard, a suffix array and its permuted longest
common prefix (PLCP) array identify exactly which windows are duplicates.

Three optimisations keep shards small. Segments whose anchor occurs once cannot repeat, so their bytes are
never sent to a shard. Identical segments are deduplicated and shuffled once with a copy count. Skewed anchors
that still have too many distinct segments are handled by recursing on those segments with longer anchors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    get,
    inline,
    inline_outer,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from wardcast.llm.arrays import (
    group_into_lists,
    merge_intervals,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    struct_array,
    rebatch_by_group,
    window_hashes,
    window_minima,
)
from wardcast.llm.expressions import let
from wardcast.llm.suffix_array import permuted_common_prefixes, suffix_array
from wardcast.llm.tables import is_broadcastable, read_documents
from wardcast.llm.texts import uint64_windows, flat_bytes, text_blocks
from wardcast.operators.joins import skew_aware_left_join
from wardcast.session import distribute_package
from wardcast.sources.scratch import ScratchDir, keep

SHARD_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start int, end int>>"

_TEXT_KEY = ["text_id", "text_check"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_LOCATIONS_SCHEMA = "text_id long, text_check long, copies long, anchor long, digest long, start int, length int, recurs int"
_SEGMENT_SPANS_SCHEMA = f"anchor long, digest long, copies long, spans {SPANS_TYPE}"

# Hashing makes about 30 passes over each block, so it is fastest when the block fits in the CPU cache.
_HASH_BLOCK_BYTES = 1 << 16
_SEPARATOR = 257


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add or replace the ``removed`` and ``kept`` columns. Requires an integer ``doc_id`` and a ``text`` column.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere,
    in the same row or another. All occurrences are removed, and matches never cross text boundaries.
    ``removed`` lists the maximal spans as ``start`` and ``end`` byte offsets. ``kept`` holds the remaining
    bytes and is binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Every row counts as a separate occurrence, even if its ID is null or
    duplicated, so duplicate rows count as repeated passages.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    keyed_docs = docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("long"), xxhash64(text_bytes)).alias("text_id"),
        crc32(text_bytes).alias("text_check"),
    )
    text_bytes = coalesce(col("row.text").cast("binary"), lit(b""))
    texts = keyed_docs.select(
        *_TEXT_KEY, lit(1).cast("long").alias("copies"), text_bytes.alias("data")
    )
    min_anchor = math.ceil(0.16 * min_bytes)
    distribute_package(docs.sparkSession)
    with ScratchDir(docs.sparkSession, "repeated-passages") as scratch:
        search = _RepeatedPassageSearch(min_bytes, shard_bytes, scratch)
        spans = keep(
            search.repeated_spans(
                texts,
                sorted(
                    {min_anchor, max(min_anchor, min_bytes - min_anchor), min_bytes}
                ),
            ),
            "repeats",
        )

    removed = coalesce("spans", array().cast(SPANS_TYPE))
    row = (
        col("row")
        .withField("removed", removed)
        .withField("kept", _remove_spans(text_bytes, removed))
    )
    return _join_spans(keyed_docs, spans).select(row.alias("row")).select("row.*")


def _join_spans(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join spans onto documents. If the IDs with spans can be broadcast, other documents skip the shuffle."""
    ids = spans.select("text_id")
    if not is_broadcastable(ids):
        return keyed_docs.join(spans, _TEXT_KEY, "left")
    matched, unmatched = (
        keyed_docs.join(broadcast(ids), "text_id", how)
        for how in ("left_semi", "left_anti")
    )
    return matched.join(spans, _TEXT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    min_bytes: int
    shard_bytes: int
    scratch: ScratchDir

    def repeated_spans(
        self, texts: DataFrame, anchor_sizes: Sequence[int]
    ) -> DataFrame:
        """Return the repeated ``spans`` of each text that has any. Each input row counts as ``copies`` occurrences."""
        locations = self._places_with_shared_anchors(texts, anchor_sizes[0])
        segments = self.scratch.store(_extract_distinct_segments(locations, texts))
        segment_spans = self.scratch.store(
            self._search_segments(segments, anchor_sizes[1:])
        )
        spans = skew_aware_left_join(
            locations.drop("copies"), segment_spans, _SEGMENT_KEY, "copies"
        ).select(*_TEXT_KEY, col("start").alias("shift"), inline("spans"))
        bounds = [
            sort_array(collect_list(col(name) + col("shift"))).alias(name)
            for name in ("start", "end")
        ]
        by_text = spans.groupBy(*_TEXT_KEY).agg(*bounds)
        return by_text.select(
            *_TEXT_KEY, _merge_sorted_spans(col("start"), col("end")).alias("spans")
        )

    def _places_with_shared_anchors(
        self, texts: DataFrame, anchor_bytes: int
    ) -> DataFrame:
        with ScratchDir(texts.sparkSession, "segment-places") as temp_dir:
            locate = partial(
                _locate_segments, min_bytes=self.min_bytes, anchor_bytes=anchor_bytes
            )
            locations = temp_dir.store(
                texts.mapInArrow(locate, _SEGMENT_LOCATIONS_SCHEMA)
            )
            anchor_counts = locations.groupBy("anchor").agg(
                F.sum(col("copies") + col("recurs")).alias("n")
            )
            shared_anchors = temp_dir.store(anchor_counts.filter("n > 1"))
            return self.scratch.store(
                skew_aware_left_join(locations, shared_anchors, ["anchor"], "n")
                .filter("n > 1")
                .drop("n", "recurs")
            )

    def _search_segments(
        self, segments: DataFrame, longer_anchors: Sequence[int]
    ) -> DataFrame:
        """Return the ``spans`` and ``copies`` of each segment that contains a repeated window."""
        if not longer_anchors:
            return self._search_shards(segments)
        anchor_stats = segments.groupBy("anchor").agg(
            F.sum("length").alias("load"), count("*").alias("n")
        )
        skewed_anchors = self.scratch.store(
            anchor_stats.filter(col("load") > self.shard_bytes)
        )
        if skewed_anchors.isEmpty():
            return self._search_shards(segments)
        flagged = skew_aware_left_join(segments, skewed_anchors, ["anchor"], "n")
        texts = self.scratch.store(
            flagged.filter("n IS NOT NULL")
            .select(*_SEGMENT_KEY, "copies", "data")
            .toDF(*_TEXT_KEY, "copies", "data")
        )
        skewed_spans = (
            self.repeated_spans(texts, longer_anchors)
            .join(texts, _TEXT_KEY)
            .select(*_TEXT_KEY, "copies", "spans")
        )
        return self._search_shards(flagged.filter("n IS NULL")).union(skewed_spans)

    def _search_shards(self, segments: DataFrame) -> DataFrame:
        min_bytes = self.min_bytes
        shard_bytes = self.shard_bytes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _search_shard(shard, min_bytes)
                for shard in rebatch_by_group(batches, "anchor", "length", shard_bytes)
            )

        by_anchor = segments.select(
            *_SEGMENT_KEY, "copies", "length", "data"
        ).repartition("anchor")
        return by_anchor.sortWithinPartitions("anchor").mapInArrow(
            search_partition, _SEGMENT_SPANS_SCHEMA
        )


def _locate_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        blocks = text_blocks(batch["data"], _HASH_BLOCK_BYTES)
        yield pa.concat_batches(
            [_segment_texts(batch[block], min_bytes, anchor_bytes) for block in blocks]
        )


def _segment_texts(
    texts: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return each segment's location, anchor and digest. ``recurs`` flags segments that repeat their own anchor."""
    data, offsets = flat_bytes(texts["data"])
    if anchor_bytes > 8:
        hashes = window_hashes(uint64_windows(data).copy(), anchor_bytes, covered=8)
    else:
        hashes = mix64(window_hashes(data.astype(np.uint64), anchor_bytes))
    anchors = window_minima(hashes, min_bytes - anchor_bytes + 1)
    is_new_anchor = run_start_mask(anchors)
    window_stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(is_new_anchor), offsets, window_stops])
    )
    text_indices = offsets[:-1].searchsorted(boundaries[:-1], "right") - 1
    n_windows = np.diff(boundaries) * (boundaries[:-1] < window_stops[text_indices])

    # In periodic text a run of equal anchors can be arbitrarily long, so cap each segment at min_bytes windows.
    n_segments = -(-n_windows // min_bytes)
    run_ids = lengths_to_segment_ids(n_segments)
    offsets_in_run = min_bytes * concat_ranges(0, n_segments)
    starts, text_indices = boundaries[run_ids] + offsets_in_run, text_indices[run_ids]
    lengths = np.minimum(n_windows[run_ids] - offsets_in_run, min_bytes) + min_bytes - 1
    anchor_repeats = np.flatnonzero(
        (hashes[: len(anchors)] == anchors)[:-1] & ~is_new_anchor[1:]
    )
    recurs = anchor_repeats.searchsorted(starts) < anchor_repeats.searchsorted(
        starts + lengths - min_bytes
    )
    raw = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return pa.record_batch(
        {name: texts[name].to_numpy()[text_indices] for name in (*_TEXT_KEY, "copies")}
        | {
            "anchor": anchors[starts].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "recurs": recurs.astype(np.int32),
        }
    )


def _extract_distinct_segments(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment's bytes, read from its first occurrence, and its total copy count."""
    distinct_segments = locations.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*_TEXT_KEY, "start", "length")).alias("place"),
    )
    segments_by_text = distinct_segments.groupBy(
        *[f"place.{key}" for key in _TEXT_KEY]
    ).agg(
        sort_array(
            collect_list(struct("place.start", "place.length", *_SEGMENT_KEY, "copies"))
        ).alias("wanted")
    )

    def slice_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "data", substring(data, seg["start"] + 1, seg["length"])
            ),
        )

    source_texts = (
        texts.drop("copies").join(segments_by_text, _TEXT_KEY).dropDuplicates(_TEXT_KEY)
    )
    return source_texts.select(inline_outer(let(col("data"), slice_segments))).drop(
        "start"
    )


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find the repeated spans of each segment in a shard.

    A window is repeated if its suffix shares a prefix of ``min_bytes`` with an adjacent suffix in the
    suffix array, or if its segment has multiple copies.
    """
    data, offsets = flat_bytes(shard["data"])
    symbols = np.append(
        np.insert(data + np.uint16(1), offsets[1:], _SEPARATOR), np.uint16(0)
    )
    predecessors, plcp = permuted_common_prefixes(symbols, suffix_array(symbols))
    is_duplicate = plcp >= min_bytes
    is_duplicate[predecessors[is_duplicate]] = True

    segment_starts = offsets[:-1] + np.arange(len(shard))
    n_windows = np.diff(offsets) - min_bytes + 1
    windows = concat_ranges(segment_starts, n_windows)
    repeated = windows[
        is_duplicate[windows] | np.repeat(shard["copies"].to_numpy() > 1, n_windows)
    ]
    starts, ends = merge_intervals(repeated, repeated + min_bytes)
    segment_ids = segment_starts.searchsorted(starts, "right") - 1
    spans = struct_array(
        start=(starts - segment_starts[segment_ids]).astype(np.int32),
        end=(ends - segment_starts[segment_ids]).astype(np.int32),
    )
    with_spans = shard.select([*_SEGMENT_KEY, "copies"]).append_column(
        "spans", group_into_lists(spans, segment_ids, len(shard))
    )
    return with_spans.take(np.unique(segment_ids))


def _merge_sorted_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted arrays of their starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside all spans. Concatenating them as strings preserves partial UTF-8 characters."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    slices = let(
        data,
        lambda raw: zip_with(
            starts, ends, lambda start, end: substring(raw, start + 1, end - start)
        ),
    )
    return array_join(slices.cast("array<string>"), "").cast("binary")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and return removal statistics for each document."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
