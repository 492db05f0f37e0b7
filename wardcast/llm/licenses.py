"""Detect license notices in text: MinHash LSH retrieves candidate templates and exact containment verifies them.

A notice is much shorter than its document, so whole-document similarity to a template is always low.
Each text is therefore scanned with sliding windows of several sizes, and each template is searched at
the next window size above its own length. This gives a lower bound on the Jaccard similarity of a
matching window. The number of LSH bands is derived from that bound and the target collision probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, sort_array

from wardcast.llm.arrays import (
    GOLDEN_RATIO_64,
    group_into_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    window_minima,
)
from wardcast.llm.license_notices import common_notices
from wardcast.llm.tables import read_documents
from wardcast.llm.texts import Words, map_texts

MATCHES_TYPE = "array<struct<license string, containment double, start int, end int>>"

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

# Longer templates are split into passages and matched separately. MAX_PASSAGES caps the broadcast index size.
MAX_PASSAGE_SHINGLES = 64
MAX_PASSAGES = 50_000

_FILTER_BITS = 15


class Windows(NamedTuple):
    """Sliding window spec: windows of ``size`` shingles, starting every ``stride`` shingles."""

    stride: int
    size: int


@dataclass(frozen=True)
class Passage:
    """A template or a chunk of a long one, with its distinct shingles and its length in shingles."""

    license: str
    shingles: np.ndarray
    length: int
    needed: int

    @property
    def windows(self) -> Windows:
        """Window spec, at most three strides wide, such that any span of the passage's length fits in one window."""
        stride = 1 << max(0, self.length // 2 - 1).bit_length()
        return Windows(stride, stride * (math.ceil((self.length - 1) / stride) + 1))

    def least_similarity(self) -> float:
        """Return the worst-case Jaccard similarity of a matching window, which shares only ``needed`` shingles."""
        return self.needed / (self.windows.size + len(self.shingles) - self.needed)


class Match(NamedTuple):
    first: int
    stop: int
    license: str
    containment: float


def bands_needed(similarity: float, collision_probability: float) -> int:
    """Return the minimum number of LSH bands for sets of this similarity to reach ``collision_probability``."""
    return math.ceil(
        math.log1p(-collision_probability)
        / math.log1p(-min(similarity**ROWS_PER_BAND, 0.999))
    )


class TemplateIndex:
    """LSH index of license templates, keyed by the band keys of their MinHash signatures."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        collision_probability: float,
    ):
        if not (0 < min_containment <= 1 and 0 < collision_probability < 1):
            raise ValueError(
                "min_containment must lie in (0, 1] and collision_probability in (0, 1)"
            )
        self.passages = [
            passage
            for template in templates
            for passage in _split_into_passages(*template, min_containment)
        ]
        if not 0 < len(self.passages) <= MAX_PASSAGES:
            raise ValueError(
                f"the templates must have between 1 and {MAX_PASSAGES} passages"
            )
        self.bands: dict[Windows, int] = {}
        for passage in self.passages:
            n_bands = bands_needed(passage.least_similarity(), collision_probability)
            self.bands[passage.windows] = max(
                n_bands, self.bands.get(passage.windows, 0)
            )
        seeds = np.arange(
            1, max(self.bands.values()) * ROWS_PER_BAND + 1, dtype=np.uint64
        )
        self._multipliers = (
            (mix64(seeds * GOLDEN_RATIO_64) | 1)
            .astype(np.uint32)
            .reshape(-1, ROWS_PER_BAND)
        )
        signatures = [
            (self._multipliers[..., None] * _truncate_hashes(passage.shingles)).min(
                axis=2
            )
            for passage in self.passages
        ]
        keys = _band_keys(np.array(signatures).transpose(2, 1, 0))
        # Per window spec and band: the sorted band keys and the corresponding passage indices.
        self._keys, self._members = {}, {}
        for windows, n_bands in self.bands.items():
            passage_ids = np.flatnonzero(
                [passage.windows == windows for passage in self.passages]
            ).astype(np.int32)
            passage_keys = keys[:n_bands, passage_ids]
            self._keys[windows], self._members[windows] = (
                np.sort(passage_keys),
                passage_ids[np.argsort(passage_keys)],
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = Words.normalised(texts)
        shingles, first_word_indices = self._lay_out(words)
        verified_matches = {
            match
            for passage_id, start in self._candidates(shingles)
            if (
                match := self._verify(
                    self.passages[passage_id], shingles, first_word_indices, start
                )
            )
        }
        best_matches = _suppress_overlapping_matches(verified_matches)
        first_word, stop_word = (
            np.array([match[field] for match in best_matches], np.int64)
            for field in (0, 1)
        )
        start, end = words.code_point_spans(first_word, stop_word)
        match_structs = struct_array(
            license=pa.array([match.license for match in best_matches], pa.string()),
            containment=pa.array(
                [match.containment for match in best_matches], pa.float64()
            ),
            start=start,
            end=end,
        )
        return group_into_lists(match_structs, words.owners[first_word], len(texts))

    def _lay_out(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and first-word indices, padded so a text's windows don't depend on adjacent texts."""
        hashes, first_word_indices = words.shingles(SHINGLE_WORDS)
        counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
        max_stride, padding = max(self.bands)
        offsets = padding + lengths_to_offsets(
            np.where(counts > 0, -(-counts // max_stride) * max_stride + padding, 0)
        )
        positions = concat_ranges(offsets[:-1], counts)
        shingles = np.full(offsets[-1], GOLDEN_RATIO_64)
        padded_word_indices = np.zeros(offsets[-1], np.int64)
        shingles[positions], padded_word_indices[positions] = hashes, first_word_indices
        return shingles, padded_word_indices

    def _candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Return the (passage index, window start) pairs that collide in at least one LSH band."""
        hashes32 = _truncate_hashes(shingles)
        candidates = set()
        key_filter = np.zeros(1 << _FILTER_BITS, bool)
        for band, multipliers in enumerate(self._multipliers):
            window_specs = [
                windows for windows, n_bands in self.bands.items() if band < n_bands
            ]
            for windows, minima in _window_minima(
                [multiplier * hashes32 for multiplier in multipliers], window_specs
            ):
                window_keys = _band_keys(minima)
                passage_keys = self._keys[windows][band]
                key_filter[passage_keys >> 32 - _FILTER_BITS] = True
                filter_hits = np.flatnonzero(
                    key_filter.take(window_keys >> 32 - _FILTER_BITS)
                )
                key_filter[passage_keys >> 32 - _FILTER_BITS] = False
                bucket_starts = passage_keys.searchsorted(window_keys[filter_hits])
                bucket_sizes = (
                    passage_keys.searchsorted(window_keys[filter_hits], "right")
                    - bucket_starts
                )
                passage_ids = self._members[windows][
                    band, concat_ranges(bucket_starts, bucket_sizes)
                ]
                candidates.update(
                    zip(
                        passage_ids.tolist(),
                        np.repeat(filter_hits * windows.stride, bucket_sizes).tolist(),
                    )
                )
        return candidates

    @staticmethod
    def _verify(
        passage: Passage,
        shingles: np.ndarray,
        first_word_indices: np.ndarray,
        window_start: int,
    ) -> Match | None:
        """Return the best-matching passage-length span that overlaps the window, or None if below the threshold."""
        region_start = max(0, window_start - passage.length + 1)
        region = shingles[
            region_start : window_start + passage.windows.size + passage.length - 1
        ]
        positions, shingle_ids = np.nonzero(region[:, None] == passage.shingles)
        if len(positions) < passage.needed:
            return None
        stops, shingle_ids = (
            positions.searchsorted(positions + passage.length).tolist(),
            shingle_ids.tolist(),
        )
        n_shared, first_hit = max(
            (len(set(shingle_ids[hit:stop])), hit) for hit, stop in enumerate(stops)
        )
        if n_shared < passage.needed:
            return None
        first_word, last_shingle_start = first_word_indices[
            region_start + positions[[first_hit, stops[first_hit] - 1]]
        ].tolist()
        return Match(
            first_word,
            last_shingle_start + SHINGLE_WORDS,
            passage.license,
            n_shared / len(passage.shingles),
        )


def _split_into_passages(
    license_name: str, template_text: str, min_containment: float
) -> Iterator[Passage]:
    shingles, _ = Words.normalised(pa.array([template_text])).shingles(SHINGLE_WORDS)
    if not len(shingles):
        raise ValueError(
            f"a template of {license_name} has fewer than {SHINGLE_WORDS} words"
        )
    for chunk in np.array_split(
        shingles, math.ceil(len(shingles) / MAX_PASSAGE_SHINGLES)
    ):
        distinct = np.unique(chunk)
        yield Passage(
            license_name,
            distinct,
            len(chunk),
            math.ceil(round(min_containment * len(distinct), 9)),
        )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)


def _window_minima(
    rows: list[np.ndarray], window_specs: list[Windows]
) -> Iterator[tuple[Windows, list[np.ndarray]]]:
    """Yield each row's sliding-window minima per window spec. Larger strides reuse the minima of smaller ones."""
    stride = 1
    for windows in sorted(window_specs):
        while stride < windows.stride:
            rows, stride = [
                np.minimum(row[:-1:2], row[1::2]) for row in rows
            ], 2 * stride
        yield windows, [window_minima(row, windows.size // stride) for row in rows]


def _band_keys(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Hash the MinHash values of a band's rows into well-distributed 32-bit keys."""
    keys = rows[0] * GOLDEN_RATIO_64.astype(np.uint32)
    for row in rows[1:]:
        keys += row
        keys *= GOLDEN_RATIO_64.astype(np.uint32)
    return keys


def _suppress_overlapping_matches(matches: set[Match]) -> list[Match]:
    """Resolve overlapping matches by highest containment, then length, since related licenses share most of their text."""
    covered_words, selected = set(), []
    for match in sorted(
        matches, key=lambda match: (-match.containment, match.first - match.stop, match)
    ):
        if covered_words.isdisjoint(word_range := range(match.first, match.stop)):
            covered_words.update(word_range)
            selected.append(match)
    return sorted(selected)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Add or replace the ``matches`` and ``licenses`` (sorted distinct names) columns, based only on ``text``.

    ``templates`` are (license name, notice text) pairs and default to the common notices. A match is a
    span no longer than a template that contains at least ``min_containment`` of its three-word shingles,
    ignoring case and punctuation. Each match has the ``license``, the exact ``containment``, and ``start``
    and ``end`` offsets in code points, and is retrieved with probability at least ``collision_probability``.
    Overlaps are resolved by highest containment, then longest span, earliest start and license name. Null
    or empty text has no matches. No shuffle is required.
    """
    index = TemplateIndex(
        common_notices() if templates is None else templates,
        min_containment,
        collision_probability,
    )
    scanned = docs.withColumn("matches", map_texts("text", index.matches, MATCHES_TYPE))
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the offsets of their notices."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", (F.size("licenses") > 0).alias("has_license"), "licenses", "matches"
    )
