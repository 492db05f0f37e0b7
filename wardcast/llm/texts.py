"""Executor-side text processing: size-bounded blocks, word tokenisation and word hashing."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wardcast.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    concat_ranges,
    window_hashes,
)
from wardcast.session import distribute_package

# A task's working memory is a few dozen times the size of its current block or longest text, whichever is larger.
BLOCK_BYTES = 1 << 19

# By default Spark sends Arrow batches of up to 64 MB, and both the JVM and Python hold several copies of each.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def get_batch_size_config(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config that limits Arrow batch size, preferring the session's value if one is set."""
    return {BATCH_BYTES_SETTING: spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))}


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF. It must return one result per text.

    ``func`` is broadcast along with any model it is bound to, so the caller must limit the model's size.
    """
    spark = SparkSession.active()
    distribute_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def per_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(texts, block_bytes):
                yield broadcast_func.value(texts[block])
            # Python workers are reused across tasks, and Arrow's pool would retain freed memory while they are idle.
            pa.default_memory_pool().release_unused()

    return per_block(to_valid_utf8(text))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from concatenated bytes and the length of each value."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


class Words:
    """A tokenised block of texts, with words indexed across the block. ``counts`` is the word count per text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray):
        self._data = data
        self._offsets = offsets
        self._in_word = word_mask
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[offsets] = False
        self.starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        self.lengths = (
            np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - self.starts
        )
        self.bounds = self.starts.searchsorted(offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, without normalisation."""
        data, offsets = flat_bytes(texts)
        return cls(
            data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
        )

    @classmethod
    def normalised(cls, texts: pa.Array, digits: bool = True) -> "Words":
        """Tokenise into lowercase runs of letters, marks and, optionally, digits. Other characters are separators."""
        non_ascii_separator = r"[^\x00-\x7f\pL\pM" + (r"\pN]" if digits else "]")
        data, offsets = flat_bytes(
            pc.utf8_lower(pc.replace_substring_regex(texts, non_ascii_separator, " "))
        )
        word_mask = (data > 0x7F) | _in_char_range(data, "a", "z")
        return cls(
            data,
            offsets,
            word_mask | _in_char_range(data, "0", "9") if digits else word_mask,
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte chunks."""
        windows = uint64_windows(self._data)
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_extra)
        offset = 8 * concat_ranges(1, n_extra)
        chunks = windows[self.starts[word] + offset] & _LOW_BYTE_MASKS.take(
            self.lengths[word] - offset, mode="clip"
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(chunks) + offset.view(np.uint64) * GOLDEN_RATIO_64), n_extra
        )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_RATIO_64

    def letters(self) -> np.ndarray:
        """Return the concatenated bytes of all words."""
        return self._data[self._in_word]

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        return dictionary_encode(binary_array(self.letters(), self.lengths))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every ``width``-word shingle that lies within a single text."""
        hashes = window_hashes(self.hashes, width)
        first_words = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return hashes[first_words], first_words

    def code_point_spans(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the words ``first .. stop - 1`` within their text."""
        continuation_bytes = np.flatnonzero((self._data & 0xC0) == 0x80)
        last = stop - 1
        byte_offsets = np.stack(
            [
                self._offsets[self.owners[first]],
                self.starts[first],
                self.starts[last] + self.lengths[last],
            ]
        )
        text_start, start, end = (
            byte_offsets - continuation_bytes.searchsorted(byte_offsets)
        ).astype(np.int32)
        return start - text_start, end - text_start


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))
