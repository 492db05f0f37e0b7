"""A size-bounded Bloom filter that drops most non-matching hashes before a join's shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

# Cap the filter at 2**22 64-bit slots (32 MB). The false-positive rate rises once hashes outnumber slots.
MAX_SLOT_BITS = 22

_BITS_PER_HASH = 4


class BloomFilter:
    """Blocked Bloom filter built from a single-column DataFrame of 64-bit hashes. It has no false negatives."""

    def __init__(self, hashes: DataFrame):
        self._slot_bits = min(MAX_SLOT_BITS, max(1, hashes.count().bit_length()))
        slot_masks = (
            hashes.mapInArrow(
                partial(_hashes_to_bit_masks, slot_bits=self._slot_bits),
                "slot long, bits long",
            )
            .groupBy("slot")
            .agg(bit_or("bits").alias("bits"))
            .toArrow()
        )
        self._slots = np.zeros(1 << self._slot_bits, np.int64)
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots, masks = _slots_and_bits(hashes, self._slot_bits)
        return self._slots.take(slots) & masks == masks


def _slots_and_bits(
    hashes: np.ndarray, slot_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index (from its high bits) and bit mask (one bit per low-order 6-bit group)."""
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_HASH):
        masks |= 1 << (hashes >> 6 * i & 63)
    return (hashes >> 64 - slot_bits).view(np.int64), masks.view(np.int64)


def _hashes_to_bit_masks(
    batches: Iterator[pa.RecordBatch], slot_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, masks = _slots_and_bits(
            batch.column(0).to_numpy().view(np.uint64), slot_bits
        )
        yield pa.record_batch({"slot": slots, "bits": masks})
