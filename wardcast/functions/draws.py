"""Deterministic pseudo-random numbers in [0, 1), computed by hashing a row's values.

Spark's ``rand`` depends on row order within partitions, so a retried task may generate different
values and put the same row in both train and test. Hashing avoids this. Use a distinct ``purpose``
to salt each sampling decision: with a shared salt, every row sampled at 0.3 would also fall below
a 0.7 split threshold.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_DOUBLE_PRECISION_BITS = 53


def hash_uniform(columns: Iterable[str], purpose: str, seed: int) -> Column:
    """Return a uniform value from a fast hash of ``columns``. Rows with equal inputs get the same value."""
    digest = xxhash64(lit(f"{purpose}:{seed}"), *columns)
    return shiftrightunsigned(digest, 64 - _DOUBLE_PRECISION_BITS) / float(
        2**_DOUBLE_PRECISION_BITS
    )


def portable_hash_uniform(key: str, purpose: str, seed: int) -> Column:
    """Return a uniform value reproducible outside Spark, from the first 32 bits of the MD5 of ``purpose:seed:key``."""
    digest = md5(concat(lit(f"{purpose}:{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
