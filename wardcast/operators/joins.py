"""Many-to-one joins that handle data skew, where a few hot keys account for most of the rows."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StringType

from wardcast.functions.rows import all_of
from wardcast.operators.relational import estimate_size_bytes

ROWS_PER_SLICE = 100_000

# Caps the broadcast list of hot keys. A key that is not on the list is still joined, without
# salting, and accounts for less than 1 / MAX_BUSY_KEYS of the rows.
MAX_BUSY_KEYS = 10_000

# Limits on the keys collected to the driver to prune a scan, and on the range predicates built from them.
MAX_LOOKUP_KEYS = 100_000
_MAX_KEY_RANGES = 128


def skew_aware_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_count: str | None = None,
    measure: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    Rows with an unmatched or null key are kept, with nulls in the added columns. ``lookup_df``
    is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are
    shuffled, and hot keys are salted to spread their rows across tasks.

    If ``lookup_df`` already has a column with each key's row count, pass its name as ``row_count`` to save a pass.
    Set ``measure`` if ``lookup_df`` is likely much smaller than its source, which Spark's estimate won't reflect.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df, measure):
        joined_df = rows.join(broadcast(lookup_df), keys, "left")
    else:
        joined_df = _salted_join(rows, lookup_df, keys, row_count)
    return joined_df.select(
        *rows.columns, *[name for name in lookup_df.columns if name not in keys]
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, a DataFrame of distinct keys."""
    return _flag_matching_keys(rows, keys).filter("_listed").drop("_listed")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is null or not in ``keys``, a DataFrame of distinct keys."""
    return (
        _flag_matching_keys(rows, keys).filter(col("_listed").isNull()).drop("_listed")
    )


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a pushdown filter that matches a superset of the integers in the single column of ``keys``.

    It consists of a few ranges split at the largest gaps between keys, or one min-max range if there are too many keys.
    """
    (name,) = keys.columns
    collected_keys = keys.dropna().limit(MAX_LOOKUP_KEYS + 1).toArrow()[0]
    if len(collected_keys) > MAX_LOOKUP_KEYS:
        return col(name).between(*keys.agg(F.min(name), F.max(name)).first())
    sorted_keys = sorted(collected_keys.unique().to_pylist())
    gap_indices = sorted(
        range(1, len(sorted_keys)), key=lambda i: sorted_keys[i - 1] - sorted_keys[i]
    )[: _MAX_KEY_RANGES - 1]
    bounds = sorted(
        {
            0,
            len(sorted_keys),
            *(i for i in gap_indices if sorted_keys[i] - sorted_keys[i - 1] > 1),
        }
    )
    ranges = [
        f"{name} >= {sorted_keys[start]} AND {name} <= {sorted_keys[stop - 1]}"
        for start, stop in pairwise(bounds)
    ]
    return expr(" OR ".join(ranges) or "false")


def fits_broadcast(df: DataFrame, measure: bool = False) -> bool:
    """Check whether the estimated size, or with ``measure`` the measured size, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(df) <= threshold:
        return True
    if not measure:
        return False
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= threshold


def _flag_matching_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    # Measuring the size of cached keys is cheap, and may avoid shuffling the rows.
    return skew_aware_left_join(
        rows,
        keys.withColumn("_listed", lit(True)),
        keys.columns,
        measure=keys.is_cached,
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], row_count: str | None
) -> DataFrame:
    """Left join, replicating each hot key's lookup row per salt bucket. Null keys never match and need no replicas."""
    has_key = all_of(col(key).isNotNull() for key in keys)
    lookup_df = lookup_df.filter(has_key)
    if row_count:
        hot_keys = _find_hot_keys(lookup_df, keys, row_count)
        right_df = lookup_df.withColumn("_n_slices", _salt_bucket_count(row_count))
    else:
        hot_keys = _find_hot_keys(
            rows.filter(has_key).groupBy(*keys).agg(count("*").alias("_n_rows")),
            keys,
            "_n_rows",
        )
        right_df = lookup_df.join(hot_keys, keys, "left")
    n_buckets = coalesce("_n_slices", lit(1))
    salt = _deterministic_salt(rows)
    salt_bucket = (
        when(~has_key, salt).when(n_buckets > 1, pmod(salt, n_buckets)).otherwise(0)
    )

    salted_df = rows.join(hot_keys, keys, "left").select(
        *rows.columns, salt_bucket.alias("_slice")
    )
    replicated_df = right_df.select(
        *lookup_df.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_slice")
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], "left")


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries.

    Hashing the numeric and string columns spreads a key whose rows are colocated in the input,
    and hashing the partition ID spreads exact duplicates.
    """
    hash_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return F.hash(spark_partition_id(), *hash_columns)


def _find_hot_keys(counts_df: DataFrame, keys: list[str], row_count: str) -> DataFrame:
    # Ordering by all columns prevents column pruning, so Spark computes ``counts_df`` once and reuses it.
    return broadcast(
        counts_df.filter(col(row_count) > ROWS_PER_SLICE)
        .orderBy(desc(row_count), *keys, *counts_df.columns)
        .limit(MAX_BUSY_KEYS)
        .select(*keys, _salt_bucket_count(row_count).alias("_n_slices"))
    )


def _salt_bucket_count(row_count: str) -> Column:
    return ceil(col(row_count) / ROWS_PER_SLICE).cast("int")
