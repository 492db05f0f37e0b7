"""General-purpose helpers to project, filter, validate and union DataFrames."""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.types import StructType

from wardcast.functions.rows import fingerprint

_SMALL_SCAN_BYTES_PER_CORE = 8 * 2**20


def require_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, or raise an error listing every missing column and type mismatch."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))
    return rows.select(*schema.names)


def project_columns(
    rows: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Select, drop and then rename columns. ``keep`` defaults to all columns."""
    return (
        rows.select(*(keep or rows.columns))
        .drop(*drop)
        .withColumnsRenamed(dict(rename or {}))
    )


def select_features(
    rows: DataFrame, target: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Select all columns except the target and the excluded ones, such as IDs.

    Unknown column names raise an error, because a typo would leak the target or an ID into the features.
    """
    excluded_columns = {target, *exclude}
    if unknown_columns := excluded_columns - set(rows.columns):
        raise ValueError(f"no such columns: {', '.join(sorted(unknown_columns))}")
    return rows.drop(*excluded_columns)


def filter_class(rows: DataFrame, column: str, *classes: object) -> DataFrame:
    """Return the rows that belong to any of the given classes."""
    return rows.filter(col(column).isin(*classes))


def union_all(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``fill_missing`` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns, with nulls sorting lowest.

    This uses an aggregate rather than a window, so hot keys are reduced before the shuffle and
    streaming state is one row per key.
    """
    payload = struct(*[name for name in rows.columns if name not in keys])
    latest_df = rows.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def compute_content_digest(rows: DataFrame) -> str:
    """Return a content hash of the rows, including duplicates, that is independent of order and storage layout."""
    hash_df = rows.select(*fingerprint(sorted(rows.columns)))
    sums = hash_df.agg(
        count("*"),
        *[F.sum(col(name).cast("decimal(38, 0)")) for name in hash_df.columns],
    ).first()
    return hashlib.sha256(" ".join(map(str, sums)).encode()).hexdigest()[:24]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to choose join strategies. No data is read."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan whose files are too small to give each core a partition. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _SMALL_SCAN_BYTES_PER_CORE
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
