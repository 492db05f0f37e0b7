"""Merge classes, drop duplicate and incomplete rows, and count the rows left after each step."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from wardcast.functions.recoding import lookup, concat_matching_names
from wardcast.functions.rows import fingerprint, is_present
from wardcast.operators.joins import semi_join_keys


def merge_classes(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace column values that exactly match a key in ``mapping``. Other values are unchanged."""
    return df.withColumn(column, coalesce(lookup(col(column), mapping), col(column)))


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows, optionally by ``subset``. Duplicates are combined map-side before the shuffle."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def select_from_distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and select ``columns``. The other columns are shuffled only as a fingerprint."""
    other_columns = [name for name in df.columns if name not in columns]
    return (
        df.select(*columns, *(fingerprint(other_columns) if other_columns else ()))
        .distinct()
        .select(*columns)
    )


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true where none of the columns is null or NaN."""
    return is_present(*[df.schema[name] for name in subset or df.columns])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN. Unlike ``dropna``, this pushes per-column predicates down to the file scan."""
    return df.filter(is_complete(df, subset))


def count_rows_by_cleaning_stage(df: DataFrame, by: str) -> DataFrame:
    """Count the raw, distinct, and distinct complete rows for each value of ``by``."""
    flagged_df = df.select(
        by, is_complete(df).alias("_complete"), *fingerprint(df.columns)
    )
    distinct_df = flagged_df.groupBy(*flagged_df.columns).agg(
        count("*").alias("copies")
    )
    return distinct_df.groupBy(by).agg(
        F.sum("copies").alias("n_raw"),
        count("*").alias("n_distinct"),
        count_if("_complete").alias("n_clean"),
    )


def find_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that have multiple distinct complete rows, and the columns in which those rows differ.

    Duplicate keys are found from the key column alone, so only their rows need a full comparison.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    versions_df = drop_duplicates(semi_join_keys(drop_incomplete(df), duplicate_keys))
    conflict_flags = {
        name: F.min(name) != F.max(name) for name in df.columns if name != key
    }
    return (
        versions_df.groupBy(key)
        .agg(
            count("*").alias("n_versions"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
        )
        .filter(col("n_versions") > 1)
    )
