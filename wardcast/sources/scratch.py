"""Materialize intermediate DataFrames in the cluster's shared directory.

Writing a DataFrame truncates its lineage, makes it survive executor loss, and gives Spark accurate size
statistics, so it is broadcast only if it really is small.
"""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardcast import session
from wardcast.sources import folders

# Shuffle files are never reused after a write completes, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDir:
    """A new directory for one step's intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = folders.resolve_output_dir(spark, name)
        self._n_tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, scratch_path = folders.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(scratch_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        with session.settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(folders.escape_glob(path))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back. The files are kept, as the result depends on them."""
    return ScratchDir(df.sparkSession, name).store(df)


def materialise_in_small_tasks(df: DataFrame, n_rows: int, name: str) -> DataFrame:
    """Materialize ``df`` if computing it processes more narrow rows (about ``n_rows``) than fit in one small task."""
    if n_rows <= session.SMALL_TASK_ROWS:
        return df
    with session.small_tasks(df.sparkSession, n_rows):
        return keep(df, name)
