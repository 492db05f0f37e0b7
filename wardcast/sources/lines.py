"""Read text files as numbered lines, along with each file's header line."""

import re
from typing import NamedTuple, Self
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from wardcast.operators.joins import skew_aware_left_join
from wardcast.operators.relational import repartition_small_scan
from wardcast.sources import folders
from wardcast.sources.scratch import ScratchDir

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class FilesWithHeaders(NamedTuple):
    """A set of text files, represented as a DataFrame of lines and a DataFrame of headers."""

    lines: DataFrame
    """One row per line: ``file_name``, 1-based ``line_no`` and ``line``."""
    headers: DataFrame
    """One row per file that has a line 1: ``file_name``, ``header`` and, if known, ``n_lines``."""

    @classmethod
    def from_table(cls, lines_df: DataFrame) -> Self:
        """Build from a DataFrame that already has line numbers."""
        headers_df = (
            lines_df.filter(col("line_no") == 1)
            .groupBy("file_name")
            .agg(F.min("line").alias("header"))
        )
        return cls(repartition_small_scan(lines_df), headers_df)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, scratch: ScratchDir | None = None
    ) -> Self:
        """Read all files under a directory recursively. Spark skips names that start with _ or a dot."""
        # File splits depend on the core count, which may change between scans. A scan uses the config
        # of the session that created it, so pin the minimum partition count in a cloned session.
        pinned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        pinned_session.conf.set(
            _MIN_PARTITIONS_KEY,
            spark.conf.get(_MIN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism,
        )
        located_df = with_line_location(
            pinned_session.read.text(
                folders.escape_glob(folder), recursiveFileLookup=True
            ),
            folder,
        )
        return cls.from_blocks(
            spark.createDataFrame([], located_df.schema).limit(0).union(located_df),
            scratch,
        )

    @classmethod
    def from_blocks(
        cls, located_df: DataFrame, scratch: ScratchDir | None = None
    ) -> Self:
        """Build from ``with_line_location`` output with stable partitioning, such as a micro-batch.

        To avoid shuffling a whole file to one task, lines are numbered within each input block and then
        offset by the line count of the file's preceding blocks. Only the per-block metadata is written:
        to ``scratch`` if given, otherwise permanently to the shared directory.
        """
        scratch = scratch or ScratchDir(located_df.sparkSession, "line_counts")
        lines_df = located_df.withColumn("position", monotonically_increasing_id())
        file_window = Window.partitionBy("file_name")
        block_stats_df = scratch.store(
            lines_df.groupBy("file_name", "block")
            .agg(
                count("*").alias("n"),
                F.max("position").alias("last"),
                min_by("line", "position").alias("header"),
            )
            .withColumn(
                "shift", F.sum("n").over(file_window.orderBy("block")) - col("last")
            )
            .withColumn("n_lines", F.sum("n").over(file_window))
        )
        offsets_df = block_stats_df.select("file_name", "block", "shift")
        line_no = (col("position") + col("shift")).alias("line_no")
        return cls(
            lines_df.join(offsets_df, ["file_name", "block"]).select(
                "file_name", line_no, "line"
            ),
            block_stats_df.filter(col("block") == 0).select(
                "file_name", "header", "n_lines"
            ),
        )

    def with_headers(self, **derived_columns: Column) -> DataFrame:
        """Join each line to its file's ``header`` and to columns derived from the header once per file."""
        row_count_col = "n_lines" if "n_lines" in self.headers.columns else None
        return skew_aware_left_join(
            self.lines,
            self.headers.withColumns(derived_columns),
            ["file_name"],
            row_count_col,
            measure=True,
        )


def unread_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each file that Spark skips to the reason: ``hidden`` (by its name) or ``empty``."""
    skip_reasons = {
        name: (
            "hidden"
            if re.search(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$", name)
            else None if size else "empty"
        )
        for name, size in folders.list_files(spark, folder)
    }
    return {name: reason for name, reason in skip_reasons.items() if reason}


def with_line_location(text_df: DataFrame, folder: str) -> DataFrame:
    """Add each line's file path (relative to ``folder``) and block offset to a batch or streaming text scan."""
    root_path = urlsplit(
        folders.get_qualified_uri(text_df.sparkSession, folder)
    ).path.rstrip("/")
    file_path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    relative_path = url_decode(
        replace(substr(file_path, lit(len(root_path) + 2)), lit("+"), lit("%2B"))
    )
    return text_df.select(
        coalesce(nullif(relative_path, lit("")), "_metadata.file_name").alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
