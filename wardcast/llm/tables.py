"""Corpus table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32
from pyspark.sql.types import StructType

from wardcast.operators.relational import (
    estimate_size_bytes,
    require_columns,
    repartition_small_scan,
)
from wardcast.sources.folders import escape_glob
from wardcast.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

N_FOLDS = 5

# A text is hundreds of times larger than its id, so broadcasting ids pays off above Spark's default threshold.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, validating that its id column is present."""
    df = spark.read.parquet(escape_glob(table_path(data_dir, name)))
    require_columns(df, StructType.fromDDL(CORPUS_SCHEMAS[name])[:1])
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few input files, which would otherwise use only a few cores."""
    has_few_files = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_small_scan(df) if has_few_files else df


def is_broadcastable(ids_df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and a materialised id table is within the size and row limits."""
    is_enabled = not ids_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        is_enabled
        and estimate_size_bytes(ids_df) <= MAX_BROADCAST_BYTES
        and ids_df.count() <= MAX_BROADCAST_ROWS
    )


def with_join_hint(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialised id table for joins with full texts. Larger ones are shuffled."""
    return broadcast(ids_df) if is_broadcastable(ids_df) else ids_df


def held_out() -> Column:
    """Return true for the 20% of documents held out from training. The split is reproducible in other systems."""
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
