"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardcast.admissions import ADMISSION_SCHEMA
from wardcast.operators.relational import require_columns
from wardcast.sources.folders import escape_glob

_ADMISSION_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ADMISSION_SCHEMA
)

LINEAR_MODEL_SCHEMA = "intercepts array<double>, weights array<array<double>>"
TREE_SCHEMA = (
    "tree_id bigint, "
    "nodes array<struct<node int, slot int, threshold double, missing_left boolean, scores array<double>>>"
)

TABLE_SCHEMAS = {
    "admissions": _ADMISSION_DDL,
    "admission_lines": "file_name string, line_no bigint, line string",
    "admission_feed": f"message_id bigint, recorded_at timestamp, received_at timestamp, {_ADMISSION_DDL}",
    "case_vectors": "example_id bigint, split string, label double, features array<double>",
    "scored_cases": (
        "case_id bigint, model string, split string, label double, prediction double, scored_at timestamp"
    ),
    "linear_models": f"model string, {LINEAR_MODEL_SCHEMA}",
    "model_trees": f"model string, {TREE_SCHEMA}",
}

# Cap the micro-batch size so that a restart during a backlog loses little work.
BATCH_BYTES_SETTING = "spark.wardcast.maxBytesPerBatch"
MAX_BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and validate that it has the expected columns and types."""
    df = spark.read.parquet(escape_glob(table_path(data_dir, table_name)))
    return require_columns(df, StructType.fromDDL(TABLE_SCHEMAS[table_name]))


def create_file_stream_reader(
    spark: SparkSession, all_at_once: bool = False
) -> DataStreamReader:
    """Create a file stream reader that picks up every file, regardless of age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(MAX_BYTES_PER_BATCH))
    return (
        reader if all_at_once else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, all_at_once: bool = False
) -> DataFrame:
    """Read an input table as a file stream. ``all_at_once`` disables the micro-batch size limit."""
    # The file stream source can read a single file only through a glob pattern.
    glob_pattern = escape_glob(f"{data_dir}/{table_name}") + ".{parquet}"
    return (
        create_file_stream_reader(spark, all_at_once)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(glob_pattern)
    )
