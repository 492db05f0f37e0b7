"""Clean the historical admissions table and report on its data quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.admissions import (
    ADMISSION_COLUMNS,
    ORDINAL_LEVELS,
    STAY_BANDS,
    STAY_CLASSES,
    STAY_MERGES,
)
from wardcast.functions.recoding import encode_ordinal
from wardcast.operators.cleaning import (
    select_from_distinct_rows,
    count_rows_by_cleaning_stage,
    drop_incomplete,
    find_conflicts,
    merge_classes,
)
from wardcast.operators.profiling import profile_columns
from wardcast.operators.relational import (
    filter_class,
    project_columns,
    repartition_small_scan,
)
from wardcast.sources.folders import resolve_output_dir
from wardcast.sources.stored_table import StoredTable
from wardcast.sources.tables import read_table


def merge_stay_bands(df: DataFrame) -> DataFrame:
    """Merge the eleven raw stay bands into six classes. Unrecognized values are left unchanged."""
    return merge_classes(df, "stay", STAY_MERGES)


def stay_label() -> Column:
    """Encode a raw or merged stay as a class index, with 0 for the shortest and null for unrecognized values."""
    labels = {name: index for index, name in enumerate(STAY_CLASSES)}
    return encode_ordinal(
        col("stay"), labels | {band: labels[name] for band, name in STAY_MERGES.items()}
    )


def clean(
    admissions_df: DataFrame, columns: Sequence[str] = ADMISSION_COLUMNS
) -> DataFrame:
    """Drop incomplete admissions, merge stay bands and deduplicate. This operation is idempotent.

    Selecting fewer ``columns`` returns the same rows but shuffles much less data.
    """
    return select_from_distinct_rows(
        merge_stay_bands(drop_incomplete(admissions_df.select(*ADMISSION_COLUMNS))),
        columns,
    )


def read_clean_admissions(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ADMISSION_COLUMNS
) -> DataFrame:
    """Read and clean the admissions table in ``data_dir``."""
    return clean(read_table(spark, data_dir, "admissions"), columns)


def filter_valid_stays(df: DataFrame) -> DataFrame:
    """Keep the rows whose merged stay is one of the six classes."""
    return filter_class(df, "stay", *STAY_CLASSES)


def admissions_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stay bands, drop duplicate and incomplete rows, and write the result.

    The ``clean`` table from any previous run is replaced atomically.
    """
    output_path = resolve_output_dir(spark, "admissions_clean", output_dir)
    return StoredTable(spark, f"{output_path}/clean").replace(
        read_clean_admissions(spark, data_dir)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per stay before cleaning, after deduplication and after dropping incomplete rows."""
    return count_rows_by_cleaning_stage(
        merge_stay_bands(read_table(spark, data_dir, "admissions")), "stay"
    )


def conflicting_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that still have multiple versions after cleaning, and list the columns that differ."""
    return find_conflicts(
        merge_stay_bands(read_table(spark, data_dir, "admissions")), "case_id"
    )


def admissions_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, distinct values and unrecognized categories in each raw column."""
    admissions_df = repartition_small_scan(read_table(spark, data_dir, "admissions"))
    return profile_columns(admissions_df, {**ORDINAL_LEVELS, "stay": STAY_BANDS})


def stay_class_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write selected raw admission columns partitioned by stay class, and read the table back.

    A single scan writes all partitions of the ``extracts`` table, replacing the output of any previous run.
    """
    admissions_df = read_table(spark, data_dir, "admissions").withColumn(
        "stay_band", col("stay")
    )
    extracts_df = project_columns(
        filter_valid_stays(merge_stay_bands(admissions_df)),
        keep=[
            "case_id",
            "hospital_code",
            "department",
            "admission_deposit",
            "stay_band",
            "stay",
        ],
        rename={"stay": "stay_class"},
    )
    output_path = resolve_output_dir(spark, "stay_class_extracts", output_dir)
    return StoredTable(spark, f"{output_path}/extracts").replace(
        extracts_df, partition_by=["stay_class"]
    )
