"""Incrementally ingest admissions from CSV exports and from the admission feed."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardcast.admissions import ADMISSION_COLUMNS, ADMISSION_SCHEMA
from wardcast.operators.cleaning import drop_incomplete
from wardcast.plans.cleaning import merge_stay_bands
from wardcast.plans.loading import has_line_table
from wardcast.sources.csv_files import (
    check_lines,
    file_ledger,
    loaded_rows,
    rejected_lines,
)
from wardcast.sources.folders import escape_glob
from wardcast.sources.lines import FilesWithHeaders, with_line_location, unread_files
from wardcast.sources.scratch import ScratchDir
from wardcast.sources.tables import create_file_stream_reader, stream_table
from wardcast.streaming.runner import StreamJob, deduplicate_stream


def stream_csv_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each new CSV export exactly once and return the per-file ledger.

    Exports must arrive atomically, either as files in a directory or as additions to a data directory's
    ``admission_lines`` table. Valid rows go to ``admissions`` and rejected lines to ``quarantine``. Files
    that Spark skips appear in the ledger with zero counts, and in ``unread_files`` with the reason.
    """
    job = StreamJob(spark, "stream_csv_ingest", output_dir, interval)
    lines_table = job.table("lines")
    is_table_source = has_line_table(spark, source_dir)
    output_transforms = {
        "admissions": loaded_rows,
        "quarantine": rejected_lines,
        "ledger": file_ledger,
    }

    def validate_batch(batch_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        files = (
            FilesWithHeaders.from_table(batch_df)
            if is_table_source
            else FilesWithHeaders.from_blocks(batch_df, scratch)
        )
        return check_lines(files, ADMISSION_SCHEMA)

    def write_outputs(tag: str) -> None:
        for table_name, transform in output_transforms.items():
            job.table(table_name).append(transform(lines_table.written(tag)), tag)
        if interval and not is_table_source:
            _record_skipped_files(job, source_dir)

    if is_table_source:
        job.run(
            stream_table(spark, source_dir, "admission_lines", all_at_once=True),
            lines_table,
            validate_batch,
            write_outputs,
        )
    else:
        text_df = create_file_stream_reader(spark).text(
            escape_glob(source_dir), recursiveFileLookup=True
        )
        job.run(
            with_line_location(text_df, source_dir),
            lines_table,
            validate_batch,
            write_outputs,
        )
        _record_skipped_files(job, source_dir)
    return job.table("ledger").read()


def _record_skipped_files(job: StreamJob, landing_dir: str) -> None:
    """Record hidden and empty files from the directory listing, since Spark silently skips them."""
    skip_reasons = unread_files(job.spark, landing_dir)
    skipped_table = job.table("unread_files")
    ledger_table = job.table("ledger")
    if skip_reasons:
        skipped_df = job.spark.createDataFrame(
            pa.table(
                {"file_name": list(skip_reasons), "reason": list(skip_reasons.values())}
            )
        )
        newly_skipped_df = (
            skipped_df.join(skipped_table.read(), "file_name", "left_anti")
            if skipped_table.exists()
            else skipped_df
        )
        if not newly_skipped_df.isEmpty():
            skipped_table.append(newly_skipped_df, f"unread{len(skipped_table.tags())}")
    for tag in skipped_table.tags():
        unread_df = skipped_table.written(tag).withColumns(
            {"header_ok": lit(False), "outcome": lit("unread")}
        )
        ledger_table.append(file_ledger(unread_df), tag)


def stream_clean_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append discharged cases to ``clean``, merging stay bands and dropping incomplete and duplicate rows."""
    job = StreamJob(spark, "stream_clean_admissions", output_dir, interval)
    complete_df = drop_incomplete(
        stream_table(spark, data_dir, "admission_feed").select(*ADMISSION_COLUMNS)
    )
    clean_table = job.table("clean")
    job.run(deduplicate_stream(merge_stay_bands(complete_df)), clean_table)
    return clean_table.read()
