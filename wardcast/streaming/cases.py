"""Track cases through intake, discharge and correction, and maintain aggregates over them.

The state store holds each case's latest message, so older messages that arrive late have no effect.
Each micro-batch upserts its changed cases into a case table, from which the aggregates are updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from wardcast.admissions import MESSAGE_ORDER, VISIT_COLUMNS
from wardcast.operators.cleaning import drop_incomplete
from wardcast.operators.relational import cached, get_latest_per_key, union_all
from wardcast.operators.tallies import apply_changes
from wardcast.plans.features import (
    get_patient_aggregation_spec,
    with_department_changed,
)
from wardcast.sources.tables import stream_table
from wardcast.streaming.runner import StreamJob


def stream_patient_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``profiles`` table of per-patient aggregates over the latest message of each case.

    Each micro-batch retracts the previous versions of its cases from the aggregates and adds the new ones.
    No other cases are read, so a hot key such as a placeholder patient ID adds no extra cost.
    """
    job = StreamJob(spark, "stream_patient_profile", output_dir, interval)
    cases_table = job.table("cases", keys=["case_id"])
    profiles_table = job.table("profiles", keys=["patientid"])

    def update_profiles(tag: str) -> None:
        changes_df = cases_table.written(tag).withColumn("sign", lit(1))
        if profiles_table.exists():
            changes_df = union_all(
                changes_df,
                cases_table.look_up(changes_df, before=tag).withColumn("sign", lit(-1)),
            )
        with cached(drop_incomplete(changes_df, ["patientid"])) as changes_df:
            existing_df = (
                profiles_table.look_up(changes_df) if profiles_table.exists() else None
            )
            updated_df = with_department_changed(
                apply_changes(
                    changes_df, existing_df, "patientid", get_patient_aggregation_spec()
                )
            )
            profiles_table.merge(updated_df, removed=col("times_visited") == 0, tag=tag)

    visits_df = _stream_case_messages(spark, data_dir).select(
        "case_id", *MESSAGE_ORDER, *VISIT_COLUMNS
    )
    job.run(
        get_latest_per_key(visits_df, ["case_id"], MESSAGE_ORDER),
        cases_table,
        then=update_profiles,
    )
    return profiles_table.read().drop("tallies")


def stream_open_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``open_counts`` table of currently admitted patients per hospital and ward type.

    Discharged cases are deleted from ``open_cases``. That table's size is bounded by bed capacity,
    so the counts are fully recomputed after each micro-batch.
    """
    job = StreamJob(spark, "stream_open_cases", output_dir, interval)
    changes_table = job.table("case_changes")
    open_cases_table = job.table("open_cases", keys=["case_id"])
    counts_table = job.table("open_counts")

    def update_open_counts(tag: str) -> None:
        changes_df = changes_table.written(tag)
        open_cases_table.merge(changes_df, removed=~col("is_open"), tag=tag)
        grouped_by_ward = open_cases_table.read().groupBy("hospital_code", "ward_type")
        counts_df = grouped_by_ward.agg(
            count("*").alias("n_open"),
            count_if("is_extreme").alias("n_extreme"),
            F.min("first_recorded_at").alias("open_since"),
        )
        counts_table.replace(counts_df, tag)

    status = struct(
        "hospital_code",
        "ward_type",
        col("stay").isNull().alias("is_open"),
        (col("severity_of_illness") == "Extreme").alias("is_extreme"),
    )
    case_status_df = (
        _stream_case_messages(spark, data_dir)
        .groupBy("case_id")
        .agg(
            max_by(status, struct(*MESSAGE_ORDER)).alias("status"),
            F.min("recorded_at").alias("first_recorded_at"),
        )
        .select("case_id", "status.*", "first_recorded_at")
    )
    job.run(case_status_df, changes_table, then=update_open_counts)
    return counts_table.read()


def _stream_case_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(stream_table(spark, data_dir, "admission_feed"), ["case_id"])
