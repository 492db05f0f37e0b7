"""Monitor the stay distribution and live model quality as data arrives. Late data is never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    window,
)

from wardcast.admissions import MESSAGE_ORDER
from wardcast.functions.recoding import flag
from wardcast.operators.cleaning import drop_incomplete
from wardcast.operators.metrics import is_correct, select_prediction_pairs
from wardcast.operators.relational import filter_class, union_all
from wardcast.plans.cleaning import merge_stay_bands, stay_label
from wardcast.plans.updates import discharges
from wardcast.sources.tables import stream_table
from wardcast.streaming.runner import StreamJob, apply_count_deltas, deduplicate_stream

_MICROSECONDS_PER_DAY = 86_400_000_000


def stream_daily_stay_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``daily_mix`` table of reported stay counts per recorded day, region and stay class.

    Replayed messages are deduplicated. ``n_late`` counts messages that took more than 24 hours to arrive.
    """
    job = StreamJob(spark, "stream_daily_stay_mix", output_dir, interval)
    reports_table = job.table("reports")
    daily_mix_table = job.table("daily_mix")
    group_cols = ["recorded_day", "hospital_region_code", "stay"]

    def update_daily_mix(tag: str) -> None:
        apply_count_deltas(
            daily_mix_table,
            reports_table.written(tag).select(
                *group_cols, lit(1).alias("n_messages"), "n_late"
            ),
            group_cols,
            tag,
        )

    feed_df = drop_incomplete(
        stream_table(spark, data_dir, "admission_feed"), ["stay", "recorded_at"]
    )
    delay_micros = unix_micros("received_at") - unix_micros("recorded_at")
    reports_df = merge_stay_bands(feed_df).withColumns(
        {
            "recorded_day": _to_utc_date(col("recorded_at")),
            "n_late": flag(delay_micros > _MICROSECONDS_PER_DAY),
        }
    )
    job.run(
        deduplicate_stream(reports_df.select("message_id", *group_cols, "n_late")),
        reports_table,
        then=update_daily_mix,
    )
    return daily_mix_table.read()


def stream_weekly_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``weekly_accuracy`` per model and split, over 7-day sliding windows starting at each UTC midnight."""
    job = StreamJob(spark, "stream_weekly_accuracy", output_dir, interval)
    accuracy_df = (
        select_prediction_pairs(
            stream_table(spark, data_dir, "scored_cases"),
            ["model", "split", "scored_at"],
        )
        .groupBy("model", "split", window("scored_at", "7 days", "1 day"))
        .agg(count("*").alias("n_rows"), count_if(is_correct()).alias("n_right"))
        .select(
            "model",
            "split",
            _to_utc_date(col("window.start")).alias("first_day"),
            "n_rows",
            "n_right",
        )
        .withColumn("accuracy", col("n_right") / col("n_rows"))
    )
    accuracy_table = job.table("weekly_accuracy", keys=["model", "split", "first_day"])
    job.run(accuracy_df, accuracy_table)
    return accuracy_table.read()


def stream_live_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``confusion`` matrix of each model's first live prediction per case against the latest stay.

    A stream-stream join can neither wait indefinitely nor retract a match when a stay is corrected.
    Instead, both streams are aggregated per case into ``facts``, and each micro-batch retracts its cases'
    previous (label, prediction) pairs and adds the current ones. No other cases are read.
    """
    job = StreamJob(spark, "stream_live_confusion", output_dir, interval)
    facts_table = job.table("facts", keys=["case_id", "is_guess", "model"])
    confusion_table = job.table("confusion")

    def update_confusion_matrix(tag: str) -> None:
        changes_df = facts_table.written(tag)
        delta_dfs = [
            _build_confusion_deltas(
                (
                    facts_table.look_up(changes_df)
                    if confusion_table.exists()
                    else changes_df
                ),
                sign=1,
            )
        ]
        if confusion_table.exists():
            delta_dfs.append(
                _build_confusion_deltas(
                    facts_table.look_up(changes_df, before=tag), sign=-1
                )
            )
        apply_count_deltas(
            confusion_table,
            union_all(*delta_dfs),
            ["model", "label", "prediction"],
            tag,
        )

    live_df = filter_class(
        stream_table(spark, data_dir, "scored_cases"), "split", "live"
    )
    predictions_df = drop_incomplete(live_df, ["prediction"]).select(
        "case_id",
        lit(True).alias("is_guess"),
        "model",
        struct("scored_at", "prediction").alias("guess"),
    )
    outcomes_df = discharges(stream_table(spark, data_dir, "admission_feed")).select(
        "case_id",
        lit(False).alias("is_guess"),
        lit("").alias("model"),
        struct(*MESSAGE_ORDER, stay_label().alias("label")).alias("outcome"),
    )
    facts_df = (
        union_all(predictions_df, outcomes_df, fill_missing=True)
        .groupBy(*facts_table.keys)
        .agg(
            F.min("guess")["prediction"].alias("prediction"),
            F.max("outcome")["label"].alias("label"),
        )
    )
    job.run(facts_df, facts_table, then=update_confusion_matrix)
    return confusion_table.read()


def _build_confusion_deltas(facts_df: DataFrame, sign: int) -> DataFrame:
    predictions_df = facts_df.filter("is_guess").select(
        "case_id", "model", "prediction"
    )
    labels_df = drop_incomplete(facts_df.select("case_id", "label"))
    return predictions_df.join(labels_df, "case_id").select(
        "model", "label", "prediction", lit(sign).alias("n_cases")
    )


def _to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
