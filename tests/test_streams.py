"""Streaming jobs produce the same tables regardless of input batching, ordering or failures."""

import math
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    CSV_HEADER,
    add_rows,
    assert_same_rows,
    make_csv_line,
    day_timestamp,
    make_message,
    sum_plan_metric,
    run_sql,
    read_table_rows,
)
from wardcast import streaming
from wardcast.sources import folders, stored_table
from wardcast.sources.stored_table import StoredTable
from wardcast.sources.tables import BATCH_BYTES_SETTING
from wardcast.streaming import final_results_sql as sql

STREAMS = [
    pytest.param(streaming.stream_clean_admissions, sql.CLEAN_FEED, id="clean"),
    pytest.param(
        streaming.stream_patient_profile, sql.FEED_PATIENT_PROFILE, id="profile"
    ),
    pytest.param(streaming.stream_open_cases, sql.OPEN_CASES, id="open_cases"),
    pytest.param(streaming.stream_daily_stay_mix, sql.DAILY_STAY_MIX, id="daily_mix"),
    pytest.param(
        streaming.stream_weekly_accuracy, sql.WEEKLY_ACCURACY, id="weekly_accuracy"
    ),
    pytest.param(
        streaming.stream_live_confusion, sql.LIVE_CONFUSION, id="live_confusion"
    ),
]


def run_until_first_commit(job, *args):
    """Run a streaming job and inject a failure right after the first table commits the batch."""
    original_publish = folders.publish_text

    def publish_and_fail(spark, path, text):
        original_publish(spark, path, text)
        if "-batch" in path:
            raise ConnectionError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(folders, "publish_text", publish_and_fail)
        job(*args)


@pytest.mark.parametrize(("job", "statement"), STREAMS)
def test_stream_over_a_single_file_matches_sql(spark, medium_dir, job, statement):
    assert_same_rows(job(spark, medium_dir), run_sql(statement, medium_dir))


@pytest.mark.parametrize(("job", "statement"), STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_a_crash(
    spark, awkward_dir, tmp_path, job, statement
):
    data_dir = str(tmp_path / "data [1]")
    output_dir = str(tmp_path / "output")
    tables = {
        name: read_table_rows(awkward_dir, name)
        for name in ("admission_feed", "scored_cases")
    }
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    for batch in range(3):
        for name, rows in tables.items():
            add_rows(data_dir, name, rows[batch::3])
        if batch == 1:
            run_until_first_commit(job, spark, data_dir, output_dir)
        assert_same_rows(job(spark, data_dir, output_dir), run_sql(statement, data_dir))
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(statement, awkward_dir))


def test_correction_reassigns_case_to_new_patient(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    data_dir = add_rows(
        tmp_path, "admission_feed", [make_message(1, recorded=1, patientid=100)]
    )
    assert [
        row.patientid
        for row in streaming.stream_patient_profile(
            spark, data_dir, output_dir
        ).collect()
    ] == [100]
    add_rows(
        tmp_path,
        "admission_feed",
        [
            make_message(2, recorded=2, patientid=200),
            make_message(3, None, patientid=300),
        ],
    )
    assert [
        row.patientid
        for row in streaming.stream_patient_profile(
            spark, data_dir, output_dir
        ).collect()
    ] == [200]


def test_late_intake_does_not_reopen_discharged_case(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    data_dir = add_rows(
        tmp_path,
        "admission_feed",
        [make_message(1, recorded=9), make_message(2, 5, case_id=2, stay=None)],
    )
    streaming.stream_open_cases(spark, data_dir, output_dir)
    add_rows(
        tmp_path,
        "admission_feed",
        [
            make_message(3, recorded=1, stay=None),
            make_message(4, 3, case_id=2, stay=None),
        ],
    )
    (ward,) = (
        streaming.stream_open_cases(spark, data_dir, output_dir).toArrow().to_pylist()
    )
    assert (ward["n_open"], ward["open_since"]) == (1, day_timestamp(3))


def test_days_are_utc_in_any_session_time_zone(spark, awkward_dir):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_same_rows(
        streaming.stream_daily_stay_mix(pacific_session, awkward_dir),
        run_sql(sql.DAILY_STAY_MIX, awkward_dir),
    )
    assert_same_rows(
        streaming.stream_weekly_accuracy(pacific_session, awkward_dir),
        run_sql(sql.WEEKLY_ACCURACY, awkward_dir),
    )


def test_state_is_on_disk_and_session_conf_is_unchanged(spark, small_dir, tmp_path):
    original_conf = spark.conf.getAll
    streaming.stream_clean_admissions(spark, small_dir, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert list(tmp_path.glob("progress/state/**/*.changelog"))


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    data_dir = add_rows(tmp_path / "data", "admission_feed", [make_message(1)])
    staging_dir = Path(
        add_rows(
            tmp_path / "staged",
            "admission_feed",
            [make_message(2), make_message(3, case_id=2)],
        )
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_clean_admissions,
            spark,
            data_dir,
            interval="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            next(staging_dir.glob("*/*")).rename(
                f"{data_dir}/admission_feed.parquet/later.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(row.case_id for row in future.result().collect()) == [1, 2]


def test_csv_ingest_preserves_file_name_and_line_numbers_for_large_export(
    spark, tmp_path
):
    other_fields = make_csv_line().partition(",")[2]
    lines = [
        CSV_HEADER,
        *[f"{case_id},{other_fields}" for case_id in range(2, 100_010)],
    ]
    rows = [
        {"file_name": "long.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    ledger_df = streaming.stream_csv_ingest(
        spark, add_rows(tmp_path, "admission_lines", rows), f"{tmp_path}/output"
    )
    assert ledger_df.collect() == [("long.csv", True, 1, 100_008, 0)]
    admissions_df = StoredTable(spark, f"{tmp_path}/output/admissions").read()
    assert (
        admissions_df.filter("case_id = line_no AND file_name = 'long.csv'").count()
        == 100_008
    )


def test_ledger_lists_hidden_and_empty_files_once(spark, tmp_path):
    (tmp_path / "in" / "_old").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", ".c.csv", "_old/d.csv"):
        (tmp_path / "in" / name).write_text(f"{CSV_HEADER}\n{make_csv_line()}\n")
    (tmp_path / "in" / "empty.csv").touch()
    for _ in range(2):
        ledger_df = streaming.stream_csv_ingest(
            spark, f"{tmp_path}/in", f"{tmp_path}/output"
        )
    skipped_files = {
        ".c.csv": "hidden",
        "_b.csv": "hidden",
        "_old/d.csv": "hidden",
        "empty.csv": "empty",
    }
    assert sorted(ledger_df.collect()) == sorted(
        [("a.csv", True, 1, 1, 0), *[(name, False, 0, 0, 0) for name in skipped_files]]
    )
    assert (
        dict(StoredTable(spark, f"{tmp_path}/output/unread_files").read().collect())
        == skipped_files
    )


def test_correcting_large_deposits_preserves_precision_of_total(spark, tmp_path):
    def ingest_and_get_total(*messages: dict) -> float | None:
        data_dir = add_rows(tmp_path, "admission_feed", list(messages))
        return (
            streaming.stream_patient_profile(spark, data_dir, f"{tmp_path}/output")
            .first()
            .total_admission_deposit
        )

    deposits = [0.1, 1e-9, 1e10, 1e300, math.inf]
    assert (
        ingest_and_get_total(
            *[
                make_message(
                    case_id, case_id=case_id, admission_deposit=deposits[case_id]
                )
                for case_id in range(5)
            ]
        )
        == math.inf
    )
    corrections = [
        make_message(9 + case_id, 1, case_id=case_id, admission_deposit=None)
        for case_id in (2, 3, 4)
    ]
    assert ingest_and_get_total(*corrections) == 0.1 + 1e-9


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the number of stored rows Spark scans for each lookup of at most two keys."""
    original_look_up = StoredTable.look_up
    scan_counts = []

    def instrumented_look_up(table, keys, before=None):
        matched_df = original_look_up(table, keys, before)
        if keys.count() <= 2:
            scan_counts.append(
                sum_plan_metric(matched_df, "Scan parquet", "numOutputRows")
            )
        return matched_df

    monkeypatch.setattr(stored_table, "ROWS_PER_PAGE", 100)
    monkeypatch.setattr(StoredTable, "look_up", instrumented_look_up)
    return scan_counts


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "statement"),
    [param for param in STREAMS if param.id in ("profile", "live_confusion")],
)
def test_small_batch_scan_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, rows_read, job, statement
):
    """Large batches of new cases alternate with small batches that correct one of the placeholder patient's cases."""
    monkeypatch.setattr(stored_table, "MAX_PENDING_MERGES", 4)
    for batch in range(22):
        case_ids = [0] if batch % 2 else range(1000 * batch, 1000 * batch + 2000)
        add_rows(
            tmp_path,
            "admission_feed",
            [
                make_message(
                    case_id, batch, case_id=case_id, patientid=case_id * (case_id % 3)
                )
                for case_id in case_ids
            ],
        )
        os.utime(
            tmp_path / f"admission_feed.parquet/part-{batch}.parquet",
            (0, day_timestamp(batch).timestamp()),
        )
    prediction = {
        "model": "m",
        "split": "live",
        "prediction": 1.0,
        "scored_at": day_timestamp(0),
    }
    add_rows(
        tmp_path,
        "scored_cases",
        [prediction | {"case_id": case_id} for case_id in range(0, 22_000, 10)],
    )
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    assert_same_rows(job(session, str(tmp_path)), run_sql(statement, tmp_path))
    assert len(rows_read) == 22 and max(rows_read) < 1000


def test_csv_ingest_splits_large_file_into_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join(
            [CSV_HEADER, *[make_csv_line(case_id=case_id) for case_id in range(2, 500)]]
        )
    )
    session = spark.newSession()
    output_dir = folders.resolve_output_dir(spark, "long_file")
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    assert streaming.stream_csv_ingest(
        session, str(tmp_path), output_dir
    ).collect() == [("long.csv", True, 1, 498, 0)]
    assert len(StoredTable(spark, f"{output_dir}/lines").read().inputFiles()) > 8
    assert (
        StoredTable(spark, f"{output_dir}/admissions")
        .read()
        .filter("case_id = line_no")
        .count()
        == 498
    )
