"""All CSV exports in these tests, including their malformed lines, are synthetic."""

import math
from pathlib import Path
from wardcast.sources.lines import FilesWithHeaders


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "march").mkdir()
    for file_name in ("long.csv", "march/long.csv", "pédiatrie.csv"):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 5001)), encoding="utf-8"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    lines_df, headers_df = FilesWithHeaders.from_folder(session, str(tmp_path))
    assert [row.header for row in headers_df.collect()] == ["1"] * 3
    match_counts_df = (
        lines_df.filter("line_no = bigint(line)").groupBy("file_name").count()
    )
    assert dict(match_counts_df.collect()) == {
        "long.csv": 5000,
        "march/long.csv": 5000,
        "pédiatrie.csv": 5000,
    }


def test_line_numbers_are_stable_when_file_split_settings_change(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 5001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    lines_df, _ = FilesWithHeaders.from_folder(session, str(tmp_path))
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
    assert lines_df.filter("line_no = bigint(line)").count() == 5000
