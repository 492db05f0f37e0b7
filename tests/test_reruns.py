"""Check that jobs that write tables can be rerun against the same output directory."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql
from wardcast import plans
from wardcast.admissions import STAY_CLASSES
from wardcast.plans import cleaning_sql
from wardcast.plans.cleaning import clean


def test_rerun_overwrites_clean_table_and_cleaning_is_idempotent(
    spark, small_dir, awkward_dir, tmp_path
):
    plans.admissions_clean(spark, small_dir, str(tmp_path))
    stored_df = plans.admissions_clean(spark, awkward_dir, str(tmp_path))
    assert_same_rows(stored_df, run_sql(cleaning_sql.ADMISSIONS_CLEAN, awkward_dir))
    assert_same_rows(clean(stored_df), stored_df)


def test_extracts_are_partitioned_by_class_and_overwritten_on_rerun(
    spark, small_dir, empty_dir, tmp_path
):
    extracts_df = plans.stay_class_extracts(spark, small_dir, str(tmp_path))
    assert len({Path(file).parent for file in extracts_df.inputFiles()}) == len(
        STAY_CLASSES
    )
    assert plans.stay_class_extracts(spark, empty_dir, str(tmp_path)).isEmpty()
