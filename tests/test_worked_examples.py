"""Test reports on a small synthetic dataset against hand-computed results."""

import hashlib
import math

import pytest

from tests.support import add_rows, admission, make_message
from wardcast import plans

LONGEST_STAY_CLASS = "More than 61 Days"


@pytest.fixture(scope="module")
def ward(tmp_path_factory) -> str:
    """Write the sample tables and return their directory.

    Five admissions remain after cleaning: cases 1 and 2 for patient 100, and case 3 and two
    versions of case 4 for patient 200.
    """
    other_hospital = {
        "hospital_code": 10,
        "department": "surgery",
        "city_code_hospital": 4,
        "admission_deposit": 100.0,
    }
    admissions = [
        admission(),
        admission(),
        admission(case_id=2, stay="41-50", **other_hospital),
        admission(case_id=2, stay="51-60", **other_hospital),
        admission(
            case_id=3,
            patientid=200,
            hospital_region_code="RS",
            stay="91-100",
            extra_num_1=0,
        ),
        admission(case_id=4, patientid=200, admission_deposit=200.0),
        admission(case_id=4, patientid=200, admission_deposit=800.0, age="47"),
        admission(case_id=5, patientid=300, ward_type="W9", extra_num_2=math.nan),
        admission(case_id=6, patientid=None, stay=None),
    ]
    predictions = [
        ("ash", "train", 1, 0, 0),
        ("ash", "test", 1, 0, 0),
        ("ash", "test", 4, 0, 1),
        ("ash", "test", 2, 4, 4),
        ("ash", "test", 3, 5, 6),
        ("ash", "test", 5, 0, 0),
        ("ash", "test", 99, 4, 1),
        ("ash", "test", 1, None, 0),
        ("elm", "test", 1, 0, 0),
        ("elm", "test", 1, 0, 2),
        ("oak", "train", 1, 0, 6),
        ("oak", "test", 1, 0, math.nan),
    ]
    vectors = [
        [first, second, *[0.0] * 98]
        for first, second in ((1.0, -999.0), (3.0, -999.0), (8.0, 5.0))
    ]
    lines = [
        "Id,Big,Mixed,Text,None",
        "1,2147483648,1,1,",
        "-2,3,0.5,n/a,",
        "too,few",
        "Id,Big,Mixed,Text,None",
    ]
    data_dir = tmp_path_factory.mktemp("ward")
    add_rows(data_dir, "admissions", admissions)
    add_rows(
        data_dir,
        "scored_cases",
        [
            dict(zip(("model", "split", "case_id", "label", "prediction"), row))
            for row in predictions
        ],
    )
    add_rows(
        data_dir,
        "case_vectors",
        [{"split": "train", "features": features} for features in (*vectors, [7.0])],
    )
    add_rows(
        data_dir,
        "admission_lines",
        [
            {"file_name": "f", "line_no": n, "line": line}
            for n, line in enumerate(lines, 1)
        ],
    )
    feed = [
        *[make_message(1, 3, ward_type="W9")] * 2,
        make_message(2, 2, ward_type="W9", hospital_code=4, department=None),
    ]
    return add_rows(data_dir, "admission_feed", feed)


def assert_contains_rows(actual_df, *expected: tuple) -> None:
    rows = [tuple(row) for row in actual_df.collect()]
    assert len(rows) == len(expected)
    for row in expected:
        assert pytest.approx(row) in rows


def test_admissions_column_profile(spark, ward):
    assert_contains_rows(
        plans.admissions_column_profile(spark, ward).filter(
            "column_name IN ('patientid', 'extra_num_2', 'age', 'stay')"
        ),
        ("patientid", 9, 1, 0, 3, 0, None),
        ("extra_num_2", 9, 0, 1, 1, 1, None),
        ("age", 9, 0, 0, 2, 0, 1),
        ("stay", 9, 1, 0, 4, 0, 0),
    )


def test_cleaning_funnel(spark, ward):
    assert_contains_rows(
        plans.cleaning_funnel(spark, ward),
        ("0-10", 5, 4, 3),
        ("41-60", 2, 1, 1),
        (LONGEST_STAY_CLASS, 1, 1, 1),
        (None, 1, 1, 0),
    )


def test_conflicting_cases(spark, ward):
    assert_contains_rows(
        plans.conflicting_cases(spark, ward), (4, 2, "age,admission_deposit")
    )


def test_vector_slot_summary(spark, ward):
    assert_contains_rows(
        plans.vector_slot_summary(spark, ward).filter("slot < 3"),
        ("train", 0, 0, 3, 1, 8, 4, math.sqrt((9 + 1 + 16) / 2)),
        ("train", 1, 2, 1, 5, 5, 5, None),
        ("train", 2, 0, 3, 0, 0, 0, 0),
    )


def test_model_leaderboard(spark, ward):
    assert_contains_rows(
        plans.model_leaderboard(spark, ward),
        ("ash", 1, 6, 1, 0.5, 0.5, 1),
        ("elm", 0, 2, None, 0.5, None, 1),
        ("oak", 1, 0, 0, None, None, None),
    )


def test_metrics_by_hospital(spark, ward):
    assert_contains_rows(
        plans.metrics_by_hospital(spark, ward),
        ("ash", 7, 4, 0.5, 3 / 4 * 4 / 5),
        ("ash", 10, 1, 1, 1),
        ("ash", None, 1, 0, 0),
        ("elm", 7, 2, 0.5, 2 / 3),
    )


def test_accuracy_by_visit_count(spark, ward):
    assert_contains_rows(
        plans.accuracy_by_visit_count(spark, ward),
        ("ash", "1", 1, 1, 1),
        ("ash", "2-4", 4, 2, 0.5),
        ("ash", "unknown", 1, 0, 0),
        ("elm", "2-4", 2, 1, 0.5),
    )


def test_natural_mix_accuracy(spark, ward):
    assert_contains_rows(
        plans.natural_mix_accuracy(spark, ward),
        ("ash", 0.5, (3 * 2 / 3 + 1 / 2 + 0) / 5),
        ("elm", 0.5, 0.5),
    )


def test_hospital_use_by_stay_class(spark, ward):
    assert_contains_rows(
        plans.hospital_use_by_stay_class(spark, ward),
        ("0-10", 3, 3, 2 + 3 + 3, 600 + 1500 + 1500, 4, 4, 1, 5, 3),
        ("41-60", 1, 0, 2, 600, 2, 2, 1, 1, 1),
        (LONGEST_STAY_CLASS, 1, 1, 3, 1500, 1, 1, 0, 2, 1),
    )


def test_hospital_stay_mix(spark, ward):
    assert_contains_rows(
        plans.hospital_stay_mix(spark, ward),
        ("hospital", "RN", 7, "0-10", 3, 1, 3, 500),
        ("hospital", "RN", 10, "41-60", 1, 1, 0, 100),
        ("hospital", "RS", 7, LONGEST_STAY_CLASS, 1, 1, 1, 500),
        ("region", "RN", None, "0-10", 3, 0.75, 3, 500),
        ("region", "RN", None, "41-60", 1, 0.25, 0, 100),
        ("region", "RS", None, LONGEST_STAY_CLASS, 1, 1, 1, 500),
        ("all", None, None, "0-10", 3, 0.6, 3, 500),
        ("all", None, None, "41-60", 1, 0.2, 0, 100),
        ("all", None, None, LONGEST_STAY_CLASS, 1, 0.2, 1, 500),
    )


def test_stay_error_distance_is_undefined_for_out_of_range_predictions(spark, ward):
    assert_contains_rows(
        plans.stay_error_distance(spark, ward),
        ("ash", "train", 1, 0, 0, 0, 1, 0),
        ("ash", "test", 6, 1, 1, 1, 4 / 5, (1 + 3) / 5),
        ("elm", "test", 2, 0, 0, 1, 0.5, 1),
        ("oak", "train", 1, 1, 0, 0, None, None),
    )
