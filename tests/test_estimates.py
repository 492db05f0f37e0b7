"""Approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    add_rows,
    admission,
    sum_plan_metric,
    run_sql,
    read_table_rows,
    usable_vector,
)
from wardcast import plans
from wardcast.operators.sketches import find_heavy_hitters
from wardcast.plans import estimates
from wardcast.plans.cleaning_sql import ADMISSIONS_CLEAN


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    quantiles, values: np.ndarray, probabilities, rank_error: float
) -> None:
    tolerance = rank_error * len(values) + 1
    assert list(quantiles) == sorted(quantiles) and len(quantiles) == len(probabilities)
    for quantile, probability in zip(quantiles, probabilities):
        assert quantile in values
        assert (
            (values < quantile).sum() - tolerance
            <= probability * len(values)
            <= (values <= quantile).sum() + tolerance
        )


def test_distinct_patient_counts_are_within_relative_error(spark, data_dir):
    patients_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, "admissions"):
        patients_by_group[row["hospital_code"], row["department"]].append(
            row["patientid"]
        )
    for row in plans.approx_distinct_patients(spark, data_dir).collect():
        patient_ids = patients_by_group.pop((row.hospital_code, row.department))
        assert row.n_rows == len(patient_ids)
        assert row.approx_patients == pytest.approx(
            len(set(patient_ids) - {None}), rel=0.05
        )
    assert not patients_by_group


def test_distinct_patient_sketch_avoids_sort_based_fallback(
    spark, tmp_path, monkeypatch
):
    data_dir = add_rows(
        tmp_path, "admissions", [admission(hospital_code=i % 300) for i in range(900)]
    )
    monkeypatch.setattr(
        estimates,
        "keep",
        lambda df, _: sum_plan_metric(df, "ObjectHashAggregate", "numTasksFallBacked"),
    )
    assert plans.approx_distinct_patients(spark, data_dir) == 0


def test_deposit_quantiles_are_within_rank_error(spark, data_dir):
    clean_pdf = run_sql(ADMISSIONS_CLEAN, data_dir).to_pandas()
    quantiles_pdf = (
        plans.approx_deposit_quantiles(spark, data_dir).toPandas().sort_values("pct")
    )
    assert set(quantiles_pdf.stay) == set(clean_pdf.stay)
    for stay, group in quantiles_pdf.groupby("stay"):
        deposits = clean_pdf.admission_deposit[clean_pdf.stay == stay].to_numpy()
        assert list(group.pct) == [1, 25, 50, 75, 99] and set(group.n_rows) == {
            len(deposits)
        }
        assert_quantiles(group.deposit, deposits, group.pct / 100, 0.001)


def test_heavy_hitter_patients_match_exact_counts(spark, data_dir):
    counts = Counter(
        row["patientid"]
        for row in read_table_rows(data_dir, "admissions")
        if row["patientid"] is not None
    )
    expected = {
        (patient_id, n, counts.total())
        for patient_id, n in counts.items()
        if 500 * n >= counts.total()
    }
    assert set(plans.approx_heavy_patients(spark, data_dir).collect()) == expected


def test_finds_heavy_hitter_exactly_at_threshold_among_rare_values(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 500 = 499, -1, id) AS value"
    )
    assert find_heavy_hitters(df, "value", 0.002).collect() == [(-1, 400, 200_000)]


def test_bin_edges_are_within_rank_error(spark, data_dir):
    train_vectors = [
        row["features"]
        for row in read_table_rows(data_dir, "case_vectors")
        if row["split"] == "train"
    ]
    features = np.array(list(filter(usable_vector, train_vectors))).reshape(-1, 100)
    edges_pdf = (
        plans.approx_bin_edges(spark, data_dir).toPandas().sort_values("edge_no")
    )
    assert set(edges_pdf.slot) == set(np.flatnonzero((features != -999).any(axis=0)))
    for slot, group in edges_pdf.groupby("slot"):
        values = features[features[:, slot] != -999, slot]
        assert list(group.edge_no) == list(range(1, 50)) and set(group.n_values) == {
            len(values)
        }
        assert_quantiles(group.edge, values, group.edge_no / 50, 0.002)
