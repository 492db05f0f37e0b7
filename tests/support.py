"""Test helpers for building small input tables and comparing results."""

import glob
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wardcast.admissions import ADMISSION_SCHEMA

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_ADMISSION_FIELDS = list(to_arrow_schema(ADMISSION_SCHEMA))
SCHEMAS = {
    "admissions": _ADMISSION_FIELDS,
    "admission_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "admission_feed": [
        ("message_id", pa.int64()),
        ("recorded_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
        *_ADMISSION_FIELDS,
    ],
    "case_vectors": [
        ("example_id", pa.int64()),
        ("split", pa.string()),
        ("label", pa.float64()),
        ("features", pa.list_(pa.float64())),
    ],
    "scored_cases": [
        ("case_id", pa.int64()),
        ("model", pa.string()),
        ("split", pa.string()),
        ("label", pa.float64()),
        ("prediction", pa.float64()),
        ("scored_at", _TIMESTAMP_TYPE),
    ],
}

CSV_HEADER = (
    "case_id,Hospital_code,Hospital_type_code,City_Code_Hospital,Hospital_region_code,Department,Ward_Type,"
    "Ward_Facility_Code,patientid,City_Code_Patient,extra_num_1,extra_num_2,extra_num_3,Type of Admission,"
    "Severity of Illness,Age,Admission_Deposit,Stay"
)


def admission(**overrides) -> dict:
    """Return a fully populated admission record. All patients and cases in these tests are synthetic."""
    defaults = [
        1,
        7,
        "HT1",
        3,
        "RN",
        "cardiology",
        "W1",
        "FA",
        100,
        3,
        2,
        1.0,
        4,
        "Urgent",
        "Minor",
        "21-30",
        500.0,
    ]
    return dict(zip(ADMISSION_SCHEMA.names, [*defaults, "0-10"])) | overrides


def day_timestamp(offset_days: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def make_message(message_id: int, recorded: float | None = 0, **overrides) -> dict:
    timestamps = {
        "recorded_at": None if recorded is None else day_timestamp(recorded),
        "received_at": day_timestamp(recorded or 0),
    }
    return {"message_id": message_id, **timestamps, **admission(**overrides)}


def make_csv_line(**overrides) -> str:
    return ",".join(
        "" if value is None else str(value) for value in admission(**overrides).values()
    )


def add_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> str:
    """Append the rows to an input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), part_path
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: Path | str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = glob.escape(str(path)) + ("/*.parquet" if path.is_dir() else "")
            connection.read_parquet(file_glob).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance, since summation order affects rounding.
    """
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_binomial(successes: int, trials: int, probability: float) -> None:
    assert (
        abs(successes - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 2
    )


def usable_vector(features: list | None) -> bool:
    return (
        features is not None
        and len(features) == 100
        and all(x is not None and math.isfinite(x) for x in features)
    )


def load_example_arrays(
    data_dir: str, split: str
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the features, labels and IDs of the valid examples in a split."""
    rows = [
        row
        for row in read_table_rows(data_dir, "case_vectors")
        if row["split"] == split
        and row["label"] in range(6)
        and usable_vector(row["features"])
    ]
    features = np.array([row["features"] for row in rows]).reshape(-1, 100)
    return (
        features,
        np.array([row["label"] for row in rows], int),
        [row["example_id"] for row in rows],
    )


def gain_over_majority_baseline(labels: pd.Series, predictions: pd.Series) -> float:
    """Return the accuracy gain over always predicting the majority class."""
    return (labels == predictions).mean() - labels.value_counts(normalize=True).max()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute the DataFrame and sum a metric over the plan nodes whose name starts with ``node_prefix``."""

    def sum_subtree(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            (
                ["list", field.type.value_type]
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows with float and list columns as the last keys, since rounding can change the order of doubles."""
    fields = sorted(
        table.schema,
        key=lambda field: pa.types.is_floating(field.type)
        or pa.types.is_list(field.type),
    )
    rows = map(list, zip(*[table[field.name].to_pylist() for field in fields]))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> bytes:
    return (
        (np.float32(value) + np.float32(0)).tobytes()
        if isinstance(value, (float, list))
        else str(value).encode()
    )


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
