"""Edge-case input tables with low-cardinality columns, so that ties, duplicates and nulls are frequent.

All rows, including the deliberately malformed CSV lines and vectors, are synthetic.
"""

import math
import random
import shutil
from pathlib import Path

from tests.support import CSV_HEADER, add_rows, make_csv_line, day_timestamp
from wardcast.admissions import AGE_YEARS, STAY_BANDS

_COLUMN_VALUES = {
    "case_id": [*range(-3, 150), 2**40, *[77] * 70],
    "hospital_code": [2, 10, 7],
    "hospital_type_code": ["a", "A", "Ａ", "\U0001f3e5"],
    "city_code_hospital": [1, 2],
    "hospital_region_code": ["RN", "rn", ""],
    "department": [
        "cardiology",
        "cardiology ",
        'ear, "nose" \\ throat',
        "pédiatrie",
        "pédiatrie",
    ],
    "ward_type": ["W1", "W2"],
    "ward_facility_code": ["FA"],
    "patientid": [*range(90), *[2**41] * 45],
    "city_code_patient": [1, 2, 30],
    "extra_num_1": [0, 1],
    "extra_num_2": [0.0, -0.0, 1.5, 2.0, 3.0, 3.0, 3.0, math.nan],
    "extra_num_3": [0, 5, 10],
    "type_of_admission": [*["Emergency", "Urgent", "Trauma"] * 3, "Non-Urgent"],
    "severity_of_illness": [*["Minor", "Moderate", "Extreme"] * 4, "minor"],
    "age": [*AGE_YEARS, *AGE_YEARS, "100-105", " 21-30"],
    "admission_deposit": [0.0, -750.0, 0.1, 0.2, 4000.0, 5000.0, 98000.25, math.nan],
    "stay": [*STAY_BANDS, "0-10", "41-60", "More than 61 Days", "41-50 ", ""],
}


def write(output_dir: Path, models_dir: str, empty: bool = False) -> str:
    rng = random.Random(5)
    tables = {
        "admissions": _generate_admissions(rng),
        "admission_feed": _generate_feed(rng),
        "admission_lines": _generate_csv_lines(),
        "case_vectors": _vectors(rng),
        "scored_cases": _scored(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_rows(output_dir, name, [] if empty else rows[part::3])
    for name in ("linear_models", "model_trees"):
        shutil.copyfile(f"{models_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_admission(rng: random.Random) -> dict:
    row = {
        name: None if rng.random() < 0.015 else rng.choice(values)
        for name, values in _COLUMN_VALUES.items()
    }
    if row["case_id"] is not None and rng.random() < 0.5:
        row["patientid"] = row["case_id"] // 2
    return row


def _generate_admissions(rng: random.Random) -> list[dict]:
    rows = [_random_admission(rng) for _ in range(500)]
    stay_band_variants = [
        row | {"stay": stay} for row in rows[:15] for stay in ("41-50", "51-60")
    ]
    copies_with_new_ids = [
        row | {"case_id": 1000 + i} for i, row in enumerate(rows[:15])
    ]
    return rows + rows[:40] + stay_band_variants + copies_with_new_ids


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in range(400):
        recorded_day = rng.choice([0, 0.5, 1, 1, 2.99, 40])
        row = _random_admission(rng) | {
            "message_id": message_id,
            "recorded_at": day_timestamp(recorded_day) if rng.random() < 0.9 else None,
            "received_at": day_timestamp(
                recorded_day + rng.choice([-0.1, 0, 1, 1 + 1e-9, 20])
            ),
        }
        if rng.random() < 0.5:
            row["stay"] = None
        if rng.random() < 0.1:
            row |= {"hospital_code": 30, "ward_type": "FA", "patientid": 5000}
        rows.append(row)
    return rows + rows[:30] + rows[:1] * 50


def _generate_csv_lines() -> list[dict]:
    reversed_header = ",".join(reversed(CSV_HEADER.split(",")))
    files = {
        "plain.csv": [
            CSV_HEADER,
            make_csv_line(),
            make_csv_line(),
            "",
            " ",
            CSV_HEADER,
            CSV_HEADER.upper(),
            make_csv_line(
                department='"ear, nose and throat"',
                ward_type='""',
                age=" 21-30 ",
                patientid='"12"',
            ),
            make_csv_line(
                case_id=2**63 - 1,
                hospital_code=-(2**31),
                extra_num_1="007",
                extra_num_2="NaN",
                stay=None,
            ),
            make_csv_line(case_id=2**63),
            make_csv_line(hospital_code=2**31, admission_deposit="n/a"),
            make_csv_line(extra_num_1="1.0"),
            make_csv_line(extra_num_2="Infinity"),
            make_csv_line(extra_num_2="1d"),
            make_csv_line(extra_num_3="-"),
            make_csv_line() + ",",
            make_csv_line(case_id="x").rpartition(",")[0],
            "," * 17,
        ],
        "backwards.csv": [
            reversed_header,
            ",".join(reversed(make_csv_line(admission_deposit=4000).split(","))),
            ",".join(reversed(make_csv_line(case_id="x", extra_num_3="y").split(","))),
        ],
        "quoted 100%+.csv": [
            ",".join(f'"{name}"' for name in CSV_HEADER.split(",")),
            make_csv_line(ward_type=None),
        ],
        "twice_named.csv": [CSV_HEADER.replace("Age", "Stay"), make_csv_line()],
        "extra_column.csv": [CSV_HEADER + ",Age", make_csv_line() + ",1"],
        "only_header.csv": [CSV_HEADER],
        "blank_header.csv": ["", make_csv_line(), "7"],
        "headless.csv": [None, make_csv_line(), ""],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def _vectors(rng: random.Random) -> list[dict]:
    def random_vector() -> list[float]:
        random_values = [
            rng.choice([-999.0, -2.5, 0.0, 0.5, 1.0, 6.0]) for _ in range(4)
        ]
        return [
            *random_values,
            random_values[0],
            -999.0,
            *[0.0] * 89,
            *random_values,
            rng.uniform(0, 9000),
        ]

    invalid_vectors = [None, [], random_vector()[:99], random_vector() + [0.0]]
    invalid_vectors += [
        [value, *random_vector()[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    labels = [0.0, 1.0, 2.0, 3.0, 5.0] * 6 + [6.0, 2.5, -1.0, math.nan, None]
    rows = [
        {
            "split": rng.choice(["train", "train", "test"]),
            "label": rng.choice(labels),
            "features": features,
        }
        for features in [*(random_vector() for _ in range(300)), *invalid_vectors]
    ]
    rows += [rows[0], {"split": "Train", "label": 0.0, "features": random_vector()}]
    return [row | {"example_id": example_id} for example_id, row in enumerate(rows)]


def _scored(rng: random.Random) -> list[dict]:
    def make_row(model: str, split: str, label: float | None) -> dict:
        return {
            "case_id": rng.choice([*_COLUMN_VALUES["case_id"], 9000]),
            "model": model,
            "split": split,
            "label": label,
            "prediction": rng.choice([0.0, 0.0, 1.0, 1.0, 5.0, 6.0, math.nan, None]),
            "scored_at": day_timestamp(rng.choice([0, 0.5, 7, 30])),
        }

    labels = [0.0, 1.0, 3.0, 5.0, 9.0, math.nan, None, None]
    rows = [
        make_row(
            rng.choice(["ash", "Ash", "elm"]),
            rng.choice(["train", "test", "test", "live"]),
            rng.choice(labels),
        )
        for _ in range(900)
    ]
    rows += [make_row("one_class", "test", 9.0) for _ in range(9)] + [
        make_row("untested", "train", 1.0) for _ in range(9)
    ]
    return (
        rows
        + rows[:50]
        + [row | {"model": "twin"} for row in rows if row["model"] == "one_class"]
    )
