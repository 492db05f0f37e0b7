"""DuckDB SQL reference queries used to test the feature jobs."""

from wardcast.admissions import AGE_YEARS, PATIENT_FEATURES
from wardcast.plans.cleaning_sql import (
    ADMISSION_TYPES,
    ADMISSIONS_CLEAN,
    COLUMNS,
    SEVERITIES,
    TEN_BANDS,
)
from wardcast.plans.sampling_sql import case_draw_sql

SAME_CITY = "CASE WHEN city_code_patient = city_code_hospital THEN 1 ELSE 0 END"

PATIENT_AGGREGATES = f"""
count(*) AS times_visited,
sum(admission_deposit) FILTER (NOT isnan(admission_deposit)) AS total_admission_deposit,
count(DISTINCT hospital_code) AS num_of_hospitals,
count(DISTINCT department) AS num_of_departments,
CAST(count(DISTINCT department) > 1 AS INT) AS department_changed,
count(DISTINCT hospital_region_code) AS num_of_regions,
count(DISTINCT type_of_admission) FILTER (type_of_admission IN ({ADMISSION_TYPES})) AS num_of_adm_types"""

_PATIENT_FEATURE_COLUMNS = ", ".join(PATIENT_FEATURES)


def build_features_query(query: str) -> str:
    return f"""
WITH visits AS ({query})
SELECT visits.* REPLACE (
           CAST(list_position([{ADMISSION_TYPES}], type_of_admission) AS DOUBLE) AS type_of_admission,
           CAST(list_position([{SEVERITIES}], severity_of_illness) AS DOUBLE) AS severity_of_illness,
           CAST(list_position([{TEN_BANDS}], age) * 10 - 5 AS DOUBLE) AS age),
       {SAME_CITY} AS same_city_patient, {_PATIENT_FEATURE_COLUMNS}
FROM visits
JOIN (SELECT patientid, {PATIENT_AGGREGATES} FROM visits GROUP BY patientid) USING (patientid)"""


def _substitution_sql(column: str, prefix: str, replacements: dict[str, int]) -> str:
    for level, code in replacements.items():
        column = f"replace({column}, '{level}', '{code}')"
    return f"{column} AS {prefix}_text, TRY_CAST({prefix}_text AS DOUBLE) AS {prefix}_value"


ADMISSION_FEATURES = build_features_query(ADMISSIONS_CLEAN)

PATIENT_PROFILE = f"SELECT patientid, {PATIENT_AGGREGATES} FROM ({ADMISSIONS_CLEAN}) GROUP BY patientid"

PATIENT_FEATURES_BY_SPLIT = f"""
WITH visits AS (
    SELECT *, if({case_draw_sql("split")} < 0.7, 'train', 'test') AS split FROM admissions WHERE case_id IS NOT NULL
)
SELECT case_id, patientid, split, {_PATIENT_FEATURE_COLUMNS}
FROM visits
LEFT JOIN (SELECT patientid, split, {PATIENT_AGGREGATES} FROM visits GROUP BY ALL) USING (patientid, split)"""

NEW_CASE_FEATURES = f"""
WITH messages AS (SELECT DISTINCT message_id, {COLUMNS} FROM admission_feed WHERE stay IS NULL),
visits AS (
    SELECT * FROM messages WHERE patientid IS NOT NULL
    UNION ALL
    SELECT m.message_id, a.*
    FROM messages m
    JOIN ({ADMISSIONS_CLEAN}) a ON a.patientid = m.patientid AND a.case_id IS DISTINCT FROM m.case_id
)
SELECT message_id, case_id, patientid, {SAME_CITY} AS same_city_patient, {_PATIENT_FEATURE_COLUMNS}
FROM messages
LEFT JOIN (SELECT message_id, {PATIENT_AGGREGATES} FROM visits GROUP BY message_id) USING (message_id)"""

RECODE_BY_SUBSTITUTION = f"""
SELECT case_id,
       {_substitution_sql("age", "age", AGE_YEARS)},
       {_substitution_sql("severity_of_illness", "severity", {"Minor": 1, "Moderate": 2, "Extreme": 3})},
       {_substitution_sql("type_of_admission", "admission", {"Emergency": 1, "Urgent": 2, "Trauma": 3})}
FROM admissions"""
