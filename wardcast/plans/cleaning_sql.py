"""DuckDB SQL reference implementations of the cleaning jobs, used to verify them in tests."""

from wardcast.admissions import ADMISSION_COLUMNS

COLUMNS = ", ".join(ADMISSION_COLUMNS)
STAY_CLASSES = "('0-10', '11-20', '21-30', '31-40', '41-60', 'More than 61 Days')"
TEN_BANDS = "'0-10', '11-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71-80', '81-90', '91-100'"
SEVERITIES = "'Minor', 'Moderate', 'Extreme'"
ADMISSION_TYPES = "'Emergency', 'Urgent', 'Trauma'"

MERGED_STAY = """
CASE WHEN stay IN ('41-50', '51-60') THEN '41-60'
     WHEN stay IN ('61-70', '71-80', '81-90', '91-100', 'More than 100 Days') THEN 'More than 61 Days'
     ELSE stay END"""

STAY_LABEL = (
    f"CAST(list_position(list_value{STAY_CLASSES}, {MERGED_STAY}) - 1 AS DOUBLE)"
)

_DOUBLE_COLUMNS = ("extra_num_2", "admission_deposit")
_IS_NAN = {
    name: f"coalesce(isnan({name}), false)" if name in _DOUBLE_COLUMNS else "false"
    for name in ADMISSION_COLUMNS
}
_IS_MISSING = {
    name: f"({name} IS NULL OR {_IS_NAN[name]})" for name in ADMISSION_COLUMNS
}
_KNOWN_VALUES = {
    "age": TEN_BANDS,
    "stay": f"{TEN_BANDS}, 'More than 100 Days'",
    "severity_of_illness": SEVERITIES,
    "type_of_admission": ADMISSION_TYPES,
}
_N_UNKNOWN = {
    name: f"count(*) FILTER ({name} NOT IN ({known_values}))"
    for name, known_values in _KNOWN_VALUES.items()
}
_N_MISSING = " + ".join(
    f"CAST({is_missing} AS INT)" for is_missing in _IS_MISSING.values()
)
_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
    for name in ADMISSION_COLUMNS
)


def build_cleaning_query(table: str) -> str:
    return f"""
SELECT DISTINCT * REPLACE ({MERGED_STAY} AS stay)
FROM (SELECT {COLUMNS} FROM {table})
WHERE {_N_MISSING} = 0"""


ADMISSIONS_CLEAN = build_cleaning_query("admissions")

CLEANING_FUNNEL = f"""
WITH merged AS (SELECT * REPLACE ({MERGED_STAY} AS stay) FROM admissions),
numbered AS (SELECT *, row_number() OVER (PARTITION BY {COLUMNS}) AS copy_no FROM merged)
SELECT stay,
       count(*) AS n_raw,
       count(*) FILTER (copy_no = 1) AS n_distinct,
       count(*) FILTER (copy_no = 1 AND {_N_MISSING} = 0) AS n_clean
FROM numbered
GROUP BY stay"""

CONFLICTING_CASES = f"""
SELECT case_id, count(*) AS n_versions, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM ({ADMISSIONS_CLEAN})
GROUP BY case_id
HAVING count(*) > 1"""

ADMISSIONS_COLUMN_PROFILE = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name,
       count(*) AS n_rows,
       count(*) FILTER ({name} IS NULL) AS n_null,
       count(*) FILTER ({_IS_NAN[name]}) AS n_nan,
       count(DISTINCT {name}) FILTER (NOT {_IS_MISSING[name]}) AS n_distinct,
       count(*) FILTER ({_IS_MISSING[name]} AND {_N_MISSING} = 1) AS n_only_gap,
       CAST({_N_UNKNOWN.get(name, "NULL")} AS BIGINT) AS n_unknown
FROM admissions""" for name in ADMISSION_COLUMNS)

STAY_CLASS_EXTRACTS = f"""
SELECT case_id, hospital_code, department, admission_deposit, stay AS stay_band, {MERGED_STAY} AS stay_class
FROM admissions
WHERE stay_class IN {STAY_CLASSES}"""
