"""DuckDB SQL reference queries used to test the results of the merge jobs."""

from wardcast.plans.cleaning_sql import COLUMNS, STAY_LABEL, build_cleaning_query
from wardcast.plans.features_sql import PATIENT_AGGREGATES, PATIENT_PROFILE

IS_LATEST_MESSAGE = "row_number() OVER (PARTITION BY case_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1"

_LATEST_DISCHARGES = f"""
SELECT * FROM admission_feed WHERE case_id IS NOT NULL AND stay IS NOT NULL QUALIFY {IS_LATEST_MESSAGE}"""

CASE_OUTCOMES = f"SELECT case_id, {STAY_LABEL} AS outcome FROM ({_LATEST_DISCHARGES}) WHERE outcome IS NOT NULL"

ADMISSIONS_UPSERT = f"""
WITH latest AS ({_LATEST_DISCHARGES})
SELECT {COLUMNS}, message_id AS source_message_id FROM latest
UNION ALL
SELECT {COLUMNS}, NULL FROM admissions ANTI JOIN latest USING (case_id)"""

PATIENT_PROFILE_REFRESH = f"""
WITH merged AS ({ADMISSIONS_UPSERT})
SELECT fresh.*, earlier.times_visited AS previous_times_visited
FROM (SELECT patientid, {PATIENT_AGGREGATES} FROM ({build_cleaning_query("merged")}) GROUP BY patientid) fresh
LEFT JOIN ({PATIENT_PROFILE}) earlier USING (patientid)"""

OUTCOME_LABEL_BACKFILL = f"""
SELECT s.case_id, model, split, coalesce(label, outcome) AS label, prediction, scored_at,
       outcome IS NOT NULL AS backfilled
FROM scored_cases s
LEFT JOIN ({CASE_OUTCOMES}) o ON o.case_id = CASE WHEN split = 'live' AND s.label IS NULL THEN s.case_id END"""
