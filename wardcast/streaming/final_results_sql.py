"""DuckDB reference queries for the expected final contents of the streaming tables, used by the tests."""

from wardcast.plans.cleaning_sql import MERGED_STAY, build_cleaning_query
from wardcast.plans.evaluation_sql import USABLE_PREDICTIONS
from wardcast.plans.features_sql import PATIENT_AGGREGATES
from wardcast.plans.loading_sql import CHECKED_LINES
from wardcast.plans.updates_sql import CASE_OUTCOMES, IS_LATEST_MESSAGE

_LATEST_MESSAGES = f"""
SELECT *, min(recorded_at) OVER (PARTITION BY case_id) AS first_recorded_at
FROM admission_feed
WHERE case_id IS NOT NULL
QUALIFY {IS_LATEST_MESSAGE}"""

CLEAN_FEED = build_cleaning_query("admission_feed")

FEED_PATIENT_PROFILE = f"""
SELECT patientid, {PATIENT_AGGREGATES} FROM ({_LATEST_MESSAGES}) WHERE patientid IS NOT NULL GROUP BY patientid"""

OPEN_CASES = f"""
SELECT hospital_code, ward_type,
       count(*) AS n_open,
       count(*) FILTER (severity_of_illness = 'Extreme') AS n_extreme,
       min(first_recorded_at) AS open_since
FROM ({_LATEST_MESSAGES})
WHERE stay IS NULL
GROUP BY hospital_code, ward_type"""

DAILY_STAY_MIX = f"""
SELECT recorded_day, hospital_region_code, stay, count(*) AS n_messages, count(*) FILTER (is_late) AS n_late
FROM (
    SELECT DISTINCT message_id, hospital_region_code, {MERGED_STAY} AS stay,
           CAST(make_timestamp(epoch_us(recorded_at)) AS DATE) AS recorded_day,
           epoch_us(received_at) - epoch_us(recorded_at) > 86400000000 AS is_late
    FROM admission_feed
    WHERE stay IS NOT NULL AND recorded_at IS NOT NULL
)
GROUP BY ALL"""

WEEKLY_ACCURACY = f"""
SELECT model, split, first_day, count(*) AS n_rows, count(*) FILTER (hit = 1) AS n_right, avg(hit) AS accuracy
FROM (
    SELECT *, CAST(make_timestamp(epoch_us(scored_at)) AS DATE) - CAST(unnest(range(7)) AS INT) AS first_day
    FROM ({USABLE_PREDICTIONS})
)
GROUP BY ALL"""

LIVE_CONFUSION = f"""
SELECT model, outcome AS label, prediction, count(*) AS n_cases
FROM (
    SELECT model, case_id, prediction FROM scored_cases
    WHERE split = 'live' AND NOT isnan(prediction)
    QUALIFY row_number() OVER (PARTITION BY model, case_id ORDER BY scored_at, prediction) = 1
)
JOIN ({CASE_OUTCOMES}) USING (case_id)
GROUP BY ALL"""

FILE_LEDGER = f"""
SELECT file_name, header_ok,
       count(*) FILTER (skipped) AS n_skipped,
       count(*) FILTER (NOT skipped AND reason IS NULL) AS n_loaded,
       count(reason) AS n_rejected
FROM ({CHECKED_LINES})
GROUP BY file_name, header_ok"""
