"""DuckDB SQL reference queries used to test the deterministic sampling jobs."""

from wardcast.plans.cleaning_sql import ADMISSIONS_CLEAN, STAY_CLASSES


def case_draw_sql(salt: str) -> str:
    return f"CAST('0x' || substr(md5('{salt}:42:' || case_id), 1, 8) AS BIGINT) / 4294967296"


BALANCING_FRACTIONS = f"""
SELECT stay,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share,
       min(count(*)) OVER () / count(*) AS keep_fraction
FROM ({ADMISSIONS_CLEAN})
WHERE stay IN {STAY_CLASSES}
GROUP BY stay"""

KEYED_CASE_ASSIGNMENT = f"""
SELECT case_id, stay,
       {case_draw_sql("sample")} < CASE stay WHEN '0-10' THEN 1 WHEN '11-20' THEN 0.3 WHEN '21-30' THEN 0.27
                                         WHEN '31-40' THEN 0.43 WHEN '41-60' THEN 0.505
                                         WHEN 'More than 61 Days' THEN 0.867 ELSE 0 END AS kept,
       CASE WHEN kept THEN if({case_draw_sql("split")} < 0.7, 'train', 'test') END AS split,
       CASE WHEN split = 'train' THEN CAST(floor(5 * {case_draw_sql("fold")}) AS INT) END AS fold
FROM ({ADMISSIONS_CLEAN})"""

SPLIT_PATIENT_OVERLAP = f"""
WITH visits AS (SELECT patientid, if({case_draw_sql("split")} < 0.7, 'train', 'test') AS split FROM ({ADMISSIONS_CLEAN})),
shared AS (SELECT patientid FROM visits GROUP BY patientid HAVING count(DISTINCT split) = 2)
SELECT split,
       count(*) AS n_rows,
       count(DISTINCT visits.patientid) AS n_patients,
       count(shared.patientid) AS n_shared_rows,
       count(DISTINCT shared.patientid) AS n_shared_patients,
       n_rows / n_patients AS visits_per_patient
FROM visits
LEFT JOIN shared ON shared.patientid = visits.patientid
GROUP BY split"""
