"""DuckDB SQL reference queries used to test the reports."""

from wardcast.plans.cleaning_sql import ADMISSIONS_CLEAN
from wardcast.plans.features_sql import ADMISSION_FEATURES

HOSPITAL_USE_BY_STAY_CLASS = f"""
SELECT stay,
       count(*) AS n_rows,
       CAST(sum(same_city_patient) AS BIGINT) AS same_city_patient,
       CAST(sum(times_visited) AS BIGINT) AS times_visited,
       sum(total_admission_deposit) AS total_admission_deposit,
       CAST(sum(num_of_hospitals) AS BIGINT) AS num_of_hospitals,
       CAST(sum(num_of_departments) AS BIGINT) AS num_of_departments,
       CAST(sum(department_changed) AS BIGINT) AS department_changed,
       CAST(sum(num_of_regions) AS BIGINT) AS num_of_regions,
       CAST(sum(num_of_adm_types) AS BIGINT) AS num_of_adm_types
FROM ({ADMISSION_FEATURES})
GROUP BY stay"""

HOSPITAL_STAY_MIX = f"""
WITH clean AS ({ADMISSIONS_CLEAN}),
areas AS (
    SELECT 'hospital' AS level, * FROM clean
    UNION ALL SELECT 'region', * REPLACE (NULL AS hospital_code) FROM clean
    UNION ALL SELECT 'all', * REPLACE (NULL AS hospital_code, NULL AS hospital_region_code) FROM clean
)
SELECT level, hospital_region_code, hospital_code, stay,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY level, hospital_region_code, hospital_code) AS share,
       count(*) FILTER (city_code_patient = city_code_hospital) AS n_same_city,
       avg(admission_deposit) AS mean_deposit
FROM areas
GROUP BY level, hospital_region_code, hospital_code, stay"""

TOP_PATIENTS_BY_HOSPITAL = f"""
SELECT hospital_code,
       CAST(row_number() OVER (PARTITION BY hospital_code ORDER BY count(*) DESC, patientid) AS INT) AS place,
       patientid,
       count(*) AS visits_here,
       sum(admission_deposit) AS deposit_here,
       max(times_visited) AS times_visited
FROM ({ADMISSION_FEATURES})
GROUP BY hospital_code, patientid
QUALIFY place <= 10"""
