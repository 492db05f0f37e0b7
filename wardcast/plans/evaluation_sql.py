"""DuckDB SQL reference implementations of the evaluation jobs, used to verify them in tests."""

from wardcast.plans.cleaning_sql import ADMISSIONS_CLEAN, STAY_LABEL

USABLE_PREDICTIONS = """
SELECT *, CAST(label = prediction AS INT) AS hit FROM scored_cases WHERE NOT isnan(label) AND NOT isnan(prediction)"""

_TEST_PREDICTIONS = f"{USABLE_PREDICTIONS} AND split = 'test'"


def _class_metrics_sql(query: str, group_col: str) -> str:
    return f"""
WITH pairs AS ({query})
SELECT c.model, c.{group_col}, c.label,
       count(*) FILTER (p.label = c.label) AS support,
       count(*) FILTER (p.prediction = c.label) AS n_predicted,
       count(*) FILTER (p.label = c.label AND p.prediction = c.label) AS n_right,
       if(n_predicted = 0, 0, n_right / n_predicted) AS "precision",
       n_right / support AS recall,
       if(count(*) = support, CAST('NaN' AS DOUBLE), (n_predicted - n_right) / (count(*) - support)) AS fpr,
       2 * n_right / (support + n_predicted) AS f1
FROM (SELECT DISTINCT model, {group_col}, label FROM pairs) c
JOIN pairs p ON p.model = c.model AND p.{group_col} IS NOT DISTINCT FROM c.{group_col}
GROUP BY c.model, c.{group_col}, c.label"""


CONFUSION_MATRIX = f"""
WITH pairs AS ({USABLE_PREDICTIONS}), classes AS (SELECT DISTINCT model, split, label FROM pairs)
SELECT model, split, label, prediction, count(hit) AS n_rows
FROM classes
JOIN (SELECT model, split, label AS prediction FROM classes) USING (model, split)
LEFT JOIN pairs USING (model, split, label, prediction)
GROUP BY ALL"""

PER_CLASS_METRICS = _class_metrics_sql(USABLE_PREDICTIONS, "split")

WEIGHTED_METRICS = f"""
SELECT model, split,
       CAST(sum(support) AS BIGINT) AS n_rows,
       sum(n_right) / n_rows AS accuracy,
       sum(support * "precision") / n_rows AS weighted_precision,
       sum(support * recall) / n_rows AS weighted_recall,
       sum(support * f1) / n_rows AS weighted_f1,
       sum(support * fpr) / n_rows AS weighted_fpr
FROM ({PER_CLASS_METRICS})
GROUP BY model, split"""

CLASSIFICATION_REPORT = f"""
SELECT model, split, 'confusion' AS metric, label, prediction, CAST(n_rows AS DOUBLE) AS value
FROM ({CONFUSION_MATRIX})
UNION ALL
SELECT model, split, unnest(['precision', 'recall', 'fpr', 'f1']), label, NULL, unnest(["precision", recall, fpr, f1])
FROM ({PER_CLASS_METRICS})
UNION ALL
SELECT model, split,
       unnest(['accuracy', 'weighted_precision', 'weighted_recall', 'weighted_f1', 'weighted_fpr']), NULL, NULL,
       unnest([accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr])
FROM ({WEIGHTED_METRICS})"""

MODEL_LEADERBOARD = f"""
WITH models AS (
    SELECT model,
           count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'test') AS n_test,
           avg(hit) FILTER (split = 'train') AS train_accuracy,
           avg(hit) FILTER (split = 'test') AS test_accuracy
    FROM ({USABLE_PREDICTIONS})
    WHERE split IN ('train', 'test')
    GROUP BY model
)
SELECT *,
       train_accuracy - test_accuracy AS overfit_gap,
       CASE WHEN n_test > 0 THEN
           (SELECT CAST(count(*) + 1 AS INT) FROM models better WHERE better.test_accuracy > m.test_accuracy)
       END AS test_rank
FROM models m"""

_TEST_PREDICTIONS_BY_HOSPITAL = f"""
SELECT *, (SELECT min(hospital_code) FROM admissions a WHERE a.case_id = s.case_id) AS hospital_code
FROM ({_TEST_PREDICTIONS}) s"""

METRICS_BY_HOSPITAL = f"""
SELECT model, hospital_code,
       CAST(sum(support) AS BIGINT) AS n_rows,
       sum(n_right) / n_rows AS accuracy,
       sum(support * f1) / n_rows AS weighted_f1
FROM ({_class_metrics_sql(_TEST_PREDICTIONS_BY_HOSPITAL, "hospital_code")})
GROUP BY model, hospital_code"""

ACCURACY_BY_VISIT_COUNT = f"""
WITH owners AS (
    SELECT case_id, min(patientid) AS patient, count(*) OVER (PARTITION BY min(patientid)) AS visits
    FROM admissions
    WHERE case_id IS NOT NULL AND patientid IS NOT NULL
    GROUP BY case_id
)
SELECT model,
       CASE WHEN visits IS NULL THEN 'unknown' WHEN visits = 1 THEN '1' WHEN visits <= 4 THEN '2-4'
            WHEN visits <= 19 THEN '5-19' ELSE '20+' END AS visit_band,
       count(*) AS n_rows,
       count(DISTINCT patient) AS n_patients,
       avg(hit) AS accuracy
FROM ({_TEST_PREDICTIONS})
LEFT JOIN owners USING (case_id)
GROUP BY ALL"""

MODEL_AGREEMENT = f"""
WITH latest AS (
    SELECT * FROM ({_TEST_PREDICTIONS})
    QUALIFY row_number() OVER (PARTITION BY model, case_id ORDER BY scored_at DESC, prediction DESC, label DESC) = 1
)
SELECT a.model AS model_a, b.model AS model_b,
       count(*) AS n_cases,
       count(*) FILTER (a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (a.hit = 1 AND b.hit = 1) AS n_both_right,
       count(*) FILTER (a.hit > b.hit) AS n_only_a,
       count(*) FILTER (a.hit < b.hit) AS n_only_b
FROM latest a
JOIN latest b ON a.case_id = b.case_id AND a.model < b.model
GROUP BY ALL"""

NATURAL_MIX_ACCURACY = f"""
WITH mix AS (SELECT {STAY_LABEL} AS label, count(*) AS weight FROM ({ADMISSIONS_CLEAN}) GROUP BY ALL)
SELECT model,
       sum(n_right) / sum(support) AS test_accuracy,
       sum(recall * weight) / sum(weight) AS natural_accuracy
FROM ({PER_CLASS_METRICS})
LEFT JOIN mix USING (label)
WHERE split = 'test'
GROUP BY model"""

STAY_ERROR_DISTANCE = f"""
SELECT model, split,
       count(*) AS n_rows,
       count(*) FILTER (NOT ranked) AS n_no_class,
       count(*) FILTER (ranked AND prediction < label) AS n_too_short,
       count(*) FILTER (ranked AND prediction > label) AS n_too_long,
       avg((prediction BETWEEN label - 1 AND label + 1)::INT) FILTER (ranked) AS within_one_class,
       avg(abs(prediction - label)) FILTER (ranked) AS mean_distance
FROM (SELECT *, label IN (0, 1, 2, 3, 4, 5) AND prediction IN (0, 1, 2, 3, 4, 5) AS ranked FROM ({USABLE_PREDICTIONS}))
GROUP BY model, split"""
