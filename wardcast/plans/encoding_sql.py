"""DuckDB SQL reference implementations of the encoding jobs, used to verify them in tests."""

from wardcast.admissions import ENGINEERED_FEATURES, NUMERIC_COLUMNS, NOMINAL_COLUMNS
from wardcast.plans.cleaning_sql import (
    ADMISSION_TYPES,
    ADMISSIONS_CLEAN,
    SEVERITIES,
    STAY_CLASSES,
    TEN_BANDS,
)
from wardcast.plans.features_sql import build_features_query


def _unpivot_categories_sql(
    table: str, columns: tuple[str, ...] = NOMINAL_COLUMNS
) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, CAST({name} AS VARCHAR) AS category FROM {table}"
        for name in columns
    )


def _vocabulary_sql(table: str, columns: tuple[str, ...] = NOMINAL_COLUMNS) -> str:
    return f"""
SELECT column_name, category, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS INT)
           AS category_index
FROM ({_unpivot_categories_sql(table, columns)})
GROUP BY column_name, category"""


def _ranked_categories_sql(column: str) -> str:
    subquery = f"SELECT list(category ORDER BY category_index) FROM vocabulary WHERE column_name = '{column}'"
    return f"coalesce(({subquery}), []) AS known_{column}"


def _one_hot_sql(column: str) -> str:
    is_match = f"c IS NOT DISTINCT FROM CAST({column} AS VARCHAR)"
    return f"list_transform(known_{column}, lambda c: CAST({is_match} AS DOUBLE))"


def _one_hot_with_unseen_sql(column: str) -> str:
    return f"list_append({_one_hot_sql(column)}, 1 - coalesce(list_sum({_one_hot_sql(column)}), 0)) AS {column}_vec"


_KNOWN_CATEGORY_LISTS = ", ".join(map(_ranked_categories_sql, NOMINAL_COLUMNS))
_NUMERIC_SLOTS = " UNION ALL ".join(
    f"SELECT '{name}', NULL, count(*) FILTER ({name} <> 0) FROM featured"
    for name in (*ENGINEERED_FEATURES, *NUMERIC_COLUMNS)
)

ENCODABLE_ADMISSIONS = f"""
SELECT * FROM ({ADMISSIONS_CLEAN})
WHERE stay IN {STAY_CLASSES} AND age IN ({TEN_BANDS})
  AND severity_of_illness IN ({SEVERITIES}) AND type_of_admission IN ({ADMISSION_TYPES})"""

ADMISSION_VECTORS = f"""
WITH featured AS ({build_features_query(ENCODABLE_ADMISSIONS)}),
vocabulary AS ({_vocabulary_sql("featured", (*NOMINAL_COLUMNS, "stay"))})
SELECT case_id, stay,
       CAST(list_position(known_stay, stay) - 1 AS DOUBLE) AS label,
       CAST([{", ".join(ENGINEERED_FEATURES)}] AS DOUBLE[])
           || {" || ".join(map(_one_hot_sql, NOMINAL_COLUMNS))}
           || CAST([{", ".join(NUMERIC_COLUMNS)}] AS DOUBLE[]) AS features
FROM (SELECT *, {_KNOWN_CATEGORY_LISTS}, {_ranked_categories_sql("stay")} FROM featured)"""

FEATURE_SLOT_LAYOUT = f"""
WITH featured AS ({build_features_query(ENCODABLE_ADMISSIONS)}),
slots (feature_name, category, n_nonzero) AS (
    SELECT column_name, category, n_rows FROM ({_vocabulary_sql("featured")})
    UNION ALL {_NUMERIC_SLOTS}
)
SELECT CAST(row_number() OVER (
           ORDER BY list_position({[*ENGINEERED_FEATURES, *NOMINAL_COLUMNS, *NUMERIC_COLUMNS]}, feature_name),
                    n_nonzero DESC, category) - 1 AS INT) AS slot,
       *
FROM slots"""

CATEGORY_VOCABULARY = f"WITH clean AS ({ADMISSIONS_CLEAN}) {_vocabulary_sql('clean')}"

STAY_LABEL_INDEX = f"""
SELECT stay, count(*) AS n_rows, CAST(row_number() OVER (ORDER BY count(*) DESC, stay) - 1 AS DOUBLE) AS label
FROM ({ADMISSIONS_CLEAN})
WHERE stay IN {STAY_CLASSES}
GROUP BY stay"""

ONE_HOT_NEW_CASES = f"""
WITH clean AS ({ADMISSIONS_CLEAN}), vocabulary AS ({_vocabulary_sql("clean")})
SELECT message_id, {", ".join(map(_one_hot_with_unseen_sql, NOMINAL_COLUMNS))}
FROM (SELECT *, {_KNOWN_CATEGORY_LISTS} FROM (SELECT DISTINCT * FROM admission_feed))"""

UNSEEN_CATEGORIES = f"""
WITH clean AS ({ADMISSIONS_CLEAN})
SELECT column_name, category, count(DISTINCT message_id) AS n_messages, min(received_at) AS first_received_at
FROM ({_unpivot_categories_sql("admission_feed")})
ANTI JOIN ({_vocabulary_sql("clean")}) USING (column_name, category)
WHERE category IS NOT NULL
GROUP BY column_name, category"""
