"""Row-level and patient-level feature engineering for admissions."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardcast.admissions import (
    ADMISSION_COLUMNS,
    ADMISSION_LEVELS,
    ENGINEERED_FEATURES,
    ORDINAL_LEVELS,
    PATIENT_FEATURES,
    SEED,
    SPLIT_WEIGHTS,
    VISIT_COLUMNS,
)
from wardcast.functions.draws import portable_hash_uniform
from wardcast.functions.recoding import (
    cast_double,
    equality_flag,
    encode_ordinal,
    concat_matching_names,
    regex_replace,
    threshold_flag,
)
from wardcast.functions.rows import all_of
from wardcast.operators.entities import (
    AggregationSpec,
    aggregate_by_entity,
    with_entity_aggregates,
)
from wardcast.operators.history import History
from wardcast.operators.sampling import split_from_draw
from wardcast.plans.cleaning import clean, read_clean_admissions
from wardcast.session import small_tasks
from wardcast.sources.scratch import materialise_in_small_tasks
from wardcast.sources.tables import read_table


def get_patient_aggregation_spec() -> AggregationSpec:
    """Return the per-patient aggregations. Unknown admission types are excluded from the distinct type count."""
    admission_type = col("type_of_admission")
    return AggregationSpec(
        count="times_visited",
        sums={"total_admission_deposit": col("admission_deposit")},
        distinct_counts={
            "num_of_hospitals": col("hospital_code"),
            "num_of_departments": col("department"),
            "num_of_regions": col("hospital_region_code"),
            "num_of_adm_types": when(
                admission_type.isin(*ADMISSION_LEVELS), admission_type
            ),
        },
    )


def profile_patients(admissions: DataFrame) -> DataFrame:
    """Aggregate admissions to one row per patient with the seven patient features."""
    return with_department_changed(
        aggregate_by_entity(admissions, ["patientid"], get_patient_aggregation_spec())
    )


def with_patient_features(
    admissions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the patient features, aggregated by ``patientid`` and the ``within`` columns."""
    return with_department_changed(
        with_entity_aggregates(
            admissions, ["patientid", *within], get_patient_aggregation_spec()
        )
    )


def engineer_features(admissions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add all eight engineered features and ordinal-encode age, severity and admission type."""
    return _with_row_features(with_patient_features(admissions, within))


def tune_feature_partitions(admissions: DataFrame) -> AbstractContextManager:
    """Return a context manager that keeps partitions small while aggregating these admissions' patient features."""
    return small_tasks(
        admissions.sparkSession,
        admissions.count() * len(get_patient_aggregation_spec().distinct_counts),
    )


def get_patient_history_spec() -> History:
    """Return the spec used to aggregate the cleaned archive for ``engineer_new_case_features``."""
    return History("patientid", "case_id", get_patient_aggregation_spec())


def engineer_new_case_features(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Like ``engineer_features``, but aggregate over only the message itself and its patient's archived cases.

    Any archived version of the message's own case is excluded, because the message supersedes it.
    """
    with_aggregates = get_patient_history_spec().attach(messages, "message_id", history)
    return _with_row_features(with_department_changed(with_aggregates))


def build_history_for_messages(messages: DataFrame, admissions: DataFrame) -> DataFrame:
    """Build patient history from the raw archive, limited to the patients and cases the messages reference."""
    visits = admissions.join(
        messages.select("patientid").distinct(), "patientid", "left_semi"
    )
    return get_patient_history_spec().summarise(
        clean(visits, ["case_id", *VISIT_COLUMNS]), only_cases=messages
    )


def filter_intake_messages(feed: DataFrame) -> DataFrame:
    """Return the messages for patients who are still in hospital. Replayed messages are not deduplicated."""
    return (
        feed.filter(col("stay").isNull())
        .select("message_id", *ADMISSION_COLUMNS)
        .drop("stay")
    )


def same_city() -> Column:
    """Return 1 if the patient lives in the hospital's city, else 0."""
    return equality_flag(col("city_code_patient"), col("city_code_hospital"))


def is_recodable() -> Column:
    """Return true where age, severity and admission type can all be ordinal-encoded."""
    return all_of(col(name).isin(*levels) for name, levels in ORDINAL_LEVELS.items())


def unrecodable_columns() -> Column:
    """Return the names of the columns that fail the ``is_recodable`` check."""
    return concat_matching_names(
        {name: ~col(name).isin(*levels) for name, levels in ORDINAL_LEVELS.items()}
    )


def admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned admissions with the eight engineered features and encoded ordinal columns."""
    return engineer_features(read_clean_admissions(spark, data_dir))


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, deposits and distinct hospitals, departments, regions and admission types per patient."""
    return profile_patients(read_clean_admissions(spark, data_dir, VISIT_COLUMNS))


def patient_features_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add patient features to raw admissions, computed separately for train and test to prevent data leakage.

    The split is assigned from a portable hash of the case id, so other systems can reproduce it.
    """
    admissions = read_table(spark, data_dir, "admissions").filter(
        col("case_id").isNotNull()
    )
    split = split_from_draw(
        portable_hash_uniform("case_id", "split", SEED), SPLIT_WEIGHTS
    )
    with_features = with_patient_features(
        admissions.withColumn("split", split), within=["split"]
    )
    return with_features.select("case_id", "patientid", "split", *PATIENT_FEATURES)


def new_case_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each intake message in the feed, using the patient's archived visits."""
    messages = filter_intake_messages(read_table(spark, data_dir, "admission_feed"))
    admissions = read_table(spark, data_dir, "admissions")
    with_features = engineer_new_case_features(
        messages.distinct(), build_history_for_messages(messages, admissions)
    )
    features = with_features.select(
        "message_id", "case_id", "patientid", *ENGINEERED_FEATURES
    )
    return materialise_in_small_tasks(
        features,
        get_patient_history_spec().count_subjects(admissions, messages),
        "new-case-features",
    )


def recode_by_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode age, severity and admission type by substring replacement, then cast the results to double.

    This tolerates padding but misparses unknown values: an age of ``100-105`` becomes 1055. The
    model features therefore use exact-match lookups instead.
    """
    source_columns = {
        "age": "age",
        "severity": "severity_of_illness",
        "admission": "type_of_admission",
    }
    text_columns, output_columns = {}, []
    for prefix, source_column in source_columns.items():
        replacements = [
            (level, str(code)) for level, code in ORDINAL_LEVELS[source_column].items()
        ]
        text_columns[f"{prefix}_text"] = regex_replace(col(source_column), replacements)
        output_columns += [
            f"{prefix}_text",
            cast_double(col(f"{prefix}_text")).alias(f"{prefix}_value"),
        ]
    return (
        read_table(spark, data_dir, "admissions")
        .withColumns(text_columns)
        .select("case_id", *output_columns)
    )


def with_department_changed(df: DataFrame) -> DataFrame:
    """Add the ``department_changed`` flag, derived from ``num_of_departments``."""
    n_departments = col("num_of_departments")
    changed_flag = when(n_departments.isNotNull(), threshold_flag(n_departments, 1))
    return _move_columns_to_end(
        df.withColumn("department_changed", changed_flag), PATIENT_FEATURES
    )


def _with_row_features(df: DataFrame) -> DataFrame:
    ordinals = {
        name: encode_ordinal(col(name), levels)
        for name, levels in ORDINAL_LEVELS.items()
    }
    return _move_columns_to_end(
        df.withColumns({**ordinals, "same_city_patient": same_city()}),
        ENGINEERED_FEATURES,
    )


def _move_columns_to_end(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[name for name in df.columns if name not in columns], *columns)
