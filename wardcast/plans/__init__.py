"""Batch jobs on admissions data. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``.
"""

from wardcast.plans.cleaning import (
    admissions_clean,
    admissions_column_profile,
    cleaning_funnel,
    conflicting_cases,
    stay_class_extracts,
)
from wardcast.plans.estimates import (
    approx_bin_edges,
    approx_deposit_quantiles,
    approx_distinct_patients,
    approx_heavy_patients,
)
from wardcast.plans.evaluation import (
    accuracy_by_visit_count,
    classification_report,
    confusion_matrix,
    metrics_by_hospital,
    model_agreement,
    model_leaderboard,
    natural_mix_accuracy,
    per_class_metrics,
    stay_error_distance,
    weighted_metrics,
)
from wardcast.plans.examples import slot_correlations, vector_slot_summary
from wardcast.plans.features import (
    admission_features,
    new_case_features,
    patient_features_by_split,
    patient_profile,
    recode_by_substitution,
)
from wardcast.plans.fitting import (
    boosted_trees_fit,
    boosting_first_trees,
    boosting_loss_curve,
    forest_slot_importance,
    logistic_binary_fit,
    logistic_converged_weights,
    one_vs_rest_fit,
    random_forest_fit,
)
from wardcast.plans.reports import (
    hospital_stay_mix,
    hospital_use_by_stay_class,
    top_patients_by_hospital,
)
from wardcast.plans.scoring import (
    probability_metrics,
    score_with_boosted_model,
    score_with_forest_model,
    score_with_linear_models,
)

__all__ = [
    "accuracy_by_visit_count",
    "admission_features",
    "admissions_clean",
    "admissions_column_profile",
    "approx_bin_edges",
    "approx_deposit_quantiles",
    "approx_distinct_patients",
    "approx_heavy_patients",
    "boosted_trees_fit",
    "boosting_first_trees",
    "boosting_loss_curve",
    "classification_report",
    "cleaning_funnel",
    "conflicting_cases",
    "confusion_matrix",
    "forest_slot_importance",
    "hospital_stay_mix",
    "hospital_use_by_stay_class",
    "logistic_binary_fit",
    "logistic_converged_weights",
    "metrics_by_hospital",
    "model_agreement",
    "model_leaderboard",
    "natural_mix_accuracy",
    "new_case_features",
    "one_vs_rest_fit",
    "patient_features_by_split",
    "patient_profile",
    "per_class_metrics",
    "probability_metrics",
    "random_forest_fit",
    "recode_by_substitution",
    "score_with_boosted_model",
    "score_with_forest_model",
    "score_with_linear_models",
    "slot_correlations",
    "stay_class_extracts",
    "stay_error_distance",
    "top_patients_by_hospital",
    "vector_slot_summary",
    "weighted_metrics",
]
