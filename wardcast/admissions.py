"""Admission schema and constants for the length-of-stay study."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ADMISSION_SCHEMA = StructType(
    [
        StructField("case_id", LongType()),
        StructField("hospital_code", IntegerType()),
        StructField("hospital_type_code", StringType()),
        StructField("city_code_hospital", IntegerType()),
        StructField("hospital_region_code", StringType()),
        StructField("department", StringType()),
        StructField("ward_type", StringType()),
        StructField("ward_facility_code", StringType()),
        StructField("patientid", LongType()),
        StructField("city_code_patient", IntegerType()),
        StructField("extra_num_1", IntegerType()),
        StructField("extra_num_2", DoubleType()),
        StructField("extra_num_3", IntegerType()),
        StructField("type_of_admission", StringType()),
        StructField("severity_of_illness", StringType()),
        StructField("age", StringType()),
        StructField("admission_deposit", DoubleType()),
        StructField("stay", StringType()),
    ]
)
ADMISSION_COLUMNS = tuple(ADMISSION_SCHEMA.names)

# Sort key for the messages of a case; the latest message has the greatest key.
MESSAGE_ORDER = ("recorded_at", "message_id")

# The six target classes, ordered from shortest to longest stay.
STAY_CLASSES = ("0-10", "11-20", "21-30", "31-40", "41-60", "More than 61 Days")

# Maps stay bands that are too rare to predict separately to their merged target class.
STAY_MERGES = {
    "41-50": "41-60",
    "51-60": "41-60",
    "61-70": "More than 61 Days",
    "71-80": "More than 61 Days",
    "81-90": "More than 61 Days",
    "91-100": "More than 61 Days",
    "More than 100 Days": "More than 61 Days",
}
STAY_BANDS = ("0-10", "11-20", "21-30", "31-40", *STAY_MERGES)

# Per-class downsampling fractions that roughly balance the classes.
SAMPLING_FRACTIONS = {
    "0-10": 1.0,
    "11-20": 0.3,
    "21-30": 0.27,
    "31-40": 0.43,
    "41-60": 0.505,
    "More than 61 Days": 0.867,
}

SPLIT_WEIGHTS = {"train": 0.7, "test": 0.3}
N_FOLDS = 5
SEED = 42

# Ordinal encodings for age band, severity and admission type.
AGE_YEARS = {
    "0-10": 5,
    "11-20": 15,
    "21-30": 25,
    "31-40": 35,
    "41-50": 45,
    "51-60": 55,
    "61-70": 65,
    "71-80": 75,
    "81-90": 85,
    "91-100": 95,
}
SEVERITY_LEVELS = {"Minor": 1, "Moderate": 2, "Extreme": 3}
ADMISSION_LEVELS = {"Emergency": 1, "Urgent": 2, "Trauma": 3}
ORDINAL_LEVELS = {
    "type_of_admission": ADMISSION_LEVELS,
    "severity_of_illness": SEVERITY_LEVELS,
    "age": AGE_YEARS,
}

# Input columns for the per-patient aggregation, and the features it produces.
VISIT_COLUMNS = (
    "patientid",
    "admission_deposit",
    "hospital_code",
    "department",
    "hospital_region_code",
    "type_of_admission",
)
PATIENT_FEATURES = (
    "times_visited",
    "total_admission_deposit",
    "num_of_hospitals",
    "num_of_departments",
    "department_changed",
    "num_of_regions",
    "num_of_adm_types",
)

# The three feature groups (engineered, nominal, numeric), in feature vector order.
ENGINEERED_FEATURES = ("same_city_patient", *PATIENT_FEATURES)
NOMINAL_COLUMNS = (
    "hospital_type_code",
    "hospital_region_code",
    "department",
    "ward_type",
    "ward_facility_code",
    "city_code_hospital",
    "hospital_code",
    "city_code_patient",
)
EXTRA_NUMERIC_COLUMNS = ("extra_num_1", "extra_num_2", "extra_num_3")
NUMERIC_COLUMNS = (
    *EXTRA_NUMERIC_COLUMNS,
    "type_of_admission",
    "severity_of_illness",
    "age",
    "admission_deposit",
)

# Feature vector length and missing-value sentinel for pre-encoded examples.
EXAMPLE_WIDTH = 100
MISSING_VALUE = -999.0
