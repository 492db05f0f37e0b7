"""Hospital utilisation reports built from the cleaned admissions archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number, when

from wardcast.admissions import PATIENT_FEATURES, VISIT_COLUMNS
from wardcast.plans.cleaning import read_clean_admissions
from wardcast.plans.features import profile_patients, same_city

_CITY_COLUMNS = ("city_code_hospital", "city_code_patient")


def hospital_use_by_stay_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the eight engineered features over the admissions in each stay class.

    Admissions are pre-aggregated by patient and stay class, so frequent patients do not skew the join.
    """
    admissions = read_clean_admissions(
        spark, data_dir, [*VISIT_COLUMNS, *_CITY_COLUMNS, "stay"]
    )
    visit_counts = admissions.groupBy("patientid", "stay").agg(
        count("*").alias("n_rows"), F.sum(same_city()).alias("same_city_patient")
    )
    return (
        visit_counts.join(profile_patients(admissions), "patientid")
        .groupBy("stay")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("same_city_patient").alias("same_city_patient"),
            *[
                F.sum(col("n_rows") * col(name)).alias(name)
                for name in PATIENT_FEATURES
            ],
        )
    )


def hospital_stay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stay class's share, same-city admissions and mean deposit per hospital, per region and overall."""
    region = "hospital_region_code"
    hospital = "hospital_code"
    per_hospital = (
        read_clean_admissions(
            spark,
            data_dir,
            [region, hospital, *_CITY_COLUMNS, "admission_deposit", "stay"],
        )
        .groupBy(region, hospital, "stay")
        .agg(
            count("*").alias("rows"),
            F.sum(same_city()).alias("locals"),
            F.sum("admission_deposit").alias("deposits"),
        )
    )
    level = (
        when(grouping(region) == 1, "all")
        .when(grouping(hospital) == 1, "region")
        .otherwise("hospital")
    )
    grouping_sets = [[region, hospital, "stay"], [region, "stay"], ["stay"]]
    rollup_df = per_hospital.groupingSets(grouping_sets, region, hospital, "stay").agg(
        level.alias("level"),
        F.sum("rows").alias("n_rows"),
        F.sum("locals").alias("n_same_city"),
        (F.sum("deposits") / F.sum("rows")).alias("mean_deposit"),
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy(region, hospital))
    return rollup_df.select(
        "level",
        region,
        hospital,
        "stay",
        "n_rows",
        share.alias("share"),
        "n_same_city",
        "mean_deposit",
    )


def top_patients_by_hospital(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each hospital's most frequent patients, with their deposits there and visits across all hospitals.

    Spark applies the top-N limit within each partition before shuffling by hospital.
    """
    rank_window = Window.partitionBy("hospital_code").orderBy(
        desc("visits_here"), "patientid"
    )
    return (
        read_clean_admissions(
            spark, data_dir, ["hospital_code", "patientid", "admission_deposit"]
        )
        .groupBy("hospital_code", "patientid")
        .agg(
            count("*").alias("visits_here"),
            F.sum("admission_deposit").alias("deposit_here"),
        )
        .withColumn(
            "times_visited", F.sum("visits_here").over(Window.partitionBy("patientid"))
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "hospital_code",
            "place",
            "patientid",
            "visits_here",
            "deposit_here",
            "times_visited",
        )
    )
