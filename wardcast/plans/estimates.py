"""Fast approximate statistics for exploring a large admissions dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    posexplode,
)

from wardcast.admissions import MISSING_VALUE
from wardcast.operators.sketches import (
    approx_quantiles,
    find_heavy_hitters,
    compute_slot_quantiles,
)
from wardcast.plans.cleaning import read_clean_admissions
from wardcast.plans.examples import has_usable_features, train_rows
from wardcast.session import settings
from wardcast.sources.scratch import keep
from wardcast.sources.tables import read_table

DEPOSIT_PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14

# By default, Spark falls back to sort-based aggregation beyond 128 groups per task. 4096 sketches use at most 40 MB.
SKETCHES_IN_MEMORY = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096}


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients per hospital and department."""
    patient_count = hll_sketch_estimate(hll_sketch_agg("patientid", _SKETCH_BITS))
    estimates_df = (
        read_table(spark, data_dir, "admissions")
        .groupBy("hospital_code", "department")
        .agg(count("*").alias("n_rows"), patient_count.alias("approx_patients"))
    )
    with settings(spark, SKETCHES_IN_MEMORY):
        return keep(estimates_df, "distinct_patients")


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five deposit percentiles per stay class, with a rank error of at most 0.1%."""
    deposit_quantiles = approx_quantiles(
        "admission_deposit", [pct / 100 for pct in DEPOSIT_PERCENTILES], 0.001
    )
    return (
        read_clean_admissions(spark, data_dir, ["stay", "admission_deposit"])
        .groupBy("stay")
        .agg(count("*").alias("n_rows"), deposit_quantiles.alias("deposits"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(DEPOSIT_PERCENTILES)), "deposits")).alias(
                "pct", "deposit"
            ),
        )
        .select("stay", "pct", "n_rows", "deposit")
    )


def approx_heavy_patients(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find patient IDs that make up at least ``min_share`` of the rows, such as placeholders for unknown patients."""
    heavy_hitters_df = find_heavy_hitters(
        read_table(spark, data_dir, "admissions"), "patientid", min_share
    )
    return heavy_hitters_df.withColumnRenamed("n_rows", "approx_rows")


def approx_bin_edges(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Estimate equal-frequency bin edges for each slot of the training set, with a rank error of at most 0.2%."""
    train_df = train_rows(read_table(spark, data_dir, "case_vectors")).filter(
        has_usable_features()
    )
    probabilities = [edge_no / bins for edge_no in range(1, bins)]
    return (
        compute_slot_quantiles(
            train_df, "features", MISSING_VALUE, probabilities, rank_error=0.002
        )
        .select("slot", "n_values", posexplode("quantiles").alias("position", "edge"))
        .select("slot", (col("position") + 1).alias("edge_no"), "n_values", "edge")
    )
