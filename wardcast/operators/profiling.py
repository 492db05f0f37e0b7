"""Profile columns and vector slots to catch data quality issues before they reach a model."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnan,
    lit,
    nullif,
    posexplode,
    stddev_samp,
    when,
)
from pyspark.sql.types import FractionalType, StructField

from wardcast.functions.recoding import flag
from wardcast.functions.rows import all_of, count_missing


def profile_columns(
    df: DataFrame, allowed_values: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return one row per column with counts of missing values, distinct values and values not in ``allowed_values``.

    ``n_only_gap`` counts the rows in which only this column is missing. ``n_unknown`` is null for
    columns not in ``allowed_values``. All statistics are derived from value counts computed in a single scan.
    """
    has_one_missing = count_missing(*df.schema) == 1
    value_counts = (
        df.select(
            posexplode(array(*map(_cast_to_string, df.schema))),
            has_one_missing.alias("one_gap"),
        )
        .groupBy("pos", "col")
        .agg(count("*").alias("n"), count_if("one_gap").alias("n_one_gap"))
    )
    position, value = col("pos"), col("col")

    def sum_if(condition: Column, count_col: str = "n") -> Column:
        return F.sum(when(condition, col(count_col)))

    fractional_positions = [
        i
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, FractionalType)
    ]
    is_nan = position.isin(fractional_positions) & (value == "NaN")
    is_allowed = all_of(
        (position != df.columns.index(name)) | value.isin(*allowed)
        for name, allowed in allowed_values.items()
    )
    stats_df = value_counts.groupBy("pos").agg(
        F.sum("n").alias("n_rows"),
        sum_if(value.isNull()).alias("n_null"),
        sum_if(is_nan).alias("n_nan"),
        count_if(value.isNotNull() & ~is_nan).alias("n_distinct"),
        sum_if(value.isNull() | is_nan, "n_one_gap").alias("n_only_gap"),
        sum_if(~is_allowed).alias("n_unknown"),
    )
    names_df = df.sparkSession.range(1).select(
        posexplode(lit(df.columns)).alias("pos", "column_name")
    )
    profile_df = names_df.join(stats_df, "pos", "left").drop("pos").fillna(0)
    return profile_df.withColumn(
        "n_unknown", when(col("column_name").isin(*allowed_values), col("n_unknown"))
    )


def explode_vector(
    df: DataFrame, vector_col: str, missing: float, by: Sequence[str] = ()
) -> DataFrame:
    """Explode vectors to one row per slot, with ``by``, ``slot`` and ``value``. NaN and ``missing`` become null."""
    exploded_df = df.select(*by, posexplode(vector_col).alias("slot", "value"))
    return exploded_df.withColumn(
        "value", when(~isnan("value"), nullif("value", lit(missing)))
    )


def summarise_slots(
    df: DataFrame, vector_col: str, missing: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values per group and slot, and compute the min, max, mean and standard deviation of the rest."""
    return (
        explode_vector(df, vector_col, missing, by)
        .groupBy(*by, "slot")
        .agg(
            count_if(col("value").isNull()).alias("n_missing"),
            count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            # Floating-point error must not give a constant slot a nonzero standard deviation.
            (stddev_samp("value") * flag(F.min("value") < F.max("value"))).alias(
                "sd_value"
            ),
        )
    )


def _cast_to_string(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, FractionalType):
        # Normalize -0.0, which equals 0.0 but casts to a different string.
        column = when(column == 0, F.abs(column)).otherwise(column)
    return column.cast("string")
