"""Load CSV files with schema inference, matching columns by header name and inferring types from all values.

Spark's built-in inference applies one header to all files and cannot report which lines failed to parse.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    nullif,
    size,
    struct,
    when,
)

from wardcast.functions.recoding import collection_literal
from wardcast.functions.rows import quoted
from wardcast.operators.relational import union_all
from wardcast.sources.csv_files import (
    INFERRED_TYPES,
    column_names,
    is_skipped,
    narrowest_type,
    split_fields,
    with_fields,
)
from wardcast.sources.lines import FilesWithHeaders
from wardcast.sources.stored_table import StoredTable

# Lineage columns for each loaded row. They cannot collide with CSV columns, whose spaces become underscores.
FILE, LINE = "file name", "line no"

MAX_COLUMNS = 2_000

# The ``unpivot_cells`` output column for each inferred type, and the data type of each of those columns.
_VALUE_COLUMNS = {
    "int": "whole_value",
    "bigint": "whole_value",
    "double": "double_value",
    "string": "text_value",
}
_VALUE_TYPES = {
    "whole_value": "bigint",
    "double_value": "double",
    "text_value": "string",
}


def load_with_inferred_schema(
    files: FilesWithHeaders,
    output_dir: str,
    rename: Mapping[str, str] | None = None,
    required: Collection[str] = (),
    double_columns: Collection[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Write and return the ``loaded`` table, with one row per valid line and one column per header name.

    Header names are lowercased, have spaces replaced with underscores, and are then mapped through
    ``rename``. Each column gets the narrowest of int, bigint, double and string that fits all its values. Empty
    lines and repeated headers are skipped. The ``rejected_files`` and ``rejected_lines`` tables record a ``reason``:

    - ``no_header``, ``empty_name``, ``repeated_name``, or ``missing_column`` (see ``required``) for a whole file;
    - ``field_count`` for a line with too few or too many fields;
    - ``bad_number`` for a line with a non-numeric value in ``double_columns``, which are always cast to double.

    Raises ``ValueError`` if there are more than ``max_columns`` names, which suggests data rows were read as headers.
    """
    spark = files.lines.sparkSession
    names = column_names(split_fields(col("header")), rename)
    headers = files.headers.withColumn("names", names).withColumn(
        "fault", _header_error_reason(required)
    )
    header_error = when(col("header").isNull(), "no_header").otherwise(col("fault"))
    lines_with_headers = files._replace(headers=headers).with_headers()
    lines = with_fields(lines_with_headers.filter(~is_skipped())).withColumn(
        "reason",
        coalesce(header_error, when(size("fields") != size("names"), "field_count")),
    )
    inferred_types = _infer_types(headers, lines, max_columns)
    column_types = (
        dict.fromkeys(required, "string")
        | inferred_types
        | dict.fromkeys(double_columns, "double")
    )

    raw_values = {
        name: nullif(col("by_name")[name], lit("")) for name in sorted(column_types)
    }
    type_errors = [
        when(
            narrowest_type(raw_values[name]) == INFERRED_TYPES.index("string"),
            "bad_number",
        )
        for name in double_columns
    ]
    fields_by_name = when(col("reason").isNull(), map_from_arrays("names", "fields"))
    lines = lines.withColumn("by_name", fields_by_name).withColumn(
        "reason", coalesce("reason", *type_errors)
    )

    rejected_lines = lines.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    StoredTable(spark, f"{output_dir}/rejected_lines").replace(rejected_lines)
    rejected_files = (
        lines_with_headers.select("file_name", header_error.alias("reason"))
        .dropna()
        .distinct()
    )
    StoredTable(spark, f"{output_dir}/rejected_files").replace(rejected_files)
    typed_columns = [
        raw_values[name].cast(column_types[name]).alias(name) for name in raw_values
    ]
    loaded_df = lines.filter(col("reason").isNull()).select(
        col("file_name").alias(FILE), col("line_no").alias(LINE), *typed_columns
    )
    return StoredTable(spark, f"{output_dir}/loaded").replace(loaded_df)


def unpivot_cells(loaded_df: DataFrame) -> DataFrame:
    """Unpivot a loaded table to one row per non-null value, placed in one of three value columns by type."""

    def build_cell_struct(name: str | None, data_type: str) -> Column:
        populated = {_VALUE_COLUMNS[data_type]: col(quoted(name))} if name else {}
        values = [
            populated.get(column, lit(None)).cast(target_type).alias(column)
            for column, target_type in _VALUE_TYPES.items()
        ]
        return struct(
            lit(name).cast("string").alias("column_name"),
            lit(data_type).alias("inferred_type"),
            *values,
        )

    cell_structs = [
        build_cell_struct(name, data_type)
        for name, data_type in loaded_df.dtypes
        if name not in (FILE, LINE)
    ] or [build_cell_struct(None, "string")]
    unpivoted_df = loaded_df.select(
        col(FILE).alias("file_name"),
        col(LINE).alias("line_no"),
        inline(array(*cell_structs)),
    )
    return unpivoted_df.filter(
        " OR ".join(f"{column} IS NOT NULL" for column in _VALUE_TYPES)
    )


def _header_error_reason(required: Collection[str]) -> Column:
    names = col("names")
    return (
        when(array_contains(names, ""), "empty_name")
        .when(size(array_distinct(names)) < size(names), "repeated_name")
        .when(
            size(
                array_except(collection_literal(list(required), "array<string>"), names)
            )
            > 0,
            "missing_column",
        )
    )


def _infer_types(
    headers: DataFrame, lines: DataFrame, max_columns: int
) -> dict[str, str]:
    header_names = headers.filter(col("fault").isNull()).select(
        explode("names").alias("name")
    )
    fields = lines.filter(col("reason").isNull()).select(
        inline(arrays_zip("names", "fields"))
    )
    observed_types = fields.filter(col("fields") != "").select(
        col("names").alias("name"), narrowest_type(col("fields")).alias("rank")
    )
    widest_types = (
        union_all(observed_types, header_names, fill_missing=True)
        .groupBy("name")
        .agg(F.max("rank"))
    )
    type_ranks = widest_types.limit(max_columns + 1).collect()
    if len(type_ranks) > max_columns:
        raise ValueError(f"the headers name more than {max_columns} columns")
    return {
        name: "string" if rank is None else INFERRED_TYPES[rank]
        for name, rank in type_ranks
    }
