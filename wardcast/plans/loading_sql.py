"""DuckDB SQL reference queries used to test the CSV jobs."""

from wardcast.admissions import ADMISSION_COLUMNS, ADMISSION_SCHEMA

_TYPES = {field.name: field.dataType.simpleString() for field in ADMISSION_SCHEMA}


def _split_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line on unquoted commas. After splitting on quotes, odd segments are unquoted."""
    segments = f"""string_split({line}, '"')"""
    delimited = f"list_transform({segments}, lambda s, i: if(i % 2 = 1, replace(s, ',', chr(31)), s))"
    return f"string_split(array_to_string({delimited}, ''), chr(31))"


def _matches_type_sql(expr: str, data_type: str) -> str:
    pattern = (
        r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN"
        if data_type == "double"
        else "-?[0-9]+"
    )
    return f"(regexp_full_match({expr}, '{pattern}') AND TRY_CAST({expr} AS {data_type}) IS NOT NULL)"


_RAW_FIELDS = {
    name: f"nullif(fields[list_position(names, '{name}')], '')"
    for name in ADMISSION_COLUMNS
}
_TYPED_FIELDS = ", ".join(
    f"TRY_CAST({_RAW_FIELDS[name]} AS {data_type}) AS {name}"
    for name, data_type in _TYPES.items()
)
_INVALID_FIELD_POSITIONS = ", ".join(
    f"CASE WHEN {_RAW_FIELDS[name]} IS NOT NULL AND NOT {_matches_type_sql(_RAW_FIELDS[name], data_type)} THEN list_position(names, '{name}') END"
    for name, data_type in _TYPES.items()
    if data_type != "string"
)

_SPLIT_LINES = f"""
SELECT l.file_name, l.line_no, l.line,
       l.line = '' OR l.line IS NOT DISTINCT FROM h.line AS skipped,
       {_split_fields_sql("l.line")} AS fields,
       {_split_fields_sql("replace(lower(h.line), ' ', '_')")} AS names
FROM admission_lines l
LEFT JOIN admission_lines h ON h.file_name = l.file_name AND h.line_no = 1"""

CHECKED_LINES = f"""
SELECT *,
       coalesce(list_sort(names) = {sorted(ADMISSION_COLUMNS)}, false) AS header_ok,
       names[least({_INVALID_FIELD_POSITIONS})] AS first_misfit,
       CASE WHEN skipped THEN NULL
            WHEN NOT header_ok THEN 'bad_header'
            WHEN len(fields) <> 18 THEN 'field_count'
            WHEN first_misfit IS NOT NULL THEN 'bad_number' END AS reason
FROM ({_SPLIT_LINES})"""

ADMISSIONS_CSV_LOAD = f"""
SELECT file_name, line_no, {_TYPED_FIELDS}
FROM ({CHECKED_LINES})
WHERE NOT skipped AND reason IS NULL"""

CSV_REJECTED_LINES = f"""
SELECT file_name, line_no, line, reason, CASE WHEN reason = 'bad_number' THEN first_misfit END AS bad_column
FROM ({CHECKED_LINES})
WHERE reason IS NOT NULL"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, line_no, skipped, unnest(fields) AS text, generate_subscripts(fields, 1) AS field_no
    FROM ({_SPLIT_LINES})
    WHERE len(fields) = len(names)
)
SELECT file_name,
       CAST(field_no AS INT) AS field_no,
       max(text) FILTER (line_no = 1) AS column_name,
       count(*) FILTER (NOT skipped AND text <> '') AS n_values,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN n_values = count(*) FILTER (NOT skipped AND {_matches_type_sql("text", "int")}) THEN 'int'
            WHEN n_values = count(*) FILTER (NOT skipped AND {_matches_type_sql("text", "bigint")}) THEN 'bigint'
            WHEN n_values = count(*) FILTER (NOT skipped AND {_matches_type_sql("text", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, field_no"""

CSV_INFERRED_LOAD = f"""
WITH cells AS (
    SELECT file_name, line_no, unnest(names) AS column_name, unnest(fields) AS text
    FROM ({_SPLIT_LINES})
    WHERE NOT skipped AND len(fields) = len(names) AND list_unique(names) = len(names) AND NOT list_contains(names, '')
), typed AS (
    SELECT *,
           CASE WHEN bool_and({_matches_type_sql("text", "int")}) OVER same_name THEN 'int'
                WHEN bool_and({_matches_type_sql("text", "bigint")}) OVER same_name THEN 'bigint'
                WHEN bool_and({_matches_type_sql("text", "double")}) OVER same_name THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells
    WHERE text <> ''
    WINDOW same_name AS (PARTITION BY column_name)
)
SELECT file_name, line_no, column_name, inferred_type,
       CASE WHEN inferred_type LIKE '%int' THEN text::BIGINT END AS whole_value,
       CASE WHEN inferred_type = 'double' THEN text::DOUBLE END AS double_value,
       CASE WHEN inferred_type = 'string' THEN text END AS text_value
FROM typed"""
