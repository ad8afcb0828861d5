"""DuckDB SQL reference implementations of the accident ingestion and merge queries."""

from classmill.queries.inputs_sql import (
    DECIMAL_PATTERN,
    LATEST_UPDATES,
    WEATHER_MEASURES,
    with_calendar_columns,
    expand_template,
    finite_decimal,
)
from classmill.sources.schemas import ACCIDENT_TYPES

_FIELD_PATTERN = '("([^"]|"")*"|[^,"][^,]*|)'
_BOOLEAN_PATTERN = "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]"


def _split_fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line} || ',', '({_FIELD_PATTERN},)*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_FIELD_PATTERN},', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END"""


def _cast_field(field: str, data_type: str) -> str:
    return {
        "string": f"nullif({field}, '')",
        "int": rf"CASE WHEN regexp_full_match({field}, '[+-]?\d+') THEN try_cast({field} AS INT) END",
        "double": finite_decimal(field),
        "boolean": f"CASE WHEN regexp_full_match({field}, '{_BOOLEAN_PATTERN}') THEN lower({field}) = 'true' END",
    }[data_type]


_COLUMNS = [
    (f"fields[{position}]", *column)
    for position, column in enumerate(ACCIDENT_TYPES.items(), start=1)
]
_TYPED_COLUMNS = ", ".join(
    f"{_cast_field(field, data_type)} AS {name}" for field, name, data_type in _COLUMNS
)
_CAST_FAILURE_CASES = " ".join(
    f"WHEN {field} != '' AND {name} IS NULL THEN ['{name}', {field}]"
    for field, name, _ in _COLUMNS
)

_RECORDS = f"(SELECT *, {_split_fields('line')} AS fields FROM accident_csv_lines WHERE line_no != 1 AND line != '')"

_VALIDATED_RECORDS = f"""(
    SELECT *, coalesce(len(fields) = 47, false) AS well_shaped, CASE {_CAST_FAILURE_CASES} END AS misfit
    FROM (SELECT *, {_TYPED_COLUMNS} FROM {_RECORDS}))"""

INGEST_ACCIDENT_CSV = f"""
SELECT file_name, {expand_template("@", ACCIDENT_TYPES)} FROM {_VALIDATED_RECORDS} WHERE well_shaped AND misfit IS NULL"""

ACCIDENT_CSV_REJECTS = f"""
SELECT line_id, file_name, line_no, if(well_shaped, 'bad_value', 'bad_shape') AS reason,
    if(well_shaped, misfit[1], NULL) AS bad_column, if(well_shaped, misfit[2], NULL) AS bad_value
FROM {_VALIDATED_RECORDS} WHERE NOT well_shaped OR misfit IS NOT NULL"""

INFER_ACCIDENT_CSV_TYPES = rf"""
WITH kinds AS (
    SELECT column_no, CASE WHEN field = '' THEN 'empty' WHEN regexp_full_match(field, '[+-]?\d+') THEN 'integer'
        WHEN regexp_full_match(field, '{DECIMAL_PATTERN}') THEN 'decimal'
        WHEN regexp_full_match(field, '{_BOOLEAN_PATTERN}') THEN 'boolean' ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 48)) AS column_no, unnest(fields) AS field FROM {_RECORDS} WHERE len(fields) = 47)
), header AS (
    SELECT {_split_fields("regexp_replace(line, '^' || chr(65279), '')")} AS header_names
    FROM accident_csv_lines WHERE line_no = 1 ORDER BY line_id LIMIT 1
)
SELECT column_no::INT AS column_no, (SELECT header_names FROM header)[column_no] AS header_name,
    CASE WHEN bool_and(nullif(kind, 'empty') = 'integer') THEN 'integer'
        WHEN bool_and(nullif(kind, 'empty') IN ('integer', 'decimal')) THEN 'double'
        WHEN bool_and(nullif(kind, 'empty') = 'boolean') THEN 'boolean' ELSE 'string' END AS inferred_type,
    {expand_template("count(*) FILTER (kind = '@') AS n_@", ["empty", "integer", "decimal", "boolean", "text"])}
FROM range(1, 48) AS numbers(column_no) LEFT JOIN kinds USING (column_no) GROUP BY column_no"""

WRITE_YEAR_SLICES = f"""
SELECT accident_id, start_year, start_time, severity, airport_code
FROM {with_calendar_columns("accidents")} WHERE start_year BETWEEN 2016 AND 2021"""

MERGE_ACCIDENT_UPDATES = f"""
SELECT *, NULL::BIGINT AS update_id, 'kept' AS outcome
FROM accidents WHERE accident_id NOT IN (SELECT accident_id FROM accident_updates)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at), update_id,
    if(accident_id IN (SELECT accident_id FROM accidents), 'updated', 'inserted')
FROM {LATEST_UPDATES}"""

REFRESH_AIRPORT_MONTH_MEANS = f"""
SELECT airport_code, start_month, count(*) AS n_rows, {expand_template("avg(@) FILTER (NOT isnan(@)) AS @", WEATHER_MEASURES)}
FROM {with_calendar_columns(f"({MERGE_ACCIDENT_UPDATES})")}
WHERE airport_code IS NOT NULL AND start_month IS NOT NULL GROUP BY airport_code, start_month"""
