"""DuckDB SQL for the training file queries."""

from classmill.queries.inputs_sql import (
    CONNECTION_LINE_EXAMPLES,
    SEVERITY_EXAMPLES,
    validated_lines,
    expand_template,
)

PARSE_CONNECTION_LINES = (
    f"SELECT line_id, label_text, label, features FROM {CONNECTION_LINE_EXAMPLES}"
)

PARSE_SEVERITY_LINES = (
    f"SELECT line_id, label_text, label, features FROM {SEVERITY_EXAMPLES}"
)

VALIDATE_TRAINING_FILES = f"""
SELECT source_table, file_name, count(*) AS n_lines, count(*) FILTER (fault IS NULL) AS n_valid,
    {expand_template("count(*) FILTER (fault = '@') AS n_@", ["blank", "wrong_width", "bad_number", "no_label"])},
    min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line_id
FROM (
    SELECT 'connection_lines' AS source_table, * FROM {validated_lines("connection_lines", 41)}
    UNION ALL SELECT 'severity_lines', * FROM {validated_lines("severity_lines", 36)})
GROUP BY source_table, file_name"""
