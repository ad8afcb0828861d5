"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from classmill.queries.accident_cleaning_sql import prepared
from classmill.queries.inputs_sql import (
    CONNECTION_LINE_EXAMPLES,
    LATEST_UPDATES,
    VALID_SCORES,
    with_calendar_columns,
)
from classmill.queries.run_reports_sql import score_with_best_report

STREAM_LATEST_ACCIDENTS = f"""
SELECT accident_id, update_id, updated_at, severity, start_time, airport_code, n_versions
FROM {LATEST_UPDATES}
JOIN (SELECT accident_id, count(DISTINCT update_id) AS n_versions FROM accident_updates GROUP BY accident_id)
    USING (accident_id)"""

STREAM_SEVERITY_BY_YEAR = f"""
SELECT start_year, severity, count(*) AS n_accidents
FROM {with_calendar_columns(LATEST_UPDATES)} WHERE start_year IS NOT NULL AND severity IS NOT NULL GROUP BY start_year, severity"""

STREAM_PREPARE_ACCIDENTS = prepared(
    "(SELECT DISTINCT ON (update_id) * FROM accident_updates)",
    "accidents",
    "update_id, accident_id",
)

STREAM_SCORE_LINES = f"""
SELECT line_id, file_name, label, predicted_label, probability FROM {score_with_best_report(CONNECTION_LINE_EXAMPLES)}"""

STREAM_HOURLY_ACCURACY = f"""
SELECT run_id, split_name, date_trunc('hour', scored_at) AS hour_start, count(*) AS n_rows,
    sum(predicted)::BIGINT AS n_flagged, count(*) FILTER (predicted = true_label) AS n_correct,
    n_correct / n_rows AS accuracy
FROM {VALID_SCORES} WHERE scored_at IS NOT NULL GROUP BY run_id, split_name, hour_start"""
