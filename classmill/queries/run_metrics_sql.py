"""DuckDB SQL for the classification metrics of logged runs."""

from classmill.queries.inputs_sql import (
    VALID_PREDICTIONS,
    VALID_SCORES,
    with_calendar_columns,
)

DECODE_PREDICTED_LABELS = """
SELECT accident_id, run_id, split_name,
    if(label_index >= 0, class_labels[label_index::BIGINT + 1], NULL) AS true_label,
    if(predicted_index >= 0, class_labels[predicted_index::BIGINT + 1], NULL) AS predicted_label
FROM severity_predictions LEFT JOIN model_runs USING (run_id)"""

CONFUSION_MATRIX = f"""
SELECT run_id, split_name, label_index, predicted_index, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, split_name, label_index) AS label_share
FROM {VALID_PREDICTIONS} GROUP BY run_id, split_name, label_index, predicted_index"""

PER_CLASS_METRICS = f"""
SELECT run_id, split_name, class_index, count(*) FILTER (label_index = class_index) AS n_true,
    count(*) FILTER (predicted_index = class_index) AS n_predicted,
    count(*) FILTER (label_index = predicted_index) AS n_correct,
    if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
    if(n_true = 0, 0, n_correct / n_true) AS class_recall, 2 * n_correct / (n_true + n_predicted) AS class_f1
FROM (SELECT *, unnest(list_distinct([label_index, predicted_index])) AS class_index FROM {VALID_PREDICTIONS})
GROUP BY run_id, split_name, class_index"""

WEIGHTED_METRICS = f"""
SELECT run_id, split_name, sum(n_true)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
    1 - accuracy AS error_rate, sum(n_true * class_precision) / n_rows AS weighted_precision,
    sum(n_true * class_recall) / n_rows AS weighted_recall
FROM ({PER_CLASS_METRICS}) GROUP BY run_id, split_name"""

HOLDOUT_ACCURACY_SPREAD = f"""
SELECT model_kind, split_name, count(*) AS n_runs, avg(accuracy) AS mean_accuracy,
    median(accuracy) AS median_accuracy, stddev_samp(accuracy) AS std_accuracy, min(accuracy) AS min_accuracy,
    max(accuracy) AS max_accuracy
FROM (
    SELECT run_id, split_name, avg(is_right::INT) AS accuracy
    FROM (
        SELECT run_id, split_name, predicted = true_label AS is_right FROM {VALID_SCORES}
        UNION ALL SELECT run_id, split_name, predicted_index = label_index FROM {VALID_PREDICTIONS})
    GROUP BY run_id, split_name)
JOIN model_runs USING (run_id) GROUP BY model_kind, split_name"""

ACCURACY_BY_STATE_AND_YEAR = f"""
SELECT state_code, start_year, count(*) AS n_rows, count(DISTINCT accident_id) AS n_accidents,
    count(*) FILTER (label_index = predicted_index) AS n_correct, n_correct / n_rows AS accuracy
FROM {VALID_PREDICTIONS} LEFT JOIN {with_calendar_columns("accidents")} USING (accident_id)
WHERE split_name = 'test' GROUP BY state_code, start_year"""

OFTEN_MISCLASSIFIED_CONNECTIONS = f"""
SELECT connection_id, label_text, count(DISTINCT run_id) AS n_runs,
    count(DISTINCT run_id) FILTER (predicted != true_label) AS n_wrong_runs
FROM {VALID_SCORES} LEFT JOIN connections USING (connection_id)
GROUP BY connection_id, label_text HAVING n_wrong_runs >= 2 AND n_wrong_runs > n_runs / 2"""

DETECTION_BY_ATTACK_TYPE = f"""
SELECT model_kind, label_text, count(*) AS n_rows, sum(predicted)::BIGINT AS n_flagged, avg(predicted) AS flagged_share
FROM {VALID_SCORES} LEFT JOIN model_runs USING (run_id) LEFT JOIN connections USING (connection_id)
WHERE split_name = 'test' GROUP BY model_kind, label_text"""
