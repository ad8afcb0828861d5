"""DuckDB SQL for the exact curves and decision thresholds of logged runs."""

from classmill.queries.inputs_sql import VALID_SCORES

_TRAIN_POINTS = f"""(
    SELECT run_id, row_number() OVER descending AS point_no, score AS threshold,
        sum(sum(true_label)) OVER descending::BIGINT AS n_true_positive,
        sum(sum(1 - true_label)) OVER descending::BIGINT AS n_false_positive,
        sum(sum(true_label)) OVER run AS n_positive, sum(sum(1 - true_label)) OVER run AS n_negative
    FROM {VALID_SCORES} WHERE split_name = 'train' GROUP BY run_id, score
    WINDOW run AS (PARTITION BY run_id), descending AS (PARTITION BY run_id ORDER BY score DESC))"""

ROC_CURVE = f"""
WITH points AS (SELECT * FROM {_TRAIN_POINTS} WHERE n_positive > 0 AND n_negative > 0)
SELECT run_id, point_no, threshold, n_false_positive / n_negative AS fpr, n_true_positive / n_positive AS tpr
FROM points
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM points
UNION ALL SELECT run_id, count(*) + 1, NULL, 1, 1 FROM points GROUP BY run_id"""

AREA_UNDER_ROC = f"""
SELECT run_id, split_name, sum(true_label)::BIGINT AS n_positive, count(*) - n_positive AS n_negative,
    (sum(mid_rank * true_label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY run_id, split_name ORDER BY score)
        + (count(*) OVER (PARTITION BY run_id, split_name, score) - 1) / 2 AS mid_rank
    FROM {VALID_SCORES})
GROUP BY run_id, split_name"""

AVERAGE_PRECISION = f"""
SELECT run_id, split_name, avg(true_label) AS positive_share,
    avg(precision_here) FILTER (true_label = 1) AS average_precision
FROM (
    SELECT *, avg(true_label) OVER (PARTITION BY run_id, split_name ORDER BY score DESC) AS precision_here
    FROM {VALID_SCORES})
GROUP BY run_id, split_name"""

SCORE_CALIBRATION = f"""
SELECT run_id, CASE WHEN score < 0 THEN 0 WHEN score >= 1 THEN 9 ELSE floor(score * 10) END::INT AS bin_no,
    count(*) AS n_rows, avg(score) AS mean_score, avg(true_label) AS positive_share
FROM {VALID_SCORES} WHERE split_name = 'test' GROUP BY run_id, bin_no"""

F1_BY_THRESHOLD = f"""
SELECT run_id, point_no, threshold, n_true_positive, n_false_positive,
    2 * n_true_positive / (n_true_positive + n_false_positive + n_positive) AS f1
FROM {_TRAIN_POINTS}"""

_TUNED_THRESHOLDS = f"""(
    SELECT run_id, threshold, f1 AS train_f1 FROM ({F1_BY_THRESHOLD})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1)"""

BEST_THRESHOLD = f"""
SELECT run_id, threshold, train_f1, count(score) AS n_test,
    avg(((score >= threshold)::INT = true_label)::INT) AS tuned_accuracy,
    avg((predicted = true_label)::INT) AS default_accuracy
FROM {_TUNED_THRESHOLDS} LEFT JOIN (SELECT * FROM {VALID_SCORES} WHERE split_name = 'test') USING (run_id)
GROUP BY run_id, threshold, train_f1"""

PREDICT_AT_TUNED_THRESHOLD = f"""
SELECT run_id, connection_id, true_label, coalesce(tuned.threshold, 0.5) AS threshold,
    if(isfinite(score), (score >= coalesce(tuned.threshold, 0.5))::INT, NULL) AS predicted_label
FROM binary_scores LEFT JOIN {_TUNED_THRESHOLDS} AS tuned USING (run_id) WHERE split_name = 'test'"""
