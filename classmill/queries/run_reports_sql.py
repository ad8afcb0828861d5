"""DuckDB SQL for the run report queries."""

from classmill.queries.inputs_sql import (
    FINITE_CONNECTIONS,
    VALID_SCORES,
    expand_template,
    finite_decimal,
)
from classmill.queries.run_metrics_sql import WEIGHTED_METRICS

_METRIC_PREFIXES = {
    "test_accuracy": "Test Accuracy = ",
    "test_error": "Test Error = ",
    "test_recall": "Test Recall = ",
    "test_precision": "Test Precision = ",
    "train_accuracy": "Train Accuracy = ",
    "train_error": "Train Error = ",
    "train_recall": "Recall = ",
    "train_precision": "Train Precision = ",
    "train_auc": "Area Under ROC: ",
    "intercept": "Intercept: ",
}


def _value(prefix: str) -> str:
    return f"list_filter(lines, lambda line: starts_with(line, '{prefix}'))[1][{len(prefix) + 1}:]"


def _integer_value(prefix: str) -> str:
    return rf"try_cast(regexp_extract({_value(prefix)}, '^[+-]?\d+$') AS BIGINT)"


_METRICS = ", ".join(
    f"{finite_decimal(_value(prefix))} AS {name}"
    for name, prefix in _METRIC_PREFIXES.items()
)

_COMPLETE_REPORTS = rf"""(
    SELECT report_id, CASE WHEN {_value("Coefficients: ")} IS NOT NULL THEN 'logistic'
            WHEN {_value("Test Recall = ")} IS NOT NULL THEN 'forest' ELSE 'tree' END AS layout,
        {_integer_value("Seed used: ")} AS seed, {_integer_value("Time taken(ms): ")} AS elapsed_ms, {_METRICS},
        {_value("Coefficients: ")} AS coefficients, report_text
    FROM (SELECT *, string_split_regex(report_text, '\r?\n') AS lines FROM run_reports)
    WHERE seed IS NOT NULL AND elapsed_ms IS NOT NULL)"""

_REPORTS_WITH_WEIGHTS = rf"""(
    WITH texts AS (
        SELECT *, regexp_extract(coefficients, '\[([^\[\]]*)\]\)?$', 1) AS weight_text,
            if(coefficients LIKE '(%', regexp_extract(coefficients, '\[([^\]]*)\]', 1),
                array_to_string(range(41), ',')) AS slot_text
        FROM {_COMPLETE_REPORTS}
        WHERE regexp_full_match(coefficients, '\[[^\[\]]*\]|\(41,\[(\d+(,\d+)*)?\],\[[^\[\]]*\]\)')
    ), lists AS (
        SELECT *, if(slot_text = '', [], try_cast(string_split(slot_text, ',') AS BIGINT[])) AS slots,
            if(weight_text = '', [], list_transform(string_split(weight_text, ','), lambda x: {finite_decimal("x")}))
                AS listed
        FROM texts
    )
    SELECT *, list_transform(range(41), lambda slot: coalesce(listed[list_position(slots, slot)], 0)) AS weights
    FROM lists
    WHERE len(listed) = len(slots) AND list_count(listed) = len(slots)
        AND slots = list_sort(list_distinct(slots)) AND coalesce(list_max(slots), 0) <= 40)"""


def score_with_best_report(examples: str) -> str:
    """Build a subquery that scores ``examples`` with the best archived model.

    Adds the ``report_id``, ``probability`` and ``predicted_label`` columns.
    """
    return f"""(
    SELECT *, model.report_id,
        model.intercept + list_sum(list_transform(features, lambda x, at_slot: x * model.weights[at_slot])) AS margin,
        1 / (1 + exp(-margin)) AS probability, (margin >= 0)::INT AS predicted_label
    FROM (
        SELECT *, (
            SELECT struct_pack(report_id, weights, intercept) FROM {_REPORTS_WITH_WEIGHTS}
            WHERE train_auc IS NOT NULL AND intercept IS NOT NULL ORDER BY train_auc DESC, report_id LIMIT 1
        ) AS model FROM {examples})
    WHERE model IS NOT NULL)"""


WRITE_RUN_REPORTS = f"""
WITH metrics AS (
    SELECT run_id, 'tree' AS model_kind, split_name, avg((predicted = true_label)::INT) AS accuracy,
        NULL AS weighted_recall, NULL AS weighted_precision
    FROM {VALID_SCORES} GROUP BY run_id, split_name
    UNION ALL
    SELECT run_id, 'forest', split_name, accuracy, weighted_recall, weighted_precision FROM ({WEIGHTED_METRICS})
), report_lines AS (
    SELECT run_id, random_state, elapsed_ms, unnest(range(10)) AS place,
        unnest(['Seed used: ', 'Test Accuracy = ', 'Test Error = ', 'Test Recall = ', 'Test Precision = ',
            'Train Accuracy = ', 'Train Error = ', 'Recall = ', 'Train Precision = ', 'Time taken(ms): ']) AS prefix,
        unnest([NULL,
            {expand_template("@.accuracy, 1 - @.accuracy, @.weighted_recall, @.weighted_precision", ["test", "train"])},
            NULL]) AS metric_value
    FROM model_runs
    JOIN (SELECT * FROM metrics WHERE split_name = 'train') AS train USING (run_id, model_kind)
    JOIN (SELECT * FROM metrics WHERE split_name = 'test') AS test USING (run_id, model_kind)
    WHERE elapsed_ms IS NOT NULL
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place)::INT AS line_no, prefix,
    CASE place WHEN 0 THEN random_state WHEN 9 THEN elapsed_ms END AS whole_value, metric_value
FROM report_lines WHERE place IN (0, 9) OR metric_value IS NOT NULL"""

PARSE_RUN_REPORTS = (
    f"SELECT * EXCLUDE (coefficients, report_text) FROM {_COMPLETE_REPORTS}"
)

RUN_REPORT_SUMMARY = f"""
SELECT layout, metric_name, count(*) AS n_runs, avg(x) AS mean_value, median(x) AS median_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT layout, unnest(['test_accuracy', 'train_accuracy', 'train_auc', 'elapsed_ms']) AS metric_name,
        unnest([test_accuracy, train_accuracy, train_auc, elapsed_ms::DOUBLE]) AS x
    FROM (SELECT DISTINCT * EXCLUDE report_id FROM {_COMPLETE_REPORTS}))
WHERE x IS NOT NULL GROUP BY layout, metric_name"""

COEFFICIENT_STABILITY = f"""
SELECT slot::INT AS slot, count(*) AS n_reports, count(*) FILTER (weight > 0) AS n_positive,
    count(*) FILTER (weight < 0) AS n_negative, count(*) FILTER (weight = 0) AS n_zero,
    avg(abs(weight)) AS mean_abs_weight
FROM (
    SELECT unnest(range(41)) AS slot, unnest(weights) AS weight
    FROM (SELECT DISTINCT report_text, weights FROM {_REPORTS_WITH_WEIGHTS}))
GROUP BY slot"""

RESCORE_FROM_REPORT = f"""
SELECT connection_id, report_id, probability, predicted_label FROM {score_with_best_report(FINITE_CONNECTIONS)}"""
