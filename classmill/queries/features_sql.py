"""DuckDB SQL equivalents of the feature queries that have exact, deterministic results."""

from classmill.queries.inputs_sql import (
    ALL_CONNECTIONS,
    CONNECTION_LINE_EXAMPLES,
    FINITE_CONNECTIONS,
    SEVERITY_EXAMPLES,
)


def _explode_features(examples_sql: str) -> str:
    return f"""(
    SELECT * EXCLUDE features, unnest(range(41))::INT AS slot, unnest(features) + 0.0 AS feature_value
    FROM {examples_sql})"""


_FEATURE_VALUES = _explode_features(FINITE_CONNECTIONS)

_CATEGORIES = f"""(
    SELECT slot, feature_value, count(*) AS n_rows, count(*) OVER (PARTITION BY slot) AS n_categories,
        (row_number() OVER (PARTITION BY slot ORDER BY feature_value != 0, feature_value) - 1)::INT AS category_index
    FROM {_FEATURE_VALUES} GROUP BY slot, feature_value)"""

_SLOT_STATS = f"""(
    SELECT slot, count(DISTINCT feature_value) AS n_values, stddev_samp(feature_value) AS deviation
    FROM {_FEATURE_VALUES} GROUP BY slot)"""

_INDEXED = "list(if(n_values <= 15, coalesce(category_index, n_values), feature_value) ORDER BY slot)"
_SCALED = "list(if(n_values > 1, feature_value / deviation, 0) ORDER BY slot)"

FEATURE_SUMMARY_BY_LABEL = f"""
SELECT slot, label, count(x) AS n_finite, count(*) - count(x) AS n_bad, count(*) FILTER (x != 0) AS n_nonzero,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, if(isfinite(feature_value), feature_value, NULL) AS x FROM {_explode_features(ALL_CONNECTIONS)})
GROUP BY slot, label"""

FEATURE_AUC_RANKING = f"""
WITH ranked AS (
    SELECT slot, label, rank() OVER (PARTITION BY slot ORDER BY feature_value)
        + (count(*) OVER (PARTITION BY slot, feature_value) - 1) / 2 AS mid_rank
    FROM {_FEATURE_VALUES}
), pairs AS (
    SELECT slot, sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2 AS n_won,
        sum(label) * sum(1 - label) AS n_pairs
    FROM ranked GROUP BY slot
)
SELECT slot, n_won / n_pairs AS auc,
    row_number() OVER (ORDER BY abs(2 * n_won - n_pairs) DESC, slot)::INT AS strength_rank
FROM pairs WHERE n_pairs > 0"""

INDEX_LABELS = f"""
SELECT line_id, label || '.0' AS label_name, (dense_rank() OVER (ORDER BY n_rows DESC, label) - 1)::INT AS label_index
FROM (SELECT line_id, label, count(*) OVER (PARTITION BY label) AS n_rows FROM {SEVERITY_EXAMPLES})"""

CATEGORICAL_SLOT_MAPS = f"""
SELECT max_categories, slot, category_index, feature_value, n_rows
FROM (SELECT *, unnest([15, 20]) AS max_categories FROM {_CATEGORIES}) WHERE n_categories <= max_categories"""

INDEX_CATEGORICAL_FEATURES = f"""
SELECT connection_id, {_INDEXED} AS features
FROM {_FEATURE_VALUES} JOIN {_SLOT_STATS} USING (slot) JOIN {_CATEGORIES} USING (slot, feature_value) GROUP BY connection_id"""

SCALE_FEATURES = f"""
SELECT connection_id, {_SCALED} AS scaled FROM {_FEATURE_VALUES} JOIN {_SLOT_STATS} USING (slot) GROUP BY connection_id"""

APPLY_FITTED_TRANSFORMS = f"""
SELECT line_id, {_INDEXED} AS indexed, {_SCALED} AS scaled,
    count(*) FILTER (n_values <= 15 AND category_index IS NULL)::INT AS n_unseen
FROM {_explode_features(CONNECTION_LINE_EXAMPLES)} JOIN {_SLOT_STATS} USING (slot)
LEFT JOIN {_CATEGORIES} USING (slot, feature_value) GROUP BY line_id"""

CONNECTION_FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT slot, feature_value, 1 AS is_train, 0 AS is_new FROM {_FEATURE_VALUES}
    UNION ALL SELECT slot, feature_value, 0, 1 FROM {_explode_features(CONNECTION_LINE_EXAMPLES)}
), placed AS (
    SELECT *,
        sum(is_train) OVER up_to / sum(is_train) OVER whole - sum(is_new) OVER up_to / sum(is_new) OVER whole AS gap,
        min(if(is_train = 1, feature_value, NULL)) OVER whole AS lowest,
        max(if(is_train = 1, feature_value, NULL)) OVER whole AS highest
    FROM sides WINDOW whole AS (PARTITION BY slot), up_to AS (PARTITION BY slot ORDER BY feature_value)
)
SELECT slot, sum(is_train)::BIGINT AS n_train, sum(is_new)::BIGINT AS n_new, max(abs(gap)) AS max_gap,
    count(*) FILTER (feature_value < lowest) AS n_below, count(*) FILTER (feature_value > highest) AS n_above
FROM placed GROUP BY slot HAVING n_train > 0 AND n_new > 0"""
