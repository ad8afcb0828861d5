"""DuckDB SQL equivalents of the accident profiling queries."""

from classmill.queries.accident_cleaning_sql import (
    ENCODE_ACCIDENT_FIELDS,
    IMPUTE_WEATHER_MEANS,
    PREPARE_ACCIDENTS,
)
from classmill.queries.inputs_sql import (
    CALENDAR_COLUMNS,
    DAYLIGHT_COLUMNS,
    WEATHER_MEASURES,
    NORMALIZED_WIND,
    WEATHER_PATTERNS,
    WIND_PATTERNS,
    with_calendar_columns,
    expand_template,
    mentions,
)
from classmill.sources.schemas import ACCIDENT_TYPES

_ACCIDENTS_WITH_CALENDAR = with_calendar_columns("accidents")
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_SEPARATORS = f"!|{_WHITESPACE_PATTERN}(/|and|with){_WHITESPACE_PATTERN}|(Partly|Mostly|Blowing|Freezing){_WHITESPACE_PATTERN}"
_CATEGORICAL_COLUMNS = (
    "severity",
    "side",
    "wind_direction",
    "weather_condition",
    *DAYLIGHT_COLUMNS,
)


def _matched_flags(text_expr: str, patterns_by_flag: dict[str, str]) -> str:
    flag_exprs = ", ".join(
        f"if({mentions(text_expr, pattern)}, '{name}', NULL)"
        for name, pattern in patterns_by_flag.items()
    )
    return f"list_filter([{flag_exprs}], lambda name: name IS NOT NULL)"


def _column_profile(position: int, name: str, data_type: str) -> str:
    value_expr = f"if(isnan({name}), NULL, {name})" if data_type == "double" else name
    return f"""SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) - count({value_expr}) AS n_missing, count({value_expr}) AS n_present,
        count(DISTINCT {value_expr}) AS n_distinct FROM accidents"""


ACCIDENT_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile(position, *column)
    for position, column in enumerate(ACCIDENT_TYPES.items(), start=1)
)

PREVIEW_ACCIDENTS = f"""
SELECT row_number() OVER (ORDER BY started_at, accident_id)::INT AS row_no, accident_id, start_time, {CALENDAR_COLUMNS}
FROM {_ACCIDENTS_WITH_CALENDAR} WHERE started_at IS NOT NULL QUALIFY row_no <= 5"""

CATEGORY_VALUE_COUNTS = expand_template(
    """SELECT '@' AS column_name, @::VARCHAR AS value_text, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, @::VARCHAR) - 1)::INT AS frequency_rank
    FROM accidents WHERE @ IS NOT NULL GROUP BY @""",
    _CATEGORICAL_COLUMNS,
    " UNION ALL ",
)

SEVERITY_BY_YEAR_PIVOT = f"""
SELECT start_year, {expand_template("nullif(count(*) FILTER (severity = @), 0) AS severity_@", [1, 2, 3, 4])}
FROM {_ACCIDENTS_WITH_CALENDAR} WHERE start_year IS NOT NULL AND severity BETWEEN 1 AND 4 GROUP BY start_year"""

SEVERITY_MIX_BY_YEAR = f"""
SELECT start_year, severity, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY start_year) AS year_share,
    sum(count(*)) OVER (PARTITION BY severity) / sum(count(*)) OVER () AS overall_share,
    (row_number() OVER (PARTITION BY start_year ORDER BY count(*) DESC, severity) - 1)::INT AS frequency_rank
FROM {_ACCIDENTS_WITH_CALENDAR} WHERE severity IS NOT NULL GROUP BY start_year, severity QUALIFY start_year BETWEEN 2016 AND 2021"""

WEATHER_VOCABULARY = f"""
SELECT term, count(DISTINCT weather_condition) AS n_conditions
FROM (SELECT weather_condition, unnest(string_split_regex(weather_condition, '{_SEPARATORS}')) AS term FROM accidents)
GROUP BY term"""

FLAG_COVERAGE = f"""
SELECT column_name, value_text, count(*) AS n_rows, coalesce(array_to_string(flag_names, ','), '') AS flags,
    len(flag_names)::INT AS n_flags
FROM (
    SELECT 'wind_direction' AS column_name, wind_direction AS value_text,
        {_matched_flags(NORMALIZED_WIND, WIND_PATTERNS)} AS flag_names FROM accidents
    UNION ALL
    SELECT 'weather_condition', weather_condition, {_matched_flags("weather_condition", WEATHER_PATTERNS)} FROM accidents)
WHERE value_text IS NOT NULL GROUP BY column_name, value_text, flag_names"""

MISSING_AFTER_IMPUTATION = expand_template(
    f"""SELECT '@' AS measure_name, count(*) AS n_missing_before,
        count(*) FILTER (has_key AND n_observed > 0) AS n_filled, count(*) FILTER (NOT has_key) AS n_no_key,
        count(*) FILTER (has_key AND n_observed = 0) AS n_empty_group, n_no_key + n_empty_group AS n_missing_after
    FROM (
        SELECT if(isnan(@), NULL, @) AS reading, airport_code IS NOT NULL AND start_month IS NOT NULL AS has_key,
            count(reading) OVER (PARTITION BY airport_code, start_month) AS n_observed
        FROM {_ACCIDENTS_WITH_CALENDAR})
    WHERE reading IS NULL""",
    WEATHER_MEASURES,
    " UNION ALL ",
)

ROW_LOSS_BY_YEAR_AND_BAND = f"""
SELECT raw.start_year, encoded.severity_band, count(*) AS n_rows, count(kept.accident_id) AS n_kept,
    n_rows - n_kept AS n_dropped, count(*) FILTER ({expand_template("filled.@ IS NULL", WEATHER_MEASURES, " OR ")}) AS n_no_weather,
    count(*) FILTER (encoded.zip_number IS NULL) AS n_no_zip
FROM {_ACCIDENTS_WITH_CALENDAR} AS raw
JOIN ({ENCODE_ACCIDENT_FIELDS}) AS encoded USING (accident_id)
JOIN ({IMPUTE_WEATHER_MEANS}) AS filled USING (accident_id)
LEFT JOIN ({PREPARE_ACCIDENTS}) AS kept USING (accident_id)
GROUP BY raw.start_year, encoded.severity_band"""

SEVERITY_BY_WEATHER_FLAG = f"""
SELECT flag_name, is_night, count(*) AS n_rows, count(*) FILTER (severity <= 2) AS n_moderate,
    count(*) FILTER (severity = 3) AS n_major, count(*) FILTER (severity = 4) AS n_severe,
    n_severe / n_rows AS severe_share
FROM (
    SELECT severity, {mentions("sunrise_sunset", "night")}::INT AS is_night,
        unnest(if(flag_names = [], ['none'], flag_names)) AS flag_name
    FROM (SELECT *, {_matched_flags("weather_condition", WEATHER_PATTERNS)} AS flag_names FROM accidents)
    WHERE severity BETWEEN 1 AND 4)
GROUP BY flag_name, is_night"""

_READINGS = expand_template(
    "SELECT '@' AS measure_name, airport_code, start_month, if(isfinite(@), @, NULL) AS reading FROM records",
    WEATHER_MEASURES,
    " UNION ALL ",
)

IMPUTATION_ERROR = f"""
WITH records AS {with_calendar_columns("accidents")}, guesses AS (
    SELECT *, avg(reading) OVER others AS overall_guess,
        if(airport_code IS NULL OR start_month IS NULL, NULL, avg(reading) OVER others_of_group) AS group_guess
    FROM ({_READINGS})
    WINDOW others AS (PARTITION BY measure_name
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
        others_of_group AS (PARTITION BY measure_name, airport_code, start_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT measure_name, count(reading - group_guess) AS n_tested, avg(abs(reading - group_guess)) AS group_error,
    avg(abs(reading - overall_guess)) FILTER (group_guess IS NOT NULL) AS overall_error
FROM (VALUES {expand_template("('@')", WEATHER_MEASURES)}) AS measures(measure_name) LEFT JOIN guesses USING (measure_name)
GROUP BY measure_name"""
