"""Shared DuckDB subqueries. Every rule is implemented independently of the Spark code."""

from collections.abc import Iterable

WEATHER_MEASURES = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)
DAYLIGHT_COLUMNS = (
    "sunrise_sunset",
    "civil_twilight",
    "nautical_twilight",
    "astronomical_twilight",
)
CALENDAR_COLUMNS = "start_year, start_month, start_weekday, start_day, start_hour"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

WIND_PATTERNS = {
    f"wind_{word}": word
    for word in ("north", "east", "south", "west", "variable", "calm")
}
WEATHER_PATTERNS = {
    "is_clear": "clear|fair",
    "is_cloudy": "cloud|overcast",
    "is_raining": "rain",
    "is_heavy_rain": "heavy rain|storm",
    "is_snowing": "snow|sleet|ice",
    "is_heavy_snow": "heavy snow|heavy sleet|heavy ice pellets|snow showers|squalls",
    "is_fog": "fog",
}

NORMALIZED_WIND = """CASE WHEN wind_direction IN ('NNE', 'NNW') THEN 'North'
    WHEN wind_direction IN ('ENE', 'ESE') THEN 'East' WHEN wind_direction IN ('SSE', 'SSW') THEN 'South'
    WHEN wind_direction IN ('WNW', 'WSW') THEN 'West' WHEN wind_direction = 'VAR' THEN 'Variable'
    ELSE wind_direction END"""

SEVERITY_BAND = """CASE WHEN severity IN (1, 2) THEN 'Moderate' WHEN severity = 3 THEN 'Major'
    WHEN severity = 4 THEN 'Severe' ELSE severity::VARCHAR END"""


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def mentions(text_expr: str, pattern: str) -> str:
    """Build a predicate that searches ``text_expr`` for a lowercase regex pattern, ignoring ASCII case."""
    lowercase_expr = f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"coalesce(regexp_matches({lowercase_expr}, '{pattern}'), false)"


def flag_columns(text_expr: str, patterns_by_flag: dict[str, str]) -> str:
    """Build a select list with one 0/1 indicator column per flag."""
    return ", ".join(
        f"{mentions(text_expr, pattern)}::DOUBLE AS {name}"
        for name, pattern in patterns_by_flag.items()
    )


def finite_decimal(text_expr: str) -> str:
    """Build an expression that casts a finite decimal string to a double and returns null otherwise."""
    cast_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, '{DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def with_calendar_columns(table: str) -> str:
    """Build a subquery that adds ``started_at`` and the calendar features to ``table``."""
    return rf"""(
    SELECT *, year(started_at)::INT AS start_year, month(started_at)::INT AS start_month,
        (isodow(started_at) - 1)::INT AS start_weekday,
        ([0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][month(started_at)] + day(started_at))::INT
            AS start_day,
        hour(started_at)::INT AS start_hour
    FROM (
        SELECT *, CASE WHEN start_time NOT LIKE '0000%' AND regexp_full_match(
                start_time, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN try_cast(left(start_time, 26) AS TIMESTAMP) END AS started_at
        FROM {table}))"""


def validated_lines(table: str, width: int) -> str:
    """Build a subquery that parses and validates training lines, adding ``numbers``, ``label_text`` and ``fault``."""
    return f"""(
    SELECT *, CASE WHEN fields = [''] THEN 'blank' WHEN len(fields) != {width + 1} THEN 'wrong_width'
        WHEN list_count(numbers) != {width} THEN 'bad_number' WHEN label_text = '' THEN 'no_label' END AS fault
    FROM (
        SELECT *, fields[-1] AS label_text,
            list_transform(fields[:{width}], lambda field: {finite_decimal("trim(field, ' ')")}) AS numbers
        FROM (SELECT *, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS fields FROM {table})))"""


LATEST_UPDATES = """(
    SELECT * FROM accident_updates
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY updated_at DESC, update_id DESC) = 1)"""

CONNECTION_LINE_EXAMPLES = f"""(
    SELECT line_id, file_name, label_text, (label_text != 'normal')::INT AS label, numbers AS features
    FROM {validated_lines("connection_lines", 41)} WHERE fault IS NULL)"""

SEVERITY_EXAMPLES = f"""(
    SELECT line_id, label_text,
        CASE label_text WHEN 'Minor' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Major' THEN 2 ELSE 3 END AS label,
        numbers AS features
    FROM {validated_lines("severity_lines", 36)} WHERE fault IS NULL)"""

ALL_CONNECTIONS = f"""(
    SELECT connection_id, (label_text != 'normal')::INT AS label, [{expand_template("f@", range(41))}] AS features
    FROM connections)"""

FINITE_CONNECTIONS = f"""(
    SELECT * FROM {ALL_CONNECTIONS} WHERE list_bool_and(list_transform(features, lambda x: isfinite(x))))"""

VALID_SCORES = """(
    SELECT *, (score >= 0.5)::INT AS predicted FROM binary_scores WHERE true_label IN (0, 1) AND isfinite(score))"""

VALID_PREDICTIONS = """(
    SELECT * FROM severity_predictions WHERE label_index IS NOT NULL AND predicted_index IS NOT NULL)"""
