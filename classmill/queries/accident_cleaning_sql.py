"""DuckDB SQL reference implementations of the accident cleaning queries."""

from classmill.queries.accident_loading_sql import (
    INGEST_ACCIDENT_CSV,
    MERGE_ACCIDENT_UPDATES,
)
from classmill.queries.inputs_sql import (
    CALENDAR_COLUMNS,
    DAYLIGHT_COLUMNS,
    WEATHER_MEASURES,
    SEVERITY_BAND,
    NORMALIZED_WIND,
    WEATHER_PATTERNS,
    WIND_PATTERNS,
    with_calendar_columns,
    expand_template,
    flag_columns,
    mentions,
)

_ROAD_COLUMNS = (
    """amenity bump crossing give_way junction no_exit railway roundabout station stop
    traffic_calming traffic_signal""".split()
)
_ZIP_NUMBER = r"try_cast(regexp_extract(zipcode, '^\d\d\d\d\d') AS INT) AS zip_number"
_NIGHT_FLAGS = expand_template(mentions("@", "night") + "::INT AS @", DAYLIGHT_COLUMNS)
_IMPUTED_MEASURES = expand_template(
    "coalesce(if(isnan(@), NULL, @), if(isnan(mean_@), NULL, mean_@)) AS @",
    WEATHER_MEASURES,
)


def _join_weather_means(table: str, history_table: str) -> str:
    return f"""{with_calendar_columns(table)} AS records LEFT JOIN (
        SELECT airport_code, start_month, {expand_template("avg(if(isnan(@), NULL, @)) AS mean_@", WEATHER_MEASURES)}
        FROM {with_calendar_columns(history_table)} GROUP BY airport_code, start_month) USING (airport_code, start_month)"""


def _frequency_ranks(table: str, column: str) -> str:
    return f"""(
    SELECT {column}, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS {column}_rank
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""


def prepared(table: str, history_table: str, passthrough_columns: str) -> str:
    """Build SQL that encodes ``table`` as features and a severity band, dropping incomplete rows.

    Imputation means and side frequency ranks are computed from ``history_table``.
    """
    return f"""
    SELECT * FROM (
        SELECT {passthrough_columns}, if(isnan(distance_mi), NULL, distance_mi) AS distance_mi, side_rank::INT AS side_code,
            {_ZIP_NUMBER}, {_IMPUTED_MEASURES},
            {expand_template("@::DOUBLE AS @", ["crossing", "junction", "station", "stop", "traffic_signal"])},
            {_NIGHT_FLAGS}, {CALENDAR_COLUMNS}, {flag_columns(NORMALIZED_WIND, WIND_PATTERNS)},
            {flag_columns("weather_condition", WEATHER_PATTERNS)}, {SEVERITY_BAND} AS severity_band
        FROM {_join_weather_means(table, history_table)} LEFT JOIN {_frequency_ranks(history_table, "side")} USING (side))
    WHERE COLUMNS(* EXCLUDE accident_id) IS NOT NULL"""


CALENDAR_FEATURES = f"SELECT accident_id, started_at, {CALENDAR_COLUMNS} FROM {with_calendar_columns('accidents')}"

IMPUTE_WEATHER_MEANS = f"""
SELECT accident_id, {_IMPUTED_MEASURES},
    {expand_template("(isnan(records.@) IS NOT false AND isnan(mean_@) IS false)::INT", WEATHER_MEASURES, " + ")} AS n_filled
FROM {_join_weather_means("accidents", "accidents")}"""

WIND_DIRECTION_FLAGS = f"""
SELECT accident_id, {NORMALIZED_WIND} AS wind_simple, {flag_columns("wind_simple", WIND_PATTERNS)} FROM accidents"""

WEATHER_CONDITION_FLAGS = f"SELECT accident_id, {flag_columns('weather_condition', WEATHER_PATTERNS)} FROM accidents"

ENCODE_ACCIDENT_FIELDS = f"""
SELECT accident_id, {expand_template("@::DOUBLE AS @", _ROAD_COLUMNS)}, {_NIGHT_FLAGS}, {_ZIP_NUMBER},
    {SEVERITY_BAND} AS severity_band
FROM accidents"""

FREQUENCY_ENCODE_PLACES = f"""
SELECT accident_id, side_rank::INT AS side_code, airport_code_rank AS airport_rank, street_rank
FROM accidents
LEFT JOIN {_frequency_ranks("accidents", "side")} USING (side)
LEFT JOIN {_frequency_ranks("accidents", "airport_code")} USING (airport_code)
LEFT JOIN {_frequency_ranks("accidents", "street")} USING (street)"""

PREPARE_ACCIDENTS = prepared("accidents", "accidents", "accident_id")

PREPARE_ACCIDENT_FILES = f"""
WITH accepted AS MATERIALIZED ({INGEST_ACCIDENT_CSV}) {prepared("accepted", "accepted", "accident_id")}"""

REFRESH_TRAINING_FILE = f"""
WITH merged AS MATERIALIZED ({MERGE_ACCIDENT_UPDATES})
SELECT *, accident_id NOT IN (SELECT accident_id FROM ({PREPARE_ACCIDENTS})) AS is_new
FROM ({prepared("merged", "merged", "accident_id")})"""
