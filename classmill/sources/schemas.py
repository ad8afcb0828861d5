"""Schemas for file and streaming inputs."""

# Fields of an accident export, in file order: (header name, column name, data type).
ACCIDENT_FIELDS = (
    ("ID", "accident_id", "string"),
    ("Severity", "severity", "int"),
    ("Start_Time", "start_time", "string"),
    ("End_Time", "end_time", "string"),
    ("Start_Lat", "start_lat", "double"),
    ("Start_Lng", "start_lng", "double"),
    ("End_Lat", "end_lat", "double"),
    ("End_Lng", "end_lng", "double"),
    ("Distance(mi)", "distance_mi", "double"),
    ("Description", "description", "string"),
    ("Number", "house_number", "double"),
    ("Street", "street", "string"),
    ("Side", "side", "string"),
    ("City", "city", "string"),
    ("County", "county", "string"),
    ("State", "state_code", "string"),
    ("Zipcode", "zipcode", "string"),
    ("Country", "country", "string"),
    ("Timezone", "time_zone", "string"),
    ("Airport_Code", "airport_code", "string"),
    ("Weather_Timestamp", "weather_timestamp", "string"),
    ("Temperature(F)", "temperature_f", "double"),
    ("Wind_Chill(F)", "wind_chill_f", "double"),
    ("Humidity(%)", "humidity_pct", "double"),
    ("Pressure(in)", "pressure_in", "double"),
    ("Visibility(mi)", "visibility_mi", "double"),
    ("Wind_Direction", "wind_direction", "string"),
    ("Wind_Speed(mph)", "wind_speed_mph", "double"),
    ("Precipitation(in)", "precipitation_in", "double"),
    ("Weather_Condition", "weather_condition", "string"),
    ("Amenity", "amenity", "boolean"),
    ("Bump", "bump", "boolean"),
    ("Crossing", "crossing", "boolean"),
    ("Give_Way", "give_way", "boolean"),
    ("Junction", "junction", "boolean"),
    ("No_Exit", "no_exit", "boolean"),
    ("Railway", "railway", "boolean"),
    ("Roundabout", "roundabout", "boolean"),
    ("Station", "station", "boolean"),
    ("Stop", "stop", "boolean"),
    ("Traffic_Calming", "traffic_calming", "boolean"),
    ("Traffic_Signal", "traffic_signal", "boolean"),
    ("Turning_Loop", "turning_loop", "boolean"),
    ("Sunrise_Sunset", "sunrise_sunset", "string"),
    ("Civil_Twilight", "civil_twilight", "string"),
    ("Nautical_Twilight", "nautical_twilight", "string"),
    ("Astronomical_Twilight", "astronomical_twilight", "string"),
)
ACCIDENT_HEADER = tuple(header_name for header_name, _, _ in ACCIDENT_FIELDS)
ACCIDENT_TYPES = {name: data_type for _, name, data_type in ACCIDENT_FIELDS}
ACCIDENT_COLUMNS = tuple(ACCIDENT_TYPES)
ACCIDENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ACCIDENT_TYPES.items()
)

# Versions of an accident are ordered by ``updated_at``, with ties broken by the higher ``update_id``.
UPDATE_ORDER = ("updated_at", "update_id")
UPDATE_SCHEMA = f"update_id bigint, updated_at timestamp_ntz, {ACCIDENT_SCHEMA}"

CONNECTION_FEATURES = tuple(f"f{i}" for i in range(41))

LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCORE_LOG_SCHEMA = (
    "connection_id bigint, run_id bigint, split_name string, true_label int, score double, "
    "scored_at timestamp_ntz"
)
