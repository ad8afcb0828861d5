"""Transform raw accident records into 36 numeric features and a severity band."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions import accidents as fields
from classmill.functions.arrays import assemble_features
from classmill.functions.labels import multiclass_label
from classmill.functions.numbers import booleans_to_double
from classmill.functions.times import calendar_parts, parse_timestamp
from classmill.operators.columns import first_missing_column, require_columns
from classmill.operators.frequency import fit_frequency_codes
from classmill.operators.impute import GroupMeans
from classmill.operators.lookup import Lookup
from classmill.runtime import files
from classmill.runtime.parallel import map_concurrently
from classmill.sources.schemas import ACCIDENT_COLUMNS, ACCIDENT_TYPES
from classmill.sources.training_files import SEVERITY_LAYOUT

WEATHER_MEASURES = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)
WEATHER_GROUP_KEYS = ("airport_code", "start_month")
ROAD_COLUMNS = tuple(
    name
    for name, dtype in ACCIDENT_TYPES.items()
    if dtype == "boolean" and name != "turning_loop"
)
ROAD_FEATURES = ("crossing", "junction", "station", "stop", "traffic_signal")
DAYLIGHT_COLUMNS = (
    "sunrise_sunset",
    "civil_twilight",
    "nautical_twilight",
    "astronomical_twilight",
)
CALENDAR_FEATURES = (
    "start_year",
    "start_month",
    "start_weekday",
    "start_day",
    "start_hour",
)

FEATURES = (
    "distance_mi",
    "side_code",
    "zip_number",
    *WEATHER_MEASURES,
    *ROAD_FEATURES,
    *DAYLIGHT_COLUMNS,
    *CALENDAR_FEATURES,
    *fields.WIND_FLAGS,
    *fields.WEATHER_FLAGS,
)
SEVERITY_BAND_COLUMN = "severity_band"

# Raw columns needed to derive the features and the severity band.
INPUT_COLUMNS = (
    "severity",
    "start_time",
    "distance_mi",
    "side",
    "zipcode",
    "airport_code",
    "wind_direction",
    "weather_condition",
    *WEATHER_MEASURES,
    *ROAD_FEATURES,
    *DAYLIGHT_COLUMNS,
)

# Years fully covered by the accident records.
COVERED_YEARS = tuple(range(2016, 2022))

# Flags are never null, and the calendar features are always null together, so checking one of them is enough.
_NULLABLE_COLUMNS = (
    "start_year",
    "distance_mi",
    "side_code",
    "zip_number",
    *WEATHER_MEASURES,
    *ROAD_FEATURES,
    SEVERITY_BAND_COLUMN,
)


def with_calendar_features(accidents: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``started_at`` and the calendar features. Malformed timestamps yield nulls, or fail if ``strict``."""
    parsed = accidents.withColumn(
        "started_at", parse_timestamp(F.col("start_time"), strict)
    )
    return parsed.withColumns(calendar_parts(F.col("started_at"), prefix="start_"))


def build_field_encodings(road_columns: Sequence[str]) -> dict[str, Column]:
    """Build expressions for the numeric road, daylight and ZIP code features, and for the severity band."""
    return {
        **booleans_to_double(road_columns),
        **fields.night_flags(DAYLIGHT_COLUMNS),
        "zip_number": fields.zipcode_to_int(F.col("zipcode")),
        SEVERITY_BAND_COLUMN: fields.severity_band(F.col("severity")),
    }


def fit_weather_means(accidents: DataFrame) -> GroupMeans:
    """Compute the mean of each weather measure per airport and calendar month, across all years."""
    return GroupMeans.fit(
        with_calendar_features(accidents), WEATHER_MEASURES, WEATHER_GROUP_KEYS
    )


def to_examples(prepared: DataFrame, *passthrough: str) -> DataFrame:
    """Convert prepared accidents to the same ``label`` and ``features`` that reading their training file would yield."""
    label = multiclass_label(F.col(SEVERITY_BAND_COLUMN), SEVERITY_LAYOUT.classes)
    return prepared.select(
        *passthrough,
        label.alias("label"),
        assemble_features(FEATURES).alias("features"),
    )


@dataclass(frozen=True)
class AccidentEncoder:
    """Feature encoder that is fitted on a set of accidents and can be applied to the same or new records."""

    weather_means: GroupMeans
    side_codes: Lookup

    @classmethod
    def fit(cls, accidents: DataFrame) -> "AccidentEncoder":
        """Fit the weather means and the frequency ranks of ``side``. Fails if any accident column is missing."""
        require_columns(accidents, ACCIDENT_COLUMNS)
        fit_fns = [
            fit_weather_means,
            lambda df: fit_frequency_codes(df, {"side": "side_code"})[0],
        ]
        return cls(
            *map_concurrently(
                accidents.sparkSession, lambda fit_fn: fit_fn(accidents), fit_fns
            )
        )

    def encode(self, accidents: DataFrame, *passthrough: str) -> DataFrame:
        """Return the ``passthrough`` columns, features and severity band of every accident. Values may be missing."""
        df = with_calendar_features(accidents.select(*passthrough, *INPUT_COLUMNS))
        df = self.side_codes.attach(self.weather_means.fill(df))
        df = df.withColumn(
            "wind_simple", fields.simplify_wind(F.col("wind_direction"))
        ).withColumns(
            {
                "side_code": F.col("side_code").cast("int"),
                **build_field_encodings(ROAD_FEATURES),
                **fields.wind_flags(F.col("wind_simple")),
                **fields.weather_flags(F.col("weather_condition")),
            }
        )
        return df.select(*passthrough, *FEATURES, SEVERITY_BAND_COLUMN)

    def prepare(self, accidents: DataFrame, *passthrough: str) -> DataFrame:
        """Encode accidents for training, dropping rows with a missing feature or severity band."""
        return filter_complete_rows(self.encode(accidents, *passthrough))

    def save(self, path: str) -> None:
        """Publish both lookup tables to ``path``, which must not already exist."""
        with files.publishing(self.side_codes.table.sparkSession, path) as staging_path:
            self.weather_means.groups.table.write.parquet(
                f"{staging_path}/weather_means"
            )
            self.side_codes.table.write.parquet(f"{staging_path}/side_codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AccidentEncoder":
        """Load an encoder written by ``save``."""
        means = Lookup.of(
            spark.read.parquet(f"{path}/weather_means"), WEATHER_GROUP_KEYS
        )
        return cls(
            GroupMeans(means, WEATHER_MEASURES),
            Lookup.of(spark.read.parquet(f"{path}/side_codes"), ["side"]),
        )


def filter_complete_rows(encoded: DataFrame) -> DataFrame:
    """Filter the output of ``AccidentEncoder.encode`` to rows that have all features and a severity band."""
    return encoded.dropna(subset=_NULLABLE_COLUMNS)


def with_missing_column(encoded: DataFrame) -> DataFrame:
    """Add ``missing_column``, naming the first column with a missing value in rows that ``filter_complete_rows`` drops."""
    return encoded.withColumn(
        "missing_column", first_missing_column(encoded, _NULLABLE_COLUMNS)
    )
