"""Accident cleaning queries: individual preprocessing steps and end-to-end training data pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.accidents import simplify_wind, weather_flags, wind_flags
from classmill.operators.frequency import frequency_encode
from classmill.operators.impute import impute_group_mean
from classmill.plans.accident_features import (
    CALENDAR_FEATURES,
    ROAD_COLUMNS,
    WEATHER_GROUP_KEYS,
    WEATHER_MEASURES,
    build_field_encodings,
    with_calendar_features,
)
from classmill.plans.training_data import (
    prepare_exports,
    prepare_table,
    refresh_training_files,
)
from classmill.runtime.scratch import scratch_path
from classmill.sources.tables import read_table


def calendar_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Derive ``started_at`` and the five calendar features for each accident, without time zone conversion.

    Malformed timestamps produce nulls, or fail the query if ``strict`` is set.
    """
    accidents = with_calendar_features(read_table(spark, data_dir, "accidents"), strict)
    return accidents.select("accident_id", "started_at", *CALENDAR_FEATURES)


def impute_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's weather measures, imputing missing values with the mean for that airport and month.

    Means are computed across all years, and observed values are unchanged. Missing values with no group mean stay
    null. ``n_filled`` counts the imputed values.
    """
    accidents = with_calendar_features(read_table(spark, data_dir, "accidents"))
    readings = accidents.select("accident_id", *WEATHER_GROUP_KEYS, *WEATHER_MEASURES)
    return impute_group_mean(readings, WEATHER_MEASURES, WEATHER_GROUP_KEYS).drop(
        *WEATHER_GROUP_KEYS
    )


def wind_direction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each accident's wind direction and encode it as six binary features.

    Only the codes in ``WIND_GROUPS`` are remapped, and flags match full names such as ``north``, so ``N`` and
    ``SW`` set no flags.
    """
    normalized_wind = simplify_wind(F.col("wind_direction")).alias("wind_simple")
    wind_df = read_table(spark, data_dir, "accidents").select(
        "accident_id", normalized_wind
    )
    return wind_df.withColumns(wind_flags(F.col("wind_simple")))


def weather_condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each accident's weather condition as seven binary features.

    Matches the phrases in ``WEATHER_FLAGS``. Unknown conditions set no flags.
    """
    flags = weather_flags(F.col("weather_condition"))
    return (
        read_table(spark, data_dir, "accidents")
        .withColumns(flags)
        .select("accident_id", *flags)
    )


def encode_accident_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stateless encodings: road features, night flags, numeric ZIP code and severity band.

    No rows are dropped. Values that cannot be encoded become null, except unknown daylight, which defaults to day.
    """
    encodings = build_field_encodings(ROAD_COLUMNS)
    return (
        read_table(spark, data_dir, "accidents")
        .withColumns(encodings)
        .select("accident_id", *encodings)
    )


def frequency_encode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each accident's road side, airport and street by frequency rank, where 0 is the most frequent.

    Ties are broken lexicographically, and nulls are preserved. Street cardinality may be too high to broadcast.
    """
    output_columns = {
        "side": "side_code",
        "airport_code": "airport_rank",
        "street": "street_rank",
    }
    locations = read_table(spark, data_dir, "accidents").select(
        "accident_id", *output_columns
    )
    encoded_df = frequency_encode(locations, output_columns)
    return encoded_df.select(
        "accident_id", F.col("side_code").cast("int"), "airport_rank", "street_rank"
    )


def prepare_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accident table as training files with 36 features and a severity band, and verify the round trip.

    Returns the written rows with their ``accident_id``. Rows that still have missing values after imputation are
    dropped.
    """
    return prepare_table(
        read_table(spark, data_dir, "accidents"), scratch_path(spark, "prepared")
    )


def prepare_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CSV exports to training files in one job, writing a quarantine plus header and missing-value reports.

    Means and side codes are fitted on accepted records only. Returns the written rows with their
    ``accident_id``, which may be duplicated or null.
    """
    return prepare_exports(
        spark,
        read_table(spark, data_dir, "accident_csv_lines"),
        scratch_path(spark, "prepared"),
    )


def refresh_training_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accident training files, then merge the updates and overwrite the files at the same path.

    Returns the final rows with their ``accident_id``; ``is_new`` marks accidents absent from the initial files. Means
    and side codes are refitted, so even an accident with no updates may be changed, added or dropped.
    """
    accidents, updates = (
        read_table(spark, data_dir, name) for name in ("accidents", "accident_updates")
    )
    return refresh_training_files(
        accidents, updates, f"{scratch_path(spark, 'refreshed')}/training"
    )
