"""Profiling queries for the raw accident data and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.accidents import (
    SEVERITY_BANDS,
    night_flag,
    simplify_wind,
    weather_flags,
    wind_flags,
)
from classmill.functions.text import active_flag_names
from classmill.operators.frequency import count_values, value_counts
from classmill.operators.impute import leave_one_out_errors
from classmill.operators.profile import (
    column_profile,
    pivot_counts,
    preview_rows,
    count_tokens,
    value_counts_by,
)
from classmill.plans.accident_features import (
    SEVERITY_BAND_COLUMN,
    CALENDAR_FEATURES,
    COVERED_YEARS,
    DAYLIGHT_COLUMNS,
    WEATHER_GROUP_KEYS,
    WEATHER_MEASURES,
    AccidentEncoder,
    fit_weather_means,
    with_calendar_features,
    with_missing_column,
)
from classmill.sources.tables import read_table

SEVERITIES = (1, 2, 3, 4)
CATEGORY_COLUMNS = (
    "severity",
    "side",
    "wind_direction",
    "weather_condition",
    *DAYLIGHT_COLUMNS,
)

# Delimiters and modifiers around the base terms of a compound weather condition. Matches Unicode whitespace.
WEATHER_SEPARATORS = r"(?U)!|\s(?:/|and|with)\s|(?:Partly|Mostly|Blowing|Freezing)\s"


def accident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw accidents table before cleaning, returning one row per column.

    Null and NaN count as missing; empty strings do not. Distinct counts are exact.
    """
    return column_profile(read_table(spark, data_dir, "accidents"))


def preview_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest start times and their derived calendar features for spot checks.

    Ties are broken by ``accident_id``. Invalid timestamps are excluded.
    """
    accidents = with_calendar_features(read_table(spark, data_dir, "accidents"))
    earliest = preview_rows(accidents, [F.asc_nulls_last("started_at"), "accident_id"])
    return earliest.where("started_at IS NOT NULL").select(
        "row_no", "accident_id", "start_time", *CALENDAR_FEATURES
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each categorical column, including misspellings.

    Returns one row per column and non-null value, with its share of the column and its frequency rank (0 is the
    most frequent).
    """
    counts = value_counts(read_table(spark, data_dir, "accidents"), CATEGORY_COLUMNS)
    return counts.withColumn("frequency_rank", F.col("frequency_rank").cast("int"))


def severity_by_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot accident counts by start year and severity (1 to 4) for trend charts.

    Cells with no accidents are null. Invalid timestamps and other severities are excluded.
    """
    return pivot_counts(
        with_calendar_features(read_table(spark, data_dir, "accidents")),
        "start_year",
        "severity",
        SEVERITIES,
    )


def severity_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's severity distribution with the overall distribution to detect label drift.

    Returns one row per year (2016 to 2021) and severity. The overall share also includes accidents from other or
    unknown years.
    """
    distribution = value_counts_by(
        with_calendar_features(read_table(spark, data_dir, "accidents")),
        "severity",
        by="start_year",
    )
    return distribution.where(
        F.col("start_year").isin(*COVERED_YEARS)
    ).withColumnRenamed("share", "year_share")


def weather_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the weather conditions into candidate terms for the weather flags.

    Conditions are split on ``WEATHER_SEPARATORS`` and tokens are kept as is, so ``Mostly Cloudy`` yields an empty
    string and ``Cloudy``. ``n_conditions`` counts the distinct conditions that contain a term.
    """
    terms = count_tokens(
        read_table(spark, data_dir, "accidents"),
        "weather_condition",
        WEATHER_SEPARATORS,
    )
    return terms.withColumnRenamed("n_values", "n_conditions")


def flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the wind and weather flags cover the observed values.

    Returns one row per column and value, with its accident count and matching flags. Values that match no flag are
    not represented in the model features.
    """
    value = F.col("value_text")
    wind_flag_names = active_flag_names(wind_flags(simplify_wind(value)))
    weather_flag_names = active_flag_names(weather_flags(value))
    return (
        count_values(
            read_table(spark, data_dir, "accidents"),
            ["wind_direction", "weather_condition"],
        )
        .withColumn(
            "names",
            F.when(F.col("column_name") == "wind_direction", wind_flag_names).otherwise(
                weather_flag_names
            ),
        )
        .withColumns({"flags": F.array_join("names", ","), "n_flags": F.size("names")})
        .drop("names")
    )


def missing_after_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values before and after imputation, with one row for each of the six weather measures.

    A value remains missing if the accident has no airport or valid timestamp, or if its airport has no readings for
    that measure in that month.
    """
    return fit_weather_means(read_table(spark, data_dir, "accidents")).missing_report()


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport-month mean imputation with a global mean baseline on the observed weather readings.

    Returns one row per measure, with the leave-one-out mean absolute error of both methods. A reading is evaluated
    only if its airport-month group contains another reading.
    """
    accidents = with_calendar_features(read_table(spark, data_dir, "accidents"))
    return leave_one_out_errors(accidents, WEATHER_MEASURES, WEATHER_GROUP_KEYS)


def row_loss_by_year_and_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped during preparation, by year and severity band.

    Uneven drop rates bias a model. A null year or band forms its own group. The two main drop reasons, missing
    weather and missing ZIP code, are also counted and can overlap.
    """
    accidents = read_table(spark, data_dir, "accidents")
    missing_weather_predicate = " OR ".join(
        f"{measure} IS NULL" for measure in WEATHER_MEASURES
    )
    return (
        with_missing_column(AccidentEncoder.fit(accidents).encode(accidents))
        .groupBy("start_year", SEVERITY_BAND_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count(*) - count(missing_column) AS n_kept"),
            F.count("missing_column").alias("n_dropped"),
            F.expr(f"count_if({missing_weather_predicate}) AS n_no_weather"),
            F.expr("count_if(zip_number IS NULL) AS n_no_zip"),
        )
    )


def severity_by_weather_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents in each severity band, grouped by weather flag and day or night.

    An accident with severity 1 to 4 is counted under every flag it matches, or under ``none`` if no flag matches.
    """
    severity = F.col("severity")
    # Pre-aggregate so that pattern matching runs on distinct values instead of on every accident.
    counts = (
        read_table(spark, data_dir, "accidents")
        .where(severity.isin(*SEVERITIES))
        .groupBy("weather_condition", "sunrise_sunset")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(severity.isin(*levels)).alias(f"n_{band.lower()}")
                for band, levels in SEVERITY_BANDS.items()
            ],
        )
    )
    return (
        counts.withColumn(
            "flag_name",
            F.explode_outer(
                active_flag_names(weather_flags(F.col("weather_condition")))
            ),
        )
        .fillna({"flag_name": "none"})
        .groupBy("flag_name", night_flag(F.col("sunrise_sunset")).alias("is_night"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_moderate", "n_major", "n_severe")
            ]
        )
        .withColumn("severe_share", F.expr("n_severe / n_rows"))
    )
