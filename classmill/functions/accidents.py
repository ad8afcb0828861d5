"""Feature encoding for the text fields of accident records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.functions.text import mentions, phrase_flags, recode_values

# Wind codes grouped by primary direction. One- and two-letter codes pass through unchanged and set no flag.
WIND_GROUPS = {
    "North": ("NNE", "NNW"),
    "East": ("ENE", "ESE"),
    "South": ("SSE", "SSW"),
    "West": ("WNW", "WSW"),
    "Variable": ("VAR",),
}

# Map each flag column to the phrases that set it.
WIND_FLAGS = {
    "wind_north": ("north",),
    "wind_east": ("east",),
    "wind_south": ("south",),
    "wind_west": ("west",),
    "wind_variable": ("variable",),
    "wind_calm": ("calm",),
}
WEATHER_FLAGS = {
    "is_clear": ("clear", "fair"),
    "is_cloudy": ("cloud", "overcast"),
    "is_raining": ("rain",),
    "is_heavy_rain": ("heavy rain", "storm"),
    "is_snowing": ("snow", "sleet", "ice"),
    "is_heavy_snow": (
        "heavy snow",
        "heavy sleet",
        "heavy ice pellets",
        "snow showers",
        "squalls",
    ),
    "is_fog": ("fog",),
}

# Map each target class to the severity levels it covers.
SEVERITY_BANDS = {"Moderate": (1, 2), "Major": (3,), "Severe": (4,)}


def simplify_wind(direction: Column) -> Column:
    """Map three-letter compass codes to their primary direction by exact match."""
    return recode_values(direction, WIND_GROUPS)


def wind_flags(simplified_direction: Column) -> dict[str, Column]:
    """Return the six wind flags for a direction normalised by ``simplify_wind``."""
    return phrase_flags(simplified_direction, WIND_FLAGS)


def weather_flags(condition: Column) -> dict[str, Column]:
    """Return the seven overlapping weather flags. Substring matching means ``Snow Grains`` also counts as rain."""
    return phrase_flags(condition, WEATHER_FLAGS)


def night_flag(daylight: Column) -> Column:
    """Return 1 if the text contains ``night`` (case-insensitive), and 0 if it does not or is null."""
    return mentions(daylight, "night").cast("int")


def night_flags(columns: Sequence[str]) -> dict[str, Column]:
    """Return the ``night_flag`` of each daylight column, keyed by column name."""
    return {name: night_flag(F.col(name)) for name in columns}


def zipcode_to_int(zipcode: Column) -> Column:
    """Parse the first five characters of a ZIP code as an integer; return null unless all five are ASCII digits."""
    return F.when(
        zipcode.rlike(r"\A[0-9]{5}"), F.substring(zipcode, 1, 5).try_cast("int")
    )


def severity_band(severity: Column) -> Column:
    """Map severity levels 1 to 4 to their band; cast any other value to string."""
    return recode_values(severity, SEVERITY_BANDS)
