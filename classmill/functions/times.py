"""Timestamp parsing and calendar features. All timestamps are timezone-naive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?\z"
_NON_LEAP_YEAR = 2001


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, truncated to microsecond precision.

    Malformed input yields null, or fails the job if ``strict``. Nulls count as missing, not malformed, and stay null.
    """
    parsed = F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("malformed time: '%s'", text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def day_of_year_no_leap(timestamp: Column) -> Column:
    """Return the day of a 365-day year, so values are consistent across years. 29 February and 1 March are both 60."""
    first_of_month = F.make_date(F.lit(_NON_LEAP_YEAR), F.month(timestamp), F.lit(1))
    return F.dayofyear(first_of_month) + F.dayofmonth(timestamp) - 1


def calendar_parts(timestamp: Column, prefix: str = "") -> dict[str, Column]:
    """Extract year, month, weekday (Monday is 0), day of a 365-day year and hour, adding ``prefix`` to each name."""
    return {
        f"{prefix}year": F.year(timestamp),
        f"{prefix}month": F.month(timestamp),
        f"{prefix}weekday": F.weekday(timestamp),
        f"{prefix}day": day_of_year_no_leap(timestamp),
        f"{prefix}hour": F.hour(timestamp),
    }
