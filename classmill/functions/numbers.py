"""Strict numeric parsing and handling of NaN, infinity and negative zero."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Return whether a value is finite, preserving nulls. NaN yields false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating it."""
    return F.nanvl(number, F.lit(None))


def without_negative_zero(number: Column) -> Column:
    """Normalise -0.0 to 0.0 so that hashes and binary searches treat them as equal."""
    return number + 0.0


def booleans_to_double(columns: Sequence[str]) -> dict[str, Column]:
    """Return each boolean column cast to 1.0 or 0.0, keyed by column name. Nulls are preserved."""
    return {name: F.col(name).cast("double") for name in columns}


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null for invalid input or on overflow."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent as a double; return null for invalid input.

    A plain cast would also accept ``NaN``, ``1d``, hexadecimal and whitespace-padded numbers.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
