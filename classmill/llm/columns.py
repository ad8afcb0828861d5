"""Column helpers for the corpus operators."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap(df: DataFrame, **inputs: Column) -> DataFrame:
    """Nest the original columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in inputs.items()],
    )


def unwrap(wrapped_df: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Restore the original columns and append the result columns, which replace originals of the same name."""
    result_cols = {name: F.col(name) for name in kept} | computed
    original_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *[F.col("row").getField(name).alias(name) for name in original_cols],
        *[value.alias(name) for name, value in result_cols.items()],
    )


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative numbers.

    Uses a logarithmic number of passes; appending to an array element by element would be quadratic.
    """

    def scan_step(values: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            values,
            lambda value, i: combine(
                value, F.coalesce(F.get(values, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return bind_once(numbers, scan)


def sorted_contains(values: Column, value: Column) -> Column:
    """Check whether a sorted, non-empty array contains ``value``, like ``array_contains`` but using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            next_index = index + F.pow(2, step).cast("int")
            return F.when(F.get(values, next_index) <= target, next_index).otherwise(
                index
            )

        steps = F.sequence(F.log2(F.size(values)).cast("int"), F.lit(0))
        return F.get(values, F.aggregate(steps, F.lit(0), advance)) == target

    return bind_once(value, binary_search)
