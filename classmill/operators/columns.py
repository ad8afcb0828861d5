"""Helpers for validating, reordering and computing columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.arrays import quoted

FLOATING_TYPES = ("double", "float")


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ``MissingColumnsError`` listing all missing columns."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnsError(
            f"the input lacks these columns: {', '.join(missing)}"
        )


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise on an unknown name, which is usually a typo."""
    require_columns(rows, names)
    return rows.drop(*names)


def move_column_last(rows: DataFrame, name: str) -> DataFrame:
    """Move a column, usually the label, to the last position."""
    return rows.select(*map(quoted, drop_columns(rows, [name]).columns), quoted(name))


def is_missing_sql(name: str, data_type: str) -> str:
    """Build a SQL predicate that checks a column for null and, if it is floating-point, NaN."""
    column = quoted(name)
    return (
        f"({column} IS NULL OR isnan({column}))"
        if data_type in FLOATING_TYPES
        else f"({column} IS NULL)"
    )


def first_missing_column(rows: DataFrame, names: Sequence[str]) -> Column:
    """Return the first of ``names`` whose value is null or NaN in each row, or null if none is missing."""
    dtypes = dict(rows.dtypes)
    when_clauses = " ".join(
        f"WHEN {is_missing_sql(name, dtypes[name])} THEN {i}"
        for i, name in enumerate(names)
    )
    return F.get(F.lit(list(names)), F.expr(f"CASE {when_clauses} END"))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot push such a
    filter through a generator, so the columns are emitted by a single-row generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )
