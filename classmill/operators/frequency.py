"""Value counts and frequency-rank encoding for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.arrays import quoted
from classmill.operators.lookup import Lookup
from classmill.operators.ordering import with_row_number
from classmill.runtime.parallel import map_concurrently


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and distinct non-null ``value_text``, for all columns in one pass."""
    quoted_names = [quoted(name) for name in columns]
    return (
        df.selectExpr(*[f"string({name}) AS {name}" for name in quoted_names])
        .unpivot([], quoted_names, "column_name", "value_text")
        .where("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend ``count_values`` with each value's ``share`` and ``frequency_rank`` within its column.

    Ranks are 0-based, by descending frequency with ties broken by ascending text. They use a distributed sort, so
    high-cardinality columns are supported.
    """
    order_by = ["column_name", F.desc("n_rows"), "value_text"]
    numbered = with_row_number(count_values(df, columns), order_by, "row_no")
    column_stats = (
        numbered.groupBy("column_name").agg(F.min("row_no"), F.sum("n_rows")).collect()
    )
    share = F.lit(None).cast("double")
    rank = F.lit(None).cast("bigint")
    for name, first_row_no, total in column_stats:
        matches_column = F.col("column_name") == name
        share = F.when(matches_column, F.col("n_rows") / total).otherwise(share)
        rank = F.when(matches_column, F.col("row_no") - first_row_no).otherwise(rank)
    return numbered.withColumns({"share": share, "frequency_rank": rank}).drop("row_no")


def fit_frequency_codes(df: DataFrame, output_cols: Mapping[str, str]) -> list[Lookup]:
    """Build a frequency-rank lookup per string column. ``output_cols`` maps input to output column names."""
    counts = value_counts(df, list(output_cols))
    tables = {
        column: counts.where(F.col("column_name") == column).select(
            F.col("value_text").alias(column), F.col("frequency_rank").alias(output_col)
        )
        for column, output_col in output_cols.items()
    }
    return map_concurrently(
        df.sparkSession, lambda column: Lookup.of(tables[column], [column]), tables
    )


def frequency_encode(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Add the frequency rank of each string column in ``output_cols`` under its mapped name, preserving nulls."""
    for lookup in fit_frequency_codes(df, output_cols):
        df = lookup.attach(df)
    return df
