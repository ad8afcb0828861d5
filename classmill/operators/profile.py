"""Data profiling: column types, missing values, distinct values, class balance and token counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.arrays import quoted
from classmill.operators.columns import is_missing_sql
from classmill.runtime.frames import create_local_dataframe


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the 1-based ``column_no``, ``column_name`` and ``data_type`` of each column."""
    columns = [
        (column_no, *column) for column_no, column in enumerate(df.dtypes, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, columns, "column_no int, column_name string, data_type string"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Extend ``describe_schema`` with exact ``n_missing`` (null or NaN), ``n_present`` and ``n_distinct`` counts.

    Columns of the same type are aggregated together, so each is read once and numbers are never cast to strings.
    """
    data_types = sorted({data_type for _, data_type in df.dtypes})
    counts = reduce(
        DataFrame.union,
        [_count_columns_of_type(df, data_type) for data_type in data_types],
    )
    return describe_schema(df).join(counts, "column_no", "left").fillna(0)


def preview_rows(
    df: DataFrame, order_by: Sequence[Column | str], n_rows: int = 5
) -> DataFrame:
    """Return the first ``n_rows`` by ``order_by``, with a 1-based ``row_no``. Each task keeps only its local top N."""
    first_rows = df.orderBy(*order_by).limit(n_rows)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows in each group as ``n_rows``, excluding rows with any missing key."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))


def pivot_counts(df: DataFrame, index: str, column: str, values: Sequence) -> DataFrame:
    """Pivot to one row per non-null ``index`` and one ``<column>_<value>`` count per value. Empty cells are null."""
    pivot_col = F.col(column)
    count_exprs = [
        F.sum(F.when(pivot_col == value, 1)).alias(f"{column}_{value}")
        for value in values
    ]
    # Drop the null index after aggregating, using a count. Filtering on the index would make Spark compute it twice.
    pivoted = (
        df.where(pivot_col.isin(*values))
        .groupBy(index)
        .agg(*count_exprs, F.count(index).alias("_n_indexed"))
    )
    return pivoted.where("_n_indexed > 0").drop("_n_indexed")


def value_counts_by(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute the class distribution of ``column`` per ``by`` group. Both columns should have low cardinality.

    Each non-null class gets its ``n_rows``, its ``share`` of the group, its ``overall_share`` across groups, and its
    0-based ``frequency_rank`` in the group, with ties broken by ascending value. Nulls in ``by`` form their own group.
    """
    counts = (
        df.where(F.isnotnull(column))
        .groupBy(by, column)
        .agg(F.count("*").alias("n_rows"))
    )
    total = F.sum("n_rows")
    group_window = Window.partitionBy(by)
    return counts.withColumns(
        {
            "share": F.col("n_rows") / total.over(group_window),
            "overall_share": total.over(Window.partitionBy(column))
            / counts.select(total).scalar(),
            "frequency_rank": F.row_number().over(
                group_window.orderBy(F.desc("n_rows"), column)
            )
            - 1,
        }
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-missing values of a column."""
    return df.select(column).dropna().distinct()


def count_tokens(df: DataFrame, column: str, separator_pattern: str) -> DataFrame:
    """Split a column's distinct values on a regex and count the values containing each ``term`` as ``n_values``.

    Tokens are neither trimmed nor filtered, so a term can be the empty string.
    """
    terms = F.explode(F.array_distinct(F.split(column, separator_pattern))).alias(
        "term"
    )
    return (
        distinct_values(df, column)
        .select(terms)
        .groupBy("term")
        .agg(F.count("*").alias("n_values"))
    )


def _count_columns_of_type(df: DataFrame, data_type: str) -> DataFrame:
    columns = {
        position: quoted(name)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
        if dtype == data_type
    }
    stack_args = ", ".join(f"{position}, {name}" for position, name in columns.items())
    if data_type == "boolean":
        # Boolean columns have few distinct combinations, so pre-aggregating leaves few rows to unpivot.
        weighted = df.groupBy(*columns.values()).agg(F.count("*").alias("_n_rows"))
    else:
        weighted = df.withColumn("_n_rows", F.lit(1))
    is_missing = is_missing_sql("value", data_type)
    return (
        weighted.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_no, value)", "_n_rows"
        )
        .groupBy("column_no", "value")
        .agg(F.sum("_n_rows").alias("n_rows"))
        .groupBy("column_no")
        .agg(
            F.expr(f"sum(if({is_missing}, n_rows, 0)) AS n_missing"),
            F.expr(f"sum(if({is_missing}, 0, n_rows)) AS n_present"),
            F.expr(f"count_if(NOT {is_missing}) AS n_distinct"),
        )
    )
