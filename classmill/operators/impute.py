"""Group-mean imputation of missing (null or NaN) measures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.arrays import quoted
from classmill.functions.numbers import is_finite, nan_to_null
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import materialize


@dataclass(frozen=True)
class GroupMeans:
    """Per-group mean and missing-value count for each measure. Rows with a null group key are not imputed."""

    groups: Lookup
    measures: tuple[str, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, measures: Sequence[str], by: Sequence[str]
    ) -> "GroupMeans":
        """Compute all means in one aggregation, which, unlike a window, never shuffles a whole group to one task."""
        observed = df.select(
            *by, *[nan_to_null(F.col(name)).alias(name) for name in measures]
        )
        group_stats = observed.groupBy(*by).agg(
            *[nan_to_null(F.avg(name)).alias(f"{name}_mean") for name in measures],
            *[F.count_if(F.isnull(name)).alias(f"{name}_missing") for name in measures],
        )
        return cls(Lookup.of(materialize(group_stats), by), tuple(measures))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values and count them in ``n_filled``. Missing values with no group mean become null."""
        values = {name: nan_to_null(F.col(name)) for name in self.measures}
        n_filled = sum(
            (value.isNull() & F.isnotnull(f"{name}_mean")).cast("int")
            for name, value in values.items()
        )
        return (
            self.groups.attach(df)
            .withColumn("n_filled", n_filled)
            .withColumns(
                {
                    name: F.coalesce(value, f"{name}_mean")
                    for name, value in values.items()
                }
            )
            .select(*df.columns, "n_filled")
        )

    def missing_report(self) -> DataFrame:
        """Report, per measure, how many missing values in the fitted data are imputed and why the rest are not."""
        has_key = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.groups.keys)

        def build_report_row(name: str) -> Column:
            has_mean = f"{quoted(f'{name}_mean')} IS NOT NULL"
            conditions = {
                "n_missing_before": "true",
                "n_filled": f"{has_key} AND {has_mean}",
                "n_no_key": f"NOT ({has_key})",
                "n_empty_group": f"{has_key} AND NOT {has_mean}",
                "n_missing_after": f"NOT ({has_key} AND {has_mean})",
            }
            counts = [
                F.expr(
                    f"coalesce(sum({quoted(f'{name}_missing')}) FILTER (WHERE {condition}), 0) AS {column}"
                )
                for column, condition in conditions.items()
            ]
            return F.struct(F.lit(name).alias("measure_name"), *counts)

        return self.groups.table.agg(
            F.array(*map(build_report_row, self.measures)).alias("rows")
        ).select(F.inline("rows"))


def impute_group_mean(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Impute missing values using group means computed from ``df``. Observed values are unchanged."""
    return GroupMeans.fit(df, measures, by).fill(df)


def leave_one_out_errors(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the leave-one-out mean absolute error of group-mean and overall-mean imputation for each measure.

    Only finite values in groups with at least two of them are evaluated. Leaving out one of n values scales its
    residual by n / (n - 1), so one aggregation and one more pass suffice.
    """
    finite_df = df.select(
        *by,
        *[F.when(is_finite(F.col(name)), F.col(name)).alias(name) for name in measures],
    )
    aggregates = {
        name: F.struct(F.count(name).alias("n"), F.avg(name).alias("mean"))
        for name in measures
    }
    stats = materialize(
        finite_df.groupingSets([list(by), []], *by).agg(
            (F.grouping_id() > 0).alias("is_overall"),
            *[agg.alias(f"{name}_all") for name, agg in aggregates.items()],
        )
    )
    overall = stats.where("is_overall").first()

    def build_report_row(name: str) -> Column:
        group_stats, (n_overall, overall_mean) = F.col(f"{name}_all"), (
            overall[f"{name}_all"] if overall else (0, None)
        )

        def compute_mae(n: Column, mean: Column) -> Column:
            return F.avg(
                F.when(
                    group_stats.n > 1,
                    F.abs(F.col(name) - mean) * F.try_divide(n, n - 1),
                )
            )

        return F.struct(
            F.lit(name).alias("measure_name"),
            F.count(F.when(group_stats.n > 1, F.col(name))).alias("n_tested"),
            compute_mae(group_stats.n, group_stats.mean).alias("group_error"),
            compute_mae(F.lit(n_overall), F.lit(overall_mean)).alias("overall_error"),
        )

    joined = Lookup.of(stats.where("NOT is_overall"), by).attach(finite_df)
    return joined.agg(F.array(*map(build_report_row, measures)).alias("rows")).select(
        F.inline("rows")
    )
