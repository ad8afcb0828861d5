"""Analyze archived text reports (``report_id``, ``report_text``) from runs whose models are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.models.logistic import LogisticModel
from classmill.operators.ordering import summarize_values
from classmill.runtime.scratch import materialize
from classmill.sources.reports import (
    DECIMAL_FIELDS,
    INTEGER_FIELDS,
    parse_reports,
    with_weights,
)

_SUMMARY_METRICS = ("test_accuracy", "train_accuracy", "train_auc", "elapsed_ms")


def load_reports(reports: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the layout and parsed values of each complete report, and write incomplete ones to ``quarantine_path``."""
    parsed = parse_reports(reports)
    parsed.where("NOT is_complete").select(*reports.columns).write.parquet(
        quarantine_path
    )
    id_columns = reports.drop("report_text").columns
    return parsed.where("is_complete").select(
        *id_columns, "layout", *INTEGER_FIELDS, *DECIMAL_FIELDS
    )


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Compute summary statistics for accuracy, ROC AUC and run time per layout, over distinct complete reports."""
    metrics = (
        _parse_distinct_reports(reports)
        .unpivot("layout", _SUMMARY_METRICS, "metric_name", "value")
        .dropna()
    )
    return summarize_values(
        materialize(metrics), ["layout", "metric_name"], "value"
    ).selectExpr(
        "layout",
        "metric_name",
        "count AS n_runs",
        *[
            f"{statistic} AS {statistic}_value"
            for statistic in ("mean", "median", "std", "min", "max")
        ],
    )


def summarize_coefficient_signs(reports: DataFrame, n_features: int) -> DataFrame:
    """Return coefficient sign counts and the mean absolute coefficient per feature, over distinct logistic reports."""
    weight = F.col("weight")
    return (
        with_weights(_parse_distinct_reports(reports), n_features)
        .select(F.posexplode("weights").alias("slot", "weight"))
        .groupBy("slot")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(weight > 0).alias("n_positive"),
            F.count_if(weight < 0).alias("n_negative"),
            F.count_if(weight == 0).alias("n_zero"),
            F.avg(F.abs(weight)).alias("mean_abs_weight"),
        )
    )


def best_archived_model(
    reports: DataFrame, n_features: int
) -> tuple[int, LogisticModel] | None:
    """Return the ID and model of the valid logistic report with the highest ROC AUC, breaking ties by lowest ID."""
    best = (
        with_weights(parse_reports(reports).where("is_complete"), n_features)
        .dropna(subset=["train_auc", "intercept"])
        .orderBy(F.desc("train_auc"), "report_id")
        .select("report_id", "weights", "intercept")
        .first()
    )
    return (
        None
        if best is None
        else (best.report_id, LogisticModel(tuple(best.weights), best.intercept))
    )


def _parse_distinct_reports(reports: DataFrame) -> DataFrame:
    return parse_reports(reports.select("report_text").distinct()).where("is_complete")
