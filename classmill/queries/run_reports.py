"""Queries that write text reports for logged runs and analyze the report archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.plans.report_archive import (
    best_archived_model,
    load_reports,
    summarize_reports,
    summarize_coefficient_signs,
)
from classmill.plans.run_logs import render_run_reports
from classmill.queries.inputs import (
    N_CONNECTION_FEATURES,
    RUN_TABLES,
    connection_examples,
)
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.scratch import scratch_path
from classmill.sources.reports import (
    PREFIXES,
    INTEGER_FIELDS,
    archive_reports,
    read_archived_reports,
)
from classmill.sources.tables import read_table


def write_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the text reports of completed tree and forest runs from their logs, writing one file per run.

    Reads the files back and returns each line's ``prefix`` and value: ``whole_value`` for integer fields,
    ``metric_value`` otherwise.
    """
    path = scratch_path(spark, "reports")
    archive_reports(
        render_run_reports(*[read_table(spark, data_dir, name) for name in RUN_TABLES]),
        path,
    )

    lines = F.posexplode(F.array_remove(F.split("report_text", "\n"), "")).alias(
        "position", "line"
    )
    prefix = F.regexp_extract("line", ".* ", 0)
    value_text = F.substring_index("line", " ", -1)
    is_integer = prefix.isin([PREFIXES[name] for name in INTEGER_FIELDS])
    return (
        read_archived_reports(spark, path)
        .select("run_id", lines)
        .select(
            "run_id",
            (F.col("position") + 1).alias("line_no"),
            prefix.alias("prefix"),
            F.when(is_integer, value_text.cast("bigint")).alias("whole_value"),
            F.when(~is_integer, value_text.cast("double")).alias("metric_value"),
        )
    )


def parse_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report archive into one row of typed values per report.

    Reports missing the seed or elapsed time are quarantined as incomplete. Other missing or unparseable values are
    null.
    """
    return load_reports(
        read_table(spark, data_dir, "run_reports"), scratch_path(spark, "quarantine")
    )


def run_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize evaluation metrics and elapsed time per model kind across the report archive.

    Returns one row per layout and metric, with an exact median. Reports are deduplicated by text.
    """
    return summarize_reports(read_table(spark, data_dir, "run_reports"))


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stability of each feature's coefficient across archived logistic regression models.

    Returns one row per feature index. Reports are deduplicated by text, and malformed coefficients are excluded.
    """
    return summarize_coefficient_signs(
        read_table(spark, data_dir, "run_reports"), N_CONNECTION_FEATURES
    )


def rescore_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the logistic regression model with the highest ROC AUC from its report and score the connections.

    Probabilities of 0.5 or higher are classified as attacks. The result is empty if no report has a usable model.
    """
    best = best_archived_model(
        read_table(spark, data_dir, "run_reports"), N_CONNECTION_FEATURES
    )
    if best is None:
        return create_local_dataframe(
            spark,
            [],
            "connection_id bigint, report_id bigint, probability double, predicted_label int",
        )
    report_id, model = best
    predictions = model.classify(connection_examples(spark, data_dir))
    return predictions.selectExpr(
        "connection_id", f"{report_id}L AS report_id", "probability", "predicted_label"
    )
