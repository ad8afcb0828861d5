"""Format, store and parse text run reports, which have one named value per line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.arrays import elements_are_finite
from classmill.functions.numbers import DECIMAL_PATTERN, parse_decimal, parse_integer
from classmill.operators.columns import compute_once
from classmill.runtime import files

# Line prefix for each report field.
PREFIXES = {
    "seed": "Seed used: ",
    "coefficients": "Coefficients: ",
    "intercept": "Intercept: ",
    "train_auc": "Area Under ROC: ",
    "test_accuracy": "Test Accuracy = ",
    "test_error": "Test Error = ",
    "test_recall": "Test Recall = ",
    "test_precision": "Test Precision = ",
    "train_accuracy": "Train Accuracy = ",
    "train_error": "Train Error = ",
    "train_recall": "Recall = ",
    "train_precision": "Train Precision = ",
    "elapsed_ms": "Time taken(ms): ",
}

INTEGER_FIELDS = ("seed", "elapsed_ms")
_TEST_METRICS = ("test_accuracy", "test_error", "test_recall", "test_precision")
_TRAIN_METRICS = ("train_accuracy", "train_error", "train_recall", "train_precision")
DECIMAL_FIELDS = (*_TEST_METRICS, *_TRAIN_METRICS, "train_auc", "intercept")

# Fields of each report type, in output order.
LAYOUTS = {
    "tree": (
        "seed",
        "test_accuracy",
        "test_error",
        "train_accuracy",
        "train_error",
        "elapsed_ms",
    ),
    "logistic": (
        "seed",
        "coefficients",
        "intercept",
        "train_auc",
        "train_accuracy",
        "train_error",
        "test_accuracy",
        "test_error",
        "elapsed_ms",
    ),
    "forest": ("seed", *_TEST_METRICS, *_TRAIN_METRICS, "elapsed_ms"),
}

_WEIGHT_LIST_PATTERN = rf"\[(?:{DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN})*+)?\]"
_SLOT_LIST_PATTERN = r"\[(?:\d{1,9}+(?:,\d{1,9}+)*+)?\]"


def format_run_report(layout: str) -> Column:
    """Format a row as report text. Each layout field needs a column; null metrics are rendered as ``NaN``."""
    lines = []
    for name in LAYOUTS[layout]:
        value = (
            _format_weights(F.col(name))
            if name == "coefficients"
            else F.col(name).cast("string")
        )
        lines.append(F.concat(F.lit(PREFIXES[name]), F.coalesce(value, F.lit("NaN"))))
    return F.concat_ws("\n", *lines)


def write_run_report(run_df: DataFrame, layout: str, path: str) -> str:
    """Write the report for a single-row DataFrame and return its text. The file must not already exist."""
    text = run_df.select(format_run_report(layout)).first()[0] + "\n"
    files.write_text(run_df.sparkSession, path, text)
    return text


def archive_reports(reports: DataFrame, path: str) -> None:
    """Append each ``report_text`` to an archive partitioned by ``run_id``, skipping runs already archived."""
    spark = reports.sparkSession
    if files.exists(spark, path):
        reports = reports.join(
            read_archived_reports(spark, path), "run_id", "left_anti"
        )
    reports.select("run_id", "report_text").write.mode("append").partitionBy(
        "run_id"
    ).text(path)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively, returning one row per file with its ``file_name`` and full ``report_text``."""
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("report_text"),
    )


def read_archived_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``run_id`` and ``report_text`` of the reports written by ``archive_reports``."""
    run_id = F.regexp_extract("file_name", r"/run_id=(-?\d+)/[^/]+\z", 1).try_cast(
        "bigint"
    )
    return read_report_files(spark, path).select(run_id.alias("run_id"), "report_text")


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse ``report_text`` into ``layout``, one column per numeric field, and the raw ``coefficients`` text.

    Each value comes from the first line that starts with its prefix, and is null if missing or not a finite number.
    ``is_complete`` flags reports that have both a seed and an elapsed time.
    """
    text = F.col("_text")
    line_prefixes = {name: "\n" + prefix for name, prefix in PREFIXES.items()}
    layout = (
        F.when(text.contains(line_prefixes["coefficients"]), "logistic")
        .when(text.contains(line_prefixes["test_recall"]), "forest")
        .otherwise("tree")
    )
    raw = {
        name: F.regexp_extract(text, f"{re.escape(prefix)}([^\n]*)", 1)
        for name, prefix in line_prefixes.items()
    }
    normalized_df = compute_once(
        reports,
        _text=F.concat(
            F.lit("\n"), F.replace("report_text", F.lit("\r\n"), F.lit("\n"))
        ),
    )
    return (
        compute_once(
            normalized_df,
            layout=layout,
            **{name: parse_integer(raw[name]) for name in INTEGER_FIELDS},
        )
        .withColumns({name: raw[name] for name in (*DECIMAL_FIELDS, "coefficients")})
        .withColumns({name: parse_decimal(F.col(name)) for name in DECIMAL_FIELDS})
        .withColumn(
            "is_complete", F.expr("seed IS NOT NULL AND elapsed_ms IS NOT NULL")
        )
        .drop("_text")
    )


def with_weights(parsed_df: DataFrame, n_features: int) -> DataFrame:
    """Filter to parsed reports with well-formed coefficients and add those as a dense ``weights`` array.

    Coefficients can be dense, ``[w0,w1,...]``, or sparse, ``(size,[ascending indices],[weights])``.
    """
    text = F.col("coefficients")
    indices = F.col("_slots")
    values = F.col("_values")
    well_formed_df = parsed_df.where(
        text.rlike(
            rf"\A(?:{_WEIGHT_LIST_PATTERN}|\({n_features},{_SLOT_LIST_PATTERN},{_WEIGHT_LIST_PATTERN}\))\z"
        )
    )
    all_indices = F.sequence(F.lit(0), F.lit(n_features - 1))
    extracted_df = compute_once(
        well_formed_df,
        _slots=F.when(
            text.startswith("("),
            _extract_bracketed_list(text, 1).try_cast("array<int>"),
        ).otherwise(all_indices),
        _values=_extract_bracketed_list(text, 2).try_cast("array<double>"),
    )
    ascending_and_in_range = indices == F.array_intersect(all_indices, indices)
    weights = F.transform(
        all_indices,
        lambda i: F.coalesce(
            F.get(values, F.array_position(indices, i).cast("int") - 1), F.lit(0.0)
        ),
    )
    return (
        extracted_df.where(
            (F.size(indices) == F.size(values))
            & ascending_and_in_range
            & elements_are_finite(values)
        )
        .withColumn("weights", weights)
        .drop("_slots", "_values")
    )


def _extract_bracketed_list(text: Column, position: int) -> Column:
    """Extract the items of the bracketed list at 1-based ``position``, or of the last list if there are fewer."""
    prefix = F.substring_index(text, "[", position + 1)
    items = F.substring_index(F.substring_index(prefix, "[", -1), "]", 1)
    return F.array_remove(F.split(items, ","), "")


def _format_weights(weights: Column) -> Column:
    """Format weights as a dense or sparse MLlib vector string, whichever representation is more compact."""

    def format_array(items: Column) -> Column:
        return F.format_string("[%s]", F.array_join(items.cast("array<string>"), ","))

    size = F.size(weights)
    indices = F.array_compact(
        F.transform(weights, lambda weight, i: F.when(weight != 0, i))
    )
    values = F.filter(weights, lambda weight: weight != 0)
    sparse = F.format_string(
        "(%s,%s,%s)", size, format_array(indices), format_array(values)
    )
    return F.when(1.5 * (F.size(indices) + 1) < size, sparse).otherwise(
        format_array(weights)
    )
