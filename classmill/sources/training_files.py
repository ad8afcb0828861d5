"""Read and write headerless training CSVs, where each line has a fixed number of numeric features, then a label."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.arrays import elements_are_finite
from classmill.functions.labels import multiclass_label
from classmill.functions.numbers import DECIMAL_PATTERN
from classmill.functions.text import strip_byte_order_mark
from classmill.operators.columns import compute_once, move_column_last
from classmill.runtime.frames import persisted
from classmill.sources.lines import LineSource, read_lines
from classmill.sources.tables import write_and_read_back, write_with_quarantine

logger = logging.getLogger(__name__)

# Validation errors in order of precedence. Only the first one that applies to a line is reported.
VALIDATION_ERRORS = ("blank", "wrong_width", "bad_number", "no_label")

# A number without an exponent needs more digits than this to overflow a double.
_OVERFLOW_DIGITS = 300
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class TrainingLayout:
    """The feature count per line and the label tokens in class order. Other tokens map to a final catch-all class."""

    n_features: int
    classes: tuple[str, ...]

    @property
    def n_labels(self) -> int:
        """Number of classes, including the catch-all class."""
        return len(self.classes) + 1


CONNECTION_LAYOUT = TrainingLayout(41, ("normal",))
SEVERITY_LAYOUT = TrainingLayout(36, ("Minor", "Moderate", "Major"))


class InvalidLinesError(ValueError):
    """Raised when a job in strict mode encounters invalid lines."""


class LabeledPoints(NamedTuple):
    """Parsed training ``examples``, their underlying ``cached`` DataFrame, and the number of quarantined lines."""

    examples: DataFrame
    cached: DataFrame
    n_rejected: int


def line_validation_error(line: Column, n_features: int) -> Column:
    """Return the first of ``VALIDATION_ERRORS`` that applies to a line, or null if the line is valid.

    A valid number is a finite decimal in ASCII digits, with optional sign, point, exponent and surrounding spaces.
    Most lines contain only plain numbers and take a fast path: a single regex match, with no splitting.
    """
    text = strip_byte_order_mark(line)
    cannot_overflow = (F.octet_length(line) < _OVERFLOW_DIGITS) | ~line.rlike(
        rf"\d{{{_OVERFLOW_DIGITS}}}"
    )
    all_decimals = text.rlike(rf"\A(?: *+{DECIMAL_PATTERN} *+,){{{n_features}}}+")
    blank, wrong_width, bad_number, no_label = VALIDATION_ERRORS
    return (
        F.when(
            cannot_overflow
            & line.rlike(rf"\A(?:-?\d+\.?\d*,){{{n_features}}}+[^,]+\z"),
            None,
        )
        .when(text == "", blank)
        .when(F.array_size(F.split(line, ",")) != n_features + 1, wrong_width)
        .when(
            ~all_decimals | ~elements_are_finite(_parse_features(text, n_features)),
            bad_number,
        )
        .when(line.endswith(","), no_label)
    )


def filter_valid_lines(lines: DataFrame, layout: TrainingLayout) -> DataFrame:
    """Return the valid lines, with the raw label token as ``label_text`` and its class index as ``label``."""
    return (
        _with_validation_error(lines, layout.n_features)
        .where("fault IS NULL")
        .drop("fault")
        .withColumns(_label_columns(layout))
    )


def parse_examples(lines: DataFrame, layout: TrainingLayout) -> DataFrame:
    """Apply ``filter_valid_lines`` and replace ``line`` with the parsed ``features`` array.

    ``compute_once`` prevents Spark from pushing a downstream filter on a prediction below the validation filter.
    """
    features = _parse_features(strip_byte_order_mark(F.col("line")), layout.n_features)
    return compute_once(filter_valid_lines(lines, layout), features=features).drop(
        "line"
    )


def validate_lines(lines: DataFrame, layout: TrainingLayout) -> DataFrame:
    """Validate each line once. Parse valid lines like ``parse_examples``; keep the rest raw, with their ``fault``."""
    is_valid = F.isnull("fault")
    parsed = _label_columns(layout) | {
        "features": _parse_features(
            strip_byte_order_mark(F.col("line")), layout.n_features
        )
    }
    columns = {name: F.when(is_valid, value) for name, value in parsed.items()}
    return _with_validation_error(lines, layout.n_features).withColumns(
        columns | {"line": F.when(~is_valid, F.col("line"))}
    )


def split_valid_invalid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the cached output of ``validate_lines`` into examples and invalid lines."""
    valid_df = (
        validated_df.where("fault IS NULL")
        .drop("line", "fault")
        .withColumnRenamed("features", "numbers")
    )
    invalid_df = validated_df.where("fault IS NOT NULL").drop(
        "label_text", "label", "features"
    )
    return compute_once(valid_df, features=F.col("numbers")).drop("numbers"), invalid_df


@contextmanager
def scan_labeled_points(
    spark: SparkSession,
    source: LineSource,
    layout: TrainingLayout,
    quarantine_path: str,
    strict: bool = False,
) -> Iterator[LabeledPoints]:
    """Parse training files once and yield examples that stay cached until the context exits.

    Invalid lines are written to ``quarantine_path``. If there are any, ``strict`` mode then raises an error.
    """
    with persisted(validate_lines(read_lines(spark, source), layout)) as validated_df:
        examples, invalid_df = split_valid_invalid(validated_df)
        yield LabeledPoints(
            examples,
            validated_df,
            _count_rejected(write_and_read_back(invalid_df, quarantine_path), strict),
        )


def store_labeled_points(
    spark: SparkSession,
    source: LineSource,
    layout: TrainingLayout,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Like ``scan_labeled_points``, but write the Parquet tables ``examples`` and ``quarantine`` in one pass."""
    validated_df = validate_lines(read_lines(spark, source), layout)
    examples, invalid_df = write_with_quarantine(
        validated_df, output_dir, "examples", F.isnotnull("fault")
    )
    _count_rejected(invalid_df, strict)
    return examples.drop("line", "fault")


def count_validation_errors(lines: DataFrame, n_features: int) -> DataFrame:
    """Return per-file counts of valid lines and of each validation error, plus the first invalid line's ID."""
    error = F.col("fault")
    return (
        _with_validation_error(lines, n_features)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(error.isNull()).alias("n_valid"),
            *[
                F.count_if(error == name).alias(f"n_{name}")
                for name in VALIDATION_ERRORS
            ],
            F.min(F.when(error.isNotNull(), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
    )


def infer_feature_count(lines: DataFrame) -> int:
    """Return the most common feature count per line, for files with an unknown number of columns."""
    mode_row = (
        lines.where(F.col("line").contains(","))
        .groupBy(F.regexp_count("line", F.lit(",")).alias("n_features"))
        .count()
        .orderBy(F.desc("count"), "n_features")
        .first()
    )
    if mode_row is None:
        raise InvalidLinesError("no line holds both a feature and a label")
    return mode_row.n_features


def write_training_csv(
    df: DataFrame, path: str, label_col: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as headerless CSV with ``label_col`` last and unchanged, one file per task."""
    move_column_last(df, label_col).write.options(**_CSV_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def verify_training_csv(df: DataFrame, path: str, label_col: str) -> None:
    """Raise ``OSError`` unless the files at ``path`` match ``df`` by row count and order-independent checksum."""
    expected_df = move_column_last(df, label_col)
    actual_df = (
        df.sparkSession.read.options(**_CSV_OPTIONS)
        .schema(expected_df.schema)
        .csv(path)
    )
    differences = (
        expected_df.selectExpr("1 AS sign", "xxhash64(*) AS digest")
        .union(actual_df.selectExpr("-1 AS sign", "xxhash64(*) AS digest"))
        .selectExpr("sum(sign)", "sum(sign * cast(digest AS decimal(20, 0)))")
        .first()
    )
    if any(differences):
        raise OSError(f"{path} does not read back as the rows that were written")


def _count_rejected(invalid_df: DataFrame, strict: bool) -> int:
    n_rejected = invalid_df.count()
    if n_rejected and strict:
        first = invalid_df.orderBy("line_id").first()
        location = (
            f"line {first.line_no}"
            if "line_no" in first
            else f"line id {first.line_id}"
        )
        raise InvalidLinesError(
            f"{n_rejected} invalid lines, the first {first.fault} at {location} of {first.file_name}"
        )
    if n_rejected:
        logger.info("%d invalid lines were set aside in the quarantine", n_rejected)
    return n_rejected


def _label_columns(layout: TrainingLayout) -> dict[str, Column]:
    token = F.substring_index("line", ",", -1)
    return {"label_text": token, "label": multiclass_label(token, layout.classes)}


def _with_validation_error(lines: DataFrame, n_features: int) -> DataFrame:
    return compute_once(lines, fault=line_validation_error(F.col("line"), n_features))


def _parse_features(text: Column, n_features: int) -> Column:
    return F.slice(F.split(text, ","), 1, n_features).try_cast("array<double>")
