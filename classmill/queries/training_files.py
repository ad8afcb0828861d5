"""Queries that parse, validate and write headerless training files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.labels import binary_label
from classmill.plans.training_data import write_holdout_files
from classmill.queries.inputs import SEED
from classmill.runtime.scratch import scratch_path
from classmill.sources.schemas import CONNECTION_FEATURES
from classmill.sources.tables import read_table
from classmill.sources.training_files import (
    CONNECTION_LAYOUT,
    SEVERITY_LAYOUT,
    count_validation_errors,
    store_labeled_points,
)

_LAYOUTS = {"connection_lines": CONNECTION_LAYOUT, "severity_lines": SEVERITY_LAYOUT}


def parse_connection_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each valid connection line into 41 ``features`` and a ``label``: 0 for exactly ``normal``, otherwise 1.

    Invalid lines are quarantined, and also fail the query if ``strict`` is set.
    """
    return _parse_lines(spark, data_dir, "connection_lines", strict)


def parse_severity_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each valid severity line into 36 ``features`` and a ``label``: Minor 0, Moderate 1, Major 2, otherwise 3.

    Invalid lines are quarantined, and also fail the query if ``strict`` is set.
    """
    return _parse_lines(spark, data_dir, "severity_lines", strict)


def validate_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors in each connection and severity file, to catch malformed input before training.

    Each line is counted as valid or under its first error. ``first_bad_line_id`` is the file's first invalid line.
    """

    def count_table_errors(table: str) -> DataFrame:
        error_counts = count_validation_errors(
            read_table(spark, data_dir, table), _LAYOUTS[table].n_features
        )
        return error_counts.select(F.lit(table).alias("source_table"), "*")

    return count_table_errors("connection_lines").union(
        count_table_errors("severity_lines")
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write the connections to train and test files and return each connection's split assignment.

    A connection is assigned to the train split with probability 0.7, determined only by its ID and the seed.
    """
    connections = read_table(spark, data_dir, "connections")
    labeled_df = connections.select("connection_id", *CONNECTION_FEATURES, "label_text")
    split_df = write_holdout_files(
        labeled_df, scratch_path(spark, "split"), "connection_id", "label_text", seed
    )
    return split_df.select(
        "connection_id", binary_label(F.col("label_text")).alias("label"), "split_name"
    )


def _parse_lines(
    spark: SparkSession, data_dir: str, table: str, strict: bool
) -> DataFrame:
    lines = read_table(spark, data_dir, table)
    output_dir = scratch_path(spark, "parsed")
    examples = store_labeled_points(spark, lines, _LAYOUTS[table], output_dir, strict)
    return examples.select("line_id", "label_text", "label", "features")
