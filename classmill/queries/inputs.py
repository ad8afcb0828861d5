"""Input loaders and constants shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.arrays import assemble_features, elements_are_finite
from classmill.functions.labels import binary_label
from classmill.operators.columns import compute_once
from classmill.sources.schemas import CONNECTION_FEATURES
from classmill.sources.tables import read_table
from classmill.sources.training_files import (
    CONNECTION_LAYOUT,
    SEVERITY_LAYOUT,
    parse_examples,
)

# Shared by all splits, folds and bootstrap samples so that query results are comparable and reproducible.
SEED = 42

N_CONNECTION_FEATURES = CONNECTION_LAYOUT.n_features

# Tables holding the training runs and their logged scores and predictions.
RUN_TABLES = ("model_runs", "binary_scores", "severity_predictions")


def connection_examples(
    spark: SparkSession, data_dir: str, finite_only: bool = True
) -> DataFrame:
    """Load the connections table as ``connection_id``, ``label`` (1 for an attack) and ``features``."""
    connections = read_table(spark, data_dir, "connections")
    examples = compute_once(
        connections, features=assemble_features(CONNECTION_FEATURES)
    ).select(
        "connection_id", binary_label(F.col("label_text")).alias("label"), "features"
    )
    return (
        examples.where(elements_are_finite(F.col("features")))
        if finite_only
        else examples
    )


def connection_line_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the connection files into labeled examples."""
    return parse_examples(
        read_table(spark, data_dir, "connection_lines"), CONNECTION_LAYOUT
    )


def severity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the severity files into labeled examples."""
    return parse_examples(
        read_table(spark, data_dir, "severity_lines"), SEVERITY_LAYOUT
    )
