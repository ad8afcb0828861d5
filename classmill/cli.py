"""CLI with one subcommand per job, each a thin wrapper around ``classmill.plans`` or ``classmill.streaming``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from classmill.models.logistic import PENALTY
from classmill.models.training_set import NoTrainingRowsError
from classmill.models.transforms import FEATURE_SETS
from classmill.models.trees import MAX_DEPTH
from classmill.operators.columns import MissingColumnsError
from classmill.operators.profile import column_profile
from classmill.operators.splits import generate_seed
from classmill.plans.accident_features import COVERED_YEARS
from classmill.plans.accident_store import AccidentTable, AirportMonthMeans
from classmill.plans.experiments import (
    Experiment,
    ForestExperiment,
    LogisticExperiment,
    TreeExperiment,
)
from classmill.plans.holdout import repeated_holdout, run_holdout, run_severity_pipeline
from classmill.plans.ingest import ingest_exports
from classmill.plans.report_archive import load_reports
from classmill.plans.run_logs import render_run_reports
from classmill.plans.scoring import MODEL_KINDS, score_files, train_on_files
from classmill.plans.training_data import (
    prepare_exports,
    prepare_table,
    refresh_training_files,
    write_holdout_files,
)
from classmill.plans.year_slices import overwrite_year_partitions
from classmill.queries.catalog import all_queries
from classmill.queries.inputs import RUN_TABLES, SEED
from classmill.runtime import files
from classmill.runtime.scratch import cleanup_scratch
from classmill.runtime.session import (
    WIDE_ROW_SETTINGS,
    build_session,
    local_settings,
    session_defaults,
)
from classmill.sources.headed_csv import scan_csv
from classmill.sources.lines import read_lines
from classmill.sources.reports import archive_reports, read_report_files
from classmill.sources.schemas import SCORE_LOG_SCHEMA, UPDATE_SCHEMA
from classmill.sources.tables import read_table
from classmill.sources.training_files import (
    CONNECTION_LAYOUT,
    InvalidLinesError,
    TrainingLayout,
    count_validation_errors,
    infer_feature_count,
)
from classmill.streaming.accidents import (
    LatestAccidentsJob,
    PredictSeverityJob,
    PrepareUpdatesJob,
    SeverityByYearJob,
)
from classmill.streaming.connections import (
    HourlyAccuracyJob,
    NoArchivedModelError,
    ScoreLinesJob,
)
from classmill.streaming.feeds import read_parquet_stream, read_text_stream
from classmill.streaming.job import StreamJob

logger = logging.getLogger("classmill")

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 100

# Errors caused by bad arguments or input, such as a wrong path. These are logged without a stack trace.
_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    InvalidLinesError,
    MissingColumnsError,
    NoArchivedModelError,
    NoTrainingRowsError,
)

_ARGUMENTS = {
    "csv": {"help": "headed CSV file, folder or glob"},
    "lines": {"help": "headerless training file, folder or glob, with the label last"},
    "accidents": {"help": "Parquet table of typed accidents"},
    "table": {"help": "Parquet table of a key, numeric features and a label"},
    "key": {"help": "column that identifies a row"},
    "label": {"help": "column to write last"},
    "updates": {"help": "Parquet table of accident updates"},
    "reports": {"help": "folder or glob of text reports, one per file"},
    "archive": {"help": "Parquet table with report_id and report_text"},
    "feed": {"help": "folder in which new files arrive"},
    "model": {"help": "folder that the train command wrote"},
    "output": {"help": "folder for the results"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "data_dir": {"help": "folder that holds the tables as <table>.parquet"},
    "--seed": {
        "type": int,
        "help": "seed of the split and the learner; drawn at random if left out",
    },
    "--seeds": {
        "type": int,
        "nargs": "+",
        "help": "run once for each seed, skipping those that have a report",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on invalid lines instead of only setting them aside",
    },
    "--fit-on-train": {
        "action": "store_true",
        "help": "fit feature transforms on the train rows alone",
    },
    "--features": {
        "type": int,
        "help": "numbers per line; by default as many as most lines have",
    },
    "--classes": {
        "nargs": "+",
        "help": "label tokens by class number; all other tokens form one last class",
    },
    "--feature-set": {
        "choices": FEATURE_SETS,
        "default": "pca",
        "help": "what the forest reads",
    },
    "--kind": {
        "choices": MODEL_KINDS,
        "default": "tree",
        "help": "what to train (default %(default)s)",
    },
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "--max-depth": {
        "type": int,
        "default": MAX_DEPTH,
        "help": "most splits from root to leaf (default %(default)s)",
    },
    "--penalty": {
        "type": float,
        "default": PENALTY,
        "help": "weight of the elastic-net term (default %(default)s)",
    },
    "--years": {
        "type": int,
        "nargs": "+",
        "default": COVERED_YEARS,
        "help": "years to write or rewrite",
    },
    "--verify": {
        "action": "store_true",
        "help": "read the training files back before publishing them",
    },
    "--every": {
        "help": "keep running, with a trigger such as '1 minute'; by default stop when all is read"
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}
_LINE_OPTIONS = ("--features", "--classes", "--strict")
_HOLDOUT_ARGUMENTS = (
    "lines",
    "output",
    "--seed",
    "--seeds",
    "--fit-on-train",
    *_LINE_OPTIONS,
    "--save",
)

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"classmill {args.command}")
    try:
        with session_defaults(spark, local_settings(spark) | WIDE_ROW_SETTINGS):
            result_df = args.handler(spark, args)
            if result_df is not None:
                _save_or_show(result_df, args)
    except _USER_ERRORS as error:
        logger.error("%s", error)
        return 1
    finally:
        cleanup_scratch(spark)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="classmill", description="Tabular classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = [
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    ]
    query_parser.epilog = "\n".join(summaries)
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("profile", "csv", "--multiline", "--save")
def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the type, missing values and distinct values of each column in a CSV with a header."""
    return column_profile(scan_csv(spark, args.csv, multiline=args.multiline)).orderBy(
        "column_no"
    )


@_register_command("ingest", "csv", "output", "--multiline")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load accident exports into a typed table and quarantine malformed records."""
    ingest_exports(spark, args.csv, args.output, args.multiline)


@_register_command("prepare", "csv", "output", "--verify", "--multiline")
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Convert accident exports to numeric training files."""
    prepare_exports(spark, args.csv, args.output, args.verify, args.multiline)


@_register_command("prepare-table", "accidents", "output", "--verify")
def _prepare_table(spark: SparkSession, args: Namespace) -> None:
    """Convert a typed accident table to numeric training files."""
    prepare_table(spark.read.parquet(args.accidents), args.output, args.verify)


@_register_command("refresh-training", "accidents", "updates", "output")
def _refresh_training(spark: SparkSession, args: Namespace) -> None:
    """Refresh a directory of training files with new and corrected accident records."""
    refresh_training_files(
        spark.read.parquet(args.accidents),
        spark.read.parquet(args.updates),
        args.output,
    )


@_register_command("slice-years", "accidents", "output", "--years")
def _partition_by_year(spark: SparkSession, args: Namespace) -> None:
    """Write accident records partitioned by year."""
    overwrite_year_partitions(
        spark.read.parquet(args.accidents), args.output, args.years
    )


@_register_command("merge", "accidents", "updates", "output", "--save")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new and corrected records into the accident table."""
    table = AccidentTable(spark.read.parquet(args.accidents), args.output)
    table.apply(spark.read.parquet(args.updates))
    return table.read()


@_register_command("refresh-means", "accidents", "updates", "output")
def _refresh_means(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored weather means per airport and month."""
    AirportMonthMeans(spark.read.parquet(args.accidents), args.output).apply(
        spark.read.parquet(args.updates)
    )


@_register_command("validate", "lines", "--features", "--save")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count valid and invalid lines per training file, listing files with the most invalid lines first."""
    lines_df = read_lines(spark, args.lines)
    counts_df = count_validation_errors(
        lines_df, args.features or infer_feature_count(lines_df)
    )
    return counts_df.orderBy(counts_df.n_valid - counts_df.n_lines, "file_name")


@_register_command("split", "table", "key", "label", "output", "--seed")
def _split(spark: SparkSession, args: Namespace) -> None:
    """Split a table 70/30 into train and test files."""
    seed = generate_seed() if args.seed is None else args.seed
    logger.info("Splitting with seed %d", seed)
    write_holdout_files(
        spark.read.parquet(args.table), args.output, args.key, args.label, seed
    )


@_register_command("tree", *_HOLDOUT_ARGUMENTS, "--max-depth")
def _tree(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a decision tree and report its holdout accuracy."""
    return _run_experiment(spark, args, TreeExperiment(max_depth=args.max_depth))


@_register_command("logistic", *_HOLDOUT_ARGUMENTS, "--penalty")
def _logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and tune an elastic-net logistic regression model and report its holdout metrics."""
    return _run_experiment(spark, args, LogisticExperiment(penalty=args.penalty))


@_register_command("forest", *_HOLDOUT_ARGUMENTS, "--feature-set")
def _forest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a random forest and report its holdout accuracy, recall and precision."""
    return _run_experiment(spark, args, ForestExperiment(feature_set=args.feature_set))


@_register_command("chain", "accidents", "output", "--seed", "--feature-set", "--save")
def _chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Prepare accident features and train the severity random forest, resuming any interrupted run."""
    experiment = ForestExperiment(feature_set=args.feature_set)
    return run_severity_pipeline(
        spark.read.parquet(args.accidents), args.output, args.seed, experiment
    )


@_register_command("train", "lines", "output", "--kind", *_LINE_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a decision tree or tuned logistic regression on all valid lines and save it for the score command."""
    files.raise_if_exists(spark, args.output)
    lines_df = read_lines(spark, args.lines)
    train_on_files(
        spark,
        lines_df,
        _resolve_layout(lines_df, args, CONNECTION_LAYOUT),
        args.output,
        args.kind,
        SEED,
        args.strict,
    )


@_register_command("score", "model", "lines", "output", "--strict")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score lines with a saved model, using its stored feature count and classes, and write the predictions."""
    score_files(spark, args.model, args.lines, args.output, args.strict)


@_register_command("write-reports", "data_dir", "output")
def _write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write a text report for each completed run in the logs that does not already have one."""
    archive_reports(
        render_run_reports(
            *[read_table(spark, args.data_dir, name) for name in RUN_TABLES]
        ),
        args.output,
    )


@_register_command("parse-reports", "reports", "output")
def _parse_reports(spark: SparkSession, args: Namespace) -> None:
    """Parse text run reports into a metrics table."""
    files.raise_if_exists(spark, args.output)
    metrics_df = load_reports(
        read_report_files(spark, args.reports), f"{args.output}/quarantine"
    )
    metrics_df.write.parquet(f"{args.output}/metrics")


@_register_command("stream-latest", "feed", "output", "--every")
def _stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest record for each accident from a stream of updates."""
    _run_update_stream(LatestAccidentsJob(spark, args.output), args)


@_register_command("stream-counts", "feed", "output", "--every")
def _stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain accident counts by year and severity from a stream of updates."""
    _run_update_stream(SeverityByYearJob(spark, args.output), args)


@_register_command("stream-prepare", "accidents", "feed", "output", "--every")
def _stream_prepare(spark: SparkSession, args: Namespace) -> None:
    """Build features for streaming updates using transforms fitted on historical accidents."""
    _run_update_stream(
        PrepareUpdatesJob(spark, args.output, spark.read.parquet(args.accidents)), args
    )


@_register_command("stream-predict", "accidents", "feed", "output", "--every")
def _stream_predict(spark: SparkSession, args: Namespace) -> None:
    """Predict severity for streaming updates using a random forest trained on historical accidents."""
    _run_update_stream(
        PredictSeverityJob(
            spark, args.output, spark.read.parquet(args.accidents), SEED
        ),
        args,
    )


@_register_command("stream-score", "archive", "feed", "output", "--every")
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming connection files with the best archived logistic regression model."""
    job = ScoreLinesJob(spark, args.output, spark.read.parquet(args.archive))
    job.start(read_text_stream(spark, args.feed), args.every).awaitTermination()


@_register_command("stream-accuracy", "feed", "output", "--every")
def _stream_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly accuracy and alert counts from a stream of score logs."""
    job = HourlyAccuracyJob(spark, args.output)
    job.start(
        read_parquet_stream(spark, args.feed, SCORE_LOG_SCHEMA), args.every
    ).awaitTermination()


@_register_command("query", "name", "data_dir", "--save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _resolve_layout(
    lines_df: DataFrame, args: Namespace, default: TrainingLayout
) -> TrainingLayout:
    return TrainingLayout(
        args.features or infer_feature_count(lines_df),
        tuple(args.classes or default.classes),
    )


def _run_experiment(
    spark: SparkSession, args: Namespace, experiment: Experiment
) -> DataFrame:
    if not args.seeds:
        files.raise_if_exists(spark, args.output)
    lines_df = read_lines(spark, args.lines)
    experiment = replace(
        experiment, layout=_resolve_layout(lines_df, args, experiment.layout)
    )
    if args.seeds:
        return repeated_holdout(
            spark,
            experiment,
            lines_df,
            args.output,
            args.seeds,
            args.strict,
            args.fit_on_train,
        )
    return run_holdout(
        spark,
        experiment,
        lines_df,
        args.output,
        args.seed,
        args.strict,
        args.fit_on_train,
    )


def _run_update_stream(job: StreamJob, args: Namespace) -> None:
    job.start(
        read_parquet_stream(job.spark, args.feed, UPDATE_SCHEMA), args.every
    ).awaitTermination()


def _save_or_show(result_df: DataFrame, args: Namespace) -> None:
    if path := getattr(args, "save", None):
        result_df.write.parquet(path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
