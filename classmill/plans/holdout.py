"""Run a holdout experiment on training files for one or more seeds, and write a report for each run.

Each run's folder is published atomically with ``metrics.json`` and ``report.txt``. The reported seed reproduces it.
"""

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.arrays import assemble_features, elements_are_finite
from classmill.functions.labels import DEFAULT_THRESHOLD
from classmill.models.training_set import (
    NoTrainingRowsError,
    TrainingSet,
    training_set,
    with_vector,
)
from classmill.operators.splits import TEST, TRAIN, generate_seed, side, with_split
from classmill.plans.accident_features import (
    SEVERITY_BAND_COLUMN,
    FEATURES,
    INPUT_COLUMNS,
    AccidentEncoder,
)
from classmill.plans.experiments import (
    Experiment,
    ForestExperiment,
    Metrics,
    Model,
    PreviewCallback,
    SplitDataset,
)
from classmill.runtime import files
from classmill.runtime.frames import create_local_dataframe, render_table
from classmill.runtime.parallel import map_concurrently
from classmill.runtime.scratch import scratch_path, stored
from classmill.sources.digests import content_digest
from classmill.sources.lines import LineSource, read_lines
from classmill.sources.reports import write_run_report
from classmill.sources.tables import QUARANTINE
from classmill.sources.training_files import scan_labeled_points, write_training_csv
from classmill.sources.versioned import VersionedFolder

logger = logging.getLogger(__name__)

REPORT_FILE = "report.txt"
METRICS_FILE = "metrics.json"
PREVIEW_FILE = "preview.txt"
SETTINGS_FILE = "settings.txt"

_KEY = "line_id"
_SOURCE_FILE = "training/_source.txt"
_PREVIEW_ROWS = 5
_SAMPLE_SCHEMA = (
    "row_no int, line_id bigint, file_name string, label int, features array<double>"
)


def run_holdout(
    spark: SparkSession,
    experiment: Experiment,
    source: LineSource,
    output_path: str,
    seed: int | None = None,
    strict: bool = False,
    fit_on_train: bool = False,
) -> DataFrame:
    """Train on 70% of the valid lines, evaluate on the train and test splits, and return the result as one row.

    ``output_path`` must not exist. It is created only when the run completes, and also contains ``quarantine`` and
    ``preview.txt``. A random seed is generated if none is given. A ``strict`` run fails on invalid lines. Feature
    transforms are fitted on all rows, or only on the training split if ``fit_on_train`` is set.
    """
    seed = generate_seed() if seed is None else seed
    start_time = time.monotonic()
    previews = []

    def record_preview(title: str, df: DataFrame) -> None:
        previews.append(f"{title}\n{render_table(df)}")
        logger.info(previews[-1])

    with files.publishing(spark, output_path) as staging_path:
        with _load_experiment(
            spark,
            experiment,
            source,
            f"{staging_path}/{QUARANTINE}",
            strict,
            fit_on_train,
            seed,
        ) as runner:
            [run] = runner.run([seed], record_preview)
        if run.model:
            record_preview("Test predictions", runner.preview(run))
        files.write_text(spark, f"{staging_path}/{PREVIEW_FILE}", "\n".join(previews))
        _write_run(
            spark, experiment, staging_path, run.metrics, time.monotonic() - start_time
        )
    return create_local_dataframe(spark, [run.metrics], experiment.result_schema)


def preview_predictions(
    spark: SparkSession, experiment: Experiment, source: LineSource, seed: int
) -> DataFrame:
    """Return predictions for the first five test lines of ``run_holdout``, with IDs and features for traceability."""
    with _load_experiment(
        spark, experiment, source, scratch_path(spark, QUARANTINE), preview_seed=seed
    ) as runner:
        [run] = runner.run([seed])
    if run.model is None:
        raise NoTrainingRowsError
    return runner.preview(run)


def repeated_holdout(
    spark: SparkSession,
    experiment: Experiment,
    source: LineSource,
    output_path: str,
    seeds: Sequence[int],
    strict: bool = False,
    fit_on_train: bool = False,
) -> DataFrame:
    """Run the equivalent of ``run_holdout`` for each seed into ``output_path/seed=N``, returning one row per seed.

    The files are parsed once for all seeds. Seeds that already have a report are skipped, so reusing
    ``output_path`` fails if the settings or input lines differ from those of the first call.
    """
    lines = read_lines(spark, source)
    settings = f"{experiment!r}, fit_on_train={fit_on_train}\n{content_digest(lines.select(_KEY, 'line'))}\n"
    files.write_or_verify_marker(spark, f"{output_path}/{SETTINGS_FILE}", settings)
    folders = {seed: f"{output_path}/seed={seed}" for seed in seeds}
    pending_seeds = [
        seed for seed, folder in folders.items() if not files.exists(spark, folder)
    ]
    if pending_seeds:
        quarantine = VersionedFolder(spark, f"{output_path}/{QUARANTINE}").next_path()
        with _load_experiment(
            spark, experiment, lines, quarantine, strict, fit_on_train
        ) as runner:

            def publish_report(run: _RunResult) -> None:
                with files.publishing(
                    spark, folders[run.metrics["seed"]]
                ) as staging_path:
                    _write_run(
                        spark, experiment, staging_path, run.metrics, run.seconds
                    )

            def run_and_report(seed_batch: Sequence[int]) -> None:
                map_concurrently(spark, publish_report, runner.run(seed_batch))

            seed_batches = (
                [pending_seeds]
                if experiment.measures_together
                else [[seed] for seed in pending_seeds]
            )
            map_concurrently(
                spark, run_and_report, seed_batches, runner.examples.max_overlap
            )
    return create_local_dataframe(
        spark,
        [_read_metrics(spark, folder) for folder in folders.values()],
        experiment.result_schema,
    )


def run_severity_pipeline(
    accidents: DataFrame,
    output_path: str,
    seed: int | None = None,
    experiment: Experiment = ForestExperiment(),
) -> DataFrame:
    """Write prepared accidents to ``training`` files, then run the forest experiment on them in strict mode.

    Prepared rows with an infinite feature are written to ``quarantine`` instead. Completed training files from an
    earlier call are reused if the accidents are unchanged, and replaced otherwise. Each call writes its report to
    the next version of ``runs``. The result has ``n_accidents`` in place of ``n_rejected``.
    """
    spark = accidents.sparkSession
    digest_path = f"{output_path}/{_SOURCE_FILE}"
    digest = content_digest(accidents.select(F.to_json(F.struct(*INPUT_COLUMNS))))
    if (
        not files.exists(spark, digest_path)
        or files.read_text(spark, digest_path) != digest
    ):
        with files.replacing(spark, output_path) as staging_path:
            prepared = stored(
                AccidentEncoder.fit(accidents).prepare(accidents, "accident_id")
            )
            is_finite = elements_are_finite(assemble_features(FEATURES))
            prepared.where(~is_finite).write.parquet(f"{staging_path}/{QUARANTINE}")
            write_training_csv(
                prepared.where(is_finite).drop("accident_id"),
                f"{staging_path}/training",
                SEVERITY_BAND_COLUMN,
            )
            files.write_text(spark, f"{staging_path}/{_SOURCE_FILE}", digest)

    run_path = VersionedFolder(spark, f"{output_path}/runs").next_path()
    result = run_holdout(
        spark, experiment, f"{output_path}/training", run_path, seed, strict=True
    )
    return result.selectExpr(
        "seed",
        f"{accidents.count()}L AS n_accidents",
        *result.drop("seed", "n_rejected").columns,
    )


class _RunResult(NamedTuple):
    """One seed's model (None if there were no training rows), metrics, and combined fit and evaluation time."""

    model: Model | None
    metrics: Metrics
    seconds: float


@dataclass(frozen=True)
class _LoadedExperiment:
    """An experiment with its examples loaded, ready to run with any seed."""

    experiment: Experiment
    examples: TrainingSet
    n_rejected: int
    shared_transform: Transformer | None
    fit_on_train: bool
    sample: DataFrame | None

    def run(
        self, seeds: Sequence[int], on_preview: PreviewCallback | None = None
    ) -> list[_RunResult]:
        examples = self.examples
        runs = map_concurrently(
            examples.rows.sparkSession, self._fit, seeds, examples.max_overlap
        )
        start_time = time.monotonic()
        models = {seed: run.model for seed, run in zip(seeds, runs) if run.model}
        metrics_by_seed = (
            self.experiment.measure(examples.rows, _KEY, models, on_preview)
            if models
            else {}
        )
        eval_seconds = time.monotonic() - start_time
        return [
            _RunResult(
                model,
                counts | metrics_by_seed.get(seed, {}),
                fit_seconds + eval_seconds,
            )
            for seed, (model, counts, fit_seconds) in zip(seeds, runs)
        ]

    def preview(self, run: _RunResult) -> DataFrame:
        threshold = F.lit(run.metrics.get("threshold", DEFAULT_THRESHOLD)).alias(
            "threshold"
        )
        predictions = self.experiment.predict(
            with_vector(self.sample), run.model, run.metrics
        )
        return predictions.select(
            *self.sample.columns[:-1],
            "predicted_label",
            "probabilities",
            threshold,
            "features",
        )

    def _fit(self, seed: int) -> _RunResult:
        examples = self.examples
        start_time = time.monotonic()
        counts = {
            "seed": seed,
            "n_rows": examples.n_rows,
            "n_rejected": self.n_rejected,
            "majority_share": examples.majority_share,
            "n_train": 0,
            "n_test": 0,
        }
        split_df = with_split(examples.rows, _KEY, seed)
        try:
            transform = (
                self.experiment.fit_transform(side(split_df, TRAIN))
                if self.fit_on_train
                else self.shared_transform
            )
            model = self.experiment.fit(
                SplitDataset(split_df, examples.labels, seed, transform)
            )
        except NoTrainingRowsError:
            logger.warning(
                "Seed %d leaves none of the %d rows to train on", seed, examples.n_rows
            )
            model, counts["n_test"] = None, examples.n_rows
        return _RunResult(model, counts, time.monotonic() - start_time)


@contextmanager
def _load_experiment(
    spark: SparkSession,
    experiment: Experiment,
    source: LineSource,
    quarantine: str,
    strict: bool = False,
    fit_on_train: bool = False,
    preview_seed: int | None = None,
) -> Iterator[_LoadedExperiment]:
    with scan_labeled_points(
        spark, source, experiment.layout, quarantine, strict
    ) as points:
        sample = (
            None
            if preview_seed is None
            else _first_test_lines(points.examples, preview_seed)
        )
        with training_set(points.examples, _KEY, cached=points.cached) as examples:
            shared_transform = (
                experiment.fit_transform(examples.rows)
                if examples.n_rows and not fit_on_train
                else None
            )
            with (
                examples.transformed(shared_transform)
                if shared_transform
                else nullcontext(examples)
            ) as prepared:
                yield _LoadedExperiment(
                    experiment,
                    prepared,
                    points.n_rejected,
                    shared_transform,
                    fit_on_train,
                    sample,
                )


def _first_test_lines(examples: DataFrame, seed: int) -> DataFrame:
    test_df = side(with_split(examples, _KEY, seed), TEST).select(
        _KEY, "file_name", "label", "features"
    )
    numbered_rows = [
        (row_no, *row)
        for row_no, row in enumerate(test_df.orderBy(_KEY).take(_PREVIEW_ROWS), start=1)
    ]
    return create_local_dataframe(examples.sparkSession, numbered_rows, _SAMPLE_SCHEMA)


def _write_run(
    spark: SparkSession,
    experiment: Experiment,
    folder: str,
    metrics: Metrics,
    seconds: float,
) -> None:
    run_metrics = metrics | {"elapsed_ms": int(seconds * 1000)}
    files.write_text(spark, f"{folder}/{METRICS_FILE}", json.dumps(run_metrics) + "\n")
    run_df = create_local_dataframe(
        spark, [run_metrics], f"{experiment.result_schema}, elapsed_ms bigint"
    )
    logger.info(
        "Report\n%s",
        write_run_report(run_df, experiment.report_layout, f"{folder}/{REPORT_FILE}"),
    )


def _read_metrics(spark: SparkSession, folder: str) -> Metrics:
    return json.loads(files.read_text(spark, f"{folder}/{METRICS_FILE}"))
