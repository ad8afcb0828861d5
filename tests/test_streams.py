"""Test streaming jobs across multiple batches and restarts, including a crash between batch write and commit."""

import os
import re
from datetime import datetime

import pytest

from classmill.queries import streams, streams_sql
from classmill.queries.inputs_sql import LATEST_UPDATES
from classmill.runtime.frames import create_local_dataframe
from classmill.sources.tables import read_table
from classmill.sources.versioned import BatchLog
from classmill.streaming.accidents import (
    LatestAccidentsJob,
    PredictSeverityJob,
    PrepareUpdatesJob,
    SeverityByYearJob,
)
from classmill.streaming.connections import HourlyAccuracyJob, ScoreLinesJob
from classmill.streaming.feeds import read_parquet_stream, read_text_stream
from tests.awkward_tables import SCHEMAS, generate_edge_case_tables, update, write_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    recorded_writes,
    run_duckdb,
    snapshot,
    stopping_at,
)

OLD_TIMESTAMP = datetime(2015, 1, 1).timestamp()

FULL_LATEST_RECORDS_SQL = f"""
SELECT latest.*, n_versions
FROM {LATEST_UPDATES} AS latest JOIN ({streams_sql.STREAM_LATEST_ACCIDENTS}) USING (update_id)"""


@pytest.mark.parametrize(
    "job_type, table, learns_from, sql",
    [
        (LatestAccidentsJob, "accident_updates", [], FULL_LATEST_RECORDS_SQL),
        (
            SeverityByYearJob,
            "accident_updates",
            [],
            streams_sql.STREAM_SEVERITY_BY_YEAR,
        ),
        (
            PrepareUpdatesJob,
            "accident_updates",
            ["accidents"],
            streams_sql.STREAM_PREPARE_ACCIDENTS,
        ),
        (
            ScoreLinesJob,
            "connection_lines",
            ["run_reports"],
            streams_sql.STREAM_SCORE_LINES,
        ),
        (HourlyAccuracyJob, "binary_scores", [], streams_sql.STREAM_HOURLY_ACCURACY),
    ],
    ids=["latest", "counts", "prepare", "score", "hourly"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, tmp_path, awkward_dir, job_type, table, learns_from, sql
):
    rows = generate_edge_case_tables()[table]
    input_dir = tmp_path / "inbox"

    def write_batch_and_run(offset: int):
        write_table(input_dir, rows[offset::3], SCHEMAS[table])
        job = job_type(
            spark,
            f"{tmp_path}/out",
            *[read_table(spark, awkward_dir, name) for name in learns_from],
        )
        return job.drain(read_parquet_stream(spark, str(input_dir), SCHEMAS[table]))

    write_batch_and_run(2)
    with stopping_at(job_type, "store", after=True):
        write_batch_and_run(0)
    assert_matches_sql(write_batch_and_run(1), awkward_dir, sql)


@pytest.mark.parametrize("job_type", [LatestAccidentsJob, SeverityByYearJob])
def test_incremental_batch_does_not_scan_history_or_keep_full_records_in_state(
    spark, tmp_path, job_type
):
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["accident_updates"]
    job = job_type(spark, f"{tmp_path}/out")
    write_table(
        input_dir,
        [update(i, 1, f"A-{i}", description="long " * 99) for i in range(2000)],
        schema,
    )
    job.drain(read_parquet_stream(spark, str(input_dir), schema))

    write_table(input_dir, [update(2000, 2, "A-7", severity=4)], schema)
    with recorded_writes() as plans:
        query = job.start(read_parquet_stream(spark, str(input_dir), schema))
        query.awaitTermination()
    assert plans and all(
        "/counts/" in location
        for plan in plans
        for location in re.findall("Location: .*", plan)
    )
    for operator_id, operator in enumerate(query.lastProgress.stateOperators):
        assert operator.numRowsUpdated == 1
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(f"{job.path}/checkpoint")
        )
        assert "long" not in str(state_df.first())


def test_counts_handle_corrected_late_duplicate_and_malformed_updates(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["accident_updates"]
    job = SeverityByYearJob(spark, f"{tmp_path}/out")
    initial_rows = [
        update(1, 2, "A", severity=1),
        update(2, 1, None, severity=4),
        update(3, 2, None, severity=1),
    ]
    batches = [
        (initial_rows * 2, [(2019, 1, 2)]),
        (
            [
                update(10 + severity, 3, "A", severity=severity)
                for severity in (2, 4, 3)
            ],
            [(2019, 1, 1), (2019, 4, 1)],
        ),
        ([*initial_rows, update(20, 1, "A", severity=2)], [(2019, 1, 1), (2019, 4, 1)]),
        ([], [(2019, 1, 1), (2019, 4, 1)]),
        (
            [update(14, 3, "A", severity=4), update(21, 4, None, start_time="never")],
            [(2019, 4, 1)],
        ),
        ([update(22, 5, "A", severity=None), update(23, 5, "", start_time=None)], []),
        (
            [update(24, 6, "A", severity=1), update(25, 6, None, severity=1)],
            [(2019, 1, 2)],
        ),
    ]
    for rows, expected in batches:
        write_table(input_dir, rows, schema)
        assert_same_rows(
            job.drain(read_parquet_stream(spark, str(input_dir), schema)), expected
        )


def test_update_with_null_timestamp_or_id_is_treated_as_latest(spark, tmp_path):
    rows = [
        update(1, 1, "A", severity=1) | {"updated_at": None},
        update(2, 2, "A", severity=2),
    ]
    rows += [update(None, 1, "B", severity=3), update(3, 1, "B", severity=4)]
    write_table(
        tmp_path / "accident_updates.parquet", rows, SCHEMAS["accident_updates"]
    )
    assert_same_rows(
        streams.stream_severity_by_year(spark, str(tmp_path)),
        [(2019, 1, 1), (2019, 3, 1)],
    )


def test_count_updates_use_one_shuffle_no_python_udfs_and_bounded_state(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["accident_updates"]
    job = SeverityByYearJob(spark, f"{tmp_path}/out")
    write_table(
        input_dir,
        [update(i, 1, "A", severity=i % 7) for i in range(1000)],
        schema,
        n_files=4,
    )
    query = job.start(read_parquet_stream(spark, str(input_dir), schema, max_bytes=1))
    query.awaitTermination()
    assert_same_rows(job.read(), [(2019, 999 % 7, 1)])

    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)

    def get_state_size(operator_id: int, batch_id: int) -> int:
        reader = spark.read.format("statestore").options(
            operatorId=operator_id, batchId=batch_id
        )
        [(buffer,)] = reader.load(f"{job.path}/checkpoint").select("value.*").collect()
        return len(buffer)

    assert all(
        get_state_size(operator_id, 3) == get_state_size(operator_id, 1) < 500
        for operator_id in (0, 1)
    )


def test_old_batches_are_read_from_compacted_files_without_loss_or_duplicates(
    spark, tmp_path
):
    log = BatchLog(spark, f"{tmp_path}/rows", batches_per_pack=3)
    expected = []
    assert log.read("id bigint").isEmpty()
    for batch_id, n_rows in enumerate([2, 0, 1, 3, 1, 2, 1, 2]):
        batch_df = spark.range(10 * batch_id, 10 * batch_id + n_rows, numPartitions=1)
        expected += batch_df.collect()
        if batch_id == 3:
            # Simulate a crash between writing a batch and running the compaction it triggers.
            log.batches.write_once(batch_id, batch_df)
            assert_same_rows(log.read(batch_df.schema), expected)
        log.append(batch_id, batch_df)
        log.append(batch_id, batch_df)
        assert_same_rows(log.read(batch_df.schema), expected)

    scanned_dirs = {
        re.search("/rows/(.*)/", path)[1] for path in log.read("id bigint").inputFiles()
    }
    assert scanned_dirs == {
        "_packed/version=2",
        "_packed/version=5",
        "version=6",
        "version=7",
    }
    assert_same_rows(spark.read.parquet(log.path).select("id"), expected)


def test_each_update_is_scored_or_quarantined_without_retraining(
    spark, tmp_path, awkward_dir
):
    input_dir = tmp_path / "in [box]"
    schema = SCHEMAS["accident_updates"]
    history_df = read_table(spark, awkward_dir, "accidents")
    updates = generate_edge_case_tables()["accident_updates"]
    input_dir.mkdir()
    job = PredictSeverityJob(spark, f"{tmp_path}/out", history_df, seed=1)
    assert job.drain(read_parquet_stream(spark, str(input_dir), schema)).isEmpty()
    model_snapshot = snapshot(tmp_path / "out/model")

    write_table(input_dir, updates, schema)
    write_table(
        input_dir,
        [row | {"update_id": row["update_id"] + 1000} for row in updates],
        schema,
    )
    job = PredictSeverityJob(spark, f"{tmp_path}/out", history_df.limit(5), seed=2)
    predictions_df = job.drain(
        read_parquet_stream(spark, str(input_dir), schema, max_bytes=1)
    )
    assert (
        snapshot(tmp_path / "out/model") == model_snapshot
        and len(job.rows.batches.versions()) == 2
    )

    label_by_id = dict(predictions_df.select("update_id", "predicted_label").collect())
    valid_ids = run_duckdb(awkward_dir, streams_sql.STREAM_PREPARE_ACCIDENTS)[
        "update_id"
    ].to_pylist()
    assert len(label_by_id) == 2 * len(valid_ids) and all(
        label_by_id[i] == label_by_id[i + 1000] for i in valid_ids
    )
    n_distinct = len({row["update_id"] for row in updates})
    assert spark.read.parquet(job.quarantine.path).count() == 2 * (
        n_distinct - len(valid_ids)
    )


def test_streaming_predictions_beat_majority_class_baseline(spark, data_root):
    predictions = (
        streams.stream_predict_severity(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    baseline = predictions.label.value_counts(normalize=True).max()
    assert (
        baseline + 0.02
        <= (predictions.label == predictions.predicted_label).mean()
        < 0.9
    )


def test_running_stream_scores_text_files_regardless_of_modification_time(
    spark, tmp_path
):
    # Synthetic report for a model whose margin equals the first feature.
    report = "Seed used: 1\nCoefficients: (41,[0],[1.0])\nIntercept: 0\nArea Under ROC: 1\nTime taken(ms): 1"
    job = ScoreLinesJob(
        spark,
        f"{tmp_path}/out",
        create_local_dataframe(spark, [(1, report)], SCHEMAS["run_reports"]),
    )
    (tmp_path / "inbox").mkdir()
    original_conf = dict(spark.conf.getAll)
    query = job.start(
        read_text_stream(spark, f"{tmp_path}/inbox"), every="200 milliseconds"
    )
    try:
        for filename, first_feature in (("a.csv", -1), ("b.csv", 0)):
            (tmp_path / filename).write_text(
                f"{first_feature},{'0,' * 40}normal\n" * 2 + "junk\n"
            )
            if filename == "b.csv":
                os.utime(tmp_path / filename, (OLD_TIMESTAMP, OLD_TIMESTAMP))
            (tmp_path / filename).rename(tmp_path / "inbox" / filename)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("predicted_label"), [(0,), (0,), (1,), (1,)])
    assert job.read().select("line_id").distinct().count() == 4
    assert_same_rows(
        spark.read.parquet(job.quarantine.path).select("line_no", "line"),
        [(3, "junk")] * 2,
    )
    assert dict(spark.conf.getAll) == original_conf
