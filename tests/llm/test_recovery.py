"""Tests that operators return the same rows after losing shuffle output, as happens on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from classmill.llm import queries
from classmill.operators.lookup import BROADCAST_SETTING
from tests.helpers import assert_same_rows, collect_sorted_rows, spark_settings


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle map output whenever a job starts. Yields the set of affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    affected_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.001):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_documents,
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.chat_perspectives,
        queries.personal_data,
        queries.near_duplicate_components,
        queries.repeated_substrings,
        queries.url_verdicts,
        queries.page_texts,
    ],
    ids=lambda query: query.__name__,
)
def test_shuffle_output_loss_and_salted_joins_do_not_change_results(
    spark, data_root, query
):
    tables_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(query(spark, tables_dir))
    with spark_settings(spark, {BROADCAST_SETTING: "0"}), losing_shuffle_output(
        spark
    ) as affected_job_ids:
        actual = collect_sorted_rows(query(spark, tables_dir))
    assert affected_job_ids
    assert_same_rows(actual, expected)
