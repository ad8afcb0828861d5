"""Test that stored tables reach the same state regardless of how updates are batched, replayed or interrupted."""

import math

import pytest

from classmill.plans.accident_store import AccidentTable, AirportMonthMeans
from classmill.queries.accident_loading_sql import (
    MERGE_ACCIDENT_UPDATES,
    REFRESH_AIRPORT_MONTH_MEANS,
)
from classmill.runtime import files
from classmill.runtime.frames import create_local_dataframe
from classmill.sources.keyed_table import KeyedTable
from classmill.sources.tables import read_table
from tests.awkward_tables import make_accident, update, write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, snapshot, stopping_at


@pytest.fixture
def accidents(spark, awkward_dir):
    return read_table(spark, awkward_dir, "accidents")


@pytest.fixture
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "accident_updates")


@pytest.mark.parametrize(
    "store, sql",
    [
        (AccidentTable, MERGE_ACCIDENT_UPDATES),
        (AirportMonthMeans, REFRESH_AIRPORT_MONTH_MEANS),
    ],
    ids=["records", "means"],
)
def test_apply_is_idempotent_with_overlapping_batches_and_failure_between_writes(
    tmp_path, awkward_dir, accidents, updates, store, sql
):
    store(accidents, str(tmp_path)).apply(updates.where("update_id >= 150"))
    with stopping_at(KeyedTable, "merge", after=True):
        store(accidents, str(tmp_path)).apply(updates.where("update_id < 70"))
    reopened_store = store(accidents, str(tmp_path))
    reopened_store.apply(updates.where("update_id BETWEEN 60 AND 170"))
    assert_matches_sql(reopened_store.read(), awkward_dir, sql)

    files_before = snapshot(tmp_path)
    reopened_store.apply(updates)
    assert snapshot(tmp_path) == files_before


@pytest.mark.parametrize("store", [AccidentTable, AirportMonthMeans])
def test_store_rejects_different_source_table(spark, tmp_path, store):
    source_dir, other_source_dir = (
        write_tables(tmp_path / city, accidents=[make_accident("A-1", city=city)])
        for city in ("a", "longer")
    )
    store(read_table(spark, source_dir, "accidents"), f"{tmp_path}/store")
    with pytest.raises(FileExistsError, match="other input"):
        store(read_table(spark, other_source_dir, "accidents"), f"{tmp_path}/store")


def test_interrupted_merge_preserves_previous_version(tmp_path, accidents, updates):
    table = AccidentTable(accidents, str(tmp_path))
    table.apply(updates.where("update_id < 50"))
    rows_before = table.read().toArrow()
    with stopping_at(files, "move"):
        table.apply(updates)
    assert_same_rows(table.read(), rows_before)


def test_updates_remove_corrected_outlier_from_mean_and_drop_empty_group(
    spark, tmp_path
):
    tables_dir = write_tables(
        tmp_path,
        accidents=[
            make_accident("A-1", temperature_f=0.1),
            make_accident("A-2", temperature_f=math.inf),
            make_accident("A-3", airport_code="QB"),
        ],
        accident_updates=[
            update(1, 1, "A-2", temperature_f=0.3),
            update(2, 1, "A-3", airport_code=None),
        ],
    )
    means = AirportMonthMeans(
        read_table(spark, tables_dir, "accidents"), f"{tmp_path}/means"
    )
    columns = ("airport_code", "n_rows", "temperature_f")
    assert_same_rows(
        means.read().select(*columns), [("QA", 2, math.inf), ("QB", 1, 1.0)]
    )
    means.apply(read_table(spark, tables_dir, "accident_updates"))
    assert_same_rows(means.read().select(*columns), [("QA", 2, 0.2)])


def test_upsert_compacts_small_change_sets_and_snapshots_after_large_ones(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k int, v int", max_change_sets=2)
    expected = {}
    assert table.read().isEmpty()
    steps = [
        (range(100), {"changes/version=0"}),
        ([1, 200], {"snapshots/version=1"}),
        ([2, 200], {"snapshots/version=1", "changes/version=2"}),
        ([3, 200], {"snapshots/version=1", "folded/version=3"}),
        ([2], {"snapshots/version=1", "folded/version=3", "changes/version=4"}),
        ([4], {"snapshots/version=1", "folded/version=5"}),
        (
            range(50, 150),
            {"snapshots/version=1", "folded/version=5", "changes/version=6"},
        ),
        ([], {"snapshots/version=7"}),
    ]
    for version, (keys, expected_input_dirs) in enumerate(steps):
        batch = dict.fromkeys(keys, version)
        expected |= batch
        assert table.upsert(
            create_local_dataframe(spark, batch.items(), table.schema), version
        )
        current_df = table.read()
        assert_same_rows(current_df, expected.items())
        assert {
            "/".join(path.split("/")[-3:-1]) for path in current_df.inputFiles()
        } == expected_input_dirs
    assert not table.upsert(create_local_dataframe(spark, [(1, -1)], table.schema), 7)
