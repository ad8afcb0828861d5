"""Test output publishing, scratch directories, session configuration and concurrency."""

import threading
from contextlib import ExitStack
from pathlib import Path
from unittest import mock

import pytest

from classmill.runtime import files
from classmill.runtime.parallel import map_concurrently
from classmill.runtime.scratch import (
    SHARED_DIR_SETTING,
    cleanup_scratch,
    scratch_path,
    get_shared_dir,
)
from classmill.runtime.session import session_defaults
from tests.helpers import Stop


def make_fake_session(master: str, conf: dict):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_list_names_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a, b"
    assert files.list_names(spark, str(directory)) == []
    directory.mkdir()
    assert files.list_names(spark, str(directory)) == []
    names = ["version=1", "x,y", "{z} 100%"]
    for name in names:
        (directory / name).mkdir()
    assert sorted(files.list_names(spark, str(directory))) == names


def test_failed_publish_removes_only_staging_dir(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/kept.txt", "caf\u00e9")
    with pytest.raises(Stop), files.publishing(spark, f"{tmp_path}/out") as staging_dir:
        files.write_text(spark, f"{staging_dir}/part.txt", "half")
        raise Stop
    assert files.list_names(spark, str(tmp_path)) == ["kept.txt"]
    assert files.read_text(spark, f"{tmp_path}/kept.txt") == "caf\u00e9"


def test_publish_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    with pytest.raises(FileExistsError), files.publishing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/slow.txt", "")
        files.write_text(spark, f"{tmp_path}/out/fast.txt", "")
    assert files.list_names(spark, f"{tmp_path}/out") == ["fast.txt"]


def test_cleanup_scratch_preserves_shared_dir(spark):
    path = scratch_path(spark, "note")
    files.write_text(spark, path, "")
    cleanup_scratch(spark)
    assert files.exists(spark, get_shared_dir(spark)) and not files.exists(spark, path)


def test_cluster_uses_shared_dir_without_local_fallback():
    cluster_session = make_fake_session("yarn", {SHARED_DIR_SETTING: "hdfs:///shared/"})
    assert scratch_path(cluster_session, "x").startswith("hdfs:///shared/classmill-")
    assert Path(get_shared_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_fake_session("yarn", {}))


def test_session_defaults_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with session_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_workers_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def worker(item: int) -> tuple:
        barrier.wait()
        return item, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "roads")
    try:
        assert map_concurrently(spark, worker, [1, 2]) == [(1, "roads"), (2, "roads")]
    finally:
        sc.setLocalProperty("team", None)


def test_replace_updates_only_staged_entries_and_archives_previous_versions(
    spark, tmp_path
):
    def publish(**entries):
        with files.replacing(spark, str(tmp_path)) as staging_dir:
            for name, text in entries.items():
                files.write_text(spark, f"{staging_dir}/{name}", text)

    publish(a="1", b="1")
    publish(a="2")
    publish(a="3")
    names = ("a", "b", "_earlier/0/a", "_earlier/1/a")
    assert [(tmp_path / name).read_text() for name in names] == ["3", "1", "1", "2"]


def test_replace_rolls_back_on_partial_failure(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/a", "old")
    original_move = files.move

    def fail_on_staged_move(session, source, destination):
        if "_draft" in source:
            raise Stop
        original_move(session, source, destination)

    with pytest.raises(Stop), ExitStack() as patches, files.replacing(
        spark, str(tmp_path)
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/a", "new")
        patches.enter_context(mock.patch.object(files, "move", fail_on_staged_move))
    assert (tmp_path / "a").read_text() == "old"
