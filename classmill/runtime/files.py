"""Directory listing, small text file I/O and atomic writes on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

EARLIER = "_earlier"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting previous output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is never overwritten")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; none if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Streams create thousands of directories, so fetch one ``{path,path}`` string to avoid a Py4J call per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = posixpath.dirname(paths[0].toString())
    return f",{listing[1:-1]}".split(f",{parent}/")[1:]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, which must not already exist."""
    raise_if_exists(spark, destination)
    file_system, destination_path = resolve_path(spark, destination)
    file_system.mkdirs(file_system.makeQualified(destination_path).getParent())
    if not file_system.rename(resolve_path(spark, source)[1], destination_path):
        raise OSError(f"could not rename {source} to {destination}")


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path in ``folder`` that Spark readers ignore, and clean it up on exit."""
    staging_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    try:
        yield staging_path
    finally:
        file_system, hadoop_path = resolve_path(spark, staging_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it to ``path`` with a single rename if the block succeeds.

    Published output is therefore always complete, so a restarted job only needs to check that it exists.
    """
    raise_if_exists(spark, path)
    with drafting(spark, posixpath.dirname(path.rstrip("/"))) as staging_path:
        yield staging_path
        move(spark, staging_path, path)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory whose entries replace those of the same name in ``folder`` if the block succeeds.

    Replaced entries are never deleted: they are archived under ``_earlier/N``, which Spark readers ignore. Existing
    entries are unchanged until the block exits, then each is swapped using two renames.
    """
    with drafting(spark, folder) as staging_dir:
        yield staging_dir
        archive_dir = posixpath.join(folder, EARLIER)
        version = 1 + max(
            (int(name) for name in list_names(spark, archive_dir) if name.isdigit()),
            default=-1,
        )
        for name in sorted(list_names(spark, staging_dir)):
            target_path, backup_path = (
                posixpath.join(folder, name),
                f"{archive_dir}/{version}/{name}",
            )
            if exists(spark, target_path):
                move(spark, target_path, backup_path)
            try:
                move(spark, f"{staging_dir}/{name}", target_path)
            finally:
                if not exists(spark, target_path) and exists(spark, backup_path):
                    move(spark, backup_path, target_path)


def write_or_verify_marker(spark: SparkSession, path: str, description: str) -> None:
    """Write a marker file describing its directory, or raise ``FileExistsError`` if an existing marker differs."""
    if not exists(spark, path):
        write_text(spark, path, description)
    elif read_text(spark, path) != description:
        raise FileExistsError(
            f"{posixpath.dirname(path)} was made from other settings or other input; see {path}"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    with publishing(spark, path) as staging_path:
        file_system, hadoop_path = resolve_path(spark, staging_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
