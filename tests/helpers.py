"""Test helpers for table comparison, DuckDB queries, temporary patching and fault injection."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def run_duckdb(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def recorded_writes():
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_physical_plan(df, "formatted"))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def snapshot(directory: Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class Stop(Exception):
    """Simulates a job being killed."""


@contextmanager
def stopping_at(target, name: str, after: bool = False):
    """Inject a failure when a function is called, or just after it returns, and assert that the block raises it."""
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stop("stopped for the test")

    with mock.patch.object(target, name, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def spark_settings(spark, settings: dict):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
