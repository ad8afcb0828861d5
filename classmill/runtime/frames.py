"""Helpers for scoped caching and for creating and rendering small DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lineage is preserved, so lost partitions can be recomputed."""
    if not frame.is_cached:
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of model parameters or metrics, using Arrow to avoid starting Python workers.

    Each row is either a sequence in schema order or a dictionary, where missing keys become null.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def render_table(df: DataFrame) -> str:
    """Collect a small DataFrame and format it as aligned text for logs and preview files."""
    cells = [df.columns, *([str(value) for value in row] for row in df.collect())]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "".join(
        "  ".join(map(str.ljust, line, widths)).rstrip() + "\n" for line in cells
    )
