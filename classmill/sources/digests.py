"""Input fingerprints that let a resumed job detect whether its input has changed."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def content_digest(df: DataFrame) -> str:
    """Return the row count and an order-independent checksum of the values, computed in one scan."""
    n_rows, checksum = df.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(20, 0)))"
    ).first()
    return f"{n_rows} rows with checksum {checksum}"


def file_digest(df: DataFrame) -> str:
    """Compute a digest from each row's source file name, size and modification time, without reading column data.

    Falls back to ``content_digest`` if the DataFrame is not read directly from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return content_digest(df)
    return content_digest(
        df.select(
            metadata.file_name, metadata.file_size, metadata.file_modification_time
        )
    )
