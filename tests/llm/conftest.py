"""Use fewer shuffle partitions for the corpus tests, whose many small jobs are dominated by per-task overhead."""

import pytest

from tests.helpers import spark_settings


@pytest.fixture(scope="module", autouse=True)
def narrow_shuffles(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
