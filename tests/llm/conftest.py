from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")
