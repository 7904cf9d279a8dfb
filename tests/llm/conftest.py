import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """`corpora.EDGE_CASE_DOCS` with extra columns whose names collide with the operators' internal columns."""
    return corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.EDGE_CASE_DOCS)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return corpora.create_documents_df(spark, [])
