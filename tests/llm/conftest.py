import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import make_documents_df, edge_case_rows, with_conflicting_columns
from wardhouse.sources.scratch import materialize


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    return materialize(
        with_conflicting_columns(
            make_documents_df(spark, edge_case_rows())
        ).repartition(3)
    )


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return make_documents_df(spark, [])
