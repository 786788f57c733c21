import pytest

from callsight.llm.vocabulary import read_ranks
from callsight.session import session_settings
from tests.support import read_table_rows


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
