import pytest

from tests.llm.corpora import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_tables", "empty_tables", "data_dir"])
def tables(request):
    """Run a test against edge-case rows, empty tables and the stored corpus."""
    return request.getfixturevalue(request.param)
