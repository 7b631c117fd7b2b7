"""Fixtures for the `sf0.001` corpus extended with edge-case documents."""

import pytest

from hayari import workspace
from tests.llm.corpora import EDGE_CASE_ROWS, write_corpus
from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def documents(data_root) -> list[dict]:
    edge_cases = [
        row | {"doc_id": row["doc_id"] - 1000, "source": None} for row in EDGE_CASE_ROWS
    ]
    return read_rows(data_root / "sf0.001", "documents") + edge_cases


@pytest.fixture(scope="session")
def corpus_dir(documents, data_root, tmp_path_factory) -> str:
    labels = read_rows(data_root / "sf0.001", "labels")
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus where both join sides are large."""
    monkeypatch.setattr(workspace, "MAX_LOOKUP_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
