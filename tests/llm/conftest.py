"""Fixtures that load the sample corpus as rows keyed by ``doc_id``."""

import pyarrow.parquet as pq
import pytest

from tests.support.tables import index_by_key


@pytest.fixture(scope="session")
def sample_documents(sample) -> dict[int, dict]:
    return index_by_key(
        pq.read_table(f"{sample}/documents.parquet").to_pylist(), "doc_id"
    )


@pytest.fixture(scope="session")
def sample_labels(sample) -> dict[int, dict]:
    return index_by_key(pq.read_table(f"{sample}/labels.parquet").to_pylist(), "doc_id")
