"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
