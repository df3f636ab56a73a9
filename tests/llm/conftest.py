"""Shared fixtures for the corpus tests."""

import pytest


@pytest.fixture
def in_small_batches(configure, as_if_large):
    """Force large-table query plans and small Arrow batches, so that each task processes several batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
