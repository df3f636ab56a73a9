"""Test that corpus queries return the same rows when all executor state is lost between two reads."""

import pytest

from holdfast.llm import queries
from tests.support.compare import collect_tuples
from tests.support.failures import simulate_executor_loss

QUERIES = [
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.length_bucket_batches,
    queries.simhash_classes,
    queries.substring_dedup,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_executor_loss(
    spark, small_dir, as_if_large, query
):
    result = query(spark, small_dir)
    before = collect_tuples(result)
    simulate_executor_loss(spark)
    assert before and collect_tuples(result) == before
