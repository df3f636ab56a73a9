"""Test that results based on sampled range partition boundaries or row positions are unchanged after executor loss."""

import pytest

from holdfast.queries import backtests, content, evaluation, models, targeting
from tests.support.compare import collect_tuples
from tests.support.failures import simulate_executor_loss

QUERIES = [
    backtests.qini_curve,
    backtests.uplift_deciles,
    content.favorite_page,
    evaluation.precision_recall_curve,
    evaluation.roc_auc,
    models.stratified_folds,
    targeting.profit_curve,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_recomputed_stages_return_same_rows(spark, odd_dir, as_if_large, query):
    result_df = query(spark, odd_dir)
    rows_before_loss = collect_tuples(result_df)
    simulate_executor_loss(spark)
    assert rows_before_loss and collect_tuples(result_df) == rows_before_loss
