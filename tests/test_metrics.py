"""Tests for classifier metrics against hand-computed cases and a pairwise AUC reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.operators import metrics
from holdfast.queries import evaluation
from tests.support.brute_force import pairwise_auc
from tests.support.compare import assert_same_table, run_sql, collect_tuples

SCORED_SCHEMA = "churn_prob double, churn int"


def test_auc_gives_half_credit_to_tied_scores(table):
    scored = table(
        SCORED_SCHEMA,
        (0.9, 1),
        (0.8, 1),
        (0.8, 0),
        (0.3, 0),
        (0.1, 0),
        (float("nan"), 1),
        (0.7, None),
        (0.7, 2),
    )
    assert collect_tuples(metrics.roc_auc(scored)) == [(2, 3, pytest.approx(11 / 12))]
    assert collect_tuples(metrics.best_f1_threshold(scored)) == [(0.8, 2, 1, 0, 0.8)]


def test_f1_tie_selects_lowest_threshold(table):
    scored = table(SCORED_SCHEMA, (0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1))
    assert metrics.best_f1_threshold(scored).first().threshold == 0.3


def test_auc_is_null_and_recall_is_one_without_churners(table):
    scored = table(SCORED_SCHEMA, (0.2, 0), (0.6, 0))
    assert (
        collect_tuples(metrics.roc_auc(scored))
        == collect_tuples(metrics.approx_roc_auc(scored))
        == [(0, 2, None)]
    )
    assert collect_tuples(metrics.precision_recall_curve(scored)) == [
        (0.2, 2, 0, 0.0, 1.0),
        (0.6, 1, 0, 0.0, 1.0),
    ]
    assert collect_tuples(metrics.best_f1_threshold(scored)) == [(0.2, 0, 2, 0, 0.0)]


def test_classification_report_includes_row_for_absent_class(table):
    report = metrics.classification_report(
        table(SCORED_SCHEMA, (0.2, 0), (0.5, 0)), metrics.predict_at(0.5)
    )
    assert collect_tuples(report) == [
        ("accuracy", 0.5, 0.5, 0.5, 2),
        ("churn", 0.0, 0.0, 0.0, 0),
        ("macro_avg", 0.5, 0.25, pytest.approx(1 / 3), 2),
        ("no_churn", 1.0, 0.5, pytest.approx(2 / 3), 2),
        ("weighted_avg", 1.0, 0.5, pytest.approx(2 / 3), 2),
    ]


@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([-0.0, 0.0, 0.5]) | st.floats(0, 1), st.integers(0, 1)
        ),
        min_size=20,
    )
)
def test_auc_matches_pairwise_reference(table, as_if_large, rows):
    assert metrics.roc_auc(table(SCORED_SCHEMA, *rows)).first().auc == pytest.approx(
        pairwise_auc(*zip(*rows))
    )


def test_approximate_auc_matches_exact_for_clustered_and_tied_scores(spark):
    base_df = spark.range(60_000).selectExpr(
        "int(rand(1) < 0.1) AS churn", "randn(2) AS noise"
    )
    scored = base_df.selectExpr(
        "churn",
        """stack(3, 'spread', noise + churn, 'crowded', 0.5D + 1e-12 * (noise + churn),
                 'tied', if(abs(noise) < 1, 0D, noise + churn)) AS (model, churn_prob)""",
    )
    assert_same_table(
        metrics.approx_roc_auc(scored, ["model"]),
        metrics.roc_auc(scored, ["model"]),
        0.001,
    )


def test_approximate_auc_matches_sql_on_edge_case_tables(spark, odd_dir):
    assert_same_table(
        evaluation.approx_roc_auc(spark, odd_dir),
        run_sql(odd_dir, evaluation.ROC_AUC_SQL),
        0.001,
    )


def test_comparison_without_baseline_has_null_baseline_metrics(table):
    scored = table(
        f"model string, {SCORED_SCHEMA}", ("b", 0.9, 1), ("b", 0.1, 0), ("a", 0.9, 1)
    )
    comparison = metrics.compare_models(scored).toPandas().sort_values("position")
    assert comparison.model.tolist() == ["b", "a"]
    assert np.all(comparison.filter(like="baseline").isna())
