"""Tests for queries that depend on fitted models: output schemas, invariants and test-label leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from holdfast.queries import models, profiling, streams
from tests.support import brute_force
from tests.support.compare import assert_same_table, to_pandas_by_member, run_sql

PROBABILITY_COLUMNS = ["prob_if_ignored", "prob_if_called"]


@pytest.fixture(scope="module")
def members(small_dir):
    """Return reference features for all members, computed without Spark."""
    return brute_force.feature_table(small_dir)


@pytest.fixture(scope="module")
def flipped_dir(small_dir, tmp_path_factory):
    """Return a copy of the small warehouse with churn and outreach flipped outside the training split."""
    data_dir = tmp_path_factory.mktemp("flipped")
    for table_path in Path(small_dir).glob("*.parquet"):
        if table_path.stem != "churn_labels":
            (data_dir / table_path.name).symlink_to(table_path)
    flip_exprs = ", ".join(
        f"if(split = 'train', {name}, 1 - {name}) AS {name}"
        for name in ("churn", "outreach")
    )
    flipped_labels = run_sql(
        small_dir, f"SELECT * REPLACE ({flip_exprs}) FROM churn_labels"
    )
    pq.write_table(flipped_labels, data_dir / "churn_labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def standard_scores(spark, small_dir):
    return to_pandas_by_member(models.uplift_scores(spark, small_dir))


def _assert_valid_scores(scores):
    assert scores[PROBABILITY_COLUMNS].stack().between(0, 1).all()
    assert scores.uplift_score.equals(scores.prob_if_ignored - scores.prob_if_called)


def test_churn_probabilities_ignore_test_labels(spark, small_dir, flipped_dir, members):
    result = models.churn_probability(spark, small_dir)
    scored = to_pandas_by_member(result)
    assert result.dtypes[1:] == [("churn_prob", "double"), ("prediction", "int")]
    assert (
        scored.index.equals(members.index[members.split == "test"])
        and scored.churn_prob.between(0, 1).all()
    )
    assert (scored.prediction == (scored.churn_prob > 0.5)).all()
    assert_same_table(models.churn_probability(spark, flipped_dir), result)


def test_importances_list_all_features_with_unescaped_category_names(spark, odd_dir):
    feature_names = [
        name.replace("U+0130", "İ")
        for name in brute_force.feature_table(odd_dir).columns[3:]
    ]
    arm_importances = models.arm_importances(spark, odd_dir).toPandas()
    assert "claim_cat_İ" in feature_names and set(arm_importances.arm) == {
        "control",
        "treated",
    }
    for importances in (
        models.feature_importances(spark, odd_dir).toPandas(),
        *(group for _, group in arm_importances.groupby("arm")),
    ):
        ranked = importances.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert sorted(importances.feature) == sorted(
            feature_names
        ) and ranked.position.tolist() == list(range(1, len(feature_names) + 1))
        assert (
            importances.importance.min() >= 0
            and importances.importance.sum() == pytest.approx(1)
        )


def test_class_means_are_computed_on_training_split(spark, small_dir, members):
    expected = (
        members[members.split == "train"].drop(columns="split").groupby("churn").mean()
    )
    actual = (
        profiling.class_feature_means(spark, small_dir).toPandas().set_index("feature")
    )
    assert sorted(actual.index) == sorted(expected.columns)
    np.testing.assert_allclose(
        actual.loc[expected.columns].filter(like="mean"), expected.T, atol=1e-8
    )


def test_out_of_fold_results_cover_each_training_member_once(spark, small_dir, members):
    train = members[members.split == "train"]
    scores = to_pandas_by_member(models.out_of_fold_scores(spark, small_dir))
    assert scores.columns.tolist() == ["churn", "fold", "churn_prob"]
    assert scores.churn.to_dict() == train.churn.to_dict()
    assert set(scores.fold) == set(range(5))
    assert np.ptp(pd.crosstab(scores.churn, scores.fold).values, axis=1).max() <= 1

    folds = models.cross_validated_auc(spark, small_dir).toPandas()
    assert folds.fold.tolist() == [0, 1, 2]
    assert (folds.members.sum(), folds.churners.sum()) == (len(train), sum(train.churn))
    np.testing.assert_allclose(folds.mean_auc, folds.auc.mean())


def test_mean_calibrated_probability_matches_churn_rate_per_arm(
    spark, small_dir, members
):
    scores = to_pandas_by_member(models.calibrated_uplift_scores(spark, small_dir))
    _assert_valid_scores(scores)
    assert scores.split.to_dict() == members.split[members.split != "pilot"].to_dict()
    for outreach, column in enumerate(PROBABILITY_COLUMNS):
        arm = members[(members.split == "train") & (members.outreach == outreach)]
        assert scores[column][arm.index].mean() == pytest.approx(
            arm.churn.mean(), abs=0.02
        )


def test_streaming_scores_match_batch_scores_regardless_of_test_labels(
    spark, flipped_dir, standard_scores
):
    streamed = to_pandas_by_member(streams.stream_uplift_scoring(spark, flipped_dir))
    assert streamed.pop("worth_calling").equals(100 * streamed.uplift_score > 5)
    pd.testing.assert_frame_equal(streamed, standard_scores)
