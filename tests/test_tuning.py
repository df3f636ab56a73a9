"""Test fold assignment, cross-validation, training resource limits and hyperparameter search."""

import threading
import time
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from holdfast.concurrency import run_with_capacity_limit
from holdfast.functions.columns import seeded_uniform
from holdfast.operators import forest, search, validation
from holdfast.operators.forest import ChurnForest, ForestSettings
from holdfast.operators.search import SearchSpace, Trial
from holdfast.queries import models
from holdfast.sources.workspace import checkpoint
from tests.support.brute_force import pairwise_auc
from tests.support.compare import to_pandas_by_member, collect_tuples


@pytest.fixture(scope="module")
def members(spark):
    """Return synthetic members whose churn label depends on `signal` and is independent of `noise`."""
    df = spark.range(900, numPartitions=2).selectExpr(
        "id AS member_id", "rand(1) AS signal", "rand(200) AS noise"
    )
    return checkpoint(df.selectExpr("*", "int(rand(30000) < signal * signal) AS churn"))


@pytest.mark.parametrize("warehouse", ["medium_dir", "odd_dir"])
def test_folds_are_stratified_and_shuffled(spark, request, warehouse):
    folds = to_pandas_by_member(
        models.stratified_folds(spark, request.getfixturevalue(warehouse))
    )
    assert set(folds.churn) == {0, 1}
    for column, num_folds in {"search_fold": 3, "threshold_fold": 5}.items():
        fold_sizes = pd.crosstab(folds.churn, folds[column])
        assert fold_sizes.columns.tolist() == list(range(num_folds))
        assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert set(folds[folds.churn == 0].search_fold.diff().dropna() % 3) == {0, 1, 2}


def test_folds_depend_on_seed_but_not_partitioning(members, as_if_large):
    def assign_folds(df, seed):
        return collect_tuples(validation.with_folds(df, {"fold": 3}, seed))

    assert (
        assign_folds(members, 1)
        == assign_folds(members.repartition(5), 1)
        != assign_folds(members, 2)
    )


def test_out_of_fold_scores_have_no_training_leakage(members):
    overfit_settings = ForestSettings(n_trees=5, max_depth=10, max_bins=256)
    in_sample = to_pandas_by_member(
        ChurnForest.fit(members, ["noise"], overfit_settings).with_probability(members)
    )
    out_of_fold = to_pandas_by_member(
        validation.out_of_fold_scores(members, ["noise"], overfit_settings)
    )
    assert out_of_fold.index.tolist() == list(range(900))
    assert pairwise_auc(in_sample.churn_prob, in_sample.churn) > 0.7
    assert pairwise_auc(out_of_fold.churn_prob, out_of_fold.churn) == pytest.approx(
        0.5, abs=0.07
    )


def test_cross_validation_reports_auc_per_held_out_fold(members):
    settings = ForestSettings(n_trees=5, max_depth=2)
    folds = to_pandas_by_member(
        validation.out_of_fold_scores(members, ["signal"], settings, folds=3)
    ).groupby("fold")
    expected = [
        (fold, len(rows), rows.churn.sum(), pairwise_auc(rows.churn_prob, rows.churn))
        for fold, rows in folds
    ]
    mean_auc = np.mean([row[-1] for row in expected])
    assert mean_auc > 0.8
    np.testing.assert_allclose(
        collect_tuples(validation.cross_validated_auc(members, ["signal"], settings)),
        [(*row, mean_auc) for row in expected],
    )


def test_search_fits_each_trial_on_all_folds_and_matches_cross_validated_auc(
    members, monkeypatch
):
    original_fit = ChurnForest.fit
    fitted_settings = []
    features = ["signal", "noise"]
    monkeypatch.setattr(
        ChurnForest,
        "fit",
        lambda *args: fitted_settings.append(args[2]) or original_fit(*args),
    )
    space = SearchSpace(n_trees=(4, 12), max_depth=(1, 4))
    trials = search.search_settings(members, features, 4, space, ForestSettings(seed=3))
    assert len(fitted_settings) == 3 * 4 and all(
        fitted_settings.count(trial.settings) == 3 for trial in trials
    )
    assert (
        trials[2].mean_auc
        == validation.cross_validated_auc(members, features, trials[2].settings)
        .first()
        .mean_auc
    )


@pytest.mark.parametrize("n_trials", [30, 40])
def test_trials_cover_joint_search_space_and_are_deterministic_per_seed(n_trials):
    space = SearchSpace()
    samples = pd.DataFrame(space.draw(n_trials))[
        ["n_trees", "max_depth", "min_leaf", "max_features"]
    ]
    assert (
        samples.n_trees.between(100, 500).all()
        and samples.n_trees.nunique() > n_trials - 3
    )
    assert set(samples.max_depth) == set(range(4, 16)) and set(samples.min_leaf) == set(
        range(2, 11)
    )
    region_keys = [samples.n_trees > 300, samples.max_depth > 9, samples.max_features]
    assert samples.groupby(region_keys).ngroups == 8
    assert space.draw(n_trials) == space.draw(n_trials)
    assert [
        settings.n_trees for settings in space.draw(n_trials, ForestSettings(seed=1))
    ] != samples.n_trees.tolist()


def test_max_training_rows_preserves_class_ratio_and_scores_all_members(members):
    capped_settings = ForestSettings(n_trees=5, max_depth=2, max_training_rows=100)
    input_dfs = (members, members.repartition(5))
    sample_df, repartitioned_sample_df = (
        forest._build_training_set(df, ["signal"], capped_settings, "churn")
        for df in input_dfs
    )
    churn_count = members.where("churn = 1").count()
    assert sample_df.count() == 100 and sample_df.where("label = 1").count() == round(
        churn_count / 9
    )
    assert sample_df.collect() == repartitioned_sample_df.collect()
    scored = to_pandas_by_member(
        validation.out_of_fold_scores(members, ["signal"], capped_settings, folds=3)
    )
    assert len(scored) == 900 and pairwise_auc(scored.churn_prob, scored.churn) > 0.75


@pytest.mark.parametrize(
    "member_id", ["id", "id % 14"], ids=["distinct ids", "repeated ids"]
)
def test_stratified_sample_selects_lowest_random_keys_per_class_across_partitions(
    spark, member_id
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        f"{member_id} AS member_id", "int(id % 2) AS churn"
    )
    quotas = {0: 20_000, 1: 10_000}
    sample_df = forest._stratified_sample(
        df, {0: 30_000, 1: 30_000}, quotas, 1, "churn"
    )
    actual = sample_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    ordered = df.orderBy(seeded_uniform("member_id", 1)).toPandas()
    for label, quota in quotas.items():
        expected_ids = ordered.member_id[ordered.churn == label].head(quota)
        assert sorted(actual.member_id[actual.churn == label]) == sorted(expected_ids)
    assert actual.groupby("task").member_id.nunique().max() < 4000


def test_concurrent_fits_respect_capacity_and_oversized_fit_runs_alone(spark):
    running, sizes = [], [3, 12, 5, 4, 6, 1]

    def fit(size):
        running.append(size)
        time.sleep(0.05)
        assert sum(running) <= 10 or running == [12]
        running.remove(size)
        return size

    assert (
        run_with_capacity_limit(
            spark, [(size, partial(fit, size)) for size in sizes], capacity=10
        )
        == sizes
    )


def test_tree_batches_train_concurrently_when_smaller_than_estimated(
    spark, members, monkeypatch
):
    monkeypatch.setattr(forest, "NODES_PER_BATCH", 900)
    monkeypatch.setattr(forest, "ROW_TREES_PER_BATCH", 1)
    df = members.selectExpr("member_id", "int(4 * signal) AS band", "churn")
    deep_settings = ForestSettings(n_trees=4, max_depth=12)
    expected = collect_tuples(
        ChurnForest.fit(df, ["band"], deep_settings).with_probability(df)
    )

    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    monkeypatch.setattr(
        forest, "SESSION_HEAP_BYTES", max_heap_bytes - 1000 * forest.HEAP_BYTES_PER_NODE
    )
    original_grow = forest._grow
    batch_models = []
    barrier = threading.Barrier(3, timeout=10)

    def grow_with_barrier(*args):
        if batch_models:
            barrier.wait()
        batch_models.append(model := original_grow(*args))
        return model

    monkeypatch.setattr(forest, "_grow", grow_with_barrier)
    assert (
        collect_tuples(
            ChurnForest.fit(df, ["band"], deep_settings).with_probability(df)
        )
        == expected
        and len(batch_models) == 4
    )


def test_concurrency_drops_when_fits_are_larger_than_estimated(spark):
    running = []

    def fit(fit_id):
        running.append(fit_id)
        time.sleep(0.05)
        num_running = len(running)
        running.remove(fit_id)
        return num_running

    concurrency = run_with_capacity_limit(
        spark,
        [(5, partial(fit, fit_id)) for fit_id in range(5)],
        capacity=10,
        size_of=lambda _: 6,
    )
    assert concurrency[2:] == [1, 1, 1]


def test_earliest_trial_is_best_on_tie(spark):
    trials = [
        Trial(replace(ForestSettings(), min_leaf=min_leaf), auc)
        for min_leaf, auc in [(2, 0.6), (3, 0.7), (3, 0.7)]
    ]
    assert [row.is_best for row in search.trial_table(spark, trials).collect()] == [
        False,
        True,
        False,
    ]


def test_search_raises_if_class_has_fewer_rows_than_folds(members):
    with pytest.raises(ValueError, match="Each class"):
        search.search_settings(
            members.selectExpr("member_id", "signal", "int(member_id < 2) AS churn"),
            ["signal"],
        )
