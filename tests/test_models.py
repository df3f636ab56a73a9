"""Tests for the churn forest and uplift model against a reference forest and known synthetic effects."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from holdfast.operators.forest import ChurnForest, ForestSettings
from holdfast.operators.propensity import adjusted_uplift, with_propensity
from holdfast.operators.uplift import UpliftModel
from holdfast.queries import backtests, models
from holdfast.queries.behavior import ENGAGEMENT_FEATURES_SQL
from tests.support.brute_force import gini_forest, pairwise_auc
from tests.support.compare import to_pandas_by_member, run_sql, collect_tuples

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=10, max_depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic members where a call lowers churn for kind 0, raises it for kind 1 and has no effect otherwise."""
    members = spark.range(6000).selectExpr(
        "id AS member_id", "id % 3 AS kind", "int(rand(1) < 0.4) AS called"
    )
    churn_prob_expr = "CASE kind WHEN 0 THEN 0.5 - 0.3 * called WHEN 1 THEN 0.1 + 0.2 * called ELSE 0.2 END"
    return members.selectExpr("*", f"int(rand(2) < {churn_prob_expr}) AS has_left")


def test_forest_matches_reference_forest(spark, prepared):
    train = to_pandas_by_member(prepared.train)
    test = to_pandas_by_member(prepared.test)
    x_train, x_test = (members[prepared.names].to_numpy() for members in (train, test))
    expected, expected_importances = gini_forest(
        x_train, train.churn.to_numpy(), x_test
    )
    forest = ChurnForest.fit(prepared.train, prepared.names)

    actual = to_pandas_by_member(forest.predict(prepared.test))
    assert np.abs(actual.churn_prob - expected).mean() < 0.025
    assert pairwise_auc(actual.churn_prob, test.churn) == pytest.approx(
        pairwise_auc(expected, test.churn), abs=0.025
    )
    assert actual.prediction.tolist() == (actual.churn_prob > 0.5).astype(int).tolist()

    importances = forest.importances(spark).toPandas().set_index("feature")
    np.testing.assert_allclose(
        importances.importance[prepared.names], expected_importances, atol=0.025
    )
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.sort_values("position").importance.is_monotonic_decreasing


@pytest.mark.parametrize("class_weight", ["balanced", None])
def test_each_arm_matches_reference_forest(prepared, class_weight):
    model = UpliftModel.fit(
        prepared.train, prepared.names, ForestSettings(class_weight=class_weight)
    )
    scored = to_pandas_by_member(model.score(prepared.train.union(prepared.test)))
    features = scored[prepared.names].to_numpy()
    is_test = scored.split == "test"
    for outreach, column in enumerate(["prob_if_ignored", "prob_if_called"]):
        in_arm = ~is_test & (scored.outreach == outreach)
        expected, _ = gini_forest(
            features[in_arm],
            scored.churn[in_arm].to_numpy(),
            features[is_test],
            bool(class_weight),
        )
        assert np.abs(scored[column][is_test] - expected).mean() < 0.03
        if class_weight is None:
            assert scored[column][in_arm].mean() == pytest.approx(
                scored.churn[in_arm].mean(), abs=0.01
            )
    assert scored.uplift_score.equals(scored.prob_if_ignored - scored.prob_if_called)


def test_uplift_model_recovers_synthetic_effects_and_round_trips(
    spark, planted, tmp_path
):
    model = UpliftModel.fit(
        planted,
        ["kind", "called"],
        replace(SMALL_FOREST_SETTINGS, class_weight=None),
        "has_left",
        "called",
    )
    assert collect_tuples(model.importances(spark)) == [
        ("control", "kind", 1.0, 1),
        ("treated", "kind", 1.0, 1),
    ]

    kinds = spark.range(3).toDF("kind")
    scores = collect_tuples(model.score(kinds))
    assert [row[-1] for row in scores] == pytest.approx([0.3, -0.2, 0.0], abs=0.06)
    model.save(spark, str(tmp_path))
    assert collect_tuples(UpliftModel.load(spark, str(tmp_path)).score(kinds)) == scores


def test_forest_is_independent_of_input_partitioning(prepared):
    forests = [
        ChurnForest.fit(df, prepared.names, SMALL_FOREST_SETTINGS)
        for df in (prepared.train, prepared.train.repartition(7))
    ]
    original_probs, repartitioned_probs = (
        to_pandas_by_member(forest.with_probability(prepared.test)).churn_prob.tolist()
        for forest in forests
    )
    assert original_probs == repartitioned_probs


def test_only_large_forests_are_batched_and_tree_count_is_preserved():
    deep_settings = ForestSettings(n_trees=497, max_depth=12, min_leaf=10)
    assert deep_settings.batches(1000) == [deep_settings] and ForestSettings().batches(
        1_000_000
    ) == [ForestSettings()]
    batches = deep_settings.batches(100_000)
    assert (
        sum(batch.n_trees for batch in batches) == 497
        and max(batch.n_trees for batch in batches) <= 32
    )
    assert np.diff([batch.seed for batch in batches]).min() > 100_000
    assert {
        replace(batch, n_trees=497, seed=deep_settings.seed) for batch in batches
    } == {deep_settings}


def test_batched_forest_averages_all_trees_and_round_trips(
    spark, planted, monkeypatch, tmp_path
):
    monkeypatch.setattr("holdfast.operators.forest.NODES_PER_BATCH", 50)
    monkeypatch.setattr("holdfast.operators.forest.ROW_TREES_PER_BATCH", 1)
    forest = ChurnForest.fit(
        planted.where("called = 0"),
        ["kind"],
        replace(SMALL_FOREST_SETTINGS, class_weight=None),
        "has_left",
    )
    assert [model.getNumTrees for model in forest.models] == [3, 3, 4]
    assert collect_tuples(forest.importances(spark)) == [("kind", pytest.approx(1), 1)]

    kinds = spark.range(3).toDF("kind")
    trees = [tree for model in forest.models for tree in model.trees]
    scores = collect_tuples(forest.with_probability(kinds))
    expected = [
        np.mean([tree.predict(Vectors.dense(kind)) for tree in trees])
        for kind in range(3)
    ]
    np.testing.assert_allclose(scores, list(enumerate(expected)))
    assert expected == pytest.approx([0.5, 0.1, 0.2], abs=0.04)

    forest.save(spark, str(tmp_path))
    assert (
        collect_tuples(ChurnForest.load(spark, str(tmp_path)).with_probability(kinds))
        == scores
    )
    replace(forest, models=forest.models[:1]).save(spark, str(tmp_path))
    assert len(ChurnForest.load(spark, str(tmp_path)).models) == 1


def test_fit_raises_when_arm_has_no_churners(planted):
    with pytest.raises(ValueError, match="treated arm .* both classes"):
        UpliftModel.fit(
            planted.where("called = 0 OR has_left = 0"),
            ["kind"],
            SMALL_FOREST_SETTINGS,
            "has_left",
            "called",
        )


def test_forest_with_constant_features_predicts_base_rate(spark, planted):
    forest = ChurnForest.fit(
        planted.where("kind = 2"),
        ["kind"],
        replace(SMALL_FOREST_SETTINGS, class_weight=None),
        "has_left",
    )
    assert forest.with_probability(planted).first().churn_prob == pytest.approx(
        0.2, abs=0.03
    )
    assert collect_tuples(forest.importances(spark)) == [("kind", 0.0, 1)]


@pytest.mark.parametrize(
    "setting", [{"max_features": "half"}, {"class_weight": "heavy"}]
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match="must be one of"):
        ForestSettings(**setting)


@pytest.mark.parametrize("warehouse", ["medium_dir", "odd_dir"])
def test_propensities_match_newtons_method_solution(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    sql = f"""SELECT outreach, e.* FROM ({ENGAGEMENT_FEATURES_SQL}) e JOIN churn_labels USING (member_id)
              WHERE outreach IN (0, 1) ORDER BY member_id"""
    features = run_sql(data_dir, sql).to_pandas().set_index("member_id")
    treatment = features.pop("outreach").to_numpy()
    design = np.column_stack(
        [np.ones(len(features)), (features - features.mean()) / features.std(ddof=0)]
    )
    ridge = np.diag([0] + [0.01] * 11)
    coefficients = np.zeros(12)
    for _ in range(20):
        propensity = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (
            design.T * (propensity * (1 - propensity)) @ design / len(treatment) + ridge
        )
        coefficients -= np.linalg.solve(
            hessian,
            design.T @ (propensity - treatment) / len(treatment) + ridge @ coefficients,
        )
    np.testing.assert_allclose(
        to_pandas_by_member(models.outreach_propensity(spark, data_dir)).propensity,
        propensity,
        atol=2e-4,
    )


def test_propensity_equals_outreach_with_single_arm(table):
    members = table("outreach int, tenure int", (1, 3), (1, 4), (None, 5))
    assert collect_tuples(with_propensity(members, ["tenure"])) == [
        (1, 3, 1.0),
        (1, 4, 1.0),
    ]


def test_propensity_weighting_removes_selection_bias(spark):
    members = spark.range(20_000).selectExpr(
        "id % 2 AS at_risk", "int(rand(1) < 0.2 + 0.6 * at_risk) AS outreach"
    )
    members = members.selectExpr(
        "*", "int(rand(500) < 0.2 + 0.5 * at_risk - 0.1 * outreach) AS churn"
    )
    effect = adjusted_uplift(with_propensity(members, ["at_risk"])).first()
    assert effect.realized_uplift == pytest.approx(-0.2, abs=0.03)
    assert effect.adjusted_uplift == pytest.approx(0.1, abs=0.04)


def test_propensity_weighting_has_little_effect_when_outreach_is_nearly_random(
    spark, medium_dir
):
    effect = backtests.propensity_adjusted_uplift(spark, medium_dir).first()
    observed = run_sql(medium_dir, backtests.REALIZED_UPLIFT_SQL)["realized_uplift"][
        0
    ].as_py()
    assert effect.realized_uplift == pytest.approx(observed)
    assert effect.adjusted_uplift == pytest.approx(observed, abs=0.03)
