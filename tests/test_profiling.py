"""Compare feature profiling results with pandas and NumPy on the same feature table."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import profiling
from holdfast.operators.density import class_densities
from holdfast.plans.profiling import run_profiling
from holdfast.queries import inputs
from holdfast.queries import profiling as queries
from holdfast.queries.behavior import ENGAGEMENT_FEATURES_SQL
from tests.support import brute_force
from tests.support.compare import to_pandas_by_member, run_sql, collect_tuples


@pytest.fixture(scope="module")
def members(odd_dir):
    return brute_force.feature_table(odd_dir)


@pytest.fixture(scope="module")
def train(members):
    return members[members.split == "train"].drop(columns="split")


@pytest.fixture(scope="module")
def z_scores(train):
    features = train.drop(columns="churn")
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def _rank_by_strength(correlations):
    return (
        correlations.round(9)
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )


def _assert_density_matches_kde(curve, values):
    values = np.asarray(values, dtype=float)
    curve = curve.sort_values("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        curve[["x", "density"]],
        np.column_stack([grid, kernels.mean(axis=1)]),
        atol=1e-9,
    )


def test_correlation_matrix(spark, odd_dir, train):
    expected = train.corr()
    expected_pairs = [
        (a, b, pytest.approx(expected.at[a, b], abs=1e-9))
        for a, b in combinations(sorted(train.columns), 2)
    ]
    assert collect_tuples(queries.correlation_matrix(spark, odd_dir)) == expected_pairs


def test_correlation_uses_pairwise_complete_rows(table):
    rows = list(
        zip(
            [1e9 + 1, 1e9 + 2, 1e9 + 4, 1e9 + 3],
            [2.0, None, 3.0, 9.0],
            [0.1] * 4,
            [5.0, 7.0, 5.0, np.nan],
        )
    )
    expected = pd.DataFrame(rows, columns=list("abcd")).corr().astype(object)
    expected = expected.where(expected.notna(), None)
    expected_pairs = [
        (a, b, pytest.approx(expected.at[a, b])) for a, b in combinations("abcd", 2)
    ]
    df = table("a double, b double, c double, d double", *rows)
    assert (
        collect_tuples(profiling.correlation_matrix(df, list("dcba"))) == expected_pairs
    )


def test_target_correlation(spark, odd_dir, train):
    expected = train.corr().churn.drop("churn")
    actual = (
        queries.target_correlation(spark, odd_dir).toPandas().sort_values("position")
    )
    assert actual.feature.tolist() == _rank_by_strength(expected)
    np.testing.assert_allclose(actual.correlation, expected[actual.feature], atol=1e-9)


def test_constant_feature_has_null_correlation_and_zero_z_score(table):
    df = table(
        "member_id int, a double, b double, churn int",
        (1, 10, 0.1, 0),
        (2, 12, 0.1, 0),
        (3, 14, 0.1, 1),
    )
    ranking_df = profiling.rank_by_correlation(profiling.target_profile(df, ["b", "a"]))
    assert collect_tuples(ranking_df) == [
        ("a", pytest.approx(0.8660254), 1),
        ("b", None, 2),
    ]
    scaled = [row.z_scores for row in profiling.with_z_scores(df, ["a", "b"]).collect()]
    np.testing.assert_allclose(
        scaled, [[-1.224745, 0], [0, 0], [1.224745, 0]], atol=1e-6
    )


def test_z_scores(spark, odd_dir, z_scores):
    actual = to_pandas_by_member(queries.standardize_features(spark, odd_dir)).pivot(
        columns="feature", values="z_score"
    )
    np.testing.assert_allclose(actual, z_scores.sort_index(axis=1), atol=1e-8)


def test_pca_projection(spark, odd_dir, train, z_scores):
    expected = (
        z_scores.to_numpy() @ np.linalg.svd(z_scores, full_matrices=False)[2][:2].T
    )
    actual = to_pandas_by_member(queries.projection_2d(spark, odd_dir))
    points = actual[["x", "y"]].to_numpy()
    np.testing.assert_allclose(
        points * np.sign((points * expected).sum(axis=0)), expected, atol=1e-7
    )
    assert actual.churn.tolist() == train.churn.tolist()


def test_density_curves(spark, odd_dir, train):
    curves = dict(
        iter(
            queries.kernel_density(spark, odd_dir)
            .toPandas()
            .groupby(["feature", "churn"])
        )
    )
    top_features = _rank_by_strength(train.corr().churn.drop("churn").abs())[:12]
    groups = {
        (name, label): train.loc[train.churn == label, name]
        for name in top_features
        for label in (0, 1)
    }
    assert set(curves) == {
        key for key, values in groups.items() if values.nunique() > 1
    }
    for key, curve in curves.items():
        _assert_density_matches_kde(curve, groups[key])


def test_density_curve_is_complete_with_extreme_outlier(table):
    values = [*np.arange(3000) % 7, 1e7]
    members_df = table(
        "events double, churn int", *[(value, 0) for value in values], (5, 1), (5, 1)
    )
    curves_df = class_densities(members_df, ["events"])
    _assert_density_matches_kde(curves_df.toPandas(), values)


def test_profiling_job_writes_all_tables(spark, odd_dir, train, tmp_path):
    tables, _ = inputs.read_train_test_tables(spark, odd_dir)
    report_df = run_profiling(
        tables, str(tmp_path), inputs.feature_builder(spark, odd_dir)
    )
    top_features = report_df.toPandas().sort_values("position")
    assert (
        top_features.feature.tolist()
        == _rank_by_strength(train.corr().churn.drop("churn").abs())[:12]
    )
    means = train.groupby("churn").mean().loc[[0, 1], top_features.feature]
    np.testing.assert_allclose(top_features[["mean_retained", "mean_churned"]].T, means)

    num_columns = train.shape[1]
    row_counts = {path.name: len(pd.read_parquet(path)) for path in tmp_path.iterdir()}
    assert row_counts.pop("feature_densities") >= 12 * 200
    assert row_counts == {
        "correlation_matrix": num_columns * (num_columns - 1) / 2,
        "target_correlation": num_columns - 1,
        "top_features": 12,
        "projection": len(train),
    }


def test_drift(spark, odd_dir, members):
    train, test = (
        members[members.split == name].iloc[:, 3:] for name in ("train", "test")
    )
    shift = (test.mean() - train.mean()) / train.std(ddof=0)
    expected_stats = [
        train.mean(),
        test.mean(),
        train.std(ddof=0),
        test.std(ddof=0),
        shift,
    ]
    actual = (
        queries.train_test_drift(spark, odd_dir)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual, pd.concat(expected_stats, axis=1).sort_index(), atol=1e-8
    )


def test_drift_handles_constant_feature_and_empty_input(table):
    df = table("a double", (0.1,), (0.1,), (0.1,))
    assert profiling.feature_drift(df, df, ["a"]).first()[3:] == (0.0, 0.0, None)
    assert collect_tuples(profiling.feature_drift(df.limit(0), df.limit(0), ["a"])) == [
        ("a", None, None, None, None, None)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    members = run_sql(
        medium_dir,
        f"FROM ({ENGAGEMENT_FEATURES_SQL}) JOIN churn_labels USING (member_id)",
    ).to_pandas()
    quantiles = collect_tuples(queries.approx_feature_quantiles(spark, medium_dir))
    assert len(quantiles) == 11 * 2 * 6
    for feature, label, percentile, size, quantile in quantiles:
        values = members.loc[members.churn == label, feature].to_numpy()
        assert size == len(values) and quantile in values
        assert (
            np.sum(values < quantile) - 1
            <= percentile / 100 * size
            <= np.sum(values <= quantile) + 1
        )


def test_sample_has_exact_size_and_is_uniform_and_order_independent(
    spark, medium_dir, odd_dir
):
    labels_df = inputs.labels(spark, medium_dir)
    sample = to_pandas_by_member(queries.bounded_sample(spark, medium_dir))
    members = to_pandas_by_member(labels_df)
    pd.testing.assert_frame_equal(sample, members.loc[sample.index])
    pd.testing.assert_frame_equal(
        sample, to_pandas_by_member(profiling.sample_n_rows(labels_df.repartition(5)))
    )
    assert sample.index.nunique() == len(sample) == 3000
    assert np.mean(sample.index < np.median(members.index)) == pytest.approx(
        0.5, abs=0.02
    )
    assert queries.bounded_sample(spark, odd_dir).count() == 150
