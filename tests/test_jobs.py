"""Tests for the end-to-end jobs and the CLI."""

import json
import logging

import pandas as pd
import pytest

from holdfast import cli
from holdfast.operators.forest import ForestSettings
from holdfast.operators.search import SearchSpace
from holdfast.operators.validation import out_of_fold_scores
from holdfast.plans.audit import audit_scores
from holdfast.plans.churn import run_tuning
from holdfast.plans.comparison import run_experiments
from holdfast.queries import inputs, models
from tests.support.brute_force import pairwise_auc
from tests.support.compare import to_pandas_by_member, run_sql, collect_tuples
from tests.support.warehouse import edge_case_tables, write_warehouse

SMALL_FOREST_ARGS = ["--trees", "8", "--depth", "2"]


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    """Return the test members' uplift scores and labels, with null labels filled with 0."""
    labels = inputs.labels(spark, small_dir).fillna(0)
    return to_pandas_by_member(
        models.uplift_scores(spark, small_dir).join(labels, "member_id")
    )


def _read_call_list_csv(output_dir):
    return pd.concat(
        [
            pd.read_csv(part)
            for part in sorted((output_dir / "call_list").glob("part-*.csv"))
        ]
    )


def test_audit_warns_on_empty_arm_and_continues(table, tmp_path, caplog):
    score_fields = "prob_if_ignored double, prob_if_called double, uplift_score double"
    schema = f"member_id int, {score_fields}, churn int, outreach int"
    with caplog.at_level(logging.WARNING):
        audit = audit_scores(
            table(schema, (1, 0.75, 0.5, 0.25, 1, 0), (2, 0.25, 0.5, -0.25, 0, 0)),
            str(tmp_path),
        )
    assert "treated arm has no test members" in caplog.text
    assert collect_tuples(audit.arms.select("arm", "auc")) == [("control", 1.0)]
    assert collect_tuples(audit.segments) == [(2, 1, 1)]
    expected_row_counts = {"classification_report": 5, "histogram": 50, "density": 200}
    assert {
        name: len(pd.read_parquet(tmp_path / name)) for name in expected_row_counts
    } == expected_row_counts


def test_tuning_predicts_held_out_members_better_than_chance(
    spark, medium_dir, prepared, tmp_path
):
    space = SearchSpace(n_trees=(20, 40), max_depth=(2, 3))
    train, test = inputs.read_train_test_tables(spark, medium_dir)
    tuned = run_tuning(
        train,
        test,
        str(tmp_path),
        inputs.feature_builder(spark, medium_dir),
        n_trials=5,
        space=space,
    )
    predictions = to_pandas_by_member(tuned.predictions)
    trials = pd.read_parquet(tmp_path / "trials")
    assert len(trials) == 5 and tuned.cross_validated_auc == trials.mean_auc.max()
    assert (
        predictions.prediction.tolist()
        == (predictions.churn_prob >= tuned.threshold).astype(int).tolist()
    )
    assert tuned.test_auc == pytest.approx(
        pairwise_auc(predictions.churn_prob, predictions.churn)
    )
    assert tuned.test_auc > 0.55
    assert tuned.report.count() == 5
    assert (
        json.loads((tmp_path / "summary.json").read_text())["threshold"]
        == tuned.threshold
    )

    oof_scores = to_pandas_by_member(
        out_of_fold_scores(prepared.train, prepared.names, tuned.settings)
    )

    def f1(threshold):
        flagged_labels = oof_scores.churn[oof_scores.churn_prob >= threshold]
        return 2 * flagged_labels.sum() / (len(flagged_labels) + oof_scores.churn.sum())

    assert tuned.threshold == pytest.approx(
        max(sorted(oof_scores.churn_prob), key=f1), abs=1e-12
    )


def test_every_fitted_experiment_beats_chance(prepared):
    results = (
        run_experiments(prepared, ForestSettings(30, 3))
        .toPandas()
        .set_index("experiment")
    )
    n_features = len(prepared.names)
    feature_counts = {
        "random": 0,
        "behavior": n_features - 11,
        "anchors": 8,
        "behavior_anchors": n_features - 3,
    }
    assert results.n_features.to_dict() == {
        **feature_counts,
        "all_features": n_features,
        "boosted": n_features,
    }
    assert set(results.test_members) == {1000}
    assert results.auc["random"] == pytest.approx(0.5, abs=0.06)
    assert results.auc.drop("random").min() > 0.53


def test_cli_scores_csv_input_without_test_labels_or_visits(spark, small_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    data_dir.mkdir()
    exports = {
        "churn_labels.csv": "SELECT * EXCLUDE split FROM churn_labels WHERE split = 'train'",
        "test_churn_labels.csv": "SELECT member_id, signup_date FROM churn_labels WHERE split = 'test'",
        "train/web_visits.csv": "FROM web_visits",
        "claims.csv": "FROM claims",
    }
    for name, sql in exports.items():
        (data_dir / name).parent.mkdir(exist_ok=True)
        run_sql(small_dir, sql).to_pandas(types_mapper=pd.ArrowDtype).to_csv(
            data_dir / name, index=False
        )

    encoder_args = ["--word-vectors", f"{small_dir}/word_vectors.parquet"]
    cli.main(
        [
            "target",
            "--data",
            str(data_dir),
            "--output",
            str(output_dir),
            "--cost",
            "2.5",
            "--value",
            "50",
            *encoder_args,
            *SMALL_FOREST_ARGS,
        ]
    )
    scores = pd.read_parquet(output_dir / "uplift_scores")
    call_list = _read_call_list_csv(output_dir)
    summary = json.loads((output_dir / "summary.json").read_text())
    assert len(scores) == 100
    assert set(call_list.member_id) == set(
        scores.member_id[50 * scores.uplift_score > 2.5]
    )
    assert call_list["rank"].tolist() == list(range(1, summary["list_size"] + 1))
    assert (
        summary["features"] > 20
        and summary["test_auc"] is None
        and summary["backtest"] is None
    )


@pytest.mark.parametrize(
    "command, result, rows",
    [("validate", "input_quality", 26), ("features", "member_features", 150)],
)
def test_cli_writes_expected_row_counts_for_warehouse_input(
    spark, odd_dir, tmp_path, command, result, rows
):
    cli.main(
        [
            command,
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--cutoff",
            "2025-07-10",
        ]
    )
    assert len(pd.read_parquet(tmp_path / result)) == rows


def test_saved_model_scores_new_batch_at_saved_cutoff_without_training_data(
    spark, tmp_path
):
    tables = edge_case_tables()
    model_dir = str(tmp_path / "model")
    cutoff_args = ["--cutoff", "2025-07-08"]
    for name, splits in {"first": ("train", "test"), "later": ("test",)}.items():
        (tmp_path / name).mkdir()
        members = [member for member in tables["churn_labels"] if member[-1] in splits]
        write_warehouse(
            tmp_path / name,
            churn_labels=members,
            claims=tables["claims"],
            app_usage=tables["app_usage"],
        )

    def score_batch(name, *options):
        cli.main(
            [
                "score",
                "--data",
                str(tmp_path / name),
                "--output",
                str(tmp_path),
                "--model",
                model_dir,
                *options,
            ]
        )
        return _read_call_list_csv(tmp_path).values.tolist()

    cli.main(
        [
            "train",
            "--data",
            str(tmp_path / "first"),
            "--output",
            model_dir,
            *cutoff_args,
            *SMALL_FOREST_ARGS,
        ]
    )
    assert (
        []
        != score_batch("first", *cutoff_args)
        == score_batch("later")
        != score_batch("later", "--cutoff", "2025-07-15")
    )


def test_cli_compares_models(spark, odd_dir, tmp_path):
    input_args = [
        "--predictions",
        f"{odd_dir}/pilot_predictions.parquet",
        "--labels",
        f"{odd_dir}/churn_labels.parquet",
    ]
    cli.main(
        ["compare", *input_args, "--baseline", "constant", "--output", str(tmp_path)]
    )
    assert (
        pd.read_parquet(tmp_path / "model_comparison").baseline_auc.tolist()
        == [0.5] * 5
    )
