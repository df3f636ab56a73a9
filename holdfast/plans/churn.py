"""Churn random forest jobs: scoring with fixed hyperparameters, and hyperparameter and threshold tuning."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.operators.features import FeatureBuilder
from holdfast.operators.forest import ChurnForest, ForestSettings
from holdfast.operators.metrics import (
    best_f1_threshold,
    classification_report,
    predict_at,
    roc_auc,
)
from holdfast.operators.search import (
    SearchSpace,
    best_trial,
    reported_settings,
    search_settings,
    trial_table,
)
from holdfast.operators.validation import out_of_fold_scores
from holdfast.plans.features import PreparedFeatures, prepare_features
from holdfast.sources.files import write_json
from holdfast.sources.tables import MemberTables, write_table
from holdfast.sources.workspace import materialize

log = logging.getLogger(__name__)


def _select_prediction_columns(scored_df: DataFrame) -> DataFrame:
    output_cols = ("member_id", "churn", "churn_prob", "prediction")
    return scored_df.select([name for name in output_cols if name in scored_df.columns])


def _report_test_auc(predictions: DataFrame) -> float | None:
    """Log and return the test AUC, or None if the test set is unlabeled or has only one class."""
    auc = roc_auc(predictions).first().auc if "churn" in predictions.columns else None
    log.info(
        "Test AUC of the churn forest: %s",
        "not available" if auc is None else f"{auc:.4f}",
    )
    return auc


def score_churn(
    prepared: PreparedFeatures, settings: ForestSettings = ForestSettings()
) -> tuple[DataFrame, float | None]:
    """Train a random forest on the full training set and return the test predictions and test AUC."""
    forest = ChurnForest.fit(prepared.train, prepared.names, settings)
    predictions = materialize(
        _select_prediction_columns(forest.predict(prepared.test)), "churn-predictions"
    )
    return predictions, _report_test_auc(predictions)


def _choose_threshold(prepared: PreparedFeatures, settings: ForestSettings) -> float:
    """Return the threshold that maximizes F1 on out-of-fold scores. In-sample scores would be overly optimistic."""
    return (
        best_f1_threshold(out_of_fold_scores(prepared.train, prepared.names, settings))
        .first()
        .threshold
    )


@dataclass(frozen=True)
class TunedModel:
    """Result of the tuning job. `test_auc` and `report` are None if the test set is unlabeled."""

    forest: ChurnForest
    settings: ForestSettings
    threshold: float
    cross_validated_auc: float
    predictions: DataFrame
    test_auc: float | None
    report: DataFrame | None


def run_tuning(
    train: MemberTables,
    test: MemberTables,
    output_dir: str,
    builder: FeatureBuilder = FeatureBuilder(),
    n_trials: int = 40,
    space: SearchSpace = SearchSpace(),
    base: ForestSettings = ForestSettings(),
) -> TunedModel:
    """Tune hyperparameters, choose the best-F1 threshold on out-of-fold scores, refit, and evaluate on the test set.

    `base` supplies the settings that stay fixed across all fits, such as the seed and `max_training_rows`.
    Writes `trials`, `predictions`, `classification_report` and `summary.json`. Test labels affect only the reports.
    """
    spark = train.churn_labels.sparkSession
    prepared = prepare_features(train, test, builder)
    trials = search_settings(prepared.train, prepared.names, n_trials, space, base)
    write_table(trial_table(spark, trials), output_dir, "trials")
    best = best_trial(trials)
    log.info(
        "Best cross-validated AUC %.4f with %s",
        best.mean_auc,
        reported_settings(best.settings),
    )

    threshold = _choose_threshold(prepared, best.settings)
    log.info("Decision threshold: %.4f", threshold)

    # Refit last, since this is the only model that stays in memory.
    forest = ChurnForest.fit(prepared.train, prepared.names, best.settings)
    scored_df = forest.with_probability(prepared.test).withColumn(
        "prediction", predict_at(threshold)
    )
    predictions = write_table(
        _select_prediction_columns(scored_df), output_dir, "predictions"
    )
    test_auc = _report_test_auc(predictions)
    report = None
    if "churn" in predictions.columns:
        report = classification_report(predictions, predictions["prediction"])
        report = write_table(report, output_dir, "classification_report")
        for row in report.collect():
            log.info("%-12s precision %.2f, recall %.2f, F1 %.2f, support %d", *row)

    metrics = {
        "threshold": threshold,
        "cross_validated_auc": best.mean_auc,
        "test_auc": test_auc,
    }
    write_json(
        spark,
        f"{output_dir}/summary.json",
        {"settings": reported_settings(best.settings), **metrics},
    )
    return TunedModel(
        forest, best.settings, predictions=predictions, report=report, **metrics
    )
