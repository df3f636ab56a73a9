"""Train, validate and tune the churn and uplift models. Null churn and outreach are filled with 0 for training."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import validation
from holdfast.operators.alignment import fill_labels
from holdfast.operators.features import ENGAGEMENT_FEATURES, engagement_features
from holdfast.operators.forest import ChurnForest, ForestSettings
from holdfast.operators.propensity import with_propensity
from holdfast.operators.search import search_settings, trial_table
from holdfast.operators.uplift import (
    SCORE_COLUMNS,
    UpliftModel,
    with_arm,
    with_arm_weights,
)
from holdfast.plans.churn import score_churn
from holdfast.plans.comparison import run_experiments
from holdfast.queries import inputs
from holdfast.sources.tables import read_member_tables


def _read_training_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_labels(
        inputs.labels(spark, data_dir)
        .filter("split = 'train'")
        .select("member_id", "churn", "outreach")
    )


def treatment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training members with their treatment arm (control or treated)."""
    return with_arm(_read_training_members(spark, data_dir)).select(
        "member_id", "arm", "churn"
    )


TRAINING_ARMS_SQL = """
SELECT member_id, CASE coalesce(outreach, 0) WHEN 0 THEN 'control' WHEN 1 THEN 'treated' END AS arm,
       coalesce(churn, 0) AS churn
FROM churn_labels WHERE split = 'train' AND arm IS NOT NULL
"""


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training member's treatment arm and balanced class weight within that arm."""
    return with_arm_weights(_read_training_members(spark, data_dir)).select(
        "member_id", "arm", "churn", "weight"
    )


BALANCED_WEIGHTS_SQL = f"""
SELECT member_id, arm, churn,
       count(*) OVER (PARTITION BY arm)
       / (count(DISTINCT churn) OVER (PARTITION BY arm) * count(*) OVER (PARTITION BY arm, churn)) AS weight
FROM ({TRAINING_ARMS_SQL}) WHERE churn IN (0, 1)
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training members to stratified folds for hyperparameter search and threshold tuning."""
    folds = {
        "search_fold": validation.SEARCH_FOLDS,
        "threshold_fold": validation.THRESHOLD_FOLDS,
    }
    return validation.with_folds(
        _read_training_members(spark, data_dir).drop("outreach"), folds
    )


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test member's churn probability and class with the default random forest."""
    predictions_df, _ = score_churn(inputs.prepared_features(spark, data_dir))
    return predictions_df.select("member_id", "churn_prob", "prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default churn random forest and return its feature importances."""
    return ChurnForest.fit(*inputs.training_features(spark, data_dir)).importances(
        spark
    )


def arm_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the uplift model and return the feature importances for each treatment arm."""
    return UpliftModel.fit(*inputs.training_features(spark, data_dir)).importances(
        spark
    )


def uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test member's churn probability without and with outreach, and the difference (uplift)."""
    prepared = inputs.prepared_features(spark, data_dir)
    return (
        UpliftModel.fit(prepared.train, prepared.names)
        .score(prepared.test)
        .select(*SCORE_COLUMNS)
    )


def calibrated_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uplift for both splits without class weights, so the scores can be converted to monetary value."""
    prepared = inputs.prepared_features(spark, data_dir)
    model = UpliftModel.fit(
        prepared.train, prepared.names, ForestSettings(class_weight=None)
    )
    return model.score(prepared.train.union(prepared.test)).select(
        "member_id", "split", *SCORE_COLUMNS[1:]
    )


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default random forest's per-fold and mean AUC from stratified 3-fold cross-validation."""
    return validation.cross_validated_auc(*inputs.training_features(spark, data_dir))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training member's out-of-fold churn probability from the default random forest."""
    return validation.out_of_fold_scores(*inputs.training_features(spark, data_dir))


def hyperparameter_search(
    spark: SparkSession, data_dir: str, n_trials: int = 30
) -> DataFrame:
    """Run a random hyperparameter search and return each trial's cross-validated AUC, flagging the best trial."""
    return trial_table(
        spark, search_settings(*inputs.training_features(spark, data_dir), n_trials)
    )


def feature_set_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the test-set gain from each feature group, and from boosting, over a random baseline."""
    return run_experiments(inputs.prepared_features(spark, data_dir))


def outreach_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's outreach propensity score from tenure and engagement features."""
    features_df = engagement_features(read_member_tables(spark, data_dir))
    return with_propensity(features_df, ENGAGEMENT_FEATURES).select(
        "member_id", "outreach", "propensity"
    )
