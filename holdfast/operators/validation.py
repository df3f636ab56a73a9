"""Stratified cross-validation of the churn forest."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from holdfast.defaults import SEED
from holdfast.functions.columns import seeded_hash
from holdfast.operators.forest import (
    ChurnForest,
    ForestSettings,
    filter_labelled,
    run_fits_concurrently,
)
from holdfast.operators.metrics import roc_auc
from holdfast.operators.ordering import with_rank
from holdfast.sources.tables import create_small_df
from holdfast.sources.workspace import materialize, scratch_folder

SEARCH_FOLDS = 3
THRESHOLD_FOLDS = 5


def with_folds(
    members_df: DataFrame, folds: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Assign labelled members to stratified folds. `folds` maps each output column name to its number of folds.

    Members are sorted by class and a seeded hash of their ID, then assigned round-robin. Fold sizes within a class
    therefore differ by at most one, and the assignment does not depend on partitioning or row order.
    """
    ranked_df = with_rank(
        filter_labelled(members_df),
        ["churn", seeded_hash("member_id", seed), "member_id"],
        "_turn",
    )
    fold_exprs = {
        name: expr(f"int((_turn - 1) % {n_folds})") for name, n_folds in folds.items()
    }
    return ranked_df.withColumns(fold_exprs).drop("_turn")


def split_fold(folds_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out rows for the given `fold`."""
    return folds_df.filter(col("fold") != fold), folds_df.filter(col("fold") == fold)


def held_out_scores(
    folds_df: DataFrame,
    features: Sequence[str],
    candidates: Sequence[ForestSettings],
    folds: int,
) -> DataFrame:
    """Return each member's `churn_prob` per `trial`, from a forest fitted on the other folds with that trial's settings.

    Each forest's scores are written immediately, so that it need not stay in memory. The input is materialized in a
    columnar format, so that counting a fold's classes does not read the feature columns.
    """
    spark = folds_df.sparkSession
    scratch_dir = scratch_folder(folds_df.sparkSession, "held-out")
    folds_df = materialize(folds_df, "folds")

    def score_fold(trial: int, fold: int) -> str:
        train_df, held_out_df = split_fold(folds_df, fold)
        scored_df = ChurnForest.fit(
            train_df, features, candidates[trial]
        ).with_probability(held_out_df)
        path = f"{scratch_dir}/{trial}-{fold}"
        scored_df.select(
            "member_id", "churn", "fold", "churn_prob", lit(trial).alias("trial")
        ).write.parquet(path)
        return path

    n_train_rows = folds_df.count() * (folds - 1) // folds
    fit_tasks = [
        (
            candidates[trial].estimated_nodes(n_train_rows),
            partial(score_fold, trial, fold),
        )
        for trial, fold in product(range(len(candidates)), range(folds))
    ]
    return spark.read.parquet(*run_fits_concurrently(spark, fit_tasks))


def out_of_fold_scores(
    df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    folds: int = THRESHOLD_FOLDS,
) -> DataFrame:
    """Return each labelled member's `fold` and `churn_prob`. Training and class weights use only the other folds."""
    return held_out_scores(
        with_folds(df, {"fold": folds}, settings.seed), features, [settings], folds
    ).drop("trial")


def cross_validated_auc(
    df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    folds: int = SEARCH_FOLDS,
) -> DataFrame:
    """Compute the held-out AUC per fold and the unweighted mean, which is null if any fold has only one class."""
    fold_metrics = {fold: (0, 0, None) for fold in range(folds)}
    for row in roc_auc(
        out_of_fold_scores(df, features, settings, folds), ["fold"]
    ).collect():
        fold_metrics[row.fold] = (row.positives + row.negatives, row.positives, row.auc)
    aucs = [auc for _, _, auc in fold_metrics.values()]
    mean_auc = None if None in aucs else sum(aucs) / folds
    report_rows = [(fold, *metrics, mean_auc) for fold, metrics in fold_metrics.items()]
    schema = "fold int, members bigint, churners bigint, auc double, mean_auc double"
    return create_small_df(df.sparkSession, report_rows, schema)
