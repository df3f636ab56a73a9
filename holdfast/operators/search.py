"""Random forest hyperparameter search by cross-validated AUC. Every trial is fitted and scored on every fold."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.forest import ForestSettings, class_counts
from holdfast.operators.metrics import roc_auc
from holdfast.operators.validation import SEARCH_FOLDS, held_out_scores, with_folds
from holdfast.sources.tables import create_small_df


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive ranges and categorical choices for the tuned hyperparameters."""

    n_trees: tuple[int, int] = (100, 500)
    max_depth: tuple[int, int] = (4, 15)
    min_leaf: tuple[int, int] = (2, 10)
    max_features: tuple[str, ...] = ("sqrt", "log2")

    def draw(
        self, n_samples: int, base_settings: ForestSettings = ForestSettings()
    ) -> list[ForestSettings]:
        """Sample candidate settings, taking the seed and all untuned values from `base_settings`.

        Uses Latin hypercube sampling: each hyperparameter covers its range evenly, and values are combined at random.
        """
        rng = np.random.default_rng(base_settings.seed)

        def sample_stratified(choices: Sequence) -> list:
            quantiles = (rng.permutation(n_samples) + rng.random(n_samples)) / n_samples
            return [choices[int(quantile * len(choices))] for quantile in quantiles]

        int_samples = [
            sample_stratified(range(low, high + 1))
            for low, high in (self.n_trees, self.max_depth, self.min_leaf)
        ]
        return [
            replace(
                base_settings,
                n_trees=n_trees,
                max_depth=max_depth,
                min_leaf=min_leaf,
                max_features=max_features,
            )
            for n_trees, max_depth, min_leaf, max_features in zip(
                *int_samples, sample_stratified(self.max_features)
            )
        ]


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its mean held-out AUC."""

    settings: ForestSettings
    mean_auc: float


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, choosing the earliest on ties."""
    return max(trials, key=lambda trial: trial.mean_auc)


def evaluate_candidates(
    folds_df: DataFrame, features: Sequence[str], candidates: Sequence[ForestSettings]
) -> list[Trial]:
    """Cross-validate each candidate on the same folds."""
    aucs = np.zeros((len(candidates), SEARCH_FOLDS))
    for row in roc_auc(
        held_out_scores(folds_df, features, candidates, SEARCH_FOLDS), ["trial", "fold"]
    ).collect():
        aucs[row.trial, row.fold] = row.auc
    return [
        Trial(settings, sum(fold_aucs) / SEARCH_FOLDS)
        for settings, fold_aucs in zip(candidates, aucs.tolist())
    ]


def search_settings(
    df: DataFrame,
    features: Sequence[str],
    n_trials: int = 30,
    search_space: SearchSpace = SearchSpace(),
    base_settings: ForestSettings = ForestSettings(),
) -> list[Trial]:
    """Run the search on three shuffled, stratified folds and return every trial in order.

    `base_settings` provides the seed, the class weights and `max_training_rows`, which bounds the cost of each fit.
    """
    if n_trials < 1:
        raise ValueError("The search needs at least one trial.")
    counts = class_counts(df)
    if min(counts.get(0, 0), counts.get(1, 0)) < SEARCH_FOLDS:
        raise ValueError(
            f"Each class needs a member in each of {SEARCH_FOLDS} folds, but the rows have {counts}."
        )
    folds_df = with_folds(df, {"fold": SEARCH_FOLDS}, base_settings.seed)
    return evaluate_candidates(
        folds_df, features, search_space.draw(n_trials, base_settings)
    )


def reported_settings(settings: ForestSettings) -> dict[str, int | str]:
    """Return the hyperparameters included in the search report, keyed by column name."""
    names = ("n_trees", "max_depth", "min_leaf", "max_features", "class_weight")
    return {name: getattr(settings, name) for name in names}


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Build a DataFrame with one row per trial, numbered from 0, and flag the best trial."""
    best, rows = best_trial(trials), []
    for index, trial in enumerate(trials):
        *int_params, max_features, class_weight = reported_settings(
            trial.settings
        ).values()
        rows.append(
            (
                index,
                *int_params,
                str(max_features),
                str(class_weight),
                trial.mean_auc,
                trial is best,
            )
        )
    return create_small_df(
        spark,
        rows,
        "trial int, n_trees int, max_depth int, min_leaf int, max_features string, class_weight string, "
        "mean_auc double, is_best boolean",
    )
