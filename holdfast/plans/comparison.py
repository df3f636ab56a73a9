"""Model selection: comparison of precomputed predictions, and feature ablation experiments."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.concurrency import run_concurrently
from holdfast.functions.columns import seeded_uniform
from holdfast.operators.forest import ChurnForest, ForestSettings, score_with_gbt
from holdfast.operators.metrics import classifier_summary, compare_models
from holdfast.operators.outcomes import with_labels
from holdfast.operators.personas import PERSONA_FEATURES
from holdfast.plans.features import PreparedFeatures
from holdfast.sources.tables import create_small_df, write_table


def run_comparison(
    predictions: DataFrame, labels: DataFrame, output_dir: str, baseline: str = "random"
) -> DataFrame:
    """Write and return `model_comparison` for predictions with columns `member_id`, `model` and `churn_prob`."""
    comparison = compare_models(with_labels(predictions, labels, "inner"), baseline)
    return write_table(comparison, output_dir, "model_comparison")


def feature_sets(features: Sequence[str]) -> dict[str, list[str]]:
    """Map each experiment to its feature columns, omitting those with no features except the random baseline."""
    non_persona_features = [name for name in features if name not in PERSONA_FEATURES]
    anchor_features = [name for name in features if name.startswith("score_")]
    model_features = {
        "behavior": [
            name for name in non_persona_features if name not in anchor_features
        ],
        "anchors": anchor_features,
        "behavior_anchors": non_persona_features,
        "all_features": list(features),
        "boosted": list(features),
    }
    return {
        "random": [],
        **{experiment: names for experiment, names in model_features.items() if names},
    }


def run_experiments(
    prepared: PreparedFeatures, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return test AUC, churn recall and churn precision for a random baseline, a forest per feature set, and GBT."""
    spark = prepared.train.sparkSession
    experiments = feature_sets(prepared.names)

    def score(experiment: str) -> DataFrame:
        if experiment == "random":
            scored = prepared.test.withColumn(
                "churn_prob", seeded_uniform("member_id", settings.seed)
            )
        elif experiment == "boosted":
            scored = score_with_gbt(
                prepared.train, prepared.test, experiments[experiment]
            )
        else:
            scored = ChurnForest.fit(
                prepared.train, experiments[experiment], settings
            ).with_probability(prepared.test)
        return scored.select(lit(experiment).alias("experiment"), "churn", "churn_prob")

    scores = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(score, name) for name in experiments]),
    )
    metrics = dict.fromkeys(experiments, (0, None, 0.0, 0.0))
    for row in classifier_summary(scores, ["experiment"]).collect():
        metrics[row.experiment] = (row.members, row.auc, row.recall, row.precision)
    return create_small_df(
        spark,
        [
            (name, len(features), *metrics[name])
            for name, features in experiments.items()
        ],
        "experiment string, n_features int, test_members bigint, "
        "auc double, churn_recall double, churn_precision double",
    )
