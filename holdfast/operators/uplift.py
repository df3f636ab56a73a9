"""Two-model uplift estimator (T-learner): one churn forest each for the control (not called) and treated (called) arms."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from holdfast.concurrency import run_concurrently
from holdfast.functions.numeric import is_finite
from holdfast.operators.forest import (
    ChurnForest,
    ForestSettings,
    balanced_weight,
    filter_labelled,
    run_fits_concurrently,
)

# Maps each arm to its outreach value. Members with any other value belong to neither arm.
ARMS = {"control": 0, "treated": 1}

SCORE_COLUMNS = ("member_id", "prob_if_ignored", "prob_if_called", "uplift_score")


def _select_by_arm(
    control_value: Column | str, treated_value: Column | str, treatment_col: str
) -> Column:
    return when(col(treatment_col) == ARMS["treated"], treated_value).otherwise(
        control_value
    )


def with_arm(members_df: DataFrame, treatment_col: str = "outreach") -> DataFrame:
    """Filter to members in the control or treated arm and add the arm name as `arm`."""
    assigned_df = members_df.filter(col(treatment_col).isin(*ARMS.values()))
    return assigned_df.withColumn(
        "arm", _select_by_arm("control", "treated", treatment_col)
    )


def with_arm_weights(
    members_df: DataFrame, target_col: str = "churn", treatment_col: str = "outreach"
) -> DataFrame:
    """Return the labelled members of both arms with their `arm` and a `weight` that balances the classes within it."""
    labelled_df = with_arm(filter_labelled(members_df, target_col), treatment_col)
    counts = {arm: {} for arm in ARMS}
    for arm, label, count in labelled_df.groupBy("arm", target_col).count().collect():
        counts[arm][label] = count
    control_weight, treated_weight = (
        balanced_weight(counts[arm], target_col) for arm in ARMS
    )
    return labelled_df.withColumn(
        "weight", _select_by_arm(control_weight, treated_weight, treatment_col)
    )


def with_uplift(probabilities_df: DataFrame) -> DataFrame:
    """Add `uplift_score`, the reduction in churn probability from a call. A positive score means that calling helps."""
    return probabilities_df.withColumn(
        "uplift_score", expr("prob_if_ignored - prob_if_called")
    )


def valid_uplift_scores(probabilities_df: DataFrame) -> DataFrame:
    """Compute uplift scores from precomputed probabilities, dropping members with a null or non-finite score."""
    return with_uplift(probabilities_df).filter(is_finite("uplift_score"))


def observed_arm_predictions(scored_df: DataFrame) -> DataFrame:
    """Return each member's observed `arm` and its `churn_prob`. The counterfactual prediction cannot be evaluated."""
    observed_arm_prob = _select_by_arm(
        col("prob_if_ignored"), col("prob_if_called"), "outreach"
    )
    return with_arm(scored_df).select(
        "member_id", "arm", "churn", observed_arm_prob.alias("churn_prob")
    )


@dataclass(frozen=True)
class UpliftModel:
    """A fitted T-learner with one churn forest per arm."""

    control: ChurnForest
    treated: ChurnForest

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        target_col: str = "churn",
        treatment_col: str = "outreach",
    ) -> "UpliftModel":
        """Train both forests, excluding the treatment from the features. Raises ValueError if an arm lacks a class."""
        input_cols = [name for name in features if name != treatment_col]

        def fit_arm(arm: str) -> ChurnForest:
            try:
                return ChurnForest.fit(
                    df.filter(col(treatment_col) == ARMS[arm]),
                    input_cols,
                    settings,
                    target_col,
                )
            except ValueError as error:
                raise ValueError(f"The {arm} arm cannot be trained. {error}") from error

        n_nodes = settings.estimated_nodes(df.count() // len(ARMS))
        return cls(
            *run_fits_concurrently(
                df.sparkSession, [(n_nodes, partial(fit_arm, arm)) for arm in ARMS]
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `prob_if_ignored`, `prob_if_called` and `uplift_score` to each row of a batch or streaming DataFrame."""
        control_scored_df = self.control.with_probability(df, "prob_if_ignored")
        return with_uplift(
            self.treated.with_probability(control_scored_df, "prob_if_called")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances per `arm`. A feature important in only one arm suggests a treatment interaction."""
        control_df, treated_df = (
            getattr(self, arm).importances(spark).select(lit(arm).alias("arm"), "*")
            for arm in ARMS
        )
        return control_df.unionByName(treated_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both forests under `path`."""
        run_concurrently(
            spark,
            [partial(getattr(self, arm).save, spark, f"{path}/{arm}") for arm in ARMS],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UpliftModel":
        """Load a saved model from `path`."""
        return cls(
            *run_concurrently(
                spark,
                [partial(ChurnForest.load, spark, f"{path}/{arm}") for arm in ARMS],
            )
        )
