"""Propensity scores (the probability of being called), for correcting backtests where outreach was not randomized."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast.operators.forest import class_counts, filter_labelled
from holdfast.operators.outcomes import arm_counts, with_churn_rates
from holdfast.operators.profiling import with_z_scores
from holdfast.sources.workspace import materialize


def with_propensity(
    df: DataFrame, features: Sequence[str], l2_penalty: float = 0.005
) -> DataFrame:
    """Return the members of both arms with a `propensity` from an L2-regularized logistic regression on z-scores.

    The fit minimizes the mean log loss plus `l2_penalty` times the sum of squared coefficients. If all members are in
    the same arm, the propensity is their outreach value.
    """
    members_df = materialize(filter_labelled(df, "outreach"), "arms")
    if len(class_counts(members_df, "outreach")) < 2:
        return members_df.withColumn("propensity", col("outreach").cast("double"))
    scaled_df = with_z_scores(members_df, features).withColumn(
        "z_scores", array_to_vector(col("z_scores"))
    )
    estimator = LogisticRegression(
        featuresCol="z_scores",
        labelCol="outreach",
        rawPredictionCol="",
        predictionCol="",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=200,
    )
    scored_df = estimator.fit(scaled_df).transform(scaled_df)
    return scored_df.withColumn(
        "propensity", vector_to_array(col("probability"))[1]
    ).drop("z_scores", "probability")


def adjusted_uplift(members_df: DataFrame) -> DataFrame:
    """Return one row with the realized uplift before and after inverse propensity weighting. Requires `propensity`.

    Each member is weighted by the inverse probability of being in their observed arm. This makes both arms resemble
    the overall population on the covariates that the propensity was estimated from.
    """
    weighted_df = filter_labelled(members_df).withColumn(
        "weight", expr("1 / if(outreach = 1, propensity, 1 - propensity)")
    )
    rate_template = "try_divide(sum(weight * churn) FILTER (WHERE outreach = {0}), sum(weight) FILTER (WHERE outreach = {0}))"
    counts_df = weighted_df.agg(
        *arm_counts(),
        expr(
            f"{rate_template.format(0)} - {rate_template.format(1)} AS adjusted_uplift"
        ),
    )
    return with_churn_rates(counts_df).select(
        "control_members", "treated_members", "realized_uplift", "adjusted_uplift"
    )
