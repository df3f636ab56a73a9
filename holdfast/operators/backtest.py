"""Backtest uplift scores against observed outcomes. Scores must be finite numbers, one per member."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr, lit

from holdfast.defaults import SEED
from holdfast.operators.ordering import with_rank, with_running_sums
from holdfast.operators.outcomes import (
    ARM_CONDITIONS,
    OUTCOME_COLUMNS,
    arm_counts,
    cohort_outcomes,
    with_churn_rates,
    with_labels,
)
from holdfast.operators.targeting import (
    Economics,
    best_list_size,
    call_order,
    rank_members,
)
from holdfast.sources.tables import create_small_df


def top_n_by_rank(ranking: DataFrame, n: int) -> DataFrame:
    """Return the top `n` members by rank, even if ranks have gaps. Unlike `limit`, the result stays distributed."""
    top_ranked = ranking.filter(col("rank") <= n)
    if top_ranked.count() == n:
        return top_ranked
    return (
        with_rank(ranking, ["rank", "member_id"], "_position")
        .filter(col("_position") <= n)
        .drop("_position")
    )


def evaluate_outreach_list(outreach_list: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of listed members that have labels, their realized uplift and a verdict."""
    labeled = labels.select(
        "member_id", "churn", "outreach", lit(True).alias("is_known")
    )
    counts = outreach_list.join(labeled, "member_id", "left").agg(
        count("*").alias("list_size"), count("is_known").alias("matched"), *arm_counts()
    )
    return with_churn_rates(counts).selectExpr(
        "list_size",
        "matched",
        *OUTCOME_COLUMNS,
        "CASE WHEN realized_uplift > 0 THEN 'success' WHEN realized_uplift <= 0 THEN 'warning'"
        " ELSE 'not_enough_history' END AS verdict",
    )


def uplift_interval(
    outreach_list: DataFrame,
    labels: DataFrame,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the list's realized uplift and percentile bootstrap interval, null if either arm is empty.

    Resampling an arm's binary outcomes with replacement gives a binomially distributed churn count. Sampling that
    count directly is equivalent, and needs only four aggregate counts instead of one pass over the data per resample.
    """
    arm_stats = with_churn_rates(
        with_labels(outreach_list, labels, "inner").agg(*arm_counts())
    ).first()
    bounds = [None, None]
    if arm_stats.realized_uplift is not None:
        rng = np.random.default_rng(seed)
        control_rates = (
            rng.binomial(
                arm_stats.control_members, arm_stats.control_churn_rate, resamples
            )
            / arm_stats.control_members
        )
        treated_rates = (
            rng.binomial(
                arm_stats.treated_members, arm_stats.treated_churn_rate, resamples
            )
            / arm_stats.treated_members
        )
        bounds = np.quantile(
            control_rates - treated_rates, [(1 - confidence) / 2, (1 + confidence) / 2]
        ).tolist()
    return create_small_df(
        outreach_list.sparkSession,
        [
            (
                arm_stats.control_members,
                arm_stats.treated_members,
                arm_stats.realized_uplift,
                *bounds,
            )
        ],
        "control_members bigint, treated_members bigint, "
        "realized_uplift double, lower_bound double, upper_bound double",
    )


def uplift_deciles(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare predicted and realized uplift per decile of the ranking. Decile 1 has the highest scores."""
    ranked = rank_members(scores)
    decile = expr(f"int(10 * (rank - 1) DIV {max(ranked.count(), 1)}) + 1 AS decile")
    decile_stats = (
        with_labels(ranked, labels)
        .groupBy(decile)
        .agg(
            count("*").alias("members"),
            avg("uplift_score").alias("predicted_uplift"),
            *arm_counts(),
        )
    )
    return with_churn_rates(decile_stats).select(
        "decile", "members", "predicted_uplift", *OUTCOME_COLUMNS
    )


def qini_curve(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute realized uplift and `members_saved` at every list size, over members in the treated or control arm."""
    labeled = with_labels(scores.select("member_id", "uplift_score"), labels, "inner")
    increments = {
        "rank": lit(1),
        **{
            name: expr(f"int({condition})")
            for name, condition in ARM_CONDITIONS.items()
        },
    }
    counts = with_running_sums(
        labeled.filter("churn IN (0, 1) AND outreach IN (0, 1)"),
        call_order(),
        increments,
    )
    return with_churn_rates(counts).selectExpr(
        "member_id",
        *increments,
        "realized_uplift",
        "realized_uplift * treated_members AS members_saved",
    )


def policy_outcomes(
    scores: DataFrame, labels: DataFrame, economics: Economics = Economics()
) -> DataFrame:
    """Compare three outreach policies: targeting by uplift, targeting as many by churn risk, and calling everyone.

    `overlap` is the number of members selected by a policy who are also on the uplift list.
    """
    list_size = best_list_size(scores, economics).first().best_n
    candidates = scores.select(
        "member_id", "prob_if_ignored", economics.is_worth_calling().alias("is_listed")
    )
    risk_ranked = with_rank(
        candidates, [desc("prob_if_ignored"), "member_id"], "risk_rank"
    )
    policies = {
        "uplift": col("is_listed"),
        "risk": col("risk_rank") <= list_size,
        "everyone": lit(True),
    }
    outcomes = cohort_outcomes(
        with_labels(risk_ranked, labels), policies, "policy", {"overlap": "is_listed"}
    )
    return outcomes.select("policy", "members", "overlap", *OUTCOME_COLUMNS)
