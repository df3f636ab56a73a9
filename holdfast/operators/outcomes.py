"""Observed churn rates with and without outreach, shared by all backtests.

Realized uplift is the control arm's churn rate minus the treated arm's. A member is included in an arm only if both
churn and outreach are 0 or 1. The difference is a causal effect only to the extent that outreach was randomized.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

# SQL predicate for each of the four arm counts.
ARM_CONDITIONS = {
    "control_members": "outreach = 0 AND churn IN (0, 1)",
    "control_churners": "outreach = 0 AND churn = 1",
    "treated_members": "outreach = 1 AND churn IN (0, 1)",
    "treated_churners": "outreach = 1 AND churn = 1",
}

OUTCOME_COLUMNS = (
    "control_members",
    "treated_members",
    "control_churn_rate",
    "treated_churn_rate",
    "realized_uplift",
)


def with_labels(df: DataFrame, labels_df: DataFrame, how: str = "left") -> DataFrame:
    """Join the `churn` and `outreach` labels on `member_id`."""
    return df.join(labels_df.select("member_id", "churn", "outreach"), "member_id", how)


def arm_counts(predicate: str = "true") -> list[Column]:
    """Return aggregate expressions that count members and churners per arm for rows matching a SQL predicate."""
    return [
        expr(f"count_if(({predicate}) AND {condition}) AS {name}")
        for name, condition in ARM_CONDITIONS.items()
    ]


def with_churn_rates(counts_df: DataFrame) -> DataFrame:
    """Add both arms' churn rates and `realized_uplift` to arm counts. An empty arm gives a null rate and uplift."""
    control_rate = "try_divide(control_churners, control_members)"
    treated_rate = "try_divide(treated_churners, treated_members)"
    return counts_df.selectExpr(
        "*",
        f"{control_rate} AS control_churn_rate",
        f"{treated_rate} AS treated_churn_rate",
        f"{control_rate} - {treated_rate} AS realized_uplift",
    )


def cohort_outcomes(
    members_df: DataFrame,
    cohorts: Mapping[str | float, Column],
    cohort_col: str,
    extra_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `members`, arm counts, churn rates and realized uplift for each cohort, including empty cohorts.

    Cohorts are conditions on labelled members and may overlap. All are aggregated in one pass. Each entry of
    `extra_counts` adds a column counting the cohort's members that match a SQL predicate.
    """
    flags = {f"_cohort_{i}": condition for i, condition in enumerate(cohorts.values())}
    conditions = {"members": "true", **(extra_counts or {})}
    cohort_structs = [
        struct(
            lit(cohort).alias(cohort_col),
            *[
                expr(f"count_if({flag} AND ({condition})) AS {name}")
                for name, condition in conditions.items()
            ],
            *arm_counts(flag),
        )
        for cohort, flag in zip(cohorts, flags)
    ]
    counts_df = members_df.withColumns(flags).agg(
        array(*cohort_structs).alias("cohorts")
    )
    return with_churn_rates(counts_df.select(inline("cohorts")))
