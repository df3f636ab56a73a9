"""Churn outcomes for member cohorts defined by diagnosis, claim severity and web content viewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, bool_or, col, count, expr

from holdfast.functions.diagnosis import matches_code
from holdfast.functions.text import page_key
from holdfast.operators.anchors import MIN_READER_SCORE, AnchorScorer
from holdfast.operators.claims import claim_features
from holdfast.operators.outcomes import OUTCOME_COLUMNS, cohort_outcomes, with_labels
from holdfast.operators.targeting import Economics

# The priority diagnoses: type 2 diabetes, essential hypertension and dietary counselling.
PRIORITY_CODES = ("E11.9", "I10", "Z71.3")

NO_CLAIMS_SEVERITY = -1


def _flag_members_by_events(
    labels: DataFrame, events: DataFrame, conditions: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Return the members and one boolean column per condition, true if any of the member's events matches it."""
    any_match = array(*[bool_or(condition) for condition in conditions]).alias("met")
    matches_df = (
        events.filter(array_contains(array(*conditions), True))
        .groupBy("member_id")
        .agg(any_match)
    )
    flags = [col("met")[i].eqNullSafe(True) for i in range(len(conditions))]
    return labels.join(matches_df, "member_id", "left"), flags


def diagnosis_outcomes(
    labels: DataFrame, claims: DataFrame, codes: Sequence[str] = PRIORITY_CODES
) -> DataFrame:
    """Compute churn with and without outreach per diagnosis code, plus a 'none' cohort that matches no code."""
    members_df, code_flags = _flag_members_by_events(
        labels, claims, [matches_code(col("icd_code"), code) for code in codes]
    )
    cohorts = {
        **dict(zip(codes, code_flags)),
        "none": ~array_contains(array(*code_flags), True),
    }
    return cohort_outcomes(members_df, cohorts, "cohort").select(
        "cohort", "members", *OUTCOME_COLUMNS
    )


def reader_outcomes(
    labels: DataFrame,
    visits: DataFrame,
    scorer: AnchorScorer,
    min_score: float = MIN_READER_SCORE,
) -> DataFrame:
    """Compute churn with and without outreach per anchor, for members who visited a page scoring at least `min_score`."""
    member_pages_df = (
        visits.filter("member_id IS NOT NULL")
        .select("member_id", page_key())
        .distinct()
    )
    scored_df = scorer.catalog(visits).attach(member_pages_df, "page_key", "scores")
    members_df, reader_flags = _flag_members_by_events(
        labels,
        scored_df,
        [scorer.score(anchor) >= min_score for anchor in scorer.names],
    )
    outcomes_df = cohort_outcomes(
        members_df, dict(zip(scorer.names, reader_flags)), "anchor"
    )
    return outcomes_df.select("anchor", "members", *OUTCOME_COLUMNS)


def summarize_list_by_severity(
    scores: DataFrame,
    claims: DataFrame,
    labels: DataFrame,
    economics: Economics = Economics(),
) -> DataFrame:
    """Aggregate scored members by maximum claim severity: count, outreach list size, projected profit and churn rate."""
    severity_df = claim_features(claims).select("member_id", "max_severity")
    return (
        with_labels(scores.join(severity_df, "member_id", "left"), labels)
        .fillna({"max_severity": NO_CLAIMS_SEVERITY})
        .groupBy("max_severity")
        .agg(
            count("*").alias("members"),
            economics.list_size().alias("listed"),
            economics.list_profit().alias("projected_profit"),
            expr("avg(churn) FILTER (WHERE churn IN (0, 1)) AS churn_rate"),
        )
    )
