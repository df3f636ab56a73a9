"""Backtest queries that measure the effect of outreach calls on churn, overall and by cohort."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import backtest, cohorts, profiling
from holdfast.operators.features import ENGAGEMENT_FEATURES, engagement_features
from holdfast.operators.propensity import adjusted_uplift, with_propensity
from holdfast.operators.targeting import Economics, best_list_size, rank_members
from holdfast.plans.outreach import backtest_call_list, export_call_list
from holdfast.queries.behavior import ENGAGEMENT_FEATURES_SQL
from holdfast.queries.claims import CLAIM_FEATURES_SQL
from holdfast.queries.content import ANCHOR_PROFILE_SQL
from holdfast.queries.inputs import (
    PILOT_UPLIFT_SQL,
    anchor_scorer,
    labels,
    pilot_uplift,
)
from holdfast.sources.tables import read_member_tables, read_table, table_path
from holdfast.sources.workspace import scratch_folder

ARM_OUTCOMES_SQL = """
       count(*) FILTER (outreach = 0 AND churn IN (0, 1)) AS control_members,
       count(*) FILTER (outreach = 1 AND churn IN (0, 1)) AS treated_members,
       avg(churn) FILTER (outreach = 0 AND churn IN (0, 1)) AS control_churn_rate,
       avg(churn) FILTER (outreach = 1 AND churn IN (0, 1)) AS treated_churn_rate,
       control_churn_rate - treated_churn_rate AS realized_uplift
"""


def realized_uplift(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Export the call list, read it back, and compare churn rates between its treated and control members."""
    exported = export_call_list(
        pilot_uplift(spark, data_dir), scratch_folder(spark, "call-list")
    )
    return backtest_call_list(
        spark, exported.path, table_path(data_dir, "churn_labels"), exported.size
    )


REALIZED_UPLIFT_SQL = f"""
SELECT count(*) AS list_size, count(*) FILTER (is_known) AS matched, {ARM_OUTCOMES_SQL},
       CASE WHEN realized_uplift IS NULL THEN 'not_enough_history' WHEN realized_uplift > 0 THEN 'success'
            ELSE 'warning' END AS verdict
FROM ({PILOT_UPLIFT_SQL}) WHERE 100 * uplift_score > 5
"""


def listed_member_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows used in the backtest: the top-ranked members, up to the most profitable list size."""
    scores = pilot_uplift(spark, data_dir)
    top_members = backtest.top_n_by_rank(
        rank_members(scores), best_list_size(scores).first().best_n
    )
    return labels(spark, data_dir).join(top_members, "member_id", "left_semi")


LISTED_MEMBER_LABELS_SQL = f"""
SELECT * FROM churn_labels WHERE member_id IN (SELECT member_id FROM ({PILOT_UPLIFT_SQL}) WHERE 100 * uplift_score > 5)
"""


def _call_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot_uplift(spark, data_dir).filter(Economics().is_worth_calling())


def realized_uplift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call list's realized uplift with a 95% bootstrap confidence interval."""
    return backtest.uplift_interval(
        _call_list_members(spark, data_dir), labels(spark, data_dir)
    )


def propensity_adjusted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call list's realized uplift, propensity-adjusted for confounding by tenure and behavior."""
    members = with_propensity(
        engagement_features(read_member_tables(spark, data_dir)), ENGAGEMENT_FEATURES
    )
    return adjusted_uplift(
        members.join(_call_list_members(spark, data_dir), "member_id", "left_semi")
    )


def uplift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and realized uplift for each decile of the ranking."""
    return backtest.uplift_deciles(
        pilot_uplift(spark, data_dir), labels(spark, data_dir)
    )


UPLIFT_DECILES_SQL = f"""
SELECT decile::INT AS decile, count(*) AS members, avg(uplift_score) AS predicted_uplift, {ARM_OUTCOMES_SQL}
FROM (SELECT *, 10 * (rank - 1) // count(*) OVER () + 1 AS decile FROM ({PILOT_UPLIFT_SQL})) GROUP BY 1
"""


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Qini curve: realized uplift and incremental members retained at every list size."""
    return backtest.qini_curve(pilot_uplift(spark, data_dir), labels(spark, data_dir))


QINI_CURVE_SQL = f"""
SELECT *,
       control_churners / nullif(control_members, 0) - treated_churners / nullif(treated_members, 0) AS realized_uplift,
       realized_uplift * treated_members AS members_saved
FROM (SELECT member_id, row_number() OVER down AS rank,
             count(*) FILTER (outreach = 0) OVER down AS control_members,
             count(*) FILTER (outreach = 0 AND churn = 1) OVER down AS control_churners,
             count(*) FILTER (outreach = 1) OVER down AS treated_members,
             count(*) FILTER (outreach = 1 AND churn = 1) OVER down AS treated_churners
      FROM ({PILOT_UPLIFT_SQL}) WHERE churn IN (0, 1) AND outreach IN (0, 1)
      WINDOW down AS (ORDER BY uplift_score DESC, member_id))
"""


def risk_vs_uplift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized uplift when targeting by uplift, by churn risk at the same list size, and calling everyone."""
    return backtest.policy_outcomes(
        pilot_uplift(spark, data_dir), labels(spark, data_dir)
    )


POLICY_OUTCOMES_SQL = f"""
WITH scores AS (SELECT *, 100 * uplift_score > 5 AS is_listed FROM ({PILOT_UPLIFT_SQL})), chosen AS (
    SELECT 'everyone' AS policy, * FROM scores
    UNION ALL SELECT 'uplift', * FROM scores WHERE is_listed
    UNION ALL SELECT 'risk', * FROM scores
    QUALIFY row_number() OVER (ORDER BY prob_if_ignored DESC, member_id) <= count(*) FILTER (is_listed) OVER ()
)
SELECT policy, count(member_id) AS members, count(*) FILTER (is_listed) AS overlap, {ARM_OUTCOMES_SQL}
FROM (SELECT unnest(['uplift', 'risk', 'everyone']) AS policy) LEFT JOIN chosen USING (policy) GROUP BY policy
"""


def outreach_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call list membership and observed churn rate by health severity."""
    claims = read_table(spark, data_dir, "claims")
    return cohorts.summarize_list_by_severity(
        pilot_uplift(spark, data_dir), claims, labels(spark, data_dir)
    )


OUTREACH_BY_SEVERITY_SQL = f"""
SELECT coalesce(max_severity, -1) AS max_severity, count(*) AS members,
       count(*) FILTER (100 * uplift_score > 5) AS listed,
       sum(greatest(100 * uplift_score - 5, 0)) AS projected_profit, avg(churn) FILTER (churn IN (0, 1)) AS churn_rate
FROM ({PILOT_UPLIFT_SQL}) LEFT JOIN ({CLAIM_FEATURES_SQL}) USING (member_id) GROUP BY 1
"""


def priority_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treated and control churn rates for members with each priority diagnosis, and for those with none."""
    return cohorts.diagnosis_outcomes(
        labels(spark, data_dir), read_table(spark, data_dir, "claims")
    )


DIAGNOSIS_OUTCOMES_SQL = f"""
WITH cohorts AS (SELECT unnest(['E11.9', 'I10', 'Z71.3', 'none']) AS cohort), diagnosed AS (
    SELECT DISTINCT member_id, cohort FROM claims
    JOIN cohorts ON upper(regexp_replace(icd_code, '[ .]', '', 'g')) = replace(cohort, '.', '')
), members AS (
    SELECT member_id, churn, outreach, coalesce(cohort, 'none') AS cohort
    FROM churn_labels LEFT JOIN diagnosed USING (member_id)
)
SELECT cohort, count(member_id) AS members, {ARM_OUTCOMES_SQL}
FROM cohorts LEFT JOIN members USING (cohort) GROUP BY cohort
"""


def content_interest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treated and control churn rates for members who visited pages matching each anchor concept."""
    visits = read_table(spark, data_dir, "web_visits")
    return cohorts.reader_outcomes(
        labels(spark, data_dir), visits, anchor_scorer(spark, data_dir)
    )


READER_OUTCOMES_SQL = f"""
WITH strongest AS (
    SELECT member_id, unnest(['risk', 'medical', 'fitness', 'lifestyle']) AS anchor,
           unnest([score_risk_max, score_medical_max, score_fitness_max, score_lifestyle_max]) AS score
    FROM ({ANCHOR_PROFILE_SQL})
), readers AS (FROM strongest JOIN churn_labels USING (member_id) WHERE score >= 0.5)
SELECT anchor, count(member_id) AS members, {ARM_OUTCOMES_SQL}
FROM anchor_phrases LEFT JOIN readers USING (anchor) GROUP BY anchor
"""


def treatment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-treatment covariate balance of treated and control members on tenure and behavior, per split."""
    members = engagement_features(read_member_tables(spark, data_dir))
    return profiling.treatment_balance(members, ENGAGEMENT_FEATURES, ["split"])


TREATMENT_BALANCE_SQL = f"""
SELECT split, feature,
       avg(value) FILTER (outreach = 0) AS control_mean, avg(value) FILTER (outreach = 1) AS treated_mean,
       (treated_mean - control_mean)
       / nullif(sqrt((var_pop(value) FILTER (outreach = 0) + var_pop(value) FILTER (outreach = 1)) / 2), 0)
           AS standardized_diff
FROM (UNPIVOT ({ENGAGEMENT_FEATURES_SQL}) ON COLUMNS(* EXCLUDE member_id)::DOUBLE INTO NAME feature VALUE value)
JOIN churn_labels USING (member_id) WHERE outreach IN (0, 1) GROUP BY split, feature
"""
