"""Data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.quality import leakage_audit, quality_report
from holdfast.queries import inputs
from holdfast.queries.claims import CLASSIFIED_CLAIMS_SQL
from holdfast.sources.tables import read_member_tables, read_table


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the four input tables and count the rows that fail each data quality rule."""
    return quality_report(read_member_tables(spark, data_dir, as_stored=True))


INPUT_QUALITY_SQL = """
WITH rows AS (
    SELECT 'app_usage' AS table_name, member_id, "timestamp" AS time, load_date, [event_type] AS rest FROM app_usage
    UNION ALL SELECT 'web_visits', member_id, "timestamp", load_date, [url, title, description] FROM web_visits
    UNION ALL SELECT 'claims', member_id, diagnosis_date, load_date, [icd_code] FROM claims
), counts AS (
    SELECT table_name, count(rest) AS total_rows, count(rest) - count(member_id) AS null_member,
           count(member_id) FILTER (member_id NOT IN (SELECT member_id FROM churn_labels)) AS unknown_member,
           count(rest) - count(time) AS null_time, count(*) FILTER (time < '2025-07-01') AS before_window,
           count(*) FILTER (time >= '2025-07-15') AS after_window,
           count(*) FILTER (load_date - time::DATE > 1) AS late,
           count(rest) - count(DISTINCT (member_id, time, rest)) FILTER (rest IS NOT NULL) AS repeated,
           if(table_name = 'app_usage', count(rest) - count(*) FILTER (rest[1] = 'session'), NULL) AS bad_event_type
    FROM (SELECT unnest(['app_usage', 'web_visits', 'claims']) AS table_name) LEFT JOIN rows USING (table_name)
    GROUP BY table_name
    UNION ALL BY NAME
    SELECT 'churn_labels' AS table_name, count(*) AS total_rows, count(*) FILTER (signup_date IS NULL) AS null_signup,
           count(*) FILTER (signup_date > '2025-07-15') AS future_signup,
           count(*) FILTER (churn IS NULL OR churn NOT IN (0, 1)) AS bad_churn,
           count(*) FILTER (outreach IS NULL OR outreach NOT IN (0, 1)) AS bad_outreach
    FROM churn_labels
)
SELECT table_name, rule, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME rule VALUE failed_rows)
"""


def cutoff_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with post-cutoff visits or claims, flagging changes to favourite page or maximum severity."""
    visits, claims = (
        read_table(spark, data_dir, name) for name in ("web_visits", "claims")
    )
    return leakage_audit(inputs.labels(spark, data_dir), visits, claims)


CUTOFF_LEAKAGE_SQL = f"""
WITH pages AS (
    SELECT member_id, title, description, count(*) AS visits, count(*) FILTER ("timestamp" >= '2025-07-15') AS future
    FROM web_visits GROUP BY ALL
), reading AS (
    SELECT member_id, sum(future) AS future_visits,
           first((title, description) ORDER BY visits DESC, title, description)
               FILTER (title IS NOT NULL AND description IS NOT NULL)
           IS DISTINCT FROM
           first((title, description) ORDER BY visits - future DESC, title, description)
               FILTER (title IS NOT NULL AND description IS NOT NULL AND visits > future) AS favorite_changes
    FROM pages GROUP BY member_id
), health AS (
    SELECT member_id, count(*) FILTER (diagnosis_date >= '2025-07-15') AS future_claims,
           max(severity) IS DISTINCT FROM
           max(severity) FILTER (diagnosis_date IS NULL OR diagnosis_date < '2025-07-15') AS severity_changes
    FROM ({CLASSIFIED_CLAIMS_SQL}) GROUP BY member_id
)
SELECT member_id, coalesce(future_visits, 0)::BIGINT AS future_visits, coalesce(future_claims, 0) AS future_claims,
       coalesce(favorite_changes::INT, 0) AS favorite_changes, coalesce(severity_changes::INT, 0) AS severity_changes
FROM churn_labels LEFT JOIN reading USING (member_id) LEFT JOIN health USING (member_id)
WHERE reading.future_visits > 0 OR health.future_claims > 0
"""
