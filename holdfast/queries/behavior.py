"""Queries for member tenure and activity features."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import CUTOFF, WINDOW_DAYS
from holdfast.operators import behavior, features
from holdfast.plans.incremental import BehaviorStore, backfill_behavior
from holdfast.sources.tables import read_member_tables, read_table
from holdfast.sources.workspace import scratch_folder

EVENT_LOG_CUTOFF = datetime(2024, 1, 29)


def behavior_measures_sql(
    prefix: str, time_col: str = '"timestamp"', cutoff: str = "TIMESTAMP '2025-07-15'"
) -> str:
    """Build the SQL aggregate expressions for the five behavior features."""
    days_since = f"(epoch_us({cutoff}) - epoch_us(max({time_col}))) // 86400000000"
    return f"""{days_since} AS {prefix}days_since, count(*) AS {prefix}total_events,
       count(DISTINCT {time_col}::DATE) AS {prefix}unique_days,
       count(*) / count(DISTINCT {time_col}::DATE) AS {prefix}intensity,
       ({days_since} <= 3)::INT AS {prefix}is_active_late"""


def cutoff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app sessions eligible for behavior features: those strictly before the cutoff."""
    return behavior.filter_before_cutoff(read_table(spark, data_dir, "app_usage"))


SESSIONS_BEFORE_CUTOFF_SQL = (
    """SELECT * FROM app_usage WHERE "timestamp" < '2025-07-15'"""
)


def tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's tenure in whole days from signup to the cutoff, or null if the signup date is missing."""
    return features.with_tenure(read_table(spark, data_dir, "churn_labels")).select(
        "member_id", "tenure_days"
    )


TENURE_SQL = (
    "SELECT member_id, DATE '2025-07-15' - signup_date AS tenure_days FROM churn_labels"
)


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and intensity per user of the generic event log, which has its own schema and cutoff."""
    return behavior.behavior_features(
        read_table(spark, data_dir, "events"), EVENT_LOG_CUTOFF, "user_id", "ts"
    )


EVENT_LOG_BEHAVIOR_SQL = f"""
SELECT user_id AS member_id, {behavior_measures_sql("", "ts", "TIMESTAMP '2024-01-29'")}
FROM events WHERE user_id IS NOT NULL AND ts < '2024-01-29' GROUP BY user_id
"""


def behavior_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app behavior per member from a table bootstrapped with pre-cutoff batches, then upserted day by day."""
    store = BehaviorStore(spark, scratch_folder(spark, "app-behavior"), "app_")
    df = store.catch_up(
        read_table(spark, data_dir, "app_usage"), history_before=CUTOFF.date()
    )
    return df.select(
        "member_id",
        *behavior.behavior_feature_names("app_"),
        "first_load_date",
        "last_load_date",
    )


APP_BEHAVIOR_SQL = f"""
SELECT member_id, {behavior_measures_sql("app_")}, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM app_usage WHERE member_id IS NOT NULL AND "timestamp" < '2025-07-15' GROUP BY member_id
"""

WEB_BEHAVIOR_SQL = f"""
SELECT member_id, {behavior_measures_sql("web_")}
FROM web_visits WHERE member_id IS NOT NULL AND "timestamp" < '2025-07-15' GROUP BY member_id
"""


def behavior_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return end-of-day snapshots of web behavior for each day of the observation window."""
    visits = read_table(spark, data_dir, "web_visits")
    last_cutoff = CUTOFF.date()
    first_cutoff = last_cutoff - timedelta(days=WINDOW_DAYS - 1)
    return backfill_behavior(
        visits,
        scratch_folder(spark, "web-snapshots"),
        first_cutoff,
        last_cutoff,
        "web_",
    )


WEB_BEHAVIOR_HISTORY_SQL = f"""
SELECT member_id, cutoff::DATE AS cutoff_date, {behavior_measures_sql("web_", cutoff="cutoff")}
FROM (SELECT *, unnest(generate_series(TIMESTAMP '2025-07-02', TIMESTAMP '2025-07-15', INTERVAL 1 DAY)) AS cutoff
      FROM web_visits)
WHERE member_id IS NOT NULL AND "timestamp" < cutoff GROUP BY member_id, cutoff
"""


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenure and app and web behavior features for every member. Recency defaults to 999 for inactive members."""
    features_df = features.engagement_features(read_member_tables(spark, data_dir))
    return features_df.select("member_id", *features.ENGAGEMENT_FEATURES)


ENGAGEMENT_FEATURES_SQL = f"""
SELECT member_id, coalesce(DATE '2025-07-15' - signup_date, 0) AS tenure_days,
       coalesce(app_days_since, 999) AS app_days_since, coalesce(COLUMNS('^app_[tui].*'), 0) AS '\\0',
       coalesce(web_days_since, 999) AS web_days_since, coalesce(COLUMNS('^web_[tui].*'), 0) AS '\\0'
FROM churn_labels LEFT JOIN ({APP_BEHAVIOR_SQL}) USING (member_id) LEFT JOIN ({WEB_BEHAVIOR_SQL}) USING (member_id)
"""
