"""Streaming queries. Each replays its warehouse table through a streaming job and returns the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.scoring import ScoringModel
from holdfast.queries import inputs
from holdfast.queries.backtests import ARM_OUTCOMES_SQL
from holdfast.queries.behavior import WEB_BEHAVIOR_SQL
from holdfast.queries.claims import CLASSIFIED_CLAIMS_SQL
from holdfast.queries.content import SCORED_VISITS_SQL
from holdfast.queries.loading import TYPED_LINES_SQL
from holdfast.sources.csv_lines import FILE_KEY_COLUMNS, table_name_from_path
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import scratch_folder
from holdfast.streaming.alerts import risk_alerts_job
from holdfast.streaming.ingest import ingest_job
from holdfast.streaming.members import behavior_job, claims_job
from holdfast.streaming.monitors import campaign_job, daily_activity_job
from holdfast.streaming.replay import replay_table, replay_grouped_by_key
from holdfast.streaming.scoring import scoring_job


def _replay_member_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    return replay_table(spark, data_dir, table_name, ["member_id", *columns])


def stream_csv_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered claims files as a stream and return the typed claims table."""
    lines = read_table(spark, data_dir, "csv_lines").filter(
        table_name_from_path() == "claims"
    )
    output_dir = scratch_folder(spark, "claims-ingest")
    return replay_grouped_by_key(
        lines, FILE_KEY_COLUMNS, lambda stream: ingest_job(stream, "claims", output_dir)
    )


DELIVERED_CLAIMS_SQL = f"""
SELECT drop_id, file_path, line_no, member_id, icd_code, diagnosis_date FROM ({TYPED_LINES_SQL})
WHERE table_name = 'claims' AND reason IS NULL
"""


def stream_web_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all web visits and return each member's recency, frequency and intensity features."""
    visits = _replay_member_table(spark, data_dir, "web_visits", "timestamp")
    return behavior_job(
        visits, scratch_folder(spark, "web-behavior"), "web_"
    ).catch_up()


CURRENT_WEB_BEHAVIOR_SQL = WEB_BEHAVIOR_SQL


def stream_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all claims and return each member's claim count, max severity, condition count and first severe claim date."""
    claims = _replay_member_table(
        spark, data_dir, "claims", "icd_code", "diagnosis_date"
    )
    return claims_job(claims, scratch_folder(spark, "claim-features")).catch_up()


CURRENT_CLAIM_FEATURES_SQL = f"""
SELECT member_id, count(nullif(icd_code, '')) AS total_claims, max(severity) AS max_severity,
       count(DISTINCT category) AS unique_conditions, min(diagnosis_date) FILTER (severity = 3) AS severe_since
FROM ({CLASSIFIED_CLAIMS_SQL}) WHERE member_id IS NOT NULL GROUP BY member_id
"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the app and web feeds and return daily event and active member counts."""
    app_usage, web_visits = (
        _replay_member_table(spark, data_dir, name, "timestamp")
        for name in ("app_usage", "web_visits")
    )
    return daily_activity_job(
        app_usage, web_visits, scratch_folder(spark, "daily-activity")
    ).catch_up()


DAILY_ACTIVITY_SQL = """
SELECT "timestamp"::DATE AS activity_date, count(*) FILTER (feed = 'app') AS app_events,
       count(*) FILTER (feed = 'web') AS web_events, count(DISTINCT member_id) AS active_members
FROM (SELECT member_id, "timestamp", 'app' AS feed FROM app_usage
      UNION ALL SELECT member_id, "timestamp", 'web' FROM web_visits)
WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per member and day with a visit to cancellation-related content."""
    visits = _replay_member_table(
        spark, data_dir, "web_visits", "title", "description", "timestamp"
    )
    scorer = inputs.anchor_scorer(spark, data_dir)
    return risk_alerts_job(
        visits, scorer, scratch_folder(spark, "risk-alerts")
    ).catch_up()


RISK_ALERTS_SQL = f"""
SELECT member_id, "timestamp"::DATE AS alert_date, count(*) AS risk_visits, max(score_risk) AS max_score,
       min("timestamp") AS first_visit
FROM ({SCORED_VISITS_SQL}) WHERE member_id IS NOT NULL AND "timestamp" IS NOT NULL AND score_risk >= 0.5 GROUP BY ALL
"""


def stream_campaign_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all member outcomes and return the realized uplift of each cost scenario's call list."""
    outcomes = _replay_member_table(
        spark, data_dir, "churn_labels", "churn", "outreach"
    )
    return campaign_job(
        outcomes,
        inputs.pilot_uplift(spark, data_dir),
        scratch_folder(spark, "campaign"),
    ).catch_up()


CAMPAIGN_OUTCOMES_SQL = f"""
SELECT cost_per_call, count(member_id) AS list_size, {ARM_OUTCOMES_SQL}
FROM (SELECT unnest([0, 1, 5, 10, 20]) AS cost_per_call)
LEFT JOIN ({inputs.PILOT_UPLIFT_SQL}) ON 100 * uplift_score > cost_per_call GROUP BY cost_per_call
"""


def stream_uplift_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of test members with an uplift model that is trained once, saved and reloaded."""
    train, _ = inputs.read_train_test_tables(spark, data_dir)
    builder = inputs.feature_builder(spark, data_dir)
    output_dir = scratch_folder(spark, "uplift-scoring")
    activity = builder.summarize(train).stored()
    model = ScoringModel.load_or_train(f"{output_dir}/model", train, builder, activity)
    test_members = _replay_member_table(
        spark, data_dir, "churn_labels", "signup_date", "split"
    ).filter("split = 'test'")
    return scoring_job(test_members, activity, model, output_dir).catch_up()
