"""Compare each query that has a SQL equivalent with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from holdfast.queries import (
    backtests,
    behavior,
    claims,
    content,
    evaluation,
    features,
    loading,
    models,
    quality,
    streams,
    targeting,
)
from tests.support.compare import assert_same_table, physical_plan, run_sql

QUERY_SQL_PAIRS = [
    (loading.split_load, loading.LOAD_REPORT_SQL),
    (loading.csv_scan_web_visits, loading.DELIVERED_WEB_VISITS_SQL),
    (loading.csv_scan_labels, loading.DELIVERED_LABELS_SQL),
    (loading.csv_scan_app_usage, loading.DELIVERED_APP_USAGE_SQL),
    (loading.csv_rejects, loading.REJECTED_LINES_SQL),
    (quality.input_quality_report, quality.INPUT_QUALITY_SQL),
    (quality.cutoff_leakage_audit, quality.CUTOFF_LEAKAGE_SQL),
    (behavior.cutoff_filter, behavior.SESSIONS_BEFORE_CUTOFF_SQL),
    (behavior.tenure_days, behavior.TENURE_SQL),
    (behavior.behavior_features, behavior.EVENT_LOG_BEHAVIOR_SQL),
    (behavior.behavior_upsert, behavior.APP_BEHAVIOR_SQL),
    (behavior.behavior_backfill, behavior.WEB_BEHAVIOR_HISTORY_SQL),
    (behavior.engagement_features, behavior.ENGAGEMENT_FEATURES_SQL),
    (claims.icd_severity, claims.CLASSIFIED_CLAIMS_SQL),
    (claims.claim_features, claims.CLAIM_FEATURES_SQL),
    (claims.claim_category_flags, claims.CLAIM_CATEGORY_FLAGS_SQL),
    (content.distinct_pages, content.DISTINCT_PAGES_SQL),
    (content.page_embeddings, content.PAGE_EMBEDDINGS_SQL),
    (content.page_vector_cache_upsert, content.STORED_PAGE_VECTORS_SQL),
    (content.anchor_similarity, content.ANCHOR_SIMILARITY_SQL),
    (content.scored_visits, content.SCORED_VISITS_SQL),
    (content.anchor_profile, content.ANCHOR_PROFILE_SQL),
    (content.page_visit_counts, content.PAGE_VISIT_COUNTS_SQL),
    (content.favorite_page, content.FAVORITE_PAGE_SQL),
    (features.align_features, features.ALIGNED_FEATURES_SQL),
    (models.treatment_split, models.TRAINING_ARMS_SQL),
    (models.balanced_weights, models.BALANCED_WEIGHTS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.threshold_predict, evaluation.THRESHOLD_PREDICTIONS_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.precision_recall_curve, evaluation.PRECISION_RECALL_SQL),
    (evaluation.best_f1_threshold, evaluation.BEST_F1_THRESHOLD_SQL),
    (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (evaluation.per_arm_audit, evaluation.PER_ARM_AUDIT_SQL),
    (targeting.uplift_rank, targeting.UPLIFT_RANK_SQL),
    (targeting.outreach_list_export, targeting.CALL_LIST_SQL),
    (targeting.profit_curve, targeting.PROFIT_CURVE_SQL),
    (targeting.optimal_outreach_size, targeting.BEST_LIST_SIZE_SQL),
    (targeting.cost_sensitivity, targeting.COST_SENSITIVITY_SQL),
    (targeting.uplift_segments, targeting.UPLIFT_SEGMENTS_SQL),
    (targeting.uplift_histogram, targeting.UPLIFT_HISTOGRAM_SQL),
    (targeting.uplift_density, targeting.UPLIFT_DENSITY_SQL),
    (backtests.realized_uplift, backtests.REALIZED_UPLIFT_SQL),
    (backtests.listed_member_labels, backtests.LISTED_MEMBER_LABELS_SQL),
    (backtests.uplift_deciles, backtests.UPLIFT_DECILES_SQL),
    (backtests.qini_curve, backtests.QINI_CURVE_SQL),
    (backtests.risk_vs_uplift_backtest, backtests.POLICY_OUTCOMES_SQL),
    (backtests.outreach_by_severity, backtests.OUTREACH_BY_SEVERITY_SQL),
    (backtests.priority_cohort_outcomes, backtests.DIAGNOSIS_OUTCOMES_SQL),
    (backtests.content_interest_outcomes, backtests.READER_OUTCOMES_SQL),
    (backtests.treatment_balance, backtests.TREATMENT_BALANCE_SQL),
    (streams.stream_csv_claims, streams.DELIVERED_CLAIMS_SQL),
    (streams.stream_web_behavior, streams.CURRENT_WEB_BEHAVIOR_SQL),
    (streams.stream_claim_features, streams.CURRENT_CLAIM_FEATURES_SQL),
    (streams.stream_daily_activity, streams.DAILY_ACTIVITY_SQL),
    (streams.stream_risk_alerts, streams.RISK_ALERTS_SQL),
    (streams.stream_campaign_monitor, streams.CAMPAIGN_OUTCOMES_SQL),
]
parametrize_queries = pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)


@parametrize_queries
def test_matches_sql_on_realistic_tables(spark, small_dir, query, sql):
    assert_same_table(query(spark, small_dir), run_sql(small_dir, sql))


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_table_plan(
    spark, odd_dir, as_if_large, query, sql
):
    result_df = query(spark, odd_dir)
    assert_same_table(result_df, run_sql(odd_dir, sql))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        physical_plan(result_df).split()
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, configure, query, sql):
    configure({"spark.sql.shuffle.partitions": "2"})
    assert_same_table(query(spark, empty_dir), run_sql(empty_dir, sql))
