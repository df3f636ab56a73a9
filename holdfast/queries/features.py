"""Queries that build the member feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators.alignment import aligned_features
from holdfast.operators.anchors import DEFAULT_PHRASES, score_feature_names
from holdfast.operators.features import (
    FeatureBuilder,
    standard_features,
    with_flag_list,
)
from holdfast.operators.personas import PERSONA_FEATURES
from holdfast.plans.features import run_features
from holdfast.queries import inputs
from holdfast.queries.behavior import ENGAGEMENT_FEATURES_SQL
from holdfast.queries.claims import CLAIM_CATEGORY_FLAGS_SQL, CLAIM_FEATURES_SQL
from holdfast.sources.tables import read_member_tables
from holdfast.sources.workspace import scratch_folder


def _build_feature_table(
    spark: SparkSession, data_dir: str, point_in_time: bool
) -> DataFrame:
    builder = inputs.feature_builder(spark, data_dir, point_in_time)
    model, df = run_features(
        read_member_tables(spark, data_dir),
        builder,
        scratch_folder(spark, "member-features"),
    )
    return with_flag_list(df, model.categories)


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return its output, with the claim flags combined into one string column."""
    return _build_feature_table(spark, data_dir, point_in_time=False)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the cutoff also applied to web visits and claims, to prevent leakage."""
    return _build_feature_table(spark, data_dir, point_in_time=True)


def semantic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's anchor scores and persona components, filled with 0 for members without web visits."""
    tables = read_member_tables(spark, data_dir, ["web_visits"])
    builder = inputs.feature_builder(spark, data_dir)
    _, df = builder.fit_transform(tables, col("split") == "train")
    return df.select(
        "member_id", *score_feature_names(builder.scorer.names), *PERSONA_FEATURES
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test feature vectors without web visits, aligned to the schema of a model trained on all features."""
    tables = read_member_tables(spark, data_dir, ["app_usage", "claims"])
    model, df = FeatureBuilder().fit_transform(tables, col("split") == "train")
    expected_cols = standard_features(list(DEFAULT_PHRASES), model.categories)
    return df.filter("split = 'test'").select(
        "member_id", aligned_features(df, expected_cols).alias("features")
    )


ALIGNED_FEATURES_SQL = f"""
SELECT member_id,
       ([tenure_days, app_days_since, app_total_events, app_unique_days, app_intensity, app_is_active_late]::DOUBLE[]
        || [0 FOR absent IN range(16)]
        || [coalesce(total_claims, 0), coalesce(max_severity, 0), coalesce(unique_conditions, 0)]
        || coalesce(flags, []))::DOUBLE[] AS features
FROM churn_labels JOIN ({ENGAGEMENT_FEATURES_SQL}) USING (member_id)
LEFT JOIN ({CLAIM_FEATURES_SQL}) USING (member_id)
LEFT JOIN (SELECT member_id, list(flag ORDER BY position) AS flags FROM ({CLAIM_CATEGORY_FLAGS_SQL}) GROUP BY ALL)
    USING (member_id)
WHERE split = 'test'
"""
