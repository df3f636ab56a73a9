"""Shared query inputs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.anchors import AnchorScorer
from holdfast.operators.encoders import WordVectorEncoder
from holdfast.operators.features import FeatureBuilder
from holdfast.operators.outcomes import with_labels
from holdfast.operators.uplift import valid_uplift_scores
from holdfast.plans.features import PreparedFeatures, prepare_features, prepare_training
from holdfast.sources.files import exists
from holdfast.sources.tables import (
    MemberTables,
    read_member_tables,
    read_table,
    table_path,
)


def word_encoder(spark: SparkSession, data_dir: str) -> WordVectorEncoder:
    """Create an encoder from the `word_vectors` table."""
    return WordVectorEncoder(read_table(spark, data_dir, "word_vectors"))


def anchor_scorer(spark: SparkSession, data_dir: str) -> AnchorScorer:
    """Create a scorer from the `anchor_phrases` table using the word vector encoder."""
    return AnchorScorer.from_phrases(
        word_encoder(spark, data_dir), read_table(spark, data_dir, "anchor_phrases")
    )


def feature_builder(
    spark: SparkSession, data_dir: str, point_in_time: bool = False
) -> FeatureBuilder:
    """Create the standard feature builder, with semantic features if `word_vectors` and `anchor_phrases` exist."""
    has_text_tables = all(
        exists(spark, table_path(data_dir, name))
        for name in ("word_vectors", "anchor_phrases")
    )
    return FeatureBuilder(
        anchor_scorer(spark, data_dir) if has_text_tables else None,
        point_in_time=point_in_time,
    )


def read_train_test_tables(
    spark: SparkSession, data_dir: str
) -> tuple[MemberTables, MemberTables]:
    """Read the train and test splits of the member tables for the modelling jobs."""
    tables = read_member_tables(spark, data_dir)
    return tables.split("train"), tables.split("test")


def prepared_features(spark: SparkSession, data_dir: str) -> PreparedFeatures:
    """Build the features for the train and test splits."""
    return prepare_features(
        *read_train_test_tables(spark, data_dir), feature_builder(spark, data_dir)
    )


def training_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the training feature table and its feature column names."""
    train_tables, _ = read_train_test_tables(spark, data_dir)
    model, train_df = prepare_training(train_tables, feature_builder(spark, data_dir))
    return train_df, list(model.features)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member labels for all splits."""
    return read_table(spark, data_dir, "churn_labels")


def pilot_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an external model's valid uplift scores for the pilot members."""
    return valid_uplift_scores(read_table(spark, data_dir, "pilot_scores"))


PILOT_UPLIFT_SQL = """
SELECT s.*, prob_if_ignored - prob_if_called AS uplift_score, churn, outreach, l.member_id IS NOT NULL AS is_known,
       row_number() OVER (ORDER BY prob_if_ignored - prob_if_called DESC, s.member_id) AS rank
FROM pilot_scores s LEFT JOIN churn_labels l ON s.member_id = l.member_id
WHERE isfinite(prob_if_ignored - prob_if_called)
"""


def pilot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the external churn models' pilot predictions to the observed labels."""
    return with_labels(
        read_table(spark, data_dir, "pilot_predictions"),
        labels(spark, data_dir),
        "inner",
    )


PILOT_OUTCOMES_SQL = """
SELECT member_id, model, churn_prob, churn FROM pilot_predictions JOIN churn_labels USING (member_id)
WHERE isfinite(churn_prob) AND churn IN (0, 1)
"""
