"""Health feature queries on the claims table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from holdfast.operators import claims
from holdfast.queries import inputs
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def icd_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its diagnosis category and severity."""
    return claims.classify_claims(
        read_table(spark, data_dir, "claims").drop("load_date")
    )


CLASSIFIED_CLAIMS_SQL = """
SELECT member_id, icd_code, diagnosis_date, coalesce(upper(nullif(icd_code, '')[1]), 'N') AS category,
       CASE WHEN category IN ('C', 'E', 'I') THEN 3 WHEN category IN ('M', 'K') THEN 2 WHEN category = 'Z' THEN 0
            ELSE 1 END AS severity
FROM claims
"""


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims per member: claim count, maximum severity, and the count and list of distinct categories."""
    features_df = claims.claim_features(read_table(spark, data_dir, "claims"))
    return features_df.withColumn("categories", array_join("categories", ","))


CLAIM_FEATURES_SQL = f"""
SELECT member_id, count(nullif(icd_code, '')) AS total_claims, max(severity) AS max_severity,
       count(DISTINCT category) AS unique_conditions, string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM ({CLASSIFIED_CLAIMS_SQL}) WHERE member_id IS NOT NULL GROUP BY member_id
"""


def claim_category_flags(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a binary flag for each member and each claim category seen in the training split.

    The fitted categories are saved to `model_dir` (a scratch directory by default) for reuse by
    `flags_from_saved_categories`.
    """
    joined_df = claims.with_categories(
        inputs.labels(spark, data_dir), read_table(spark, data_dir, "claims")
    )
    members_df = materialize(
        joined_df.select("member_id", "split", "categories"), "claim-categories"
    )
    category_model = claims.ClaimCategories(
        claims.fit_categories(members_df.filter("split = 'train'"))
    )
    model_dir = model_dir or scratch_folder(spark, "claim-flags")
    category_model.save(spark, model_dir)
    log.info(
        "Saved %d claim categories in %s", len(category_model.categories), model_dir
    )
    return category_model.flag_rows(members_df)


def flags_from_saved_categories(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Compute claim flags for a new batch using the categories saved by `claim_category_flags`."""
    members_df = claims.with_categories(
        inputs.labels(spark, data_dir), read_table(spark, data_dir, "claims")
    )
    return claims.ClaimCategories.load(spark, model_dir).flag_rows(members_df)


CLAIM_CATEGORY_FLAGS_SQL = f"""
WITH held AS (SELECT DISTINCT member_id, category, 1 AS flag FROM ({CLASSIFIED_CLAIMS_SQL})),
learned AS (
    SELECT list(DISTINCT category ORDER BY category) AS categories
    FROM held JOIN churn_labels USING (member_id) WHERE split = 'train'
), grid AS (
    SELECT member_id, unnest(categories) AS category, generate_subscripts(categories, 1)::INT AS position
    FROM (SELECT member_id, (SELECT categories FROM learned) AS categories FROM churn_labels)
)
SELECT member_id, category, position, coalesce(flag, 0) AS flag FROM grid LEFT JOIN held USING (member_id, category)
"""
