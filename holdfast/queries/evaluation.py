"""Evaluation metrics for external models' predictions on the pilot members."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import TUNED_THRESHOLD
from holdfast.functions.numeric import is_finite
from holdfast.operators import metrics
from holdfast.operators.outcomes import with_labels
from holdfast.operators.uplift import observed_arm_predictions
from holdfast.plans.comparison import run_comparison
from holdfast.queries import inputs
from holdfast.queries.inputs import PILOT_OUTCOMES_SQL
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import scratch_folder


def _summary_sql(source_sql: str, group_col: str) -> str:
    """Build SQL for per-group classification metrics at a 0.5 threshold, with AUC from the rank-sum formula."""
    return f"""
SELECT {group_col}, count(*) AS members, sum(churn)::BIGINT AS churners, avg((predicted = churn)::INT) AS accuracy,
       coalesce(avg(churn) FILTER (predicted = 1), 0) AS precision,
       coalesce(avg(predicted) FILTER (churn = 1), 0) AS recall,
       coalesce(2 * sum(churn * predicted) / nullif(sum(churn + predicted), 0), 0) AS f1,
       (sum(mid_rank * churn) - churners * (churners + 1) / 2) / nullif(churners * (members - churners), 0) AS auc
FROM (SELECT *, (churn_prob > 0.5)::INT AS predicted,
             rank() OVER (PARTITION BY {group_col} ORDER BY churn_prob)
             + (count(*) OVER (PARTITION BY {group_col}, churn_prob) - 1) / 2 AS mid_rank
      FROM ({source_sql}))
GROUP BY {group_col}
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model."""
    return metrics.roc_auc(inputs.pilot_outcomes(spark, data_dir), ["model"])


ROC_AUC_SQL = f"""
SELECT model, churners AS positives, members - churners AS negatives, auc
FROM ({_summary_sql(PILOT_OUTCOMES_SQL, "model")})
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.001 in a single pass, for routine monitoring."""
    return metrics.approx_roc_auc(inputs.pilot_outcomes(spark, data_dir), ["model"])


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary prediction for each model and member at the tuned threshold."""
    valid_df = read_table(spark, data_dir, "pilot_predictions").filter(
        is_finite("churn_prob")
    )
    return valid_df.withColumn("prediction", metrics.predict_at(TUNED_THRESHOLD))


THRESHOLD_PREDICTIONS_SQL = """
SELECT *, (churn_prob >= 0.4096)::INT AS prediction FROM pilot_predictions WHERE isfinite(churn_prob)
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1 at the tuned threshold, plus accuracy and averages."""
    scored_df = inputs.pilot_outcomes(spark, data_dir)
    return metrics.classification_report(
        scored_df, metrics.predict_at(TUNED_THRESHOLD), ["model"]
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH predicted AS (SELECT *, (churn_prob >= 0.4096)::INT AS prediction FROM ({PILOT_OUTCOMES_SQL})),
classes AS (
    SELECT model, if(class = 1, 'churn', 'no_churn') AS line,
           coalesce(avg((churn = class)::INT) FILTER (prediction = class), 0) AS precision,
           coalesce(avg((prediction = class)::INT) FILTER (churn = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (churn = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM predicted) GROUP BY model, class
)
FROM classes
UNION ALL SELECT model, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
          FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'accuracy', avg((churn = prediction)::INT) AS accuracy, accuracy, accuracy, count(*)
          FROM predicted GROUP BY model
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct threshold."""
    return metrics.precision_recall_curve(
        inputs.pilot_outcomes(spark, data_dir), ["model"]
    )


PRECISION_RECALL_SQL = f"""
SELECT DISTINCT model, churn_prob AS threshold, count(*) OVER down AS predicted,
       (sum(churn) OVER down)::BIGINT AS true_pos,
       avg(churn) OVER down AS precision,
       coalesce(sum(churn) OVER down / nullif(sum(churn) OVER (PARTITION BY model), 0), 1) AS recall
FROM ({PILOT_OUTCOMES_SQL}) WINDOW down AS (PARTITION BY model ORDER BY churn_prob DESC)
"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold with the highest F1 for each model."""
    return metrics.best_f1_threshold(inputs.pilot_outcomes(spark, data_dir), ["model"])


BEST_F1_THRESHOLD_SQL = f"""
SELECT *, 2 * true_pos / (2 * true_pos + false_pos + false_neg) AS f1
FROM (SELECT model, threshold, true_pos, predicted - true_pos AS false_pos,
             max(true_pos) OVER (PARTITION BY model) - true_pos AS false_neg
      FROM ({PRECISION_RECALL_SQL}))
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted and observed churn rates in ten probability bins, with its Brier score."""
    return metrics.score_calibration(inputs.pilot_outcomes(spark, data_dir), ["model"])


SCORE_CALIBRATION_SQL = f"""
SELECT model, least(greatest(floor(10 * churn_prob), 0), 9)::INT AS bin,
       count(*) AS members, avg(churn_prob) AS mean_prob,
       avg(churn) AS churn_rate, any_value(brier) AS brier_score
FROM (SELECT *, avg((churn_prob - churn) ** 2) OVER (PARTITION BY model) AS brier FROM ({PILOT_OUTCOMES_SQL}))
GROUP BY ALL
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a comparison of each model's AUC, churn recall and churn precision with the random baseline."""
    predictions_df = read_table(spark, data_dir, "pilot_predictions")
    return run_comparison(
        predictions_df,
        inputs.labels(spark, data_dir),
        scratch_folder(spark, "comparison"),
    )


MODEL_COMPARISON_SQL = f"""
WITH models AS ({_summary_sql(PILOT_OUTCOMES_SQL, "model")}), baseline AS (FROM models WHERE model = 'random')
SELECT model, (row_number() OVER (ORDER BY auc NULLS LAST, model))::INT AS position, members, auc,
       recall AS churn_recall, precision AS churn_precision, (SELECT auc FROM baseline) AS baseline_auc,
       (SELECT recall FROM baseline) AS baseline_recall, (SELECT precision FROM baseline) AS baseline_precision
FROM models
"""


def per_arm_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per treatment arm, using the probability for each member's observed arm."""
    scored_df = with_labels(
        read_table(spark, data_dir, "pilot_scores"),
        inputs.labels(spark, data_dir),
        "inner",
    )
    return metrics.classifier_summary(
        observed_arm_predictions(scored_df), ["arm"]
    ).drop("true_pos", "false_pos")


OWN_ARM_PREDICTIONS_SQL = """
SELECT if(outreach = 0, 'control', 'treated') AS arm,
       if(outreach = 0, prob_if_ignored, prob_if_called) AS churn_prob, churn
FROM pilot_scores JOIN churn_labels USING (member_id)
WHERE churn IN (0, 1) AND outreach IN (0, 1) AND isfinite(churn_prob)
"""

PER_ARM_AUDIT_SQL = _summary_sql(OWN_ARM_PREDICTIONS_SQL, "arm")
