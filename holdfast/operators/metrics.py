"""Evaluation metrics for churn probabilities.

Each metric takes a DataFrame with `churn_prob` and `churn` and is grouped by the `by` columns, such as model, arm or
fold. Rows are included only if the probability is finite and the label is 0 or 1. A ratio of 0/0 evaluates to 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
)

from holdfast.functions.columns import literal_array
from holdfast.functions.numeric import is_finite, safe_divide, sum_or_zero
from holdfast.operators.ordering import (
    SLICE_COL,
    sort_into_slices,
    running_sums_within_slice,
    with_rank,
    with_running_sums,
)


def _filter_evaluable(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(is_finite("churn_prob") & col("churn").isin(0, 1))


def _count_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, collapsing tied scores into one row before any sort."""
    return (
        _filter_evaluable(scored_df)
        .groupBy(*by, "churn_prob")
        .agg(
            expr("count_if(churn = 1) AS positives"),
            expr("count_if(churn = 0) AS negatives"),
        )
    )


def predict_at(threshold: float) -> Column:
    """Return 1 where `churn_prob` is at or above the threshold, else 0."""
    return (col("churn_prob") >= threshold).cast("int")


def classifier_summary(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC and the classification counts and rates for `churn_prob > 0.5` in one pass.

    The AUC is the fraction of positive-negative pairs ranked correctly, with ties counting half. It is null if only one
    class is present. Pairs are counted without being materialized: first within each range partition of the scores,
    then across partitions.
    """
    partitioned_df = sort_into_slices(
        _count_by_score(scored_df, by), [*by, "churn_prob"]
    )
    cum_negatives = running_sums_within_slice(
        partitioned_df, {"negatives": col("negatives")}, by
    )["negatives"]
    partition_totals_df = (
        partitioned_df.withColumn("outranked", cum_negatives - col("negatives") / 2)
        .groupBy(*by, SLICE_COL)
        .agg(
            expr("sum(positives * outranked) AS pairs_within"),
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr("sum(if(churn_prob > 0.5D, positives, 0)) AS true_pos"),
            expr("sum(if(churn_prob > 0.5D, negatives, 0)) AS false_pos"),
        )
    )
    # Each group has only one row per range partition here. With no grouping columns, the always-true key suppresses
    # Spark's warning about an unpartitioned window.
    group_window = Window.partitionBy(*by or [col(SLICE_COL) >= 0])
    cum_negatives = F.sum("negatives").over(group_window.orderBy(SLICE_COL))
    group_totals_df = (
        partition_totals_df.withColumn(
            "outranked", (cum_negatives - col("negatives")).cast("double")
        )
        .groupBy(*by)
        .agg(
            expr("sum(pairs_within + positives * outranked) AS ordered_pairs"),
            *[
                sum_or_zero(name).alias(name)
                for name in ("positives", "negatives", "true_pos", "false_pos")
            ],
        )
    )
    return group_totals_df.select(
        *by,
        expr("positives + negatives AS members"),
        expr("positives AS churners"),
        "true_pos",
        "false_pos",
        safe_divide(
            expr("true_pos + negatives - false_pos"), expr("positives + negatives")
        ).alias("accuracy"),
        *_precision_recall_f1(
            col("true_pos"), expr("true_pos + false_pos"), col("positives")
        ),
        expr("try_divide(ordered_pairs, double(positives) * negatives) AS auc"),
    )


def _precision_recall_f1(
    true_pos: Column, predicted_pos: Column, support: Column
) -> list[Column]:
    return [
        safe_divide(true_pos, predicted_pos).alias("precision"),
        safe_divide(true_pos, support).alias("recall"),
        safe_divide(true_pos * 2, predicted_pos + support).alias("f1"),
    ]


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `positives`, `negatives` and the exact `auc` for each group."""
    return classifier_summary(scored_df, by).select(
        *by,
        expr("churners AS positives"),
        expr("members - churners AS negatives"),
        "auc",
    )


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), n_quantiles: int = 2000
) -> DataFrame:
    """Approximate the AUC to within 1.4 / `n_quantiles` in one pass, without sorting the input rows.

    Each class is summarized by evenly spaced quantiles from a mergeable sketch, and the AUC is computed on the two
    summaries. The bound is on rank error, so it also holds for tightly clustered or tied scores.
    """
    quantile_levels = literal_array(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "double"
    )
    class_summary_df = (
        _filter_evaluable(scored_df)
        .groupBy(*by, "churn")
        .agg(
            count("*").alias("size"),
            percentile_approx("churn_prob", quantile_levels, 5 * n_quantiles).alias(
                "quantiles"
            ),
        )
    )
    quantiles_df = class_summary_df.select(
        *by, "churn", "size", explode("quantiles").alias("score")
    )

    # The default window frame includes ties, so both counts include negative-class quantiles equal to the score.
    group_window = Window.partitionBy(*by)
    at_or_below = F.sum(1 - col("churn")).over(group_window.orderBy("score"))
    at_or_above = F.sum(1 - col("churn")).over(group_window.orderBy(desc("score")))
    auc_df = (
        quantiles_df.withColumn(
            "outranked", (at_or_below + n_quantiles - at_or_above) / (2 * n_quantiles)
        )
        .groupBy(*by)
        .agg(
            expr("coalesce(max(if(churn = 1, size, 0)), 0) AS positives"),
            expr("coalesce(max(if(churn = 0, size, 0)), 0) AS negatives"),
            expr("avg(outranked) FILTER (WHERE churn = 1) AS auc"),
        )
    )
    return auc_df.withColumn("auc", expr("if(negatives > 0, auc, NULL)"))


def classification_report(
    scored_df: DataFrame, prediction: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support for a 0/1 prediction.

    Each group has five rows: one per class, the accuracy, the macro average and the support-weighted average.
    """
    predictions_df = _filter_evaluable(scored_df).withColumn("predicted", prediction)

    def build_class_metrics(label: int) -> Column:
        support = expr(f"count_if(churn = {label})")
        true_pos = expr(f"count_if(churn = {label} AND predicted = {label})")
        predicted_pos = expr(f"count_if(predicted = {label})")
        return struct(
            *_precision_recall_f1(true_pos, predicted_pos, support),
            support.alias("support"),
        )

    metrics_df = predictions_df.groupBy(*by).agg(
        build_class_metrics(0).alias("kept"),
        build_class_metrics(1).alias("lost"),
        expr("count(*) AS members"),
        expr("count_if(churn = predicted) AS correct"),
    )
    formulas = {
        "no_churn": ("kept.{0}", "kept.support"),
        "churn": ("lost.{0}", "lost.support"),
        "accuracy": ("correct / members", "members"),
        "macro_avg": ("(kept.{0} + lost.{0}) / 2", "members"),
        "weighted_avg": (
            "(kept.{0} * kept.support + lost.{0} * lost.support) / members",
            "members",
        ),
    }
    report_rows = [
        struct(
            lit(row_name).alias("line"),
            *[
                expr(f"{metric_template.format(name)} AS {name}")
                for name in ("precision", "recall", "f1")
            ],
            expr(f"{support} AS support"),
        )
        for row_name, (metric_template, support) in formulas.items()
    ]
    return metrics_df.filter("members > 0").select(*by, inline(array(*report_rows)))


def _threshold_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_sums(
        _count_by_score(scored_df, by).withColumnRenamed("churn_prob", "threshold"),
        order_by=[desc("threshold")],
        running={
            "predicted": expr("positives + negatives"),
            "true_pos": col("positives"),
        },
        group_by=by,
        totals={"churners": col("positives")},
    )


def precision_recall_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall of `churn_prob >= threshold` per distinct score. Recall is 1 with no churners."""
    return _threshold_counts(scored_df, by).select(
        *by,
        "threshold",
        "predicted",
        "true_pos",
        expr("true_pos / predicted AS precision"),
        safe_divide("true_pos", "churners", when_empty=1.0).alias("recall"),
    )


def best_f1_threshold(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold that maximizes F1, with its confusion counts. Ties go to the lowest threshold."""
    candidates_df = _threshold_counts(scored_df, by).withColumn(
        "f1", expr("2 * true_pos / (predicted + churners)")
    )
    best_candidate = expr(
        "min(struct(-f1 AS shortfall, threshold, true_pos, predicted - true_pos AS false_pos,"
        " churners - true_pos AS false_neg, f1)) AS best"
    )
    return (
        candidates_df.groupBy(*by)
        .agg(best_candidate)
        .select(*by, "best.*")
        .drop("shortfall")
    )


def score_calibration(
    scored_df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed churn in equal-width bins, with the group's Brier score on every row."""
    clipped_prob = expr("least(greatest(churn_prob, 0D), 1D)")
    binned_df = (
        _filter_evaluable(scored_df)
        .groupBy(
            *by,
            least(floor(clipped_prob * n_bins), lit(n_bins - 1))
            .cast("int")
            .alias("bin"),
        )
        .agg(
            count("*").alias("members"),
            avg("churn_prob").alias("mean_prob"),
            avg("churn").alias("churn_rate"),
            expr("sum((churn_prob - churn) * (churn_prob - churn)) AS squared_error"),
        )
    )
    group_window = Window.partitionBy(*by)
    brier_score = F.sum("squared_error").over(group_window) / F.sum("members").over(
        group_window
    )
    return binned_df.withColumn("brier_score", brier_score).drop("squared_error")


def compare_models(scored_df: DataFrame, baseline: str = "random") -> DataFrame:
    """Rank each `model` by ascending AUC, with its churn recall and precision and the baseline model's metrics."""
    ranked_df = with_rank(
        classifier_summary(scored_df, ["model"]),
        [asc_nulls_last("auc"), "model"],
        "position",
    )
    baseline_row = ranked_df.filter(col("model") == baseline).first()
    baseline_cols = [
        lit(baseline_row and baseline_row[name])
        .cast("double")
        .alias(f"baseline_{name}")
        for name in ("auc", "recall", "precision")
    ]
    return ranked_df.select(
        "model",
        col("position").cast("int"),
        "members",
        "auc",
        col("recall").alias("churn_recall"),
        col("precision").alias("churn_precision"),
        *baseline_cols,
    )
