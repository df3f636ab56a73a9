"""Descriptive statistics of a feature table, used for the exploratory charts.

Most functions unpivot the table and group by feature. This keeps query plans small regardless of the number of
columns, and partial aggregation means that each task shuffles only one row per feature.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    transform,
)

from holdfast.defaults import SEED
from holdfast.functions.columns import double_array, literal_array, seeded_hash
from holdfast.functions.numeric import safe_divide
from holdfast.functions.vectors import to_matrix
from holdfast.operators.alignment import numeric_columns
from holdfast.operators.components import (
    NoVectorsError,
    fit_principal_axes,
    sum_batch_matrices,
)
from holdfast.sources.tables import create_small_df

# Numeric columns that are not member attributes. Outreach is profiled like a feature.
PROFILE_EXCLUDED_COLUMNS = ("member_id", "uplift_score", "rank")

# Round correlations to this many decimals before ranking, so that floating-point error cannot reorder ties.
RANKING_DECIMALS = 9


def profiled_columns(df: DataFrame, target_col: str = "churn") -> list[str]:
    """Return the numeric columns to profile against the target."""
    return numeric_columns(df, (*PROFILE_EXCLUDED_COLUMNS, target_col))


def feature_name(features: Sequence[str]) -> Column:
    """Return a `feature` column that maps an unpivoted row's `index` to its feature name."""
    return literal_array(features, "string")[col("index")].alias("feature")


def unpivot(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null feature `value`, with its `index` in `features` and the `id_cols`."""
    return df.select(
        *id_cols, posexplode(double_array(features)).alias("index", "value")
    ).filter("value IS NOT NULL")


def _non_constant_sql(value_sql: str) -> str:
    """Return a SQL predicate that is true for a non-constant column. Unlike a variance check, it is exact."""
    return f"min({value_sql}) < max({value_sql})"


def _mean_and_stddev(prefix: str, condition: str = "true") -> list[Column]:
    value_sql = f"if({condition}, value, NULL)"
    stddev_sql = f"CASE {_non_constant_sql(value_sql)} WHEN true THEN stddev_pop({value_sql}) WHEN false THEN 0D END"
    return [
        expr(f"avg({value_sql}) AS {prefix}_mean"),
        expr(f"{stddev_sql} AS {prefix}_stddev"),
    ]


def target_profile(
    df: DataFrame, features: Sequence[str], target_col: str = "churn"
) -> DataFrame:
    """Compute each feature's correlation with the target (null if either is constant) and its mean per class."""
    long_df = unpivot(
        df.withColumn("_target", col(target_col).cast("double")), features, ["_target"]
    )
    # `corr` raises on a constant column in ANSI mode, so compute it from the covariance and standard deviations.
    pearson_sql = (
        "covar_pop(value, _target) / (stddev_pop(value) * stddev_pop(_target))"
    )
    profile_df = (
        long_df.filter("_target IS NOT NULL")
        .groupBy("index")
        .agg(
            expr(
                f"if({_non_constant_sql('value')} AND {_non_constant_sql('_target')}, greatest(-1D, least(1D, {pearson_sql})), NULL)"
            ),
            expr("avg(value) FILTER (WHERE _target = 0)"),
            expr("avg(value) FILTER (WHERE _target = 1)"),
        )
        .toDF("index", "correlation", "mean_retained", "mean_churned")
    )
    return profile_df.select(feature_name(features), *profile_df.columns[1:])


def _rank_by_strength(profile_df: DataFrame, strength: Column) -> DataFrame:
    """Add `position` by descending `strength`. Sorts on the driver, since a profile has only one row per feature."""
    rows = profile_df.withColumn(
        "strength", F.round(strength, RANKING_DECIMALS)
    ).collect()
    rows.sort(
        key=lambda row: (row.strength is None, -(row.strength or 0.0), row.feature)
    )
    return create_small_df(
        profile_df.sparkSession,
        [
            (feature, position, *stats)
            for position, (feature, *stats, _) in enumerate(rows, 1)
        ],
        "feature string, position int, correlation double, mean_retained double, mean_churned double",
    )


def rank_by_correlation(profile_df: DataFrame) -> DataFrame:
    """Return a target profile's correlations with their `position`, from most positive to most negative."""
    return _rank_by_strength(profile_df, col("correlation")).select(
        "feature", "correlation", "position"
    )


def top_correlated_features(profile_df: DataFrame, top_n: int = 12) -> DataFrame:
    """Return the `top_n` rows of a target profile by absolute correlation, with their `position`."""
    return _rank_by_strength(profile_df, F.abs("correlation")).filter(
        col("position") <= top_n
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows that have both values; null if either is constant.

    All pairs are computed together with matrix products per batch. Each column is first centered on its approximate
    median, an actual value of the column, which keeps the sums numerically stable and makes a constant column exactly 0.
    """
    sorted_cols = sorted(columns)
    medians = dict(
        unpivot(df, sorted_cols)
        .groupBy("index")
        .agg(percentile_approx("value", 0.5, 10))
        .collect()
    )
    offsets = np.array([medians.get(index, 0.0) for index in range(len(sorted_cols))])

    def compute_pairwise_sums(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch.column(0)) - offsets
        mask = np.isfinite(values).astype(np.float64)
        values = np.where(mask, values, 0.0)
        return np.vstack(
            [
                mask.T @ mask,
                values.T @ mask,
                (values * values).T @ mask,
                values.T @ values,
            ]
        )

    totals = sum_batch_matrices(
        df.select(double_array(sorted_cols).alias("values")), compute_pairwise_sums
    )
    counts, sums, squares, products = np.split(
        (
            np.zeros((4 * len(sorted_cols), len(sorted_cols)))
            if totals is None
            else totals
        ),
        4,
    )
    scaled_variances = counts * squares - sums * sums
    has_variance = scaled_variances > 1e-12 * counts * squares

    def compute_correlation(i: int, j: int) -> float | None:
        if not (has_variance[i, j] and has_variance[j, i]):
            return None
        scaled_covariance = counts[i, j] * products[i, j] - sums[i, j] * sums[j, i]
        return float(
            np.clip(
                scaled_covariance
                / np.sqrt(scaled_variances[i, j] * scaled_variances[j, i]),
                -1,
                1,
            )
        )

    pairs = [
        (sorted_cols[i], sorted_cols[j], compute_correlation(i, j))
        for i, j in combinations(range(len(sorted_cols)), 2)
    ]
    return create_small_df(
        df.sparkSession, pairs, "feature_a string, feature_b string, correlation double"
    )


def _fit_z_score(
    df: DataFrame, features: Sequence[str]
) -> Callable[[Column, Column], Column]:
    """Fit each feature's mean and standard deviation and return a function from (value, feature index) to z-score."""
    long_df = df.select(
        posexplode(double_array(features)).alias("index", "value")
    ).fillna({"value": 0.0})
    means = [0.0] * len(features)
    stddevs = [0.0] * len(features)
    for index, mean, stddev in (
        long_df.groupBy("index").agg(*_mean_and_stddev("value")).collect()
    ):
        means[index], stddevs[index] = mean, stddev

    def standardize(value: Column, index: Column) -> Column:
        deviation = coalesce(value, lit(0.0)) - literal_array(means, "double")[index]
        return safe_divide(deviation, literal_array(stddevs, "double")[index])

    return standardize


def with_z_scores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `z_scores`, an array of the features standardized by their mean and population standard deviation.

    Missing values are imputed with 0 before scaling, and a constant feature scales to 0.
    """
    return df.withColumn(
        "z_scores", transform(double_array(features), _fit_z_score(df, features))
    )


def z_score_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the same z-scores as `with_z_scores` in long format, with one row per member and feature."""
    z_score = _fit_z_score(df, features)(col("value"), col("index"))
    long_df = df.select(
        "member_id", posexplode(double_array(features)).alias("index", "value")
    )
    return long_df.select("member_id", feature_name(features), z_score.alias("z_score"))


def project_to_plane(
    df: DataFrame, features: Sequence[str], target_col: str = "churn"
) -> DataFrame:
    """Project each member's z-scores onto the first two principal components, returning `x`, `y` and the label."""
    scaled_df = with_z_scores(df, features)
    try:
        point = fit_principal_axes(scaled_df, "z_scores", 2).project("z_scores")
    except NoVectorsError:
        point = lit(None).cast("array<double>")
    projected_df = scaled_df.select("member_id", target_col, point.alias("point"))
    return projected_df.select(
        "member_id",
        target_col,
        expr("point[0] AS x"),
        expr("coalesce(get(point, 1), 0D) AS y"),
    )


def class_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles per feature and churn class, with a relative rank error of 1 / `accuracy`."""
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles_df = (
        unpivot(df.filter("churn IN (0, 1)"), features, ["churn"])
        .groupBy("index", "churn")
        .agg(count("*").alias("members"), quantiles.alias("quantiles"))
    )
    by_percentile = explode(
        map_from_arrays(literal_array(percentiles, "int"), "quantiles")
    )
    return quantiles_df.select(
        "*", by_percentile.alias("percentile", "quantile_value")
    ).select(feature_name(features), "churn", "percentile", "members", "quantile_value")


def feature_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and standard deviation per split, and its mean `shift` in train standard deviations."""
    # Start with a placeholder row per feature, so that it appears in the report even when both splits are empty.
    long_df = train_df.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS index"
    )
    for split, df in {"train": train_df, "test": test_df}.items():
        split_df = unpivot(df, features).withColumn("split", lit(split))
        long_df = long_df.unionByName(split_df, allowMissingColumns=True)
    moments_df = long_df.groupBy("index").agg(
        *_mean_and_stddev("train", "split = 'train'"),
        *_mean_and_stddev("test", "split = 'test'"),
    )
    shift = expr("try_divide(test_mean - train_mean, train_stddev) AS shift")
    return moments_df.select(
        feature_name(features),
        "train_mean",
        "test_mean",
        "train_stddev",
        "test_stddev",
        shift,
    )


def treatment_balance(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's mean per outreach arm and the standardized mean difference (pooled standard deviation)."""
    moments_df = (
        unpivot(df.filter("outreach IN (0, 1)"), features, [*group_cols, "outreach"])
        .groupBy(*group_cols, "index")
        .agg(
            *_mean_and_stddev("control", "outreach = 0"),
            *_mean_and_stddev("treated", "outreach = 1"),
        )
    )
    pooled_stddev_sql = (
        "sqrt((control_stddev * control_stddev + treated_stddev * treated_stddev) / 2)"
    )
    standardized_diff = expr(
        f"try_divide(treated_mean - control_mean, {pooled_stddev_sql}) AS standardized_diff"
    )
    return moments_df.select(
        *group_cols,
        feature_name(features),
        "control_mean",
        "treated_mean",
        standardized_diff,
    )


def sample_n_rows(
    df: DataFrame, size: int = 3000, seed: int = SEED, key_col: str = "member_id"
) -> DataFrame:
    """Uniformly sample exactly `size` rows, or all if there are fewer. Deterministic for the same keys and seed."""
    return df.orderBy(seeded_hash(key_col, seed), key_col).limit(size)
