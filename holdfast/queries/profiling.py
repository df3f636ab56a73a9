"""Feature profiling queries. Outreach is profiled as a feature, and imputed values are included in the statistics."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import profiling
from holdfast.operators.density import class_densities
from holdfast.operators.features import ENGAGEMENT_FEATURES, engagement_features
from holdfast.queries import inputs
from holdfast.sources.tables import read_member_tables


def _load_profiling_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    train_df, _ = inputs.training_features(spark, data_dir)
    return train_df, profiling.profiled_columns(train_df)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features, outreach and churn on the training split."""
    train_df, columns = _load_profiling_inputs(spark, data_dir)
    return profiling.correlation_matrix(train_df, [*columns, "churn"])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with churn, from most positive to most negative."""
    return profiling.rank_by_correlation(
        profiling.target_profile(*_load_profiling_inputs(spark, data_dir))
    )


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean for retained and churned training members."""
    return profiling.target_profile(*_load_profiling_inputs(spark, data_dir)).drop(
        "correlation"
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class kernel density estimates for the twelve features most correlated with churn."""
    train_df, columns = _load_profiling_inputs(spark, data_dir)
    top_features_df = profiling.top_correlated_features(
        profiling.target_profile(train_df, columns)
    )
    return class_densities(train_df, [row.feature for row in top_features_df.collect()])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of each feature for each training member."""
    return profiling.z_score_rows(*_load_profiling_inputs(spark, data_dir))


def projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D projection of each training member's features, with the churn label."""
    return profiling.project_to_plane(*_load_profiling_inputs(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the train and test splits."""
    prepared = inputs.prepared_features(spark, data_dir)
    return profiling.feature_drift(prepared.train, prepared.test, prepared.names)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of tenure and engagement features per churn class, across all splits."""
    return profiling.class_quantiles(
        engagement_features(read_member_tables(spark, data_dir)), ENGAGEMENT_FEATURES
    )


def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 3,000 members, small enough to plot."""
    return profiling.sample_n_rows(inputs.labels(spark, data_dir))
