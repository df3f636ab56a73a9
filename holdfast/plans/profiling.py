"""Profiling job: build the source tables for the exploratory data analysis charts."""

from pyspark.sql import DataFrame

from holdfast.concurrency import run_concurrently
from holdfast.operators.density import class_densities
from holdfast.operators.features import FeatureBuilder
from holdfast.operators.profiling import (
    correlation_matrix,
    profiled_columns,
    project_to_plane,
    rank_by_correlation,
    top_correlated_features,
    target_profile,
)
from holdfast.plans.features import prepare_training
from holdfast.sources.tables import MemberTables, write_table
from holdfast.sources.workspace import checkpoint


def profile_features(
    df: DataFrame, output_dir: str, target_col: str = "churn", top_n: int = 12
) -> DataFrame:
    """Profile a feature table and return its `top_n` features by absolute correlation with the target.

    Writes `correlation_matrix`, `target_correlation`, `top_features`, their `feature_densities` by class, and every
    member's two-dimensional `projection`.
    """
    columns = profiled_columns(df, target_col)

    def write(name: str, output_df: DataFrame) -> DataFrame:
        return write_table(output_df, output_dir, name)

    def write_target_profile() -> DataFrame:
        profile = checkpoint(target_profile(df, columns, target_col))
        write("target_correlation", rank_by_correlation(profile))
        top_features = write("top_features", top_correlated_features(profile, top_n))
        write(
            "feature_densities",
            class_densities(
                df, [row.feature for row in top_features.collect()], target_col
            ),
        )
        return top_features

    return run_concurrently(
        df.sparkSession,
        [
            write_target_profile,
            lambda: write(
                "correlation_matrix", correlation_matrix(df, [*columns, target_col])
            ),
            lambda: write("projection", project_to_plane(df, columns, target_col)),
        ],
    )[0]


def run_profiling(
    train: MemberTables, output_dir: str, builder: FeatureBuilder = FeatureBuilder()
) -> DataFrame:
    """Build and profile the feature table for `train`."""
    _, features_df = prepare_training(train, builder)
    return profile_features(features_df, output_dir)
