"""Persona features: each member's favourite page embedding, reduced to three dimensions and optionally clustered."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, sqrt, transform

from holdfast.concurrency import run_concurrently
from holdfast.defaults import SEED
from holdfast.functions.columns import literal_array
from holdfast.operators.components import PrincipalAxes, fit_principal_axes
from holdfast.operators.pages import PageCatalog
from holdfast.sources.workspace import materialize

PERSONA_FEATURES = ("deep_persona_0", "deep_persona_1", "deep_persona_2")


def fit_personas(members_df: DataFrame, catalog: PageCatalog) -> PrincipalAxes:
    """Fit principal axes on the embeddings of the training members' favourite pages (`page_order`).

    Each page is included once, weighted by its member count, to avoid duplicating embeddings per member.
    """
    weights_df = members_df.groupBy("page_order").agg(count("*").alias("fans"))
    n_axes = len(PERSONA_FEATURES)
    return fit_principal_axes(
        catalog.pages.join(weights_df, "page_order"),
        "embedding",
        n_axes,
        "fans",
        min_vectors=n_axes,
    )


def with_personas(
    members_df: DataFrame, catalog: PageCatalog, axes: PrincipalAxes
) -> DataFrame:
    """Replace `page_order` with the page's persona coordinates, which are null for members with no favourite."""
    projected_df = catalog.attach(
        members_df, "page_order", axes.project("embedding").alias("persona")
    )
    coordinates = {
        name: col("persona")[axis] for axis, name in enumerate(PERSONA_FEATURES)
    }
    return projected_df.withColumns(coordinates).drop("page_order", "persona")


def _fit_kmeans_centers(
    personas_df: DataFrame, n_clusters: int, n_init: int, seed: int
) -> list[list[float]]:
    points_df = materialize(
        personas_df.groupBy(array(*PERSONA_FEATURES).alias("point")).count(),
        "persona-points",
    )
    head_rows = points_df.take(n_clusters + 1)
    if len(head_rows) <= n_clusters:
        return sorted(row.point for row in head_rows)
    weighted_df = points_df.select(
        array_to_vector(col("point")).alias("features"), "count"
    )

    def run_kmeans(run_index: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=n_clusters,
            weightCol="count",
            seed=seed + run_index,
            maxIter=300,
            tol=1e-5,
        ).fit(weighted_df)
        return model.summary.trainingCost, sorted(
            np.array(model.clusterCenters()).tolist()
        )

    return min(
        run_concurrently(
            personas_df.sparkSession, [partial(run_kmeans, i) for i in range(n_init)]
        )
    )[1]


def _distance_to(center: Column) -> Column:
    return sqrt(
        sum(
            (center[axis] - col(name)) ** 2
            for axis, name in enumerate(PERSONA_FEATURES)
        )
    )


def cluster_personas(
    personas_df: DataFrame, n_clusters: int = 4, n_init: int = 6, seed: int = SEED
) -> DataFrame:
    """Assign each member to the nearest k-means centre, using the lowest-cost result of `n_init` runs.

    Members with identical coordinates are clustered as one weighted point. If there are at most `n_clusters` distinct
    points, each becomes its own cluster.
    """
    centers = literal_array(
        _fit_kmeans_centers(personas_df, n_clusters, n_init, seed), "array<double>"
    )
    distances = transform(centers, _distance_to)
    assignments_df = personas_df.select(
        "member_id", distances.alias("distances")
    ).selectExpr(
        "member_id",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
        "array_min(distances) AS distance",
    )
    center = centers[col("cluster_id")]
    coordinates = [
        center[axis].alias(f"center_{axis}") for axis in range(len(PERSONA_FEATURES))
    ]
    return assignments_df.select("member_id", "cluster_id", *coordinates, "distance")
