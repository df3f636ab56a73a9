"""Connected components by randomized contraction, which takes O(log n) iterations regardless of graph topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from holdfast.llm.batches import store
from holdfast.llm.words import mix64
from holdfast.operators.skew import lookup_join


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its set's smallest node; return the new roots."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative: the node with the lowest seeded hash connected to it within an edge batch."""

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(
                [batch["left"].to_numpy(), batch["right"].to_numpy()]
            )
            hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
            unique_hashes, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = union_edges(
                np.arange(len(unique_hashes)), *local_ids.reshape(2, -1)
            )
            yield pa.record_batch(
                {
                    "node": endpoints[first_indices],
                    "leader": endpoints[first_indices[roots]],
                    "lot": unique_hashes[roots],
                }
            )

    candidates_df = edges_df.mapInArrow(
        find_local_representatives, "node long, leader long, lot long"
    )
    return store(
        candidates_df.groupBy("node").agg(min_by("leader", "lot").alias("leader")),
        "leaders",
    )


def _relabel_nodes(
    df: DataFrame, representatives_df: DataFrame, node_col: str, other_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one, leaving `other_col` unchanged."""
    joined_df = lookup_join(
        df, representatives_df.toDF(node_col, "next"), [node_col], [other_col], "left"
    )
    return joined_df.select(other_col, coalesce("next", node_col).alias(node_col))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each node linked to another node in a two-column integer edge list.

    The component id is its smallest node. Each iteration contracts nodes into their representatives and checkpoints
    the smaller graph. No task holds more than one batch of edges, regardless of component size or node degree.
    """
    edges_df = edges_df.select(
        *[
            edges_df[index].cast("long").alias(name)
            for index, name in enumerate(("left", "right"))
        ]
    )
    contractions = []
    while True:
        canonical_edges_df = edges_df.select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges_df = store(
            canonical_edges_df.filter(col("left") != col("right")).distinct(), "edges"
        )
        if edges_df.isEmpty():
            break
        contractions.append(
            representatives_df := _find_representatives(
                edges_df, seed=len(contractions)
            )
        )
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, representatives_df, "left", "right"),
            representatives_df,
            "right",
            "left",
        )
    if not contractions:
        return edges_df.toDF("node", "component")

    labels_df = contractions.pop()
    for representatives_df in reversed(contractions):
        labels_df = store(
            _relabel_nodes(representatives_df, labels_df, "leader", "node"), "labels"
        )
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("n_nodes")
    )
    return lookup_join(
        labels_df, components_df, ["leader"], ["node"], row_count="n_nodes"
    ).select("node", "component")
