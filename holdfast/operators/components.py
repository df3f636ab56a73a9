"""Weighted principal component analysis. Spark ML's PCA does not support weights or centre its output."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from holdfast.functions.vectors import dot_products, from_matrix, iter_blocks, to_matrix


class NoVectorsError(ValueError):
    """Raised when fitting principal axes on an empty input."""


def sum_batch_matrices(
    df: DataFrame, matrix_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Sum the fixed-shape matrices that `matrix_fn` computes for each Arrow batch. Return None if `df` is empty.

    Each task sums its own batches and the partial sums are shuffled by matrix row, so only the final matrix is
    collected to the driver, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(matrix_fn, iter_blocks(batches)))
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch(
                {
                    "row": np.arange(len(partial_sum)),
                    "entries": from_matrix(partial_sum),
                }
            )

    totals = (
        df.mapInArrow(sum_partition, "row bigint, entries array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("entries")))).alias(
                "entries"
            )
        )
        .toArrow()
    )
    return (
        to_matrix(totals.sort_by("row")["entries"].combine_chunks())
        if totals.num_rows
        else None
    )


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """A fitted PCA model: the mean and the unit-length axes, one per row, in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, vector: Column | str) -> Column:
        """Centre the vector and return an array of its projections onto the axes, without rescaling."""
        return dot_products(vector, self.axes, self.mean)

    def to_document(self) -> dict[str, list]:
        """Serialize the model to a JSON-compatible dict."""
        return {"mean": self.mean.tolist(), "axes": self.axes.tolist()}

    @classmethod
    def from_document(cls, document: dict[str, list]) -> "PrincipalAxes":
        """Deserialize a model from the output of `to_document`."""
        return cls(np.array(document["mean"]), np.array(document["axes"]))


def fit_principal_axes(
    df: DataFrame,
    vector_col: str,
    num_components: int,
    weight_col: str | None = None,
    min_vectors: int = 1,
) -> PrincipalAxes:
    """Fit the top principal axes in a single pass. A row with weight w counts as w identical vectors.

    The sign of each axis is chosen so that its largest-magnitude entry is positive.
    """

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch.column(0))]
        )
        return augmented.T @ (augmented * batch.column(1).to_numpy()[:, None])

    weight = col(weight_col) if weight_col else lit(1)
    moments = sum_batch_matrices(
        df.select(vector_col, weight.cast("double").alias("weight")), compute_moments
    )
    if moments is None:
        raise NoVectorsError("There are no vectors to fit principal axes on.")
    total_weight = moments[0, 0]
    if round(total_weight) < min_vectors:
        raise ValueError(
            f"Fitting these principal axes needs {min_vectors} vectors, but there are {total_weight:.0f}."
        )

    mean = moments[0, 1:] / total_weight
    _, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] / total_weight - np.outer(mean, mean)
    )
    axes = eigenvectors.T[::-1][:num_components]
    largest_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalAxes(mean, np.ascontiguousarray(axes * np.sign(largest_entries)))
