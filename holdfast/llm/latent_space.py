"""TF-IDF passage vectors and latent semantic analysis via randomized SVD (Halko, Martinsson and Tropp, 2011).

Texts are arrays of term IDs, where 0 is the out-of-vocabulary ID. The passage-term matrix is never materialized: on
each pass, every task multiplies its passages by a thin dense matrix, and the partial products are summed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    to_partial_sum_batch,
    split_batches_by_size,
    merge_partial_sums,
    unpack_segments,
)
from holdfast.llm.words import sizes_to_bounds, concat_ranges

TERM_DTYPE = np.int32
_CACHE_BLOCK_ROWS = 512
_OVERSAMPLING = 8


def _sum_selected_rows(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Compute `matrix[row_indices].sum(axis=1)` without allocating the large intermediate array."""
    sums = np.empty((len(row_indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(row_indices), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        first, *rest = row_indices[block].T
        sums[block] = matrix.take(first, axis=0)
        for rows in rest:
            sums[block] += matrix.take(rows, axis=0)
    return sums


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero vectors stay zero."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


class Passages:
    """Implicit passage-term count matrix. Passages are sliding windows of `2 * stride` words, `stride` words apart."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, stride: int):
        text_lengths = np.diff(bounds)
        n_strides = np.where(
            text_lengths > 0, np.maximum(-(-text_lengths // stride), 2), 0
        )
        stride_offsets = sizes_to_bounds(n_strides)[:-1]
        n_passages = np.maximum(n_strides - 1, 0)
        self._strides = np.zeros((n_strides.sum(), stride), TERM_DTYPE)
        self._strides.ravel()[
            concat_ranges(stride_offsets * stride, text_lengths)
        ] = terms
        self._first = concat_ranges(stride_offsets, n_passages)
        self.text = np.repeat(np.arange(len(text_lengths)), n_passages)
        self.start = (self._first - stride_offsets[self.text]) * stride

    def __len__(self) -> int:
        return len(self._first)

    def holding(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each (text, word position) pair."""
        return (
            np.searchsorted(
                self.text << 32 | self.start, text_ids << 32 | positions, side="right"
            )
            - 1
        )

    def _sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted terms and a mask marking the first occurrence of each term."""
        terms = np.sort(
            np.hstack([self._strides[self._first], self._strides[self._first + 1]])
        )
        return terms, np.diff(terms, prepend=TERM_DTYPE(-1)) != 0

    def frequencies(self, n_terms: int) -> np.ndarray:
        """Count the passages containing each term. Index 0 holds the total passage count instead."""
        terms, is_first = self._sorted_terms()
        counts = np.bincount((terms * is_first).ravel(), minlength=n_terms)
        counts[0] = len(self)
        return counts

    def squared_norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        terms, is_first = self._sorted_terms()
        run_starts = np.flatnonzero(is_first)
        weights = idf[terms.ravel()[run_starts]] * np.diff(
            run_starts, append=terms.size
        )
        return np.bincount(
            run_starts // terms.shape[1], weights**2, len(self)
        ).astype(np.float32)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute `counts @ matrix`, where `matrix` has one row per term."""
        stride_sums = _sum_selected_rows(matrix, self._strides)
        return stride_sums[self._first] + stride_sums[self._first + 1]

    def add_transposed_product(self, matrix: np.ndarray, acc: np.ndarray) -> None:
        """Add `counts.T @ matrix` to `acc` in place, where `matrix` has one row per passage."""
        n_strides, width = self._strides.shape
        partial_sums = np.zeros((n_strides + 1, matrix.shape[1]), matrix.dtype)
        partial_sums[self._first] = matrix
        partial_sums[self._first + 1] += matrix

        positions = np.flatnonzero(self._strides)
        postings = np.sort(
            self._strides.ravel()[positions].astype(np.int64) << 32 | positions // width
        )
        # Lay out each term's stride indices in fixed-width rows, padded with the zero row of `partial_sums`.
        terms = postings >> 32
        rows = postings & 0xFFFF_FFFF
        while len(terms):
            terms, counts = np.unique(terms, return_counts=True)
            n_rows = -(-counts // width)
            row_indices = np.full((n_rows.sum() + 1, width), len(partial_sums) - 1)
            row_indices.ravel()[
                concat_ranges(sizes_to_bounds(n_rows)[:-1] * width, counts)
            ] = rows
            partial_sums = _sum_selected_rows(partial_sums, row_indices)
            is_reduced = np.repeat(n_rows == 1, n_rows)
            acc[terms[n_rows == 1]] += partial_sums[:-1][is_reduced]
            terms = np.repeat(terms, n_rows)[~is_reduced]
            rows = np.flatnonzero(~is_reduced)

    def add_gram_product(
        self, idf: np.ndarray, weighted_basis: np.ndarray, acc: np.ndarray
    ) -> None:
        """Add C^T N^-2 C W to `acc`, where C holds the counts, N the TF-IDF norms and W is `weighted_basis`."""
        scale = 1 / np.maximum(self.squared_norms(idf), 1e-20)
        self.add_transposed_product(self.times(weighted_basis) * scale[:, None], acc)


def _sum_over_corpus(
    corpus: DataFrame,
    stride: int,
    add_fn: Callable[[Passages, np.ndarray], object],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in split_batches_by_size(batches, "terms"):
            add_fn(Passages(*unpack_segments(batch["terms"], TERM_DTYPE), stride), acc)
        yield to_partial_sum_batch(acc)

    return merge_partial_sums(
        corpus.select("terms").mapInArrow(sum_partition, PARTIAL_SUM_SCHEMA),
        shape,
        dtype,
    )


@dataclass(frozen=True)
class LatentSpace:
    """LSA model holding each term's passage-level IDF and IDF-weighted coordinates on the top singular vectors."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        queries: Passages,
        n_terms: int,
        stride: int,
        rank: int,
        passes: int,
        seed: int,
    ) -> "LatentSpace":
        """Fit an SVD to the normalized TF-IDF vectors of the queries and the passages in the corpus's `terms` column.

        The queries get the same total weight as the corpus, which would otherwise dominate the components that
        distinguish them. One pass computes passage frequencies, and each further pass is one step of subspace
        iteration. Coordinates are whitened (divided by their singular value) so that a shared language or register does
        not make passages similar; components weaker than a single query passage are not amplified.
        """

        def add_frequencies(passages: Passages, acc: np.ndarray) -> None:
            acc += passages.frequencies(n_terms)

        corpus_freqs = _sum_over_corpus(
            corpus, stride, add_frequencies, (n_terms,), np.int64
        )
        frequencies = corpus_freqs + queries.frequencies(n_terms)
        idf = np.log((frequencies[0] + 1) / np.maximum(frequencies, 1)).astype(
            np.float32
        )
        idf[0] = 0

        def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
            weighted_basis = idf[:, None] * basis

            def add_product(passages: Passages, acc: np.ndarray) -> None:
                passages.add_gram_product(idf, weighted_basis, acc)

            add_product(queries, query_product := np.zeros_like(weighted_basis))
            corpus_product = _sum_over_corpus(
                corpus, stride, add_product, weighted_basis.shape, np.float32
            )
            return idf[:, None] * (
                corpus_product / float(max(corpus_freqs[0], 1))
                + query_product / len(queries)
            )

        basis = np.random.default_rng(seed).standard_normal(
            (n_terms, rank + _OVERSAMPLING), np.float32
        )
        for _ in range(passes):
            basis, variances, _ = np.linalg.svd(
                multiply_by_gram(basis), full_matrices=False
            )
        singular_values = np.sqrt(np.maximum(variances[:rank], 1 / len(queries)))
        return cls(idf, idf[:, None] * basis[:, :rank] / singular_values)

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalized embedding per passage, so that dot products are cosine similarities."""
        return normalize_rows(passages.times(self.term_vectors))
