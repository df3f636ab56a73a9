"""Length-bucketed batching: choose bucket boundaries that minimize padding and pack batches within a token budget."""

from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from holdfast.functions.columns import literal_array
from holdfast.llm.batches import column, store, text_bytes, text_udf
from holdfast.llm.words import TokenizedTexts, sizes_to_bounds
from holdfast.operators.ordering import with_rank


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text, as a length measure that needs no tokenizer."""
    return text_udf(lambda texts: {"n": TokenizedTexts(texts).counts}, "n long")(
        text_bytes(text_col)
    )["n"]


def _iter_optimal_splits(
    lengths: list[int], cum_counts: list[int], costs: list[int]
) -> Iterator[int]:
    """For each length ending the last bucket, yield the lowest split minimizing `costs[i] - length * cum_counts[i]`.

    Uses the convex hull trick: each split i is a linear function of the length. Slopes decrease and lengths increase,
    so each split enters and leaves the lower envelope at most once.
    """

    def crossover_length(left: int, right: int) -> int:
        return (costs[right] - costs[left]) // (
            cum_counts[right] - cum_counts[left]
        ) + 1

    envelope: deque[int] = deque()
    for split, length in enumerate(lengths):
        while len(envelope) > 1 and crossover_length(
            envelope[-1], split
        ) <= crossover_length(envelope[-2], envelope[-1]):
            envelope.pop()
        envelope.append(split)
        while (
            len(envelope) > 1 and crossover_length(envelope[0], envelope[1]) <= length
        ):
            envelope.popleft()
        yield envelope[0]


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Choose up to `n_buckets` bucket boundaries from a histogram's ascending lengths to minimize total padding.

    Uses dynamic programming: `costs[j]` is the minimum padded token count for the j shortest lengths with the buckets
    allowed so far. Each iteration allows one more bucket and is linear in the number of observed lengths. Ties are
    broken in favor of lower boundaries.
    """
    lengths = lengths[counts > 0]
    counts = counts[counts > 0]
    cum_counts = sizes_to_bounds(counts)
    n_lengths = len(lengths)
    costs = np.concatenate([[0], lengths * cum_counts[1:]])
    backpointers = []
    for _ in range(min(n_buckets, n_lengths) - 1):
        splits = np.array(
            [
                0,
                *_iter_optimal_splits(
                    lengths.tolist(), cum_counts.tolist(), costs.tolist()
                ),
            ]
        )
        costs = costs[splits] + np.concatenate([[0], lengths]) * (
            cum_counts - cum_counts[splits]
        )
        backpointers.append(splits)
    stops = [n_lengths]
    for splits in reversed(backpointers):
        stops.append(splits[stops[-1]])
    return lengths[[stop - 1 for stop in reversed(stops) if stop]]


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    """Split each (id, length) row into sequences of `max_length` tokens plus any remainder."""
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(max_length))
    chunks = doc_lengths.select(
        "id", "length", posexplode(starts).alias("chunk", "token_start")
    )
    chunk_size = least(col("length") - col("token_start"), lit(max_length))
    return chunks.select("id", "chunk", "token_start", chunk_size.alias("n_tokens"))


def pack_into_batches(
    docs: DataFrame,
    length: Column,
    max_length: int = 2048,
    token_budget: int = 16_384,
    n_buckets: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign documents to training batches. `length` is the token count, such as `word_count()` or a count column.

    Documents longer than `max_length` are split into multiple sequences rather than truncated. The output has one row
    per sequence: the ID, `chunk`, `token_start`, `n_tokens`, `bucket`, `padded_length`, `padding`, `batch_id` and
    `slot`. Each batch holds sequences from one bucket in seeded random order, and its padded size is at most
    `token_budget`. Only a bucket's last batch can be partial, and batch IDs are consecutive from 0. Only the length
    histogram, bounded by `max_length`, is collected to the driver, and large buckets are ranked across many tasks.

    A document with a null, zero or negative length produces one row with zero tokens and nulls in `bucket` and all
    later columns. Null IDs and duplicate rows are packed normally, and equal lengths share a bucket. Empty input gives
    empty output. Other columns are ignored regardless of name.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "A batch must hold the longest sequence, and there must be a bucket."
        )
    doc_lengths = docs.select(
        column(id_col).alias("id"),
        greatest(length.cast("long"), lit(0)).alias("length"),
    )
    sequences = _split_into_sequences(store(doc_lengths, "lengths"), max_length)

    histogram = np.zeros(max_length + 1, np.int64)
    for n_tokens, count in sequences.groupBy("n_tokens").count().collect():
        histogram[n_tokens] = count
    boundaries = optimal_boundaries(
        np.arange(1, max_length + 1), histogram[1:], n_buckets
    )
    row_offsets = np.cumsum(histogram)[np.concatenate([[0], boundaries])]
    batch_sizes = token_budget // boundaries
    batch_offsets = sizes_to_bounds(-(-np.diff(row_offsets) // batch_sizes))

    bucket_by_length = [
        None,
        *np.searchsorted(boundaries, np.arange(1, max_length + 1)).tolist(),
    ]
    bucketed = sequences.withColumn(
        "bucket", literal_array(bucket_by_length, "int")[col("n_tokens")]
    )
    ranked = with_rank(
        bucketed,
        ["bucket", xxhash64(lit(seed), "id", "chunk"), "id", "chunk", "n_tokens"],
    )

    padded_length, batch_size, batch_offset, first_rank = (
        literal_array(values.tolist(), "bigint")[col("bucket")]
        for values in (boundaries, batch_sizes, batch_offsets, row_offsets + 1)
    )
    index_in_bucket = col("rank") - first_rank
    return ranked.select(
        col("id").alias(id_col),
        "chunk",
        "token_start",
        "n_tokens",
        "bucket",
        padded_length.alias("padded_length"),
        (padded_length - col("n_tokens")).alias("padding"),
        (batch_offset + call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).alias("slot"),
    )
