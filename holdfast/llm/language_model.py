"""Score texts with a smoothed n-gram model trained on the corpus itself and evaluated as a weighted backoff automaton.

The model contains every training n-gram, so it grows with the corpus and does not fit in a single task. Instead, texts
are materialized in blocks. Each block sends its distinct n-grams and local counts to the shards that own them and
receives the corpus-wide counts. It then builds only the states and arcs reachable from its texts and traverses them.
Even a frequent n-gram contributes only one entry per block, which avoids skew across shards.

Probabilities use Jelinek-Mercer interpolation between a history h and h', which is h without its oldest word:

    P(w | h) = t * c(h w) / c(h) + (1 - t) * P(w | h'),    t = sqrt(c(h)) / (sqrt(c(h)) + smoothing)

The number of distinct words that follow a history grows roughly with the square root of its count, hence the form of t.
Unigrams use add-one smoothing, with one extra entry for all unknown words. Observed n-grams are arcs, and 1 - t is the
weight of the failure arc from h to h'. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, StructType

from holdfast.llm.batches import (
    column,
    pack_segments,
    build_output_schema,
    split_batches_by_size,
    store,
    text_bytes,
    unpack_segments,
)
from holdfast.llm.words import (
    SpanHashes,
    TokenizedTexts,
    sizes_to_bounds,
    concat_ranges,
    segment_sums,
)

_BOUNDARY_HASH = 0xB0DE_B0DE_B0DE_B0DF
_LANE_TOKENS = 128


class _TokenBlock:
    """The tokens of a materialized block. Each text is wrapped in boundary tokens; the leading one is context only."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        words = TokenizedTexts(
            zstandard.decompress(row["texts"][0].as_py()).split(b"\n")
        )
        self.tokens = np.insert(
            words.hashes(), np.repeat(words.bounds, 2)[1:-1], np.uint64(_BOUNDARY_HASH)
        )
        self.sizes = words.counts + 2
        self.bounds = sizes_to_bounds(self.sizes)
        self.held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
        self._hashes = SpanHashes(self.tokens)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-token position and hash of every n-gram that ends on a scored token."""
        n_skipped = max(n - 1, 1)
        end_positions = concat_ranges(
            self.bounds[:-1] + n_skipped, np.maximum(self.sizes - n_skipped, 0)
        )
        return end_positions, self._hashes.sliding(n)[end_positions - (n - 1)]


class BackoffAutomaton:
    """The subset of the n-gram model reachable from a block's texts.

    States and arcs are both indexed by n-gram id, where 0 is the empty history. An arc goes from its history's state to
    the longest state that is a suffix of its n-gram. The empty history has an arc for every word, so backoff always
    terminates.
    """

    def __init__(
        self,
        block: _TokenBlock,
        counts: list[np.ndarray],
        unigram_total: int,
        smoothing: float,
    ):
        """`counts[n - 1]` holds the corpus-wide counts of the block's n-grams of length n, sorted by hash."""
        self.order = len(counts)
        self.counts = np.concatenate([[0], *counts])
        history, label, self._failure = np.zeros((3, len(self.counts)), np.int32)
        interp_weights = np.sqrt(self.counts) / (np.sqrt(self.counts) + smoothing)
        probability = (self.counts + 1) / unigram_total

        ngram_ending_at = np.zeros(len(block.tokens), np.int32)
        next_id = 1
        for n, ngram_counts in enumerate(counts, 1):
            end_positions, hashes = block.ngrams(n)
            ngram_ids = (next_id + np.unique(hashes, return_inverse=True)[1]).astype(
                np.int32
            )
            history[ngram_ids], self._failure[ngram_ids] = (
                ngram_ending_at[end_positions - 1],
                ngram_ending_at[end_positions],
            )
            ngram_ending_at[end_positions] = ngram_ids
            level = slice(next_id, next_id := next_id + len(ngram_counts))
            if n == 1:
                ngram_ending_at[block.bounds[:-1]] = ngram_ending_at[-1]
                self.labels = ngram_ending_at.copy()
            else:
                weight = interp_weights[history[level]]
                history_counts = np.maximum(self.counts[history[level]], 1)
                probability[level] = (
                    weight * ngram_counts / history_counts
                    + (1 - weight) * probability[self._failure[level]]
                )
            label[ngram_ids] = self.labels[end_positions]

        self.weights = np.log10(probability, out=probability)
        self._failure_weights = np.log10(1 - interp_weights)
        self._target = np.where(
            self.counts > 0, np.arange(len(self.counts), dtype=np.int32), 0
        )
        self._target[level] = self._failure[level]
        self._arcs = np.flatnonzero((self.counts > 0) | (history == 0)).astype(np.int32)
        self._arc_index = pd.Index(
            history[self._arcs].astype(np.int64) << 32 | label[self._arcs]
        )

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs as needed. Return the new states and log10 weights."""
        states, weights, pending = (
            states.astype(np.int64),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_idx = self._arc_index.get_indexer(
                states[pending] << 32 | labels[pending]
            )
            matched = pending[arc_idx >= 0]
            arcs = self._arcs[arc_idx[arc_idx >= 0]]
            pending = pending[arc_idx < 0]
            weights[matched] += self.weights[arcs]
            states[matched] = self._target[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure[states[pending]]
        return states, weights

    def walk(self, bounds: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, computed in one vectorized left-to-right pass over all texts.

        A state depends only on the last few tokens, so long texts are split into parallel lanes. Each lane initializes
        its state by reading the preceding tokens without scoring them.
        """
        n_lanes = -(-(np.diff(bounds) - 1) // _LANE_TOKENS)
        text_start = np.repeat(bounds[:-1], n_lanes)
        text_stop = np.repeat(bounds[1:], n_lanes)
        lane_start = (
            text_start
            + 1
            + _LANE_TOKENS * concat_ranges(np.zeros_like(n_lanes), n_lanes)
        )
        states = np.zeros(len(lane_start), np.int64)
        scores = np.zeros(len(lane_start))
        for offset in range(1 - self.order, _LANE_TOKENS):
            lanes = np.flatnonzero(
                (lane_start + offset >= text_start) & (lane_start + offset < text_stop)
            )
            states[lanes], weights = self.step(
                states[lanes], self.labels[lane_start[lanes] + offset]
            )
            if offset >= 0:
                scores[lanes] += weights
        return segment_sums(scores, sizes_to_bounds(n_lanes), np.float64)


def _materialize_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack texts into one row per block and materialize the result so later passes and retries see the same blocks."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(
            split_batches_by_size(batches, "text", block_bytes)
        ):
            lines = b"\n".join(
                text.replace(b"\n", b" ") for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "block": [TaskContext.get().partitionId() << 32 | batch_idx],
                    "texts": [zstandard.compress(lines.lower())],
                    "held_out": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["held_out"]
                    ),
                    "ids": pa.ListArray.from_arrays([0, len(batch)], batch["id"]),
                }
            )

    schema = StructType.fromDDL("block long, texts binary, held_out array<boolean>")
    return store(
        texts_df.mapInArrow(
            pack_blocks, schema.add("ids", ArrayType(texts_df.schema["id"].dataType))
        ),
        "text-blocks",
    )


def _count_corpus_ngrams(blocks_df: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide training counts of each block's n-grams, with one row per block and shard.

    Shards are range-partitioned by hash, so sorting a block's rows by shard gives its counts in hash order. The first
    row of each shard also holds the shard's total and distinct numbers of training n-grams.
    """

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = _TokenBlock(row)
            end_positions, hashes = block.ngrams(n)
            hashes, ngram_ids = np.unique(hashes, return_inverse=True)
            counts = np.bincount(
                ngram_ids[~np.repeat(block.held_out, block.sizes)[end_positions]],
                minlength=len(hashes),
            )
            shard = ((hashes >> 32) * n_shards >> 32).astype(np.int32)
            bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=n_shards))
            yield pa.record_batch(
                {
                    "shard": shard[bounds[:-1]],
                    "block": np.full(len(bounds) - 1, row["block"][0].as_py()),
                    "hashes": pack_segments(hashes, bounds),
                    "counts": pack_segments(counts.astype(np.int32), bounds),
                }
            )

    def aggregate_shard(local_counts: pa.Table) -> pa.Table:
        hashes, bounds = unpack_segments(local_counts["hashes"], np.uint64)
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        totals = np.bincount(
            ngram_ids, unpack_segments(local_counts["counts"], np.int32)[0]
        ).astype(np.int64)
        n_seen, n_distinct = np.zeros((2, len(local_counts)), np.int64)
        n_seen[0], n_distinct[0] = totals.sum(), np.count_nonzero(totals)
        aggregates = {
            "counts": pack_segments(totals[ngram_ids], bounds),
            "n_seen": n_seen,
            "n_distinct": n_distinct,
        }
        return pa.table(
            {
                "shard": local_counts["shard"],
                "block": local_counts["block"],
                **aggregates,
            }
        )

    local_counts_df = blocks_df.drop("ids").mapInArrow(
        count_block_ngrams, "shard int, block long, hashes binary, counts binary"
    )
    output_schema = "shard int, block long, counts binary, n_seen long, n_distinct long"
    return store(
        local_counts_df.groupBy("shard").applyInArrow(aggregate_shard, output_schema),
        f"counts-{n}",
    ).withColumn("n", lit(n))


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: float = 40.0,
    block_bytes: int = 3 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows that are not `held_out`, and score every row with it.

    Tokens are the ASCII-lowercased words plus one end-of-text token. The output contains the id, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under the add-one
    unigram model), `score` (under the n-gram model) and `perplexity`. `block_bytes` bounds per-task memory and does not
    affect the result.

    The output has one row per input row, so empty input gives empty output. A null or empty text consists of only the
    end-of-text token, and texts are never truncated. Null and duplicate ids pass through, and duplicate rows are each
    counted. A null `held_out` is treated as false. With no training rows, every token maps to the single unknown word
    and scores 0. Other columns are ignored regardless of their names.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("The order must be at least 1 and the smoothing positive.")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = docs.select(
        column(id_col).alias("id"),
        is_held_out.alias("held_out"),
        text_bytes(text_col).alias("text"),
    )
    blocks_df = _materialize_blocks(texts_df, block_bytes)
    n_shards = max(
        blocks_df.count(),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    count_dfs = [
        _count_corpus_ngrams(blocks_df, n, n_shards) for n in range(1, order + 1)
    ]
    train_tokens, vocab_size = (
        total or 0
        for total in count_dfs[0].agg(F.sum("n_seen"), F.sum("n_distinct")).first()
    )

    def score_block(row: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        block = _TokenBlock(row)
        corpus_counts = corpus_counts.sort_by(
            [("n", "ascending"), ("shard", "ascending")]
        )
        totals, bounds = unpack_segments(corpus_counts["counts"], np.int64)
        counts_by_order = np.split(
            totals,
            bounds[
                np.searchsorted(corpus_counts["n"].to_numpy(), np.arange(2, order + 1))
            ],
        )
        automaton = BackoffAutomaton(
            block, counts_by_order, train_tokens + vocab_size + 1, smoothing
        )
        token_ids = np.delete(automaton.labels, block.bounds[:-1])
        token_bounds = sizes_to_bounds(block.sizes - 1)
        return pa.table(
            {
                "id": row["ids"][0].values,
                "held_out": block.held_out,
                "n_tokens": block.sizes - 1,
                "n_known": segment_sums(automaton.counts[token_ids] > 0, token_bounds),
                "base_score": segment_sums(
                    automaton.weights[token_ids], token_bounds, np.float64
                ),
                "score": automaton.walk(block.bounds),
            }
        )

    corpus_counts_df = reduce(DataFrame.unionByName, count_dfs).select(
        "block", "n", "shard", "counts"
    )
    schema = build_output_schema(
        texts_df,
        "id",
        "held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    scored_df = (
        blocks_df.groupBy("block")
        .cogroup(corpus_counts_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scored_df.select(
        col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
