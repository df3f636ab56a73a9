"""Detect copied or paraphrased benchmark items in a corpus using latent semantic and exact retrieval plus word overlap.

The benchmark is the query set. It is processed in blocks of bounded size, and each block is searched against every
passage of every document, so the corpus is never shuffled. Only words that occur in a block can contribute to
similarity, so the vocabulary is restricted to those words. Case and punctuation are ignored.

As a block grows, the words surrounding a short leak lower its cosine similarity further. Candidates therefore include
both similar passages and any passage where an exact index finds enough of an item's words for a leak to be possible.
"""

import logging
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    length,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.batches import (
    pack_segments,
    row_key,
    build_output_schema,
    split_batches_by_size,
    unique_column_name,
    store,
    text_bytes,
    unpack_segments,
)
from holdfast.llm.latent_space import TERM_DTYPE, LatentSpace, Passages
from holdfast.llm.overlap_index import OverlapIndex
from holdfast.llm.short_items import ShortItemMatcher, has_unspaced_script, to_phrases
from holdfast.llm.words import SpanHashes, TokenizedTexts, mix64

log = logging.getLogger(__name__)

# UTF-8 byte patterns for Latin-1 symbols, the General Punctuation block, and CJK full stops and brackets.
_UNICODE_PUNCTUATION = (
    b"\xc2[\xa0-\xbf]",
    b"\xe2[\x80\x81][\x80-\xbf]",
    b"\xe3\x80[\x80-\x91]",
)
_EVIDENCE_SCHEMA = "kind string, cosine double, item_words int, lcs_words int, longest_run int, answer_found boolean, word_start int"
_COSINE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LeakRules:
    """Settings for candidate retrieval and leak classification.

    Within a window of twice the item's length, a `copy` contains `copy_share` of the item's words in order, and an
    `excerpt` contains `excerpt_words` of them consecutively. A `paraphrase` contains `paraphrase_share` of them in
    order, plus the item's answer. If the item has no answer, at least half of its IDF weight must be present instead.
    Leaks are detected even when their cosine similarity is below `min_cosine`.

    An overlap of fewer than `min_words` words is indistinguishable from chance. Shorter items, and items in scripts
    without spaces, count as a `copy` on an exact match. Items under `min_chars` characters must be followed by their
    answer. Items that meet neither minimum even with their answer cannot be detected and are logged in a warning.
    """

    stride: int = 16
    rank: int = 128
    svd_passes: int = 2
    min_cosine: float = 0.5
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    excerpt_words: int = 13
    min_words: int = 6
    block_bytes: int = 400_000
    seed: int = 0
    min_chars: int = 20


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize byte strings after lowercasing them and replacing punctuation with whitespace."""
    try:
        strings = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        strings = pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()],
            pa.large_string(),
        )
    data, bounds = unpack_segments(pc.utf8_lower(strings), np.uint8)
    normalized = data.tobytes().translate(
        bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
    )
    for pattern in _UNICODE_PUNCTUATION:
        if pattern[0] in normalized:
            normalized = re.sub(pattern, lambda match: b" " * len(match[0]), normalized)
    return TokenizedTexts(
        [
            normalized[start:stop]
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist())
        ]
    )


class BenchmarkItem:
    """A benchmark item encoded as term ids, with position bitmasks for bit-parallel comparison to text windows."""

    def __init__(self, terms: Sequence[int], answer: Sequence[int] = ()):
        self.terms = terms
        self.size = len(terms)
        self.answer = list(answer)
        self.places: dict[int, int] = {}
        for position, term in enumerate(terms):
            self.places[term] = self.places.get(term, 0) | 1 << position

    def common_subsequence(self, window: Iterable[int]) -> int:
        """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
        unmatched = full_mask = (1 << self.size) - 1
        for term_mask in filter(None, map(self.places.get, window)):
            matches = unmatched & term_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self.size - unmatched.bit_count()

    def common_run(self, window: Sequence[int]) -> int:
        """Return the length of the longest common run of consecutive words, using binary search on the length."""
        item_hashes, window_hashes = (
            SpanHashes(mix64(np.array(terms, np.uint64)))
            for terms in (self.terms, window)
        )
        lengths = range(1, self.size + 1)
        return bisect_left(
            lengths,
            True,
            key=lambda n: set(item_hashes.sliding(n)).isdisjoint(
                window_hashes.sliding(n)
            ),
        )

    def is_answered(self, window: list[int], idf: np.ndarray) -> bool:
        """Check whether the window contains the exact answer or, if there is none, half of the item's IDF weight."""
        if self.answer:
            return any(
                window[i : i + len(self.answer)] == self.answer
                for i in range(len(window))
            )
        return bool(
            2 * idf[list(self.places.keys() & window)].sum()
            >= idf[list(self.places)].sum()
        )

    def evidence(
        self,
        text: np.ndarray,
        passage_starts: list[int],
        idf: np.ndarray,
        rules: LeakRules,
    ) -> dict | None:
        """Return the leak with the highest LCS length among windows overlapping the retrieved passages, or None."""
        window_size = 2 * self.size
        step = max(self.size // 2, 1)
        min_lcs = max(
            rules.min_words,
            min(rules.excerpt_words, rules.paraphrase_share * self.size),
        )
        start_ranges = {
            range(
                max((passage_start - window_size) // step + 1, 0) * step,
                passage_start + 2 * rules.stride,
                step,
            )
            for passage_start in passage_starts
        }
        starts = set()
        for start_range in start_ranges:
            if (
                self.common_subsequence(
                    text[start_range[0] : start_range[-1] + window_size].tolist()
                )
                >= min_lcs
            ):
                starts.update(start_range)

        lcs = {
            start: self.common_subsequence(text[start : start + window_size].tolist())
            for start in sorted(starts)
        }
        for start in sorted(
            (start for start in lcs if lcs[start] >= min_lcs), key=lcs.get, reverse=True
        ):
            longest_run = self.common_run(text[start : start + window_size].tolist())
            answer_found = self.is_answered(
                text[start : start + window_size + len(self.answer)].tolist(), idf
            )
            kind_checks = {
                "copy": lcs[start] >= rules.copy_share * self.size,
                "paraphrase": lcs[start] >= rules.paraphrase_share * self.size
                and answer_found,
                "excerpt": longest_run >= rules.excerpt_words,
            }
            if kind := next(filter(kind_checks.get, kind_checks), None):
                metrics = {
                    "item_words": self.size,
                    "lcs_words": lcs[start],
                    "longest_run": longest_run,
                }
                return {
                    "kind": kind,
                    **metrics,
                    "answer_found": answer_found,
                    "word_start": start,
                }
        return None

    def exact_copy(self, start: int, answer_found: bool) -> dict:
        """Build the leak record for an exact match of the whole item at word offset `start`."""
        metrics = dict.fromkeys(("item_words", "lcs_words", "longest_run"), self.size)
        return {
            "kind": "copy",
            **metrics,
            "answer_found": answer_found or not self.answer,
            "word_start": start,
        }


def _find_candidates(
    passages: Passages,
    vectors: np.ndarray,
    item_indices: np.ndarray,
    item_vectors: np.ndarray,
    min_cosine: float,
) -> dict[tuple[int, int], dict[int, float]]:
    """Return `{(text index, item index): {passage start: best cosine}}` for passages that reach `min_cosine`."""
    candidates: dict[tuple[int, int], dict[int, float]] = {}
    batch_size = max(_COSINE_BATCH_SIZE // len(item_vectors), 1)
    for offset in range(0, len(passages), batch_size):
        cosines = (vectors[offset : offset + batch_size] @ item_vectors.T).ravel()
        hit_indices = np.flatnonzero(cosines >= min_cosine)
        passage_rows = offset + hit_indices // len(item_vectors)
        query_rows = hit_indices % len(item_vectors)
        hits = (
            passages.text[passage_rows],
            item_indices[query_rows],
            passages.start[passage_rows],
            cosines[hit_indices],
        )
        for text_idx, item_idx, start, cosine in zip(
            *(values.tolist() for values in hits)
        ):
            cosine_by_start = candidates.setdefault((text_idx, item_idx), {})
            cosine_by_start[start] = max(cosine, cosine_by_start.get(start, cosine))
    return candidates


def _build_overlap_index(
    terms: np.ndarray, bounds: np.ndarray, idf: np.ndarray, rules: LeakRules
) -> OverlapIndex:
    """Build an item index that retrieves every window the rules could classify as a leak."""
    sizes = np.diff(bounds)
    min_share = min(rules.copy_share, rules.paraphrase_share)
    min_overlap = np.maximum(
        np.ceil(min_share * sizes).astype(np.int64), rules.min_words
    )
    return OverlapIndex(terms, bounds, idf, min_overlap, 2 * sizes, rules.excerpt_words)


def _score_passages_at(
    matches: Iterable[Sequence[np.ndarray]],
    passages: Passages,
    vectors: np.ndarray,
    vectors_by_item: list[np.ndarray],
) -> Iterator[tuple[tuple[int, int], int, float]]:
    """Yield `((text index, item index), passage start, best cosine)` for each passage containing a match."""
    for text_indices, item_indices, positions in matches:
        for packed_pair in np.unique(
            item_indices << 32 | passages.holding(text_indices, positions)
        ).tolist():
            item_idx, passage_idx = divmod(packed_pair, 1 << 32)
            cosine = float((vectors_by_item[item_idx] @ vectors[passage_idx]).max())
            yield (int(passages.text[passage_idx]), item_idx), int(
                passages.start[passage_idx]
            ), cosine


def _build_short_item_matcher(
    words: TokenizedTexts, item_ids: list, rules: LeakRules
) -> ShortItemMatcher:
    """Build an exact matcher for short or unspaced items. `words` holds the item texts followed by their answers."""
    phrases = to_phrases(words)
    items = enumerate(zip(phrases, phrases[len(item_ids) :]))
    short_items = {
        i: item
        for i, item in items
        if words.counts[i] < rules.min_words or has_unspaced_script(item[0])
    }
    matcher = ShortItemMatcher(short_items, rules.min_words, rules.min_chars)
    if matcher.too_short:
        log.warning(
            "Benchmark items too short to be told from chance: %s",
            [item_ids[i] for i in matcher.too_short],
        )
    return matcher


def _search_block(
    texts_df: DataFrame, block: list[Row], schema: StructType, rules: LeakRules
) -> DataFrame:
    words = _tokenize_normalized(
        pa.array([bytes(row[name]) for name in ("text", "answer") for row in block])
    )
    vocabulary, vocab_indices = np.unique(words.hashes(), return_inverse=True)
    item_terms = [
        terms.tolist() for terms in np.split(vocab_indices + 1, words.bounds[1:-1])
    ]
    items = [
        BenchmarkItem(terms, answer)
        for terms, answer in zip(item_terms, item_terms[len(block) :])
    ]
    item_ids = [row["item_id"] for row in block]
    item_bounds = words.bounds[: len(block) + 1]
    queries = Passages(vocab_indices[: item_bounds[-1]] + 1, item_bounds, rules.stride)
    short_matcher = _build_short_item_matcher(words, item_ids, rules)
    if not len(queries):
        return texts_df.sparkSession.createDataFrame([], schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(vocabulary)
        for batch in split_batches_by_size(batches, "text"):
            doc_words = _tokenize_normalized(batch["text"])
            terms = (index.get_indexer(doc_words.hashes()) + 1).astype(TERM_DTYPE)
            copies = short_matcher.copies(doc_words).astype(TERM_DTYPE)
            packed_copies = pack_segments(
                copies[:, 1:].ravel(),
                3 * np.searchsorted(copies[:, 0], np.arange(len(batch) + 1)),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "terms": pack_segments(terms, doc_words.bounds),
                    "copies": packed_copies,
                }
            )

    corpus_df = store(
        texts_df.mapInArrow(
            encode_batches,
            build_output_schema(texts_df, "key", "terms binary, copies binary"),
        ),
        "terms",
    )
    n_terms = len(vocabulary) + 1
    space = LatentSpace.fit(
        corpus_df,
        queries,
        n_terms,
        rules.stride,
        rules.rank,
        rules.svd_passes,
        rules.seed,
    )
    item_vectors = space.embed(queries)
    leak_schema = to_arrow_schema(schema).remove(0)
    overlap_index = _build_overlap_index(
        vocab_indices[: item_bounds[-1]] + 1, item_bounds, space.idf, rules
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors_by_item = np.split(
            item_vectors, np.searchsorted(queries.text, np.arange(1, len(items)))
        )
        for batch in split_batches_by_size(batches, "terms"):
            terms, bounds = unpack_segments(batch["terms"], TERM_DTYPE)
            passages = Passages(terms, bounds, rules.stride)
            vectors = space.embed(passages)
            candidates = _find_candidates(
                passages, vectors, queries.text, item_vectors, rules.min_cosine
            )
            flat_copies, copy_bounds = unpack_segments(batch["copies"], TERM_DTYPE)
            copies = np.column_stack(
                [
                    np.repeat(np.arange(len(batch)), np.diff(copy_bounds) // 3),
                    flat_copies.reshape(-1, 3),
                ]
            )
            exact_leaks = {
                (text_idx, i): items[i].exact_copy(start, bool(answer_found))
                for text_idx, i, start, answer_found in copies.tolist()
            }
            matches = chain(overlap_index.places(terms, bounds), [copies.T[:3]])
            for pair, start, cosine in _score_passages_at(
                matches, passages, vectors, vectors_by_item
            ):
                candidates.setdefault(pair, {}).setdefault(start, cosine)
            text_indices, leaks = [], []
            for (text_idx, item_idx), cosines in candidates.items():
                doc_terms = terms[bounds[text_idx] : bounds[text_idx + 1]]
                if leak := exact_leaks.get((text_idx, item_idx)) or items[
                    item_idx
                ].evidence(doc_terms, [*cosines], space.idf, rules):
                    text_indices.append(text_idx)
                    leaks.append(
                        {
                            **leak,
                            "item_id": item_ids[item_idx],
                            "cosine": max(cosines.values()),
                        }
                    )
            if leaks:
                yield pa.RecordBatch.from_pylist(leaks, leak_schema).add_column(
                    0, "key", batch["key"].take(text_indices)
                )

    return store(corpus_df.mapInArrow(search_batches, schema), "leaks")


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield distinct items in blocks that exceed `block_bytes` by at most one item, fetching one partition at a time.

    A block's items determine its latent space, so they are sorted to keep cosine similarities independent of the
    benchmark's partitioning and row order.
    """
    distinct_df = store(items_df.where(length("text") > 0).distinct(), "benchmark")
    block, size = [], 0
    for item in distinct_df.orderBy("text", "answer", "item_id").toLocalIterator():
        block.append(item)
        if (size := size + len(item.text) + len(item.answer)) >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_leaks_by_row_key(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, id_col: str, text_col: str
) -> DataFrame:
    texts_df = docs.select(
        row_key(id_col, text_col).alias("key"), text_bytes(text_col).alias("text")
    )
    answer = text_bytes("answer") if "answer" in benchmark.columns else lit(b"")
    items_df = benchmark.select(
        "item_id", text_bytes("text").alias("text"), answer.alias("answer")
    )
    schema = build_output_schema(
        texts_df,
        "key",
        f"item_id {items_df.schema['item_id'].dataType.simpleString()}, {_EVIDENCE_SCHEMA}",
    )
    leak_dfs = [
        _search_block(texts_df, block, schema, rules)
        for block in _iter_item_blocks(items_df, rules.block_bytes)
    ]
    return (
        reduce(DataFrame.unionByName, leak_dfs)
        if leak_dfs
        else docs.sparkSession.createDataFrame([], schema)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`, optional `answer`) found in it.

    The output contains both ids, the `kind` of leak, the best `cosine`, `item_words`, `lcs_words`, `longest_run`,
    `answer_found` and `word_start` (the offset of the matching window). Ties are resolved to the earliest window.

    Null and empty texts never match, and the result is empty if either input is empty. Documents and items are never
    truncated. Null ids pass through. Duplicate documents are each reported, while duplicate items are deduplicated.
    Other columns are ignored regardless of their names.
    """
    leaks_df = _find_leaks_by_row_key(docs, benchmark, rules, id_col, text_col)
    return leaks_df.select(col("key.id").alias(id_col), *leaks_df.columns[1:])


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `contaminated` flag, sorted `item_ids` and maximum `overlap` with any item.

    The output has one row per input row. Nulls, empty texts and duplicates are handled as in `find_leaks`.
    """
    leaks_df = _find_leaks_by_row_key(docs, benchmark, rules, id_col, text_col)
    per_doc_df = leaks_df.groupBy("key").agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max(col("lcs_words") / col("item_words")).alias("overlap"),
    )
    joined_df = docs.select(row_key(id_col, text_col).alias("key")).join(
        per_doc_df, "key", "left"
    )
    return joined_df.select(
        col("key.id").alias(id_col),
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, preserving all input columns regardless of their names."""
    join_key = unique_column_name(docs, "_key")
    leaked_keys_df = (
        _find_leaks_by_row_key(docs, benchmark, rules, id_col, text_col)
        .select(col("key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, row_key(id_col, text_col))
        .join(leaked_keys_df, join_key, "left_anti")
        .drop(join_key)
    )
