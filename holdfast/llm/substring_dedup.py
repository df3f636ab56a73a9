"""Exact substring deduplication: removes every long passage that is repeated in a corpus, using one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so the data is sharded by content:

1. A window's *anchor* (its minimizer) is the smallest hash of the short word n-grams it contains, so identical windows
   have the same anchor. Each text is split into overlapping *pieces*: runs of consecutive windows that share an anchor.
2. Pieces are partitioned by anchor. A piece with a unique anchor cannot match anything and is not shuffled, and
   identical pieces are shuffled once, along with their occurrence count.
3. Each shard is indexed and its pieces are queried by backward search. Matching statistics of at least the window
   length give the repeated intervals.
4. A skewed anchor with too many pieces for one shard is split: its pieces go through the same steps again, using the
   hash of each full window as the anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from holdfast.llm.batches import (
    column,
    row_key,
    build_output_schema,
    split_batches_by_size,
    unique_column_name,
    store,
    text_bytes,
    text_udf,
    rebatch_by_key,
    expand_struct,
)
from holdfast.llm.fm_index import FMIndex
from holdfast.llm.words import (
    SpanHashes,
    TokenizedTexts,
    sizes_to_bounds,
    coverage_mask,
    segment_sums,
)
from holdfast.operators.skew import lookup_join

ANCHOR_WORDS = 8

_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>, kept_text binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_pieces(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Split each text into pieces, returning their positions and hashes but not their text.

    A piece ends before its anchor occurs a second time, so identical windows never fall in the same piece.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            words = TokenizedTexts(batch["text"].to_pylist())
            window_starts, text_indices = words.windows(window)
            if not len(window_starts):
                continue
            hashes = SpanHashes(words.hashes())
            ngram_hashes = hashes.sliding(anchor_words)
            anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[
                window_starts
            ]
            is_piece_start = (
                ngram_hashes[window_starts + window - anchor_words] == anchors
            )
            is_piece_start[0] = True
            is_piece_start[1:] |= (anchors[1:] != anchors[:-1]) | (
                text_indices[1:] != text_indices[:-1]
            )
            first_windows = np.flatnonzero(is_piece_start)
            starts = window_starts[first_windows]
            piece_text_indices = text_indices[first_windows]
            sizes = np.diff(first_windows, append=len(window_starts)) + window - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(piece_text_indices),
                    "copies": batch["copies"].take(piece_text_indices),
                    "start": (starts - words.bounds[piece_text_indices]).astype(
                        np.int32
                    ),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors[first_windows].view(np.int64),
                    "content": hashes.of(starts, starts + sizes).view(np.int64),
                }
            )

    piece_schema = "copies long, start int, size int, anchor long, content long"
    return texts.mapInArrow(
        split_texts, build_output_schema(texts, "key", piece_schema)
    )


def _get_distinct_piece_texts(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Deduplicate the pieces and extract the text of each from one of the documents that contain it."""

    def extract_piece_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            words = TokenizedTexts(batch["text"].to_pylist())
            piece_batch = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(words.bounds[:-1], batch["wanted"].value_lengths())
                + piece_batch["start"].to_numpy()
            )
            spans = pa.array(
                words.spans(starts, starts + piece_batch["size"].to_numpy()),
                pa.binary(),
            )
            yield piece_batch.drop_columns(["start", "size"]).append_column(
                "text", spans
            )

    distinct_pieces = pieces.groupBy("anchor", "content", "anchor_rows").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "size")).alias("source"),
    )
    piece = struct(
        "anchor", "content", "anchor_rows", "copies", "source.start", "source.size"
    )
    pieces_by_source = distinct_pieces.groupBy("source.key").agg(
        collect_list(piece).alias("wanted")
    )
    sources = (
        texts.join(pieces_by_source, "key")
        .dropDuplicates(["key"])
        .select("text", "wanted")
    )
    return sources.mapInArrow(
        extract_piece_texts,
        "anchor long, content long, anchor_rows long, copies long, text binary",
    )


def _runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, start, stop) for each maximal run of True values in a text, with text-relative offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    return (
        text_indices,
        (starts - bounds[text_indices]).astype(np.int32),
        (stops - bounds[text_indices]).astype(np.int32),
    )


def _search_shards(pieces: DataFrame, window: int, shard_pieces: int) -> DataFrame:
    """Return the intervals of each piece that are covered by repeated matches of at least `window` words."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", shard_pieces):
            words = pc.ascii_split_whitespace(
                shard["text"]
                .cast(pa.large_binary())
                .combine_chunks()
                .view("large_utf8")
            )
            symbols = (
                words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
                + 1
            )
            bounds = words.offsets.to_numpy()
            # A piece always matches itself, which only counts as a repeat if it represents multiple copies.
            min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
            match_lengths = FMIndex(symbols, bounds).matching_statistics(
                symbols, bounds, min_counts
            )
            match_starts = np.flatnonzero(match_lengths >= window)
            piece_indices, starts, stops = _runs(
                coverage_mask(
                    match_starts,
                    match_starts + match_lengths[match_starts],
                    len(symbols),
                ),
                bounds,
            )
            yield pa.record_batch(
                {
                    "key": shard["key"].combine_chunks().take(piece_indices),
                    "start": starts,
                    "stop": stops,
                }
            )

    shards = (
        pieces.select("anchor", "key", "copies", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return shards.mapInArrow(
        search_partition, build_output_schema(shards, "key", "start int, stop int")
    )


def _find_repeated_intervals(
    texts: DataFrame, window: int, anchor_words: int, shard_pieces: int
) -> DataFrame:
    """Return word intervals (key, start, stop) covering the repeated windows in (key, copies, text) rows.

    The intervals may overlap.
    """
    pieces = store(_split_into_pieces(texts, window, anchor_words), "pieces")
    anchor_counts = pieces.groupBy("anchor").agg(
        count("*").alias("anchor_rows"), F.sum("copies").alias("occurrences")
    )
    shared_anchors = store(
        anchor_counts.filter(col("occurrences") > 1).drop("occurrences"),
        "shared-anchors",
    )
    candidate_pieces = store(
        lookup_join(
            pieces,
            shared_anchors,
            ["anchor"],
            ["key", "start"],
            row_count="anchor_rows",
        ),
        "sent-pieces",
    )

    piece_key = struct("anchor", "content")
    distinct_pieces = store(
        _get_distinct_piece_texts(texts, candidate_pieces), "piece-texts"
    ).withColumn("key", piece_key)
    is_skewed = (col("anchor_rows") > shard_pieces // 32) & lit(anchor_words < window)
    piece_intervals = _search_shards(
        distinct_pieces.filter(~is_skewed), window, shard_pieces
    )
    skewed_pieces = distinct_pieces.filter(is_skewed).select("key", "copies", "text")
    if not skewed_pieces.isEmpty():
        piece_intervals = piece_intervals.unionByName(
            _find_repeated_intervals(skewed_pieces, window, window, shard_pieces)
        )
    piece_intervals = store(
        piece_intervals.toDF("piece", "from_word", "to_word"), "piece-intervals"
    )

    occurrences = lookup_join(
        candidate_pieces.select("key", "start", piece_key.alias("piece")),
        piece_intervals,
        ["piece"],
        ["key", "start"],
    )
    offset = col("start")
    return occurrences.select(
        "key",
        (offset + col("from_word")).alias("start"),
        (offset + col("to_word")).alias("stop"),
    )


def _remove_intervals(texts: list[bytes], intervals: pa.ListArray) -> dict:
    words = TokenizedTexts(texts)
    flat_intervals = intervals.flatten()
    offsets = np.repeat(words.bounds[:-1], intervals.value_lengths().fill_null(0))
    is_removed = coverage_mask(
        offsets + flat_intervals.field("start").to_numpy(),
        offsets + flat_intervals.field("stop").to_numpy(),
        len(words),
    )
    n_removed = segment_sums(is_removed, words.bounds)

    retained_parts = {text_idx: [] for text_idx in np.flatnonzero(n_removed).tolist()}
    text_indices, starts, stops = _runs(
        ~is_removed & np.repeat(n_removed > 0, words.counts), words.bounds
    )
    for text_idx, part in zip(
        text_indices.tolist(),
        words.spans(
            words.bounds[text_indices] + starts, words.bounds[text_indices] + stops
        ),
    ):
        retained_parts[text_idx].append(part)

    text_indices, starts, stops = _runs(is_removed, words.bounds)
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": pa.ListArray.from_arrays(
            sizes_to_bounds(np.bincount(text_indices, minlength=len(texts))), spans
        ),
        "kept_text": [
            b" ".join(retained_parts[text_idx]) if text_idx in retained_parts else None
            for text_idx in range(len(texts))
        ],
    }


def with_repeats_removed(
    docs: DataFrame,
    window: int = 35,
    shard_pieces: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` (zero-based, half-open word intervals) and `kept_text`.

    A word is removed if it is part of a sequence of `window` words that also occurs elsewhere in the input, including
    in the same text. All occurrences are removed, so no tie-breaking is needed. Words are compared without
    normalization. The remaining text keeps its whitespace, with a single space at each gap. `shard_pieces` controls
    the index size and does not affect the result.

    Returns one row per input row, so empty input gives empty output. Null texts stay null, texts with nothing to remove
    are unchanged, and very long texts are not truncated. Rows with a null or duplicate id are treated like any other
    document, so a duplicate row counts as a repeat and has its windows removed. Other columns pass through unchanged
    unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    key_col = unique_column_name(docs, "_key")
    intervals_col = unique_column_name(docs, "_intervals")
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    texts = keyed_docs.select(key_col, lit(1).cast("long"), text_bytes(text_col)).toDF(
        "key", "copies", "text"
    )
    intervals = _find_repeated_intervals(
        texts, window, min(ANCHOR_WORDS, window), shard_pieces
    )
    intervals_by_text = intervals.groupBy(col("key").alias(key_col)).agg(
        collect_set(struct("start", "stop")).alias(intervals_col)
    )

    cleaned = text_udf(_remove_intervals, _DEDUP_RESULT_SCHEMA)(
        text_bytes(text_col), intervals_col
    )
    kept_text = coalesce(cleaned["kept_text"].cast("string"), column(text_col))
    joined = keyed_docs.join(
        store(intervals_by_text, "text-intervals"), key_col, "left"
    )
    return expand_struct(joined, cleaned.withField("kept_text", kept_text)).drop(
        key_col, intervals_col
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace each text with its `kept_text` from `with_repeats_removed`, dropping documents that lose every word.

    Documents that had no words to begin with are kept. All other columns are unchanged, regardless of their names.
    """
    passthrough_struct = struct(
        *[column(name) for name in docs.columns if name != text_col]
    )
    packed_docs = docs.select(
        passthrough_struct.alias("others"),
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
    )
    cleaned = with_repeats_removed(packed_docs, window)
    # Drop rows with explode, because a filter would be pushed down below the UDF and evaluate it a second time.
    retained_text_array = when(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words")),
        array("kept_text"),
    )
    retained_docs = cleaned.select("others", explode(retained_text_array).alias("text"))
    return retained_docs.select(
        *[
            (col("text") if name == text_col else col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )
