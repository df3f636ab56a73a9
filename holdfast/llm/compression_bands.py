"""Compression-based quality filters: repetitive text compresses more than prose, and noise compresses less."""

from bisect import bisect_right
from dataclasses import dataclass
from math import inf

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from holdfast.llm.batches import text_bytes, text_udf, expand_struct
from holdfast.llm.words import (
    SpanHashes,
    TokenizedTexts,
    coverage_mask,
    mix64,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Accepted compressed-to-raw size ratios for prose, as (min_bytes, min_ratio, max_ratio). Short texts compress poorly,
# so the thresholds decrease with length. The bands are wide enough for scripts with one to three bytes per character.
PROSE_BANDS = (
    (0, 0.40, inf),
    (128, 0.36, 1.10),
    (256, 0.32, 0.92),
    (512, 0.27, 0.80),
    (1024, 0.23, 0.75),
    (2048, 0.20, 0.72),
    (4096, 0.18, 0.68),
    (16384, 0.15, 0.64),
    (65536, 0.12, 0.62),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, "
    "compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `bands` assumes zstandard at `level` and applies to both whole texts and chunks."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum accepted compression ratio for a text of `n_bytes` bytes."""
        return self.bands[
            bisect_right(self.bands, n_bytes, key=lambda band: band[0]) - 1
        ][1:]


def _count_repeated_words(words: TokenizedTexts, window_size: int) -> np.ndarray:
    window_starts, text_indices = words.windows(window_size)
    keys = SpanHashes(words.hashes()).sliding(window_size)[window_starts] + mix64(
        text_indices.view(np.uint64)
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = window_starts[order[np.concatenate([duplicates, duplicates + 1])]]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + window_size, len(words)),
        words.bounds,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split the text into chunks of exactly `size` bytes. The last chunk may overlap the previous one."""
    last_start = len(text) - size
    return (
        [
            text[start : start + size]
            for start in [*range(0, last_start, size), last_start]
        ]
        if last_start >= 0
        else []
    )


def _compute_quality_metrics(texts: list[bytes], rules: QualityRules) -> dict:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    min_ratio, max_ratio = rules.band(rules.chunk_bytes)
    chunk_ratios = [
        [
            len(compress(chunk)) / len(chunk)
            for chunk in _split_into_chunks(text, rules.chunk_bytes)
        ]
        for text in texts
    ]
    words = TokenizedTexts(texts)
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "n_bytes": [len(text) for text in texts],
        "compression_ratio": [
            len(compress(text)) / len(text) if text else None for text in texts
        ],
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_repetitive_chunks": [
            sum(ratio < min_ratio for ratio in ratios) for ratios in chunk_ratios
        ],
        "n_incompressible_chunks": [
            sum(ratio > max_ratio for ratio in ratios) for ratios in chunk_ratios
        ],
    }


def with_quality_verdict(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, `base_failed`, `reject_reason` and `kept` columns in a single pass without a shuffle.

    A text fails the base rules if it is `too_short` or if too many of its words fall in repeated n-grams
    (`repeated_words`). Otherwise it is `repetitive` or `incompressible` if its zstandard ratio is outside the band for
    its length. A low-quality section barely affects the ratio of a long text, so fixed-size chunks are also checked
    (`odd_chunks`).

    Rows are evaluated independently: duplicates get the same result, ids are ignored and empty input gives empty
    output. Texts are never truncated. A null or empty text is too short and has a null ratio. Values equal to a
    threshold pass. Other columns pass through unchanged, including nulls, unless an output column has the same name.
    """
    metrics_udf = text_udf(
        lambda texts: _compute_quality_metrics(texts, rules), _METRICS_SCHEMA
    )
    metrics_df = expand_struct(docs, metrics_udf(text_bytes(text_col)))

    band = coalesce(
        *[
            when(
                col("n_bytes") >= min_bytes,
                struct(lit(low).alias("low"), lit(high).alias("high")),
            )
            for min_bytes, low, high in reversed(rules.bands)
        ]
    )
    is_too_short = col("n_words") < rules.min_words
    exceeds_repeat_limit = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(is_too_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(col("compression_ratio") < band["low"], "repetitive")
        .when(col("compression_ratio") > band["high"], "incompressible")
        .when(
            100 * n_outlier_chunks > rules.max_odd_chunk_percent * col("n_chunks"),
            "odd_chunks",
        )
    )
    verdict_cols = {
        "base_failed": is_too_short | exceeds_repeat_limit,
        "reject_reason": reason,
        "kept": reason.isNull(),
    }
    return metrics_df.withColumns(verdict_cols)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `with_quality_verdict`, preserving all input columns regardless of their names."""
    wrapped_df = docs.select(
        struct("*").alias("row"), text_bytes(text_col).alias("text")
    )
    return with_quality_verdict(wrapped_df, rules).filter("kept").select("row.*")
