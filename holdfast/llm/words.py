"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Sequence

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_VECTOR_HASH_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class TokenizedTexts:
    """A batch of whitespace-tokenized texts, with words stored as byte spans into a shared buffer.

    Word i is `buffer[starts[i]:stops[i]]`, and text t contains words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(self.buffer, np.uint8)
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.stops = edges[1::2] + 1
        self.text_starts = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        sizes = self.stops - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & masks[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * _GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(sizes > 8)
        for offset in range(8, _VECTOR_HASH_BYTES, 8):
            remaining = sizes[long_words] - offset
            hashes[long_words] = mix64(
                hashes[long_words]
                ^ uint64_view[self.starts[long_words] + offset]
                & masks[np.minimum(remaining, 8)]
            )
            long_words = long_words[remaining > 8]
        hashes[long_words] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.spans(long_words, long_words + 1)),
            np.uint64,
        )
        return hashes

    def spans(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of each span of words, from its start index (inclusive) to its stop index (exclusive)."""
        buffer = self.buffer
        return [
            buffer[start:stop]
            for start, stop in zip(
                self.starts[start_indices].tolist(),
                self.stops[stop_indices - 1].tolist(),
            )
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every window of `size` words within a single text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )


class SpanHashes:
    """64-bit polynomial hashes of arbitrary word spans, computed from prefix sums of the word hashes."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _GOLDEN_RATIO_64, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(_GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )

    def of(
        self, start_indices: np.ndarray | slice, stop_indices: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each span of words."""
        return mix64(
            (self._sums[stop_indices] - self._sums[start_indices])
            * self._inverse_powers[start_indices]
        )

    def sliding(self, size: int) -> np.ndarray:
        """Return the hash of every full sliding window of `size` words."""
        return self.of(slice(0, max(len(self._sums) - size, 0)), slice(size, None))
