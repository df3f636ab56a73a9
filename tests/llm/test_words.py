"""Tests that the vectorized tokenization and batching helpers match plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.batches import (
    pack_segments,
    slices_by_size,
    unpack_segments,
    rebatch_by_key,
)
from holdfast.llm.words import SpanHashes, TokenizedTexts

BYTE_FRAGMENTS = st.sampled_from(
    [
        b" ",
        b"\t",
        b"\r\n",
        b"\x0b",
        b"\x00",
        b"\x1c",
        b"\xff",
        b"a",
        b"b",
        b"abcdefgh",
        b"z" * 31,
    ]
)
TEXTS = st.lists(st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join), max_size=6)


@settings(max_examples=300)
@given(texts=TEXTS)
def test_word_and_ngram_hashes_match_only_for_equal_values(texts):
    words = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.spans(np.arange(len(words)), np.arange(len(words)) + 1) == expected
    for size in (1, 3):
        ngrams = [
            tuple(expected[start : start + size])
            for start in range(len(expected) - size + 1)
        ]
        hashes = SpanHashes(words.hashes()).sliding(size).tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


def test_slices_by_size_covers_all_values_without_splitting_any():
    values = pa.array([b"x" * size for size in (3, 3, 50, 0, 3, 3, 3)])
    assert [(chunk.start, chunk.stop) for chunk in slices_by_size(values, 10)] == [
        (0, 3),
        (3, 4),
        (4, 7),
    ]
    assert list(slices_by_size(values[:0])) == []


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2, 2], [2, 3, 4], [4, 5])
    ]
    keys_per_batch = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", 2)
    ]
    assert keys_per_batch == [[1, 1], [2, 2, 2, 2, 3], [4, 4], [5]]


def test_unpack_segments_handles_sliced_arrays():
    values, offsets = unpack_segments(
        pack_segments(np.arange(6), np.array([0, 2, 2, 5, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
