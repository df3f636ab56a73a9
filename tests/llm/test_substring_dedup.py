"""Test the FM-index and substring deduplication against brute-force n-gram counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.fm_index import FMIndex
from holdfast.llm.substring_dedup import remove_repeated_passages, with_repeats_removed
from holdfast.llm.words import sizes_to_bounds
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_nulls_first,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import assert_same_table, run_sql, collect_tuples

SEQUENCES = st.lists(
    st.lists(st.integers(0, 4), min_size=1, max_size=25), min_size=1, max_size=5
)


@settings(max_examples=200)
@given(indexed=SEQUENCES, others=SEQUENCES, min_count=st.integers(1, 3))
def test_matching_statistics_return_longest_matches_meeting_min_count(
    indexed, others, min_count
):
    alphabet = sorted({symbol for sequence in indexed for symbol in sequence})
    indexed = [
        [alphabet.index(symbol) + 1 for symbol in sequence] for sequence in indexed
    ]
    patterns = indexed + [
        [symbol % len(alphabet) + 1 for symbol in sequence] for sequence in others
    ]
    substring_counts = Counter(
        tuple(sequence[a:b])
        for sequence in indexed
        for a in range(len(sequence))
        for b in range(a + 1, len(sequence) + 1)
    )
    expected = [
        sum(
            substring_counts[tuple(pattern[a:b])] >= min_count
            for b in range(a + 1, len(pattern) + 1)
        )
        for pattern in patterns
        for a in range(len(pattern))
    ]
    index = FMIndex(np.concatenate(indexed), sizes_to_bounds([*map(len, indexed)]))
    bounds = sizes_to_bounds([*map(len, patterns)])
    min_counts = np.full(len(patterns), min_count)
    assert (
        index.matching_statistics(np.concatenate(patterns), bounds, min_counts).tolist()
        == expected
    )


def test_bwt_size_is_close_to_word_entropy():
    symbols = (
        np.unique(np.random.default_rng(0).zipf(1.5, 20_000), return_inverse=True)[1]
        + 1
    )
    probabilities = np.bincount(symbols)[1:] / len(symbols)
    bits_per_word = FMIndex(
        symbols, np.array([0, len(symbols)])
    ).transform.n_bits / len(symbols)
    assert (
        bits_per_word
        < 1 - probabilities @ np.log2(probabilities)
        < np.log2(symbols.max())
    )


def _reference_dedup(rows, window):
    tokenized_docs = [split_on_whitespace(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_per_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def _collect_summary(cleaned_df):
    return sort_nulls_first(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_on_whitespace(r.kept_text)))
        for r in cleaned_df.collect()
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_table(
        queries.substring_dedup(spark, small_dir),
        run_sql(small_dir, queries.KEPT_WORDS_SQL),
    )


def test_handles_edge_cases_and_frequent_passage_exceeding_shard_size(
    table, in_small_batches
):
    frequent = generate_text(1, 60)
    at_threshold = generate_text(2, 35)
    below_threshold = generate_text(3, 34)
    rows = [
        *EDGE_CASE_DOCS,
        *[
            (
                200 + n,
                f"{generate_text(200 + n, 40)} {frequent} {generate_text(300 + n // 2, 20)}",
            )
            for n in range(150)
        ],
        (1, f"a {at_threshold} b {below_threshold} c"),
        (
            2,
            "d\t"
            + "\n ".join(split_on_whitespace(at_threshold))
            + f" e {below_threshold} f",
        ),
        (3, f"{generate_text(4, 50)} middle {generate_text(4, 50)}"),
        (4, "la " * 35),
        (5, "lo " * 36),
        (6, "one two three " * 500),
        (7, at_threshold.upper()),
    ]
    assert _collect_summary(
        with_repeats_removed(table(DOCS_SCHEMA, *rows), shard_pieces=128)
    ) == sort_nulls_first(_reference_dedup(rows, 35))


@pytest.mark.parametrize("window", [3, 12])
def test_matches_reference_with_small_vocabulary(table, window):
    rng = np.random.default_rng(window)
    rows = [
        (doc_id, " ".join(rng.choice(list("ab" if window > 3 else "abcdefghijk"), 50)))
        for doc_id in range(30)
    ]
    assert _collect_summary(
        with_repeats_removed(table(DOCS_SCHEMA, *rows), window)
    ) == sort_nulls_first(_reference_dedup(rows, window))


def test_preserves_whitespace_and_extra_columns_despite_name_collisions(table):
    schema = "doc_id string, text string, n_removed string, _key int, col1 int"
    rows = [
        ("a", " x\ny  p q r z\tw", "mine", 1, 2),
        ("b", "p q r", None, 3, 4),
        ("c", " as\n is ", "", 5, 6),
    ]
    docs = table(schema, *rows, ("d", None, None, None, None))
    expected = [
        ("a", "x\ny z\tw", "mine", 1, 2),
        rows[2],
        ("d", None, None, None, None),
    ]
    assert collect_tuples(remove_repeated_passages(docs, window=3)) == expected
    first_row = with_repeats_removed(docs, window=3).filter("doc_id = 'a'").first()
    assert (first_row.n_removed, first_row.removed_spans, first_row["_key"]) == (
        3,
        [(2, 5)],
        1,
    )


def test_empty_input_returns_empty_result(table):
    assert with_repeats_removed(table(DOCS_SCHEMA)).isEmpty()
