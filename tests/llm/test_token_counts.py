"""Test that token counts match the encoding lengths from the `tokenizers` library."""

import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries, token_counts
from holdfast.llm.token_counts import (
    DEFAULT_TOKENIZER,
    MergeRules,
    TokenCounter,
    with_token_counts,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_nulls_first,
    generate_text,
)
from tests.support.compare import physical_plan, collect_tuples

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "aaaaa",
    "1234",
    "é",
    "文",
]


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(MergeRules.from_file())


@settings(max_examples=500)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
    ).map("".join)
)
@example(text="a\u088f's \ua7ce'll 1\U00011de0")
def test_count_matches_reference_tokenizer(counter, encoded_length, text):
    assert counter.count(text) == encoded_length(text)


def test_count_is_correct_after_cache_reset(counter, encoded_length, monkeypatch):
    monkeypatch.setattr(token_counts, "_MEMO_CHARS", 50)
    assert counter.count(generate_text(1, 500)) == encoded_length(generate_text(1, 500))


def test_lowest_rank_pair_merges_first_regardless_of_position():
    a, b, c = b"abc"
    rules = MergeRules(
        {b << 32 | c: 0, a << 32 | b: 1, 257 << 32 | c: 2}, [256, 257, 258]
    )
    assert [rules.count(piece) for piece in (b"", b"a", b"ab", b"abc")] == [0, 1, 1, 2]


def test_query_counts_tokens_for_every_document_without_shuffle(
    spark, small_dir, encoded_length
):
    docs = queries.read_corpus_table(spark, small_dir).collect()
    expected = [
        (doc.doc_id, len(doc.text.encode()), n := encoded_length(doc.text), n > 1024)
        for doc in docs
    ]
    counts_df = queries.token_counts(spark, small_dir)
    assert collect_tuples(counts_df) == sorted(
        expected
    ) and "Exchange" not in physical_plan(counts_df)


def test_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, table, encoded_length
):
    counts_df = with_token_counts(
        table(DOCS_SCHEMA, *EDGE_CASE_DOCS).selectExpr("*", "'mine' AS n_tokens")
    )
    assert collect_tuples(counts_df.select("doc_id", "n_tokens")) == sort_nulls_first(
        (doc_id, encoded_length(text)) for doc_id, text in EDGE_CASE_DOCS
    )
    assert with_token_counts(table(DOCS_SCHEMA)).isEmpty()
    malformed_df = spark.sql("SELECT string(X'61FF') AS text")
    assert collect_tuples(with_token_counts(malformed_df).drop("text")) == [
        (2, encoded_length("a�"))
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
