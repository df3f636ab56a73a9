"""Test the sharded automaton against a reference model that interpolates raw n-gram counts."""

import zlib
from collections import Counter
from math import log10, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from holdfast.llm import queries
from holdfast.llm.language_model import score_texts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    ascii_lower,
    sort_nulls_first,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import collect_tuples


class ReferenceLanguageModel:
    """Recursive, dictionary-based implementation of the n-gram model. None is the start and end token."""

    def __init__(self, texts, order, smoothing=40.0):
        self.order, self.smoothing = order, smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.runs(text)
            for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.size = sum(self.words.values())

    def runs(self, text):
        tokens = (None, *split_on_whitespace(ascii_lower(text)), None)
        return [
            tokens[max(i + 1 - self.order, 0) : i + 1] for i in range(1, len(tokens))
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.size + len(self.words) + 1)
        context_count = self.counts[ngram[:-1]]
        weight = sqrt(context_count) / (sqrt(context_count) + self.smoothing)
        return weight * self.counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * self.probability(ngram[1:])

    def row(self, text):
        ngrams = self.runs(text)
        scores = [
            sum(log10(self.probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, self.order)
        ]
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            self.size,
            *scores,
        )


def _assert_scores(scored_df, rows, order):
    model = ReferenceLanguageModel(
        [text for _, text, held_out in rows if not held_out], order
    )
    expected = sort_nulls_first(
        (doc_id, bool(held_out), *model.row(text)) for doc_id, text, held_out in rows
    )
    actual = collect_tuples(scored_df.drop("perplexity"))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-10
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceLanguageModel(["a b a b c", "a c", ""], order=3, smoothing=2.0)
    for context in [
        (None,),
        (None, "a"),
        ("a", "b"),
        ("c", "a"),
        ("unknown", "b"),
        ("a", "unknown"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_split(
    spark, small_dir
):
    docs = (
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    scored_df = queries.language_model_scores(spark, small_dir)
    _assert_scores(
        scored_df,
        [
            (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
            for doc_id, text in docs
        ],
        order=3,
    )
    assert (
        scored_df.filter("held_out")
        .agg(expr("avg(int(score > base_score))"))
        .first()[0]
        > 0.8
    )


@pytest.mark.parametrize("order", [1, 4])
def test_edge_cases_match_reference_across_blocks(table, in_small_batches, order):
    rows = [
        (doc_id, text, [False, True, None][i % 3])
        for i, (doc_id, text) in enumerate(EDGE_CASE_DOCS)
    ]
    rows += [
        (n, f"{generate_text(n % 7, 200)} </s> THE {generate_text(n, 30)}", n % 4 == 0)
        for n in range(30)
    ]
    docs = table(f"{DOCS_SCHEMA}, held_out boolean", *rows).withColumns(
        {"score": lit("mine"), "id": lit(None)}
    )
    _assert_scores(
        score_texts(docs, col("held_out"), order, block_bytes=4000), rows, order
    )


def test_scores_are_zero_without_training_rows(table):
    assert score_texts(table(DOCS_SCHEMA), order=1).isEmpty()
    assert collect_tuples(score_texts(table(DOCS_SCHEMA, (1, None)), lit(True))) == [
        (1, True, 1, 0, 0, 0.0, 0.0, 1.0)
    ]
