"""Test bucket boundaries against brute-force search, and check batch invariants."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.llm import queries
from holdfast.llm.packing import optimal_boundaries, pack_into_batches, word_count
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_nulls_first,
    split_on_whitespace,
)
from tests.support.compare import collect_tuples

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9
)


@settings(max_examples=200)
@given(histogram=HISTOGRAMS, n=st.integers(1, 5))
def test_optimal_boundaries_minimize_padding(histogram, n):
    lengths, counts = np.array(sorted(histogram.items())).T

    def total_padding(boundaries):
        return counts @ (
            np.array(boundaries)[np.searchsorted(boundaries, lengths)] - lengths
        )

    actual = optimal_boundaries(lengths, counts, n)
    candidates = [
        (*inner, lengths[-1])
        for size in range(n)
        for inner in combinations(lengths[:-1], size)
    ]
    assert len(actual) <= n and total_padding(actual) == min(
        map(total_padding, candidates)
    )


def test_boundaries_break_ties_low_and_skip_zero_count_lengths():
    assert optimal_boundaries(np.array([1, 2, 3]), np.array([1, 1, 1]), 2).tolist() == [
        1,
        3,
    ]
    assert optimal_boundaries(
        np.array([1, 2, 3, 4]), np.array([0, 5, 5, 0]), 4
    ).tolist() == [2, 3]


def test_uniform_lengths_over_long_context_give_evenly_spaced_boundaries():
    lengths = np.arange(1, 2**17 + 1)
    assert optimal_boundaries(lengths, np.full(2**17, 10**6), 8).tolist() == [
        n * 2**14 for n in range(1, 9)
    ]


def _assert_valid_plan(plan, lengths, max_length, token_budget):
    expected_chunks = [
        (doc_id, start, min(n - start, max_length))
        for doc_id, n in lengths
        for start in range(0, max(n, 1), max_length)
    ]
    assert collect_tuples(
        plan.select("doc_id", "token_start", "n_tokens")
    ) == sort_nulls_first(expected_chunks)
    rows = plan.toPandas()
    assert rows.batch_id.isna().equals(rows.n_tokens == 0)

    rows = rows[rows.n_tokens > 0]
    boundaries = np.unique(rows.padded_length)
    assert (
        rows.padded_length == boundaries[np.searchsorted(boundaries, rows.n_tokens)]
    ).all()
    assert not rows.duplicated(["batch_id", "slot"]).any()
    batches = rows.groupby("batch_id").padded_length.agg(["min", "max", "size"])
    assert batches.index.tolist() == list(range(len(batches))) and batches[
        "min"
    ].equals(batches["max"])
    free_slots = token_budget // batches["max"] - batches["size"]
    assert (free_slots >= 0).all() and (
        free_slots[batches.duplicated("max", keep="last")] == 0
    ).all()


def test_query_packs_every_word_with_low_padding(spark, medium_dir):
    lengths = [
        (doc.doc_id, len(split_on_whitespace(doc.text)))
        for doc in queries.read_corpus_table(spark, medium_dir).collect()
    ]
    plan = queries.length_bucket_batches(spark, medium_dir)
    _assert_valid_plan(plan, lengths, 2048, 16_384)
    assert plan.agg(F.sum("padding") / F.sum("padded_length")).first()[0] < 0.15


def test_handles_edge_cases_and_skewed_bucket(table, as_if_large):
    rows = [*EDGE_CASE_DOCS, *[(doc_id, "a b c") for doc_id in range(1000, 1300)]]
    docs = table(DOCS_SCHEMA, *rows).selectExpr(
        "*", "'mine' AS bucket", "NULL AS length"
    )
    plan = pack_into_batches(
        docs, word_count(), max_length=50, token_budget=128, n_buckets=3
    )
    _assert_valid_plan(
        plan,
        [(doc_id, len(split_on_whitespace(text))) for doc_id, text in rows],
        50,
        128,
    )


def test_handles_invalid_lengths_empty_input_and_insufficient_budget(table):
    lengths = table("doc_id int, n int", (1, None), (2, -4))
    assert collect_tuples(pack_into_batches(lengths, col("n"))) == [
        (doc_id, 0, 0, 0, *[None] * 5) for doc_id in (1, 2)
    ]
    assert pack_into_batches(table(DOCS_SCHEMA), word_count()).isEmpty()
    with pytest.raises(ValueError, match="longest sequence"):
        pack_into_batches(lengths, col("n"), max_length=10, token_budget=9)
