"""Test benchmark decontamination on injected leaks. The benchmark items and their paraphrases are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import decontamination, queries
from holdfast.llm.decontamination import (
    BenchmarkItem,
    LeakRules,
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from holdfast.llm.latent_space import TERM_DTYPE, LatentSpace, Passages, normalize_rows
from holdfast.llm.words import sizes_to_bounds
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
TERM_LISTS = st.lists(st.integers(1, 4), max_size=70)


def _reference_lcs_lengths(left, right):
    """Return the longest common subsequence and substring lengths, using standard dynamic programming."""
    subsequence, substring = np.zeros((2, len(left) + 1, len(right) + 1), int)
    for i, left_term in enumerate(left):
        for j, right_term in enumerate(right):
            substring[i + 1, j + 1] = (substring[i, j] + 1) * (left_term == right_term)
            extended = subsequence[i, j] + (left_term == right_term)
            subsequence[i + 1, j + 1] = max(
                extended, subsequence[i, j + 1], subsequence[i + 1, j]
            )
    return subsequence.max(), substring.max()


@settings(max_examples=100)
@given(item=TERM_LISTS, passage=TERM_LISTS)
def test_bit_parallel_lcs_lengths_match_dynamic_programming(item, passage):
    assert (
        BenchmarkItem(item).common_subsequence(passage),
        BenchmarkItem(item).common_run(passage),
    ) == _reference_lcs_lengths(item, passage)


def _passages_and_counts(texts, n_terms, stride=4):
    passages = Passages(
        np.concatenate(texts), sizes_to_bounds([*map(len, texts)]), stride
    )
    windows = [
        texts[text_index][start : start + 2 * stride]
        for text_index, start in zip(passages.text, passages.start)
    ]
    return passages, np.array(
        [np.bincount(window, minlength=n_terms) for window in windows]
    )


def test_distributed_decomposition_matches_dense_svd_subspace(table):
    rng = np.random.default_rng(0)
    topics = [np.r_[0, 1 + 10 * topic : 11 + 10 * topic] for topic in range(3)]
    texts = [
        rng.choice(topics[i % 3], rng.integers(0, 60)).astype(TERM_DTYPE)
        for i in range(90)
    ]
    (_, corpus_counts), (query_passages, query_counts) = _passages_and_counts(
        texts, 31
    ), _passages_and_counts(texts[:6], 31)
    corpus = table(
        "terms binary", *[(terms.tobytes(),) for terms in texts]
    ).repartition(3)
    space = LatentSpace.fit(
        corpus, query_passages, n_terms=31, stride=4, rank=3, passes=4, seed=0
    )

    all_counts = np.vstack([corpus_counts, query_counts])
    np.testing.assert_allclose(
        space.idf[1:],
        np.log((len(all_counts) + 1) / (all_counts > 0).sum(axis=0))[1:],
        rtol=1e-6,
    )
    matrix = np.vstack(
        [
            normalize_rows(counts * space.idf) / np.sqrt(len(counts))
            for counts in (corpus_counts, query_counts)
        ]
    )
    expected_basis = np.linalg.svd(matrix, full_matrices=False).Vh[:3, 1:]
    actual_basis = normalize_rows((space.term_vectors[1:] / space.idf[1:, None]).T)
    np.testing.assert_allclose(
        np.linalg.svd(actual_basis @ expected_basis.T).S, 1, atol=1e-3
    )


def test_query_finds_all_exact_matches_and_extra_matches_share_a_substring(
    spark, medium_dir
):
    def load_normalized_texts(name):
        rows = queries.read_corpus_table(spark, medium_dir, name).collect()
        return {
            row[0]: " " + " ".join(re.findall(r"[^\W_]+", row.text.lower())) + " "
            for row in rows
        }

    docs = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    expected = {
        (doc, item) for doc in docs for item in items if items[item] in docs[doc]
    }
    result = queries.benchmark_contamination(spark, medium_dir).collect()
    found = {(row.doc_id, item) for row in result for item in row.item_ids}
    assert len(result) == len(docs) and all(
        row.contaminated == bool(row.item_ids) for row in result
    )
    assert expected and found >= expected
    assert all(
        _reference_lcs_lengths(items[item].split(), docs[doc].split())[1] >= 8
        for doc, item in found - expected
    )


def test_paraphrase_recall_when_benchmark_is_much_larger_than_rank(table):
    rng = random.Random(0)
    items = [(n, generate_text(5000 + n, 15 + n % 60)) for n in range(600)]

    def paraphrase(text):
        words = split_on_whitespace(text)
        replacements = {
            i: rng.choice(["", "other", f"{words[i]} indeed"])
            for i in range(1, len(words), 4)
        }
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    contaminated = [
        (
            n,
            f"{generate_text(n, 50 + n)} {paraphrase(items[n][1])} {generate_text(-n - 1000, 80)}",
        )
        for n in range(200)
    ]
    clean = [(n, generate_text(n, 400)) for n in range(200, 500)]
    found = set(
        collect_tuples(
            find_leaks(
                table(DOCS_SCHEMA, *contaminated, *clean), table(ITEMS_SCHEMA, *items)
            ).select("doc_id", "item_id")
        )
    )
    assert found <= {(n, n) for n in range(200)} and len(found) >= 0.95 * 200


def test_finds_all_excerpts_and_short_items_in_full_block(table):
    rng = random.Random(0)
    vocabulary = sorted(set(re.findall(r"\w+", generate_text(0, 12_000))))
    items = [rng.choices(vocabulary, k=(60, 8, 16)[n % 3]) for n in range(1650)]
    assert (
        0.9
        < sum(len(" ".join(item).encode()) for item in items) / LeakRules().block_bytes
        < 1
    )

    def make_contaminated_text(n):
        paraphrase = [word if i % 4 else "other" for i, word in enumerate(items[n])]
        leak = (items[n][20:33], items[n], paraphrase)[n % 3]
        return " ".join(
            rng.choices(vocabulary, k=n) + leak + rng.choices(vocabulary, k=n % 5 * 20)
        )

    benchmark = table(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    leaks = find_leaks(
        table(DOCS_SCHEMA, *[(n, make_contaminated_text(n)) for n in range(150)]),
        benchmark,
    )
    expected = [(n, n, ("excerpt", "copy", "paraphrase")[n % 3]) for n in range(150)]
    assert collect_tuples(leaks.select("doc_id", "item_id", "kind")) == expected


@pytest.mark.parametrize("n_words", [8, 16])
def test_retrieval_matches_exhaustive_search(table, n_words):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(n_words)]

    def generate_rows(count, max_words):
        return [
            (n, " ".join(rng.choices(vocabulary, k=rng.randrange(max_words))))
            for n in range(count)
        ]

    docs = table(DOCS_SCHEMA, *generate_rows(40, 150))
    items = table(ITEMS_SCHEMA, *generate_rows(30, 60))
    exhaustive, retrieved = (
        collect_tuples(
            find_leaks(docs, items, LeakRules(min_cosine=threshold)).drop("cosine")
        )
        for threshold in (-2, 2)
    )
    assert exhaustive and retrieved == exhaustive


def test_leak_kinds_answers_and_edge_cases_across_blocks(table, in_small_batches):
    question = "Which river flows through the old capital of Veldoria before it reaches the northern salt marshes?"
    paraphrase = "Name the river that flows through the former capital of Veldoria and then reaches the salt marshes."
    long_item = generate_text(900, 400)
    items = [
        (1, question, "the Ansk"),
        (1, question, "the Ansk"),
        (None, long_item, None),
        (3, None, "x"),
    ]
    items += [(4, "", None), (5, "of the", None), (6, generate_text(108, 60), None)]
    docs = [
        (1, f"{generate_text(1, 90)} “{question.upper()}” {generate_text(2, 90)}"),
        (2, f"{generate_text(3, 90)} {paraphrase} The Ansk! {generate_text(4, 90)}"),
        (
            3,
            f"{generate_text(5, 90)} {paraphrase} Nobody knows. {generate_text(6, 90)}",
        ),
        (
            None,
            generate_text(7, 25_000)
            + " "
            + " ".join(split_on_whitespace(long_item)[200:240]),
        ),
    ]
    benchmark = table(f"{ITEMS_SCHEMA}, answer string", *items).selectExpr(
        "*", "0 AS kind"
    )
    corpus = table(DOCS_SCHEMA, *docs, *EDGE_CASE_DOCS).selectExpr("*", "0 AS key")
    leaks = find_leaks(corpus, benchmark, LeakRules(block_bytes=2000))
    expected = [
        (None, None, "excerpt"),
        (1, 1, "copy"),
        (2, 1, "paraphrase"),
        (108, 6, "copy"),
        (108, 6, "copy"),
    ]
    assert collect_tuples(leaks.select("doc_id", "item_id", "kind")) == expected


def test_short_items_use_exact_character_matching(table, caplog):
    cjk_question = "维尔多利亚的旧都位于哪一条河流的岸边？"
    items = [
        (1, "Who built Orm?", "Queen Talvi"),
        (2, "Name Veldoria's longest river.", None),
        (3, cjk_question, "安斯克河"),
    ]
    items += [
        (4, "of the", None),
        (5, "Who built Orm?", "King Osric"),
        (6, "?!", "an answer without any question"),
    ]
    docs = [
        (
            1,
            f"{generate_text(1, 90)} WHO built\nOrm? Answer: Queen Talvi. {generate_text(2, 90)}",
        ),
        (2, f"Who built Orm? {generate_text(3, 90)} Queen Talvi"),
        (
            3,
            "Who built Orm? Queen Talvira. Rename Veldoria's longest river. Who built Orm?",
        ),
        (4, "Queen Talvi: name Veldoria’s longest river"),
        (5, f"第一题{cjk_question}答案是安斯克河。"),
        (6, f"{cjk_question} {generate_text(4, 30)}"),
        (7, f"{cjk_question} {generate_text(5, 30)} {cjk_question} 安斯克河"),
    ]
    leaks = find_leaks(
        table(DOCS_SCHEMA, *docs, *EDGE_CASE_DOCS).coalesce(1),
        table(f"{ITEMS_SCHEMA}, answer string", *items),
    )
    expected = [
        (1, 1, True, 90),
        (4, 2, True, 2),
        (5, 3, True, 0),
        (6, 3, False, 0),
        (7, 3, True, 31),
    ]
    assert (
        collect_tuples(leaks.select("doc_id", "item_id", "answer_found", "word_start"))
        == expected
    )
    assert (
        collect_tuples(leaks.select("kind").distinct()) == [("copy",)]
        and "chance: [6, 4]" in caplog.text
    )


def test_long_item_is_compared_without_truncation(table):
    item = generate_text(1, 8000)
    leaks = find_leaks(
        table(DOCS_SCHEMA, (1, f"{generate_text(2, 50)} {item}")),
        table(ITEMS_SCHEMA, (9, item)),
    )
    assert collect_tuples(leaks.select("kind", "lcs_words", "longest_run")) == [
        ("copy", 8000, 8000)
    ]


def test_drops_only_contaminated_row_when_ids_are_duplicated(table):
    docs = table(
        f"{DOCS_SCHEMA}, _key int",
        (1, generate_text(1, 40), None),
        (1, generate_text(2, 40), 5),
        (None, None, 6),
    )
    assert collect_tuples(
        drop_contaminated(docs, table(ITEMS_SCHEMA, (9, generate_text(1, 30))))
    ) == [(None, None, 6), (1, generate_text(2, 40), 5)]


def test_empty_corpus_or_benchmark_has_no_contamination(table):
    assert collect_tuples(
        with_contamination(table(DOCS_SCHEMA, (1, "a text")), table(ITEMS_SCHEMA))
    ) == [(1, False, [], 0.0)]
    assert with_contamination(
        table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, generate_text(1, 30)))
    ).isEmpty()


def test_benchmark_blocks_are_independent_of_row_order_and_partitioning(
    table, as_if_large, configure
):
    rows = [
        (item_id, generate_text(item_id % 30, 20).encode(), b"")
        for item_id in range(40)
    ]

    def collect_blocks(input_rows, n_partitions):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        items = table("item_id bigint, text binary, answer binary", *input_rows)
        return [
            [item.item_id for item in block]
            for block in decontamination._iter_item_blocks(items, 1000)
        ]

    baseline = collect_blocks(rows, 2)
    assert len(baseline) > 3 and sorted(sum(baseline, [])) == list(range(40))
    assert collect_blocks(rows[::-1], 5) == baseline
