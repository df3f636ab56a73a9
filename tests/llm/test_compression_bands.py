"""Tests for the quality rules. Each synthetic low-quality text is designed to fail one rule."""

import base64
import random
from collections import Counter
from pathlib import Path

import zstandard

from holdfast.llm import queries
from holdfast.llm.compression_bands import (
    QualityRules,
    drop_low_quality,
    with_quality_verdict,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_nulls_first,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import (
    assert_same_table,
    physical_plan,
    run_sql,
    collect_tuples,
)

RANDOM_TEXT = base64.b85encode(random.Random(0).randbytes(4000)).decode()
SPACED_RANDOM_TEXT = " ".join(
    RANDOM_TEXT[start : start + 40] for start in range(0, len(RANDOM_TEXT), 40)
)
REPETITIVE_TEXT = " ".join(
    f"the quick brown fox number {number}" for number in range(400)
)


def _reference_metrics(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_metrics_match_sql_and_good_docs_passing_base_rules_are_kept(
    spark, medium_dir
):
    result_df = queries.quality_rules(spark, medium_dir)
    expected = run_sql(medium_dir, queries.BASE_QUALITY_MEASURES_SQL)
    assert_same_table(result_df.select(expected.column_names), expected)
    assert "Exchange" not in physical_plan(result_df)
    good_docs_df = result_df.join(
        queries.read_corpus_table(spark, medium_dir, "labels").filter("quality = 1"),
        "doc_id",
    )
    assert good_docs_df.filter("kept = base_failed").isEmpty()


def test_edge_case_metrics_match_reference(table):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "a|b\n\na|b\n \na|b \na|b"),
        (2, "a " * 9),
        (3, "a " * 8),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = with_quality_verdict(table(DOCS_SCHEMA, *rows))
    assert collect_tuples(result_df.select(columns)) == sort_nulls_first(
        (doc_id, *_reference_metrics(text)) for doc_id, text in rows
    )
    assert collect_tuples(
        result_df.filter("doc_id = 100").select("compression_ratio", "kept")
    ) == [(None, False)]


def test_rejects_low_quality_docs_with_expected_reason(table):
    expected_reasons = {
        generate_text(1, 19): "too_short",
        generate_text(1, 20): None,
        generate_text(2, 20_000): None,
        Path(random.__file__).read_text(encoding="utf-8"): None,
        f"{generate_text(3, 15)} {generate_text(4, 70)} {generate_text(3, 15)}": None,
        f"{generate_text(3, 15)} {generate_text(4, 69)} {generate_text(3, 15)}": "repeated_words",
        REPETITIVE_TEXT: "repetitive",
        SPACED_RANDOM_TEXT: "incompressible",
        f"{generate_text(5, 2000)} {REPETITIVE_TEXT}": "odd_chunks",
        f"{generate_text(5, 1200)} {SPACED_RANDOM_TEXT}": "odd_chunks",
    }
    results = with_quality_verdict(
        table(DOCS_SCHEMA, *enumerate(expected_reasons))
    ).collect()
    assert {row.text: row.reject_reason for row in results} == expected_reasons
    assert all(row.kept == (row.reject_reason is None) for row in results)
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    assert all(
        row.compression_ratio == len(compress(row.text.encode())) / row.n_bytes
        for row in results
    )


def test_max_compression_ratio_is_lower_for_longer_text():
    assert QualityRules().band(300)[1] > 0.8 > QualityRules().band(30_000)[1]


def test_handles_column_name_collisions_and_empty_input(table):
    schema_ddl = "text string, KEPT string, `a.b` int, _fields int, row int"
    docs_df = table(
        schema_ddl, (generate_text(1, 50), "mine", None, 1, 2), (None, None, 3, 4, 5)
    )
    assert collect_tuples(
        with_quality_verdict(docs_df).select("kept", "`a.b`", "_fields")
    ) == [(False, 3, 4), (True, None, 1)]
    assert_same_table(drop_low_quality(docs_df), docs_df.filter("text IS NOT NULL"))
    assert drop_low_quality(table(schema_ddl)).isEmpty()
