"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from holdfast.sources.files import list_child_names
from holdfast.sources.workspace import scratch_folder
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import collect_tuples

EXTRA_COLUMN_EXPRS = [
    "string(NULL) AS lang",
    "'web' AS source",
    "bigint(length(text)) AS n_chars",
    "1 AS kept",
    "'mine' AS n_words",
]


def _write_docs_warehouse(table, folder, docs):
    table(DOCS_SCHEMA, *docs).selectExpr("*", *EXTRA_COLUMN_EXPRS).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(
        "item_id bigint, text string", (1, generate_text(50, 25)), (2, None)
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_filters_its_target_case_and_preserves_clean_documents(
    spark, table, tmp_path
):
    passage = generate_text(40, 55)
    docs = [
        (1, generate_text(1, 3000)),
        (2, generate_text(1, 3000) + " again"),
        (3, "buy now and save " * 50),
        (4, f"{generate_text(4, 200)}\n{passage}"),
        (5, f"{passage} {generate_text(5, 200)}"),
        (6, f"{generate_text(6, 100)} {generate_text(50, 25)} {generate_text(7, 100)}"),
        (7, passage),
    ]
    plan = corpus_pipeline.run(
        spark,
        _write_docs_warehouse(table, tmp_path, [*docs, *EDGE_CASE_DOCS]),
        str(tmp_path / "out"),
    )

    edge_case_ids = [104, 108, 109, 109]
    expected = {
        "quality_rules": [1, 2, 4, 5, 6, 7, 104, 108, 108, 109, 109],
        "near_dedup": [1, 4, 5, 6, 7, *edge_case_ids],
        "substring_dedup": [1, 4, 5, 6, *edge_case_ids],
        "decontamination": [1, 4, 5, *edge_case_ids],
    }
    for name, ids in expected.items():
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert (
            stage_df.dtypes
            == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        )
        assert [doc_id for (doc_id,) in collect_tuples(stage_df.select("doc_id"))] == [
            None,
            None,
            *ids,
        ], name

    texts = {
        1: generate_text(1, 3000),
        4: generate_text(4, 200),
        5: generate_text(5, 200),
    }
    expected_rows = [
        (doc_id, text, None, "web", len(text), 1, "mine")
        for doc_id, text in texts.items()
    ]
    assert collect_tuples(stage_df.filter("doc_id < 9")) == expected_rows
    assert plan.groupBy().sum("n_tokens").first()[0] == sum(
        len(split_on_whitespace(row.text)) for row in stage_df.collect()
    )


def test_empty_corpus_returns_empty_plan_and_leaves_only_stage_outputs(
    spark, table, tmp_path
):
    scratch_root = scratch_folder(spark, "probe").rpartition("/")[0]
    before = set(list_child_names(spark, scratch_root))
    assert corpus_pipeline.run(
        spark, _write_docs_warehouse(table, tmp_path, [])
    ).isEmpty()
    (results_dir,) = set(list_child_names(spark, scratch_root)) - before
    assert list_child_names(spark, f"{scratch_root}/{results_dir}") == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, table, tmp_path, monkeypatch, capsys
):
    # Use stub stages, with a simulated failure in the second one.
    conditions = {
        "first": "doc_id > 0",
        "second": "raise_error('lost') IS NULL",
        "third": "doc_id > 2",
    }
    calls = []

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(conditions[name])

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage(name) for name in conditions]
    )
    data_dir = _write_docs_warehouse(
        table, tmp_path, [(doc_id, "text") for doc_id in range(5)]
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(PySparkException, match="lost"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with pytest.raises(PySparkException, match="already exists"):
        corpus_pipeline.run(spark, data_dir, output_dir)

    conditions["second"] = "doc_id != 1"
    calls.clear()
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir, "--resume"])
    assert capsys.readouterr().out.splitlines()[-3:] == [
        "first 4",
        "second 3",
        "third 2",
    ]
    assert collect_tuples(
        corpus_pipeline.run(spark, data_dir, output_dir, resume=True).select("doc_id")
    ) == [(3,), (4,)]
    assert calls == ["second", "third"]
