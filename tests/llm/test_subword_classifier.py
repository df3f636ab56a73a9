"""Test the subword classifier's held-out accuracy, gradients, and invariance to held-out labels and partitioning."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from holdfast.llm import queries
from holdfast.llm.subword_classifier import ClassifierSettings, SubwordClassifier
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    split_on_whitespace,
)
from tests.support.brute_force import pairwise_auc
from tests.support.compare import physical_plan, collect_tuples

LABELS_SCHEMA = "doc_id bigint, kind int"
SMALL_CLASSIFIER_SETTINGS = ClassifierSettings(
    n_classes=3, bucket_bits=12, shard_rows=40
)


def _make_class_text(seed):
    """Generate text for one of three classes, which differ only in the suffix of otherwise unseen words."""
    return " ".join(
        word + ["", "zik", "ÿx"][seed % 3]
        for word in split_on_whitespace(generate_text(seed, 40))
        if len(word) > 4
    )


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    labels = queries.read_corpus_table(spark, medium_dir, "labels")
    scored_df = queries.quality_classifier_scores(spark, medium_dir)
    held_out = scored_df.where("held_out").join(labels, "doc_id").toPandas()
    assert (
        pairwise_auc(held_out.score, held_out.quality) > 0.95
        and (held_out.predicted == held_out.quality).mean() > 0.95
    )
    assert "Exchange" not in physical_plan(scored_df)

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_label = when(
        col("doc_id").isin(held_out.doc_id.tolist()), 1 - col("quality")
    ).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).repartition(3).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_tuples(
        queries.quality_classifier_scores(spark, str(tmp_path))
    ) == collect_tuples(scored_df)


def test_sharded_training_learns_suffixes_and_saved_model_scores_edge_cases(
    spark, table, tmp_path
):
    docs = table(
        DOCS_SCHEMA,
        *[(n, _make_class_text(n)) for n in range(1000, 1180)],
        *EDGE_CASE_DOCS,
    ).selectExpr("*", "'mine' AS predicted")
    edge_case_labels = [(None, 1), (100, 0), (101, None), (102, 7), (108, 0), (108, 0)]
    labels = table(
        LABELS_SCHEMA, *[(n, n % 3) for n in range(1000, 1120)], *edge_case_labels
    )
    SubwordClassifier.fit(docs, labels, "kind", SMALL_CLASSIFIER_SETTINGS).save(
        spark, str(tmp_path / "model.json")
    )
    scored = (
        SubwordClassifier.load(spark, str(tmp_path / "model.json"))
        .transform(docs)
        .toPandas()
    )

    held_out = scored[scored.doc_id >= 1120]
    assert (
        len(scored) == 180 + len(EDGE_CASE_DOCS)
        and (held_out.predicted == held_out.doc_id % 3).all()
    )
    np.testing.assert_allclose(np.stack(scored.probabilities).sum(axis=1), 1)
    for equivalent_ids in ([100, 101, 102], [108]):
        assert (
            len(
                set(
                    map(tuple, scored.probabilities[scored.doc_id.isin(equivalent_ids)])
                )
            )
            == 1
        )


def test_sgd_step_matches_numerical_cross_entropy_gradient():
    settings = replace(SMALL_CLASSIFIER_SETTINGS, bucket_bits=2, dimensions=2)
    weights = np.random.default_rng(0).normal(size=17)
    buckets = np.array([1, 3])
    frequencies = np.array([0.25, 0.75])

    def loss(params):
        model = SubwordClassifier(settings, params)
        logits = frequencies @ model.embeddings[buckets] @ model.output + model.bias
        return np.log(np.exp(logits).sum()) - logits[2]

    updated_model = SubwordClassifier(settings, weights.copy())
    updated_model.descend(buckets, frequencies, label=2, rate=0.5)
    gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(17)
    ]
    np.testing.assert_allclose(
        (weights - updated_model.weights) / 0.5, gradient, atol=1e-6
    )


def test_fit_respects_max_training_rows(table):
    docs = table(DOCS_SCHEMA, *[(n, chr(0x4E00 + n)) for n in range(50)])
    settings = ClassifierSettings(max_training_rows=7, min_chars=9, passes=1)
    model = SubwordClassifier.fit(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS kind"), "kind", settings
    )
    assert model.embeddings.any(axis=1).sum() == 7


def test_empty_training_set_gives_uniform_probabilities(table):
    model = SubwordClassifier.fit(table(DOCS_SCHEMA), table(LABELS_SCHEMA), "kind")
    assert collect_tuples(model.transform(table(DOCS_SCHEMA, (1, "a")))) == [
        (1, "a", pytest.approx([0.5, 0.5]), 1)
    ]
    assert model.transform(table(DOCS_SCHEMA)).isEmpty()
