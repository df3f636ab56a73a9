"""Tests for text encoders, page operators and personas."""

import re
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from holdfast.functions.text import page_key
from holdfast.operators import pages
from holdfast.operators.anchors import (
    AnchorScorer,
    encode_pages_and_anchors,
    reading_profiles,
)
from holdfast.operators.components import fit_principal_axes, sum_batch_matrices
from holdfast.operators.encoders import (
    SentenceModelEncoder,
    WordVectorEncoder,
    encode_then_score,
)
from holdfast.operators.personas import PERSONA_FEATURES, cluster_personas
from holdfast.operators.sentence_models import onnx_sentence_model
from holdfast.queries import backtests, content
from holdfast.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import (
    assert_same_table,
    to_pandas_by_member,
    physical_plan,
    run_sql,
    collect_tuples,
)

VISITS_SCHEMA = "member_id bigint, title string, description string"
WORD_VECTORS_SCHEMA = "word string, weights array<float>"


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000], ids=["joined", "broadcast"])
def test_word_vectors_are_summed_and_normalized(table, broadcast_bytes):
    encoder = WordVectorEncoder(
        table(WORD_VECTORS_SCHEMA, ("a", [1, 0]), ("b", [0, 4]), ("c", [-1, 0])),
        broadcast_bytes,
    )
    texts = table("text string", ("A-a1a,b unknown",), ("a c",), ("",))
    expected = [("", 0, [0, 0]), ("A-a1a,b unknown", 4, [0.6, 0.8]), ("a c", 2, [0, 0])]
    assert collect_tuples(encoder.encode(texts, "text")) == expected


def test_non_broadcast_vocabulary_matches_reference_sql(spark, odd_dir):
    encoder = WordVectorEncoder(
        read_table(spark, odd_dir, "word_vectors"), max_broadcast_bytes=0
    )
    encoded = encoder.encode(content.distinct_pages(spark, odd_dir), "page_text")
    assert_same_table(encoded, run_sql(odd_dir, content.PAGE_EMBEDDINGS_SQL))


def test_mismatched_vector_dimensions_raise(table):
    with pytest.raises(ValueError, match="one width"):
        WordVectorEncoder(table(WORD_VECTORS_SCHEMA, ("a", [1, 0]), ("b", [1])))


def test_custom_model_encodes_each_distinct_page_text_and_anchor_once(table):
    encoder = SentenceModelEncoder(
        lambda: lambda texts: [[len(text) - 1, 4 * text.count("x")] for text in texts],
        2,
    )
    visits = table(VISITS_SCHEMA, (1, "x y", None), (2, "x", "y "), (3, None, None))
    encoded = encode_pages_and_anchors(
        visits, table("anchor string, phrase string", ("risk", "x")), encoder
    )
    expected = [
        ("anchor", "risk", "x", [0, 1]),
        ("page", None, " ", [0, 0]),
        ("page", None, "x y ", [0.6, 0.8]),
    ]
    assert collect_tuples(encoded) == expected


def test_onnx_model_mean_pools_over_all_windows_of_long_text(monkeypatch):
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, "[CLS]": 1, "a": 2, "b": 3}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )

    def one_hot_encode(output_names, inputs):
        assert inputs["input_ids"].shape[1] <= 4
        return [np.eye(4)[inputs["input_ids"]]]

    session = SimpleNamespace(
        run=one_hot_encode, get_inputs=lambda: [SimpleNamespace(name="input_ids")]
    )
    monkeypatch.setattr("onnxruntime.InferenceSession", lambda *args, **kwargs: session)
    encode = onnx_sentence_model("model.onnx", tokenizer.to_str(), max_tokens=4)()
    expected = [[0, 100 / 400, 299 / 400, 1 / 400], [0, 1, 0, 0], [0, 0.5, 0, 0.5]]
    np.testing.assert_allclose(encode(["a " * 299 + "b", "", "b"]), expected)


def test_stored_sentence_model_matches_unbatched_inference(spark, small_dir):
    model_files = dict(read_table(spark, small_dir, "sentence_model").collect())
    tokenizer = Tokenizer.from_buffer(model_files["tokenizer.json"])
    session = onnxruntime.InferenceSession(model_files["model.onnx"])
    encoded = content.sentence_model_embeddings(spark, small_dir).toPandas()
    texts = {
        row.page_text for row in content.distinct_pages(spark, small_dir).collect()
    }
    assert (
        sorted(encoded.text[encoded.kind == "page"]) == sorted(texts)
        and encoded.anchor.count() == 4
    )

    def sum_token_embeddings(ids):
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(None, inputs)[0][0].sum(axis=0)

    for row in encoded.sort_values("text", key=lambda column: -column.str.len())[
        ::15
    ].itertuples():
        cls_id, *ids, sep_id = tokenizer.encode(row.text).ids
        total = sum(
            sum_token_embeddings(np.array([[cls_id, *ids[i : i + 254], sep_id]]))
            for i in range(0, len(ids) or 1, 254)
        )
        np.testing.assert_allclose(
            row.embedding, total / np.linalg.norm(total), atol=1e-5
        )


def test_encoding_and_scoring_use_one_python_worker_per_task(spark, table):
    encoder = WordVectorEncoder(
        table(WORD_VECTORS_SCHEMA, ("x", [3, 1, 0]), ("y", [0, 1, 2]), ("z", [1, 1, 1]))
    )
    scorer = AnchorScorer.from_phrases(
        encoder, table("anchor string, phrase string", ("risk", "z"))
    )
    text_expr = "if(id < 600, '', repeat('x ', int(id % 7)) || repeat('y ', int(id % 5))) AS page_text"
    texts = spark.range(1500, numPartitions=1).selectExpr("id", text_expr)
    scored = scorer.score_pages(texts)
    assert len(re.findall(r"- ArrowEvalPython", physical_plan(scored))) == 1
    assert collect_tuples(scored) == collect_tuples(
        encode_then_score(encoder, texts, "page_text", scorer.vectors)
    )


def test_vectors_are_summed_and_projected_in_small_batches(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "array(double(id), 1D) AS point"
    )
    batch_stats = sum_batch_matrices(
        df, lambda batch: np.array([[len(batch), len(batch) > 512]], dtype=float)
    )
    assert batch_stats.tolist() == [[3000, 0]]
    projected = df.select("id", fit_principal_axes(df, "point", 1).project("point")[0])
    np.testing.assert_allclose(
        collect_tuples(projected), [(i, i - 1499.5) for i in range(3000)]
    )


def test_scorer_supports_many_anchors(table):
    phrases = table(
        "anchor string, phrase string", *[(f"concept_{i}", "x") for i in range(40)]
    )
    assert (
        len(
            AnchorScorer.from_phrases(
                WordVectorEncoder(table(WORD_VECTORS_SCHEMA, ("x", [1]))), phrases
            ).names
        )
        == 40
    )


def test_visits_are_counted_in_one_shuffle_and_aggregated_before_page_join(
    spark, odd_dir, as_if_large
):
    counts_plan = physical_plan(content.page_visit_counts(spark, odd_dir))
    assert (
        len(re.findall(r"- Exchange", counts_plan)) == 1 and "Join" not in counts_plan
    )
    outcomes_plan = physical_plan(backtests.content_interest_outcomes(spark, odd_dir))
    assert re.search(r"BroadcastHashJoin.*\n\W*HashAggregate", outcomes_plan)


def test_null_title_page_is_scored_but_excluded_from_favorites(table):
    encoder = WordVectorEncoder(
        table(WORD_VECTORS_SCHEMA, ("x", [3, 0]), ("y", [0, 1]))
    )
    scorer = AnchorScorer.from_phrases(
        encoder, table("anchor string, phrase string", ("risk", "x"))
    )
    visits = table(VISITS_SCHEMA, *[(1, None, "x")] * 3, (1, "a", "y"))
    assert collect_tuples(
        reading_profiles(visits, scorer, scorer.catalog(visits)).drop("page_order")
    ) == [(1, 0.75, 1.0)]
    assert collect_tuples(pages.favorite_pages(visits)) == [(1, "a", "y", 1, 1)]


def test_favorite_pages_breaks_ties_by_title_in_code_point_order(table):
    visits = table(
        VISITS_SCHEMA,
        *[(1, "b", "x"), (1, "a", "y")] * 2,
        (1, "A", "z"),
        (2, "\U0001f600", ""),
        (2, "Ａ", ""),
    )
    assert collect_tuples(pages.favorite_pages(visits)) == [
        (1, "a", "y", 2, 3),
        (2, "Ａ", "", 1, 2),
    ]


@pytest.mark.parametrize(
    "hot_key", ["page_key", "NULL"], ids=["popular page", "no page"]
)
def test_non_broadcast_catalog_join_spreads_hot_key_across_partitions(
    spark, as_if_large, configure, monkeypatch, hot_key
):
    monkeypatch.setattr(pages, "MAX_BROADCAST_BYTES", 1000)
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    title_expr = "if(id % 3 = 0, 'home', string(id % 500)) AS title"
    visits = spark.range(60_000).selectExpr(
        "id AS member_id", title_expr, "'' AS description"
    )
    key_expr = f"if(title = 'home', {hot_key}, page_key) AS page_key"
    keyed_df = visits.select("*", page_key()).selectExpr("member_id", key_expr)
    joined_df = pages.PageCatalog.build(visits).attach(
        keyed_df, "page_key", "page_order"
    )
    result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result) == 60_000 and result.page_order.count() == (
        60_000 if hot_key == "page_key" else 40_000
    )
    assert result.task.nunique() == 16 and result.task.value_counts().max() < 6000


def test_page_reach_is_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = """SELECT title, description, count(*) AS visits, count(DISTINCT member_id) AS reach
               FROM web_visits GROUP BY ALL"""
    assert_same_table(
        content.approx_page_reach(spark, odd_dir), run_sql(odd_dir, exact_sql)
    )


def test_page_reach_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    visits = spark.range(100_000).selectExpr(
        "nullif(id, 0) member_id", "string(id > 0) title", "'' description"
    )
    baseline = collect_tuples(pages.page_reach(visits).select("title", "reach"))
    assert baseline == [("false", 0), ("true", pytest.approx(100_000, rel=0.03))]
    duplicated_df = visits.union(visits.where("member_id % 3 = 0")).repartition(5)
    assert baseline == collect_tuples(
        pages.page_reach(duplicated_df).select("title", "reach")
    )


def test_principal_components_are_centered_sign_normalized_and_weighted(table):
    points = table(
        "point array<double>, weight int", ([10, 1], 1), ([12, 1], 1), ([14, 1], 2)
    )
    axes = fit_principal_axes(points, "point", 1, "weight")
    assert [
        row[0][0] for row in points.select(axes.project("point")).collect()
    ] == pytest.approx([-2.5, -0.5, 1.5])
    with pytest.raises(ValueError, match="but there are 2"):
        fit_principal_axes(points.where("weight = 1"), "point", 1, min_vectors=3)


@pytest.mark.parametrize("warehouse", ["small_dir", "odd_dir"])
def test_personas_match_reference_svd(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    actual = to_pandas_by_member(content.persona_pca(spark, data_dir))
    pd.testing.assert_frame_equal(actual, brute_force.personas(data_dir), atol=1e-9)


def _reference_kmeans_cost(points, seed):
    centers = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(100):
        distances = np.linalg.norm(points[:, None] - centers, axis=2)
        centers = (
            pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
        )
    return np.sum(distances.min(axis=1) ** 2)


def test_clusters_converge_with_cost_close_to_reference_kmeans(spark, small_dir):
    points = brute_force.personas(small_dir)
    clusters = to_pandas_by_member(content.persona_clusters(spark, small_dir))
    centers = clusters.groupby("cluster_id").first().filter(like="center").to_numpy()
    assert sorted(set(clusters.cluster_id)) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        centers, points.groupby(clusters.cluster_id).mean(), atol=1e-4
    )
    min_distances = np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2).min(
        axis=1
    )
    np.testing.assert_allclose(clusters.distance, min_distances)
    assert np.sum(clusters.distance**2) <= 1.05 * min(
        _reference_kmeans_cost(points.to_numpy(), seed) for seed in range(10)
    )


def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(table):
    schema = ", ".join(
        ["member_id bigint", *(f"{name} double" for name in PERSONA_FEATURES)]
    )
    clusters = cluster_personas(table(schema, (1, 0, 0, 1), (2, 5, 0, 0), (3, 0, 0, 1)))
    assert collect_tuples(clusters) == [
        (1, 0, 0, 0, 1, 0),
        (2, 1, 5, 0, 0, 0),
        (3, 0, 0, 0, 1, 0),
    ]
