"""Score pages, and the members who read them, by embedding similarity to named anchor concepts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, map_from_arrays

from holdfast.functions.columns import literal_array
from holdfast.functions.text import page_text
from holdfast.operators.encoders import TextEncoder, encode_then_score
from holdfast.operators.pages import (
    PageCatalog,
    distinct_pages,
    favorite_page_order,
    page_visit_counts,
)
from holdfast.sources.tables import create_small_df

# The standard anchors in feature order, with default phrases that the user can override.
DEFAULT_PHRASES = {
    "risk": "ending a membership, cancellation, refunds, billing complaints and support problems",
    "medical": "seeing a doctor about symptoms, a diagnosis, medication or hospital treatment",
    "fitness": "exercise and healthy eating: workouts, running, yoga and nutrition",
    "lifestyle": "leisure and entertainment: films, music, travel, sport and the news",
}

# Minimum similarity score for a page to match an anchor.
MIN_READER_SCORE = 0.5


def score_feature_names(anchors: Sequence[str]) -> list[str]:
    """Return the mean and max score column names for each anchor."""
    return [f"score_{anchor}_{stat}" for anchor in anchors for stat in ("mean", "max")]


@dataclass(frozen=True, eq=False)
class AnchorScorer:
    """A text encoder and its anchor embeddings, with one phrase and one row of `vectors` per anchor name."""

    encoder: TextEncoder
    names: Sequence[str]
    phrases: Sequence[str]
    vectors: np.ndarray

    @classmethod
    def from_phrases(cls, encoder: TextEncoder, phrases: DataFrame) -> "AnchorScorer":
        """Build a scorer from `anchor` and `phrase` rows. Standard anchors come first, then the rest sorted by name."""
        encoded = (
            encoder.encode(phrases, "phrase")
            .select("anchor", "phrase", "embedding")
            .collect()
        )
        by_anchor = {row.anchor: row for row in encoded}
        if not 0 < len(encoded) == len(by_anchor):
            raise ValueError("Expected at least one anchor, and distinct names.")
        names = [name for name in DEFAULT_PHRASES if name in by_anchor] + sorted(
            by_anchor.keys() - DEFAULT_PHRASES.keys()
        )
        _, texts, vectors = zip(*[by_anchor[name] for name in names])
        return cls(encoder, names, texts, np.array(vectors))

    def to_document(self) -> dict:
        """Return the anchors and the encoder fingerprint as a JSON-serializable dict."""
        concepts = [
            list(concept)
            for concept in zip(self.names, self.phrases, self.vectors.tolist())
        ]
        return {
            "encoder": getattr(self.encoder, "fingerprint", None),
            "concepts": concepts,
        }

    @classmethod
    def from_document(
        cls, spark: SparkSession, document: dict, encoder: TextEncoder | None
    ) -> "AnchorScorer":
        """Restore a saved scorer. Raise `ValueError` if the encoder's fingerprint or phrase embeddings differ."""
        if encoder is None:
            raise ValueError(
                "These features were fitted with a text encoder; pass the same one."
            )
        names, phrases, vectors = map(list, zip(*document["concepts"]))
        reencoded = cls.from_phrases(
            encoder,
            create_small_df(spark, zip(names, phrases), "anchor string, phrase string"),
        )
        fingerprints = {document["encoder"], getattr(encoder, "fingerprint", None)} - {
            None
        }
        vectors_match = reencoded.vectors.shape == np.shape(vectors) and np.allclose(
            reencoded.vectors, vectors, atol=1e-4
        )
        if len(fingerprints) > 1 or not vectors_match:
            raise ValueError(
                "This is not the text encoder that the features were fitted with."
            )
        return cls(encoder, names, phrases, np.array(vectors))

    def score_pages(self, pages: DataFrame) -> DataFrame:
        """Add each page's `embedding` and `scores`, its cosine similarity to each anchor (0 for a zero vector)."""
        score_fn = getattr(
            self.encoder, "encode_and_score", partial(encode_then_score, self.encoder)
        )
        scored = score_fn(pages, "page_text", self.vectors)
        return scored.withColumn(
            "scores",
            expr("transform(scores, score -> greatest(-1D, least(1D, score)))"),
        )

    def score(self, anchor: str) -> Column:
        """Return the element of `scores` for the given anchor."""
        return col("scores")[self.names.index(anchor)]

    def catalog(self, visits: DataFrame, keep_vectors: bool = False) -> PageCatalog:
        """Encode and score every visited page once."""
        columns = [
            "page_key",
            "page_order",
            "scores",
            *(["embedding"] if keep_vectors else []),
        ]
        return PageCatalog.build(
            visits,
            lambda pages: self.score_pages(pages).select(columns),
            len(self.names),
        )


def encode_pages_and_anchors(
    visits: DataFrame, phrases: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Return the `embedding` of each distinct page text (`kind` 'page') and each anchor phrase (`kind` 'anchor')."""
    page_texts = visits.select(page_text()).distinct()
    page_rows = page_texts.selectExpr(
        "'page' AS kind", "string(NULL) AS anchor", "page_text AS text"
    )
    all_texts = page_rows.union(phrases.selectExpr("'anchor'", "anchor", "phrase"))
    return encoder.encode(all_texts, "text").select(
        "kind", "anchor", "text", "embedding"
    )


def anchor_similarity(visits: DataFrame, scorer: AnchorScorer) -> DataFrame:
    """Return one similarity `score` per distinct page and `anchor`."""
    scores_by_anchor = map_from_arrays(literal_array(scorer.names, "string"), "scores")
    scored = scorer.score_pages(distinct_pages(visits))
    return scored.select(
        "title", "description", explode(scores_by_anchor).alias("anchor", "score")
    )


def reading_aggregates(scorer: AnchorScorer) -> list[Column]:
    """Return aggregates that compute a member's reading features from `visit_count`, `scores` and `page_order`.

    The mean score is weighted by visit count.
    """
    visit_count = col("visit_count")
    aggregates = []
    for anchor in scorer.names:
        score = scorer.score(anchor)
        aggregates += [F.sum(score * visit_count) / F.sum(visit_count), F.max(score)]
    aliased = [
        aggregate.alias(name)
        for name, aggregate in zip(score_feature_names(scorer.names), aggregates)
    ]
    return [*aliased, favorite_page_order(visit_count).alias("page_order")]


def reading_profiles(
    visits: DataFrame, scorer: AnchorScorer, catalog: PageCatalog
) -> DataFrame:
    """Return each member's mean and max score per anchor, and the `page_order` of their most visited page."""
    visit_counts = catalog.attach(
        page_visit_counts(visits), "page_key", "page_order", "scores"
    )
    return visit_counts.groupBy("member_id").agg(*reading_aggregates(scorer))
