"""Text embedding encoders. Each takes untokenized text and returns L2-normalised or all-zero vectors."""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr
from pyspark.sql.types import ArrayType, DoubleType

from holdfast.functions.columns import fingerprint
from holdfast.functions.text import words
from holdfast.functions.vectors import (
    dot_products,
    from_matrix,
    iter_blocks,
    row_dot_products,
    to_matrix,
    normalize_rows,
)
from holdfast.operators.skew import lookup_join
from holdfast.sources.workspace import materialize

MAX_BROADCAST_VOCABULARY_BYTES = 128 * 2**20

SentenceModel = Callable[[Sequence[str]], np.ndarray]


class TextEncoder(Protocol):
    """Interface for adding text embeddings to a DataFrame.

    An encoder may also define `fingerprint`, a string that saved models use to identify it, and
    `encode_and_score`, a single-step equivalent of `encode_then_score`.
    """

    def encode(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add an `embedding` column (array of doubles). `text_col` must not contain nulls."""


def encode_then_score(
    encoder: TextEncoder, rows: DataFrame, text_col: str, directions: np.ndarray
) -> DataFrame:
    """Encode the rows and add `scores`, the dot products of `embedding` with each row of `directions`."""
    return encoder.encode(rows, text_col).withColumn(
        "scores", dot_products("embedding", directions)
    )


class WordVectorEncoder:
    """Encodes text as the normalised sum of its word vectors, looked up in a table of `word` and `weights`.

    Repeated words count once per occurrence and out-of-vocabulary words are skipped. A vocabulary no larger than
    `max_broadcast_bytes` is broadcast to avoid a shuffle; a larger one is joined, with frequent words salted.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_VOCABULARY_BYTES,
    ):
        size_bytes, min_width, self.width, self.fingerprint = word_vectors.selectExpr(
            "sum(octet_length(word) + 8 * size(weights))",
            "min(size(weights))",
            "max(size(weights))",
            "hex(bit_xor(xxhash64(word, CAST(weights AS array<double>))))",
        ).first()
        if size_bytes is None or min_width != self.width:
            raise ValueError(
                "The vocabulary needs at least one word, and vectors of one width."
            )
        self._word_vectors = word_vectors
        self._vocabulary = None
        if size_bytes <= max_broadcast_bytes:
            arrow_table = (
                word_vectors.select("word", "weights").toArrow().sort_by("word")
            )
            word_to_id = {
                word: i
                for i, word in reversed(
                    list(enumerate(arrow_table["word"].to_pylist()))
                )
            }
            vocabulary = word_to_id, to_matrix(arrow_table["weights"].combine_chunks())
            self._vocabulary = word_vectors.sparkSession.sparkContext.broadcast(
                vocabulary
            )

    def encode(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add `known_words`, the number of words found in the vocabulary, and `embedding`."""
        if self._vocabulary is None:
            return self._encode_by_join(rows, text_col)
        return self._encode_in_place(rows, text_col)

    def encode_and_score(
        self, rows: DataFrame, text_col: str, directions: np.ndarray
    ) -> DataFrame:
        """Encode and add `scores`. With a broadcast vocabulary one UDF does both, saving a Python worker per task."""
        if self._vocabulary is None:
            return encode_then_score(self, rows, text_col, directions)
        return self._encode_in_place(rows.drop("scores"), text_col, directions)

    def _encode_in_place(
        self, rows: DataFrame, text_col: str, directions: np.ndarray | None = None
    ) -> DataFrame:
        vocabulary = self._vocabulary
        scores_field = "" if directions is None else ", scores: array<double>"

        @arrow_udf(
            f"struct<known_words: bigint, embedding: array<double>{scores_field}>"
        )
        def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_blocks(batches):
                known_word_counts, embeddings = _sum_word_vectors(
                    texts, *vocabulary.value
                )
                fields = {
                    "known_words": known_word_counts,
                    "embedding": from_matrix(embeddings),
                }
                if directions is not None:
                    fields["scores"] = from_matrix(
                        row_dot_products(embeddings, directions)
                    )
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return rows.withColumn("_encoded", encode_words(text_col)).select(
            *rows.columns, "_encoded.*"
        )

    def _encode_by_join(self, rows: DataFrame, text_col: str) -> DataFrame:
        keyed_df = rows.withColumn("_text_key", fingerprint(text_col))
        word_counts_df = (
            keyed_df.select("_text_key", text_col)
            .distinct()
            .select("_text_key", explode(words(text_col)).alias("word"))
            .groupBy("_text_key", "word")
            .count()
        )
        weighted_sum = Summarizer.sum(
            array_to_vector(col("weights")), col("count").cast("double")
        )
        vector_sums_df = (
            lookup_join(word_counts_df, self._word_vectors, ["word"], ["_text_key"])
            .groupBy("_text_key")
            .agg(
                F.sum("count").alias("_known"),
                vector_to_array(weighted_sum).alias("_sum"),
            )
            .withColumn(
                "_length",
                expr("sqrt(aggregate(_sum, 0D, (total, x) -> total + x * x))"),
            )
        )
        return keyed_df.join(vector_sums_df, "_text_key", "left").select(
            *rows.columns,
            expr("coalesce(_known, 0) AS known_words"),
            expr(
                f"if(_length > 0, transform(_sum, x -> x / _length), array_repeat(0D, {self.width})) AS embedding"
            ),
        )


def _sum_word_vectors(
    texts: pa.Array, word_to_id: dict[str, int], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.split_pattern_regex(pc.ascii_lower(texts), "[^a-z]+")
    encoded_tokens = tokens.flatten().dictionary_encode()
    dictionary_word_ids = np.array(
        [word_to_id.get(word, -1) for word in encoded_tokens.dictionary.to_pylist()],
        dtype=np.int64,
    )
    word_ids = dictionary_word_ids[encoded_tokens.indices.to_numpy()]
    text_ids = pc.list_parent_indices(tokens).to_numpy()[word_ids >= 0]

    # Sum each text's distinct words in vocabulary order, so the result is bitwise identical for any word order.
    pair_keys, pair_counts = np.unique(
        text_ids * len(weights) + word_ids[word_ids >= 0], return_counts=True
    )
    pair_text_ids, pair_word_ids = np.divmod(pair_keys, len(weights))
    offsets = np.searchsorted(pair_text_ids, np.arange(len(texts) + 1))
    vector_sums = np.zeros((len(texts), weights.shape[1]))
    for text_id, (start, end) in enumerate(zip(offsets, offsets[1:])):
        vector_sums[text_id] = (
            pair_counts[start:end] @ weights[pair_word_ids[start:end]]
        )

    return np.bincount(text_ids, minlength=len(texts)), normalize_rows(vector_sums)


class SentenceModelEncoder:
    """Encodes text with a user-supplied pretrained model.

    `load_model` runs once per Python worker and returns a function that maps texts to a matrix, one row per text.
    """

    def __init__(
        self,
        load_model: Callable[[], SentenceModel],
        batch_size: int = 256,
        fingerprint: str | None = None,
    ):
        self.fingerprint = fingerprint

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()
            return lambda texts: normalize_rows(
                np.asarray(model(texts.ravel().tolist()), dtype=np.float64)
            )

        self._encode = predict_batch_udf(
            make_predict_fn, return_type=ArrayType(DoubleType()), batch_size=batch_size
        )

    def encode(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add an `embedding` column using batch inference."""
        return rows.withColumn("embedding", self._encode(text_col))


class CachedEncoder:
    """Looks up precomputed vectors in a table of `text` and `embedding`, using `fallback` only for cache misses."""

    def __init__(self, embeddings: DataFrame, fallback: TextEncoder):
        keyed_df = embeddings.select(
            fingerprint("text").alias("_text_key"), "embedding"
        )
        self._vectors = keyed_df.dropDuplicates(["_text_key"])
        self._fallback = fallback
        self.fingerprint = getattr(fallback, "fingerprint", None)

    def encode(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add an `embedding` column from the cache or the fallback encoder."""
        keyed_df = materialize(
            rows.withColumn("_text_key", fingerprint(text_col)), "texts"
        )
        cache_hits_df = keyed_df.join(self._vectors, "_text_key")
        encoded_misses_df = self._fallback.encode(
            keyed_df.join(self._vectors, "_text_key", "left_anti"), text_col
        )
        return cache_hits_df.union(
            encoded_misses_df.select(cache_hits_df.columns)
        ).drop("_text_key")
