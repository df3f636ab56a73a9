"""A fastText-style classifier over averaged embeddings of hashed word and character n-grams (Joulin et al., 2017).

Training uses stochastic gradient descent (SGD) in NumPy. Each shard of examples is trained in its own task, and the
weights are averaged between passes. The model size depends only on the settings, not on the corpus.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from holdfast.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    to_partial_sum_batch,
    column,
    split_batches_by_size,
    store,
    merge_partial_sums,
    text_bytes,
    text_udf,
    expand_struct,
)
from holdfast.llm.words import SpanHashes, TokenizedTexts, sizes_to_bounds, segment_sums
from holdfast.sources.files import read_json, write_json

_CHAR_MULTIPLIER = 0x9E3779B1
_REPEAT_WORDS = 4
_REPEAT_FEATURES = 8
# Averaging a thousand features scales each gradient down by the same factor. Large initial output weights compensate.
_OUTPUT_SCALE = 40


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters. Training samples up to `max_training_rows` labeled rows by a seeded hash."""

    n_classes: int = 2
    bucket_bits: int = 17
    dimensions: int = 8
    word_ngrams: int = 2
    min_chars: int = 3
    max_chars: int = 5
    learning_rate: float = 0.05
    passes: int = 3
    epochs_per_pass: int = 3
    shard_rows: int = 2500
    max_training_rows: int = 20_000
    seed: int = 0


def _hash_features(
    texts: list[bytes], settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash bucket of every occurrence and each text's bounds within that array."""
    words = TokenizedTexts(texts)
    hashes = SpanHashes(words.hashes())
    all_text_indices = np.arange(len(texts) + 1)
    for n in range(1, settings.word_ngrams + 1):
        window_starts, text_indices = words.windows(n)
        buckets = hashes.sliding(n)[window_starts] >> 64 - settings.bucket_bits
        yield buckets.view(np.int64), np.searchsorted(text_indices, all_text_indices)

    # Averaging cannot distinguish a text from ten copies of it, so each word n-gram already seen in the text is mapped
    # to a few buckets shared by all repeats.
    window_starts, text_indices = words.windows(_REPEAT_WORDS)
    keys = np.sort(
        text_indices.view(np.uint64) << 40
        | hashes.sliding(_REPEAT_WORDS)[window_starts] >> 24
    )
    repeat_counts = np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 40).view(np.int64), minlength=len(texts)
    )
    yield np.tile(np.arange(_REPEAT_FEATURES), repeat_counts.sum()), sizes_to_bounds(
        repeat_counts * _REPEAT_FEATURES
    )

    # Character n-grams stay within a single word, including the space on either side of it.
    normalized_texts = [
        text.translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")).decode(
            errors="replace"
        )
        for text in texts
    ]
    code_points = np.frombuffer(
        " ".join(["", *normalized_texts, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = sizes_to_bounds([len(text) + 1 for text in normalized_texts])
    in_word = code_points != ord(" ")
    ngram_hashes = code_points * _CHAR_MULTIPLIER
    is_valid_ngram = np.ones(len(code_points), bool)
    for n in range(2, settings.max_chars + 1):
        ngram_hashes = (
            (ngram_hashes ^ ngram_hashes >> 15)[:-1] + code_points[n - 1 :]
        ) * _CHAR_MULTIPLIER
        is_valid_ngram = is_valid_ngram[:-1] & (
            in_word[n - 2 : -1] if n > 2 else in_word[:-1] | in_word[1:]
        )
        if n >= settings.min_chars:
            positions = np.flatnonzero(is_valid_ngram)
            yield ngram_hashes[positions] >> 32 - settings.bucket_bits, np.searchsorted(
                positions, text_starts
            )


def _vectorize_texts(
    texts: list[bytes], settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector for each text: its distinct buckets and their relative frequencies."""
    buckets_by_type = [
        np.split(buckets.astype(np.int32), bounds[1:-1])
        for buckets, bounds in _hash_features(texts, settings)
    ]
    for parts in zip(*buckets_by_type):
        buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class SubwordClassifier:
    """One embedding per hash bucket, with a softmax layer over each text's mean embedding."""

    def __init__(self, settings: ClassifierSettings, weights: np.ndarray | None = None):
        """`weights` is a flat array of all parameters. If omitted, the model predicts uniform class probabilities."""
        sizes = [
            settings.dimensions << settings.bucket_bits,
            settings.dimensions * settings.n_classes,
        ]
        self.settings = settings
        self.weights = (
            np.zeros(sum(sizes) + settings.n_classes, np.float32)
            if weights is None
            else weights
        )
        embeddings, output, self.bias = np.split(self.weights, np.cumsum(sizes))
        self.embeddings = embeddings.reshape(-1, settings.dimensions)
        self.output = output.reshape(-1, settings.n_classes)
        if weights is None:
            self.output[:] = np.random.default_rng(settings.seed).normal(
                scale=_OUTPUT_SCALE, size=self.output.shape
            )

    def descend(
        self, buckets: np.ndarray, frequencies: np.ndarray, label: int, rate: float
    ) -> None:
        """Apply one SGD step on the cross-entropy loss of a single example."""
        vectors = self.embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ self.output + self.bias)
        error[label] -= 1
        error *= rate
        self.embeddings[buckets] = vectors - np.outer(frequencies, self.output @ error)
        self.output -= np.outer(mean_embedding, error)
        self.bias -= error

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        settings: ClassifierSettings = ClassifierSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "SubwordClassifier":
        """Train on the rows of `docs` whose id has a zero-based class in `labels`. Features come only from the text.

        Labels with a null id or a null or out-of-range class are ignored, and duplicate rows count once. With no
        examples, the model is returned untrained. The result is independent of row order and partitioning.
        """
        valid_labels = labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        valid_labels = valid_labels.filter(
            col("id").isNotNull() & col("label").between(0, settings.n_classes - 1)
        ).distinct()
        sample_hash = xxhash64(lit(settings.seed), "id", "label")
        sampled_labels = (
            valid_labels.withColumn("lot", sample_hash)
            .orderBy("lot")
            .limit(settings.max_training_rows)
        )
        texts = docs.select(
            column(id_col).alias("id"), text_bytes(text_col).alias("text")
        )
        examples = (
            texts.join(broadcast(sampled_labels), "id")
            .groupBy("lot", "label")
            .agg(F.min("text").alias("text"))
        )
        examples = store(examples, "examples")
        n_examples = examples.count()
        shards = examples.withColumn(
            "shard", pmod("lot", lit(max(-(-n_examples // settings.shard_rows), 1)))
        )

        model = cls(settings)
        for pass_idx in range(settings.passes if n_examples else 0):
            model = model._after_pass(shards, n_examples, pass_idx)
        return model

    def _after_pass(
        self, shards: DataFrame, n_examples: int, pass_idx: int
    ) -> "SubwordClassifier":
        """Run SGD on each shard from the current weights and return the averaged model.

        The learning rate decays linearly to 0 across all passes.
        """
        settings = self.settings
        initial_weights = self.weights

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("lot")
            model = SubwordClassifier(settings, initial_weights.copy())
            batches = split_batches_by_size(shard.to_batches(), "text")
            examples = [
                example
                for batch in batches
                for example in _vectorize_texts(batch["text"].to_pylist(), settings)
            ]
            labels = shard["label"].to_pylist()
            rng = np.random.default_rng([settings.seed, pass_idx])
            order = np.concatenate(
                [rng.permutation(len(labels)) for _ in range(settings.epochs_per_pass)]
            )
            for step, index in enumerate(order.tolist()):
                progress = (pass_idx + step / len(order)) / settings.passes
                model.descend(
                    *examples[index],
                    labels[index],
                    settings.learning_rate * (1 - progress),
                )
            return pa.table(
                to_partial_sum_batch(
                    (model.weights - initial_weights) * (len(labels) / n_examples)
                )
            )

        weight_deltas = shards.groupBy("shard").applyInArrow(
            train_shard, PARTIAL_SUM_SCHEMA
        )
        return SubwordClassifier(
            settings,
            initial_weights
            + merge_partial_sums(weight_deltas, initial_weights.shape, np.float32),
        )

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add per-class `probabilities` and the most likely class as `predicted`, in one pass without a shuffle.

        Each row is scored independently on its full text, so duplicate rows get the same result, ids are ignored and
        empty input gives empty output. A null or empty text has a zero embedding and is scored by the bias alone. Ties
        resolve to the highest class index. Other columns pass through unchanged, including nulls, unless an output
        column has the same name.
        """
        # The output layer is linear, so apply it once per bucket rather than to each text's mean embedding.
        settings = self.settings
        bias = self.bias
        logits_by_class = (self.embeddings @ self.output).T.copy()

        def classify(texts: list[bytes]) -> dict:
            logit_sums = np.zeros((settings.n_classes, len(texts)))
            n_features = np.zeros(len(texts))
            for buckets, bounds in _hash_features(texts, settings):
                logit_sums += [
                    segment_sums(logits.take(buckets), bounds, np.float64)
                    for logits in logits_by_class
                ]
                n_features += np.diff(bounds)
            probabilities = _softmax((logit_sums / np.maximum(n_features, 1)).T + bias)
            predicted = settings.n_classes - 1 - probabilities[:, ::-1].argmax(axis=1)
            return {"probabilities": probabilities.tolist(), "predicted": predicted}

        return expand_struct(
            docs,
            text_udf(classify, "probabilities array<double>, predicted int")(
                text_bytes(text_col)
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        write_json(
            spark,
            path,
            {"settings": asdict(self.settings), "weights": self.weights.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordClassifier":
        """Load a saved model."""
        payload = read_json(spark, path)
        return cls(
            ClassifierSettings(**payload["settings"]),
            np.array(payload["weights"], np.float32),
        )
