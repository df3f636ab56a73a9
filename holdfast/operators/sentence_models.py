"""Loaders for the pretrained sentence embedding models used by `SentenceModelEncoder`."""

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators.encoders import SentenceModel, SentenceModelEncoder

WINDOWS_PER_BATCH = 32
MODEL_FILES = ("model.onnx", "tokenizer.json")


def onnx_sentence_model(
    model: str | bytes, tokenizer_json: str, max_tokens: int = 256
) -> Callable[[], SentenceModel]:
    """Return a loader for a transformer exported to ONNX, whose first output holds the token embeddings.

    `model` is the serialized model, or a path that every executor can open, such as a name passed to `--files`.
    `tokenizer_json` is the content of the model's tokenizer file. Text embeddings are mean-pooled over all tokens:
    a text longer than `max_tokens` is split into consecutive windows rather than truncated.
    """

    def load() -> SentenceModel:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model, options, providers=["CPUExecutionProvider"]
        )
        input_names = [model_input.name for model_input in session.get_inputs()]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)

        def tokenize_windows(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_content_tokens)
            return [
                tokenizer.post_process(window).ids
                for window in (encoding, *encoding.overflowing)
            ]

        def sum_token_embeddings(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            input_ids = np.zeros(mask.shape, dtype=np.int64)
            input_ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            embeddings = session.run(
                None, {name: inputs[name] for name in input_names}
            )[0]
            return embeddings.sum(axis=1, where=mask[:, :, None], dtype=np.float64)

        def encode(texts: Sequence[str]) -> np.ndarray:
            # Batch windows of similar length together to minimize padding.
            indexed_windows = [
                (index, window)
                for index, text in enumerate(texts)
                for window in tokenize_windows(text)
            ]
            text_indices, windows = zip(
                *sorted(indexed_windows, key=lambda pair: len(pair[1]))
            )
            batch_starts = range(0, len(windows), WINDOWS_PER_BATCH)
            window_sums = np.concatenate(
                [
                    sum_token_embeddings(windows[start : start + WINDOWS_PER_BATCH])
                    for start in batch_starts
                ]
            )
            text_sums = np.zeros((len(texts), window_sums.shape[1]))
            np.add.at(text_sums, list(text_indices), window_sums)
            token_counts = np.bincount(
                text_indices, [len(window) for window in windows]
            )
            return text_sums / np.maximum(token_counts, 1)[:, None]

        return encode

    return load


def stored_sentence_encoder(
    files_df: DataFrame, max_tokens: int = 256
) -> SentenceModelEncoder:
    """The encoder for a table of `file_name` and `content` that holds `model.onnx` and `tokenizer.json`.

    The two files are fetched and sent to each executor once. The ONNX format limits a model file to 2 GB.
    """
    rows = (
        files_df.filter(col("file_name").isin(*MODEL_FILES))
        .select("file_name", "content")
        .take(len(MODEL_FILES) + 1)
    )
    if sorted(row.file_name for row in rows) != sorted(MODEL_FILES):
        raise ValueError(
            f"A sentence model needs exactly one each of {' and '.join(MODEL_FILES)}."
        )
    model_bytes, tokenizer_bytes = (bytes(dict(rows)[name]) for name in MODEL_FILES)
    loader = onnx_sentence_model(model_bytes, tokenizer_bytes.decode(), max_tokens)
    return SentenceModelEncoder(
        loader, fingerprint=hashlib.sha256(model_bytes + tokenizer_bytes).hexdigest()
    )
