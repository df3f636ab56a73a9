"""Byte-level BPE token counting without materializing the tokens, computed as byte count minus merge count."""

import json
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm.batches import text_bytes, text_udf, expand_struct

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Splits text into pre-tokens as byte-level tokenizers do. Merges never cross a pre-token boundary.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode keeps adding letters beyond Cyrillic, so regex engines on different Unicode versions may disagree on them.
_MAYBE_NEW_UNICODE_PATTERN = r"[^\x00-\u052f]"
_MEMO_CHARS = 4_000_000


def _byte_symbols() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(0x100)
    ]


@dataclass(frozen=True)
class MergeRules:
    """A byte-level BPE merge table, holding the rank and resulting symbol of each mergeable pair.

    Symbols 0 to 255 are the raw bytes, and a pair is encoded as `left << 32 | right`.
    """

    ranks: Mapping[int, int]
    results: Sequence[int]
    special_tokens: Sequence[str] = ()

    @classmethod
    def from_file(cls, path: str | None = None) -> "MergeRules":
        """Load a Hugging Face tokenizer JSON file. Defaults to the 50,000-token tokenizer in `TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = [
            tokenizer["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            ),
            *[
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ],
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        symbol_ids = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        ranks, results = {}, []
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                symbol_ids.setdefault(symbol, len(symbol_ids))
                for symbol in (*pair, "".join(pair))
            )
            ranks[left << 32 | right] = rank
            results.append(merged)
        return cls(ranks, results, [token["content"] for token in added_tokens])

    def count(self, pretoken: bytes) -> int:
        """Count the tokens in one pre-token of any length, in O(n log n) time.

        The symbols form a doubly linked list, and a heap orders adjacent pairs by rank and then position. Stale heap
        entries, whose pair has changed since they were pushed, are skipped when popped.
        """
        get_rank, size = self.ranks.get, len(pretoken)
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := get_rank(pretoken[pos] << 32 | pretoken[pos + 1])) is not None
        ]
        heapify(heap)
        # The -1 sentinel never merges. It follows the last symbol and, as index -1, precedes the first.
        symbols = [*pretoken, -1]
        next_pos = [*range(1, size + 1)]
        prev_pos = [*range(-1, size)]
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            if get_rank(symbols[left] << 32 | symbols[right]) != rank:
                continue
            n_merges += 1
            merged = symbols[left] = self.results[rank]
            symbols[right] = -1
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            if (rank := get_rank(symbols[before] << 32 | merged)) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank(merged << 32 | symbols[after])) is not None:
                heappush(heap, (rank, left))
        return size - n_merges


class _BoundedCache(dict):
    """Memoizes a function of a string. The cache is cleared when the total key length exceeds `_MEMO_CHARS`."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self._compute, self._chars = compute, 0

    def __missing__(self, key: str) -> int:
        self._chars += len(key)
        if self._chars > _MEMO_CHARS:
            self.clear()
            self._chars = len(key)
        value = self[key] = self._compute(key)
        return value


class TokenCounter:
    """Counts the tokens in full texts. Most pre-tokens are common words, so their counts are cached."""

    def __init__(self, rules: MergeRules):
        longest_first = sorted(rules.special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._pieces = regex.compile(PRETOKENIZER_PATTERN)
        self._maybe_new = regex.compile(_MAYBE_NEW_UNICODE_PATTERN)
        self._counts = _BoundedCache(lambda pretoken: rules.count(pretoken.encode()))
        self._is_disputed = _BoundedCache(self._splits_differently)

    def _splits_differently(self, character: str) -> bool:
        probe = f"a{character}a{character}a 1{character}1 !{character}"
        return self._pieces.findall(probe) != self._split_by_tokenizer(probe)

    @staticmethod
    def _split_by_tokenizer(text: str) -> list[str]:
        return [
            text[start:stop]
            for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize with the faster regex engine, falling back to the tokenizer if they disagree on a character."""
        if not text.isascii() and any(
            map(self._is_disputed.__getitem__, self._maybe_new.findall(text))
        ):
            return self._split_by_tokenizer(text)
        return self._pieces.findall(text, concurrent=False)

    def count(self, text: str) -> int:
        """Count the tokens in one text. Each special token string counts as a single token."""
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self._counts.__getitem__, self._split(part))) for part in parts
            )
        )


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` (no BOS or EOS tokens are added), in one pass without a shuffle.

    The tokenizer file is read on the driver. Its merge rules, whose size is fixed by the vocabulary, are serialized
    with the tasks.

    Each row is counted independently on its full text, so duplicate rows get the same count, ids are ignored and empty
    input gives empty output. A null or empty text has zero tokens, and malformed UTF-8 is counted as U+FFFD. Among
    identical pairs, the leftmost merges first. Other columns pass through unchanged, including nulls, unless an output
    column has the same name.
    """
    counter = TokenCounter(MergeRules.from_file(tokenizer_path))

    def count_tokens(texts: list[bytes]) -> dict:
        n_tokens = [counter.count(text.decode(errors="replace")) for text in texts]
        return {"n_bytes": [len(text) for text in texts], "n_tokens": n_tokens}

    return expand_struct(
        docs,
        text_udf(count_tokens, "n_bytes long, n_tokens long")(text_bytes(text_col)),
    )
