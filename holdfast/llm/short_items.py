"""Exact substring matching for benchmark items that are too short for word-level comparison."""

import re
from collections.abc import Iterator, Mapping
from unicodedata import east_asian_width

import numpy as np
import pandas as pd

from holdfast.llm.words import SpanHashes, TokenizedTexts, sizes_to_bounds, mix64

# Thai, Lao, Tibetan, Myanmar, Khmer, the Chinese and Japanese scripts, and full-width forms.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]"
)
# Maximum gap between a phrase and its answer. Allows for a lead-in such as "The correct answer is".
_ANSWER_GAP_BYTES = 48


def to_phrases(words: TokenizedTexts) -> list[bytes]:
    """Return each text with its words joined by single spaces."""
    starts = words.text_starts.tolist()
    return [
        b" ".join(words.buffer[start:stop].split())
        for start, stop in zip(starts, starts[1:])
    ]


def has_unspaced_script(phrase: bytes) -> bool:
    """Return whether the phrase contains a script that does not separate words with spaces."""
    return bool(_UNSPACED_SCRIPT_PATTERN.search(phrase.decode()))


def _is_word_boundary(text: bytes, offset: int) -> bool:
    """Return whether a word can start or end at this byte offset."""
    adjacent_chars = (
        text[max(offset - 4, 0) : offset].decode(errors="ignore")[-1:]
        + text[offset : offset + 4].decode(errors="ignore")[:1]
    )
    return (
        len(adjacent_chars) < 2
        or " " in adjacent_chars
        or bool(_UNSPACED_SCRIPT_PATTERN.search(adjacent_chars))
    )


def _matches_at(text: bytes, phrase: bytes, offset: int) -> bool:
    return (
        text.startswith(phrase, offset)
        and _is_word_boundary(text, offset)
        and _is_word_boundary(text, offset + len(phrase))
    )


def _byte_hashes(text: bytes) -> SpanHashes:
    return SpanHashes(
        mix64(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(text, np.uint8)]
    )


class ShortItemMatcher:
    """Searches texts for many (phrase, answer) pairs, keyed by item id, in a single pass.

    A match requires `min_words` words or `min_chars` characters, with wide characters counted twice. A shorter phrase
    must be followed by its answer, which then counts toward the minimum. The ids of items that are still below the
    minimum are listed in `too_short`.
    """

    def __init__(
        self, items: Mapping[int, tuple[bytes, bytes]], min_words: int, min_chars: int
    ):
        def meets_min_length(phrase: bytes) -> bool:
            width = sum(
                1 + (east_asian_width(char) == "W") for char in phrase.strip().decode()
            )
            return len(phrase.split()) >= min_words or width >= min_chars

        self.too_short: list[int] = []
        self._items: dict[bytes, list[tuple[int, bytes, bool]]] = {}
        for item_id, (phrase, answer) in items.items():
            if phrase and meets_min_length(phrase + b" " + answer):
                self._items.setdefault(phrase, []).append(
                    (item_id, answer, meets_min_length(phrase))
                )
            else:
                self.too_short.append(item_id)
        self._sizes = sorted({*map(len, self._items)})
        hashes = _byte_hashes(b"".join(self._items))
        bounds = sizes_to_bounds([*map(len, self._items)])
        self._openings = pd.Index(
            np.unique(hashes.of(bounds[:-1], bounds[:-1] + min(self._sizes, default=0)))
        )
        self._wholes = pd.Index(np.unique(hashes.of(bounds[:-1], bounds[1:])))

    def _occurrences(self, texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Yield (text index, byte offset, phrase) for every occurrence, in position order for each phrase."""
        hashes = _byte_hashes(b"".join(texts))
        bounds = sizes_to_bounds([*map(len, texts)])
        starts = np.flatnonzero(
            self._openings.get_indexer(hashes.sliding(self._sizes[0])) >= 0
        )
        for size in self._sizes:
            starts = starts[starts + size <= bounds[-1]]
            hits = starts[
                self._wholes.get_indexer(hashes.of(starts, starts + size)) >= 0
            ]
            text_indices = np.searchsorted(bounds, hits, side="right") - 1
            for text_idx, offset in zip(
                text_indices.tolist(), (hits - bounds[text_indices]).tolist()
            ):
                phrase = texts[text_idx][offset : offset + size]
                if (
                    len(phrase) == size
                    and phrase in self._items
                    and _matches_at(texts[text_idx], phrase, offset)
                ):
                    yield text_idx, offset, phrase

    def copies(self, words: TokenizedTexts) -> np.ndarray:
        """Return sorted rows of (text index, item id, word offset, whether the answer follows).

        Each text and item pair reports its first match, preferring matches that are followed by the answer.
        """
        if not self._items:
            return np.empty((0, 4), np.int64)
        texts, matches = to_phrases(words), {}
        for text_idx, offset, phrase in self._occurrences(texts):
            text, answer_offsets = texts[text_idx], range(
                offset + len(phrase), offset + len(phrase) + _ANSWER_GAP_BYTES + 1
            )
            for item_id, answer, is_answer_optional in self._items[phrase]:
                has_answer = bool(answer) and any(
                    _matches_at(text, answer, start) for start in answer_offsets
                )
                previous_match = matches.get((text_idx, item_id))
                if (has_answer or is_answer_optional) and (
                    previous_match is None or has_answer > previous_match[-1]
                ):
                    matches[text_idx, item_id] = (
                        text_idx,
                        item_id,
                        text.count(b" ", 0, offset),
                        has_answer,
                    )
        return np.array(sorted(matches.values()), np.int64).reshape(-1, 4)
