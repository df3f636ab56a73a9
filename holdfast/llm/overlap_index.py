"""Candidate generation for overlaps between texts and indexed items, with no false negatives for any number of items.

Texts and items are passed as flat arrays of term IDs, together with their boundary offsets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from holdfast.llm.words import (
    SpanHashes,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    segment_sums,
)

_HIT_BATCH_SIZE = 1 << 19
_MIN_PROBE_HITS = 5
_WORDS_PER_PROBE_HIT = 8


class _Probes:
    """Per-item probe keys. A match needs `min_hits` hits in one window, with each key capped at its multiplicity."""

    def __init__(
        self,
        keys: Sequence[np.ndarray],
        n_keys: int,
        min_hits: np.ndarray,
        window_sizes: np.ndarray,
    ):
        keys, multiplicities = zip(
            *(np.unique(item_keys, return_counts=True) for item_keys in keys)
        )
        self._repeats = np.concatenate(multiplicities)
        self._keys = np.concatenate(keys)
        self._bounds = sizes_to_bounds([*map(len, keys)])
        self._items = np.repeat(np.arange(len(keys)), np.diff(self._bounds))
        self._is_probe = np.bincount(self._keys, minlength=n_keys) > 0
        self._needed, self._spans = min_hits, window_sizes

    def clusters(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item ID and start position of each matching cluster of hits, batched by item to bound memory."""
        positions = np.flatnonzero(self._is_probe[keys])
        counts = np.bincount(keys[positions], minlength=len(self._is_probe))
        positions = (
            np.sort(keys[positions].astype(np.int64) << 32 | positions) & 0xFFFF_FFFF
        )
        starts = sizes_to_bounds(counts)[self._keys]
        sizes = counts[self._keys]
        batch_ids = (
            sizes_to_bounds(segment_sums(sizes, self._bounds))[:-1] // _HIT_BATCH_SIZE
        )
        batch_bounds = [
            *self._bounds[np.flatnonzero(np.diff(batch_ids, prepend=-1))],
            len(sizes),
        ]
        for batch in map(slice, batch_bounds, batch_bounds[1:]):
            probe_ids = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
            hit_idx = concat_ranges(starts[batch], sizes[batch])
            item_ids = self._items[probe_ids]
            lag_idx = hit_idx - self._repeats[probe_ids]
            # A hit counts toward a window containing it unless earlier hits there already exhaust its key's multiplicity.
            lag_positions = np.where(
                lag_idx >= starts[probe_ids], positions.take(lag_idx, mode="clip"), -1
            )
            valid_from = np.sort(
                item_ids << 32
                | np.maximum(lag_positions, positions[hit_idx] - self._spans[item_ids])
                + 1
            )
            hits = np.sort(item_ids << 32 | positions[hit_idx])
            last_idx = np.arange(len(hits)) + self._needed[item_ids] - 1
            is_match = (last_idx < len(hits)) & (
                valid_from.take(last_idx, mode="clip") <= hits
            )
            yield item_ids[is_match], hits[is_match] & 0xFFFF_FFFF


class OverlapIndex:
    """Finds every window of `window_sizes` words that shares `min_overlap` words, or a `run`-gram, with an item.

    Uses prefix filtering: a window with c of an item's n words contains at least k of any n - c + k of them, so only
    that many of the rarest words are probed. The choice of k and `idf` affects the false positive rate, never recall.
    """

    def __init__(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        idf: np.ndarray,
        min_overlap: np.ndarray,
        window_sizes: np.ndarray,
        run: int,
    ):
        items = np.split(terms, bounds[1:-1])
        sizes = np.diff(bounds)
        min_hits = np.clip(
            sizes // _WORDS_PER_PROBE_HIT, _MIN_PROBE_HITS, np.maximum(min_overlap, 1)
        )
        n_probes = np.where(sizes >= min_overlap, sizes - min_overlap + min_hits, 0)
        rarest_terms = [
            item[np.argsort(-idf[item], kind="stable")[:n]]
            for item, n in zip(items, n_probes)
        ]
        self._words = _Probes(rarest_terms, len(idf), min_hits, window_sizes)

        self._run = run
        ngram_hashes = [self._run_hashes(item) for item in items]
        ones = np.ones_like(sizes)
        self._known_runs = pd.Index(np.unique(np.concatenate(ngram_hashes)))
        self._runs = _Probes(
            [*map(self._run_numbers, ngram_hashes)],
            len(self._known_runs) + 1,
            ones,
            ones,
        )

    def _run_hashes(self, terms: np.ndarray) -> np.ndarray:
        return SpanHashes(mix64(terms.astype(np.uint64))).sliding(self._run)

    def _run_numbers(self, hashes: np.ndarray) -> np.ndarray:
        return self._known_runs.get_indexer(hashes) + 1

    def places(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate batches of (text IDs, item IDs, word offsets). Each matching window contains an offset."""
        for probes, keys in (
            (self._words, terms),
            (self._runs, self._run_numbers(self._run_hashes(terms))),
        ):
            for item_ids, positions in probes.clusters(keys):
                text_ids = np.searchsorted(bounds, positions, side="right") - 1
                yield text_ids, item_ids, positions - bounds[text_ids]
