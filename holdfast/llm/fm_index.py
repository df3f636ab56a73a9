"""FM-index: the compressed full-text index built for each shard during substring deduplication.

Backward search follows Ferragina and Manzini (2000). Matching statistics follow Ohlebusch et al. (2010): when a match
cannot be extended to the left, it is shortened on the right to its parent LCP interval and retried.
"""

import numpy as np

from holdfast.llm.words import sizes_to_bounds

SEPARATOR = 0


class WaveletTree:
    """A wavelet tree that answers rank queries over a sequence, using space close to the sequence's entropy.

    Each node splits its symbol range in half by frequency, so frequent words need fewer bits and steps. A node's id is
    the first symbol of its right half, and 0 marks a leaf. All nodes share one bit vector.
    """

    def __init__(self, sequence: np.ndarray, cum_counts: np.ndarray):
        """`cum_counts[s]` is the number of elements less than s. The alphabet must be contiguous and start at 0."""
        n_symbols = len(cum_counts) - 1
        self._start, self._ones_before = np.zeros((2, n_symbols), np.int64)
        self._children = np.zeros(2 * n_symbols, np.int64)
        low = np.array([0])
        high = np.array([n_symbols])
        parent_slot = np.array([0])
        levels, n_bits, n_ones = [], 0, 0
        while len(low):
            node = np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes = cum_counts[high] - cum_counts[low]
            ones = cum_counts[high] - cum_counts[node]
            self._children[parent_slot] = node
            self._start[node] = n_bits + sizes_to_bounds(sizes)[:-1]
            self._ones_before[node] = n_ones + sizes_to_bounds(ones)[:-1]
            n_bits = n_bits + len(sequence)
            n_ones = n_ones + ones.sum()
            levels.append(
                goes_right := sequence >= np.repeat(node.astype(sequence.dtype), sizes)
            )

            low = np.concatenate([low, node])
            high = np.concatenate([node, high])
            is_internal = high - low > 1
            sequence = np.concatenate(
                [sequence.compress(~goes_right), sequence.compress(goes_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            parent_slot = np.concatenate([2 * node, 2 * node + 1])[is_internal]

        bits = np.concatenate([*levels, np.zeros(64 - n_bits % 64, bool)])
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ones_before_word = sizes_to_bounds(np.bitwise_count(self._words))
        self._low_bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - 1
        self.n_bits = n_bits

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before `positions[k, i]`, for every row k."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        node = np.full(len(symbols), self._children[0])
        while len(active):
            bit = self._start[node] + positions
            word = bit >> 6
            ones = self._ones_before_word[word] - self._ones_before[node]
            ones += np.bitwise_count(self._words[word] & self._low_bits[bit & 63])
            goes_right = symbols >= node
            positions = np.where(goes_right, ones, positions - ones)
            node = self._children[2 * node + goes_right]
            if not node.all():
                leaf = np.flatnonzero(node == 0)
                internal = np.flatnonzero(node)
                ranks[:, active[leaf]] = positions.take(leaf, axis=1)
                active = active[internal]
                node = node[internal]
                symbols = symbols[internal]
                positions = positions.take(internal, axis=1)
        return ranks


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array (by prefix doubling) and the LCP array. Separators never match each other."""
    is_separator = text == SEPARATOR
    rank = np.where(
        is_separator, np.cumsum(is_separator), text + is_separator.sum()
    ).astype(np.int32)
    ranks = []
    while not ranks or rank.max() < len(text):
        prefix_length = 1 << len(ranks)
        ranks.append(rank)
        pairs = rank.astype(np.int64) << 32
        pairs[:-prefix_length] |= rank[prefix_length:]
        suffix_array = np.argsort(pairs)
        rank = np.empty_like(rank)
        rank[suffix_array] = np.cumsum(
            np.diff(pairs[suffix_array], prepend=-1) != 0, dtype=np.int32
        )

    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level in reversed(range(len(ranks))):
        step = (ranks[level][left] == ranks[level][right]) << level
        left += step
        right += step
    return suffix_array, left - suffix_array[:-1]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. Only the first and last values are negative."""
    pointer = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[pointer[pending]] >= values[pending]]):
        pointer[pending] = pointer[pointer[pending]]
    return pointer


class FMIndex:
    """An FM-index over concatenated sequences whose alphabet is a contiguous range of integers starting at 1.

    The Burrows-Wheeler transform is stored in a wavelet tree. Neither the text nor its suffix array is retained.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        text = np.insert(symbols.astype(np.int32), bounds[1:], SEPARATOR)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._smaller = sizes_to_bounds(np.bincount(text))
        self.transform = WaveletTree(text[suffix_array - 1], self._smaller)
        self._common = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-1 - lcp.max())
        )
        self._interval_start = _previous_smaller_indices(self._common)
        self._interval_stop = (
            self._size - _previous_smaller_indices(self._common[::-1].copy())[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match at each query position that occurs at least `min_counts` times.

        Queries use the same layout and alphabet as the indexed sequences. They are processed in lockstep, each from its
        last symbol to its first.
        """
        statistics = np.zeros(len(symbols), np.int32)
        query_start, pos = bounds[:-1], bounds[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(query_start), axis=1)
        length = np.zeros(len(query_start), np.int64)
        while len(active := np.flatnonzero(pos >= query_start)):
            query_start = query_start[active]
            pos = pos[active]
            length = length[active]
            min_counts = min_counts[active]
            intervals = intervals.take(active, axis=1)
            symbol = symbols[pos]
            extended = self._smaller[symbol] + self.transform.rank(symbol, intervals)
            can_extend = extended[1] - extended[0] >= min_counts
            intervals = np.where(can_extend, extended, intervals)
            length = length + can_extend
            statistics[pos] = length

            needs_retry = ~can_extend & (length > 0)
            start, stop = intervals[:, needs_retry]
            boundary = np.where(self._common[start] >= self._common[stop], start, stop)
            intervals[:, needs_retry] = (
                self._interval_start[boundary],
                self._interval_stop[boundary],
            )
            length[needs_retry] = self._common[boundary]
            pos = pos - ~needs_retry
        return statistics
