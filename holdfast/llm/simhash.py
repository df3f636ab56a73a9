"""SimHash near-duplicate detection, using pigeonring filtering (Qin and Xiao, 2018) to find every close pair.

The 64 bits form a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment from
which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + k, such a chain starts on a
matching segment and covers k matching segments. Fingerprints are therefore bucketed by each combination of k segments,
and a pair in a bucket gets the full Hamming distance check only if some chain stays within its thresholds. The
resulting edges do not depend on k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from holdfast.functions.columns import literal_array
from holdfast.llm.batches import (
    column,
    row_key,
    unique_column_name,
    store,
    text_bytes,
    text_udf,
    rebatch_by_key,
)
from holdfast.llm.components import connected_components, union_edges
from holdfast.llm.words import TokenizedTexts, sizes_to_bounds, concat_ranges
from holdfast.operators.skew import lookup_join

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
_BATCH_ROWS = 50_000


def simhash(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Compute a text's fingerprint as a signed long. A bit is 1 if it is set in over half the XXH64 shingle hashes.

    Shingles are word n-grams, with A-Z lowercased and words joined by single spaces, and are weighted by frequency. A
    text shorter than `shingle_words` is a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict:
        words = TokenizedTexts([b" ".join(text.lower().split()) for text in texts])
        width = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(width > 0, words.counts - width + 1, 0)
        shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
        shingles = words.spans(
            shingle_starts, shingle_starts + np.repeat(width, n_shingles)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            "<u8",
            len(shingles),
        )
        hashes_by_text = np.split(hashes, sizes_to_bounds(n_shingles)[1:-1])
        bit_counts = np.array(
            [
                np.unpackbits(text_hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.int32)
                for text_hashes in hashes_by_text
            ]
        )
        return {"bits": np.packbits(bit_counts > n_shingles[:, None] // 2).view("<i8")}

    return text_udf(compute_fingerprints, "bits long")(text_bytes(text_col))["bits"]


@dataclass(frozen=True)
class SegmentRing:
    """The segment layout for a maximum Hamming distance. Each bucket key is made of `key_segments` segments.

    At distance 4, three segments give 35 keys of about 27 bits, which keep buckets small for billions of fingerprints.
    """

    max_distance: int = 4
    key_segments: int = 3

    def __post_init__(self):
        if (
            self.max_distance < 0
            or self.key_segments < 1
            or self.size > FINGERPRINT_BITS
        ):
            raise ValueError(
                f"A ring needs a distance from 0, a key segment, and at most {FINGERPRINT_BITS} segments."
            )

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + self.key_segments

    def keys(self) -> list[tuple[int, ...]]:
        """Return every combination of segments used as a bucket key."""
        return list(combinations(range(self.size), self.key_segments))

    def mask(self, *segments: int) -> np.uint64:
        """Return the bitmask for the given segments."""
        return np.uint64(
            sum(
                (1 << FINGERPRINT_BITS * (s + 1) // self.size)
                - (1 << FINGERPRINT_BITS * s // self.size)
                for s in segments
            )
        )

    def viable(self, differences: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs, given as XORs, that have a chain within every distance threshold.

        A pair is pruned from a chain at the first threshold it exceeds. Chains never span the full ring.
        """
        candidates = []
        for start in range(self.size):
            indices = np.arange(len(differences))
            remaining_diffs = differences
            distances = np.uint8(0)
            for length in range(1, self.size):
                distances = distances + np.bitwise_count(
                    remaining_diffs & self.mask((start + length - 1) % self.size)
                )
                within_threshold = np.flatnonzero(
                    distances <= length * self.max_distance // self.size
                )
                indices = indices[within_threshold]
                remaining_diffs = remaining_diffs[within_threshold]
                distances = distances[within_threshold]
                if not len(indices):
                    break
            candidates.append(indices)
        return np.concatenate(candidates)


def _assign_tiles(
    fingerprints: DataFrame, ring: SegmentRing, tile_rows: int
) -> DataFrame:
    """Assign fingerprints to tiles so that every pair in a bucket shares at least one tile.

    Most buckets map to a single tile. A skewed bucket is salted, with one tile per pair of salts, to balance the load.
    """
    masks = np.array([ring.mask(*key) for key in ring.keys()]).view(np.int64).tolist()
    entries = fingerprints.select(
        "bits", posexplode(literal_array(masks, "bigint")).alias("key", "mask")
    )
    bucket = xxhash64("key", col("bits").bitwiseAND(col("mask")))
    entries = entries.select("bits", bucket.alias("bucket"))
    skewed_buckets = store(
        entries.groupBy("bucket").count().filter(col("count") > tile_rows),
        "crowded-buckets",
    )
    entries = lookup_join(
        entries, skewed_buckets, ["bucket"], ["bits"], "left", row_count="count"
    )

    n_salts = coalesce(ceil(col("count") / tile_rows), lit(1))
    salt = pmod(xxhash64("bits"), n_salts)
    other_salt = col("other")
    tile = xxhash64("bucket", least(salt, other_salt), greatest(salt, other_salt))
    entries = entries.withColumn("other", explode(sequence(lit(0), n_salts - 1)))
    return entries.select(tile.alias("tile"), "bits")


def _find_spanning_edges(tiles: DataFrame, ring: SegmentRing) -> DataFrame:
    """Return at most one edge per row, forming the same connected components as the full set of close pairs."""

    def find_roots(tile_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        roots = np.arange(len(tile_ids))
        left = np.arange(len(tile_ids))
        rows_after = np.searchsorted(tile_ids, tile_ids, side="right") - left - 1
        for offset in range(1, rows_after.max(initial=0) + 1):
            left = left[rows_after[left] >= offset]
            unconnected = left[roots[left] != roots[left + offset]]
            candidates = unconnected[
                ring.viable(bits[unconnected] ^ bits[unconnected + offset])
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= ring.max_distance
            ]
            roots = union_edges(roots, matches, matches + offset)
        return roots

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile", _BATCH_ROWS):
            tile_ids, bits = (values.to_numpy() for values in table.columns)
            roots = bits[find_roots(tile_ids, bits.view(np.uint64))]
            yield pa.record_batch({"left": roots, "right": bits}).filter(roots != bits)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(generate_edges, "left long, right long")
    )


def fingerprint_components(
    df: DataFrame, ring: SegmentRing = SegmentRing(), tile_rows: int = 256
) -> DataFrame:
    """Add `component_id` and `class_bits`, the minimum `id` and `bits` in each row's connected component.

    The input must be a materialized DataFrame of (`id`, `bits`). Fingerprints are deduplicated before the search.
    `tile_rows` limits how much of a bucket one task processes and does not affect the result.
    """
    distinct_fingerprints = store(
        df.groupBy("bits").agg(F.min("id").alias("id"), count("*").alias("n_rows")),
        "fingerprints",
    )
    edges = _find_spanning_edges(
        _assign_tiles(distinct_fingerprints, ring, tile_rows), ring
    )

    nodes = store(
        connected_components(edges)
        .withColumnRenamed("node", "bits")
        .join(distinct_fingerprints, "bits"),
        "linked",
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("id").alias("first_id"), count("*").alias("n_linked")
    )
    labeled_nodes = lookup_join(
        nodes, component_stats, ["component"], ["bits"], row_count="n_linked"
    )
    clusters = distinct_fingerprints.join(
        labeled_nodes.select("bits", "component", "first_id"), "bits", "left"
    ).select(
        "bits",
        "n_rows",
        coalesce("component", "bits").alias("class_bits"),
        coalesce("first_id", "id").alias("component_id"),
    )
    return lookup_join(
        df, store(clusters, "classes"), ["bits"], ["id"], row_count="n_rows"
    ).drop("n_rows")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    bits = simhash(text_col, shingle_words).alias("bits")
    fingerprints = docs.select(
        column(id_col).alias("id"), row_key(id_col, text_col).alias("row"), bits
    )
    return fingerprint_components(
        store(fingerprints, "simhashes"), SegmentRing(max_distance)
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (16 hex digits) and `component_id`, the minimum id in its cluster.

    Texts are connected if their fingerprints differ in at most `max_distance` bits, and clustering is transitive.

    Returns one row per input row, so empty input gives empty output. Null and empty texts have fingerprint 0 and are
    clustered like any other text. Very long texts are not truncated, and a tied bit vote resolves to 0. Duplicate rows
    share a cluster. Clustering depends only on the text, and `component_id` is null only if every id in the cluster is
    null. Other columns are ignored, regardless of their names.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    fingerprint = lower(lpad(F.hex("bits"), FINGERPRINT_BITS // 4, "0"))
    return clustered.select(
        col("id").alias(id_col), fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster from `find_near_duplicate_clusters`: the one with the smallest id, unchanged.

    Null ids sort last. Ties on id are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    key_col = unique_column_name(docs, "_key")
    min_row_key = F.min(struct(col("id").isNull(), "row"))["row"]
    representative_keys = store(
        clustered.groupBy("class_bits").agg(min_row_key.alias(key_col)).select(key_col),
        "keepers",
    )
    representatives = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        representative_keys, key_col, "left_semi"
    )
    return representatives.dropDuplicates([key_col]).drop(key_col)
