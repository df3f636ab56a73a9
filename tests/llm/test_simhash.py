"""Test SimHash clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from holdfast.llm import queries
from holdfast.llm.components import connected_components
from holdfast.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    ascii_lower,
    sort_nulls_first,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import physical_plan, collect_tuples


def _reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _component_ids(ids, fingerprints):
    components = []
    for bits in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any((bits ^ other).bit_count() <= 4 for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{bits}.union(*adjacent)]
    component_id_by_fingerprint = {}
    for component in components:
        non_null_ids = [
            doc_id
            for doc_id, bits in zip(ids, fingerprints)
            if bits in component and doc_id is not None
        ]
        component_id_by_fingerprint |= dict.fromkeys(
            component, min(non_null_ids, default=None)
        )
    return [component_id_by_fingerprint[bits] for bits in fingerprints]


def _expected_clusters(rows):
    ids = [row[0] for row in rows]
    fingerprints = [_reference_simhash(row[1]) for row in rows]
    return sort_nulls_first(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            _component_ids(ids, fingerprints),
        )
    )


@pytest.mark.parametrize("key_segments", [1, 2, 3, 4])
def test_every_near_duplicate_pair_passes_chain_filter_in_a_shared_bucket(key_segments):
    ring = SegmentRing(4, key_segments)
    lowest_bits = [
        int(ring.mask(segment)) & -int(ring.mask(segment))
        for segment in range(ring.size)
    ]
    flip_patterns = [
        pattern
        for n in range(5)
        for pattern in combinations_with_replacement(lowest_bits, n)
    ]
    differences = np.array(
        [
            sum(bit << shift for shift, bit in enumerate(pattern))
            for pattern in flip_patterns
        ],
        np.uint64,
    )
    found = set()
    for key in ring.keys():
        in_bucket = differences[differences & ring.mask(*key) == 0]
        found.update(in_bucket[ring.viable(in_bucket)].tolist())
    assert found == set(differences.tolist())


def test_chain_filter_prunes_nearly_all_random_collisions():
    ring = SegmentRing(4, 2)
    differences = np.random.default_rng(0).integers(
        1 << 64, size=100_000, dtype=np.uint64
    ) & ~ring.mask(0, 3)
    assert len(ring.viable(differences)) < 10


def test_query_matches_reference_on_realistic_documents(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir).collect()
    assert collect_tuples(
        queries.simhash_classes(spark, small_dir)
    ) == _expected_clusters(docs)


def test_components_match_reference_for_dense_cluster_and_long_chain(
    table, as_if_large
):
    rng = random.Random(0)

    def flip_random_bits(bits, n):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    fingerprints = [
        flip_random_bits(2**64 - 12345, rng.randint(0, 7)) for _ in range(400)
    ] + [rng.getrandbits(64)]
    for step in range(150):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], 5 if step % 60 == 59 else 4)
        )
    ids = rng.sample(range(1000), len(fingerprints))
    fingerprints_df = table(
        "id bigint, bits bigint",
        *zip(ids, np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    actual = collect_tuples(
        fingerprint_components(fingerprints_df, tile_rows=32).select(
            "id", "component_id"
        )
    )
    assert actual == sorted(zip(ids, _component_ids(ids, fingerprints)))


def test_connected_components_of_path_and_star_spanning_multiple_batches(
    spark, in_small_batches
):
    edges = spark.range(400).selectExpr("id", "if(id < 200, id - 1, 1000)")
    expected = [(node, -1) for node in range(-1, 200)] + [
        (node, 200) for node in [*range(200, 400), 1000]
    ]
    assert collect_tuples(connected_components(edges)) == expected


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(table):
    rows = [*EDGE_CASE_DOCS, (1, "ONE\n"), (2, generate_text(104, 30_000) + " more")]
    docs = table(DOCS_SCHEMA, *rows).selectExpr(
        "*", "7 AS component_id", "string(NULL) AS _key", "'mine' AS bits"
    )
    assert collect_tuples(find_near_duplicate_clusters(docs)) == _expected_clusters(
        rows
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = (None, None, -5, 2, 100, 103, 105, 108, 109, 109)
    assert collect_tuples(deduplicated_df.drop("text")) == [
        (doc_id, 7, None, "mine") for doc_id in expected_ids
    ]


def test_text_column_is_shuffled_only_once(table, as_if_large):
    deduplicated_df = drop_near_duplicates(table(DOCS_SCHEMA, (1, "a"), (2, "b")))
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:text|first)#", physical_plan(deduplicated_df)
            )
        )
        == 1
    ), physical_plan(deduplicated_df)


def test_empty_input_returns_empty_result(table):
    assert drop_near_duplicates(table(DOCS_SCHEMA)).isEmpty()
