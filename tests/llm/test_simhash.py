import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from deedbook.limits import BROADCAST_ROWS
from deedbook.llm.bit_slices import find_near_pairs
from deedbook.llm.components import label_components
from deedbook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    with_extra_columns,
    make_corpus,
    generate_text,
    words_of,
)
from tests.support import create_df, collect_sorted_rows


def plain_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_into_clusters(pairs) -> set[frozenset]:
    clusters = {}
    for left, right in pairs:
        merged = clusters.get(left, {left}) | clusters.get(right, {right})
        clusters.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, clusters.values()))


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by repeatedly flipping 1-4 bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, 0xDEADBEEF12345678]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, radius: int
) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
                )
            ).tolist(),
        )
    )


def test_simhash_matches_reference_implementation():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a b c d",
        generate_text(1, 500),
    ]
    assert simhash(pa.array(texts)).tolist() == list(map(plain_simhash, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    fingerprints = np.tile(clustered_fingerprints(1700), 2)
    boundaries = np.array([1, 64, 65, 200, len(fingerprints)])
    bucket_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
    actual_pairs = [
        pair
        for left, right in find_near_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in find_pairs_within_radius(fingerprints, radius)
        if j < bucket_ends[i]
    ]


@pytest.mark.parametrize("bucket_rows", [10_000, 40])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, tmp_path, bucket_rows
):
    fingerprints = clustered_fingerprints(600)
    signed = fingerprints.view(np.int64).tolist()
    edges_df = link_fingerprints(
        create_df(spark, list(zip(signed)), "fingerprint long"),
        2,
        bucket_rows,
        str(tmp_path),
    )
    assert group_into_clusters(edges_df.collect()) == group_into_clusters(
        (signed[i], signed[j]) for i, j in find_pairs_within_radius(fingerprints, 2)
    )


def test_labels_long_chain_and_star_components_without_broadcast(
    spark, set_limit, tmp_path
):
    set_limit(BROADCAST_ROWS, 0)
    edges = [
        *((i, i + 1) for i in range(2000)),
        *((-1, -i) for i in range(2, 900)),
        (5000, 5001),
    ]
    labels_df = label_components(
        create_df(spark, edges, "node long, neighbour long").repartition(8),
        str(tmp_path),
    )
    assert group_into_clusters(labels_df.collect()) == group_into_clusters(edges)


def test_near_duplicate_groups_with_edge_case_docs_match_brute_force(spark):
    long_text = generate_text(7, 3000)
    docs = [
        *make_edge_case_docs(),
        *((300 + i, f"{long_text} {generate_text(i, i)}") for i in range(25)),
        (299, long_text.upper()),
    ]
    fingerprints = [plain_simhash(text) for _, text in docs]
    edges = find_pairs_within_radius(np.array(fingerprints, np.uint64), 2)
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)
    expected = Counter()
    for cluster in group_into_clusters([*edges, *((i, i) for i in range(len(docs)))]):
        representative = min(
            cluster, key=lambda i: (docs[i][0] is None, docs[i][0] or 0)
        )
        expected.update(
            (docs[i][0], fingerprints[i], docs[representative][0], i == representative)
            for i in cluster
        )
    rows = near_duplicate_groups(with_extra_columns(make_corpus(spark, docs))).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
            for row in rows
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = with_extra_columns(
        make_corpus(
            spark,
            [
                (2, "A b  c"),
                (1, "a b c"),
                (1, "a b c"),
                (3, "other words"),
                (None, "a B c"),
            ],
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "a b c"),
        (3, "other words"),
    ]
