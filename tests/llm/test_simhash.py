import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import rand

from gridlapse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tests.sample_tables import create_df


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    majority_bits = [
        bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    ]
    return _to_signed_int64(sum(1 << bit for bit in majority_bits))


def _close_pairs(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)))
    hamming_distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    return values[np.argwhere(hamming_distances <= max_distance)].tolist()


def _connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


@pytest.fixture(scope="module")
def rows():
    """Return documents that include successive one-word edits, which must be grouped transitively."""
    words = generate_text(7, 900).split()
    versions = []
    for step in range(60):
        words[step * 15] = "changed"
        versions.append(" ".join(words))
    return [
        *enumerate([*versions, *(generate_text(seed, 50) for seed in range(10, 40))]),
        *edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [_fingerprint(text) for _, text in rows]
    components = _connected_components(fingerprints, _close_pairs(fingerprints, 3))
    assert max(map(len, components.values())) > 5

    def get_component_id(fp):
        member_ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in components[fp] and i is not None
        ]
        return min(member_ids, default=None)

    return [
        (doc_id, fp, get_component_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(spark, rows, expected):
    assert collect_row_counts(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    null_id_row = (None, generate_text(50, 30))
    duplicate_row = (3000, generate_text(51, 30))
    docs_df = make_documents_df(
        spark, [*rows, *[null_id_row, duplicate_row] * 3]
    ).withColumn("key", rand(1))
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df.drop("key")) == Counter(
        {*canonical_rows, null_id_row, duplicate_row}
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(bucket_size=40),
        SimHashConfig(max_distance=2, shared_blocks=1, bucket_size=150),
    ],
)
def test_splitting_oversized_buckets_preserves_components(spark, settings):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [*rng.sample(range(63), 29), 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(3, 7)))
        for _ in range(1500)
    )
    fingerprints = {_to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    edges = link_fingerprints(
        create_df(spark, zip(fingerprints), fingerprint="bigint"), settings
    ).collect()
    expected_components = _connected_components(
        fingerprints, _close_pairs(fingerprints, settings.max_distance)
    )
    assert 10 < len(set(expected_components.values())) < len(fingerprints) - 100
    assert _connected_components(fingerprints, edges) == expected_components
