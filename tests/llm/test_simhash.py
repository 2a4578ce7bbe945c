import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from dimhistory.llm.popcount_grid import (
    SEGMENTS,
    encode_popcounts,
    grid_masks,
    find_spanning_edges,
    assign_tiles,
)
from dimhistory.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import generate_edge_case_documents, documents, generate_text
from tests.support import to_multiset, make_df


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    return find_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ),
    )


def generate_near_duplicate_rows():
    near_duplicates = [
        (200 + i, f"{generate_text(i % 3, 300)} {generate_text(i, i // 2)}")
        for i in range(60)
    ]
    return (
        generate_edge_case_documents()
        + near_duplicates
        + [(300, generate_text(1, 300).replace("k", "K").replace(" ", "\n "))]
    )


def test_fingerprints_and_components_match_brute_force(spark):
    rows = generate_near_duplicate_rows()
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = Counter(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    docs_df = documents(spark, rows)
    assert to_multiset(group_near_duplicates(docs_df)) == expected

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) <= to_multiset(docs_df)
    assert to_multiset(deduped_df.select("doc_id")) == Counter(
        (get_min_doc_id(min(c)),) for c in set(components.values())
    )


@pytest.mark.parametrize(("most", "block_points"), [(4, 512), (4, 16), (2, 3)])
def test_grid_join_preserves_connected_components_in_dense_cells(
    spark, most, block_points
):
    rng = random.Random(most)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, most + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    # These fingerprints map to the same grid point, but most are far apart in Hamming distance.
    fingerprints += [
        sum(rng.choice([1, 2]) << 2 * axis for axis in range(12)) for _ in range(100)
    ]
    fingerprints = set(map(signed, fingerprints))
    nodes_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(nodes_df, most, block_points).collect()
    assert find_components(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, most
    )


def test_tiles_pair_outliers_with_dominant_component_and_skip_its_self_join(spark):
    outliers = range(10)
    dominant_component = range(10, 2000)
    rows = [(1, node, node) for node in outliers] + [
        (cell, node, 10) for cell in (1, 2) for node in dominant_component
    ]
    dense_cells_df = make_df(spark, rows, "cell long, fingerprint long, label long")
    tiles = defaultdict(set)
    for row in assign_tiles(dense_cells_df, block_points=50).collect():
        tiles[row.cell, row.tile].add(row.fingerprint)
    assert all(
        cell == 1 and set(outliers) <= members for (cell, _), members in tiles.items()
    )
    assert sorted(
        node
        for members in tiles.values()
        for node in members
        if node in dominant_component
    ) == list(dominant_component)
    assert max(map(len, tiles.values())) <= 100


def test_grid_point_encodes_popcount_of_each_segment(spark):
    values = [signed(random.Random(seed).getrandbits(64)) for seed in range(20)]
    df = make_df(spark, [(value,) for value in values], "value long")
    for value, point in df.select("value", encode_popcounts(df.value)).collect():
        for shift in range(0, 64, 2):
            assert point >> shift & 3 == 2 ** (value >> shift & 3).bit_count() - 1


@pytest.mark.parametrize("points", [10, 10**7, 10**11])
def test_any_four_axes_are_excluded_by_some_grid_mask(points):
    masks = grid_masks(points, 4)
    rng = random.Random(points)
    for _ in range(500):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(SEGMENTS), 4))
        assert any(not mask & changed_bits for mask in masks)


def test_near_dedup_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
