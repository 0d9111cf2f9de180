"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from carelake.llm import queries, simhash
from carelake.llm.bk_trees import Forest
from carelake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + width]), 42)
        for start in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def signed(fingerprint: int) -> int:
    return fingerprint - 2**64 * (fingerprint >> 63)


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_near_pairs(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, reference_near_pairs(fingerprints, 3)
    )

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            {
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint]
            }
            - {None},
            default=None,
        )

    return [
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_fingerprint_clusters(
    seed: int, n_clusters: int, cluster_size: int, max_bit_flips: int
) -> list[int]:
    """Return sorted, distinct fingerprints generated by flipping bits of random cluster centres."""
    rng = random.Random(seed)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for centre in [rng.getrandbits(64) for _ in range(n_clusters)]
        for _ in range(cluster_size)
    }
    return sorted(fingerprints)


def test_groups_match_reference_on_edge_cases_and_near_duplicates(spark):
    original = generate_text(7, 900)
    rows = edge_case_rows() + [
        (200 + n, f"{original} {generate_text(n, n)}") for n in range(12)
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )

    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert_same_rows(near_duplicate_groups(input_df), expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 200
            }
        )
        > 1
    )


def test_query_matches_reference_on_full_table(spark, data_dir):
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("width", [1, 5])
def test_simhash_handles_custom_shingle_widths_and_tied_votes(spark, width):
    rows = list(enumerate(generate_text(n, n) for n in range(9)))
    assert_same_rows(
        documents(spark, rows).select("doc_id", simhash.simhash("text", width)),
        [(doc_id, signed(reference_fingerprint(text, width))) for doc_id, text in rows],
    )


@pytest.mark.parametrize("radius", [0, 3, 10])
def test_bk_trees_find_every_match_without_visiting_every_node(radius):
    shards = [
        generate_fingerprint_clusters(1, 40, 10, 6),
        [5],
        [0, 2**64 - 1],
        generate_fingerprint_clusters(2, 300, 2, 3),
    ]
    sizes = np.array([len(shard) for shard in shards])
    probes = np.array(sum(shards, []), np.uint64)
    tree_ids = np.repeat(range(len(shards)), sizes)
    forest = Forest.plant(probes, sizes)

    probe_indices, node_indices, distances = map(
        np.concatenate, zip(*forest.visits(probes, tree_ids, radius))
    )

    within_radius = distances <= radius
    matches = zip(
        probes[probe_indices[within_radius]].tolist(),
        forest.nodes[node_indices[within_radius]].tolist(),
    )
    assert sorted(matches) == sorted(
        pair for shard in shards for pair in reference_near_pairs(shard, radius)
    )
    assert len(probe_indices) < (sizes**2).sum() * (radius + 1) / 10


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_splitting_oversized_shards_preserves_connected_components(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("carelake.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    fingerprints = [
        signed(fingerprint)
        for fingerprint in generate_fingerprint_clusters(3, 1, 500, 6)
        + generate_fingerprint_clusters(4, 60, 4, 4)
    ]
    input_df = make_df(spark, zip(fingerprints), "fingerprint long")

    edges = collect_rows(
        build_fingerprint_edges(input_df, max_distance=3, shard_size=128)
    )

    pairs = reference_near_pairs(fingerprints, 3)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 4


def test_shards_do_not_exceed_max_size(spark):
    input_df = make_df(
        spark,
        zip(map(signed, generate_fingerprint_clusters(5, 1, 600, 5))),
        "fingerprint long",
    )
    assert (
        simhash._build_shards(input_df, 3, 200).select(F.max(size("nodes"))).first()[0]
        <= 200
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (None, generate_text(1)),
        (5, generate_text(1)),
        (3, generate_text(1).upper()),
        (3, generate_text(2)),
        (None, generate_text(3)),
    ]
    rows += [(8, generate_text(4))] * 3 + [(9, None), (10, " ")]
    input_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )

    deduplicated_df = drop_near_duplicates(input_df)

    assert deduplicated_df.dtypes == input_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [*rows[2:6], (9, None)])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
