"""Near-duplicate detection using SimHash fingerprints and BK-trees.

1. Compute a 64-bit fingerprint for each document in a single scan, without shuffling any text.
2. Deduplicate the fingerprints, so a group of exact duplicates costs the same as one document.
3. Assign the fingerprints to bounded-size shards such that any two within the Hamming radius share
   a shard, and build a BK-tree for each shard.
4. Broadcast the trees to the probing tasks if their measured size allows, and otherwise join them
   to their probes. Each task emits a spanning forest of its matches instead of every matching pair.
5. Group the documents by the connected components of those edges.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
)

from carelake.llm.arrays import (
    Words,
    get_string_buffers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)
from carelake.llm.bk_trees import Forest
from carelake.llm.columns import ColumnOrName, map_texts, row_key, temp_column_name
from carelake.operators.components import with_connected_component
from carelake.operators.skew import Lookup, salted_join, get_shuffle_partitions
from carelake.sources.scratch import materialize

SHINGLE_SEED = 42

_MAX_SHINGLES_PER_BATCH = 2**16
_MAX_NODES_PER_BATCH = 2**18
_PROBES_PER_ROW = 512
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# A shard contains the fingerprints for which `fingerprint & mask` equals `bits`.
_SHARD_KEY = ("mask", "bits")
_TREE_SCHEMA = "mask long, bits long, nodes array<long>, edges array<long>"


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, its `fingerprint` and the `component_id` of its near-duplicate group.

    Documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`, and `component_id` is the smallest id in the connected component. Duplicate rows
    and ids remain separate rows, each grouped by its own text. Null ids are ignored when choosing
    `component_id`, so it is null only if every id in the group is null. Texts with no words all
    have fingerprint zero and therefore fall into the same group.
    """
    fingerprints = materialize(
        documents.select(
            col(id).alias("id"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    edges = build_fingerprint_edges(distinct_fingerprints, max_distance, shard_size)
    members = materialize(with_connected_component(fingerprints, "fingerprint", edges))
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    joined = salted_join(members, component_ids, ["component"])
    return joined.select(col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id.

    All columns are preserved. Null ids sort last. Ties on id are broken by a hash of the text, and
    any remaining ties are broken arbitrarily.
    """
    key_col = temp_column_name("key")
    keep_col = temp_column_name("stays")
    keyed = documents.withColumn(key_col, row_key(id, text))
    groups = near_duplicate_groups(
        keyed, shingle_words, max_distance, id=key_col, text=text
    )
    key_counts = groups.groupBy(
        key_col, (col(key_col) == col("component_id")).alias(keep_col)
    ).count()
    duplicates = Lookup(
        key_counts.filter(~col(keep_col) | (col("count") > 1)).drop("count"), key_col
    )
    flagged = duplicates.attach_to(keyed, "left")
    deduplicated = flagged.filter(isnull(keep_col))
    if not duplicates.rows.filter(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(keep_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long, with each bit set if over half the shingle hashes have it set.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated
    shingles count each time. A text with fewer than `shingle_words` words is a single shingle, and
    a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build edges (a, b) between distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within `max_distance`.
    """
    if max_distance < 0 or shard_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the base-2 logarithm of shard_size"
        )
    shards = _build_shards(fingerprints, max_distance, shard_size)
    trees = Lookup(shards.mapInArrow(_build_trees, _TREE_SCHEMA), *_SHARD_KEY)
    probe_start = explode(sequence(lit(1), size("nodes"), lit(_PROBES_PER_ROW)))
    probes = (
        trees.rows.select(*_SHARD_KEY, "nodes", probe_start.alias("first"))
        .select(
            *_SHARD_KEY,
            "first",
            F.slice("nodes", "first", _PROBES_PER_ROW).alias("probes"),
        )
        .repartition(get_shuffle_partitions(fingerprints), *_SHARD_KEY, "first")
    )
    return trees.attach_to(probes).mapInArrow(
        lambda batches: _probe_trees(batches, max_distance), "a long, b long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(texts)
    word_bytes, word_offsets = get_string_buffers(words.values)
    normalized = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes().lower()
    normalized_offsets = word_offsets + np.arange(len(word_offsets))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_ids = parent_indices(shingle_counts)
    first_word = concat_ranges(sizes_to_offsets(words.counts)[:-1], shingle_counts)
    starts = normalized_offsets[first_word]
    stops = normalized_offsets[first_word + widths[text_ids]] - 1
    bit_counts = np.zeros((len(texts), 64))
    for batch_start in range(0, len(text_ids), _MAX_SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _MAX_SHINGLES_PER_BATCH)
        bounds = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes = [
            xxhash.xxh64_intdigest(normalized[start:stop], SHINGLE_SEED)
            for start, stop in bounds
        ]
        _accumulate_bit_counts(
            bit_counts[text_ids[batch_start] : text_ids[batch][-1] + 1],
            text_ids[batch] - text_ids[batch_start],
            hashes,
        )
    majority_bits = 2 * bit_counts > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_ids: np.ndarray, hashes: list[int]
) -> None:
    """Add the set bits of each text's hashes to `bit_counts` in place, via per-byte histograms."""
    for byte_idx, values in enumerate(
        np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ):
        histograms = np.bincount(
            text_ids * 256 + values, minlength=len(bit_counts) * 256
        )
        bit_counts[:, 8 * byte_idx : 8 * byte_idx + 8] += (
            histograms.reshape(-1, 256) @ _BYTE_TO_BITS
        )


def _build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build shards of 2 to `shard_size` fingerprints so that any two within `radius` share a shard.

    By the pigeonhole principle, if the bits are split into radius + 1 blocks, two such fingerprints
    match on at least one block. The same holds for the unmasked bits of an oversized shard, so it
    is split repeatedly until it fits. No pairs are lost, and the split depth adapts automatically
    as the corpus or a near-duplicate group grows.
    """
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    completed = []
    while True:
        assigned = _assign_subshards(pending, masks, radius)
        sizes = assigned.groupBy(*_SHARD_KEY).count()
        oversized = Lookup(sizes.filter(col("count") > shard_size), *_SHARD_KEY)
        if not oversized.count:
            completed.append(assigned)
            break
        # Safe to collect: each parent mask yields at most radius + 1 masks, whatever the row count.
        masks = [row.mask for row in oversized.rows.select("mask").distinct().collect()]
        flagged = oversized.attach_to(assigned, "left")
        completed.append(flagged.filter(isnull("count")).drop("count"))
        pending = materialize(
            flagged.filter(isnotnull("count")).select("fingerprint", "mask")
        )
    return (
        reduce(DataFrame.unionByName, completed)
        .groupBy(*_SHARD_KEY)
        .agg(array_sort(collect_list("fingerprint")).alias("nodes"))
        .filter(size("nodes") > 1)
    )


def _assign_subshards(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to radius + 1 subshards of its current shard."""
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in _refine_masks(mask, radius))})"
        for mask in masks
    )
    assigned = fingerprints.withColumn(
        "mask", explode(expr(f"map({map_entries})[mask]"))
    )
    # Deduplicate, since different parent masks can produce the same child mask.
    assigned = assigned.distinct() if len(masks) > 1 else assigned
    return assigned.withColumn("bits", expr("fingerprint & mask"))


def _refine_masks(mask: int, radius: int) -> list[int]:
    signed_bits = [2**position for position in range(63)] + [-(2**63)]
    unmasked_bits = [bit for bit in signed_bits if not mask & bit]
    return [
        mask + sum(unmasked_bits[block :: radius + 1]) for block in range(radius + 1)
    ]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in _split_batches(batches):
        forest = Forest.plant(*_flatten_lists(shards["nodes"]))
        offsets = sizes_to_offsets(forest.sizes)
        yield pa.record_batch(
            {
                "mask": shards["mask"],
                "bits": shards["bits"],
                "nodes": pa.ListArray.from_arrays(offsets, forest.nodes.view(np.int64)),
                "edges": pa.ListArray.from_arrays(offsets, forest.edges.view(np.int64)),
            }
        )


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest one in its connected component within the batch."""
    for batch in _split_batches(batches):
        forest = Forest(
            _flatten_lists(batch["nodes"])[0], *_flatten_lists(batch["edges"])
        )
        probes, probe_counts = _flatten_lists(batch["probes"])
        fingerprints, node_ids = np.unique(forest.nodes, return_inverse=True)
        probe_ids = np.searchsorted(fingerprints, probes)
        roots = np.arange(len(fingerprints))
        for probe, node, distance in forest.visits(
            probes, parent_indices(probe_counts), radius
        ):
            is_match = distance <= radius
            _union_sets(roots, probe_ids[probe[is_match]], node_ids[node[is_match]])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        signed_fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {
                "a": signed_fingerprints[roots[non_roots]],
                "b": signed_fingerprints[non_roots],
            }
        )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (a, b) pair in place. `roots` maps each element to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_by_size(
            batch["nodes"].value_lengths().to_numpy(), _MAX_NODES_PER_BATCH
        ):
            yield batch[row_slice]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()
