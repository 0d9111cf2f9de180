"""Rank-based byte-level BPE, exposed as column expressions that need no shuffle.

`Pretokenizer` splits each chunk of texts into pieces. Distinct pieces are looked up in a cache,
and cache misses are encoded with vectorized pair merging. Token ids match those of the tiktoken
library; special token strings are treated as ordinary text.
"""

import heapq
from base64 import b64decode
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from carelake.llm.arrays import (
    BoundedCache,
    as_list,
    get_string_buffers,
    count_per_sequence,
    to_binary_array,
    factorize,
    find_in_sorted,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from carelake.llm.columns import (
    CHUNK_BYTES,
    ColumnOrName,
    map_texts,
    share,
    struct_array,
)
from carelake.llm.pretokenizer import Pretokenizer

# Sentinel greater than any rank. Marks pairs that cannot be merged and the end of each piece.
_NO_RANK = 2**31 - 1
_PIECE_CACHE_SIZE = 200_000
# Vectorized merging is quadratic in piece length, so longer pieces use a heap instead.
_SHORT_PIECE_LENGTH = 128


class TokenBatch(NamedTuple):
    """Concatenated token ids for several texts, with each token's byte offset within its text."""

    ids: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


class BytePairEncoding:
    """A BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = (
            np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)
        ]
        self._token_bytes, self._token_offsets = get_string_buffers(pa.array(tokens))
        self._token_sizes = np.diff(self._token_offsets)
        self._pretokenizer = Pretokenizer()
        self._cache = BoundedCache(_PIECE_CACHE_SIZE)

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairEncoding":
        """Load a file with one base64 token and its rank per line. Only the driver reads it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self, text: ColumnOrName, packed: bool = False, round_trip: bool = False
    ) -> Column:
        """Tokenize text into a struct of `n_tokens`, token `ids` and their byte `offsets`.

        Ids and offsets are arrays, or with `packed`, binary values of little-endian uint32s. With
        `round_trip`, the same task also decodes each token at its offset and adds the result as
        a `decoded` field. Null or empty text produces no tokens.
        """
        broadcast_encoding = share(self)
        field_type = "binary" if packed else "array<int>"
        return_type = f"n_tokens long, ids {field_type}, offsets {field_type}"
        if round_trip:
            return_type += ", decoded binary"

        def encode_chunk(texts: pa.Array) -> pa.Array:
            tokens = broadcast_encoding.value.encode_texts(texts)
            decoded = (
                {"decoded": broadcast_encoding.value.decode_tokens(tokens)}
                if round_trip
                else {}
            )
            return struct_array(
                n_tokens=tokens.counts,
                ids=_split_by_text(tokens.ids, tokens.counts, packed),
                offsets=_split_by_text(tokens.offsets, tokens.counts, packed),
                **decoded,
            )

        return map_texts(text, encode_chunk, return_type)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an id array to bytes, or to null if it is null or has a null or unknown id."""
        broadcast_encoding = share(self)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                counts = id_lists.value_lengths().fill_null(0).to_numpy()
                for chunk in chunk_by_size(counts, CHUNK_BYTES // 4):
                    yield broadcast_encoding.value.decode_lists(id_lists[chunk])

        return arrow_udf(decode_batches, "binary")(ids)

    def encode_texts(self, texts: pa.Array) -> TokenBatch:
        data, text_offsets = get_string_buffers(texts)
        piece_codes, unique_pieces = factorize(
            to_binary_array(data, self._pretokenizer.piece_offsets(texts))
        )
        packed_ids = pa.array(
            self._cache.results(as_list(unique_pieces), self._merge), pa.large_binary()
        )
        ids = get_string_buffers(packed_ids.take(piece_codes))[0].view("<i4")
        starts = sizes_to_offsets(self._token_sizes[ids])[:-1]
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return TokenBatch(ids, starts - np.repeat(text_offsets[:-1], counts), counts)

    def decode_tokens(self, tokens: TokenBatch) -> pa.Array:
        """Reconstruct the texts by writing each token's bytes at its offset."""
        sizes = self._token_sizes[tokens.ids]
        text_offsets = sizes_to_offsets(sizes)[sizes_to_offsets(tokens.counts)]
        byte_indices = concat_ranges(
            np.repeat(text_offsets[:-1], tokens.counts) + tokens.offsets, sizes
        )
        data = np.zeros(text_offsets[-1], np.uint8)
        data[byte_indices] = self._token_bytes[
            concat_ranges(self._token_offsets[tokens.ids], sizes)
        ]
        return to_binary_array(data, text_offsets)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        raw_ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_offsets = sizes_to_offsets(counts)
        ids = raw_ids.clip(0, len(self._token_sizes) - 1)
        unknown_counts = count_per_sequence(
            (ids != raw_ids) | (self._token_sizes[ids] == 0), token_offsets
        )
        starts = sizes_to_offsets(self._token_sizes[ids])
        offsets = starts[:-1] - np.repeat(starts[token_offsets[:-1]], counts)
        decoded = self.decode_tokens(TokenBatch(ids, offsets, counts))
        return pc.if_else(
            pc.and_(id_lists.is_valid(), pa.array(unknown_counts == 0)), decoded, None
        )

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed ids of each piece. A piece already in the vocabulary is not split."""
        packed_ids = {
            p: self._ranks[p].to_bytes(4, "little") for p in pieces if p in self._ranks
        }
        short_pieces = [
            p for p in pieces if len(p) <= _SHORT_PIECE_LENGTH and p not in packed_ids
        ]
        packed_ids.update(zip(short_pieces, self._merge_side_by_side(short_pieces)))
        return [packed_ids.get(piece) or self._merge_by_heap(piece) for piece in pieces]

    def _merge_side_by_side(self, pieces: list[bytes]) -> np.ndarray:
        """Run vectorized BPE. Each pass merges every active piece's leftmost lowest-ranked pair."""
        data, offsets = get_string_buffers(pa.array(pieces, pa.large_binary()))
        ids = np.insert(self._byte_ids[data], offsets[1:], _NO_RANK)
        ranks = self._rank_of_pairs(ids, np.roll(ids, -1))
        active = np.arange(len(pieces))
        sizes = np.diff(offsets) + 1
        packed_ids = np.empty(len(pieces), object)
        while len(active):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), sizes_to_offsets(sizes)[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            keep_mask = np.repeat(can_merge, sizes)
            finished_ids = _split_by_text(
                ids[~keep_mask & (ids != _NO_RANK)], sizes[~can_merge] - 1, packed=True
            )
            packed_ids[active[~can_merge]] = finished_ids.to_numpy(zero_copy_only=False)
            merge_idx = best_pairs[can_merge] % 2**32
            ids[merge_idx], keep_mask[merge_idx + 1] = ranks[merge_idx], False
            ranks[merge_idx - 1] = self._rank_of_pairs(
                ids[merge_idx - 1], ids[merge_idx]
            )
            ranks[merge_idx] = self._rank_of_pairs(ids[merge_idx], ids[merge_idx + 2])
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            active = active[can_merge]
            sizes = sizes[can_merge] - 1
        return packed_ids

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_codes, unique_pairs = factorize(left << 32 | right)
        found, indices = find_in_sorted(self._pairs, unique_pairs.to_numpy())
        ranks = np.full(len(unique_pairs), _NO_RANK)
        ranks[found] = self._pair_ranks[indices]
        return ranks[pair_codes]

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Run the same merges on one piece, using a heap and a linked list of token offsets."""
        size, ranks = len(piece), self._ranks
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            stop = next_start[next_start[start]]
            if stop <= size and (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
                push_pair(start)
                if start:
                    push_pair(prev_start[start])
        ids = [
            ranks[piece[start:stop]]
            for start, stop in enumerate(next_start[:size])
            if stop
        ]
        return np.array(ids, "<i4").tobytes()


def _split_by_text(values: np.ndarray, counts: np.ndarray, packed: bool) -> pa.Array:
    values = values.astype("<i4", copy=False)
    offsets = sizes_to_offsets(counts)
    return (
        to_binary_array(values, 4 * offsets)
        if packed
        else pa.ListArray.from_arrays(offsets, values)
    )
