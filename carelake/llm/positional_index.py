"""A positional inverted index stored as a Parquet table, with phrase search.

The index is partitioned by document into *segments* of a few megabytes of text, with one row per
segment and term. This avoids skew in the postings of even the most frequent terms, and building the
index needs no shuffle. Positions are word offsets within a segment. Each segment also has document
rows, with a null term, that record where each document starts.

A search joins the index with the query terms and groups their postings by segment. Within a
segment, the postings of each phrase's rarest term are the candidates. They are intersected with the
offset-adjusted postings of the other terms, rarest first, until no terms or candidates remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from carelake.llm.arrays import (
    Words,
    factorize,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)
from carelake.llm.columns import (
    ColumnOrName,
    ascii_lower,
    limit_arrow_batch_size,
    share,
    sanitize_text,
)
from carelake.operators.skew import get_shuffle_partitions
from carelake.sources.scratch import materialize_with_stats

_INDEX_SCHEMA = "segment long, term string, gaps array<int>, start long, n_words long"
# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Within a task, a posting packs the term id into the high bits and the position into these low bits.
_POSITION_BITS = 32
_MAX_CANDIDATES_PER_BATCH = 2**19


def tokenize(text: ColumnOrName) -> Column:
    """Split text into ASCII-lowercased words, using the same rules as the index."""
    return regexp_extract_all(ascii_lower(sanitize_text(text)), lit(_WORD), 0)


class PositionalIndex:
    """A positional inverted index stored in the directory `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        segment_bytes: int = 5 * 2**20,
        id: str = "doc_id",
        text: str = "text",
    ) -> "PositionalIndex":
        """Index every word of every row into `path`, a new directory accessible to all executors.

        Each row is a separate document, even if its id is null or duplicated. A segment holds at
        most one Arrow batch, and at most `segment_bytes` of text unless it is a single document.
        """
        limit_arrow_batch_size()
        texts_df = documents.select(
            col(id).alias("id"), sanitize_text(text).alias("text")
        )
        schema = _schema_with_id(_INDEX_SCHEMA, texts_df)
        index_df = texts_df.mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), schema
        )
        index_df.write.parquet(path, compression="zstd")
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's `id` and `n_words`, keyed by (`segment`, `start`)."""
        index_df = self.spark.read.parquet(self.path)
        return index_df.filter(isnotnull("start")).select(
            "segment", "start", "id", "n_words"
        )

    def postings(self) -> DataFrame:
        """Return the delta-encoded, zero-based positions (`gaps`) for each `segment` and `term`."""
        index_df = self.spark.read.parquet(self.path)
        return index_df.filter(isnotnull("term")).select("segment", "term", "gaps")

    def search(
        self,
        phrases_df: DataFrame,
        slop: int = 0,
        merge: bool = False,
        block_bytes: int = 2**24,
    ) -> DataFrame:
        """Find all matches of the given phrases, each a row of a label and an array of terms.

        A match is a minimal span of one document that contains the phrase's terms in order, with
        at most `slop` intervening words in total. A slop of 0 means an exact phrase match. Each
        result row has the document's `segment`, `start` and `id`, the phrase's `label`, and the
        zero-based word range [`first_word`, `end_word`). With `merge`, overlapping matches with
        the same label are merged into one row.

        Phrases are deduplicated; null and empty ones never match. Depending on their total size,
        they are broadcast in one or more blocks of about `block_bytes`. Matches are only merged
        within a block.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        valid_df = phrases_df.toDF("label", "terms").filter(
            (size("terms") > 0) & ~exists("terms", isnull)
        )
        distinct_phrases = materialize_with_stats(valid_df.distinct())
        num_blocks = distinct_phrases.size // block_bytes + 1
        phrase_block = pmod(xxhash64("label", "terms"), num_blocks)
        match_dfs = (
            self._search_block(
                distinct_phrases.rows.filter(phrase_block == block), slop, merge
            )
            for block in range(num_blocks)
        )
        return reduce(DataFrame.union, match_dfs)

    def _search_block(self, block_df: DataFrame, slop: int, merge: bool) -> DataFrame:
        grouped_df = block_df.groupBy("label").agg(
            collect_list("terms").alias("phrases")
        )
        phrases, vocabulary = _Phrases.of(grouped_df.toArrow())
        term_lookup = pa.table(
            {"term": vocabulary, "term_no": np.arange(len(vocabulary))}
        )
        postings_df = self.postings().join(
            broadcast(self.spark.createDataFrame(term_lookup)), "term"
        )
        broadcast_phrases = share(phrases)
        documents_df = self.documents()
        schema = _schema_with_id(
            "segment long, start long, first_word long, end_word long", documents_df
        )

        def search_segment(documents: pa.Table, postings: pa.Table) -> pa.Table:
            return _Segment(documents, postings, broadcast_phrases.value).matches(
                slop, merge
            )

        def group_by_segment(df: DataFrame):
            return df.repartition(get_shuffle_partitions(df), "segment").groupBy(
                "segment"
            )

        cogrouped = group_by_segment(documents_df).cogroup(
            group_by_segment(postings_df.drop("term"))
        )
        return cogrouped.applyInArrow(
            search_segment, schema.add("label", block_df.schema["label"].dataType)
        )


def _schema_with_id(ddl: str, df: DataFrame) -> StructType:
    return StructType.fromDDL(ddl).add("id", df.schema["id"].dataType)


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), segment_bytes
        ):
            index_table = _build_inverted_index(batch[chunk])
            segment_column = np.full(len(index_table), next(segment_ids))
            yield from index_table.add_column(
                0, "segment", [segment_column]
            ).to_batches()


def _build_inverted_index(documents: pa.RecordBatch) -> pa.Table:
    words = Words.split(pc.ascii_lower(documents["text"]), _SEPARATORS)
    term_ids, terms = factorize(words.values)
    offsets = sizes_to_offsets(np.bincount(term_ids))
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        np.int32
    )
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    postings = {
        "term": terms.cast(pa.string()),
        "gaps": pa.ListArray.from_arrays(offsets, gaps),
    }
    starts = sizes_to_offsets(words.counts)[:-1]
    doc_metadata = {"start": starts, "n_words": words.counts, "id": documents["id"]}
    return pa.concat_tables(
        [pa.table(postings), pa.table(doc_metadata)], promote_options="default"
    )


@dataclass(frozen=True)
class _Phrases:
    """A block of phrases with dictionary-encoded terms and labels."""

    terms: np.ndarray
    lengths: np.ndarray
    label_no: np.ndarray
    labels: pa.Array

    @classmethod
    def of(cls, grouped: pa.Table) -> tuple["_Phrases", pa.Array]:
        """Build the block and its vocabulary from a table of phrases grouped by label."""
        phrases_by_label = grouped["phrases"].combine_chunks()
        phrases = phrases_by_label.flatten()
        term_ids, vocabulary = factorize(phrases.flatten())
        lengths = phrases.value_lengths().to_numpy()
        label_ids = parent_indices(phrases_by_label.value_lengths().to_numpy())
        return (
            cls(term_ids, lengths, label_ids, grouped["label"].combine_chunks()),
            vocabulary,
        )


class _Segment:
    """One segment's postings for the terms in a block of phrases, stored as one sorted array."""

    def __init__(self, documents: pa.Table, postings: pa.Table, phrases: _Phrases):
        self._phrases = phrases
        self._first_term = sizes_to_offsets(phrases.lengths)[:-1]
        self._documents = documents.filter(pc.field("n_words") > 0).sort_by("start")
        self._starts = self._documents["start"].to_numpy()
        postings = postings.sort_by("term_no")
        gaps = postings["gaps"].combine_chunks()
        sizes = gaps.value_lengths().to_numpy()
        prefix_sums = sizes_to_offsets(gaps.flatten().to_numpy())
        bases = (postings["term_no"].to_numpy() << _POSITION_BITS) - prefix_sums[
            sizes_to_offsets(sizes)[:-1]
        ]
        sorted_postings = np.repeat(bases, sizes) + prefix_sums[1:]
        # Pad with sentinels far from any real position to keep binary search results in bounds.
        self._postings = np.concatenate([[-(2**62)], sorted_postings, [2**62]])

    def matches(self, slop: int, merge: bool) -> pa.Table:
        maybe_merge = _merge_overlapping_spans if merge else np.asarray
        spans = [np.empty((3, 0), np.int64), *map(maybe_merge, self._spans(slop))]
        label_ids, first, end = maybe_merge(np.concatenate(spans, axis=1))
        documents = self._documents.take(self._document_at(first))
        doc_starts = documents["start"].to_numpy()
        return pa.table(
            {
                "segment": documents["segment"],
                "start": doc_starts,
                "first_word": first - doc_starts,
                "end_word": end - doc_starts,
                "id": documents["id"],
                "label": self._phrases.labels.take(label_ids),
            }
        )

    def _spans(self, slop: int) -> Iterator[np.ndarray]:
        """Yield stacked arrays of label id, first position and end position per chunk of phrases."""
        phrases = self._phrases
        postings_start = np.searchsorted(
            self._postings, phrases.terms << _POSITION_BITS
        )
        postings_end = np.searchsorted(
            self._postings, (phrases.terms + 1) << _POSITION_BITS
        )
        frequency = postings_end - postings_start
        frequency_order = np.lexsort([frequency, parent_indices(phrases.lengths)])
        rarest_idx = frequency_order[self._first_term]
        for chunk in chunk_by_size(frequency[rarest_idx], _MAX_CANDIDATES_PER_BATCH):
            sizes = frequency[rarest_idx[chunk]]
            phrase_ids = chunk.start + parent_indices(sizes)
            positions = (
                self._postings[concat_ranges(postings_start[rarest_idx[chunk]], sizes)]
                % 2**_POSITION_BITS
            )
            phrase_ids, positions = self._intersect(
                phrase_ids, positions, frequency_order, slop
            )
            first, last = (
                self._reach(phrase_ids, rarest_idx[phrase_ids], positions, direction)
                for direction in (-1, 1)
            )
            within_slop = last - first < phrases.lengths[phrase_ids] + slop
            is_valid = within_slop & (
                self._document_at(first) == self._document_at(last)
            )
            phrase_ids, first, last = _minimal_spans(
                phrase_ids[is_valid], first[is_valid], last[is_valid]
            )
            yield np.stack([phrases.label_no[phrase_ids], first, last + 1])

    def _intersect(
        self,
        phrase_ids: np.ndarray,
        positions: np.ndarray,
        frequency_order: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the rarest term's postings where every other term is within `slop` of its offset."""
        rank = 1
        while len(active := np.flatnonzero(self._phrases.lengths[phrase_ids] > rank)):
            first_term = self._first_term[phrase_ids[active]]
            anchor_idx = frequency_order[first_term]
            term_idx = frequency_order[first_term + rank]
            expected = positions[active] + term_idx - anchor_idx
            is_missing = self._nearest(term_idx, expected - slop, 1) > expected + slop
            phrase_ids, positions = np.delete(
                [phrase_ids, positions], active[is_missing], axis=1
            )
            rank += 1
        return phrase_ids, positions

    def _reach(
        self,
        phrase_ids: np.ndarray,
        anchor_idx: np.ndarray,
        positions: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Find each match's boundary in `direction`, greedily taking each term's nearest posting."""
        terms_before = anchor_idx - self._first_term[phrase_ids]
        remaining_terms = (
            terms_before
            if direction < 0
            else self._phrases.lengths[phrase_ids] - terms_before - 1
        )
        boundaries = positions.copy()
        for step in range(1, remaining_terms.max(initial=0) + 1):
            active = np.flatnonzero(
                (remaining_terms >= step) & (np.abs(boundaries) < 2**31)
            )
            term_idx = anchor_idx[active] + direction * step
            boundaries[active] = self._nearest(
                term_idx, boundaries[active] + direction, direction
            )
        return boundaries

    def _nearest(
        self, term_idx: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find each term's nearest position in `direction`, inclusive; beyond +/-2**31 if none."""
        base = self._phrases.terms[term_idx] << _POSITION_BITS
        if direction > 0:
            return (
                self._postings[np.searchsorted(self._postings, base + positions)] - base
            )
        return (
            self._postings[
                np.searchsorted(self._postings, base + positions, "right") - 1
            ]
            - base
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, positions, "right") - 1


def _minimal_spans(
    phrase_ids: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Deduplicate spans and drop any that contain another span.

    Within each phrase, `first` and `last` must both be non-decreasing.
    """
    spans = np.stack([phrase_ids, first, last])
    spans = np.delete(spans, 1 + np.flatnonzero(~np.diff(spans).any(axis=0)), axis=1)
    same_phrase, same_first, same_last = np.diff(spans) == 0
    enclosing = [
        1 + np.flatnonzero(same_phrase & same_first),
        np.flatnonzero(same_phrase & same_last),
    ]
    return np.delete(spans, np.concatenate(enclosing), axis=1)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge spans that have the same label and overlap by at least one word."""
    label_ids, first, end = spans
    first, end = (
        np.sort(label_ids << _POSITION_BITS | positions) for positions in (first, end)
    )
    overlaps = np.flatnonzero(first[1:] < end[:-1])
    first, end = np.delete(first, overlaps + 1), np.delete(end, overlaps)
    return np.stack([*np.divmod(first, 2**_POSITION_BITS), end % 2**_POSITION_BITS])
