"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi
algorithm then tracks only the best score and its token count, with no backpointers, ids or
strings. Ties go to the path whose last piece starts earliest, as in SentencePiece and the
`tokenizers` library. Like the latter, it accumulates scores in double precision.

Pieces never span a word boundary, so each distinct word is segmented once and its count is
cached.
"""

import math
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from carelake.llm.arrays import (
    BoundedCache,
    as_list,
    get_string_buffers,
    code_points,
    to_binary_array,
    factorize,
    sizes_to_offsets,
    utf8_start_mask,
)
from carelake.llm.columns import ColumnOrName, map_texts, share

SPACE_MARK = "▁"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 400_000


def mark_spaces(text: str) -> str:
    """Replace each space with the space marker, and prepend a marker to non-empty text."""
    return text and SPACE_MARK + text.replace(" ", SPACE_MARK)


class UnigramCounter:
    """Token counter for a unigram vocabulary of pieces and their scores.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Otherwise, a run of such characters counts as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = mark_spaces,
    ):
        if SPACE_MARK not in scores or any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in scores
        ):
            raise ValueError(
                "the space mark must be a piece, and may only stand first in others"
            )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._cache = BoundedCache(_WORD_CACHE_SIZE)

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramCounter":
        """Load the pieces, scores and normalizer from a SentencePiece model file.

        A BPE model is treated as a unigram model with the same scores, so the segmentation
        differs from the one its merge rules would produce.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            id for id in ids if not any(check(id) for check in special_checks)
        )
        scores = {model.id_to_piece(id): model.get_score(id) for id in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)), model.normalize)

    def count(self, text: ColumnOrName) -> Column:
        """Return the token count, excluding BOS and EOS tokens, or 0 for null."""
        broadcast = share(self)
        return map_texts(text, lambda texts: broadcast.value.count_texts(texts), "long")

    def count_texts(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            list(map(self._normalize, as_list(texts))), pa.large_string()
        )
        data, text_offsets = get_string_buffers(normalized)
        is_marker = code_points(data) == ord(SPACE_MARK)
        word_starts = np.flatnonzero(utf8_start_mask(data))[1:][
            is_marker[1:] & ~is_marker[:-1]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_ids, unique_words = factorize(to_binary_array(data, word_offsets))
        counts = self._cache.results(
            as_list(unique_words), lambda misses: map(self._count_word, misses)
        )
        cumulative_counts = sizes_to_offsets(np.array(counts, np.int64)[word_ids])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])
        )

    def _count_word(self, word_bytes: bytes) -> int:
        """Return the token count of the word's Viterbi segmentation.

        Matches are ordered by end position, longest first, so only a strictly higher score may
        replace the current best.
        """
        word = word_bytes.decode()
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = (
                (i, (1, None)) for i, c in enumerate(word) if c not in self._characters
            )
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_run_end = None
        for last_idx, (length, score) in matches:
            end = last_idx + 1
            path_score = best_scores[end - length] + (
                self._unknown_score if score is None else score
            )
            if path_score <= best_scores[end]:
                continue
            best_scores[end] = path_score
            if score is not None:
                token_counts[end] = token_counts[end - length] + 1
            elif self._byte_fallback:
                token_counts[end] = token_counts[last_idx] + len(
                    word[last_idx].encode()
                )
            else:
                token_counts[end], unknown_run_end = (
                    token_counts[last_idx] + (unknown_run_end != last_idx),
                    end,
                )
        return token_counts[-1]


def with_token_counts(
    documents: DataFrame, counter: UnigramCounter, text: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column. Rows are processed independently, without a shuffle."""
    return documents.withColumn("n_tokens", counter.count(text))
