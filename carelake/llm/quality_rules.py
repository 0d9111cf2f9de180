"""Heuristic quality filters for documents that are too short, repetitive or incompressible.

The Zstandard compression ratio of prose depends mostly on its length. A much lower ratio indicates
repetitive text, and a much higher one indicates encoded data or noise. A long document can contain
either and still have a normal overall ratio, so fixed-size chunks are checked as well.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from carelake.llm.arrays import (
    WHITE_SPACE,
    Words,
    byte_lookup_table,
    get_string_buffers,
    count_per_sequence,
    factorize,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    utf8_start_mask,
)
from carelake.llm.columns import (
    ColumnOrName,
    map_texts,
    struct_array,
    with_struct_fields,
)

SYMBOLS = b"#*$%&|<>"

# (text size in bytes, min ratio, max ratio) for prose, where ratio is compressed size / raw size.
# A few bytes of frame overhead push the ratio above 1 for very short texts.
PROSE_BANDS = (
    (32, 0.00, 10.0),
    (64, 0.35, 1.30),
    (256, 0.32, 0.89),
    (512, 0.29, 0.79),
    (1024, 0.26, 0.73),
    (2048, 0.23, 0.71),
    (4096, 0.21, 0.70),
    (16384, 0.18, 0.65),
    (65536, 0.15, 0.60),
    (1048576, 0.10, 0.55),
)
# (text size in bytes, amount added to the max ratio) for prose in larger alphabets. A few
# sentences of Chinese or Czech compress no better than random ASCII.
NON_ASCII_ALLOWANCE = (
    (64, 0.0),
    (256, 0.16),
    (512, 0.11),
    (1024, 0.07),
    (2048, 0.02),
    (4096, 0.0),
)

_SIGNALS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reject_reason string, "
    "compression_ratio double, odd_chunk_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. Ratio bounds are interpolated between `bands` entries by log text size."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    compression_level: int = 3
    non_ascii_allowance: tuple[tuple[int, float], ...] = NON_ASCII_ALLOWANCE
    # The allowance scales with the fraction of non-ASCII bytes, reaching its maximum at this value.
    full_allowance_share: float = 0.05

    def limits(
        self, sizes: np.ndarray, non_ascii_bytes: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return min and max compression ratios for the given sizes and non-ASCII byte counts."""
        band_sizes, min_ratios, max_ratios = np.transpose(self.bands)
        log_sizes = np.log(np.maximum(sizes, 1)), np.log(band_sizes)
        allowance_sizes, allowance_values = np.transpose(self.non_ascii_allowance)
        weight = np.minimum(
            non_ascii_bytes / np.maximum(sizes, 1) / self.full_allowance_share, 1
        )
        allowance = weight * np.interp(
            log_sizes[0], np.log(allowance_sizes), allowance_values
        )
        return (
            np.interp(*log_sizes, min_ratios),
            np.interp(*log_sizes, max_ratios) + allowance,
        )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the `quality_signals` as columns. Rows are evaluated independently, with no shuffle."""
    return with_struct_fields(documents, quality_signals(text, rules))


def quality_signals(text: ColumnOrName, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics for a text, with words split on ASCII whitespace.

    * `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    * `n_dup_lines`: non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: words covered by a word n-gram that occurs more than once in the text;
    * `base_failed`: whether the word count is too low or the repeated-word fraction is too high;
    * `compression_ratio` of the full text, and `odd_chunk_share`, the fraction of bytes in chunks
      whose ratio is out of bounds;
    * `kept`, and for rejected texts, the first matching `reject_reason`.

    A value exactly at a threshold passes. Null and empty texts have zero counts and a null ratio,
    and are rejected as too short.
    """
    return map_texts(
        text, lambda texts: _compute_signals(texts, rules), _SIGNALS_SCHEMA
    )


def _compute_signals(texts: pa.Array, rules: QualityRules) -> pa.Array:
    data, offsets = get_string_buffers(texts)
    sizes = np.diff(offsets)
    words = Words.split(texts)
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    ratio = _compression_ratios(data, offsets[:-1], sizes, rules)
    min_ratio, max_ratio = rules.limits(sizes, count_per_sequence(data > 127, offsets))
    outlier_fraction = _count_outlier_chunk_bytes(data, offsets, rules) / np.maximum(
        sizes, 1
    )
    violations = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeated > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
    }
    reason = np.select(list(violations.values()), list(violations), "")
    in_word = ~byte_lookup_table(WHITE_SPACE).take(data)
    return struct_array(
        n_words=words.counts,
        word_chars=count_per_sequence(in_word & utf8_start_mask(data), offsets),
        n_symbols=count_per_sequence(byte_lookup_table(SYMBOLS).take(data), offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeated,
        base_failed=violations["too_short"] | violations["repeated_words"],
        kept=reason == "",
        reject_reason=pa.array(reason, mask=reason == ""),
        compression_ratio=pa.array(ratio, mask=sizes == 0),
        odd_chunk_share=outlier_fraction,
    )


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Avoids hashing n-grams by grouping windows one word at a time and dropping singleton groups.
    """
    word_ids, _ = factorize(words.values)
    starts = words.window_starts(window_size)
    group_ids = parent_indices(words.counts)[starts]
    for offset in range(window_size):
        group_ids, _ = factorize(group_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(window_size):
        covered[starts + offset] = True
    return count_per_sequence(covered, sizes_to_offsets(words.counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.split(texts, b"\n")
    line_ids, distinct_lines = factorize(lines.values)
    has_words = (Words.split(distinct_lines).counts > 0)[line_ids]
    text_ids = parent_indices(lines.counts)[has_words]
    deduped_text_ids = np.unique(text_ids << 32 | line_ids[has_words]) >> 32
    return np.bincount(text_ids, minlength=len(texts)) - np.bincount(
        deduped_text_ids, minlength=len(texts)
    )


def _count_outlier_chunk_bytes(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Count the bytes of each text that are in chunks with an out-of-bounds compression ratio.

    A text's last chunk may be shorter, and is checked against the bounds for its own size.
    """
    chunk_counts = -(-np.diff(offsets) // rules.chunk_bytes)
    text_ids = parent_indices(chunk_counts)
    starts = offsets[text_ids] + rules.chunk_bytes * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    sizes = np.minimum(offsets[text_ids + 1] - starts, rules.chunk_bytes)
    ratio = _compression_ratios(data, starts, sizes, rules)
    min_ratio, max_ratio = rules.limits(
        sizes, count_per_sequence(data > 127, np.append(starts, offsets[-1]))
    )
    return np.bincount(
        text_ids, sizes * ((ratio < min_ratio) | (ratio > max_ratio)), len(chunk_counts)
    )


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rules: QualityRules
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
    compressed_sizes = [
        len(compress(data[start : start + size])) for start, size in zip(starts, sizes)
    ]
    return compressed_sizes / np.maximum(sizes, 1)
