"""Exact edit-distance similarity self-join that avoids an all-pairs comparison.

An edit affects at most one of a text's disjoint segments. By the pigeonhole principle, at least one
of any `max_edits + 1` segments therefore appears unchanged, near its original offset, in every text
within `max_edits` edits. Each text is indexed by its rarest segments, so that common words do not
inflate the candidate set, and is compared in full only with texts that contain one of them.

When many texts differ in only a few characters, even the rarest segments are common. These texts
are indexed by *deletion variants* instead: the strings obtained by deleting any `max_edits`
characters from a window around the differing ones. An edit anywhere changes a fixed-offset window
by at most one deletion and one insertion, so texts within `max_edits` edits always share a variant.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    sort_array,
    struct,
)

from carelake.operators.keyed import anti_join
from carelake.operators.skew import (
    MANY_TO_MANY,
    Lookup,
    salted_join,
    get_shuffle_partitions,
)
from carelake.sources.scratch import checkpoint

# Multipliers for the segment count, `max_edits + 1`. Each text uses its most selective split.
_GRANULARITIES = (1, 2, 4)
# (block, size) groups up to this size use the coarsest split and skip segment frequency counts.
_SMALL_GROUP_SIZE = 16
# Deletion variants cost about 100 rows per text, so try them only above this many candidates.
_MUCH_COMPANY = 100
_DELETION_VARIANT_LENGTH = 7


def find_similar_pairs(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of distinct texts in the same block with an edit distance of at most `max_edits`.

    Takes distinct, non-null (`block`, `text`) rows and returns each pair once, as `block`, `text`,
    `other` and `distance`. An edit inserts, deletes or replaces one code point.
    """
    return (
        generate_candidate_pairs(texts_df, max_edits)
        .withColumn("distance", levenshtein("text", "other", max_edits))
        .filter("distance > 0")
        .distinct()
    )


def generate_candidate_pairs(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate (`block`, `text`, `other`) candidates: all true matches plus some false positives.

    Pairs may repeat, since comparing them again is cheaper than a shuffle to deduplicate them.
    """
    probe_df = (
        texts_df.withColumnRenamed("text", "other")
        .withColumn("longer_by", explode(lit(list(range(max_edits + 1)))))
        .withColumn("size", expr("bigint(length(other) - longer_by)"))
    )
    segments_df = checkpoint(_index_segments(texts_df, max_edits + 1))
    frequent_df = segments_df.filter(col("company") > _MUCH_COMPANY)
    if frequent_df.isEmpty():
        return _join_on_signatures(
            segments_df, _probe_segments(segments_df, probe_df, max_edits), max_edits
        )
    variants_df = checkpoint(_index_deletion_variants(frequent_df, max_edits))
    segments_df = anti_join(
        segments_df, variants_df.select("block", "text").distinct(), ["block", "text"]
    )
    segment_pairs_df = _join_on_signatures(
        segments_df, _probe_segments(segments_df, probe_df, max_edits), max_edits
    )
    return segment_pairs_df.union(
        _join_on_signatures(
            variants_df,
            _probe_deletion_variants(variants_df, probe_df, max_edits),
            max_edits,
        )
    )


def _join_on_signatures(
    index_df: DataFrame, probe_df: DataFrame, max_edits: int
) -> DataFrame:
    """Pair texts that share a signature, where `other` is longer, or equally long and greater."""
    length_diff = length("other") - length("text")
    return (
        salted_join(
            index_df.select("block", "piece", "text"),
            probe_df,
            ["block", "piece"],
            MANY_TO_MANY,
        )
        .filter(
            length_diff.between(1, max_edits)
            | ((length_diff == 0) & expr("text < other"))
        )
        .select("block", "text", "other")
    )


def _index_segments(texts_df: DataFrame, num_segments: int) -> DataFrame:
    """Index each text by `num_segments` disjoint segments; `company` estimates its candidates."""
    sized_df = texts_df.withColumn("size", length("text").cast("long"))
    large_groups = (
        sized_df.groupBy("block", "size")
        .count()
        .filter(col("count") > _SMALL_GROUP_SIZE)
    )
    large_groups = Lookup(large_groups, "block", "size")
    sized_df = large_groups.attach_to(sized_df, "left")
    columns = ["block", "text", "size", "start", "width", "piece", "company"]
    small_groups_df = sized_df.filter(isnull("count")).withColumn("company", lit(0))
    coarse_df = _split_into_segments(small_groups_df, [num_segments]).select(columns)
    if not large_groups.count:
        return coarse_df
    return coarse_df.union(
        _select_rarest_segments(
            sized_df.filter(isnotnull("count")), num_segments
        ).select(columns)
    )


def _split_into_segments(texts_df: DataFrame, segment_counts: list[int]) -> DataFrame:
    """Split each text evenly, once per segment count. Short texts may yield empty segments."""
    return (
        texts_df.withColumn("parts", explode(lit(segment_counts)))
        .withColumn("part", explode(expr("sequence(0, parts - 1)")))
        .withColumn("start", expr("part * size DIV parts"))
        .withColumn("width", expr("(part + 1) * size DIV parts - start"))
        .withColumn("piece", _hash_segment("text", "start"))
    )


def _select_rarest_segments(texts_df: DataFrame, num_segments: int) -> DataFrame:
    """Select the `num_segments` least frequent segments of each text, all from the same split."""
    texts_df = texts_df.repartition(get_shuffle_partitions(texts_df), "block", "text")
    segments_df = _split_into_segments(
        texts_df, [num_segments * factor for factor in _GRANULARITIES]
    )
    shared_df = (
        segments_df.groupBy("piece")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    sort_key = expr(
        "struct(nvl(others, 0) AS others, -width AS brevity, start, width, piece)"
    )
    num_candidates = expr(
        "aggregate(rarest.others, 0L, (so_far, others) -> so_far + others)"
    )
    return (
        Lookup(shared_df, "piece")
        .attach_to(segments_df, "left")
        .groupBy("block", "text", "size", "parts")
        .agg(
            F.slice(sort_array(collect_list(sort_key)), 1, num_segments).alias("rarest")
        )
        .groupBy("block", "text", "size")
        .agg(
            F.min(struct(num_candidates.alias("company"), "parts", "rarest")).alias(
                "best"
            )
        )
        .select("block", "text", "size", "best.company", inline("best.rarest"))
    )


def _probe_segments(
    index_df: DataFrame, probe_df: DataFrame, max_edits: int
) -> DataFrame:
    """Hash each text's substrings wherever a segment of a text no longer than it could occur.

    Shifting a segment by `shift` costs that many edits before it, and any remaining length
    difference costs that many edits after it.
    """
    slack = f"({max_edits} - longer_by) DIV 2"
    segment_bounds_df = index_df.select("block", "size", "start", "width").distinct()
    return (
        salted_join(probe_df, segment_bounds_df, ["block", "size"], MANY_TO_MANY)
        .withColumn(
            "shift", explode(expr(f"sequence(-({slack}), longer_by + {slack})"))
        )
        .filter("start + shift >= 0 AND start + shift + width <= size + longer_by")
        .select(
            "block", "other", _hash_segment("other", "start + shift").alias("piece")
        )
    )


def _hash_segment(text_col: str, offset_sql: str) -> Column:
    """Hash a segment together with its position. A collision only costs an extra comparison."""
    return expr(
        f"xxhash64(block, size, start, width, substr({text_col}, {offset_sql} + 1, width))"
    )


def _index_deletion_variants(segments_df: DataFrame, max_edits: int) -> DataFrame:
    """Index texts by deletion variants at their first segment, if that yields fewer candidates."""
    window_start = expr("min(start) DIV 2 * 2 AS start")
    windows_df = segments_df.groupBy("block", "text", "size", "company").agg(
        window_start
    )
    variants_df = checkpoint(_with_deletion_variants(windows_df, "text", max_edits))
    shared_df = (
        variants_df.groupBy("piece")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    unimproved_df = (
        Lookup(shared_df, "piece")
        .attach_to(variants_df)
        .groupBy("block", "text", "company")
        .agg(F.sum("others").alias("others"))
        .filter("others >= company")
    )
    return anti_join(variants_df, unimproved_df, ["block", "text"])


def _probe_deletion_variants(
    index_df: DataFrame, probe_df: DataFrame, max_edits: int
) -> DataFrame:
    """Generate each text's deletion variants at the windows of indexed texts no longer than it."""
    offsets_df = index_df.select("block", "size", "start").distinct()
    windows_df = salted_join(probe_df, offsets_df, ["block", "size"], MANY_TO_MANY)
    windows_df = windows_df.select("block", "other", "start").distinct()
    return _with_deletion_variants(windows_df, "other", max_edits).drop("start")


def _with_deletion_variants(
    windows_df: DataFrame, text_col: str, max_edits: int
) -> DataFrame:
    """Emit a row per distinct deletion variant, hashed as `piece`. Windows are space-padded."""
    width = _DELETION_VARIANT_LENGTH + max_edits
    cut_points = [
        [0, *deleted, width + 1]
        for deleted in combinations(range(1, width + 1), max_edits)
    ]
    cut_points_sql = ", ".join(f"array{tuple(points)}" for points in cut_points)
    variant_sql = " || ".join(
        f"substr(letters, cut[{n}] + 1, cut[{n + 1}] - cut[{n}] - 1)"
        for n in range(max_edits + 1)
    )
    variant_hashes = expr(
        f"transform(array({cut_points_sql}), cut -> xxhash64(block, start, {variant_sql}))"
    )
    return (
        windows_df.repartition(get_shuffle_partitions(windows_df), "block", text_col)
        .withColumn(
            "letters", expr(f"rpad(substr({text_col}, start + 1, {width}), {width})")
        )
        .withColumn("piece", explode(array_distinct(variant_hashes)))
        .drop("letters")
    )
