"""Detect benchmark passages that have leaked into training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from carelake.llm.columns import row_key, temp_column_name
from carelake.llm.positional_index import PositionalIndex, tokenize
from carelake.operators.skew import Lookup
from carelake.sources.scratch import new_staging_path


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Index the documents in the shared staging directory and measure their contamination.

    Returns the output of `measure_contamination`, with the id column named by `id`. To check
    several benchmarks, build a `PositionalIndex` once and call `measure_contamination` for each.
    """
    index_path = new_staging_path(documents_df.sparkSession, "index")
    index = PositionalIndex.build(documents_df, index_path, id=id, text=text)
    return measure_contamination(index, benchmark_df, window, slop).withColumnRenamed(
        "id", id
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows whose text contains a benchmark window, preserving all columns."""
    key_col = temp_column_name("key")
    flag_col = temp_column_name("leaks")
    keyed_df = documents_df.withColumn(key_col, row_key(id, text))
    report_df = find_contamination(
        keyed_df, benchmark_df, window, slop, id=key_col, text=text
    )
    contaminated_df = (
        report_df.filter("contaminated")
        .select(key_col, lit(True).alias(flag_col))
        .distinct()
    )
    return (
        Lookup(contaminated_df, key_col)
        .attach_to(keyed_df, "left")
        .filter(isnull(flag_col))
        .drop(key_col, flag_col)
    )


def measure_contamination(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed row's overlap with a benchmark that has `item_id` and `text` columns.

    A window is an n-gram of `window` words from an item, or the whole item if it is shorter. It
    matches where its words appear in order with at most `slop` intervening words in total. The
    result has each row's `id` and `n_words`, its `matches` as (first_word, end_word, item_id), the
    number of words they cover (`n_hit`), the distinct `item_ids`, and a `contaminated` flag.

    Texts and items with no words never match. Documents with a null or duplicate id are evaluated
    and returned as separate rows. Items that share an id, including null, count as one item.
    """
    matches_df = index.search(
        build_benchmark_windows(benchmark_df, window), slop, merge=True
    )
    match = struct("first_word", "end_word", col("label").alias("item_id"))
    doc_matches_df = matches_df.groupBy("segment", "start").agg(
        collect_set(match).alias("found")
    )
    return (
        index.documents()
        .join(doc_matches_df, ["segment", "start"], "left")
        .select(
            "id", "n_words", coalesce(sort_array("found"), array()).alias("matches")
        )
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn("item_ids", array_sort(array_distinct("matches.item_id")))
        .withColumn("contaminated", size("matches") > 0)
    )


def build_benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return one (`item_id`, `terms`) row for each sliding window of each benchmark item."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    return (
        benchmark_df.select("item_id", tokenize("text").alias("terms"))
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("terms", "start", window).alias("terms"))
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end_word)
        covered_words = acc.words + max_end - greatest(acc.reach, span.first_word)
        return struct(covered_words.alias("words"), max_end.alias("reach"))

    return aggregate(
        sorted_spans, expr("struct(0L AS words, 0L AS reach)"), add_span
    ).words
