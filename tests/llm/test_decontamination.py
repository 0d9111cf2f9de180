"""Tests for the positional index and decontamination, against brute-force and SQL references."""

import random
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from carelake import definitions
from carelake.llm import queries
from carelake.llm.decontamination import drop_contaminated, find_contamination
from carelake.llm.positional_index import PositionalIndex
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    benchmark,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_contamination(documents_path: str, benchmark_path: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{documents_path}'")
    connection.execute(f"CREATE VIEW benchmark AS FROM '{benchmark_path}'")
    return connection.execute(
        definitions.render_sql("benchmark_contamination")
    ).fetchall()


def reference_matches(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(term in remaining for term in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1)
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


@pytest.fixture(scope="module")
def texts_of_four_words() -> list[list[str]]:
    rng = random.Random(0)
    return [rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(25)) for _ in range(120)]


@pytest.fixture(scope="module")
def index(spark, texts_of_four_words, tmp_path_factory) -> PositionalIndex:
    docs_df = documents(spark, enumerate(map(" ".join, texts_of_four_words)))
    index_dir = tmp_path_factory.mktemp("positional") / "index"
    return PositionalIndex.build(docs_df, str(index_dir), segment_bytes=150)


@pytest.mark.parametrize("slop, block_bytes", [(0, 2**20), (1, 2**20), (3, 1000)])
def test_phrase_and_proximity_matches(
    spark, index, texts_of_four_words, slop, block_bytes
):
    rng = random.Random(slop)
    phrases = list(
        enumerate(rng.choices("abcd", k=rng.randint(1, 5)) for _ in range(40))
    )
    unmatched = [(50, ["a", "unknown"]), (51, []), (52, None), (53, ["a", None])]
    phrases_df = make_df(
        spark, phrases + phrases[:3] + unmatched, "label long, terms array<string>"
    )

    matches_df = index.search(phrases_df, slop, block_bytes=block_bytes)

    assert_same_rows(
        matches_df.select("id", "label", "first_word", "end_word"),
        [
            (doc_id, label, *span)
            for doc_id, words in enumerate(texts_of_four_words)
            for label, phrase in phrases
            for span in reference_matches(words, phrase, slop)
        ],
    )


def test_postings_cover_all_words_and_frequent_terms_are_split(
    index, texts_of_four_words
):
    list_size = size("gaps")
    total_postings, max_list_size = (
        index.postings().select(F.sum(list_size), F.max(list_size)).first()
    )
    assert (
        total_postings == sum(map(len, texts_of_four_words))
        and max_list_size < total_postings / 15
    )


def test_find_contamination_returns_expected_spans(spark):
    ten_words = "a b c d e f g h i j"
    twelve_words = "a b c d e f g h i j k l"
    benchmark_df = benchmark(
        spark, [(10, twelve_words), (9, "C-D!"), (9, "zz"), (7, "k l m"), (8, "...")]
    )
    rows = [
        (1, f"x {ten_words.upper()}, y"),
        (2, f"{twelve_words} m"),
        (3, "b c"),
        (4, "d e f g h i j k l"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows).coalesce(1), "n_hit", "segment", "start"
    )

    assert sorted(collect_rows(find_contamination(input_df, benchmark_df))) == [
        (1, 12, [(1, 11, 10), (3, 5, 9)], 10, [9, 10], True),
        (2, 13, [(0, 12, 10), (2, 4, 9), (10, 13, 7)], 13, [7, 9, 10], True),
        (3, 2, [], 0, [], False),
        (4, 9, [], 0, [], False),
    ]


def test_passage_with_inserted_word_matches_only_with_slop(spark):
    input_df = documents(spark, [(1, "a b c d e NOT f g h i j")])
    benchmark_df = benchmark(spark, [(1, "a b c d e f g h i j")])
    assert [
        find_contamination(input_df, benchmark_df, slop=n).first().n_hit for n in (0, 1)
    ] == [0, 11]


def test_query_matches_reference_sql(spark, data_dir):
    expected = reference_contamination(
        f"{data_dir}/documents.parquet", f"{data_dir}/benchmark.parquet"
    )
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
    assert any(contaminated for *_, contaminated in expected)


def test_query_matches_reference_sql_on_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1)),
        (50, generate_text(1)),
        (50, generate_text(2)),
        (None, generate_text(1)),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30)),
        (10, generate_text(1, 15)),
        (9, generate_text(1, 4)),
    ] * 2
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))

    result = collect_rows(queries.benchmark_contamination(spark, str(tmp_path)))

    table_paths = (
        f"{tmp_path}/{name}.parquet/*.parquet" for name in ("documents", "benchmark")
    )
    assert_same_rows(result, reference_contamination(*table_paths))
    assert (None, 80, 30, 3, sha256(b"10,9").hexdigest(), True) in result


def test_drops_only_rows_with_contaminated_text(spark):
    clean_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, None),
    ]
    contaminated_rows = [
        (1, generate_text(3)),
        (None, generate_text(3)),
        (4, f"{VERY_LONG_TEXT} {generate_text(3)}"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "contaminated"
    )

    result_df = drop_contaminated(
        input_df, benchmark(spark, [(1, generate_text(3, 20))])
    )

    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_rows(result_df) == [(1, 1, [], 0, [], False)]
