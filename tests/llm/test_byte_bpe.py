"""Tests for byte-level BPE: pre-tokenization, parity with tiktoken, and lossless round trips."""

import sys
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from carelake.llm import queries
from carelake.llm.arrays import BoundedCache, get_string_buffers, to_binary_array
from carelake.llm.byte_bpe import BytePairEncoding
from carelake.llm.columns import with_struct_fields
from carelake.llm.pretokenizer import Pretokenizer
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.conftest import SPLIT_PATTERN, make_tiktoken_encoding
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def encoding(tokenizer_dir) -> BytePairEncoding:
    return queries.byte_pair_encoding(tokenizer_dir)


def encode_texts(encoding: BytePairEncoding, texts: list[str]) -> list[list[int]]:
    tokens = encoding.encode_texts(pa.array(texts, pa.string()))
    return [ids.tolist() for ids in np.split(tokens.ids, np.cumsum(tokens.counts)[:-1])]


def test_pretokenizer_matches_split_pattern_on_all_short_texts():
    texts = [
        "".join(text)
        for size in range(6)
        for text in product(" \n'srelé7!", repeat=size)
    ]
    array = pa.array(texts)
    pieces = to_binary_array(
        get_string_buffers(array)[0], Pretokenizer().piece_offsets(array)
    ).cast(pa.large_string())
    split = regex.compile(SPLIT_PATTERN).findall
    assert pieces.to_pylist() == [piece for text in texts for piece in split(text)]


def test_code_point_classes_match_tiktoken():
    ranks = {bytes([value]): value for value in range(256)}
    merges = (bytes([prefix, value]) for prefix in b"a1!" for value in range(256))
    ranks |= {token: rank for rank, token in enumerate(merges, 256)}
    reference = make_tiktoken_encoding(ranks)
    # The skipped Unicode planes are unassigned or reserved for private use.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{prefix}{chr(code_point)}\n" for code_point in code_points)
        for prefix in "a1!"
    ]
    assert encode_texts(BytePairEncoding(ranks), texts) == list(
        map(reference.encode_ordinary, texts)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("aab 'sl\n") | st.text("ing", min_size=120), min_size=1
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(encoding, library_encoding, texts):
    assert encode_texts(encoding, texts) == list(
        map(library_encoding.encode_ordinary, texts)
    )


def test_edge_case_rows_round_trip_with_offsets(spark, encoding, library_encoding):
    rows = edge_case_rows()
    input_df = with_conflicting_columns(documents(spark, rows), "ids", "N_TOKENS")

    encoded_df = with_struct_fields(input_df, encoding.encode("text", round_trip=True))

    def make_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = library_encoding.encode_ordinary(text)
        offsets = list(
            accumulate(map(len, library_encoding.decode_tokens_bytes(ids)), initial=0)
        )
        return doc_id, len(ids), ids, offsets[:-1], text.encode(), text.encode()

    assert_same_rows(
        encoded_df.select(
            "doc_id", "n_tokens", "ids", "offsets", "decoded", encoding.decode("ids")
        ),
        [make_expected_row(doc_id, text or "") for doc_id, text in rows],
    )


def test_unknown_ids_decode_to_null(spark, encoding, library_encoding):
    id_lists = [
        None,
        [],
        [-1],
        [5, None],
        [10**6],
        library_encoding.encode_ordinary("très bien"),
    ]
    input_df = make_df(spark, enumerate(id_lists), "row long, ids array<int>").coalesce(
        1
    )
    expected = [None, b"", None, None, None, "très bien".encode()]
    assert_same_rows(
        input_df.select("row", encoding.decode("ids")), enumerate(expected)
    )


def test_invalid_utf8_becomes_replacement_character(spark, encoding):
    # The invalid byte is synthetic test data.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    (tokens,) = invalid_df.select(encoding.encode("text", round_trip=True)).first()
    assert tokens.decoded == "a�b".encode()


def test_round_trip_query_matches_tiktoken_on_full_table(
    spark, data_dir, library_encoding
):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(library_encoding.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        queries.byte_pair_round_trip(spark, data_dir),
        [make_expected_row(*r) for r in rows],
    )


def test_empty_table(spark, encoding):
    assert documents(spark, []).select(encoding.encode("text")).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding({b"a": 0})


def test_cache_reuses_results_until_capacity_is_exceeded():
    computed_keys = []
    cache = BoundedCache(capacity=2)

    def double_keys(keys: list[int]) -> list[int]:
        computed_keys.append(keys)
        return [2 * key for key in keys]

    lookups = [[1, 2], [2, 3], [1]]
    assert [cache.results(keys, double_keys) for keys in lookups] == [
        [2, 4],
        [4, 6],
        [2],
    ]
    assert computed_keys == [[1, 2], [3], [1]]
