"""Test unigram token counts against the `tokenizers` and `sentencepiece` libraries."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from carelake.llm import queries
from carelake.llm.token_counts import (
    SPACE_MARK,
    UnigramCounter,
    mark_spaces,
    with_token_counts,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Appending these bytes to a serialised SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"
SHORT_PIECES = st.from_regex(SPACE_MARK + "{0,2}[abé]{1,3}", fullmatch=True)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return tokenizer_dir / queries.PIECE_MODEL


@pytest.fixture(scope="module")
def library_count(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.vocab_size())
    ]
    unigram = Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: len(unigram.tokenize(mark_spaces(text or "")))


def counts(counter: UnigramCounter, *texts: str) -> list[int]:
    return counter.count_texts(pa.array(texts, pa.string())).to_pylist()


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {
        SPACE_MARK: -1,
        "a": -1,
        "b": -9,
        "c": -1,
        "bc": -1,
        f"{SPACE_MARK}ab": -2,
    }
    assert counts(UnigramCounter(scores), "abc") == [3]
    assert counts(UnigramCounter(scores | {"c": -0.5}), "abc") == [2]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(SHORT_PIECES, st.integers(-3, -1)),
    st.lists(st.text("aabé ?", max_size=14), min_size=1, max_size=8),
    st.booleans(),
)
def test_counts_match_tokenizers_on_small_vocabularies_with_ties_and_unknown_tokens(
    pieces, texts, byte_fallback
):
    scores = pieces | {SPACE_MARK: -2, 2 * SPACE_MARK: -3}
    special_tokens = ["<unk>", *(f"<0x{value:02X}>" for value in range(256))]
    reference_tokenizer = Unigram(
        [*((token, 0) for token in special_tokens), *scores.items()], 0, byte_fallback
    )
    expected = [len(reference_tokenizer.tokenize(mark_spaces(text))) for text in texts]
    assert counts(UnigramCounter(scores, byte_fallback), *texts) == expected


def test_counts_match_sentencepiece_best_path(model_file):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = [generate_text(seed, 12) for seed in range(200)]
    expected = [
        len(reference_tokenizer.nbest_encode(text, nbest_size=2)[0]) for text in texts
    ]
    assert counts(UnigramCounter.from_sentencepiece(model_file), *texts) == expected


def test_handles_edge_cases_and_empty_input(spark, model_file, library_count):
    rows = edge_case_rows()
    counter = UnigramCounter.from_sentencepiece(model_file)
    result_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), counter
    )

    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", "n_tokens"), expected)
    assert with_token_counts(documents(spark, []), counter).collect() == []


def test_query_matches_reference_on_full_table(spark, data_dir, library_count):
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert_same_rows(queries.unigram_token_counts(spark, data_dir), expected)


def test_rejects_pieces_that_span_word_boundaries():
    with pytest.raises(ValueError, match="space mark"):
        UnigramCounter({SPACE_MARK: -1, f"of{SPACE_MARK}the": -1})
