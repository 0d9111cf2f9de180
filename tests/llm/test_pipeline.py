"""Tests for the corpus pipeline, from raw documents to tokens."""

import pytest

import corpus_pipeline
from carelake.llm import queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_quality_rules import reference_metrics
from tests.llm.test_simhash import reference_groups

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "n_words",
    "component_id",
    "contaminated",
    "ids",
)


@pytest.fixture(scope="module")
def small_folder(test_data) -> str:
    return str(test_data / "sf0.001")


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, monkeypatch, library_encoding
):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(dict(collect_rows(docs, "doc_id", "text")))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    tokens_df = corpus_pipeline.run(spark, data_dir)

    raw, after_classifier, after_rules, deduplicated, decontaminated = stage_inputs
    assert (
        len(raw)
        > len(after_classifier)
        > len(after_rules)
        > len(deduplicated)
        > len(decontaminated)
    )
    labels = collect_rows(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "quality"
    )
    assert (
        sum((doc_id in after_classifier) != quality for doc_id, quality in labels) <= 2
    )
    assert set(after_rules) == {
        doc_id
        for doc_id, text in after_classifier.items()
        if not reference_metrics(text)[-1]
    }
    assert set(deduplicated) == {
        group_id for *_, group_id in reference_groups(list(after_rules.items()))
    }
    reference_rows = reference_contamination(
        f"{data_dir}/documents.parquet", f"{data_dir}/benchmark.parquet"
    )
    assert set(decontaminated) == set(deduplicated) - {
        doc_id for doc_id, *_, contaminated in reference_rows if contaminated
    }
    assert_same_rows(
        tokens_df.select("doc_id", "ids", "lossless"),
        [
            (doc_id, library_encoding.encode_ordinary(text), True)
            for doc_id, text in decontaminated.items()
        ],
    )


@pytest.mark.parametrize(
    "stage, fewest, most",
    [
        (corpus_pipeline.filter_by_classifier, 7, 17),
        (corpus_pipeline.filter_by_rules, 7, 7),
        (corpus_pipeline.deduplicate, 12, 12),
        (corpus_pipeline.decontaminate, 17, 17),
    ],
)
def test_filter_preserves_schema_and_values_of_edge_case_rows(
    spark, small_folder, stage, fewest, most
):
    input_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), *CONFLICTING_COLUMNS
    )

    result_df = stage(spark, input_df, small_folder)

    result_rows = result_df.collect()
    input_rows = input_df.collect()
    assert result_df.dtypes == input_df.dtypes and all(
        row in input_rows for row in result_rows
    )
    assert fewest <= len(result_rows) <= most


def test_tokenize_returns_one_row_per_edge_case_row(spark, small_folder):
    input_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), *CONFLICTING_COLUMNS
    )
    tokens_df = corpus_pipeline.tokenize(spark, input_df, small_folder)
    expected = [(doc_id, bool(text), True) for doc_id, text in edge_case_rows()]
    assert_same_rows(
        tokens_df.selectExpr("doc_id", "n_tokens > 0", "lossless"), expected
    )


def test_empty_input_produces_empty_output(spark, small_folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_folder).collect() == []
