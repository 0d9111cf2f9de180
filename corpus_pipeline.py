"""Five-stage pipeline from raw documents to training tokens. Part of `carelake.llm`.

Each stage takes a Spark session, the previous stage's output, and the data directory. The four
filter stages return whole rows, so every column passes through unchanged, regardless of its name.
They evaluate each row on its own text, even if its id is null or duplicated, and treat null text
as an empty string. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelake.llm.columns import sanitize_text, with_struct_fields
from carelake.llm.decontamination import drop_contaminated
from carelake.llm.quality_classifier import QUALITY_THRESHOLD
from carelake.llm.quality_rules import quality_signals
from carelake.llm.queries import byte_pair_encoding, quality_model, read_table
from carelake.llm.simhash import drop_near_duplicates
from carelake.session import session_builder
from carelake.sources.scratch import materialize, new_scratch_path, staging


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that pass a quality classifier trained on the labelled data in `sf_dir`."""
    return docs.filter(
        quality_model(spark, sf_dir).probabilities("text")[1] >= QUALITY_THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, or contain no words."""
    return docs.filter(quality_signals("text").kept)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, token `ids` and a `lossless` round-trip flag."""
    tokens = byte_pair_encoding().encode("text", round_trip=True)
    is_lossless = col("decoded") == sanitize_text("text").cast("binary")
    encoded_df = with_struct_fields(docs.select("doc_id", "text"), tokens)
    return encoded_df.select("doc_id", "n_tokens", "ids", is_lossless.alias("lossless"))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokens written to `output`.

    `output` must be a new directory and defaults to a path in the session's shared scratch
    directory. Intermediate results are materialized in that scratch directory as Parquet, so
    losing an executor reruns only its own tasks. They are deleted when the run ends.
    """
    output = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with staging(spark):
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def main() -> None:
    parser = ArgumentParser(
        description="Filter, de-duplicate and tokenize a folder's documents."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    tokens_df = run(session_builder().getOrCreate(), args.data_dir, args.output)
    doc_count, token_count = tokens_df.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(f"{doc_count} documents, {token_count} tokens")


if __name__ == "__main__":
    main()
