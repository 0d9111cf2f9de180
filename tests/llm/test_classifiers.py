"""Tests for the quality and toxicity models: held-out accuracy, numerics and label leakage."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from carelake.llm import quality_classifier, queries
from carelake.llm.quality_classifier import (
    SubwordClassifier,
    SubwordSettings,
    score_quality,
)
from carelake.llm.toxicity import (
    FtrlOptimizer,
    FtrlSettings,
    ToxicityModel,
    score_toxicity,
)
from carelake.llm.training import SampleLimits, fit_on_sample, in_fold
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FAST_TRAINING_SETTINGS = SubwordSettings(steps=400, buckets=2**14)


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, mark int")


def train_quality(docs, marks, settings=FAST_TRAINING_SETTINGS):
    return SubwordClassifier.train(docs, marks, "mark", settings)


def train_toxicity(docs, marks):
    return ToxicityModel.train(docs, marks, "mark")


def collect_scores(spark, score_fn, model, *texts: str | None) -> list[float]:
    scored_df = score_fn(documents(spark, enumerate(texts)), model)
    return [value for _, value in sorted(collect_rows(scored_df, "doc_id", "score"))]


PARAMETRIZE_MODELS = pytest.mark.parametrize(
    "train, score", [(train_quality, score_quality), (train_toxicity, score_toxicity)]
)
PARAMETRIZE_QUERIES = pytest.mark.parametrize(
    "query, label, folds, fold, threshold",
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)


@PARAMETRIZE_QUERIES
def test_held_out_accuracy(spark, test_data, query, label, folds, fold, threshold):
    sf_dir = str(test_data / "sf0.1")
    scored = query(spark, sf_dir).toPandas()

    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert list(scored.predicted) == list(scored.score >= threshold)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        queries.read_table(spark, sf_dir, "labels").toPandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(held_out[label]).mean().min() > 0.85
    )


@PARAMETRIZE_QUERIES
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, test_data, tmp_path, query, label, folds, fold, threshold
):
    sf_dir = str(test_data / "sf0.001")
    flipped_label = when(in_fold("doc_id", folds, fold), 1 - col(label)).otherwise(
        col(label)
    )
    modified_tables = {
        "labels": queries.read_table(spark, sf_dir, "labels").withColumn(
            label, flipped_label
        ),
        "documents": queries.read_table(spark, sf_dir, "documents").select(
            "doc_id", "text"
        ),
    }
    for name, df in modified_tables.items():
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sf_dir))


@PARAMETRIZE_MODELS
def test_handles_edge_case_rows_and_labels(spark, train, score):
    rows = edge_case_rows()
    label_rows = [(n, n % 2) for n in range(10)] * 2 + [
        (100, 0),
        (100, 1),
        (101, None),
        (None, 1),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "score", "predicted", "mark"
    )

    model = train(input_df, labels(spark, [*label_rows, (101, 7), (999, 1)]))

    scored = collect_rows(score(input_df, model), "text", "score", "predicted")
    assert len(scored) == len(rows) and all(
        0 <= s <= 1 and p in (0, 1) for _, s, p in scored
    )
    text_scores = {((text or "").strip(), round(value, 9)) for text, value, _ in scored}
    assert len(text_scores) == len(dict(text_scores))
    assert score(documents(spark, []), model).collect() == []


@PARAMETRIZE_MODELS
def test_empty_training_set_scores_one_half(spark, train, score):
    model = train(documents(spark, []), labels(spark, [(1, 1)]))
    assert collect_scores(spark, score, model, "some words", None) == [0.5, 0.5]


def test_sample_is_bounded_and_reweighted_to_class_proportions(spark):
    docs_df = documents(
        spark, [(n, f"{n:010d}") for n in range(1000)] + [(0, "z" * 10)] * 500
    )
    labels_df = labels(spark, [(n, int(n < 100)) for n in range(1000)])

    def draw_sample(limits: SampleLimits) -> dict:
        return fit_on_sample(
            docs_df, labels_df, 2, limits, lambda s: {"y": s.labels, "w": s.weights}
        )

    row_limited = draw_sample(SampleLimits(rows_per_class=50, text_bytes=10**6))
    assert list(np.bincount(row_limited["y"])) == [50, 50]
    assert list(np.bincount(row_limited["y"], row_limited["w"])) == pytest.approx(
        [90, 10]
    )
    assert len(draw_sample(SampleLimits(rows_per_class=50, text_bytes=305))["y"]) == 30


def test_multiclass_subword_model_generalizes_to_unseen_words(spark):
    def text(seed: int) -> str:
        return " ".join(
            word + ("", "ový", "ische")[seed % 3]
            for word in generate_text(seed, 20).split()
        )

    settings = SubwordSettings(classes=3, steps=400, buckets=2**14)
    train_df = documents(spark, [(n, text(n)) for n in range(60)])
    model = train_quality(
        train_df, labels(spark, [(n, n % 3) for n in range(60)]), settings
    )
    test_df = documents(spark, [(n, text(n)) for n in range(60, 90)]).coalesce(1)

    for doc_id, text, probabilities in collect_rows(
        test_df, "doc_id", "text", model.probabilities("text")
    ):
        buckets, feature_weights = quality_classifier._Features(
            pa.array([text]), settings
        ).shares()
        exp_logits = np.exp(
            feature_weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-5)
        assert np.argmax(probabilities) == doc_id % 3


def test_sparse_model_detects_skip_gram_at_any_position(spark):
    # "Zorp ... blat" is a placeholder for a toxic phrase; the reverse order is non-toxic.
    def make_text(seed: int, toxic: int) -> str:
        first, second = ("zorp", "blat") if toxic else ("blat", "zorp")
        return f"{generate_text(seed, 30)} {first} filler{seed} {second} {generate_text(-seed - 1000, 5)}"

    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    train_df = documents(spark, [(n, make_text(n, toxic)) for n, toxic in label_rows])
    model = train_toxicity(train_df, labels(spark, label_rows))

    texts = [
        f"{VERY_LONG_TEXT} «ZORP, new Blat!»",
        VERY_LONG_TEXT,
        "blat new zorp",
        "zorp blat",
    ]
    assert [s > 0.5 for s in collect_scores(spark, score_toxicity, model, *texts)] == [
        1,
        0,
        0,
        0,
    ]
    assert len(model.weights) < 20


def test_ftrl_optimizer_matches_published_update_rule():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.4, l2=0.3)
    optimizer = FtrlOptimizer(6, settings)
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i: int) -> float:
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            -(z[i] - math.copysign(settings.l1, z[i])) / denominator
            if abs(z[i]) > settings.l1
            else 0
        )

    rng = np.random.default_rng(0)
    for _ in range(200):
        active_features = rng.choice(6, 3, replace=False)
        label = int(0 in active_features)
        gradient = (
            1 / (1 + math.exp(-sum(map(reference_weight, active_features)))) - label
        )
        for i in active_features:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / settings.alpha
            z[i], n[i] = (
                z[i] + gradient - sigma * reference_weight(i),
                n[i] + gradient**2,
            )
        optimizer.learn(active_features, label, importance=1.0)
    assert list(optimizer.weights()) == pytest.approx(
        list(map(reference_weight, range(6)))
    )
