"""Test word and repetition metrics against a brute-force reference, and compression ratio bounds."""

import base64
import random
import re
import string
from collections import Counter

import pytest
import zstandard

from carelake.llm import queries
from carelake.llm.quality_rules import QualityRules, apply_quality_rules
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str | None) -> tuple:
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def collect_reject_reasons(
    spark, texts, rules: QualityRules = QualityRules()
) -> list[str | None]:
    result_rows = (
        apply_quality_rules(documents(spark, enumerate(texts)), rules)
        .sort("doc_id")
        .collect()
    )
    assert all(row.kept == (row.reject_reason is None) for row in result_rows)
    return [row.reject_reason for row in result_rows]


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (200 + n, "".join(rng.choices("aab  \n\r|", k=n))) for n in range(300)
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "kept", "n_words")

    result_df = apply_quality_rules(input_df)

    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert result_df.filter("kept AND base_failed OR count != 'extra'").isEmpty()


def test_query_keeps_high_quality_documents_in_full_table(spark, data_dir):
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.quality_rule_verdicts(spark, data_dir)

    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    labelled_df = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


def test_prose_of_any_length_is_kept(spark):
    texts = [
        generate_text(n_words, n_words) for n_words in (10, 20, 50, 200, 1000, 20_000)
    ] + [VERY_LONG_TEXT]
    assert collect_reject_reasons(spark, texts) == [None] * len(texts)


def test_each_rule_violation_reports_its_reject_reason(spark):
    # The encoded data and the table are synthetic test data.
    noise = base64.encodebytes(random.Random(0).randbytes(9000)).decode()
    table_text = " ".join(
        f"row{n} 00000000000000000000000000000000" for n in range(400)
    )
    expected_reasons = {
        None: "too_short",
        generate_text(1, 9): "too_short",
        f"{generate_text(1, 20)} " * 2: "repeated_words",
        table_text: "repetitive",
        noise: "incompressible",
        f"{noise} {table_text} {generate_text(1, 500)}": "odd_chunks",
    }
    assert collect_reject_reasons(spark, expected_reasons) == list(
        expected_reasons.values()
    )


@pytest.mark.parametrize("size", [256, 384, 512, 800, 1000, 1500, 2048])
def test_rejects_short_noise_and_keeps_prose_of_same_length(spark, size):
    # The noise is synthetic test data.
    rng = random.Random(size)
    alphanumeric = string.ascii_letters + string.digits
    noise = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 10))) for _ in range(size)
        )
        for alphabet in (alphanumeric, alphanumeric + string.punctuation)
    ]
    noise.append(
        " ".join(base64.b64encode(rng.randbytes(15)).decode() for _ in range(size))
    )
    texts = [text[:size] for text in (*noise, generate_text(size, size))]
    assert collect_reject_reasons(spark, texts) == ["incompressible"] * 3 + [None]


def test_non_ascii_allowance_keeps_short_cjk_prose(spark):
    # The notice is synthetic test data.
    notice = (
        "图书馆 将于 下周 开始 维修， 期间 阅览室 暂停 开放。 读者 可以 通过 网络 预约 借书， "
        "并 在 东门 服务台 领取。 工程 预计 持续 两个月， 完成 后 会 增加 座位 和 照明 设备， "
        "感谢 各位 居民 的 理解 与 支持。"
    )
    assert collect_reject_reasons(spark, [notice]) == [None]
    strict_rules = QualityRules(non_ascii_allowance=((1, 0.0),))
    assert collect_reject_reasons(spark, [notice], strict_rules) == ["incompressible"]


def test_values_exactly_at_threshold_pass(spark):
    wrap_in_repeated_ngram = "a b c d e {} a b c d e".format
    assert collect_reject_reasons(
        spark,
        [
            wrap_in_repeated_ngram(generate_text(1, 40)),
            wrap_in_repeated_ngram(generate_text(1, 39)),
        ],
    ) == [None, "repeated_words"]

    text = generate_text(2)
    ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    assert collect_reject_reasons(
        spark, [text], QualityRules(bands=((1, ratio, ratio),))
    ) == [None]


def test_limits_are_interpolated_on_log_length():
    lower_bounds, upper_bounds = QualityRules(
        bands=((10, 0.4, 1.0), (1000, 0.2, 0.6))
    ).limits([0, 100, 10**9])
    assert (list(lower_bounds), list(upper_bounds)) == (
        pytest.approx([0.4, 0.3, 0.2]),
        pytest.approx([1.0, 0.8, 0.6]),
    )


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
