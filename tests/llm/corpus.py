"""Builders for small test corpora. All texts, pages and conversations are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu an er in on st".split()
_COMMON_WORDS = "the of and to in is that".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate seeded random text with roughly the lexical diversity of natural language."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two\nwords ",
    "İstanbul ẞ ÉTÉ no break\x85here\x1c \x00 nul",
    "漢字だけの文章。 😀👍🏽 é ٣٤ Ⅻ",
    "it's we'll they'RE 'd ''s  'll\n'v #*$%&|<>",
    "x" * 5000,
]
# Exceeds the chunk size that tasks use to process rows.
VERY_LONG_TEXT = generate_text(99, 190_000)


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    duplicates = [
        (100, generate_text(1)),
        (100, generate_text(1)),
        (101, generate_text(2)),
        (101, generate_text(3)),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT]),
        *duplicates,
        (None, generate_text(2)),
        (None, generate_text(4)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "item_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus internal-name collisions, a name needing escaping and a map."""
    names = (*names, "id", "key", "count", "label", "a.b`c")
    extra_columns = {name: lit("extra") for name in names}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})
