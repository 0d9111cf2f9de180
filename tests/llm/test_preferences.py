"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

import pytest

from carelake.llm.preferences import ChatTemplate, format_preferences
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import VERY_LONG_TEXT, with_conflicting_columns

PLAIN_TEMPLATE = ChatTemplate(
    before_role="", after_role=": ", end_of_turn="$", trained_roles=("bot",)
)


def make_turns_df(spark, **rows_by_side):
    rows = [(side, *row) for side, rows in rows_by_side.items() for row in rows]
    return make_df(
        spark, rows, "side string, conv_id long, turn long, role string, text string"
    )


def get_masked_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_formats_prompt_responses_and_loss_masks(spark):
    shared_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Thanks"),
        (1, 5, "assistant", "Bye"),
    ]
    rejected = [(1, 3, "assistant", "5"), (1, 4, "user", "Thanks")]

    pairs_df = format_preferences(
        make_turns_df(
            spark, chosen=chosen + shared_turns, rejected=shared_turns + rejected
        )
    )

    (pair,) = pairs_df.collect()
    assert (pair.part, pair.n_shared_turns) == (0, 3)
    assert pair.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert pair.rejected == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert get_masked_spans(pair, "chosen") == ["4 😀<|im_end|>", "Bye<|im_end|>"]
    assert get_masked_spans(pair, "rejected") == ["5<|im_end|>"]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_random_pairs_match_reference_regardless_of_part_size(spark, turns_per_part):
    rng = random.Random(0)

    def generate_conversation() -> list[tuple]:
        texts = rng.choices(["a", "bé"], [9, 1], k=rng.randint(1, 9))
        return [(n, ("me", "bot")[n % 2], text) for n, text in enumerate(texts)]

    def render_turns(turns: list[tuple]) -> str:
        return "".join(f"{role}: {text}$\n" for _, role, text in turns)

    pairs = {
        conv_id: (generate_conversation(), generate_conversation())
        for conv_id in [None, *range(150)]
    }
    side_rows = (
        [(n, *turn) for n, pair in pairs.items() for turn in pair[side]]
        for side in (0, 1)
    )
    input_df = make_turns_df(spark, **dict(zip(("chosen", "rejected"), side_rows)))
    rows = (
        format_preferences(input_df, PLAIN_TEMPLATE, turns_per_part)
        .sort("part")
        .collect()
    )

    for conv_id, pair in pairs.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert sum(row.n_shared_turns for row in parts) == prefix_length
        assert "".join(row.prompt for row in parts) == render_turns(
            pair[0][:prefix_length]
        )
        for side, turns in zip(("chosen", "rejected"), pair):
            assert "".join(row[side] for row in parts) == render_turns(
                turns[prefix_length:]
            )
            expected_spans = [
                f"{text}$" for _, role, text in turns[prefix_length:] if role == "bot"
            ]
            assert [
                span for row in parts for span in get_masked_spans(row, side)
            ] == expected_spans


def test_handles_edge_case_rows(spark):
    shared_turns = [
        (1, 0, "me", "same"),
        (2, 0, "me", VERY_LONG_TEXT),
        (2, None, None, None),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (2, 1, "bot", "b"),
        (2, 1, "bot", "a"),
        (3, 0, "bot", ""),
    ]
    input_df = make_turns_df(
        spark,
        chosen=chosen,
        rejected=[*shared_turns, (4, 0, "me", "x")],
        tie=[(5, 0, "", "")],
    )

    pairs_df = format_preferences(
        with_conflicting_columns(input_df, "chosen", "pair", "part"), PLAIN_TEMPLATE
    )

    assert_same_rows(
        pairs_df.select("conv_id", "prompt", "chosen", "chosen_mask", "rejected"),
        [
            (1, "me: same$\n", "", [], ""),
            (
                2,
                f": $\nme: {VERY_LONG_TEXT}$\n",
                "bot: a$\nbot: b$\n",
                [(5, 7), (13, 15)],
                "",
            ),
            (3, "", "bot: $\n", [(5, 6)], ""),
            (4, "", "", [], "me: x$\n"),
        ],
    )
    assert collect_rows(format_preferences(make_turns_df(spark))) == []


def test_physical_plan_has_no_python_udfs(spark, capsys):
    format_preferences(make_turns_df(spark, chosen=[(1, 0, "user", "Hi")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
