"""Format preference pairs as a prompt and two loss-masked completions, using native expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from carelake.llm.columns import sanitize_text
from carelake.operators.projection import with_computed_once
from carelake.operators.skew import Lookup

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat turn format, ChatML by default. Loss is computed on turns from `trained_roles`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of structs with `role` and `text` fields as a single string."""

        def render_turn(turn: Column) -> Column:
            header = concat(lit(self.before_role), turn.role, lit(self.after_role))
            return concat(header, turn.text, lit(self.end_of_turn + self.after_turn))

        return array_join(transform(turns, render_turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the (start, end) span of each trained turn's text and end-of-turn marker.

        Offsets are zero-based and measured in code points.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.at
                + len(self.before_role)
                + length(turn.role)
                + len(self.after_role)
            )
            end = start + length(turn.text) + len(self.end_of_turn)
            span = struct(start.alias("start"), end.alias("end"))
            is_trained = turn.role.isin(*self.trained_roles)
            spans = when(is_trained, array_append(acc.spans, span)).otherwise(acc.spans)
            return struct(
                (end + len(self.after_turn)).alias("at"), spans.alias("spans")
            )

        initial = "struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
        return aggregate(turns, expr(initial), accumulate_spans).spans


def format_preferences(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    id: str = "conv_id",
) -> DataFrame:
    """Build preference pairs from rows with an id, `side`, `turn`, `role` and `text`.

    `side` is "chosen" or "rejected". The common prefix of the two conversations (`n_shared_turns`
    turns with matching number, role and text) is rendered once as the `prompt`. The remaining turns
    form the `chosen` and `rejected` completions, each with a `_mask` column of loss spans. The
    prompt followed by a completion reproduces that conversation.

    A pair is normally a single row with `part` 0. Turns numbered `turns_per_part` or higher go into
    additional parts, so no task has to hold an arbitrarily long conversation. Concatenate each
    column across parts to reconstruct the full pair.

    Identical conversations have empty completions. If one side is missing, the whole other side
    becomes its completion. Null roles and texts are treated as empty, null turn numbers sort first,
    and a null id is a valid key. Rows are deduplicated, and ties on turn number are broken by role
    and text. Rows with any other `side` are ignored.
    """
    part = expr(f"greatest(turn, 0) DIV {turns_per_part:d}").alias("part")
    turn = struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    pair_key = struct(col(id).alias("id")).alias("pair")
    valid_rows = conversations.filter(col("side").isin(*_SIDES))
    turns = valid_rows.select(pair_key, part, "side", turn.alias("turn"))
    turn_matches = array_append(zip_with(*_SIDES, lambda a, b: a.eqNullSafe(b)), False)
    prefix_length = array_position(turn_matches, False).cast("int") - 1
    n_shared = when(col("part") > col("forks_in"), 0).otherwise(prefix_length)
    parts = with_computed_once(
        _find_divergent_parts(turns).attach_to(_group_turns_by_part(turns), "left"),
        "shared",
        n_shared,
    )

    def build_completion_columns(side: str) -> list[Column]:
        suffix = F.slice(side, col("shared") + 1, size(side))
        return [
            template.render(suffix).alias(side),
            template.loss_mask(suffix).alias(f"{side}_mask"),
        ]

    return parts.select(
        col("pair.id").alias(id),
        "part",
        col("shared").alias("n_shared_turns"),
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *build_completion_columns("chosen"),
        *build_completion_columns("rejected"),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    def collect_sorted_turns(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, col("turn")))).alias(
            side
        )

    return turns.groupBy("pair", "part").agg(*map(collect_sorted_turns, _SIDES))


def _find_divergent_parts(turns: DataFrame) -> Lookup:
    """Find the first part where the two sides differ, only for pairs that extend past part 0."""
    multipart_pairs = Lookup(
        turns.filter(col("part") > 0).select("pair").distinct(), "pair"
    )
    divergent_parts = _group_turns_by_part(multipart_pairs.attach_to(turns)).filter(
        "chosen != rejected"
    )
    return Lookup(
        divergent_parts.groupBy("pair").agg(F.min("part").alias("forks_in")), "pair"
    )
