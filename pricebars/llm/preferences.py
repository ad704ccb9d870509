"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, which comes with a character-level loss mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pricebars.operators.joins import lookup_join
from pricebars.operators.series import Series, with_rank
from pricebars.sources.scratch import materialize
from pricebars.validation import require_columns

SIDES = ("chosen", "rejected")

_SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    Each turn is rendered as ``before_role``, role, ``after_role``, text, ``stop``, ``separator``.
    The loss covers the text and ``stop`` of turns whose role is in ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    stop: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.stop + self.separator)
        rendered = transform(
            turns, lambda turn: concat(self._header(turn), turn.text, suffix)
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of ``render(turns)`` as 0-based, end-exclusive character spans."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self._header(turn))
            end = start + length(turn.text) + len(self.stop)
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), appended).otherwise(
                acc.spans
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = struct(lit(0), array()).cast(f"struct<length: int, spans: {_SPANS}>")
        return aggregate(turns, initial, add_turn).spans

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id, side, turn, role, text`` into one training example per pair.

    ``side`` is ``chosen`` or ``rejected``. The result has ``conv_id``, ``part``, ``prompt_turns``,
    ``prompt``, and each side's completion and ``<side>_mask``. ``turn`` is only used for ordering;
    turns are compared by role and text. Identical conversations go entirely into the prompt, and a
    missing side has an empty completion.

    Long conversations are split into one row per ``part`` of ``turns_per_part`` turns, so no task
    has to hold an oversized conversation. Concatenating the parts in order restores the full texts.
    A typical pair fits in one row.

    Rows with a null id or an unknown side are dropped. A null turn number sorts first, a null role
    becomes ``unknown`` and a null text becomes empty. Duplicate rows are removed; distinct rows
    with the same turn number are all kept, ordered by role and a hash of the text. Other columns
    are ignored, and empty input produces an empty result.
    """
    require_columns(turns, ["conv_id", "side", "turn", "role", "text"])
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}")
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    valid_turns = turns.filter(
        col("conv_id").isNotNull() & col("side").isin(*SIDES)
    ).select(
        "conv_id",
        "side",
        struct("turn", role.alias("role"), md5(text).alias("tie_break")).alias("order"),
        struct(role.alias("role"), text.alias("text")).alias("content"),
    )

    # Only long pairs need their turns ranked and a lookup of the first part where the sides differ.
    long_pairs = (
        valid_turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    long_ids = materialize(long_pairs.select("conv_id"), "long-pairs")
    short_df = lookup_join(valid_turns, long_ids, ["conv_id"], "left_anti").withColumn(
        "part", lit(0)
    )
    long_df = _split_into_parts(
        lookup_join(valid_turns, long_ids, ["conv_id"], "left_semi"), turns_per_part
    )
    first_divergence = (
        _compare_sides(long_df)
        .filter("forks")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    parts = _compare_sides(short_df.unionByName(long_df))
    parts = lookup_join(
        parts, materialize(first_divergence, "forks"), ["conv_id"], "left", ["part"]
    )
    prompt_turns = when(col("fork") < col("part"), 0).otherwise(col("shared"))

    completions = []
    for side in SIDES:
        completion_turns = F.slice(side, col("prompt_turns") + 1, size(side))
        completions.append(template.render(completion_turns).alias(side))
        completions.append(template.mask(completion_turns).alias(f"{side}_mask"))
    prompt = template.render(F.slice(SIDES[0], 1, col("prompt_turns"))).alias("prompt")
    return parts.withColumn("prompt_turns", prompt_turns).select(
        "conv_id", "part", "prompt_turns", prompt, *completions
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    series = Series(("conv_id", "side"), ("order",))
    ranked = with_rank(
        materialize(df.distinct(), "long-turns"), series, "rank", "turns"
    )
    part = call_function("div", col("rank") - 1, lit(turns_per_part))
    return ranked.select(*df.columns, part.alias("part"))


def _compare_sides(df: DataFrame) -> DataFrame:
    """Collect and compare the turns of both sides for each part.

    ``shared`` is the length of their common prefix, and ``forks`` is true if they diverge.
    """
    turn = struct("order", "content")
    sides = (
        sort_array(collect_set(when(col("side") == side, turn))).content.alias(side)
        for side in SIDES
    )
    matches = array_append(zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False)
    return (
        df.groupBy("conv_id", "part")
        .agg(*sides)
        .withColumn("shared", (array_position(matches, False) - 1).cast("int"))
        .withColumn("forks", col("shared") < greatest(*map(size, SIDES)))
    )
