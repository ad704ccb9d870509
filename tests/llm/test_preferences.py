"""Tests for preference pair formatting, using synthetic chat turns."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from pricebars.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.samples import (
    random_edge_case_text,
    make_df,
    sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ".", " ")


def pair(conv_id, chosen, rejected):
    return [
        (conv_id, side, turn_index, *turn)
        for side, turns in zip(SIDES, (chosen, rejected))
        for turn_index, turn in enumerate(turns)
    ]


def test_renders_common_prefix_once_as_prompt(spark):
    prompt = [("system", "Be brief"), ("user", "2+2?")]
    rows = pair(
        7, [*prompt, ("assistant", "4")], [*prompt, ("assistant", "5"), ("user", "No")]
    )
    (actual,) = format_preferences(make_df(spark, rows, SCHEMA)).collect()
    assert actual == (
        7,
        0,
        2,
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n",
        "<|im_start|>assistant\n4<|im_end|>\n",
        [(22, 33)],
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo<|im_end|>\n",
        [(22, 33)],
    )


@pytest.mark.parametrize("turns_per_part", [1_024, 4])
def test_random_pairs_match_python_reference(spark, either_limits, turns_per_part):
    rng = random.Random(1)

    def make_turns(count):
        return [
            (rng.choice(["user", "assistant"]), random_edge_case_text(rng, 2))
            for _ in range(count)
        ]

    def render_turns(turns):
        return "".join(f"[{role}]{text}. " for role, text in turns)

    rows, expected = [], {}
    for conv_id in range(60):
        prefix, suffix = make_turns(
            rng.choice([1, 3, 4, 9, 2_000 * (conv_id == 0)])
        ), make_turns(conv_id % 9 + 1)
        sides = [prefix + make_turns(rng.randrange(3)) + suffix for _ in SIDES]
        rows += pair(conv_id, *sides)
        prompt_length = len(commonprefix(sides))
        expected[conv_id] = [render_turns(sides[0][:prompt_length])]
        for completion in (side[prompt_length:] for side in sides):
            assistant_text = "".join(
                f"{text}." for role, text in completion if role == "assistant"
            )
            expected[conv_id] += [render_turns(completion), assistant_text]
    rng.shuffle(rows)

    actual = defaultdict(lambda: [""] * 5)
    parts_df = format_preferences(
        make_df(spark, rows, SCHEMA), PLAIN_TEMPLATE, turns_per_part
    )
    for row in parts_df.orderBy("part").collect():
        assert row.prompt_turns <= turns_per_part
        texts = [row.prompt]
        for side in SIDES:
            texts += [
                row[side],
                "".join(row[side][start:end] for start, end in row[f"{side}_mask"]),
            ]
        actual[row.conv_id] = [
            acc + text for acc, text in zip(actual[row.conv_id], texts)
        ]
    assert actual == expected


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    greeting = [("user", "hi")]
    rows = [
        *pair(0, greeting, greeting) * 3,
        *pair(1, greeting, []),
        *pair(
            2,
            [(None, None), ("user", long_text + "a")],
            [(None, ""), ("user", long_text + "b")],
        ),
        *[(3, "chosen", 0, "user", "b"), (3, "chosen", 0, "user", "a")],
        (3, "chosen", None, "z", ""),
        *[(3, "rejected", None, "z", ""), (3, "rejected", 0, "user", "a")],
        *[
            *pair(None, greeting, greeting),
            (4, None, 0, "user", "hi"),
            (4, "other", 0, "user", "hi"),
        ],
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "part", "chosen", "content", "prompt", "fork"
    )
    result_df = format_preferences(turns_df, PLAIN_TEMPLATE).select(
        "conv_id", "prompt", *SIDES
    )
    assert sorted_tuples(result_df) == [
        (0, "[user]hi. ", "", ""),
        (1, "", "[user]hi. ", ""),
        (2, "[unknown]. ", f"[user]{long_text}a. ", f"[user]{long_text}b. "),
        (3, "[z]. [user]a. ", "[user]b. ", ""),
    ]
    assert format_preferences(turns_df.limit(0)).collect() == []


def test_splits_parts_by_turn_count_regardless_of_numbering(spark):
    sparse_turns = [
        (0, side, n * 10**9 + len(side), "user", "x")
        for side in SIDES
        for n in range(3)
    ]
    tied_turns = [(1, side, None, "user", str(n)) for side in SIDES for n in range(10)]
    result_df = format_preferences(
        make_df(spark, sparse_turns + tied_turns * 2, SCHEMA), PLAIN_TEMPLATE, 4
    )
    expected = [(0, 0, 3), (1, 0, 4), (1, 1, 4), (1, 2, 2)]
    assert (
        sorted_tuples(result_df.select("conv_id", "part", "prompt_turns")) == expected
    )
