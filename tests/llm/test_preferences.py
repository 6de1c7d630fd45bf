"""Tests for formatting preference pairs as prompts and masked completions, on synthetic chats."""

import random
from os.path import commonprefix

import pytest

from tests.llm.corpus import with_colliding_columns
from tests.support.compare import assert_rows, collect_rows
from yardbook.llm.preferences import ChatTemplate, format_preferences

SHORT_TEMPLATE = ChatTemplate("<", ":", ">", "", trained_role="a", missing_role="?")


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_colliding_columns(spark.createDataFrame(rows, schema))


def get_unmasked_texts(parts: list[dict], side: str) -> list[str]:
    return [
        part[side][s["start"] : s["stop"]]
        for part in parts
        for s in part[f"{side}_spans"]
    ]


def test_renders_shared_turns_once_as_prompt(spark):
    user_turn = (1, 1000, "user", "Hi?")
    sides = (
        create_turns_df(spark, [user_turn, (1, 2000, "assistant", reply)])
        for reply in ("Hi 😀", "No")
    )
    result_df = format_preferences(*sides)
    expected = {
        "conv_id": 1,
        "part": 0,
        "parts": 1,
        "prompt_turns": 1,
        "prompt": "<|im_start|>user\nHi?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\nHi 😀<|im_end|>\n",
        "rejected": "<|im_start|>assistant\nNo<|im_end|>\n",
        "chosen_spans": [{"start": 22, "stop": 36}],
        "rejected_spans": [{"start": 22, "stop": 34}],
    }
    assert collect_rows(result_df) == [expected]
    assert "EvalPython" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_concatenated_parts_match_common_prefix_reference(spark, turns_per_part):
    rng = random.Random(2)

    def make_turns(max_turns: int) -> list[tuple]:
        return [
            (rng.choice("ua"), rng.choice(["x", "é>"]))
            for _ in range(rng.randint(1, max_turns))
        ]

    def render(turns: list[tuple]) -> str:
        return "".join(f"<{role}:{text}>" for role, text in turns)

    pairs = [
        (prefix + make_turns(4), prefix + make_turns(4))
        for prefix in (make_turns(6)[1:] for _ in range(150))
    ]
    sides = [
        [
            (conv_id, n, *turn)
            for conv_id, turns in enumerate(side)
            for n, turn in enumerate(turns)
        ]
        for side in zip(*pairs)
    ]
    result_df = format_preferences(
        *(create_turns_df(spark, side) for side in sides),
        SHORT_TEMPLATE,
        turns_per_part,
    )
    rows = sorted(collect_rows(result_df), key=lambda row: row["part"])
    for conv_id, pair in enumerate(pairs):
        parts, prefix = [
            row for row in rows if row["conv_id"] == conv_id
        ], commonprefix(pair)
        count = -(-max(map(len, pair)) // turns_per_part)
        assert [(part["part"], part["parts"]) for part in parts] == list(
            enumerate([count] * count)
        )
        assert "".join(part["prompt"] for part in parts) == render(prefix)
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(prefix) :]
            assert "".join(part[side] for part in parts) == render(completion)
            assert get_unmasked_texts(parts, side) == [
                f"{text}>" for role, text in completion if role == "a"
            ]


def test_handles_null_duplicate_and_unpaired_turns(spark):
    long_text = "y" * 2_000_000
    shared = [
        (1, 0, "u", None),
        (1, 0, "u", None),
        (1, None, None, "x"),
        (None, 0, "u", "lost"),
    ]
    chosen = [*shared, (2, 0, "a", long_text), (3, 0, "a", "b"), (3, 0, "a", "a")]
    result_df = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, [*shared, (3, 0, "a", "a")]),
        SHORT_TEMPLATE,
    )
    expected = [
        (1, "<?:x><u:>", "", ""),
        (2, "", f"<a:{long_text}>", ""),
        (3, "<a:a>", "<a:b>", ""),
    ]
    assert_rows(result_df.select("conv_id", "prompt", "chosen", "rejected"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
