"""Test preference-pair prompts, completions and masks against hand-computed values. All chat turns are synthetic."""

import pytest

from landloom.llm.preferences import ChatTemplate, format_preferences, collect_turns
from tests.llm.corpus import make_df, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("no_python_tasks")

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
BRACKET_TEMPLATE = ChatTemplate(opening="[", closing="]")
ASK = ("user", "😀?")
YES = ("assistant", "yés")
NO = ("assistant", "no")


def format_pairs(spark, *pairs, template=BRACKET_TEMPLATE) -> list:
    pairs_df = make_df(spark, PAIR_SCHEMA, [(n, *pair) for n, pair in enumerate(pairs)])
    return sorted(
        format_preferences(with_conflicting_columns(pairs_df), template).collect()
    )


def test_prompt_ends_at_first_differing_turn_even_if_later_turns_match(spark):
    (row,) = format_pairs(
        spark, ([ASK, YES, ASK, YES, ASK, NO], [ASK, YES, ASK, NO, ASK, NO])
    )
    assert row[1:5] == (
        3,
        "[user\n😀?]\n[assistant\nyés]\n[user\n😀?]\n",
        "[assistant\nyés]\n[user\n😀?]\n[assistant\nno]\n",
        "[assistant\nno]\n[user\n😀?]\n[assistant\nno]\n",
    )
    assert (row.chosen_mask, row.rejected_mask, row.status) == (
        [(11, 15), (37, 40)],
        [(11, 14), (36, 39)],
        "ok",
    )


def test_invalid_pairs_report_reason_in_status(spark):
    rows = format_pairs(
        spark,
        ([ASK, YES], [ASK, YES]),
        (None, []),
        ([ASK, YES], [ASK]),
        ([ASK, YES], None),
        ([ASK, ("user", "no")], [ASK, NO]),
        ([ASK, ("assistant", "]\n[user")], [ASK, NO]),
        ([YES], [NO]),
    )
    statuses = [
        "identical",
        "identical",
        "no_answer",
        "no_answer",
        "no_answer",
        "has_markup",
        "ok",
    ]
    assert [(row.n_prompt_turns, row.status) for row in rows] == list(
        zip([2, 0, 1, 0, 1, 1, 0], statuses)
    )
    assert rows[1][2:7] == ("", "", "", [], [])


def test_nulls_in_conversations_are_filled_with_defaults(spark):
    pair = [None, (None, None), ("assistant", None)], [("unknown", ""), NO]
    (row,) = format_pairs(spark, pair, template=ChatTemplate())
    assert (row.prompt, row.chosen) == (
        "<|im_start|>unknown\n<|im_end|>\n",
        "<|im_start|>assistant\n<|im_end|>\n",
    )
    assert [row.chosen[slice(*span)] for span in row.chosen_mask] == ["<|im_end|>"]


def test_long_conversations_are_not_truncated(spark):
    answers = [("assistant", str(n)) for n in range(5000)] + [
        ("assistant", "x" * 500_000)
    ]
    (row,) = format_pairs(
        spark, ([turn for answer in answers for turn in (ASK, answer)], [ASK, NO])
    )
    assert [row.chosen[slice(*span)] for span in row.chosen_mask] == [
        text + "]" for _, text in answers
    ]


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 10, *YES),
        (1, 2, *ASK),
        (1, 2, *ASK),
        (1, 10, *NO),
        (1, None, None, None),
        (None, 0, *ASK),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    assert collect_turns(turns_df).collect() == [(1, [(None, None), ASK, NO, YES])]
    assert collect_turns(turns_df.limit(0)).collect() == format_pairs(spark) == []
