"""Tests for chat formatting: round-tripping, control token escaping and turn order validation."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import array_join

from kerbside.frames import create_local_df
from kerbside.llm.chat import (
    ChatTemplate,
    Role,
    format_conversations,
    filter_valid_conversations,
)
from kerbside.llm.chat_audit import compute_conversation_digests
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

TEMPLATE = ChatTemplate()


def make_turns(spark, rows):
    """Build a DataFrame of conversation turns. All turns in these tests are synthetic."""
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def test_loss_mask_covers_only_assistant_output(spark):
    turns_df = make_turns(
        spark, [(1, 5, "assistant", "</s>a\\"), (1, 2, "user", "[INST] q")]
    )
    formatted_df = format_conversations(turns_df)
    assert collect_sorted_rows(formatted_df, "segments.loss") == [
        ([False] * 3,),
        ([False, True, False],),
    ]
    assert collect_sorted_rows(
        formatted_df, "position", "segments.text", "segments[1].loss"
    ) == [
        (0, ["<|im_start|>user<|im_sep|>", "[\\INST] q", "<|im_end|>\n"], False),
        (1, ["<|im_start|>assistant<|im_sep|>", "<\\/s>a\\\\", "<|im_end|>\n"], True),
    ]
    assert "Python" not in get_query_plan(formatted_df)
    closing_loss_df = format_conversations(turns_df, ChatTemplate(learn_closing=True))
    assert collect_sorted_rows(closing_loss_df, "segments.loss") == [
        ([False] * 3,),
        ([False, True, True],),
    ]


def test_escaping_prevents_control_token_injection_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.control_strings,
        "\\",
        "<",
        "[",
        "|",
        "s>",
        "\n",
        "$1",
        "é",
        "<|im_",
    ]
    turns = [
        ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in "rt"]
        for _ in range(500)
    ]
    formatted_df = format_conversations(
        make_turns(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    full_text = array_join("segments.text", "")
    actual = collect_sorted_rows(
        formatted_df.select("position", TEMPLATE.parse(full_text), full_text)
    )
    assert [list(turn) for _, turn, _ in actual] == turns
    for *_, text in actual:
        assert [text.count(s) for s in TEMPLATE.control_strings] == [
            1,
            1,
            1,
            0,
            0,
            0,
            0,
            0,
        ]


@pytest.mark.parametrize("block_turns", [1, 2, 256])
def test_reports_each_order_violation_once_for_any_block_size(spark, block_turns):
    conversations = [
        "system user assistant tool tool assistant user assistant",
        "user user assistant",
        "assistant",
        "user assistant system user assistant",
        "user assistant user",
        "user narrator assistant",
    ]
    rows = [
        (conv_id, turn - 1, role, "x")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles.split())
    ]
    formatted_df = format_conversations(
        make_turns(spark, rows[::-1]), block_turns=block_turns
    )
    assert collect_sorted_rows(
        formatted_df.dropna(), "conv_id", "position", "violation"
    ) == [
        (1, 1, "out_of_order"),
        (2, 0, "out_of_order"),
        (3, 2, "out_of_order"),
        (4, 2, "unfinished"),
        (5, 1, "unknown_role"),
    ]
    assert (
        collect_sorted_rows(filter_valid_conversations(formatted_df), "conv_id")
        == [(0,)] * 8
    )


def test_long_conversation_is_spread_across_partitions(many_tasks):
    rows = [(1, n, ("user", "assistant")[n % 2], "x") for n in range(6000)]
    formatted_df = format_conversations(make_turns(many_tasks, rows))
    actual = collect_sorted_rows(
        formatted_df, "position", "violation", "spark_partition_id()"
    )
    assert [row[:2] for row in actual] == [(n, None) for n in range(6000)]
    assert len({partition_id for *_, partition_id in actual}) > 3


def test_digests_handle_edge_case_conversations(spark):
    long_text = "é\N{GRINNING FACE}<s>" * 100_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (None, 0, None, ""),
    ]

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    transcript = "user\n\n" + "".join(
        f"assistant\n{text}\n" for text in [*"aab", long_text]
    )
    digests_df = compute_conversation_digests(
        format_conversations(make_turns(spark, rows))
    )
    assert collect_sorted_rows(digests_df) == [
        (None, 1, digest("\n\n"), 0, digest(""), 33, 1),
        (
            1,
            5,
            digest(transcript),
            500_003,
            digest("aab" + long_text),
            5 * 33 + 40 + 600_003,
            3,
        ),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns(spark, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "settings", [{"separator": "\n"}, {"roles": {"a": Role(["b"], "c")}}]
)
def test_rejects_invalid_template(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
