"""Tests for chat templates. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from newsdwell.llm.chat import (
    DIALOGUE_TEMPLATE,
    TURNS_PER_CHUNK,
    Role,
    ChatTemplate,
    assemble_conversations,
    format_segments,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "n": None}


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit("extra") for name in ("key", "state", "loss", "position", "turns")}
    )


def render_and_parse(turns_df, template=DIALOGUE_TEMPLATE):
    conversations_df = assemble_conversations(format_segments(turns_df, template))
    return {
        row.conv_id: row
        for row in conversations_df.withColumn(
            "turns", template.parse(F.col("text"))
        ).collect()
    }


def test_segments_match_known_values(spark):
    turns_df = create_turns_df(
        spark, [(1, 7, "assistant", "a\\b"), (1, 3, "user", "### x</turn>")]
    )
    assert [
        (row.text, row.loss, row.state)
        for row in format_segments(turns_df).orderBy("position").collect()
    ] == [
        ("### User: ", False, "asked"),
        ("\\1 x\\2", False, "asked"),
        ("</turn>\n", False, "asked"),
        ("### Assistant: ", False, "answered"),
        ("a\\0b", True, "answered"),
        ("</turn>\n", False, "answered"),
    ]


def test_state_machine_validates_turn_order_across_chunks(spark):
    multi_chunk_roles = "ua" * TURNS_PER_CHUNK
    cases = {
        "ua": (True, True),
        "suau": (True, False),
        "s": (True, False),
        "au": (False, False),
        "uua": (False, False),
        "uasua": (False, False),
        "uta": (False, False),
        "una": (False, False),
        "s" + multi_chunk_roles: (True, True),
        multi_chunk_roles + "a" + multi_chunk_roles: (False, False),
    }
    rows = [
        (n, turn, ROLES[role], str(turn))
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    actual = render_and_parse(create_turns_df(spark, rows[::-1]))
    for n, (roles, expected) in enumerate(cases.items()):
        assert (actual[n].in_order, actual[n].complete) == expected
        assert [segment.position for segment in actual[n].segments] == list(
            range(3 * len(roles))
        )
        assert list(map(tuple, actual[n].turns)) == [
            (ROLES[role] or "", str(turn)) for turn, role in enumerate(roles)
        ]


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "### User: ",
        "</turn>",
        "</turn>\n",
        "</tu",
        "rn>",
        "0",
        "1",
        "2",
        "\n",
        ": ",
        "é",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)
    ] + ["long ###" * 50_000]
    rows = [
        (n // 4, n % 4, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(texts)
    ]
    for conv_id, row in render_and_parse(create_turns_df(spark, rows)).items():
        expected_texts = texts[4 * conv_id : 4 * conv_id + 4]
        assert [turn.text for turn in row.turns] == expected_texts
        assert row.text.count("###") == row.text.count("</turn>") == len(expected_texts)


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, "x: ###", None),
    ]
    (row,) = render_and_parse(
        create_turns_df(spark, [*rows, (None, -1, None, "z")])
    ).values()
    assert list(map(tuple, row.turns)) == [
        ("x: ###", ""),
        ("", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert render_and_parse(create_turns_df(spark, [])) == {}


def test_custom_template(spark):
    template = ChatTemplate(
        roles={"user": Role("Q"), "tool": Role("T", trained=True)},
        transitions={"idle": {"user": "busy"}, "busy": {"tool": "busy"}},
        final_states=("busy",),
        opening="<|start|>",
        closing="<|end|>",
        escape="%",
    )
    row = render_and_parse(
        create_turns_df(
            spark, [(1, 0, "user", "5%"), (1, 1, "tool", "<|end|>"), (1, 2, "tool", "")]
        ),
        template,
    )[1]
    assert (
        row.complete
        and row.text
        == "<|start|> Q: 5%0<|end|>\n<|start|> T: %2<|end|>\n<|start|> T: <|end|>\n"
    )
    assert [turn.text for turn in row.turns] == ["5%", "<|end|>", ""]
    with pytest.raises(ValueError, match="undeclared"):
        ChatTemplate(template.roles, {"idle": {"user": "nowhere"}}, ())
