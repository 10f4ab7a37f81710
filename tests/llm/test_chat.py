"""All conversation turns in these tests are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from starsift.llm.chat import ChatTemplate, audit_examples, expand_replies
from starsift.sources.tables import create_local_dataframe
from tests.comparison import physical_plan
from tests.llm.made_up import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_expands_each_reply_into_an_example_with_loss_on_that_reply_only(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns_df = table(
        spark, [(1, i, role, f"t{i}😀") for i, role in enumerate(roles)], TURNS_SCHEMA
    )
    first, second = expand_replies(turns_df).orderBy("n_turns").collect()
    assert first.text == "".join(
        f"<|im_start|>{role}<|im_sep|>t{i}😀<|im_end|>"
        for i, role in enumerate(roles[:3])
    )
    assert second.text.startswith(first.text) and (first.is_last, second.is_last) == (
        False,
        True,
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "t2😀",
        "t4😀",
    ]
    with_end = expand_replies(turns_df, train_turn_end=True).orderBy("n_turns").first()
    assert with_end.text[with_end.loss_start : with_end.loss_end] == "t2😀<|im_end|>"


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "<|im_end|><\\|im_end|>"),
        ],
        2: [(0, "user", "no reply")],
        3: [
            (0, None, None),
            (1, "assistant", None),
            (2, "<|im_sep|>", ""),
            (None, "user", "late"),
        ],
        4: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        5: [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(41)],
        None: [(0, "assistant", "é" * 500_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    audit_df = audit_examples(
        expand_replies(table(spark, rows[::-1], TURNS_SCHEMA), turns_per_task=3)
    )
    actual = {row.conv_id: tuple(row[1:5]) for row in audit_df.collect()}
    assert len(actual) == len(conversations)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual[conv_id] == (len(turns), digests[0], len(loss_text), digests[1])
    assert "Python" not in physical_plan(audit_df)


def test_escaping_covers_all_control_strings_and_is_reversible(spark):
    template, rng = ChatTemplate(), Random(0)
    parts = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\$1\n",
    ]
    texts = [("".join(rng.choices(parts, k=8)),) for _ in range(2_000)]
    escaped_col = template.escape(F.col("text"))
    df = create_local_dataframe(spark, texts, "text string")
    df = df.select("text", escaped_col, template.unescape(escaped_col))
    for text, escaped, unescaped in df.collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )


@pytest.mark.parametrize("marker", ["<", "<<end>>", "<s>end", "<\\end>"])
def test_rejects_template_with_unescapable_marker(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(expand_replies(table(spark, [], TURNS_SCHEMA))).collect() == []
    )
