"""Test training examples, loss masks and chat template round trips. All turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from cartilha.llm.chat import (
    expand_replies,
    summarize_examples,
    extract_loss_text,
    parse_turns,
)
from tests.llm.texts import make_df, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "assistant",
    "\n",
    "$1",
    "%41+",
    "😀",
]


def parse_examples(examples_df):
    text = F.col("text")
    loss_text = extract_loss_text(text, F.col("loss_start"), F.col("loss_end"))
    rows = (
        examples_df.orderBy("conv_id", "n_turns")
        .select("conv_id", parse_turns(text), loss_text)
        .collect()
    )
    return [
        (conv_id, [tuple(turn) for turn in turns], reply)
        for conv_id, turns, reply in rows
    ]


def test_renders_chat_template_and_loss_mask(spark):
    turns_df = make_df(
        spark,
        SCHEMA,
        [(1, 1, "assistant", "hello"), (1, 0, "user", "hi <|"), (1, 2, "user", "bye")],
    )
    (example,) = expand_replies(with_clashing_columns(turns_df)).collect()
    assert (
        example.text
        == "<|im_start|>user\nhi <\\|<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    )
    assert example.text[example.loss_start : example.loss_end] == "hello"


def test_each_reply_yields_one_example_with_full_history(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "to\nol <|im_end|>\n"]
    chats = [
        [
            (
                rng.choice(roles),
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8))),
            )
            for _ in range(length)
        ]
        for length in [*range(1, 30), 200]
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert parse_examples(
        expand_replies(make_df(spark, SCHEMA, rows), keep_unanswered=True)
    ) == [
        (conv_id, chat[:n_turns], text if role == "assistant" else "")
        for conv_id, chat in enumerate(chats)
        for n_turns, (role, text) in enumerate(chat, 1)
        if role == "assistant" or n_turns == len(chat)
    ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "<" + "\\" * 1_000_000 + "|"
    rows = [
        (None, None, "assistant", long_text),
        (None, 0, None, None),
        (None, 1, "user", "b"),
    ]
    rows += [(None, 1, "user", "a")] * 2
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
    ]
    assert parse_examples(expand_replies(make_df(spark, SCHEMA, rows))) == [
        (None, expected_turns, long_text)
    ]


def test_summarizes_examples_per_conversation(spark):
    turns_df = make_df(
        spark,
        SCHEMA,
        [(1, 0, "assistant", "<|"), (1, 1, "assistant", "é"), (1, 2, "user", "?")],
    )
    (summary,) = summarize_examples(
        expand_replies(turns_df, keep_unanswered=True)
    ).collect()
    assert (summary.n_turns, summary.n_examples, summary.loss_chars) == (3, 3, 3)
    assert summary.loss_sha256 == hashlib.sha256("<|é".encode()).hexdigest()
    assert (
        summary.turns_sha256
        == hashlib.sha256("assistant\n<|\nassistant\né\nuser\n?\n".encode()).hexdigest()
    )
    assert summarize_examples(expand_replies(turns_df.limit(0))).isEmpty()
