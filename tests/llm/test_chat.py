"""Tests for prefix-target expansion. All chat turns are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import col

from chatsieve.llm.chat import (
    END,
    TURNS_PER_TILE,
    audit_examples,
    expand_replies,
    parse_turns,
)
from tests.llm import brute
from tests.llm.corpus import documents, make_sentence
from tests.support.frames import collect_multiset, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_adversarial_text(rng):
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "\n",
        "<",
        "\\",
        "turn>",
        "/",
        "text>",
        "$1",
        "😀",
        "assistant",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(9)))


def make_edge_case_turns():
    rng = random.Random(0)
    return [
        *(
            (1, n, ("user", "assistant")[n % 2], make_adversarial_text(rng))
            for n in range(3 * TURNS_PER_TILE + 1)
        ),
        *(
            (2, n, make_adversarial_text(rng), make_adversarial_text(rng))
            for n in range(TURNS_PER_TILE)
        ),
        *[
            (3, 0, "assistant", None),
            (3, None, "assistant", "last"),
            (3, 1, None, ""),
            (3, 1, "assistant", "tie"),
        ],
        *[(4, 0, "assistant", "again")] * 2,
        *[
            (None, 5, "user", make_sentence(1, 50_000)),
            (None, 9, "assistant", make_sentence(2, 50_000)),
        ],
    ]


def test_each_example_targets_only_its_final_reply(spark):
    turns = [
        (7, 2, "user", "Say </turn>"),
        (7, 0, "user", "Hi"),
        (7, 1, "assistant", "Hé"),
        (7, 3, "assistant", "No"),
    ]
    first_text = "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hé</turn>\n"
    second_text = f"{first_text}<turn>user<text>Say <\\/turn></turn>\n<turn>assistant<text>No</turn>\n"
    examples = expand_replies(
        documents(spark, [*turns, (7, 4, "user", "Bye"), (8, 0, "user", "?")], SCHEMA)
    )
    actual = [
        (n, is_complete, text, text[start:end])
        for _, n, is_complete, text, start, end in sorted(collect_rows(examples))
    ]
    assert actual == [(2, False, first_text, "Hé"), (4, False, second_text, "No")]


def test_examples_round_trip_to_conversation_prefixes(spark):
    examples = expand_replies(documents(spark, make_edge_case_turns(), SCHEMA))
    rows = examples.withColumn("turns", parse_turns(col("text"))).collect()
    assert all(
        row.text.count(END) == row.text.count("<turn>") == row.n_turns for row in rows
    )
    assert Counter((row.conv_id, *map(tuple, row.turns)) for row in rows) == Counter(
        (conv_id, *conv_turns[:n])
        for conv_id, conv_turns in brute.group_conversations(
            make_edge_case_turns()
        ).items()
        for n, (role, _) in enumerate(conv_turns, 1)
        if role == "assistant"
    )


def test_audit_digests_match_input(spark):
    audit_df = audit_examples(
        expand_replies(
            documents(spark, make_edge_case_turns(), SCHEMA), keep_unanswered=True
        )
    )
    assert collect_multiset(audit_df.drop("formatted_chars")) == brute.chat_digests(
        make_edge_case_turns()
    )


def test_empty_input_returns_no_examples(spark):
    assert audit_examples(
        expand_replies(documents(spark, [], SCHEMA), keep_unanswered=True)
    ).isEmpty()
