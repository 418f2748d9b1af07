"""Tests for rule tables, blocking and end-to-end moderation on small synthetic datasets."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from chatsieve import schemas
from chatsieve.functions.lists import split_list_items
from chatsieve.operators.blocking import drop_blocked
from chatsieve.operators.moderation import backfill, moderate, moderate_as_of, screened
from chatsieve.operators.repair import apply_corrections, correct_deliveries
from chatsieve.operators.rules import (
    apply_changes,
    import_words,
    last_changes,
    rule_table,
)
from chatsieve.plans.moderation import moderate_messages
from chatsieve.sources.versioned import VersionedTable
from tests.support.frames import (
    at,
    collect_multiset,
    make_changelog,
    make_df,
    messages,
    collect_rows,
)


def test_rule_table_keeps_latest_change_per_key(spark):
    changelog_df = make_changelog(
        spark,
        *[("replaced", "a;b"), ("replaced", "c")],
        *[("deleted", "a"), ("deleted", None)],
        *[("back", "a"), ("back", None), ("back", "b")],
        *[("empty", ""), (None, "a")],
    )
    rules_df = rule_table(changelog_df)
    assert dict(collect_rows(rules_df, "rule_key", "rule_value")) == {
        "replaced": "c",
        "back": "b",
        "empty": "",
    }
    assert collect_multiset(rule_table(rules_df)) == collect_multiset(rules_df)


def test_split_list_items_drops_only_trailing_empty_items(spark):
    expected = {
        "a;b": ("a", "b"),
        "a;;b;;": ("a", "", "b"),
        ";a": ("", "a"),
        "": ("",),
        ";": (),
        None: (),
    }
    values_df = make_df(spark, [(value,) for value in expected], "value string")
    assert (
        dict(collect_rows(values_df.select("value", split_list_items("value"))))
        == expected
    )


def test_blocking_is_directional_and_requires_exact_match(spark):
    rules_df = rule_table(make_changelog(spark, ("r", "a; b;user-10;r"), ("e", "")))
    allowed = [
        ("r", "a"),
        ("a", "other"),
        ("user-1", "r"),
        ("A", "r"),
        ("b", "r"),
        (None, "r"),
        ("a", None),
    ]
    blocked = [("a", "r"), (" b", "r"), ("r", "r"), ("", "e")]
    messages_df = messages(
        spark, *((author, "hi", recipient) for author, recipient in allowed + blocked)
    )
    assert collect_multiset(
        drop_blocked(messages_df, rules_df), "author", "recipient"
    ) == Counter(allowed)


# Two outputs recorded from a running service, as (author, text, copies, delivered text). The input texts were
# inferred from those outputs.
GREETINGS = [
    ("user-0", "darn you man!", 3, "* you man!"),
    ("user-1", "Hello, buddy!", 3, "Hello, buddy!"),
    ("user-2", "Hello, buddy!", 2, "Hello, buddy!"),
    ("user-3", "Hello, buddy!", 3, "Hello, buddy!"),
    ("user-4", "Hello, buddy!", 2, "Hello, buddy!"),
    ("user-5", "Hello, buddy!", 2, "Hello, buddy!"),
    ("user-6", "Hello, buddy!", 2, None),
    ("user-7", "Hello, buddy!", 3, "Hello, buddy!"),
    ("user-8", "Hello, buddy!", 2, None),
    ("user-9", "what a piece of junk?", 2, "what a piece of *?"),
]
GROWING_SENTENCES = [
    ("user-0", "Hello World ", 1, "Hello World "),
    ("user-1", "Hello World ", 1, "Hello World "),
    ("user-2", "Hello World buddy what junk ", 1, "Hello World buddy what * "),
    (
        "user-5",
        "Hello World buddy what junk piece man ",
        1,
        "Hello World buddy what * piece man ",
    ),
    (
        "user-1",
        "Hello World buddy what junk piece man ",
        1,
        "Hello World buddy what * piece man ",
    ),
    ("user-0", "Hello World buddy what junk ", 1, "Hello World buddy what * "),
    ("user-3", "Hello ", 1, "Hello "),
    ("user-4", "Hello ", 1, "Hello "),
    ("user-1", "Hello World buddy what junk ", 1, "Hello World buddy what * "),
    ("user-7", "Hello World buddy ", 1, "Hello World buddy "),
]


@pytest.mark.parametrize(
    "conversation", [GREETINGS, GROWING_SENTENCES, [("user-7", "", 1, "")]]
)
def test_moderate_blocks_and_masks_without_deduplicating(spark, conversation):
    rows = [
        (author, text, "user-1")
        for author, text, copies, _ in conversation
        for _ in range(copies)
    ]
    messages_df = messages(spark, *rows)
    block_log = make_changelog(spark, ("user-1", "user-6;user-8"))
    delivered_df = moderate(
        messages_df,
        block_log,
        make_changelog(spark, ("darn", "darn"), ("junk", "junk")),
    )
    assert delivered_df.columns == messages_df.columns
    assert collect_multiset(delivered_df, "author", "message") == Counter(
        (author, text)
        for author, _, copies, text in conversation
        if text is not None
        for _ in range(copies)
    )


@pytest.mark.parametrize("operator", [moderate, moderate_as_of])
def test_messages_with_null_fields_can_be_quarantined(spark, tmp_path, operator):
    messages_df = messages(spark, ("a", "hi", "r"), ("a", None, "r"))
    quarantine = VersionedTable(spark, tmp_path)
    assert collect_rows(
        operator(
            messages_df,
            make_changelog(spark),
            make_changelog(spark),
            quarantine=quarantine,
        ),
        "seq",
    ) == [(0,)]
    assert collect_rows(quarantine.read(), "seq", "reason") == [(1, "null message")]


def test_moderate_as_of_applies_rules_from_their_timestamp_inclusive(spark):
    block_changes = [
        (1, at(10), "r", "a"),
        (3, at(20), "r", "b"),
        (2, at(20), "r", "a;b"),
        (0, at(30), "r", None),
    ]
    word_changes = [(1, at(20), "darn", "darn"), (0, at(40), "darn", None)]
    rows = [
        (at(second), 0, author, "darn", "r")
        for second in (0, 10, 20, 30, 40)
        for author in "ab"
    ]
    delivered_df = moderate_as_of(
        make_df(
            spark, [(seq, *row) for seq, row in enumerate(rows)], schemas.MESSAGE_SCHEMA
        ),
        make_df(spark, block_changes, schemas.CHANGELOG_SCHEMA),
        make_df(spark, word_changes, schemas.CHANGELOG_SCHEMA),
    )
    assert sorted(collect_rows(delivered_df, "ts", "author", "message")) == [
        *[(at(0), "a", "darn"), (at(0), "b", "darn")],
        *[(at(10), "b", "darn"), (at(20), "a", "*")],
        *[(at(30), "a", "*"), (at(30), "b", "*")],
        *[(at(40), "a", "darn"), (at(40), "b", "darn")],
    ]


def test_backfill_quarantines_invalid_messages_and_is_idempotent(spark, tmp_path):
    messages_df = messages(
        spark, ("a", "hi", "r"), (None, "hi", "r"), ("a", None, None)
    )
    output, quarantine = (
        VersionedTable(spark, tmp_path / name) for name in ("out", "bad")
    )
    for _ in range(2):
        backfill(
            messages_df,
            make_changelog(spark),
            make_changelog(spark),
            output,
            quarantine,
        )
    assert collect_rows(output.read(), "seq", "message") == [(0, "hi")]
    assert sorted(collect_rows(quarantine.read(), "seq", "reason")) == [
        (1, "null author"),
        (2, "null message, null recipient"),
    ]


@pytest.mark.parametrize("operator", [moderate, moderate_as_of])
def test_fail_mode_raises_on_null_field_even_if_message_is_blocked(spark, operator):
    messages_df = messages(spark, ("a", "hi", "r"), ("a", None, "r"))
    with pytest.raises(ValueError, match="message 1 cannot be moderated: null message"):
        operator(
            messages_df,
            make_changelog(spark, ("r", "a")),
            make_changelog(spark),
            on_error="fail",
        )


def test_unknown_error_mode_raises(spark):
    with pytest.raises(ValueError, match="on_error"):
        moderate(
            messages(spark),
            make_changelog(spark),
            make_changelog(spark),
            on_error="ignore",
        )


def test_missing_rule_source_raises(spark, tmp_path):
    messages(spark, ("a", "hi", "r")).write.parquet(f"{tmp_path}/messages.parquet")
    with pytest.raises(AnalysisException, match="block_log"):
        moderate_messages(spark, str(tmp_path))


def test_apply_changes_is_idempotent(spark):
    rules_df = rule_table(
        make_changelog(spark, ("kept", "a"), ("changed", "a"), ("gone", "a"))
    )
    changes_df = last_changes(
        make_changelog(
            spark, ("changed", "b"), ("gone", None), ("new", ""), ("absent", None)
        )
    )
    merged_df = apply_changes(rules_df, changes_df)
    assert dict(collect_rows(merged_df)) == {"kept": "a", "changed": "b", "new": ""}
    assert collect_multiset(apply_changes(merged_df, changes_df)) == collect_multiset(
        merged_df
    )


def test_import_words_is_idempotent(spark):
    requests_df = make_df(
        spark, [("darn",), ("darn",), ("key",), (None,)], "word string"
    )
    imported_df = import_words(
        rule_table(make_changelog(spark, ("key", "other"), ("junk", "junk"))),
        requests_df,
    )
    assert sorted(collect_rows(imported_df)) == [
        ("darn", "darn"),
        ("junk", "junk"),
        ("key", "key"),
    ]
    assert collect_multiset(import_words(imported_df, requests_df)) == collect_multiset(
        imported_df
    )


def test_corrections_reconcile_stored_deliveries_with_target(spark, tmp_path):
    messages_df = messages(
        spark, ("a", "hi", "r"), ("b", "hi", "r"), ("c", "darn", "r"), ("c", "hi", "r")
    )
    table = VersionedTable(spark, tmp_path)
    table.replace(
        moderate(messages_df, make_changelog(spark, ("r", "a")), make_changelog(spark))
    )
    target_df = moderate(
        messages_df,
        make_changelog(spark, ("r", "b")),
        make_changelog(spark, ("darn", "darn")),
    )
    corrections_df = correct_deliveries(table, target_df)
    assert dict(collect_rows(corrections_df, "seq", "correction")) == {
        0: "release",
        1: "retract",
        2: "rewrite",
    }
    assert (
        collect_multiset(table.read())
        == collect_multiset(target_df)
        == collect_multiset(apply_corrections(table.read(), corrections_df))
    )
    assert correct_deliveries(table, target_df).isEmpty()


@pytest.mark.parametrize("operator", [moderate, moderate_as_of])
def test_prefilter_limits_block_list_join_to_pairs_ever_blocked(spark, operator):
    messages_df = messages(
        spark,
        *(
            (author, "darn", "r")
            for author in [*"aabb", "", None, *map(str, range(100))]
        ),
    )
    changelogs = (
        make_changelog(spark, ("r", "a"), ("r", ";b"), (None, "1")),
        make_changelog(spark, ("darn", "darn")),
    )
    joined_rows = []

    def spy_operator(subset_df, block_log, word_log):
        joined_rows.extend(
            [] if block_log.isEmpty() else collect_rows(subset_df, "author")
        )
        return operator(subset_df, block_log, word_log)

    assert collect_multiset(
        screened(spy_operator, messages_df, *changelogs)
    ) == collect_multiset(operator(messages_df, *changelogs))
    assert sorted(author for (author,) in joined_rows) == ["", *"aabb"]
