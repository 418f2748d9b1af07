"""Tests for word search and masking with the broadcast and join strategies, using synthetic data."""

import random

import pytest

from chatsieve.operators import matching
from chatsieve.operators.masking import (
    mask_until_stable,
    mask_words,
    build_masking_index,
)
from chatsieve.operators.matching import WordIndex
from tests.support import model
from tests.support.frames import make_changelog, make_df, messages, collect_rows


@pytest.fixture(params=["screened", "unscreened", "joined"])
def strategy(request, monkeypatch):
    """Lower the size thresholds so a short word list exercises the code paths for large and very large lists."""
    if request.param == "unscreened":
        monkeypatch.setattr(matching, "SCREEN_BYTES", 0)
    if request.param == "joined":
        monkeypatch.setattr(matching, "BROADCAST_ENTRIES", 0)
    return request.param


def make_messages_df(spark, texts):
    return messages(spark, *(("a", text, "r") for text in texts))


def collect_masked_texts(spark, word_rules, texts):
    masked_df = mask_words(
        make_messages_df(spark, texts), make_changelog(spark, *word_rules.items())
    )
    return [text for _, text in sorted(collect_rows(masked_df, "seq", "message"))]


@pytest.mark.parametrize(
    ("table", "text", "expected"),
    [
        ({"darn": "darn"}, "Darn darn darned darndarn", "Darn * *ed **"),
        ({"aa": "aa"}, "aaa", "*a"),
        (
            {"a.c": "a.c", "[q|x]": "[q|x]", "\\E": "\\E"},
            "abc a.c q [q|x] \\E",
            "abc * q * *",
        ),
        ({"x": "y"}, "x y", "x *"),
        ({"the": "the", "he": "he"}, "the", "t*"),
        ({"1": "bc", "2": "ab"}, "abc", "a*"),
        ({"😀": "ab", "～": "bc"}, "abc", "a*"),
        ({"ab": "ab", "x*": "x*"}, "xab", "*"),
        ({"1": "a", "2": "**", "3": "**"}, "aaaa", "*"),
        ({"é": "é"}, "École été", "École *t*"),
        ({"": ""}, "abc", "abc"),
        ({}, "abc", "abc"),
    ],
)
def test_masking_cases(spark, table, text, expected):
    assert collect_masked_texts(spark, table, [text, "", None]) == [expected, "", None]


def make_random_texts(rng, count, lengths):
    alphabet = "aabbc*é😀\n\x00"
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


@pytest.mark.parametrize("seed", range(2))
def test_masking_matches_sequential_replacement(spark, strategy, seed):
    rng = random.Random(seed)
    word_rules = dict(
        zip(
            make_random_texts(rng, 40, [3]), make_random_texts(rng, 40, [0, 2, 2, 3, 4])
        )
    )
    texts = [*make_random_texts(rng, 400, [0, 1, 5, 20, 300]), None]
    assert build_masking_index(
        make_changelog(spark, *word_rules.items())
    ).is_broadcast == (strategy != "joined")
    assert collect_masked_texts(spark, word_rules, texts) == [
        model.mask(text, word_rules) for text in texts
    ]


def test_search_finds_overlapping_and_long_words_at_any_offset(spark, strategy):
    words = ["a", "ab", "bab", "0123456789", "01234567xx", "😀"]
    texts = [
        "abab",
        "." * 50_000 + "0123456789",
        "01234567x",
        "😁",
        "😀",
        "",
        None,
        "abab",
    ]
    index = WordIndex(make_df(spark, [(word,) for word in words], "word string"))
    result_df = index.flag(index.find(make_messages_df(spark, texts))).selectExpr(
        "message", "found.word", "flagged"
    )
    rows = collect_rows(result_df)
    assert len(rows) == len(texts)
    for text, matches, flagged in rows:
        assert list(matches) == sorted(word for word in words if word in (text or ""))
        assert flagged == bool(matches)


def test_single_long_word_does_not_trigger_shuffle(spark):
    word_rules = {f"w{n:03d}": f"w{n:03d}" for n in range(400)} | {"long": "éb" * 2500}
    texts = [f"x{word_rules['long']}éb w007", word_rules["long"][:-1], "w399w400"]
    query_execution = mask_words(
        make_messages_df(spark, texts), make_changelog(spark, *word_rules.items())
    )._jdf.queryExecution()
    assert "Exchange" not in query_execution.executedPlan().toString()
    assert collect_masked_texts(spark, word_rules, texts) == [
        model.mask(text, word_rules) for text in texts
    ]
    flagged_df = build_masking_index(make_changelog(spark, *word_rules.items())).flag(
        make_messages_df(spark, texts)
    )
    assert sorted(collect_rows(flagged_df, "seq", "flagged")) == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_word_list_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(matching, "BROADCAST_BYTES", 2000)
    word_rules = {"long": "ab" * 1024}
    assert not build_masking_index(
        make_changelog(spark, *word_rules.items())
    ).is_broadcast
    assert collect_masked_texts(spark, word_rules, [f"x{word_rules['long']}ab"]) == [
        "x*ab"
    ]


def test_masking_repeats_until_text_stops_changing(spark):
    words_df = make_changelog(spark, ("1", "x*"), ("2", "ab"), ("3", "*"))
    messages_df = make_messages_df(
        spark, ["x" * 500 + "ab", "ab", "* alone", "clean", None]
    )
    assert sorted(collect_rows(mask_until_stable(messages_df, words_df))) == [
        (0, "*", 501),
        (1, "*", 1),
    ]
