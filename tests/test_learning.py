"""Tests for model and sketch guarantees not covered by the job results on the stored tables."""

import os
import random
import re
from collections import Counter
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from chatsieve.analytics import sketches
from chatsieve.learning import neighbours
from chatsieve.learning.neighbours import find_word_neighbours
from chatsieve.learning.risk import predict_block_risk
from chatsieve.learning.segments import author_segments
from chatsieve.plans.models import RISK_CUTOFF
from chatsieve.sources.scratch import materialize
from chatsieve.sources.tables import Tables
from tests.support.frames import (
    collect_multiset,
    make_changelog,
    make_df,
    messages,
    collect_rows,
)
from tests.support.model import ReferenceDataset


def test_risk_model_ignores_data_at_or_after_cutoff(spark, folders):
    archive = Tables(spark, folders["stored"]).archive()
    pre_cutoff_dfs = [df.filter(df.ts < RISK_CUTOFF).repartition(3) for df in archive]
    assert collect_multiset(
        predict_block_risk(*archive, RISK_CUTOFF)
    ) == collect_multiset(predict_block_risk(*pre_cutoff_dfs, RISK_CUTOFF))


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_few_distinct_feature_vectors_each_get_own_segment(spark, n_points):
    volumes = [1] * 500 + list(range(1, n_points + 1))
    scorecard_df = make_df(
        spark,
        [(str(i), n, 1, 0, 0) for i, n in enumerate(volumes)],
        "author string, n_sent int, n_recipients int, n_blocked int, n_masked int",
    )
    segments = set(collect_rows(author_segments(scorecard_df), "volume", "segment"))
    assert sorted(segment for _, segment in segments) == list(range(n_points))


def test_slang_used_in_same_context_as_banned_word_ranks_first(spark):
    # Synthetic messages in which each banned word has one synonym that is not banned.
    rng = random.Random(0)
    filler = [f"w{i}" for i in range(200)]
    templates = [
        "such an utter {} old fool",
        "that pile of {} over there",
        "see you on {} after work",
    ]
    choices = [("darn", "dang"), ("junk", "Jonk"), ("monday", "friday")]
    texts = [
        " ".join(
            [
                *rng.sample(filler, 4),
                templates[i % 3].format(rng.choice(choices[i % 3])),
            ]
        )
        for i in range(600)
    ]
    words_df = make_changelog(spark, ("darn", "darn"), ("junk", "junk"))
    neighbours_df = find_word_neighbours(
        messages(spark, *(("a", text, "r") for text in texts)), words_df
    )
    assert dict(
        collect_rows(neighbours_df.filter("place = 1"), "word", "neighbour")
    ) == {"darn": "dang", "junk": "jonk"}


def test_batched_word_vectors_give_same_neighbours_without_shuffling_products(
    spark, monkeypatch
):
    # Synthetic messages of random letters.
    rng = random.Random(0)
    messages_df = messages(
        spark,
        *(
            ("a", " ".join(rng.sample("abcdefghijklmnopqrst", 3)), "r")
            for _ in range(30)
        ),
    )
    words_df = make_changelog(spark, *((word, word) for word in "abcd"))
    expected = collect_multiset(find_word_neighbours(messages_df, words_df))
    monkeypatch.setattr(neighbours, "BROADCAST_WEIGHTS", 8)
    monkeypatch.setattr(
        neighbours,
        "top_per_group",
        top_per_group_spy := Mock(wraps=neighbours.top_per_group),
    )
    assert (
        collect_multiset(find_word_neighbours(messages_df, words_df))
        == expected
        != Counter()
    )
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in top_per_group_spy.call_args_list
    ]
    assert not any(
        re.search(r"Exchange hashpartitioning\(word_id", plan) for plan in plans
    )
    assert len(plans) > 1


def test_neighbours_recover_held_out_banned_words(spark):
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    words = sorted(ReferenceDataset(tables.folder).banned)
    neighbours_df = find_word_neighbours(
        tables["messages"],
        make_changelog(spark, *((word, word) for word in words[::2])),
    )
    is_held_out = [
        neighbour in words[1::2]
        for (neighbour,) in collect_rows(
            neighbours_df.filter("place <= 3"), "neighbour"
        )
    ]
    # The held-out words make up less than 1% of the vocabulary.
    assert len(is_held_out) > 50
    assert sum(is_held_out) > len(is_held_out) / 4


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    n_pairs = 200_000
    pairs_df = spark.range(n_pairs).selectExpr(
        "string(id) AS recipient", "string(id + 1) AS author"
    )
    bloom_df = materialize(
        sketches.build_block_bloom_filter(pairs_df.toDF("rule_key", "rule_value")),
        "screen",
    )
    assert (
        sum(os.path.getsize(urlparse(file).path) for file in bloom_df.inputFiles())
        <= 6 * n_pairs
    )
    assert sketches.filter_possibly_blocked(pairs_df, bloom_df).count() == n_pairs
    assert (
        sketches.filter_possibly_blocked(
            pairs_df.toDF("author", "recipient"), bloom_df
        ).count()
        < n_pairs / 200
    )


def test_phrase_error_bounds_hold_when_sketch_overflows(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    n_rows, inverse_support = 300_000, 100
    phrase_expr = "concat('w ', if(id % 3 = 0, int(sqrt(id % 1000)), id))"
    messages_df = spark.range(0, n_rows, 1, 6).selectExpr(
        "'a' AS author", f"{phrase_expr} AS message", "'r' AS recipient"
    )
    reported = dict(
        collect_rows(
            sketches.find_frequent_blocked_phrases(
                messages_df, make_changelog(spark, ("r", "a")), inverse_support
            )
        )
    )
    counts = Counter(text for (text,) in collect_rows(messages_df, "message"))
    assert (
        set()
        < {text for text, n in counts.items() if n >= n_rows / inverse_support}
        <= reported.keys()
    )
    assert all(
        0 <= estimate - counts[text] < n_rows / inverse_support / 8
        for text, estimate in reported.items()
    )
