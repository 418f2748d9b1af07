"""Tests for context-tree weighting and unigram scores against reference implementations, on synthetic documents."""

import math

import pytest
from pyspark.sql.functions import expr, lit

from chatsieve.llm import key_tables
from chatsieve.llm.context_tree import compute_code_lengths
from chatsieve.llm.unigrams import compute_unigram_scores
from tests.llm import brute
from tests.llm.corpus import documents, make_edge_case_docs, make_sentence
from tests.support.frames import collect_rows

CORPUS = [
    *((i, make_sentence(i)) for i in range(40)),
    (41, "zq#x 7Kw$ qq%j vv&x"),
    *make_edge_case_docs(),
]
TRAINING = [text for doc_id, text in CORPUS if doc_id is not None and doc_id % 2 == 0]


@pytest.fixture(autouse=True)
def small_tables(monkeypatch):
    """Lower the size limits so that tasks flush partial counts early and most keys go through the join."""
    monkeypatch.setattr(key_tables, "FREQUENT_KEYS", 300)
    monkeypatch.setattr(key_tables, "_HELD_COUNTS", 500)


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), *row[1:]))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1]
        assert actual_row[-1] == pytest.approx(expected_row[-1], rel=1e-6)


@pytest.mark.parametrize("depth", [0, 3])
def test_code_lengths_match_weighted_probabilities(spark, depth):
    result = compute_code_lengths(
        documents(spark, CORPUS), expr("doc_id % 2 = 0"), depth
    ).toArrow()
    reference_model = brute.ContextTreeWeighting(TRAINING, depth)
    expected = [
        (doc_id, len((text or "").encode()), reference_model.log10_probability(text))
        for doc_id, text in CORPUS
    ]
    assert_close(
        collect_rows(result, "doc_id", "n_bytes", "log10_probability"), expected
    )
    for n_bytes, log10_probability, bits_per_byte in collect_rows(
        result, "n_bytes", "log10_probability", "bits_per_byte"
    ):
        assert bits_per_byte * (n_bytes + 1) == pytest.approx(
            -log10_probability * math.log2(10)
        )
    bits_per_byte = dict(collect_rows(result, "doc_id", "bits_per_byte"))
    assert bits_per_byte[41] > 2 * max(
        bits_per_byte[doc_id] for doc_id in range(1, 40, 2)
    )


def test_default_context_depth_is_five_bytes(spark):
    corpus = [(1, "xabcd1 yabcd2 " * 20), (2, "xabcd1"), (3, "xabcd2")]
    result = compute_code_lengths(documents(spark, corpus), expr("doc_id = 1"))
    reference_model = brute.ContextTreeWeighting([corpus[0][1]], 5)
    expected = [
        (doc_id, reference_model.log10_probability(text)) for doc_id, text in corpus
    ]
    assert_close(collect_rows(result, "doc_id", "log10_probability"), expected)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    result = compute_code_lengths(
        documents(spark, [(1, "abc"), (2, None)]), lit(None).cast("boolean"), depth=1
    )
    assert (
        collect_rows(result, "learned_from", "bits_per_byte")
        == [(False, pytest.approx(8))] * 2
    )


def test_unigram_scores_match_reference(spark):
    result = compute_unigram_scores(
        documents(spark, CORPUS), expr("doc_id % 2 = 0")
    ).drop("text_hash")
    expected_scores = brute.unigram_scores([text for _, text in CORPUS], TRAINING)
    assert_close(
        collect_rows(result),
        [(doc_id, *score) for (doc_id, _), score in zip(CORPUS, expected_scores)],
    )
