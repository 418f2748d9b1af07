"""Tests for the line filters and text counts, on synthetic documents."""

import random
from collections import Counter

import pytest
from chatsieve.llm.line_frequency import remove_frequent_lines
from chatsieve.llm.text_counts import with_text_counts
from tests.llm import brute
from tests.llm.corpus import (
    DOC_SCHEMA,
    documents,
    edited,
    make_edge_case_docs,
    make_paragraphs,
    make_sentence,
)
from tests.support.frames import collect_multiset, collect_rows


def rotate_words(line: str, offset: int) -> str:
    """Rotate the words left, giving nearly the same bigrams (and thus SimHash) but a large edit distance."""
    return " ".join([*line.split()[offset:], *line.split()[:offset]])


def make_near_duplicate_corpus():
    base_lines = [make_sentence(seed, 80) for seed in (1, 2)]
    base_lines += [rotate_words(base_lines[0], 40), rotate_words(base_lines[0], 20)]
    variants = [
        edited(line, position) for line in base_lines for position in range(0, 80, 5)
    ]
    variants += [
        line
        for seed in range(10, 20)
        for line in (make_sentence(seed, 120), f"{make_sentence(seed, 120)} More.")
    ]
    return [
        *(
            (i, f"{make_sentence(100 + i)}\n\n{line}\n* * *")
            for i, line in enumerate(variants)
        ),
        (200, "Accept all cookies!\nACCEPT   all, cookies\nAccept no cookies"),
        (201, "accept all cookies"),
        *[(202, f"{make_paragraphs(202, 2)}\nAccept all cookies")] * 2,
        *[(203, f"{make_sentence(203, 200)}\n{make_sentence(203, 200)} More.")] * 400,
        *make_edge_case_docs(),
    ]


def test_removes_frequent_lines_by_distinct_document_count_per_host(spark):
    corpus = [
        *(
            (i, f"{make_paragraphs(i, 2)}\nPage {i}, all rights reserved\n---", "big")
            for i in range(31)
        ),
        *(
            (
                i,
                f"{make_sentence(i)}\nShare this" if i < 60 else make_sentence(i),
                "big",
            )
            for i in range(40, 1100)
        ),
        *(
            (i, f"Hi\n{make_sentence(7)}".replace("Hi", "x" * (i - 1999)), None)
            for i in range(2000, 2005)
        ),
        *((i, "Page 1, all rights reserved\n" * 9, "small") for i in range(3000, 3004)),
        *[(3000, "Page 1, all rights reserved\n" * 9, "small")] * 5,
        *((*row, "odd") for row in make_edge_case_docs()),
    ]
    result = remove_frequent_lines(
        documents(spark, corpus, f"{DOC_SCHEMA}, source string"), max_documents=30
    ).toArrow()
    expected = brute.without_frequent_lines(corpus, max_documents=30)
    assert collect_multiset(
        result, "doc_id", "text", "n_removed_lines", "kept_share"
    ) == Counter(expected)
    assert {
        doc_id for doc_id, n in collect_rows(result, "doc_id", "n_removed_lines") if n
    } == {*range(31), *range(2000, 2005)}
    assert {
        doc_id
        for doc_id, depleted in collect_rows(result, "doc_id", "depleted")
        if depleted
    } == {*range(2000, 2005)}
    assert set(collect_rows(result, "host", "row")) == {("mine", "mine")}


def test_text_counts_match_reference(spark):
    corpus = [
        (1, "a b c a b c d"),
        (2, "a a a a"),
        (3, "x\n \nx\n \nx\r\n<y> & $"),
        (4, "a bc d ab c d"),
        *make_edge_case_docs(),
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_multiset(
        with_text_counts(documents(spark, corpus)), "doc_id", "words", *count_columns
    )
    assert actual == Counter(
        (doc_id, "mine", *brute.compute_text_stats(text)) for doc_id, text in corpus
    )
    assert (1, "mine", 7, 7, 0, 0, 6) in actual
