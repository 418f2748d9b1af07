"""Tests for repeated substring removal against a brute-force sliding-window reference, on synthetic documents."""

import random
from collections import Counter

import pytest

from chatsieve.llm import prefix_doubling
from chatsieve.llm.documents import DOC_KEY_TYPE
from chatsieve.llm.repeats import remove_repeated_substrings
from tests.llm import brute
from tests.llm.corpus import documents, edited, make_edge_case_docs, make_sentence
from tests.support.frames import make_df, collect_rows


def removed(spark, corpus, length):
    rows = remove_repeated_substrings(documents(spark, corpus), length).collect()
    assert all(row.text == bytes(row.kept).decode(errors="replace") for row in rows)
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def test_removes_shared_passages_duplicates_and_overlaps_at_exact_byte_offsets(spark):
    passage = make_sentence(1, 60)
    digits = "".join(f"{n:03d}" for n in range(200))
    corpus = [
        *(
            (i, f"{make_sentence(10 + i)} {passage} {make_sentence(50 + i)}")
            for i in range(12)
        ),
        *(
            (20 + i, edited(make_sentence(2, 300), *range(i, 300, 10 + i)))
            for i in range(25)
        ),
        *[(50, digits[:100]), (51, f"<{digits[:99]}>"), (52, f"({digits[:100]})")],
        *[(60, digits[200:260]), (61, digits[260:320]), (62, digits[200:320])],
        *[(70, "a" * 100), (71, "b" * 101), (72, "é" * 80)],
        *[(73, f"è{digits[400:500]}é"), (74, f"Ĩ{digits[400:500]}ê")],
        *make_edge_case_docs(),
    ]
    actual = removed(spark, corpus, 100)
    assert actual == brute.without_repeats(corpus, 100)
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_doc[doc_id] for doc_id in (51, 52, 62, 70, 71, 9010)] == [
        (),
        ((1, 101),),
        (),
        (),
        ((1, 101),),
        (),
    ]


@pytest.mark.parametrize(("length", "first_sort"), [(1, 32), (13, 2)])
def test_random_two_letter_texts_match_brute_force(
    spark, monkeypatch, length, first_sort
):
    monkeypatch.setattr(prefix_doubling, "FIRST_SORT_BYTES", first_sort)
    rng = random.Random(length)
    corpus = [(i, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(60)]
    assert removed(spark, corpus, length) == brute.without_repeats(corpus, length)


def test_prefix_doubling_alone_finds_repeats_among_all_suffixes(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "FIRST_SORT_BYTES", 1)
    text = "mississippi, missing sips"
    suffixes = [
        ({"id": 0, "version": 0}, start, char.encode())
        for start, char in enumerate(text)
    ]
    duplicates_df = prefix_doubling.find_duplicate_prefixes(
        make_df(spark, suffixes, f"doc {DOC_KEY_TYPE}, start int, key binary"), 3
    )
    assert sorted(collect_rows(duplicates_df, "start")) == [
        (i,) for i in range(len(text) - 2) if text.find(text[i : i + 3]) < i
    ]
