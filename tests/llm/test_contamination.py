"""Tests for containment search against a brute-force comparison of synthetic documents and benchmark items."""

from collections import Counter

import pytest

from chatsieve.llm import contamination
from chatsieve.llm.contamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm import brute
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_docs,
    make_paragraphs,
    make_sentence,
)
from tests.support.frames import collect_multiset, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which one of the following statements is true?"
ITEMS = [
    *(
        (i, make_sentence(i, size))
        for i, size in enumerate([5, 6, 9, 14, 21, 37, 68, 300])
    ),
    *((i, f"{QUESTION} {make_sentence(i, 20)}") for i in range(10, 30)),
    *[
        (40, make_sentence(3, 14)),
        (40, make_sentence(3, 14)),
        (None, make_sentence(41)),
        (42, None),
        (43, ""),
        (44, "Two words"),
    ],
]
CORPUS = [
    *(
        (
            100 * i + step,
            f"{make_sentence(500 + i)} {edited(text, *range(step, 300, 3 * step + 1))}\n{make_sentence(600 + i)}",
        )
        for i, text in ITEMS[:8]
        for step in (1, 4, 8, 13, 20, 99)
    ),
    (
        1000,
        f"{make_paragraphs(7, 400)} «x» {make_sentence(3, 14).title().replace(' ', ',  ')} {make_paragraphs(8, 400)}",
    ),
    (
        1001,
        f"{make_sentence(7, 300)[:900]} {make_paragraphs(9, 100)} {make_sentence(7, 300)[900:]}",
    ),
    (1002, f"{QUESTION} {make_sentence(1002)}"),
    *[(1003, f"{ITEMS[9][1]} {make_sentence(41)}")] * 2,
    (None, make_sentence(5, 37)),
    *make_edge_case_docs(),
]


@pytest.mark.parametrize(
    ("min_containment", "screen_bits"), [(0.8, contamination.SCREEN_BITS), (0.5, 64)]
)
def test_finds_all_pairs_meeting_threshold_even_with_saturated_prefilter(
    spark, monkeypatch, min_containment, screen_bits
):
    monkeypatch.setattr(contamination, "SCREEN_BITS", screen_bits)
    actual = collect_multiset(
        find_contamination(
            documents(spark, CORPUS),
            documents(spark, ITEMS, ITEM_SCHEMA),
            5,
            min_containment,
        )
    )
    assert actual == Counter(brute.containment_scores(CORPUS, ITEMS, min_containment))
    assert (208, 2, 0.8) in actual
    assert {doc_id for doc_id, *_ in actual} & {1001, 1002} == {1001}


def test_flagged_rows_match_dropped_rows(spark):
    docs_df = documents(spark, CORPUS)
    items_df = documents(spark, ITEMS, ITEM_SCHEMA)
    contaminated_rows = Counter(
        row for row in CORPUS if brute.containment_scores([row], ITEMS)
    )
    flagged_df = flag_contaminated(docs_df, items_df)
    assert (
        collect_multiset(flagged_df.filter("contaminated"), "doc_id", "text")
        == contaminated_rows
    )
    assert (
        collect_rows(
            flagged_df.filter("doc_id = 1003"), "n_items", "containment", "doc"
        )
        == [(2, 1.0, "mine")] * 2
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert (
        collect_multiset(clean_df, "doc_id", "text")
        == Counter(CORPUS) - contaminated_rows
    )


def test_item_shorter_than_shingle_requires_full_match(spark):
    items = [
        (1, "Zebra"),
        (2, "red fox"),
        (3, "one two three"),
        (4, "to be or not"),
        (5, "?!"),
    ]
    corpus = [
        (1, "zebra"),
        (2, f"{make_sentence(2)} Red, fox! {make_sentence(3)}"),
        (3, "one two three"),
        (4, "To be or not to be"),
    ]
    corpus += [(5, "zebras fox red"), (6, "fox one two and three, to be or ?!")]
    matches_df = find_contamination(
        documents(spark, corpus), documents(spark, items, ITEM_SCHEMA)
    )
    assert sorted(collect_rows(matches_df)) == [(i, i, 1.0) for i in range(1, 5)]


def test_empty_benchmark_drops_no_rows(spark):
    assert drop_contaminated(
        documents(spark, CORPUS), documents(spark, [], ITEM_SCHEMA)
    ).count() == len(CORPUS)
