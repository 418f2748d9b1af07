"""Tests for the line-level CRF quality model, on synthetic prose and deliberately corrupted copies of it."""

from itertools import product

import numpy as np
import pytest

from chatsieve.llm.line_crf import (
    drop_low_quality,
    fit_line_model,
    compute_marginals,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_paragraphs,
    make_sentence,
)
from tests.support.frames import collect_multiset, make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTORS = [
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " ~ "),
    lambda text: " ".join([text.split()[1]] * 60),
]
TEXTS = [make_paragraphs(i, n_lines=1 + i % 5, n_words=5 + i % 97) for i in range(400)]
CORPUS = [
    (i, text if i % 4 else TEXT_CORRUPTORS[i % 3](text)) for i, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on the first 300 documents, including a few incorrect, null and duplicate labels."""
    labels = [(i, int((i % 4 > 0) != (i % 50 == 7))) for i in range(300)]
    labels += [
        (1, 1),
        (2, None),
        (None, 0),
        (9001, 1),
        (9007, 1),
        (9010, 1),
        (77777, 0),
    ]
    return fit_line_model(
        documents(spark, CORPUS + make_edge_case_docs()),
        make_df(spark, labels, LABEL_SCHEMA),
        max_lines=5000,
    )


def test_forward_backward_matches_sum_over_all_labellings():
    unary_scores = np.array([0.3, -2.0, 1.5, 0.0, -0.7, 4.0])
    pairwise_scores = np.array([1.2, 1.2, 0.0, -0.5, 3.0])
    labellings = np.array(list(product([0, 1], repeat=len(unary_scores))))
    same_label = labellings[:, 1:] == labellings[:, :-1]
    weights = np.exp(labellings @ unary_scores + same_label @ pairwise_scores)
    p_good, p_same_label = compute_marginals(unary_scores, pairwise_scores)
    assert p_good == pytest.approx(weights @ labellings / weights.sum())
    assert p_same_label == pytest.approx(weights @ same_label / weights.sum())


def test_classifies_held_out_documents(spark, model):
    docs_df = documents(spark, CORPUS[300:])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_rows(filtered_df, "doc_id", "score")) == [
        (i, "mine") for i in range(300, 400) if i % 4
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        make_sentence(1, 90),
        make_sentence(2, 90),
        make_sentence(3, 90),
        *(TEXT_CORRUPTORS[0](make_sentence(seed, 12)) for seed in (4, 5, 6)),
    ]
    ((_, score, line_scores),) = collect_rows(
        score_quality(documents(spark, [(1, "\n\n".join(lines))]), model)
    )
    assert line_scores[0] > 0.5 > line_scores[-1]
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line.encode()) for line in lines])
    )


def test_edge_case_scores_are_independent_of_row_order_and_partitioning(spark, model):
    scores = collect_multiset(
        score_quality(documents(spark, make_edge_case_docs()), model), "doc_id", "score"
    )
    assert scores.total() == len(make_edge_case_docs())
    assert all(0 <= score <= 1 for _, score in scores)
    assert {(9001, 0), (9002, 0), (None, 0)} <= scores.keys()
    reordered_df = score_quality(
        documents(spark, make_edge_case_docs()[::-1]).coalesce(1), model
    )
    expected = sorted(score for _, score in scores.elements())
    assert sorted(
        score for (score,) in collect_rows(reordered_df, "score")
    ) == pytest.approx(expected)


def test_model_without_labels_returns_neutral_scores(spark):
    docs_df = documents(spark, CORPUS[:5])
    assert set(
        collect_rows(
            score_quality(
                docs_df, fit_line_model(docs_df, make_df(spark, [], LABEL_SCHEMA))
            ),
            "score",
        )
    ) == {(0.5,)}
