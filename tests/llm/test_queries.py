"""Tests for the predefined corpus jobs and the pipeline, on sample and synthetic tables."""

import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chatsieve.llm import queries
from tests.llm import brute
from tests.llm.corpus import (
    DOC_SCHEMA,
    documents,
    make_edge_case_docs,
    make_paragraphs,
    make_sentence,
)
from tests.llm.test_packing import reference_token_ids, sequence_sizes
from tests.support.frames import make_arrow_table, collect_rows

SCHEMAS = {
    "documents": f"{DOC_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def get_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@cache
def sample(name, *columns):
    return collect_rows(pq.read_table(f"{get_sample_dir()}/{name}.parquet"), *columns)


def load_sample_texts():
    return sample("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_pipeline_stage_transforms_previous_stage_output(spark, monkeypatch):
    tables = [pq.read_table(f"{get_sample_dir()}/documents.parquet")]
    original_stored_step = corpus_pipeline.stored_step

    def stored_step_spy(*args, **kwargs):
        result = original_stored_step(*args, **kwargs)
        tables.append(result.toArrow())
        return result

    monkeypatch.setattr(corpus_pipeline, "stored_step", stored_step_spy)
    corpus_pipeline.run(spark, get_sample_dir())
    *doc_tables, pieces = tables
    for table in doc_tables:
        assert table.schema.equals(doc_tables[0].schema)
        assert all(
            len(text) == n_chars
            for text, n_chars in collect_rows(table, "text", "n_chars")
        )
    raw, filtered, line_deduped, doc_deduped, decontaminated = (
        dict(collect_rows(table, "doc_id", "text")) for table in doc_tables
    )
    assert filtered.items() < raw.items() and len(filtered) > 0.8 * len(raw)
    assert (
        line_deduped.keys() < filtered.keys()
        and not line_deduped.items() <= filtered.items()
    )
    assert doc_deduped.keys() == {
        cluster_id for *_, cluster_id in brute.simhash_clusters(line_deduped.items())
    }
    items = sample("benchmark")
    item_lines = [
        (i, line)
        for i, text in items
        for line in text.split("\n")
        if len(brute.tokenize_line(line)) >= 13
    ]
    contaminated_ids = {
        doc_id
        for doc_id, *_ in brute.containment_scores(
            doc_deduped.items(), [*items, *item_lines]
        )
    }
    assert (
        contaminated_ids
        and decontaminated.keys() == doc_deduped.keys() - contaminated_ids
    )
    token_counts = {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(
            decontaminated, reference_token_ids(decontaminated.values())
        )
    }
    assert dict(collect_rows(pieces, "doc_id", "doc_tokens")) == token_counts
    assert sum(sequence_sizes(pieces)) == sum(token_counts.values())


def test_drops_benchmark_leak_partially_removed_by_line_dedup(spark, tmp_path):
    # The benchmark item and the documents that contain it are synthetic.
    item = (
        f"{make_sentence(1, 20)}\n{make_sentence(2, 20)}\nWhich one of these is true?"
    )
    pq.write_table(
        make_arrow_table([(1, item)], SCHEMAS["benchmark"]),
        tmp_path / "benchmark.parquet",
    )
    corpus = [
        (1, f"{make_sentence(3)} {item}"),
        (2, f"{make_sentence(4)} {item}"),
        (3, f"{make_sentence(5)} Which one of these is true?"),
    ]
    line_deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, corpus), str(tmp_path)
    )
    assert (
        dict(collect_rows(line_deduped_df, "doc_id", "text"))[2]
        == f"{make_sentence(4)} {make_sentence(1, 20)}"
    )
    assert collect_rows(
        corpus_pipeline.remove_benchmark_leaks(spark, line_deduped_df, str(tmp_path)),
        "doc_id",
    ) == [(3,)]


def test_every_pipeline_stage_handles_edge_case_rows(spark):
    corpus = [
        (*row, None, None, None)
        for row in [*make_edge_case_docs(), (1, make_paragraphs(1, 3))]
    ]
    docs_df = documents(spark, corpus, SCHEMAS["documents"])
    with ThreadPoolExecutor(5) as pool:
        *doc_tables, pieces = pool.map(
            lambda stage: stage[1](spark, docs_df, get_sample_dir()).toArrow(),
            corpus_pipeline.STAGES,
        )
    assert all(table.column_names == docs_df.columns for table in doc_tables)
    filtered, line_deduped, doc_deduped, decontaminated = (
        Counter(table["doc_id"].to_pylist()) for table in doc_tables
    )
    input_ids = Counter(row[0] for row in corpus)
    assert 1 in filtered and not filtered.keys() & {9001, 9002}
    assert input_ids - line_deduped == {2**63 - 1: 1}
    assert input_ids - doc_deduped == {9001: 1, 9002: 1, 9003: 1, 9010: 1, 2**63 - 1: 1}
    assert (
        decontaminated
        == input_ids
        == Counter(
            doc_id
            for doc_id, start in collect_rows(pieces, "doc_id", "start")
            if not start
        )
    )
