"""Tests for tokenization and retrieval-based sequence packing, on synthetic documents."""

import math
import os
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chatsieve.llm import buffers, packing, tokens
from chatsieve.llm.packing import ShardIndex, CorpusStatistics, pack_by_retrieval
from chatsieve.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import documents, make_edge_case_docs, make_sentence
from tests.support.frames import make_df, collect_rows


def get_tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename=TOKENIZER_FILE):
    encodings = Tokenizer.from_file(get_tokenizer_path(filename)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def build_terms_and_vocabulary(texts):
    terms = tokens.split_terms(buffers.to_text_buffer(pa.array(texts, pa.string())))
    return terms, tokens.build_vocabulary(terms)


def sequence_sizes(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id] and length > 0
        sizes[sequence_id] += length
    return list(sizes.values())


@pytest.mark.parametrize(
    ("name", "by_term"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name, by_term):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 6000)
    with open(get_tokenizer_path(name), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    assert encoder.by_term == by_term
    rng = random.Random(0)
    fragments = [*"aAsSJIkΣςéÉÿßµª×÷!#-:?.,'1 \n\t\u00a0\u0301\u030c\u0307\x1c😀<"]
    fragments += [" The", "'ll", "<|endoftext|>", "<|Endoftext|>"]
    for _ in range(12):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)),
        ]
        ids, offsets = encoder.encode(
            pa.array(texts), *build_terms_and_vocabulary(texts)
        )
        assert buffers.to_list_array(ids, offsets).to_pylist() == reference_token_ids(
            texts, name
        )


def test_index_scores_match_bm25_formula():
    texts = [
        "red fox red den",
        "red red red hen",
        "fox",
        "blue hen",
        "",
        "den of the fox and the hen",
    ]
    terms, vocabulary = build_terms_and_vocabulary(texts)
    index = ShardIndex(
        vocabulary,
        terms.spans.bounds,
        CorpusStatistics(np.full(8, math.e), mean_terms=3.0),
        query_terms=9,
    )
    query = ["red", "fox", "den"]
    expected = [
        sum(
            math.e * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / 3))
            for tf in map(words.count, query)
        )
        for words in map(str.split, texts)
    ]
    assert index.scores(0) == pytest.approx(expected)


def test_packs_every_token_exactly_once_into_nearly_full_sequences(spark):
    corpus = [
        *((i, make_sentence(i, 1 + i % 90)) for i in range(300)),
        *[(400, make_sentence(400))] * 400,
        *make_edge_case_docs(),
    ]
    pieces = pack_by_retrieval(
        documents(spark, corpus), get_tokenizer_path(), 2, 256, shard_bytes=50_000
    ).toArrow()
    actual = Counter(
        (doc_id, doc_tokens, position, token)
        for doc_id, doc_tokens, start, ids in collect_rows(
            pieces, "doc_id", "doc_tokens", "start", "ids"
        )
        for position, token in enumerate(ids, start)
    )
    assert actual == Counter(
        (doc_id, len(ids) + 1, position, token)
        for (doc_id, _), ids in zip(
            corpus, reference_token_ids(text for _, text in corpus)
        )
        for position, token in enumerate([*ids, 2])
    )
    assert all(
        length == len(ids) for length, ids in collect_rows(pieces, "length", "ids")
    )
    sizes = sequence_sizes(pieces)
    shards = {
        sequence_id >> 32 for (sequence_id,) in collect_rows(pieces, "sequence_id")
    }
    assert max(sizes) == 256
    assert 5 < len(shards) >= sum(size < 256 for size in sizes)


def test_fills_each_window_with_documents_on_same_topic(spark):
    rng = random.Random(0)
    topics = [
        words.split()
        for words in (
            "cat dog pet fur paw",
            "sea sail boat wave fish",
            "bread oven salt egg milk",
        )
    ]
    stopwords = "the and of to in".split()
    corpus = [
        (i, " ".join(rng.choices(topics[i % 3], k=10) + stopwords)) for i in range(48)
    ]
    pieces = pack_by_retrieval(
        documents(spark, corpus), get_tokenizer_path(), 2, window=64
    )
    assert (
        len(set(collect_rows(pieces.selectExpr("sequence_id", "doc_id % 3"))))
        == 48 * 16 // 64
    )


def test_seed_documents_retrieve_neighbours_across_shards(spark):
    topics = [
        "cat dog pet fur paw",
        "sea sail boat wave fish",
        "bread oven salt egg milk",
    ]
    corpus = [(i, f"{topics[i % 3]} the and") for i in range(48)]
    pieces = pack_by_retrieval(
        documents(spark, corpus), get_tokenizer_path(), 2, window=128, shard_bytes=600
    ).toArrow()
    assert sequence_sizes(pieces) == [128] * 3
    assert (
        len(
            {
                (sequence_id, doc_id % 3)
                for sequence_id, doc_id in collect_rows(pieces, "sequence_id", "doc_id")
            }
        )
        == 3
    )


def test_layout_is_independent_of_shard_size_when_seeds_are_requeried(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_SEED_HITS", 2)
    docs_df = documents(spark, [(i, make_sentence(i, i % 40)) for i in range(150)])
    single_shard_layout, multi_shard_layout = (
        sorted(
            collect_rows(
                pack_by_retrieval(
                    docs_df,
                    get_tokenizer_path(),
                    2,
                    512,
                    shard_bytes=size,
                    with_ids=False,
                )
            )
        )
        for size in (1 << 20, 200)
    )
    assert single_shard_layout == multi_shard_layout


def test_sharding_shuffles_texts_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "stored", stored_spy := Mock(wraps=packing.stored))
    docs_df = make_df(
        spark, [(i, "cat dog") for i in range(5)], "doc_id bigint, text string"
    )
    assert sequence_sizes(pack_by_retrieval(docs_df, get_tokenizer_path(), 2)) == [15]
    (indexed_df,) = (
        call.args[0] for call in stored_spy.call_args_list if call.args[1] == "indexed"
    )
    assert (
        indexed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_splits_texts_into_terms_only_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "stored", stored_spy := Mock(wraps=packing.stored))
    docs_df = make_df(
        spark, [(i, "cat dog") for i in range(5)], "doc_id bigint, text string"
    )
    assert sequence_sizes(pack_by_retrieval(docs_df, get_tokenizer_path(), 2)) == [15]
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in stored_spy.call_args_list
    ]
    assert sum("text#" in plan for plan in plans) == 1


def test_document_is_counted_once_per_bucket_when_term_hashes_collide():
    texts = ["", *(make_sentence(seed % 7, seed) for seed in range(20))]
    (terms, vocabulary), doc_frequencies = build_terms_and_vocabulary(texts), np.zeros(
        64, np.int32
    )
    ShardIndex(vocabulary, terms.spans.bounds, None, query_terms=9).count_into(
        doc_frequencies
    )
    expected = Counter(
        bucket
        for text in texts
        for bucket in set((build_terms_and_vocabulary([text])[0].hashes % 64).tolist())
    )
    assert doc_frequencies.tolist() == [expected[bucket] for bucket in range(64)]


def test_search_task_reads_shards_in_bounded_batches(spark, monkeypatch):
    original_laid_out = packing._laid_out
    batch_sizes = []

    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def laid_out_spy(indexes_df, *args):
        batch_sizes.extend(
            size
            for (size,) in indexes_df.coalesce(1)
            .mapInArrow(measure_batches, "size bigint")
            .collect()
        )
        return original_laid_out(indexes_df, *args)

    monkeypatch.setattr(packing, "_laid_out", laid_out_spy)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    text = " ".join(f"w{i}" for i in range(4000))
    docs_df = documents(spark, [(i, text) for i in range(100)])
    pack_by_retrieval(
        docs_df, get_tokenizer_path(), 2, window=1 << 20, shard_bytes=1000
    )
    assert max(batch_sizes) < 2 << 20 < sum(batch_sizes) / 2
    assert spark.conf.get(conf_key) == original_value


def test_index_skips_queries_with_no_matching_terms():
    terms, vocabulary = build_terms_and_vocabulary(["red fox", "red hen"])
    index = ShardIndex(
        vocabulary,
        terms.spans.bounds,
        CorpusStatistics(np.ones(8), mean_terms=2.0),
        query_terms=9,
    )
    assert not list(
        index.search(
            build_terms_and_vocabulary(["blue whale"])[1],
            np.array([0, 2]),
            np.ones(2, bool),
        )
    )


def test_top_k_hits_match_full_ranking():
    rng = np.random.default_rng(0)
    scores = (
        rng.integers(0, 4, (30, 200))
        * (rng.random((30, 200)) < np.linspace(0, 1, 30)[:, None])
        / 3
    )
    doc_ids = np.arange(200) * 7
    salts = rng.integers(0, 2**32, 30)
    top_k = packing._TopKHits(salts, 8)
    for start in range(0, 200, 25):
        top_k.offer(
            slice(0, 30), doc_ids[start : start + 25], scores[:, start : start + 25]
        )
    for hits, salt, query_scores in zip(top_k.hits, salts.tolist(), scores):
        ranked = sorted(
            (
                (score, doc_id ^ salt)
                for score, doc_id in zip(query_scores, doc_ids)
                if score
            ),
            reverse=True,
        )
        assert [hit % 2**32 for hit in sorted(hits, reverse=True) if hit >= 0] == [
            salted_id for _, salted_id in ranked[:8]
        ]
        assert (
            packing._break_ties(doc_ids, salt, 8).tolist()
            == sorted(doc_ids, key=lambda doc_id: -(doc_id ^ salt))[:8]
        )


def test_token_ids_wider_than_16_bits_are_not_truncated(spark):
    pieces = pack_by_retrieval(
        documents(spark, [(1, "cat dog")]), get_tokenizer_path(), 70_000
    )
    assert list(pieces.first()["ids"]) == [*reference_token_ids(["cat dog"])[0], 70_000]
