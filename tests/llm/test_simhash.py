"""Tests for SimHash clustering against a brute-force pairwise comparison of synthetic documents."""

import random
import re
from collections import Counter

import pytest

from chatsieve.llm.documents import stored
from chatsieve.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import brute
from tests.llm.corpus import documents, edited, make_edge_case_docs, make_sentence
from tests.support.frames import collect_multiset, make_df, collect_rows

NEAR_DUPLICATES = [
    (100 * seed + i, edited(make_sentence(seed, 1500), 7 * i))
    for seed in range(3)
    for i in range(12)
]
CORPUS = [
    *NEAR_DUPLICATES,
    (500, make_sentence(0, 1500).replace("b", "B")),
    *make_edge_case_docs(),
]


def test_clusters_match_brute_force(spark):
    actual = collect_rows(cluster_near_duplicates(documents(spark, CORPUS)))
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == brute.simhash_clusters(CORPUS)
    assert len({cluster_id for *_, cluster_id in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, [row for row in CORPUS if row[0] not in (None, 9011)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representative_ids = {
        cluster_id
        for *_, cluster_id in brute.simhash_clusters(
            collect_rows(docs_df, "doc_id", "text")
        )
    }
    assert collect_multiset(deduped_df, "doc_id", "fingerprint") == Counter(
        (doc_id, "mine") for doc_id in representative_ids
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_edges_connect_all_similar_fingerprints_in_small_and_skewed_buckets(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for size, bits in [
        (300, range(32, 46)),
        *[(4, rng.sample(range(64), 6)) for _ in range(60)],
    ]:
        base_fingerprint = rng.getrandbits(64)
        bit_flips = (rng.sample(bits, rng.randrange(6)) for _ in range(size))
        fingerprints |= {
            base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
            for flipped_bits in bit_flips
        }
    fingerprints_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = {
        frozenset(vertex % 2**64 for vertex in edge)
        for edge in collect_rows(
            link_similar_fingerprints(fingerprints_df, max_distance)
        )
    }
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)
    expected = brute.connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert (
        brute.connected_components(fingerprints, lambda a, b: {a, b} in edges)
        == expected
    )


def get_inner_join_strategies(spark, join_key: str) -> list[str]:
    """Return the inner join strategies planned for a join key, given a materialized fingerprint table small enough to broadcast."""
    edges_df = link_similar_fingerprints(
        stored(spark.range(100).selectExpr("id AS fingerprint"), "prints"), 2
    )
    return re.findall(
        rf"(\w+Join) .*\b{join_key}#.* Inner",
        edges_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_signatures_are_never_broadcast(spark):
    assert get_inner_join_strategies(spark, "bucket") == ["SortMergeJoin"]


def test_midpoints_are_never_broadcast(spark):
    assert get_inner_join_strategies(spark, "point") == ["SortMergeJoin"]
