"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, at least one segment
differs in at most one bit. Each distinct fingerprint is therefore indexed under 64 signatures, each a
segment with one wildcard bit, and an equi-join on these signatures finds every near-duplicate pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, posexplode
from xxhash import xxh64_intdigest

from chatsieve.llm.buckets import (
    build_bit_masks,
    split_bit_positions,
    self_join_buckets,
    split_by_bucket_size,
)
from chatsieve.llm.buffers import slice_batches
from chatsieve.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    pack_rows,
    stored,
    materialize_summary,
    unpack_rows,
)
from chatsieve.operators.graph import connected_components
from chatsieve.operators.joins import join_skewed, repartition_for_fanout

_HASH_SEED = 42


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, signed 64-bit `fingerprint` and `component_id` of each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes, so ties yield 0. A text shorter than `shingle_words` words forms
    a single shingle; null, empty or blank text has fingerprint 0. Fingerprints within a Hamming distance
    of `max_distance` are linked, and `component_id` is the minimum id in the connected component. It is
    null only if all ids in the component are null. Duplicate input rows produce duplicate output rows;
    other columns are ignored.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc.id").alias("component_id"))
    return join_skewed(grouped, component_ids, ["group"]).selectExpr(
        "doc.id AS doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document, with all its columns, of each cluster from `cluster_near_duplicates`."""
    representatives = (
        _group_by_fingerprint(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min("doc").alias("doc"))
    )
    return unpack_rows(
        pack_rows(docs)
        .dropDuplicates(["doc"])
        .join(representatives, "doc", "left_semi")
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the `doc` key and SimHash `fingerprint` of each row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            simhashes = [
                _compute_simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": pa.array(simhashes, pa.int64())}
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, f"doc {DOC_KEY_TYPE}, fingerprint bigint"
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (a, b) that connect, directly or transitively, distinct fingerprints within `max_distance` bits."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    segments = split_bit_positions(max_distance // 2 + 1)
    variant_masks = build_bit_masks(
        set(segment) - {wildcard} for segment in segments for wildcard in segment
    )
    fingerprints_df = repartition_for_fanout(fingerprints_df, "fingerprint")
    signatures = fingerprints_df.select(
        "fingerprint", posexplode(variant_masks).alias("wildcard", "mask")
    ).selectExpr(
        "xxhash64(wildcard, fingerprint & mask) AS bucket", "wildcard", "fingerprint"
    )
    small_buckets, large_buckets = split_by_bucket_size(signatures)
    # Identical segments match on every wildcard position, so keep only the first to avoid duplicate pairs.
    segment_starts = ", ".join(str(segment.start) for segment in segments)
    verified_pairs = (
        self_join_buckets(small_buckets)
        .selectExpr(
            "fingerprint AS a", "other_fingerprint AS b", "wildcard", "other_wildcard"
        )
        .filter(
            f"a < b AND wildcard = other_wildcard AND bit_count(a ^ b) <= {max_distance}"
        )
        .filter(f"getbit(a ^ b, wildcard) = 1 OR wildcard IN ({segment_starts})")
    )
    return verified_pairs.select("a", "b").union(
        _link_by_midpoints(large_buckets.select("fingerprint"), max_distance)
    )


def _link_by_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return exact edges for the fingerprints in oversized buckets, at a cost linear in their count.

    Two similar fingerprints share a midpoint within floor(max_distance / 2) bits of one and
    ceil(max_distance / 2) bits of the other. Every fingerprint in the outer radius of a midpoint is within
    `max_distance` of every fingerprint in its inner radius. Each is therefore linked only to the minimum
    fingerprint in the inner radius, which avoids generating all pairs.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = build_bit_masks(
        bits
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    )
    distinct_fingerprints = repartition_for_fanout(
        materialize_summary(fingerprints_df.distinct(), "crowd"), "fingerprint"
    )
    exploded = distinct_fingerprints.select(
        "fingerprint", explode(flip_masks).alias("flip")
    )
    midpoints = exploded.selectExpr(
        "fingerprint ^ flip AS point", "fingerprint AS b", "bit_count(flip) AS steps"
    )
    representatives = (
        midpoints.filter(f"steps <= {inner_radius}")
        .groupBy("point")
        .agg(F.min("b").alias("a"))
    )
    # Force a sort-merge join: both sides are far larger than the materialized input, whose size Spark would
    # use to choose a broadcast join.
    return join_skewed(
        midpoints, representatives.hint("merge"), ["point"], where="a <> b"
    ).select("a", "b")


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `doc`, `fingerprint` and `group` of each row. Fingerprints are deduplicated before the search."""
    fingerprints_df = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = materialize_summary(
        fingerprints_df.select("fingerprint").distinct(), "distinct"
    )
    components = connected_components(
        materialize_summary(
            link_similar_fingerprints(distinct_fingerprints, max_distance), "links"
        )
    )
    joined = join_skewed(
        fingerprints_df,
        components.toDF("fingerprint", "group"),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)
